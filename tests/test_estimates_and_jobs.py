"""Queries without a fixed SQL answer, checked against brute force or accuracy."""

from __future__ import annotations

import math
import re
from itertools import combinations
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from varcove.plans import cohort_jobs, table_jobs
from varcove.plans.cohort import CohortTable
from varcove.workspace import new_database
from varcove.sources.tables import read_table
from varcove.streaming import landing

SITE = ["chrom", "pos", "ref", "alt"]


def cohort_pd(tables_dir: str) -> pd.DataFrame:
    return pd.read_parquet(Path(tables_dir) / "cohort_variants.parquet")


def site_sets(df: pd.DataFrame) -> dict:
    out = {}
    for row in df[["sample_id", *SITE]].itertuples(index=False):
        out.setdefault(row[0], set()).add(tuple(row[1:]))
    return out


@pytest.fixture(scope="module")
def mid_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def test_approx_distinct_sites_within_five_percent(spark, mid_dir):
    sets = site_sets(cohort_pd(mid_dir))
    exact = {k: len(v) for k, v in sets.items()}
    exact[None] = len(set().union(*sets.values()))
    got = {r["sample_id"]: r["est_sites"] for r in cohort_jobs.run_approx_distinct_sites(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_depth_quantiles_rank_bounds(spark, odd_dir):
    df = cohort_pd(odd_dir)
    got = {r["sample_id"]: r for r in cohort_jobs.run_approx_depth_quantiles(spark, odd_dir).collect()}
    for sample, group in df.groupby("sample_id", dropna=False):
        values = sorted(int(v.strip(" ")) for v in group["dp"].dropna() if re.fullmatch(r"[+-]?[0-9]+", v.strip(" ")))
        row = got[sample]
        if not values:
            assert row["p50"] is None
            continue
        n = len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def exact_jaccard(sets: dict) -> dict:
    out = {}
    for a, b in combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        out[(a, b)] = inter / len(sets[a] | sets[b])
    return out


def test_approx_sample_similarity_close_to_exact(spark, mid_dir):
    exact = exact_jaccard(site_sets(cohort_pd(mid_dir)))
    got = {(r["sample_a"], r["sample_b"]): r["est_jaccard"]
           for r in cohort_jobs.run_approx_sample_similarity(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_sorted_export_ranks_follow_genomic_order(spark, odd_dir):
    out = table_jobs.run_sorted_sample_export(spark, odd_dir).toPandas()
    assert len(out) == len(cohort_pd(odd_dir))
    order = {f"chr{i}": i for i in range(1, 23)} | {"chrX": 23, "chrY": 24, "chrM": 25}

    def key(r):
        p = str(r.pos).strip(" ") if r.pos is not None else ""
        num = int(p) if re.fullmatch(r"[+-]?[0-9]+", p) else None
        return (order.get(r.chrom, 26), "" if r.chrom in order else (r.chrom or "￿"),
                num is None, num or 0, r.ref or "￿", r.alt or "￿")

    for sample, group in out.groupby("sample_id"):
        ranked = group.sort_values("rank")
        assert list(ranked["rank"]) == list(range(1, len(group) + 1))
        keys = [key(r) for r in ranked.itertuples()]
        assert keys == sorted(keys)


def test_preview_rows_are_table_rows(spark, odd_dir):
    rows = cohort_jobs.run_preview_rows(spark, odd_dir).collect()
    table = read_table(spark, odd_dir, "cohort_variants")
    assert len(rows) == min(20, table.count())
    got = spark.createDataFrame(rows, table.schema)
    assert got.exceptAll(table).count() == 0


def test_filter_classifier_beats_majority_on_held_out_calls(spark, mid_dir):
    scored = cohort_jobs.run_variant_filter_classifier(spark, mid_dir)
    held = scored.where("role = 'holdout'").toPandas()
    assert len(held) > 0
    accuracy = ((held["p_pass"] >= 0.5) == (held["label"] == 1.0)).mean()
    majority = max(held["label"].mean(), 1 - held["label"].mean())
    assert accuracy >= majority
    unfiltered = scored.where("role = 'unfiltered'").toPandas()
    assert unfiltered["p_pass"].between(0, 1).all()


def test_quality_recalibration_bins(spark, mid_dir):
    from varcove.plans.line_jobs import run_genotype_quality_recalibration

    bins = run_genotype_quality_recalibration(spark, mid_dir).toPandas()
    assert bins["n_calls"].sum() > 0
    assert bins["observed_agreement"].between(0, 1).all()
    assert bins["fitted_agreement"].between(0, 1).all()


def test_staging_names_legal_and_distinct(spark, odd_dir):
    rows = table_jobs.run_staging_table_names(spark, odd_dir).collect()
    assert len({r["table_name"] for r in rows}) == len(rows)
    for r in rows:
        assert re.fullmatch(r"vcf_tmp_[a-z0-9_]+", r["table_name"])
        assert r["table_name"].startswith("vcf_tmp_" + re.sub(r"[^a-z0-9]", "_", r["sample_id"].lower()))


def test_create_cohort_fails_when_table_exists(spark, odd_dir):
    database, _ = new_database(spark, "exists")
    table = CohortTable(spark, f"{database}.cohort").create()
    with pytest.raises(Exception):
        table.create_as(read_table(spark, odd_dir, "cohort_variants"))


def test_stream_restart_counts_no_line_twice(spark, odd_dir, scratch):
    checkpoint, sink = str(scratch / "cp"), str(scratch / "counts")
    landing.stream_sample_counts(spark, odd_dir, checkpoint, sink, "vcf_lines.parquet")
    first = {r["sample_id"]: r["n_records"] for r in spark.read.parquet(sink).collect()}
    landing.stream_sample_counts(spark, odd_dir, checkpoint, sink, "vcf_lines.parquet")
    again = {r["sample_id"]: r["n_records"] for r in spark.read.parquet(sink).collect()}
    assert first == again and sum(first.values()) > 0


def test_stream_ingest_restart_adds_nothing(spark, odd_dir, scratch):
    database, _ = new_database(spark, "stream")
    cohort = CohortTable(spark, f"{database}.cohort")
    landing.stream_ingest(spark, odd_dir, str(scratch / "cp"), cohort, "vcf_lines.parquet")
    n = cohort.read().count()
    landing.stream_ingest(spark, odd_dir, str(scratch / "cp"), cohort, "vcf_lines.parquet")
    assert cohort.read().count() == n > 0
    assert cohort.read().where(F.col("sample_id").isNull()).count() == 0


def test_models_without_training_rows(spark, scratch):
    from tests.test_vcf_files import S2, write
    from varcove.operators import models
    from varcove.sources.vcf import read_vcf_files

    lines = read_vcf_files(spark, write(scratch, "S2.vcf", S2))
    assert models.genotype_quality_recalibration(lines).count() == 0
    unfiltered = spark.createDataFrame(
        [("S1", "chr1", "1", ".", "A", "G", "5", ".", "30", "40")],
        "sample_id string, chrom string, pos string, id string, ref string, alt string, "
        "qual string, filter string, dp string, gq string",
    )
    for c in ["mq", "qd", "fs", "sor", "mqranksum", "readposranksum", "fractioninformativereads"]:
        unfiltered = unfiltered.withColumn(c, F.lit(None).cast("string"))
    assert models.variant_filter_classifier(unfiltered).count() == 0


def test_late_files_are_listed_apart(spark, scratch):
    import datetime as dt

    from varcove.schema import LINES_SCHEMA

    # Made-up landed lines: file B lands nine days after it was modified.
    t0 = dt.datetime(2026, 3, 1, 12, 0)
    rec = "chr1\t5\t.\tA\tG\t1\tPASS\tDP=1\tGT\t0/1"
    rows = [("A.vcf", 1, rec, t0, t0 + dt.timedelta(hours=2)),
            ("A.vcf", 2, "", t0, t0 + dt.timedelta(hours=2)),
            ("B.vcf", 1, rec, t0, t0 + dt.timedelta(days=9))]
    source = scratch / "landing"
    spark.createDataFrame(rows, LINES_SCHEMA).write.parquet(str(source))
    landing.stream_daily_partials(spark, str(source), str(scratch / "cp"), str(scratch / "parts"))
    partials = spark.read.parquet(str(scratch / "parts"))
    daily = [tuple(r) for r in landing.daily_counts(partials).collect()]
    assert daily == [(dt.date(2026, 3, 1), 1, 1)]
    assert [r["file_name"] for r in landing.late_files(partials).collect()] == ["B.vcf"]
