"""Loads that run again, arrive in parts, or hold text that is no VCF."""

from __future__ import annotations

import random

import pytest

from tests.test_cohort_table import counts
from tests.test_vcf_files import S1, S2, write
from varcove.plans import  table_jobs
from varcove.plans.cohort import CohortTable
from varcove.plans.ingest import batch_rows, ingest_vcf, replace_samples_from_batch
from varcove.sources.tables import read_table
from varcove.sources.vcf import BatchError, read_vcf_files
from varcove.streaming import landing
from varcove.workspace import new_database


def test_exports_staged_again(spark, odd_dir):
    rows = table_jobs.run_restage_exported_samples(spark, odd_dir)
    newer, older = (read_table(spark, odd_dir, t) for t in ("staging_wide", "cohort_variants"))
    kept = older.join(newer.select("sample_id").distinct(), "sample_id", "left_anti")
    assert rows.count() == newer.count() + kept.count()
    replaced = rows.join(newer.select("sample_id").distinct(), "sample_id", "left_semi")
    assert replaced.where("lod IS NOT NULL OR sq IS NOT NULL").count() == 0
    assert rows.join(kept.select("sample_id").distinct(), "sample_id", "left_semi").where("pl IS NOT NULL").count() == 0


def test_text_that_is_no_vcf_replaces_nothing(spark, scratch):
    # Made-up error page under the name of a sample file.
    good = read_vcf_files(spark, write(scratch, "S2.vcf", S2))
    database, _ = new_database(spark, "page")
    cohort = CohortTable(spark, f"{database}.cohort")
    ingest_vcf(good, cohort)
    (scratch / "bad").mkdir()
    (scratch / "bad" / "S2.vcf").write_text("<html>\n<body>Not found</body>\n</html>\n")
    page = read_vcf_files(spark, str(scratch / "bad" / "S2.vcf"))
    with pytest.raises(BatchError):
        replace_samples_from_batch(page, cohort)
    assert counts(cohort) == {"S2": 2}
    database, _ = new_database(spark, "page")
    other = CohortTable(spark, f"{database}.cohort")
    ingest_vcf(page, other, "first")
    assert "few_fields" in spark.table(other.quarantine).where("load_id = 'first'").first()["problems"]


@pytest.mark.parametrize("name", ["_B.vcf", "C.vcf.bgz"])
def test_every_file_of_a_glob_is_checked(spark, scratch, name):
    write(scratch, "A.vcf", S1)
    (scratch / name).write_text("made-up content")
    with pytest.raises(BatchError):
        read_vcf_files(spark, f"{scratch}/*")


def test_stream_takes_files_that_land_in_parts(spark, odd_dir, scratch):
    lines = read_table(spark, odd_dir, "vcf_lines")
    source = scratch / "landing"
    whole = CohortTable(spark, f"{new_database(spark, 'whole')[0]}.cohort")
    ingest_vcf(lines, whole)
    parted = CohortTable(spark, f"{new_database(spark, 'parted')[0]}.cohort")
    halves = lines.randomSplit([0.5, 0.5], seed=3)
    for half in halves:
        half.repartition(2).write.mode("append").parquet(str(source))
        landing.stream_ingest(spark, str(source), str(scratch / "cp"), parted, max_files_per_trigger=1)
    rows = lambda table: sorted(map(repr, table.read().collect()))
    assert rows(parted) == rows(whole)
    parted.clear()
    landing.stream_ingest(spark, str(source), str(scratch / "new"), parted)
    assert rows(parted) == rows(whole)
