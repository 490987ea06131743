"""A load stores its rows per sample beside the cohort, once also when it is repeated."""

from __future__ import annotations

from varcove.operators.checks import validate_records
from varcove.plans.cohort import CohortTable
from varcove.plans.ingest import batch_summary, ingest_batch_counts, ingest_vcf
from varcove.plans.table_jobs import run_long_to_cohort
from varcove.sources.tables import read_table
from varcove.workspace import new_database


def test_ingest_stores_its_report(spark, small_dir):
    database, _ = new_database(spark, "reports")
    cohort = CohortTable(spark, f"{database}.cohort")
    lines = read_table(spark, small_dir, "vcf_lines")
    want = sorted(map(tuple, ingest_batch_counts(lines).collect()))
    for _ in range(2):
        assert sorted(map(tuple, ingest_vcf(lines, cohort, load_id="june").collect())) == want
    stored = spark.table(cohort.reports)
    assert sorted((r.sample_id, r.cnt) for r in stored.where("load_id = 'june'").collect()) == want == sorted((r.sample_id, r.cnt) for r in stored.collect())


def test_one_reading_finds_counts_and_problems(spark, odd_dir):
    lines = read_table(spark, odd_dir, "vcf_lines")
    summary = batch_summary(lines)
    counts = summary.where("found IS NULL").select("sample_id", "n")
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, ingest_batch_counts(lines).collect()))
    found = summary.where("found IS NOT NULL").select("found.file_name", "found.line_no", "sample_id", "found.problems")
    want = {repr(tuple(r)) for r in validate_records(lines).collect()}
    assert want and sorted(repr(tuple(r)) for r in found.collect()) == sorted(want)


def test_long_form_load_stores_its_report(spark, small_dir):
    run_long_to_cohort(spark, small_dir)
    [database] = [r[0] for r in spark.sql("SHOW DATABASES LIKE 'varcove_long_*'").collect()][-1:]
    report = {r.sample_id: r.cnt for r in spark.table(f"{database}.cohort__reports").collect()}
    loaded = spark.table(f"{database}.cohort").groupBy("sample_id").count().collect()
    assert report and report.items() <= {r["sample_id"]: r["count"] for r in loaded}.items()
