"""Steps that large tables need done once: one reading, one shuffle, no row that is not asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varcove.functions.attributes import record_values
from varcove.operators import flatten
from varcove.operators.models import duplicate_site_calls
from varcove.plans import ingest
from varcove.schema import COHORT_COLUMNS, COHORT_KEYS

LINES = "file_name string, line_no long, line string"


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def record(sample: str, line_no: int, pos: int, values: str) -> tuple[str, int, str]:
    return f"{sample}.vcf", line_no, f"chr1\t{pos}\t.\tA\tC\t50\tPASS\tDP=9;MQ=60\tGT:GQ\t{values}"


def test_calls_at_repeated_sites_are_read_once(spark, scratch):
    rows = [record("a", 1, 5, "0/1:40"), record("a", 2, 5, "0/1:30"), record("a", 3, 5, "1/1:10"), record("a", 4, 6, "0/1:50")]
    spark.createDataFrame(rows, LINES).write.parquet(f"{scratch}/lines")
    calls = duplicate_site_calls(spark.read.parquet(f"{scratch}/lines"))
    assert plan(calls).count("FileScan parquet") == 1
    assert sorted((r["gq"], r["n_calls"], r["agrees"]) for r in calls.collect()) == [(10.0, 3, 0.0), (30.0, 3, 1.0), (40.0, 3, 1.0)]


def test_first_values_need_no_aggregation(spark):
    rows = [record("a", 2, 5, "0/1:40"), record("a", 1, 5, ".:"), record("a", 3, 5, "1/1:10")]
    wide = flatten.vcf_to_wide(spark.createDataFrame(rows, LINES), COHORT_KEYS)
    assert "Aggregate" not in plan(wide)
    assert [(r["gt"], r["gq"], r["dp"]) for r in wide.collect()] == [(".", "", "9")]


def test_only_files_of_blocked_samples_are_flattened(spark, monkeypatch):
    lines = spark.createDataFrame([record(s, 1, 5, "0/1:40") for s in ("held", "changed", "new")], LINES)
    cohort = ingest.batch_rows(lines.where("file_name <> 'new.vcf'"))
    changed = F.when(F.col("sample_id") == "changed", "99").otherwise(F.col("gq"))
    cohort = cohort.withColumn("gq", changed).union(cohort.where("sample_id = 'held'").withColumn("sample_id", F.lit("older")))
    flattened, whole = [], ingest.batch_rows
    monkeypatch.setattr(ingest, "batch_rows", lambda some: flattened.append(some) or whole(some))
    got = ingest.blocked_samples(lines, cohort.select(*COHORT_COLUMNS)).collect()
    assert sorted(map(tuple, got)) == [("changed", 1, 1, False), ("held", 1, 1, True)]
    assert {r["file_name"] for r in flattened[0].collect()} == {"held.vcf", "changed.vcf"}


def test_each_key_is_looked_up_in_a_column_of_its_own(spark):
    # Made-up fields: flags, repeats, missing and surplus values, and keys found in both fields.
    cases = [
        ("DP=1=2;dp=3;DB;AF=", "GT:DP:GQ", "0/1:9"), (".", "DP:DB", "7:8:9"), (None, "Gt", None), ("DB;GQ=a:b", None, "1"), (";=5;gq=4", "AF", ""),
    ]
    rows = spark.createDataFrame(cases, "info string, format string, sample string")
    keys = ["dp", "db", "gt", "gq", "af"]
    values = record_values(F.col("info"), F.col("format"), F.col("sample"), keys)
    found = rows.select(*[v.alias(k) for k, v in zip(keys, values)]).collect()
    assert [tuple(r) for r in found] == [
        ("1", None, "0/1", None, ""), ("7", "8", None, None, None), (None,) * 5, (None, None, None, "a:b", None), (None, None, None, "4", ""),
    ]
