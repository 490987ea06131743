"""Streaming jobs over a folder of tables, each with its own checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varcove.plans.cohort import CohortTable
from varcove.workspace import new_database
from varcove.sources.tables import read_table
from varcove.streaming import landing


def landed_lines(tables_dir: str) -> str:
    """Where the lines table lies, as one file or as a folder of part files."""
    return f"{tables_dir.rstrip('/')}/vcf_lines.parquet*"


def run_stream_sample_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, folder = new_database(spark, "stream_counts")
    landing.stream_sample_counts(
        spark, landed_lines(tables_dir), f"{folder}/checkpoint", f"{folder}/counts"
    )
    return spark.read.parquet(f"{folder}/counts")


def run_daily_modified_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, folder = new_database(spark, "stream_daily")
    landing.stream_daily_partials(
        spark, landed_lines(tables_dir), f"{folder}/checkpoint", f"{folder}/partials"
    )
    partials = spark.read.parquet(f"{folder}/partials")
    landing.late_files(partials).write.parquet(f"{folder}/late_files")
    return landing.daily_counts(partials)


def run_stream_ingest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    database, folder = new_database(spark, "stream_ingest")
    cohort = CohortTable(spark, f"{database}.cohort")
    cohort.create_as(read_table(spark, tables_dir, "cohort_variants"))
    landing.stream_ingest(spark, landed_lines(tables_dir), f"{folder}/checkpoint", cohort)
    return cohort.read()
