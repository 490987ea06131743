"""Jobs over a folder of landed VCF lines (``vcf_lines.parquet``).

Each ``run_*`` function takes the session and the folder holding the tables
and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varcove.operators import checks, files, flatten, models
from varcove.plans import ingest
from varcove.workspace import new_run_folder
from varcove.schema import COHORT_KEYS
from varcove.sources.tables import read_table
from varcove.sources.vcf import scan_lines, split_vcf_records


def lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vcf_lines")


def run_scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_lines(lines_of(spark, tables_dir))


def run_split_vcf_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_vcf_records(lines_of(spark, tables_dir))


def run_explode_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.explode_attributes(lines_of(spark, tables_dir))


def run_discover_attribute_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.discover_attribute_keys(lines_of(spark, tables_dir))


def run_vcf_to_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.vcf_to_wide(lines_of(spark, tables_dir), COHORT_KEYS)


def run_line_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.line_class_counts(lines_of(spark, tables_dir))


def run_header_sample_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.header_sample_mismatch(lines_of(spark, tables_dir))


def run_normalize_header_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.normalize_header_names(lines_of(spark, tables_dir))


def run_sample_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.sample_file_manifest(lines_of(spark, tables_dir))


def run_sample_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.sample_id_collisions(lines_of(spark, tables_dir))


def run_late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.late_file_report(lines_of(spark, tables_dir))


def run_validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problem records, written to a quarantine table folder and read back."""
    folder = new_run_folder(spark, "quarantine")
    checks.validate_records(lines_of(spark, tables_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def run_duplicate_site_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.duplicate_site_records(lines_of(spark, tables_dir))


def run_conflicting_attribute_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.conflicting_attribute_values(lines_of(spark, tables_dir))


def run_ingest_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_batch_counts(lines_of(spark, tables_dir))


def run_genotype_quality_recalibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.genotype_quality_recalibration(lines_of(spark, tables_dir))


def run_header_definition_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.header_definition_conflicts(lines_of(spark, tables_dir))
