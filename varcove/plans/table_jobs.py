"""Jobs that write tables or files, each in a new database and folder of its own.

Every run works in a fresh database (with its own location under the shared
checkpoint folder), loads the given tables there, performs the maintenance
step and returns what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varcove.functions.text import plain_long
from varcove.operators import compare, sites
from varcove.operators.conform import conform_to_cohort
from varcove.operators.flatten import pivot_attributes, vcf_to_wide
from varcove.operators.merge import anti_join_new_samples, rows_of_samples
from varcove.operators.reports import count_by_sample
from varcove.plans import exports, ingest, sample_vcfs, staged as staged_plan
from varcove.plans.cohort import CohortTable
from varcove.workspace import new_database
from varcove.schema import COHORT_COLUMNS, COHORT_KEYS
from varcove.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def _cohort_loaded(spark: SparkSession, tables_dir: str, label: str) -> tuple[CohortTable, str, str]:
    """A new database holding a cohort table loaded from ``cohort_variants``."""
    database, folder = new_database(spark, label)
    table = CohortTable(spark, f"{database}.cohort")
    table.create_as(read_table(spark, tables_dir, "cohort_variants"))
    return table, database, folder


def run_anti_join_new_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    staging, cohort = _tables(spark, tables_dir, "staging_wide", "cohort_variants")
    return anti_join_new_samples(staging, cohort)


def run_conform_to_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_to_cohort(read_table(spark, tables_dir, "staging_wide"))


def run_staging_table_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_plan.staging_names(read_table(spark, tables_dir, "staging_wide"))


def run_create_cohort_from_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    database, _ = new_database(spark, "create")
    table = CohortTable(spark, f"{database}.cohort")
    table.create_as(conform_to_cohort(read_table(spark, tables_dir, "staging_wide")))
    return table.read()


def run_clear_cohort_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, _, _ = _cohort_loaded(spark, tables_dir, "clear")
    table.clear()
    return table.read()


def run_delete_sample(spark: SparkSession, tables_dir: str, sample_id: str) -> DataFrame:
    table, _, _ = _cohort_loaded(spark, tables_dir, "delete")
    table.delete_sample(sample_id)
    return table.read()


def run_dedupe_cohort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite, sample by sample, only the samples that hold repeated rows."""
    table, _, _ = _cohort_loaded(spark, tables_dir, "dedupe")
    table.dedupe()
    return table.read()


def run_drop_staging_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    database, _ = new_database(spark, "drop")
    CohortTable(spark, f"{database}.cohort").create()
    staged_plan.stage_samples(spark, read_table(spark, tables_dir, "staging_wide"), database)
    staged_plan.drop_staging_tables(spark, database)
    remaining = spark.sql(f"SHOW TABLES IN `{database}`").where(~F.col("isTemporary"))
    return remaining.select(F.col("tableName").alias("table_name"))


def run_ingest_vcf_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, _, _ = _cohort_loaded(spark, tables_dir, "ingest")
    ingest.ingest_vcf(read_table(spark, tables_dir, "vcf_lines"), table)
    return table.read()


def run_replace_samples_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, _, _ = _cohort_loaded(spark, tables_dir, "replace")
    ingest.replace_samples_from_batch(read_table(spark, tables_dir, "vcf_lines"), table)
    return table.read()


def run_blocked_samples_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, cohort = _tables(spark, tables_dir, "vcf_lines", "cohort_variants")
    return ingest.blocked_samples(lines, cohort)


def run_staged_vs_cohort_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    staging, cohort = _tables(spark, tables_dir, "staging_wide", "cohort_variants")
    return compare.staged_vs_cohort_diff(conform_to_cohort(staging), cohort)


def run_long_to_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, _, _ = _cohort_loaded(spark, tables_dir, "long")
    long = read_table(spark, tables_dir, "variant_attributes")
    loaded = table.merge_new_samples(conform_to_cohort(pivot_attributes(long, COHORT_KEYS)), load_id="long")
    table.keep_report(count_by_sample(rows_of_samples(table.read(), loaded)), "long")
    return table.read()


def _staged_load(spark: SparkSession, tables_dir: str) -> tuple[CohortTable, DataFrame, str]:
    table, database, folder = _cohort_loaded(spark, tables_dir, "staged")
    report = staged_plan.load_staged_samples(
        spark, read_table(spark, tables_dir, "staging_wide"), table, database
    )
    report.write.parquet(f"{folder}/load_report")
    return table, spark.read.parquet(f"{folder}/load_report"), database


def run_load_staged_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, _, _ = _staged_load(spark, tables_dir)
    return table.read()


def run_load_staged_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, report, _ = _staged_load(spark, tables_dir)
    return report


def _reload(spark: SparkSession, tables_dir: str, sample_id: str) -> tuple[CohortTable, DataFrame]:
    table, _, folder = _cohort_loaded(spark, tables_dir, "reload")
    staging = read_table(spark, tables_dir, "staging_wide")
    staged_plan.reload_sample(spark, staging, table, sample_id).write.parquet(f"{folder}/report")
    return table, spark.read.parquet(f"{folder}/report")


def run_reload_sample(spark: SparkSession, tables_dir: str, sample_id: str) -> DataFrame:
    table, _ = _reload(spark, tables_dir, sample_id)
    return table.read()


def run_reload_sample_counts(spark: SparkSession, tables_dir: str, sample_id: str) -> DataFrame:
    _, report = _reload(spark, tables_dir, sample_id)
    return report


def run_replace_staged_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, _, _ = _cohort_loaded(spark, tables_dir, "restage")
    staged_plan.replace_staged_samples(read_table(spark, tables_dir, "staging_wide"), table)
    return table.read()


def run_export_wide_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, folder = new_database(spark, "tsv")
    wide = vcf_to_wide(read_table(spark, tables_dir, "vcf_lines"), COHORT_KEYS)
    exports.write_per_sample_tsv(wide, f"{folder}/wide_tsv")
    return exports.read_per_sample_tsv(spark, f"{folder}/wide_tsv", COHORT_COLUMNS)


def run_export_wide_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, folder = new_database(spark, "parquet")
    wide = vcf_to_wide(read_table(spark, tables_dir, "vcf_lines"), COHORT_KEYS)
    exports.write_per_sample_parquet(wide, f"{folder}/wide_parquet")
    return exports.read_per_sample_parquet(spark, f"{folder}/wide_parquet", COHORT_COLUMNS)


def run_write_clean_vcf_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, folder = new_database(spark, "text")
    exports.write_clean_vcf_text(read_table(spark, tables_dir, "vcf_lines"), f"{folder}/vcf_text")
    return exports.read_clean_vcf_text(spark, f"{folder}/vcf_text")


def run_sorted_sample_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, folder = new_database(spark, "sorted")
    rows = read_table(spark, tables_dir, "cohort_variants")
    return exports.sorted_sample_export(spark, rows, f"{folder}/sorted")


def run_export_sample_vcfs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sample of the cohort as a VCF file of its own; the records read back."""
    _, folder = new_database(spark, "vcfs")
    sample_vcfs.write_sample_vcfs(read_table(spark, tables_dir, "cohort_variants"), f"{folder}/vcfs")
    return sample_vcfs.read_sample_vcfs(spark, f"{folder}/vcfs")


def run_restage_exported_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two exports in turn, each staged again from its folders; all staged rows afterwards."""
    database, folder = new_database(spark, "restage")
    for table in _tables(spark, tables_dir, "cohort_variants", "staging_wide"):
        staged_plan.restage_exports(spark, table, f"{folder}/export", database)
    rows = staged_plan.all_staged_rows(spark, database)
    return rows.select(*COHORT_COLUMNS, *[c for c in rows.columns if c not in COHORT_COLUMNS])


def run_build_joint_callset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joint call set as a table sorted by place, so a region's query skips most of its files."""
    database, _ = new_database(spark, "joint")
    calls = sites.joint_callset(read_table(spark, tables_dir, "cohort_variants"))
    place = [F.col("chrom"), plain_long(F.col("pos"))]
    calls.repartitionByRange(*place).sortWithinPartitions(*place).write.format("parquet").saveAsTable(f"{database}.callset")
    return spark.table(f"{database}.callset")
