"""Comparing a batch or staged rows with the cohort, and exact duplicates.

Rows are compared over all cohort columns with null-safe equality, after
grouping each side to (distinct row, count), so repeated rows are compared by
count rather than joined pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varcove.operators.merge import rows_of_samples, sample_ids
from varcove.schema import COHORT_COLUMNS


def _row_counts(rows: DataFrame, name: str, columns: list[str]) -> DataFrame:
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def _full_compare(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Every distinct row's sample and how often each side holds the row."""
    both = left.select(*columns, F.lit(1).alias("_left")).unionByName(right.select(*columns, F.lit(0).alias("_left")))
    return both.groupBy(*columns).agg(
        F.sum("_left").alias("n_left"), F.sum(1 - F.col("_left")).alias("n_right")
    ).select("sample_id", "n_left", "n_right")


def shared_samples(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sample ids present (exactly) on both sides."""
    return sample_ids(left).join(sample_ids(right), "sample_id", "inner")


def blocked_samples_report(
    batch: DataFrame, cohort: DataFrame, columns: list[str] = COHORT_COLUMNS
) -> DataFrame:
    """Batch samples the cohort already holds, row counts and whether equal.

    ``same_content`` is true when the two sides hold the same rows the same
    number of times (multiset equality over all columns).
    """
    cmp = _full_compare(batch, cohort, columns).where("sample_id IS NOT NULL")
    per_sample = cmp.groupBy("sample_id").agg(
        F.sum("n_left").cast("bigint").alias("batch_rows"),
        F.sum("n_right").cast("bigint").alias("cohort_rows"),
        F.bool_and(F.col("n_left") == F.col("n_right")).alias("same_content"),
    )
    return per_sample.where("batch_rows > 0 AND cohort_rows > 0")


def staged_vs_cohort_diff(
    staged: DataFrame, cohort: DataFrame, columns: list[str] = COHORT_COLUMNS
) -> DataFrame:
    """Per shared sample: distinct rows only staged, only in the cohort, in both."""
    both = shared_samples(staged, cohort)
    cmp = _full_compare(
        rows_of_samples(staged, both), rows_of_samples(cohort, both), columns
    )
    return cmp.groupBy("sample_id").agg(
        F.count(F.when((F.col("n_left") > 0) & (F.col("n_right") == 0), 1)).alias("only_staged"),
        F.count(F.when((F.col("n_left") == 0) & (F.col("n_right") > 0), 1)).alias("only_cohort"),
        F.count(F.when((F.col("n_left") > 0) & (F.col("n_right") > 0), 1)).alias("in_both"),
    )


def samples_with_repeats(rows: DataFrame, columns: list[str] = COHORT_COLUMNS) -> DataFrame:
    """Sample ids holding at least one exactly repeated row."""
    return (
        _row_counts(rows, "n", columns)
        .where("n > 1")
        .select("sample_id")
        .distinct()
    )
