"""Per-sample merge logic: which rows of a batch a cohort would take."""

from __future__ import annotations

from pyspark.sql import DataFrame

def sample_ids(df: DataFrame, key: str = "sample_id") -> DataFrame:
    """The distinct sample ids of a table (one column, ``key``)."""
    return df.select(key).distinct()


def anti_join_new_samples(
    source: DataFrame, target: DataFrame, key: str = "sample_id"
) -> DataFrame:
    """Source rows, repeats kept, whose sample id appears nowhere in ``target``.

    One target row blocks the whole sample, whatever its sites; ids compare
    exactly (case and spaces count).
    """
    return source.join(sample_ids(target, key), key, "left_anti")


def rows_of_samples(rows: DataFrame, ids: DataFrame, key: str = "sample_id") -> DataFrame:
    """Rows whose sample id is one of ``ids`` (a semi join)."""
    return rows.join(ids.select(key), key, "left_semi")
