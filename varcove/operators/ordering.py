"""Dense numbering inside groups without sending a group to one task.

``row_number()`` over a window partitioned by a group sorts each group on one
task, which fails when one group holds a large share of the data. Here rows
are range-partitioned and sorted on (group, order) across many tasks; each
row's number is its index inside its partition plus the count of rows of the
same group in earlier partitions, found from a small per-partition summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varcove.workspace import materialize

_ROW_MASK = (1 << 33) - 1


def number_within_groups(
    df: DataFrame, group: str, order: list[Column], name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``name``: 1, 2, ... per ``group`` in ``order`` (ties in any order).

    The range sort uses at least ``spark.sql.shuffle.partitions`` partitions,
    the size a cluster sets for its shuffles. The sorted rows, with their
    partition and row numbers, are written once to
    the shared folder, so both passes read the same numbering.
    """
    spark = df.sparkSession
    n = partitions or max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "200")),
    )
    keyed = df.withColumn("_grp", F.col(group))
    sorted_rows = (
        keyed.repartitionByRange(n, F.col("_grp").asc_nulls_first(), *order)
        .sortWithinPartitions(F.col("_grp").asc_nulls_first(), *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_MASK)))
    )
    sorted_rows = materialize(sorted_rows, "ranked")
    spans = sorted_rows.groupBy("_grp", "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.partitionBy("_grp").orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = spans.select(
        "_grp", "_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    joined = sorted_rows.join(
        offsets, [sorted_rows["_grp"].eqNullSafe(offsets["_grp"]),
                                      sorted_rows["_pid"] == offsets["_pid"]]
    )
    return joined.select(
        *[sorted_rows[c] for c in df.columns],
        (F.col("_offset") + sorted_rows["_row"] - F.col("_first") + 1).cast("bigint").alias(name),
    )


def running_total(df: DataFrame, groups: list[str], order: str, value: str, name: str) -> DataFrame:
    """``df`` plus ``name``: the sum of ``value`` over a group's rows up to this one by ``order``.

    ``order`` has no value twice in a group. A group may span many tasks: each one adds up the
    rows of its own range, and takes what earlier ranges of the group sum to from a
    table with a row for each range.
    """
    keys = [F.col(c).asc_nulls_first() for c in [*groups, order]]
    ranged = materialize(df.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()), "ranges")
    sums = ranged.groupBy(*groups, "_range").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*groups, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")).alias("s")
    own = F.sum(value).over(Window.partitionBy("_range", *groups).orderBy(order))
    r = ranged.withColumn("_own", own).alias("r")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in [*groups, "_range"]]
    return r.join(before, same).select(*[f"r.{c}" for c in df.columns], (F.col("_own") + F.col("_before")).alias(name))
