"""Mixing sources to target weights, by thresholds on a hash of each document.

Every source gets a budget of words (or tokens). Documents are ordered by a hash of
their id, and a source takes those below a threshold. The threshold is read off a
histogram of sizes over hash ranges; only the range in which a budget runs out is
looked at again, in finer ranges. So nothing is sorted, a larger budget takes all that
a smaller one takes, and reruns take the same documents.

Documents are taken whole. Where the next one is larger than what is left of the budget,
the rest is filled from later documents that are small enough, in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varcove.llm.words import words
from varcove.sources.tables import read_table
from varcove.workspace import materialize

RANGES = 4096
TOP = 1 << 62


def shared_targets(sizes: DataFrame, share: float, most_copies: float) -> DataFrame:
    """Adds ``target`` to the columns source, source_size and weight.

    The targets sum to ``share`` times all sizes and are dealt by weight. No source gets more
    than ``most_copies`` times its size; what is above goes to the others by weight, until
    none is above. The table has one row for each source, so one task can order them.
    """
    every = Window.partitionBy()
    limit = F.col("source_size") * F.lit(float(most_copies))
    # The source with the lowest limit for its weight reaches it first.
    filled = Window.orderBy(F.col("_limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("_limit").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    shares = sizes.withColumn("_limit", limit).withColumn("_budget", share * F.sum("source_size").over(every)).withColumn(
        "_level", (F.col("_budget") - before) / open_weight
    )
    # Sources below the first that keeps under its limit are full; the others share that one's level.
    level = F.min(F.when(F.col("_level") * F.col("weight") <= F.col("_limit"), F.struct(F.col("_limit") / F.col("weight"), "_level"))).over(every)
    target = F.coalesce(F.least(level["_level"] * F.col("weight"), F.col("_limit")), F.col("_limit"))
    return shares.select("source", "source_size", "weight", target.alias("target"))


def _narrowed(rows: DataFrame, state: DataFrame, near: float) -> DataFrame:
    """One look at the hash range that each source has open: take what fits, keep where it ends."""
    step = F.ceil((F.col("to") - F.col("from")) / RANGES).cast("long")
    ranged = state.where("NOT done").withColumn("step", step)
    r, s = rows.alias("r"), ranged.alias("s")
    inside = (F.col("hash") >= F.col("from")) & (F.col("hash") < F.col("to")) & (F.col("size") <= F.col("most"))
    cells = r.join(s, F.col("r.source").eqNullSafe(F.col("s.source"))).where(inside).groupBy(
        F.col("s.source").alias("source"), "left", F.expr("(hash - from) div step").alias("cell")
    ).agg(F.sum("size").alias("size"), F.min("hash").alias("first"), F.max("hash").alias("last"))
    upto = cells.withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("cell")))
    ends = upto.groupBy("source").agg(
        F.max("upto").alias("all"),
        F.min(F.when(F.col("upto") > F.col("left"), F.struct("cell", (F.col("upto") - F.col("size")).alias("before"), "first", "last"))).alias("end"),
    ).alias("e")
    joined = s.join(ends, F.col("s.source").eqNullSafe(F.col("e.source")), "left")
    fits = F.col("end").isNull()
    alone = F.col("end.first") == F.col("end.last")
    cut = F.when(fits, F.col("to")).when(alone, F.col("end.first")).otherwise(F.col("from") + F.col("end.cell") * F.col("step"))
    left = F.col("left") - F.when(fits, F.coalesce("all", F.lit(0))).otherwise(F.col("end.before"))
    moved = joined.select(
        "s.source", "target", "source_size", "copies", left.alias("left"),
        F.when(alone, cut + 1).otherwise(cut).alias("from"),
        F.when(alone, F.lit(TOP)).otherwise(cut + F.col("step")).alias("to"),
        F.when(alone, left).otherwise(F.col("most")).alias("most"),
        F.concat("taken", F.array(F.struct("from", cut.alias("to"), "most"))).alias("taken"),
        (fits | (left <= near * F.col("target"))).alias("done"),
    )
    return state.where("done").unionByName(moved)


def mix_sources(
    docs: DataFrame, targets: DataFrame, near: float = 0.001,
    id_col: str = "doc_id", source_col: str = "source", size_col: str = "size",
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``: how often the mix takes a document.

    ``targets`` has one row for each source: source, source_size, target. A source whose
    target exceeds its size takes every document as often as it fits, and some once more.
    It falls short of its target by at most the share ``near``, or by less than the
    smallest document not taken. Sizes are whole numbers; null counts as 0. A null source
    is a source of its own. Rows that share an id and a size are taken or left
    together, and so are rows without an id. Sources without a target are not taken; their
    new columns are 0 copies and nulls. Columns of ``docs`` with a result's name are
    replaced. An empty table gives an empty result.
    """
    size = F.coalesce(F.col(f"`{size_col}`").cast("long"), F.lit(0))
    key = F.shiftrightunsigned(F.xxhash64(F.col(f"`{id_col}`"), size), 2)
    rows = docs.select(F.col(f"`{source_col}`").alias("source"), size.alias("size"), key.alias("hash")).where("size > 0")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    nothing = F.array().cast("array<struct<from: bigint, to: bigint, most: bigint>>")
    state = targets.withColumn("copies", whole).select(
        "source", "target", "source_size", "copies",
        F.floor(F.col("target") - F.col("copies") * F.col("source_size")).alias("left"),
        F.lit(0).cast("long").alias("from"), F.lit(TOP).alias("to"), F.lit(TOP).alias("most"), nothing.alias("taken"),
    ).withColumn("done", F.col("left") <= 0)
    state = materialize(state, "mix")
    while not state.where("NOT done").isEmpty():
        state = materialize(_narrowed(rows, state, near), "mix")
    results = ["source_size", "target", "copies"]
    kept = [c for c in docs.columns if c.lower() not in results]
    row = F.struct(F.lit(0), *[F.col(f"`{c}`") for c in kept]).alias("row")
    d, s = docs.select(row, F.col(f"`{source_col}`").alias("source"), key.alias("hash"), size.alias("size")).alias("d"), state.alias("s")
    met = d.join(s, F.col("d.source").eqNullSafe(F.col("s.source")), "left")
    once_more = F.exists("s.taken", lambda t: (F.col("d.hash") >= t["from"]) & (F.col("d.hash") < t["to"]) & (F.col("d.size") <= t["most"]))
    copies = F.coalesce(F.col("s.copies") + once_more.cast("int"), F.lit(0)).cast("int")
    return met.select(*[F.col(f"row.`{c}`") for c in kept], "s.source_size", "s.target", copies.alias("copies"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row for every copy that a mix takes."""
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all ``documents`` to one and a half times their words, taking none more than twice.

    Sources in the order of their names weigh 5, 2, 1, 5, 2, 1 and so on.
    """
    docs = read_table(spark, tables_dir, "documents")
    sized = materialize(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")), "sizes")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0)), place % 3)
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    targets = materialize(shared_targets(sizes, 1.5, 2), "targets")
    mixed = mix_sources(sized, targets)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
