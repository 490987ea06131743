"""Deletions that samples report with slightly different ends, recognised as one event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varcove.operators.alleles import carried_alleles
from varcove.operators.components import connected_components
from varcove.workspace import materialize


def deletion_calls(rows: DataFrame) -> DataFrame:
    """``sample_id``, ``chrom``, ``start_pos`` and ``end_pos`` of the bases that carried deletions remove."""
    cut = F.col("ref").rlike("^[ACGTN]{2,}$") & (F.col("alt") == F.substring("ref", 1, 1))
    return carried_alleles(rows).where(cut).select(
        "sample_id", "chrom", (F.col("pos") + 1).alias("start_pos"), (F.col("pos") + F.length("ref") - 1).alias("end_pos")
    ).distinct()


def matching_deletions(deletions: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of deletions that share at least half of the bases of each.

    Their lengths differ by a factor of two at most. So deletions are sorted into classes of
    doubling length, each class cuts a chromosome into bins of its own length, and a deletion
    looks only into the few bins of its class and the next where a match can start.
    """
    length = F.col("end_pos") - F.col("start_pos") + 1
    sized = deletions.withColumn("length", length).withColumn("size_class", F.floor(F.log2("length") + 1e-12).cast("int"))
    width = lambda c: F.expr(f"shiftleft(1L, {c})")
    held = sized.withColumn("bin", F.floor(F.col("start_pos") / width("size_class"))).alias("b")
    asked = sized.withColumn("into", F.explode(F.array("size_class", F.col("size_class") + 1))).withColumn("bin", F.explode(F.sequence(
        F.floor((F.col("start_pos") - width("into")) / width("into")), F.floor((F.col("start_pos") + F.col("length")) / width("into"))
    ))).alias("a")
    shared = F.least("a.end_pos", "b.end_pos") - F.greatest("a.start_pos", "b.start_pos") + 1
    once = (F.col("a.size_class") < F.col("b.size_class")) | (F.col("a.deletion") < F.col("b.deletion"))
    return asked.join(held, [
        F.col("a.chrom").eqNullSafe(F.col("b.chrom")), F.col("a.into") == F.col("b.size_class"), F.col("a.bin") == F.col("b.bin"),
        once, 2 * shared >= F.greatest("a.length", "b.length"),
    ]).select(F.col("a.deletion").alias("a"), F.col("b.deletion").alias("b"))


def merge_deletion_calls(rows: DataFrame) -> DataFrame:
    """One row per deletion, with its event's place and the samples that carry either.

    An event is a group of deletions linked by matches, directly or through others. Its place
    is that of its first member. Calls that agree are one deletion before any are compared.
    """
    calls = materialize(deletion_calls(rows), "deletion-calls")
    place = ["chrom", "start_pos", "end_pos"]
    deletions = materialize(
        calls.groupBy(*place).agg(F.count(F.lit(1)).alias("n_samples")).withColumn("deletion", F.monotonically_increasing_id()), "deletions"
    )
    groups = connected_components(matching_deletions(deletions), "a", "b")
    members = deletions.join(groups.withColumnRenamed("vertex", "deletion"), "deletion", "left").withColumn(
        "event", F.coalesce("component", "deletion")
    )
    members = materialize(members.drop("component"), "events")
    m, c = members.alias("m"), calls.alias("c")
    same = [F.col(f"m.{x}").eqNullSafe(F.col(f"c.{x}")) for x in place]
    carriers = c.join(m, same).select("event", "sample_id").distinct().groupBy("event").agg(F.count(F.lit(1)).alias("event_samples"))
    first = members.groupBy("event").agg(F.min(F.struct("start_pos", "end_pos")).alias("first"))
    return members.join(first, "event").join(carriers, "event").select(
        *place, "n_samples", F.col("first.start_pos").alias("event_start"), F.col("first.end_pos").alias("event_end"), "event_samples"
    )
