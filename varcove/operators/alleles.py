"""Alternate alleles one by one, in their shortest form, and who else carries them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varcove.functions.genotype import alleles
from varcove.functions.text import short_whole_number
from varcove.operators.merge import sample_ids

ALLELE = ["chrom", "pos", "ref", "alt"]
_BASES = "^[ACGTNacgtn]+$"


def shared_start(a: Column, b: Column) -> Column:
    """How many letters two texts have in common at their start, leaving each at least one."""
    letters = lambda text: F.split(text, "")
    differ = F.array_position(F.zip_with(letters(a), letters(b), lambda x, y: ~x.eqNullSafe(y)), True)
    shorter = F.least(F.length(a), F.length(b))
    return F.least(F.when(differ > 0, differ - 1).otherwise(shorter), shorter - 1).cast("int")


def normalize_alleles(rows: DataFrame) -> DataFrame:
    """One row per row and alternate allele, shortened, with its copies and read depth.

    ``alt`` is split on commas; ``allele_no`` counts its items from 1, and missing ones ('',
    '.') give no row but keep their number. Where both alleles are bases, what they share at
    their end is cut off, then what they share at their start, and ``pos`` moves along. So
    one change has one form, however its caller padded it. Symbolic alleles stay as written.
    ``allele_copies`` counts the genotype's alleles with this number; ``allele_depth`` is the
    allele's item in ``ad``.
    """
    item = F.col("_alt")
    split = rows.select(
        "sample_id", "chrom", short_whole_number(F.col("pos")).alias("_pos"), "id", "ref", "filter", "gt", "ad",
        F.posexplode(F.split("alt", ",", -1)).alias("_at", "_alt"),
    ).where(~item.isin("", ".")).withColumn("allele_no", (F.col("_at") + 1).cast("int"))
    bases = F.coalesce(F.col("ref").rlike(_BASES) & item.rlike(_BASES), F.lit(False))
    written = split.withColumn("_bases", bases).withColumns({
        "_ref": F.when(F.col("_bases"), F.upper("ref")).otherwise(F.col("ref")), "_alt": F.when(F.col("_bases"), F.upper(item)).otherwise(item),
    })
    # Most alleles are single letters, which nothing can be cut from.
    longer = F.col("_bases") & (F.length("_ref") > 1) & (F.length("_alt") > 1)
    ended = written.withColumn("_cut", F.when(longer, shared_start(F.reverse("_ref"), F.reverse("_alt"))).otherwise(0)).withColumns({
        c: F.expr(f"substring({c}, 1, length({c}) - _cut)") for c in ("_ref", "_alt")
    })
    begun = ended.withColumn("_cut", F.when(longer, shared_start(F.col("_ref"), F.col("_alt"))).otherwise(0))
    copies = F.size(F.filter(alleles(F.col("gt")), lambda a: a == F.col("allele_no").cast("string")))
    return begun.select(
        "sample_id", "chrom", (F.col("_pos") + F.col("_cut")).alias("pos"), "id",
        F.expr("substring(_ref, _cut + 1)").alias("ref"), F.expr("substring(_alt, _cut + 1)").alias("alt"), "filter", "allele_no",
        F.when(F.col("gt").isNull(), 0).otherwise(copies).cast("int").alias("allele_copies"),
        short_whole_number(F.get(F.split("ad", ",", -1), F.col("allele_no"))).alias("allele_depth"),
    )


def carried_alleles(rows: DataFrame) -> DataFrame:
    """Distinct (sample_id, chrom, pos, ref, alt) of the alleles that a sample's genotype holds."""
    held = normalize_alleles(rows).where((F.col("allele_copies") > 0) & F.col("pos").isNotNull())
    return held.select("sample_id", *ALLELE).distinct()


def annotate_batch_frequency(batch: DataFrame, cohort: DataFrame) -> DataFrame:
    """For every allele that a sample of ``batch`` carries, how many other cohort samples do.

    Carriers are counted once per allele; where the row's own sample is among them it is taken
    off again, so no row is joined with all carriers of its allele. ``n_others`` counts the
    cohort's samples without the row's own.
    """
    known = carried_alleles(cohort)
    totals = known.groupBy(*ALLELE).agg(F.count(F.lit(1)).alias("_carriers"))
    own = carried_alleles(batch).withColumn("_new", F.lit(1)).unionByName(known.withColumn("_new", F.lit(0)))
    own = own.groupBy("sample_id", *ALLELE).agg(F.max("_new").alias("_new"), F.min("_new").alias("_only_new")).where("_new = 1")
    held = sample_ids(cohort)
    n_samples = held.count()
    b, t, s = own.alias("b"), totals.alias("t"), held.withColumn("_in_cohort", F.lit(1)).alias("s")
    same_allele = [F.col(f"b.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ALLELE]
    joined = b.join(t, same_allele, "left").join(s, F.col("b.sample_id") == F.col("s.sample_id"), "left")
    counted = joined.select(
        "b.sample_id", *[f"b.{c}" for c in ALLELE],
        (F.coalesce("_carriers", F.lit(0)) - (1 - F.col("_only_new"))).cast("bigint").alias("n_carriers"),
        (F.lit(n_samples) - F.coalesce("_in_cohort", F.lit(0))).cast("bigint").alias("n_others"),
    )
    return counted.withColumn("carrier_share", F.when(F.col("n_others") > 0, F.col("n_carriers") / F.col("n_others")))
