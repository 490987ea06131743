"""Long stretches without heterozygous calls, and sites whose genotypes are out of proportion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varcove.functions.genotype import CHROM_ORDER, alleles, called_alleles, is_het
from varcove.functions.text import short_whole_number
from varcove.operators.ordering import running_total
from varcove.operators.sites import SITE

AUTOSOMES = CHROM_ORDER[:22]


def is_called_pair(gt: Column) -> Column:
    """Exactly two alleles, both called."""
    return F.coalesce((F.size(alleles(gt)) == 2) & (F.size(called_alleles(gt)) == 2), F.lit(False))


def runs_of_homozygosity(rows: DataFrame, min_positions: int = 10, min_length: int = 1_000_000) -> DataFrame:
    """Longest series of homozygous positions of a sample's chromosome without a heterozygous one between.

    Only calls of two alleles at a whole-number position count; a position is heterozygous
    if any of its rows is. All homozygous positions with equally many heterozygous ones before them
    make a run, so a chromosome may be spread over many tasks.
    """
    called = rows.where(is_called_pair(F.col("gt"))).withColumn("pos", short_whole_number(F.col("pos"))).where("pos IS NOT NULL")
    positions = called.groupBy("sample_id", "chrom", "pos").agg(F.max(is_het(F.col("gt")).cast("int")).alias("het"))
    counted = running_total(positions, ["sample_id", "chrom"], "pos", "het", "hets")
    runs = counted.where("het = 0").groupBy("sample_id", "chrom", "hets").agg(
        F.min("pos").alias("start_pos"), F.max("pos").alias("end_pos"), F.count(F.lit(1)).alias("n_positions")
    )
    length = F.col("end_pos") - F.col("start_pos") + 1
    long = runs.withColumn("length", length).where((F.col("length") >= min_length) & (F.col("n_positions") >= min_positions))
    return long.select("sample_id", "chrom", "start_pos", "end_pos", "length", "n_positions")


def exact_proportions_test(n_ref: Column, n_het: Column, n_hom: Column) -> Column:
    """The exact two-sided p-value of genotype counts under Hardy-Weinberg proportions.

    Given the allele counts, each possible number of heterozygotes has a probability, and
    neighbouring ones have a simple ratio. Starting from the observed number with a weight
    of 1, the ratios give all others; the p-value is the share of weights that are at most 1.
    """
    ref, het, hom = (c.cast("double") for c in (n_ref, n_het, n_hom))
    start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("all"), F.lit(0.0).alias("rare"))

    def walk(steps: Column, ratio) -> Column:
        def step(at, k):
            weight = at["weight"] * ratio(k.cast("double"))
            rare = F.when(weight <= 1 + 1e-9, weight).otherwise(0.0)
            return F.struct(weight.alias("weight"), (at["all"] + weight).alias("all"), (at["rare"] + rare).alias("rare"))

        return F.aggregate(steps, start, step)

    count = lambda n: F.when(n > 0, F.sequence(F.lit(1).cast("long"), n.cast("long"))).otherwise(F.array().cast("array<bigint>"))
    # The k-th step down turns two heterozygotes into one homozygote of either kind; a step up does the reverse.
    h = lambda k: het - 2 * (k - 1)
    down = walk(count(F.floor(n_het / 2)), lambda k: h(k) * (h(k) - 1) / (4 * (ref + k) * (hom + k)))
    up = walk(count(F.least(n_ref, n_hom)), lambda k: 4 * (ref - k + 1) * (hom - k + 1) / ((het + 2 * k) * (het + 2 * k - 1)))
    # One fold each: the two results are wrapped so that they are not computed again for each field.
    both = F.transform(F.array(F.struct(down.alias("down"), up.alias("up"))), lambda x: (
        (1 + x["down"]["rare"] + x["up"]["rare"]) / (1 + x["down"]["all"] + x["up"]["all"])
    ))
    return F.least(F.get(both, F.lit(0)), F.lit(1.0))


def hardy_weinberg_test(rows: DataFrame, chromosomes: list[str] = AUTOSOMES) -> DataFrame:
    """Genotype counts of every site with one alternate allele, and how likely they are by chance.

    Every sample of the table counts at each site: with the most alternate copies among its called
    rows, with none if it has no row there, and not at all if its rows are uncalled. Few samples
    differ from the reference at a site, so the others are counted by subtraction.
    """
    n_samples = rows.select("sample_id").distinct().count()
    tested = rows.where(F.col("chrom").isin(chromosomes) & ~F.coalesce(F.col("alt").contains(","), F.lit(False)))
    copies = F.when(is_called_pair(F.col("gt")), F.size(F.filter(called_alleles(F.col("gt")), lambda a: a != "0")))
    per_sample = tested.groupBy(*SITE, "sample_id").agg(F.max(copies).alias("copies"))
    having = lambda n: F.count(F.when(F.col("copies") == n, 1))
    counts = per_sample.groupBy(*SITE).agg(
        having(1).alias("n_het"), having(2).alias("n_hom"), F.count(F.when(F.col("copies").isNull(), 1)).alias("_left_out")
    ).withColumn("n_ref", n_samples - F.col("_left_out") - F.col("n_het") - F.col("n_hom"))
    p_value = exact_proportions_test(F.col("n_ref"), F.col("n_het"), F.col("n_hom"))
    return counts.select(*SITE, "n_ref", "n_het", "n_hom", p_value.alias("p_value"))
