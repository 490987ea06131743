"""Per-sample statistics of cohort rows.

Each is one grouped aggregation over built-in expressions; Spark combines
partial results on the map side, so a sample holding a large share of the rows
never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varcove.functions.genotype import (
    is_het,
    is_hom_alt,
    is_missing_call,
    substitution_class,
    variant_type,
)
from varcove.functions.text import plain_int, plain_long, plain_number, trimmed_or_null

_MEGABASE = 1_000_000


def _count(cond=None):
    return F.count(F.lit(1)) if cond is None else F.count(F.when(cond, 1))


def _ratio(num: str, den: str) -> F.Column:
    return F.when(F.col(den) != 0, F.col(num) / F.col(den))


def variants_per_chrom(rows: DataFrame) -> DataFrame:
    """Rows per sample and chromosome, names as written."""
    return rows.groupBy("sample_id", "chrom").agg(_count().alias("cnt"))


def genotype_counts(rows: DataFrame) -> DataFrame:
    """Rows per sample and genotype text (null is its own group)."""
    return rows.groupBy("sample_id", "gt").agg(_count().alias("cnt"))


def filter_pass_rate(rows: DataFrame) -> DataFrame:
    """Share of each sample's rows whose filter is exactly 'PASS'."""
    return (
        rows.groupBy("sample_id")
        .agg(_count().alias("n_rows"), _count(F.col("filter") == "PASS").alias("n_pass"))
        .withColumn("pass_fraction", F.col("n_pass") / F.col("n_rows"))
    )


def known_variant_fraction(rows: DataFrame) -> DataFrame:
    """Share of each sample's rows carrying a known-variant id (not null or '.')."""
    known = F.trim(F.col("id")).isNotNull() & (F.trim(F.col("id")) != ".")
    return (
        rows.groupBy("sample_id")
        .agg(_count().alias("n_rows"), _count(known).alias("n_known"))
        .withColumn("known_fraction", F.col("n_known") / F.col("n_rows"))
    )


def variant_type_counts(rows: DataFrame) -> DataFrame:
    """Rows per sample and variant kind."""
    kind = variant_type(F.col("ref"), F.col("alt"))
    return rows.groupBy("sample_id", kind.alias("variant_type")).agg(_count().alias("cnt"))


def titv_ratio(rows: DataFrame) -> DataFrame:
    """Transitions, transversions and their ratio per sample."""
    cls = substitution_class(F.col("ref"), F.col("alt"))
    return (
        rows.where(cls.isNotNull())
        .groupBy("sample_id")
        .agg(_count(cls == "ti").alias("n_ti"), _count(cls == "tv").alias("n_tv"))
        .withColumn("titv", _ratio("n_ti", "n_tv"))
    )


def heterozygosity_ratio(rows: DataFrame) -> DataFrame:
    """Heterozygous and homozygous-alternate calls and their ratio per sample."""
    gt = F.col("gt")
    return (
        rows.groupBy("sample_id")
        .agg(_count(is_het(gt)).alias("n_het"), _count(is_hom_alt(gt)).alias("n_hom_alt"))
        .withColumn("het_hom_ratio", _ratio("n_het", "n_hom_alt"))
    )


def missing_genotype_rate(rows: DataFrame) -> DataFrame:
    """Share of each sample's rows whose genotype is missing."""
    return (
        rows.groupBy("sample_id")
        .agg(_count().alias("n_rows"), _count(is_missing_call(F.col("gt"))).alias("n_missing"))
        .withColumn("missing_rate", F.col("n_missing") / F.col("n_rows"))
    )


def depth_histogram(rows: DataFrame, bin_width: int = 10) -> DataFrame:
    """Rows per sample and depth bin of ``bin_width``; missing depth in a null bin."""
    dp = plain_int(F.col("dp"))
    bin_start = (F.floor(dp / bin_width) * bin_width).cast("int")
    return rows.groupBy("sample_id", bin_start.alias("bin_start")).agg(_count().alias("cnt"))


def sample_quality_summary(rows: DataFrame) -> DataFrame:
    """Per sample: rows, mean numeric qual, mean integer dp, position range."""
    pos = plain_long(F.col("pos"))
    return rows.groupBy("sample_id").agg(
        _count().alias("n_rows"),
        F.avg(plain_number(F.col("qual"))).alias("mean_qual"),
        F.avg(plain_long(F.col("dp"))).alias("mean_dp"),
        F.min(pos).alias("min_pos"),
        F.max(pos).alias("max_pos"),
    )


def window_counts(rows: DataFrame, width: int = _MEGABASE) -> DataFrame:
    """Rows per sample, chromosome and ``width``-base window (1-based starts)."""
    pos = plain_long(F.col("pos"))
    start = (F.floor((pos - 1) / width) * width + 1).cast("bigint")
    return (
        rows.where(pos >= 1)
        .groupBy("sample_id", "chrom", start.alias("window_start"))
        .agg(_count().alias("cnt"))
    )


def phase_set_summary(rows: DataFrame) -> DataFrame:
    """Per sample, chromosome and phase set: rows, position span, phased calls."""
    ps = trimmed_or_null(F.col("ps"))
    pos = plain_long(F.col("pos"))
    return (
        rows.where(ps.isNotNull())
        .groupBy("sample_id", "chrom", ps.alias("ps"))
        .agg(
            _count().alias("n_rows"),
            F.min(pos).alias("min_pos"),
            F.max(pos).alias("max_pos"),
            _count(F.col("gt").contains("|")).alias("n_phased"),
        )
    )


def typed_cohort_view(rows: DataFrame) -> DataFrame:
    """Cohort rows with numeric fields as numbers; unreadable numbers are null."""
    c = F.col
    return rows.select(
        "sample_id", "chrom", plain_long(c("pos")).alias("pos"), "id", "ref", "alt",
        plain_number(c("qual")).alias("qual"), "filter", "gt",
        plain_int(c("dp")).alias("dp"), plain_int(c("gq")).alias("gq"),
        plain_number(c("mq")).alias("mq"), plain_number(c("qd")).alias("qd"),
        plain_number(c("fs")).alias("fs"), plain_number(c("sor")).alias("sor"),
        plain_number(c("af")).alias("af"),
    )


def region_query(rows: DataFrame, chrom: str, start: int, end: int) -> DataFrame:
    """Rows on ``chrom`` whose integer position lies in [start, end]."""
    pos = plain_long(F.col("pos"))
    return rows.where((F.col("chrom") == chrom) & pos.between(start, end))


def lookup_by_variant_id(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose id equals one of ``ids.id`` exactly (a size-checked semi join)."""
    wanted = ids.select("id").where(F.col("id").isNotNull() & (F.col("id") != ".")).distinct()
    return rows.join(wanted, "id", "left_semi").select(*rows.columns)


def approx_depth_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of integer depth per sample.

    ``percentile_approx`` keeps a bounded sketch per sample and merges partial
    sketches, so a deep sample costs no more memory than a shallow one; its
    rank error is at most n / ``accuracy``.
    """
    dp = plain_int(F.col("dp"))
    q = F.percentile_approx(dp, [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("sample_id").agg(q.alias("q")).select(
        "sample_id",
        F.get("q", 0).cast("int").alias("p50"),
        F.get("q", 1).cast("int").alias("p90"),
        F.get("q", 2).cast("int").alias("p99"),
    )


def attribute_key_profile(long: DataFrame) -> DataFrame:
    """Per lower-cased key of long attributes: rows, records, samples, odd values."""
    return long.groupBy(F.lower("key").alias("key")).agg(
        _count().alias("n_rows"),
        F.countDistinct("record_id").alias("n_records"),
        F.countDistinct("sample_id").alias("n_samples"),
        _count(F.col("value").isNull()).alias("n_null"),
        _count(F.col("value") == "").alias("n_empty"),
        _count(F.col("value") == ".").alias("n_dot"),
        F.countDistinct("key").alias("n_spellings"),
    )


def sample_qc_summary(rows: DataFrame) -> DataFrame:
    """One quality-control row per sample, from a single aggregation.

    Rows and PASS share; transitions, transversions and their ratio; het and
    hom-alt calls and their ratio; missing calls and their share; mean numeric
    quality and mean integer depth. Ratios are null when their divisor is 0.
    """
    gt, cls = F.col("gt"), substitution_class(F.col("ref"), F.col("alt"))
    per_sample = rows.groupBy("sample_id").agg(
        _count().alias("n_rows"),
        _count(F.col("filter") == "PASS").alias("n_pass"),
        _count(cls == "ti").alias("n_ti"),
        _count(cls == "tv").alias("n_tv"),
        _count(is_het(gt)).alias("n_het"),
        _count(is_hom_alt(gt)).alias("n_hom_alt"),
        _count(is_missing_call(gt)).alias("n_missing"),
        F.avg(plain_number(F.col("qual"))).alias("mean_qual"),
        F.avg(plain_long(F.col("dp"))).alias("mean_dp"),
    )
    return per_sample.select(
        "sample_id", "n_rows", "n_pass",
        (F.col("n_pass") / F.col("n_rows")).alias("pass_fraction"),
        "n_ti", "n_tv", _ratio("n_ti", "n_tv").alias("titv"),
        "n_het", "n_hom_alt", _ratio("n_het", "n_hom_alt").alias("het_hom_ratio"),
        "n_missing", (F.col("n_missing") / F.col("n_rows")).alias("missing_rate"),
        "mean_qual", "mean_dp",
    )
