"""Models over variant calls, trained with Spark MLlib (distributed fitting).

* ``variant_filter_classifier`` learns from quality metrics which calls pass
  the hard filters (filter 'PASS' versus any named filter) and scores calls that
  carry no filter verdict ('.' or null), plus a held-out share of the labelled
  calls so its accuracy can be measured.
* ``genotype_quality_recalibration`` learns how likely a call is to agree with
  the other calls of the same sample at the same site, from the reported
  genotype quality and depth, and reports observed against reported and fitted
  agreement per quality bin.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varcove.functions.attributes import record_values
from varcove.functions.text import plain_number
from varcove.sources.vcf import split_vcf_records
from varcove.workspace import materialize

# Numeric quality metrics used as features by the filter classifier.
FILTER_FEATURES = [
    "qual", "dp", "gq", "mq", "qd", "fs", "sor", "mqranksum", "readposranksum",
    "fractioninformativereads",
]


def _features(rows: DataFrame, names: list[str]) -> tuple[DataFrame, list[str]]:
    """Numbers for ``names`` (0 when missing) plus a missing flag for each."""
    cols, out = [], []
    for n in names:
        v = plain_number(F.col(n))
        cols += [F.coalesce(v, F.lit(0.0)).alias(f"_x_{n}"),
                 v.isNull().cast("double").alias(f"_m_{n}")]
        out += [f"_x_{n}", f"_m_{n}"]
    return rows.select("*", *cols), out


def _holdout(cols: list[str], share: int = 5) -> F.Column:
    """A deterministic 1-in-``share`` split keyed on the row's identity."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(share)) == 0


def variant_filter_classifier(rows: DataFrame, max_iter: int = 50) -> DataFrame:
    """Scores of unfiltered calls and of held-out labelled calls.

    Returns ``sample_id, chrom, pos, id, ref, alt, filter, role, label, p_pass,
    predicted_pass`` where ``role`` is 'unfiltered' or 'holdout'.
    """
    filt = F.col("filter")
    label = F.when(filt == "PASS", 1.0).when(filt.isNotNull() & (filt != "."), 0.0)
    data, feats = _features(rows.withColumn("label", label), FILTER_FEATURES)
    key = ["sample_id", "chrom", "pos", "ref", "alt"]
    data = data.withColumn("_test", _holdout(key))
    assembled = VectorAssembler(inputCols=feats, outputCol="features").transform(data)
    train = assembled.where(F.col("label").isNotNull() & ~F.col("_test"))
    to_score = assembled.where(F.col("label").isNull() | F.col("_test"))
    if train.limit(1).count() == 0:
        # Nothing labelled to learn from: no scores.
        return to_score.limit(0).select(
            "sample_id", "chrom", "pos", "id", "ref", "alt", "filter",
            F.lit(None).cast("string").alias("role"), "label",
            F.lit(None).cast("double").alias("p_pass"),
            F.lit(None).cast("boolean").alias("predicted_pass"),
        )
    model = LogisticRegression(maxIter=max_iter, standardization=True).fit(train)
    scored = model.transform(to_score)
    return scored.select(
        "sample_id", "chrom", "pos", "id", "ref", "alt", "filter",
        F.when(F.col("label").isNull(), "unfiltered").otherwise("holdout").alias("role"),
        "label",
        F.get(vector_to_array("probability"), 1).alias("p_pass"),
        (F.col("prediction") == 1.0).alias("predicted_pass"),
    )


def duplicate_site_calls(lines: DataFrame) -> DataFrame:
    """Calls at sites a sample reports more than once, with their agreement.

    A call agrees when its genotype equals the group's most frequent genotype
    (ties to the smaller text). Returns ``sample_id, chrom, pos, ref, alt,
    gt, gq, dp, n_calls, agrees``.
    """
    records = split_vcf_records(lines)
    values = record_values(F.col("info"), F.col("format"), F.col("sample"), ["gt", "gq", "dp"])
    with_values = records.select("sample_id", "chrom", "pos", "ref", "alt", F.array(*values).alias("_v"))
    calls = with_values.select(
        "sample_id", "chrom", "pos", "ref", "alt",
        F.get("_v", 0).alias("gt"),
        plain_number(F.get("_v", 1)).alias("gq"),
        plain_number(F.get("_v", 2)).alias("dp"),
    ).where(F.col("gt").isNotNull())
    site = ["sample_id", "chrom", "pos", "ref", "alt"]
    # Dealt by site once, which serves both windows.
    at_site, alike = Window.partitionBy(*site), Window.partitionBy(*site, "gt")
    counted = calls.repartition(*site).withColumn("_alike", F.count(F.lit(1)).over(alike))
    most = F.min_by("gt", F.struct(-F.col("_alike"), F.col("gt"))).over(at_site)
    judged = counted.select(
        *site, "gt", "gq", "dp", F.count(F.lit(1)).over(at_site).alias("n_calls"),
        (F.col("gt") == most).cast("double").alias("agrees"),
    )
    return judged.where("n_calls >= 2")


def genotype_quality_recalibration(lines: DataFrame, max_iter: int = 50) -> DataFrame:
    """Observed, reported and fitted call agreement per genotype-quality bin.

    A logistic model of agreement on GQ, log depth and missing flags is fitted
    to calls at duplicated sites. Per 10-point GQ bin the result gives
    ``n_calls``, ``observed_agreement``, ``reported_agreement`` (1 - 10^(-GQ/10))
    and ``fitted_agreement`` (the model's mean probability).
    """
    # Calls with equal numbers are one row with a weight, so the fit reads a small table again and again.
    alike = duplicate_site_calls(lines).groupBy("gq", "dp", "agrees").agg(F.count(F.lit(1)).alias("n"))
    data = materialize(alike, "agreement").select(
        "*",
        F.col("n").cast("double").alias("_weight"),
        F.coalesce(F.col("gq"), F.lit(0.0)).alias("_gq"),
        F.log1p(F.greatest(F.coalesce(F.col("dp"), F.lit(0.0)), F.lit(0.0))).alias("_ldp"),
        F.col("gq").isNull().cast("double").alias("_gq_missing"),
        F.col("dp").isNull().cast("double").alias("_dp_missing"),
    )
    assembled = VectorAssembler(
        inputCols=["_gq", "_ldp", "_gq_missing", "_dp_missing"], outputCol="features"
    ).transform(data)
    if assembled.isEmpty():
        # No site is reported twice: nothing to fit, no bins.
        fitted = assembled.withColumn("p", F.lit(None).cast("double"))
    else:
        model = LogisticRegression(maxIter=max_iter, labelCol="agrees", weightCol="_weight").fit(assembled)
        fitted = model.transform(assembled).withColumn(
            "p", F.get(vector_to_array("probability"), 1)
        )
    gq_bin = F.when(F.col("gq").isNotNull(), (F.floor(F.col("gq") / 10) * 10).try_cast("int"))
    mean = lambda x: F.sum(x * F.col("n")) / F.sum(F.when(x.isNotNull(), F.col("n")))
    return fitted.groupBy(gq_bin.alias("gq_bin")).agg(
        F.sum("n").alias("n_calls"),
        mean(F.col("agrees")).alias("observed_agreement"),
        mean(1 - F.pow(F.lit(10.0), -F.col("gq") / 10)).alias("reported_agreement"),
        mean(F.col("p")).alias("fitted_agreement"),
    )
