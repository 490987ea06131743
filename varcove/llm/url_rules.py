"""Allow and block rules for URLs, matched by hashes of host suffixes and path prefixes.

A rule names a host and the beginning of a path; it fits that host and all its
subdomains. Every URL is expanded into the host suffixes and path prefixes that some
rule could equal, each expression is hashed, and URLs meet rules in an equi-join on
the first digits of the hash. The full digests then confirm a match, and the
longest rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varcove.sources.tables import read_table

#: (host, path, verdict)
DEFAULT_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; null without one."""
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + 3))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What stands between the host and the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns host, path and verdict. The longest fitting rule
    decides (of equally long ones the one with the longer host); ``rule`` is its host
    and path. Where none fits, ``rule`` is null and the verdict is ``otherwise``.

    A null URL or one without ``://`` has an empty host and path. Repeated rows are
    judged one by one. Columns of ``pages`` with a result's name are replaced. Without
    rules every URL gets ``otherwise``. The distinct pairs of host labels and path
    length among the rules are brought to the driver; there are few, however many
    rules there are, since both are bounded by the longest URL.
    """
    clean = rules.select(
        F.translate(F.col("host"), string.ascii_uppercase, string.ascii_lowercase).alias("host"), "path", "verdict"
    ).dropna().groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    labels = F.size(F.split("host", r"\."))
    shapes = clean.select(labels.alias("labels"), F.length("path").alias("chars")).distinct().collect()
    results = ["host", "path", "rule", "verdict"]
    rest = [c for c in pages.columns if c.lower() not in results]
    url = F.col(f"`{url_col}`")
    rows = pages.select(
        F.monotonically_increasing_id().alias("at"), F.struct(F.lit(0), *[F.col(f"`{c}`") for c in rest]).alias("row"),
        host_of(url).alias("host"), path_of(url).alias("path"),
    )
    expression = lambda host, path: F.concat(host, F.lit(" "), path)
    expanded = [
        F.when(
            (F.size(F.split("host", r"\.")) >= s["labels"]) & (F.length("path") >= s["chars"]),
            expression(F.substring_index("host", ".", -s["labels"]), F.substring("path", 1, s["chars"])),
        )
        for s in shapes
    ]
    options = F.filter(F.array(F.lit(None).cast("string"), *expanded), lambda e: e.isNotNull())
    digest = F.sha2(F.col("expression"), 256)
    asked = rows.withColumn("expression", F.explode_outer(options)).select("*", digest.alias("digest"))
    known = clean.select(expression(F.col("host"), F.col("path")).alias("expression"), "host", "path", "verdict").select(
        digest.alias("rule_digest"), F.concat("host", "path").alias("rule"), F.length("host").alias("host_chars"), F.col("verdict").alias("rule_verdict")
    )
    met = asked.join(known, F.substring("digest", 1, 8) == F.substring("rule_digest", 1, 8), "left")
    # Short prefixes may meet by chance; the full digests tell.
    best = F.max(F.when(F.col("digest") == F.col("rule_digest"), F.struct(F.length("rule").alias("chars"), "host_chars", "rule", "rule_verdict"))).alias("best")
    judged = met.groupBy("at").agg(*[F.first(c).alias(c) for c in ("row", "host", "path")], best)
    return judged.select(
        *[F.col(f"row.`{c}`") for c in rest], "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(otherwise)).alias("verdict"),
    )


def run_url_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the URL of every row of ``pages``, under the default rules."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
