"""Text quality rules: fixed limits plus robust multivariate outliers.

Every text is described by a few statistics. Within each language and source
the minimum-covariance-determinant method estimates where ordinary texts lie:
it repeatedly fits a mean and covariance to the half or more of the texts that
lie closest to the last fit, so junk does not shape the estimate. A text whose
Mahalanobis distance from that estimate is too large is rejected.

Everything is DataFrame expressions: the statistics are array functions inside
the row, each fit is one aggregation per group, and the distance is a Cholesky
solve written out as column arithmetic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varcove.llm.words import WHITE_SPACE, let, without, word_hashes
from varcove.sources.tables import read_table
from varcove.workspace import materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A group needs so many texts for each statistic to have a fit of its own.
TEXTS_PER_STATISTIC = 5

#: Transformed statistics and the spread below which differences say nothing.
FEATURE_FLOORS = {"log_word_chars": 0.06, "odd_char_rate": 0.05, "dup_line_rate": 0.15, "repeat_rate": 0.12}


def repeated_word_count(hashes: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words inside ``window``-word windows that occur twice or more in the array.

    ``window`` is a power of two. Windows are compared by 64-bit hashes, made by
    joining neighbours, then pairs of neighbours, and so on. Sorting brings equal
    ones together, so the work is n log n for any text.
    """

    def covered(keys: Column) -> Column:
        entries = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))

        def positions(rows: Column) -> Column:
            again = F.filter(
                rows,
                lambda r, j: (F.coalesce(F.get(rows, j - 1)["k"] == r["k"], F.lit(False)))
                | (F.coalesce(F.get(rows, j + 1)["k"] == r["k"], F.lit(False))),
            )
            return F.sort_array(F.transform(again, lambda r: r["i"]))

        def total(starts: Column) -> Column:
            reach = F.transform(
                starts,
                lambda s, j: F.least(F.lit(window), F.coalesce(F.get(starts, j + 1) - s, F.lit(window))),
            )
            return F.aggregate(reach, F.lit(0).cast("long"), lambda a, x: a + x)

        return let(entries, lambda rows: let(positions(rows), total))

    def joined(hashes: Column, gap: int) -> Column:
        """Hashes of every entry with the one ``gap`` further on."""
        return let(
            hashes,
            lambda h: F.zip_with(
                F.slice(h, 1, F.size(h) - gap), F.slice(h, gap + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)
            ),
        )

    def count(h: Column) -> Column:
        keys, gap = h, 1
        while gap < window:
            keys, gap = joined(keys, gap), 2 * gap
        found = let(
            keys,
            lambda k: F.when(F.size(F.array_distinct(k)) < F.size(k), covered(k)).otherwise(F.lit(0).cast("long")),
        )
        return F.when(F.size(h) > window, found).otherwise(F.lit(0).cast("long"))

    return let(hashes, count)


def text_statistics(text: Column) -> Column:
    """A struct of counts for one text: words, their characters, symbols, lines, repeats."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    line_keys = F.transform(lines, lambda x: F.xxhash64(x))

    def of_hashes(h: Column) -> Column:
        return let(
            line_keys,
            lambda keys: F.struct(
                F.size(h).cast("long").alias("n_words"),
                F.length(without(whole, WHITE_SPACE)).cast("long").alias("word_chars"),
                (F.length(whole) - F.length(without(whole, SYMBOLS))).cast("long").alias("n_symbols"),
                (F.size(keys) - F.size(F.array_distinct(keys))).cast("long").alias("n_dup_lines"),
                repeated_word_count(h).alias("n_repeat_words"),
                F.size(keys).cast("long").alias("n_lines"),
                F.length(F.regexp_replace(whole, r"[\p{Ll}\p{Lo}\p{M}\s.,]+", "")).cast("long").alias("n_odd_chars"),
            ),
        )

    return let(word_hashes(whole), of_hashes)


#: The statistics transformed so that their spread is alike at every level.
FEATURES = {
    "log_word_chars": "ln(greatest(word_chars, 1) / greatest(n_words, 1))",
    "odd_char_rate": "sqrt(n_odd_chars / greatest(word_chars, 1))",
    "dup_line_rate": "sqrt(n_dup_lines / greatest(n_lines, 1))",
    "repeat_rate": "sqrt(n_repeat_words / greatest(n_words, 1))",
}


def chi_square_share(x: float, p: int) -> float:
    """The share of the chi-square distribution with ``p`` degrees of freedom, an even number, below ``x``."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(p // 2))


def chi_square_quantile(share: float, p: int) -> float:
    """Below which value ``share`` of the same distribution lies."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_share(mid, p) < share else (low, mid)
    return low


def consistency_factor(share: float, p: int) -> float:
    """What the covariance of the closest ``share`` of normal points in ``p`` dimensions is multiplied by."""
    return share / chi_square_share(chi_square_quantile(share, p), p + 2)


def whitened(fits: DataFrame, p: int) -> DataFrame:
    """``fits`` with ``w_i_j``, the inverse of the Cholesky factor of the covariance.

    The covariance stands in the columns ``c_i_j`` (i >= j). Each step adds one
    column of the factor or one row of its inverse.
    """
    kept = [c for c in fits.columns if not c.startswith("c_")]
    less = lambda pairs: "".join(f" - {a} * {b}" for a, b in pairs)
    for j in range(p):
        left = [f"(c_{i}_{j}{less((f'l_{i}_{k}', f'l_{j}_{k}') for k in range(j))})" for i in range(p)]
        fits = fits.selectExpr("*", f"sqrt{left[j]} AS l_{j}_{j}", *[f"{left[i]} / sqrt{left[j]} AS l_{i}_{j}" for i in range(j + 1, p)])
    for i in range(p):
        row = [f"(0D{less((f'l_{i}_{k}', f'w_{k}_{j}') for k in range(j, i))}) / l_{i}_{i} AS w_{i}_{j}" for j in range(i)]
        fits = fits.selectExpr("*", *row, f"1 / l_{i}_{i} AS w_{i}_{i}")
    return fits.select(*kept, *[f"w_{i}_{j}" for i in range(p) for j in range(i + 1)])


def squared_distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance of the columns ``names`` from the fit ``m_i``, ``w_i_j``.

    A short text's statistics vary more, so its distance counts for less.
    """
    rows = [" + ".join(f"w_{i}_{j} * ({names[j]} - m_{j})" for j in range(i + 1)) for i in range(len(names))]
    return F.expr(f"({' + '.join(f'power({row}, 2)' for row in rows)}) * n_words / (n_words + 50)")


def fit_places(rows: DataFrame, groups: list[str], least: int) -> tuple[DataFrame, DataFrame]:
    """By which fit each group is judged (``fit``), and which fits its texts feed (``feed``).

    A group of fewer than ``least`` texts is judged by all texts that share its first
    group columns, with as many of these columns as give enough texts. A fit is named by
    the array of the values that its texts share.
    """
    shared = [F.array(*groups[:k]).cast("array<string>") for k in range(len(groups) + 1)]
    sizes = rows.groupBy(*groups).agg(F.count("*").alias("n"))
    enough = [F.when(F.sum("n").over(Window.partitionBy(*groups[:k])) >= least, shared[k]) for k in range(len(groups), 0, -1)]
    places = materialize(sizes.select(*groups, F.coalesce(*enough, shared[0]).alias("fit")), "fit-places")
    feeds = places.select(*groups, F.explode(F.array(*shared)).alias("feed"))
    used = places.select(F.col("fit").alias("feed")).distinct()
    return places, materialize(feeds.join(used, "feed", "left_semi"), "fit-feeds")


def fit_groups(rows: DataFrame, names: list[str], share: float, steps: int) -> DataFrame:
    """Minimum-covariance-determinant fits of ``names``, one row for each value of ``fit``.

    There are two starts: medians with quartile ranges, and the mean and covariance of
    all texts. Each of the ``steps`` refits mean and covariance to the ``share`` of
    the texts nearest to the last fit. The fit with the smaller determinant stays.
    """
    p = len(names)
    keys = ["fit", "start"]
    floors = [FEATURE_FLOORS[n] ** 2 for n in names]
    pairs = [(i, j) for i in range(p) for j in range(i + 1)]
    floor = lambda i, j: f"{floors[i] if i == j else 0.0}D"

    def moments(texts: DataFrame, factor: float) -> DataFrame:
        sums = texts.groupBy(*keys).agg(
            *[F.expr(f"avg({n}) AS m_{i}") for i, n in enumerate(names)],
            *[F.expr(f"avg({names[i]} * {names[j]}) AS s_{i}_{j}") for i, j in pairs],
        )
        return sums.selectExpr(
            *keys,
            *[f"m_{i}" for i in range(p)],
            *[f"(s_{i}_{j} - m_{i} * m_{j}) * {factor}D + {floor(i, j)} AS c_{i}_{j}" for i, j in pairs],
        )

    quartiles = [F.expr(f"percentile_approx({n}, array(0.25, 0.5, 0.75), 1000) AS q_{i}") for i, n in enumerate(names)]
    middle = rows.groupBy("fit").agg(*quartiles).selectExpr(
        "fit", "0 AS start",
        *[f"q_{i}[1] AS m_{i}" for i in range(p)],
        *[f"power((q_{i}[2] - q_{i}[0]) / 1.349, 2) * {int(i == j)} + {floor(i, j)} AS c_{i}_{j}" for i, j in pairs],
    )
    fits = materialize(whitened(middle.unionByName(moments(rows.withColumn("start", F.lit(1)), 1.0)), p), "fits")
    factor = consistency_factor(share, p)
    for _ in range(steps):
        near = rows.join(fits, "fit").select(*keys, *names, squared_distance(names).alias("d2"))
        # Written, so that its size is known and the texts of a large group are not sent to one task.
        cut = materialize(near.groupBy(*keys).agg(F.percentile_approx("d2", share, 1000).alias("cut")), "cuts")
        fits = materialize(whitened(moments(near.join(cut, keys).where("d2 <= cut"), factor), p), "fits")
    tightness = F.expr(" * ".join(f"w_{i}_{i}" for i in range(p)))
    return fits.groupBy("fit").agg(F.max_by(F.struct(*fits.columns[2:]), F.struct(tightness, -F.col("start"))).alias("best")).select("fit", "best.*")


def judge_quality(
    docs: DataFrame,
    text_col: str = "text",
    group_cols: tuple[str, ...] = ("lang", "source"),
    ordinary: float = 0.999,
    share: float = 0.75,
    steps: int = 3,
) -> DataFrame:
    """``docs`` without the text column, with the statistics, ``distance``, ``base_failed`` and ``kept``.

    A text fails the base rules when it has fewer than 20 words, or when more than
    30 percent of its words stand in repeated 8-word windows. Of the others, those
    whose squared Mahalanobis distance is too large are not kept. The limit is the
    quantile ``ordinary`` of the chi-square distribution with one degree of freedom for
    each statistic: 18.5 for 0.999 and four. Only texts
    that pass the base rules shape the estimates. A group with fewer than
    five of them for each statistic is judged by the texts of its language, or by all.

    A null text has no words and fails. Null group values form a group of their own
    with empty ones. Repeated rows are judged alike. Columns of ``docs`` that have a
    result's name are replaced; an empty table gives an empty result.
    """
    groups = [f"group_{i}" for i in range(len(group_cols))]
    others = [c for c in docs.columns if c != text_col]
    stats = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"),
        *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(g) for c, g in zip(group_cols, groups)],
        text_statistics(F.col(f"`{text_col}`")).alias("s"),
    ).select("row", *groups, "s.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    stats = materialize(stats.select("*", failed.alias("base_failed"), *[F.expr(v).alias(k) for k, v in FEATURES.items()]), "text-statistics")
    names = list(FEATURE_FLOORS)
    passed = stats.where(~F.col("base_failed"))
    places, feeds = fit_places(passed, groups, TEXTS_PER_STATISTIC * len(names))
    fits = fit_groups(passed.join(feeds, groups).select(F.col("feed").alias("fit"), "n_words", *names), names, share, steps)
    judges = materialize(places.join(fits, "fit").drop("fit"), "judges")
    judged = stats.join(judges, groups, "left").withColumn("distance", squared_distance(names))
    cutoff = chi_square_quantile(ordinary, len(names))
    judged = judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True)))
    results = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "distance", "base_failed", "kept"]
    carried = [F.col(f"row.`{c}`") for c in others if c.lower() not in results]
    return judged.select(*carried, *results)


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every text of ``documents``."""
    return judge_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source"))
