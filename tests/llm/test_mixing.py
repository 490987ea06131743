"""Mixing of sources: targets by weight and limit, whole documents, the same ones in every run."""

from __future__ import annotations

import random

import pytest

from varcove.llm.mixing import mix_sources, repeat_documents, shared_targets


def plain_targets(sizes, weights, share, most):
    """Share by weight, again and again, until no source is above its limit."""
    full, out = set(), {}
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        level = left / sum(w for s, w in weights.items() if s not in full)
        out = {s: most * sizes[s] if s in full else level * w for s, w in weights.items()}
        above = {s for s in sizes if s not in full and out[s] > most * sizes[s]}
        if not above:
            return out
        full |= above


@pytest.mark.parametrize("share", [0.3, 1.0, 1.5, 1.9])
def test_targets_equal_repeated_sharing(spark, share):
    sizes = {"a": 1000, "b": 10, "c": 400, "d": 7000, None: 300}
    weights = {"a": 5.0, "b": 2.0, "c": 1.0, "d": 5.0, None: 2.0}
    table = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in shared_targets(table, share, 2).collect()}
    assert got == pytest.approx(plain_targets(sizes, weights, share, 2))


def made_up_documents():
    pick = random.Random(3)
    rows = [(i, pick.choice(["big"] * 8 + ["small", None]), pick.choice([1, 5, 30, 200, 900])) for i in range(6000)]
    return rows + [(6000, "one", 50), (6001, "empty", 0), (6002, "empty", None), (None, "big", 7), (None, "big", 7), (5, "big", 11)]


def test_sources_come_near_their_targets(spark):
    docs = spark.createDataFrame(made_up_documents(), "doc_id long, source string, size long").withColumnRenamed("size", "words")
    docs = docs.selectExpr("*", "1 AS copies", "'x' AS hash", "'y' AS taken")
    totals = {"big": 0, "small": 0, None: 0, "one": 0, "empty": 0}
    for _, source, size in made_up_documents():
        totals[source] += size or 0
    want = {"big": 0.37, "small": 1.61, None: 2.0, "one": 1.0, "empty": 1.0}
    rows = [(s, n, want[s] * n) for s, n in totals.items()]
    targets = spark.createDataFrame(rows, "source string, source_size long, target double")
    mixed = mix_sources(docs, targets, size_col="words")
    assert mixed.columns == ["doc_id", "source", "words", "hash", "taken", "source_size", "target", "copies"]
    first = mixed.collect()
    assert len(first) == len(made_up_documents())
    taken = dict.fromkeys(totals, 0)
    for r in first:
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] += r["copies"] * (r["words"] or 0)
    for source, n in totals.items():
        assert want[source] * n * 0.995 - 5 <= taken[source] <= want[source] * n
    again = mix_sources(docs.repartition(3), targets, size_col="words").collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    assert repeat_documents(mixed).count() == sum(r["copies"] for r in first)


def test_larger_budget_takes_what_a_smaller_one_takes(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "'a' AS source", "1L AS size")
    chosen = []
    for target in (500.0, 1700.0):
        table = spark.createDataFrame([("a", 5000, target)], "source string, source_size long, target double")
        chosen.append({r["doc_id"] for r in mix_sources(docs, table).where("copies > 0").collect()})
    assert len(chosen[0]) in range(495, 501) and chosen[0] < chosen[1]


def test_empty_table_and_unknown_source(spark):
    schema = "doc_id long, source string, size long"
    targets = spark.createDataFrame([("a", 10, 5.0)], "source string, source_size long, target double")
    assert mix_sources(spark.createDataFrame([], schema), targets).count() == 0
    [row] = mix_sources(spark.createDataFrame([(1, "b", 3)], schema), targets).collect()
    assert (row["copies"], row["target"]) == (0, None)
