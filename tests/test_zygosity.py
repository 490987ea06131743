"""Runs of homozygosity against one scan, and the proportions test against enumerated probabilities."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction
from math import comb

import pytest

from varcove.operators.zygosity import hardy_weinberg_test, runs_of_homozygosity

SCHEMA = "sample_id string, chrom string, pos string, ref string, alt string, gt string"


def scanned(rows, least, length):
    """Runs by one scan over each sample's sorted positions."""
    het = defaultdict(bool)
    for sample, chrom, pos, _, _, gt in rows:
        parts = (gt or "").replace("|", "/").split("/")
        if len(parts) == 2 and all(p.isdigit() for p in parts) and (pos or "").strip().isdigit():
            het[sample, chrom, int(pos)] |= parts[0] != parts[1]
    runs, now = [], []
    for key in sorted(het, key=repr_key):
        if now and (key[:2] != now[-1][:2] or het[key]):
            runs.append(now)
            now = []
        if not het[key]:
            now.append(key)
    return sorted(
        repr((*r[0][:2], r[0][2], r[-1][2], r[-1][2] - r[0][2] + 1, len(r))) for r in [*runs, now] if len(r) >= least and r[-1][2] - r[0][2] + 1 >= length
    )


def repr_key(key):
    return key[0], key[1] or "", key[2]


def test_runs_equal_one_scan(spark):
    pick = random.Random(8)
    rows = []
    for sample, n in (("hot", 3000), ("a", 60), ("A", 60)):
        for _ in range(n):
            gt = pick.choice(["0/1", "1|2", None, "./.", "1"]) if pick.random() < 0.1 else pick.choice(["1/1", "0|0", "2/2"])
            rows.append((sample, pick.choice(["chr1", None]), f" {pick.randrange(100_000)}", "A", "C", gt))
    rows += rows[:200] + [("a", "chr1", "x", "A", "C", "1/1")]
    got = runs_of_homozygosity(spark.createDataFrame(rows, SCHEMA), 3, 100).collect()
    assert sorted(repr(tuple(r)) for r in got) == scanned(rows, 3, 100)


def enumerated(n_ref, n_het, n_hom):
    """The p-value from the probability of every number of heterozygotes."""
    n, a = n_ref + n_het + n_hom, n_het + 2 * n_hom
    share = {h: Fraction(comb(n, h) * comb(n - h, (a - h) // 2) * 2**h, comb(2 * n, a)) for h in range(a % 2, min(a, 2 * n - a) + 1, 2)}
    assert sum(share.values()) == 1
    return float(sum(p for p in share.values() if p <= share[n_het]))


def test_p_values_equal_enumeration(spark):
    pick, rows, want = random.Random(2), [], {}
    n = 40
    for site in range(120):
        odds = pick.choice([(0.9, 0.05), (0.3, 0.4), (0.05, 0.9), (0.5, 0.0), (0.0, 0.5)])
        counts, some = [0, 0, 0], False
        for sample in range(n):
            r = pick.random()
            copies = 0 if r < odds[0] else 1 if r < odds[0] + odds[1] else 2
            if copies == 0 and pick.random() < 0.5:
                counts[0] += 1  # no row at all
                continue
            some = True
            if pick.random() < 0.05:
                rows.append((f"s{sample}", "chr2", str(site), "A", "C", "./."))
                continue
            counts[copies] += 1
            rows.append((f"s{sample}", "chr2", str(site), "A", "C", ["0/0", "0|1", "1/1"][copies]))
        if some:
            want[str(site)] = (*counts, enumerated(*counts))
    rows += [(f"s{i}", "chrX", "1", "A", "C", "0/1") for i in range(n)] + [("s1", "chr1", "1", "A", "C,G", "0/1")] + rows[:30]
    got = {r["pos"]: (r["n_ref"], r["n_het"], r["n_hom"], r["p_value"]) for r in hardy_weinberg_test(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == set(want)
    for site, expected in want.items():
        assert got[site][:3] == expected[:3]
        assert got[site][3] == pytest.approx(expected[3], rel=1e-9)


def test_extreme_counts(spark):
    rows = [(f"s{i}", "chr1", "1", "A", "C", "0/1") for i in range(3000)]
    [row] = hardy_weinberg_test(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (row["n_ref"], row["n_het"], row["n_hom"]) == (0, 3000, 0) and 0 <= row["p_value"] < 1e-300
