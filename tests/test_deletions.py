"""Merged deletions against comparing every pair."""

from __future__ import annotations

import random
from collections import defaultdict

from varcove.operators.deletions import merge_deletion_calls

SCHEMA = "sample_id string, chrom string, pos string, id string, ref string, alt string, filter string, gt string, ad string"


def compared(calls):
    """Deletions and events from all pairs; ``calls`` maps (chrom, start, end) to samples."""
    places = sorted(calls, key=repr)
    event = {p: p for p in places}

    def root(p):
        while event[p] != p:
            p = event[p]
        return p

    for a in places:
        for b in places:
            shared = min(a[2], b[2]) - max(a[1], b[1]) + 1
            if a[0] == b[0] and 2 * shared >= max(a[2] - a[1], b[2] - b[1]) + 1:
                event[root(a)] = root(b)
    members = defaultdict(list)
    for p in places:
        members[root(p)].append(p)
    out = []
    for group in members.values():
        first = min(p[1:] for p in group)
        samples = set().union(*(calls[p] for p in group))
        out += [(*p, len(calls[p]), *first, len(samples)) for p in group]
    return sorted(map(repr, out))


def test_events_equal_all_pairs(spark):
    pick = random.Random(4)
    rows, calls = [], defaultdict(set)
    for _ in range(500):
        chrom, sample = pick.choice(["chr1", "chr2", None]), f"s{pick.randrange(12)}"
        start, length = pick.randrange(1, 4000), pick.choice([1, 2, 3, 5, 9, 16, 60, 64, 500])
        ref = "A" + "".join(pick.choices("CGT", k=length))
        gt = pick.choice(["0/1", "1|1", "0/0", "./."])
        rows.append((sample, chrom, str(start), ".", ref, "A", "PASS", gt, None))
        if "1" in gt:
            calls[chrom, start + 1, start + length].add(sample)
    rows += rows[:50] + [("s1", "chr1", "9", ".", "AC", "T", "PASS", "1/1", None), ("s1", "chr1", "9", ".", "A", "ACC", "PASS", "1/1", None)]
    got = merge_deletion_calls(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(repr(tuple(r)) for r in got) == compared(calls)


def test_no_deletions(spark):
    assert merge_deletion_calls(spark.createDataFrame([("a", "chr1", "5", ".", "A", "C", "PASS", "1/1", None)], SCHEMA)).count() == 0
