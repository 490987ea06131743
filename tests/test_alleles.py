"""Shortened alleles and their carriers against plain Python."""

from __future__ import annotations

import random

from varcove.operators.alleles import annotate_batch_frequency, normalize_alleles

SCHEMA = "sample_id string, chrom string, pos string, id string, ref string, alt string, filter string, gt string, ad string"


def shortened(pos: int, ref: str, alt: str) -> tuple[int, str, str]:
    while len(ref) > 1 and len(alt) > 1 and ref[-1] == alt[-1]:
        ref, alt = ref[:-1], alt[:-1]
    while len(ref) > 1 and len(alt) > 1 and ref[0] == alt[0]:
        pos, ref, alt = pos + 1, ref[1:], alt[1:]
    return pos, ref, alt


def test_random_alleles_equal_the_loop(spark):
    pick = random.Random(11)
    bases = lambda: "".join(pick.choices("ACg", k=pick.randrange(1, 7)))
    rows, want = [], []
    for i in range(1500):
        ref, alts, copies = bases(), [bases() for _ in range(pick.randrange(1, 4))], [pick.randrange(4) for _ in range(2)]
        rows.append((f"s{i}", "chr1", f" {i} ", ".", ref, ",".join(alts), None, "|".join(map(str, copies)), ",".join("7" * (k + 1) for k in range(len(alts)))))
        for k, alt in enumerate(alts, 1):
            depth = int("7" * (k + 1)) if k < len(alts) else None
            want.append((f"s{i}", *shortened(i, ref.upper(), alt.upper()), k, copies.count(k), depth))
    got = normalize_alleles(spark.createDataFrame(rows, SCHEMA))
    found = [(r.sample_id, r.pos, r.ref, r.alt, r.allele_no, r.allele_copies, r.allele_depth) for r in got.collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, want))


def test_symbolic_missing_and_malformed_values(spark):
    rows = [
        ("a", "chr1", "5", ".", "AT", "<DEL>,.,,*,AT", "PASS", "4/5", "9"),
        ("b", None, "x", ".", None, "AT", "PASS", None, None), ("c", "chr1", "5", ".", "AT", None, "PASS", "1/1", "1,2"),
    ]
    got = [(r.sample_id, r.pos, r.ref, r.alt, r.allele_no, r.allele_copies) for r in normalize_alleles(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [("a", 5, "AT", "<DEL>", 1, 0), ("a", 5, "AT", "*", 4, 1), ("a", 5, "A", "A", 5, 1), ("b", None, None, "AT", 1, 0)]


def test_carriers_leave_the_own_sample_out(spark):
    row = lambda sample, pos, ref, alt, gt: (sample, "chr1", pos, ".", ref, alt, "PASS", gt, None)
    cohort = [row("a", "10", "AT", "A", "0/1"), row("b", "10", "ATT", "AT", "1/1"), row("b", "10", "AT", "A", "0/1"), row("c", "10", "AT", "A", "0/0"), row("d", "7", "G", "C", "./.")]
    batch = [row("a", "10", "AT", "A", "1/1"), row("new", "9", "CAT", "CA", "0|1"), row("new", "50", "G", "T", "0|1"), row("new", "51", "G", "T", "0|0")]
    got = annotate_batch_frequency(spark.createDataFrame(batch, SCHEMA), spark.createDataFrame(cohort, SCHEMA)).collect()
    found = {(r.sample_id, r.pos, r.ref, r.alt): (r.n_carriers, r.n_others, r.carrier_share) for r in got}
    assert found == {("a", 10, "AT", "A"): (1, 3, 1 / 3), ("new", 10, "AT", "A"): (2, 4, 0.5), ("new", 50, "G", "T"): (0, 4, 0.0)}
    alone = [r for r in batch if r[0] == "a"]
    [only] = annotate_batch_frequency(*[spark.createDataFrame(alone, SCHEMA)] * 2).collect()
    assert (only.n_carriers, only.n_others, only.carrier_share) == (0, 0, None)
