"""What the search for repeated passages sends grows with the texts, not with the number of buckets."""

from __future__ import annotations

import random

import pyarrow as pa

from varcove.llm.repeats import find_repeats, hash_windows


def sent_bytes(buckets: int) -> tuple[int, int]:
    """Bytes sent for some texts of 150 words each, and the repeated windows found among them."""
    pick = random.Random(1)
    word = lambda: "".join(pick.choices("abcdefgh", k=12))
    shared = [word() for _ in range(30)]
    texts = [" ".join([word() for _ in range(120)] + shared) for _ in range(400)]
    batch = pa.RecordBatch.from_pydict({"id": pa.array(range(400)), "tag": pa.array([0] * 400, pa.int32()), "text": texts})
    out = list(hash_windows(iter([batch]), 20, buckets))
    rows = pa.Table.from_batches(out).sort_by("bucket").to_batches()
    found = sum(len(places.as_py()) // 4 for b in find_repeats(iter(rows), 3) for places in b.column("places"))
    return sum(b.nbytes for b in out), found


def test_bytes_stay_level_as_buckets_grow():
    few, found = sent_bytes(4)
    many, same = sent_bytes(2000)
    assert found == same == 399 * 11
    assert many < 3 * few
