"""Groups of texts that are nearly the same, by MinHash with sequential verification.

A text is the set of its distinct five-word shingles. Texts with the same set are
one. The rest get MinHash signatures whose bands deal them to buckets; texts that
are similar enough share a bucket with near certainty. Inside a group of candidates
signatures are compared a few hashes at a time, and a pair is dropped as soon as its
posterior chance of being similar enough falls below a chosen miss probability.
Survivors are confirmed on the full sets.

Work is spared by components. First every text meets only the group of the bucket
leader it shares most buckets with. Then only buckets that still hold more than one
component are looked at, and only pairs between components are compared there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varcove.llm.hashing import concatenated_ranges, mix, rolling, word_hashes
from varcove.operators.components import connected_components
from varcove.sources.tables import read_table
from varcove.workspace import materialize

SHINGLE = 5
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
STEP = 16
BLOCK = 2000
LEAST_PERCENT = 75
MISS = 1e-4

SKETCH = "row_id long, n_shingles long, key_a long, key_b long, bands array<long>"
FACTORS = np.random.default_rng(7).integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
SHIFTS = np.random.default_rng(8).integers(0, 1 << 32, HASHES, dtype=np.uint32)


def shingle_sets(offsets: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and values of each text's sorted distinct shingle hashes.

    A text of one to four words has one shingle, its whole sequence.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - SHINGLE + 1, 0)
    hashes = rolling(words, SHINGLE)[concatenated_ranges(offsets[:-1], counts)]
    doc = np.repeat(np.arange(len(lengths)), counts)
    short = np.flatnonzero((lengths > 0) & (lengths < SHINGLE))
    if len(short):
        whole = [mix(rolling(words[offsets[i] : offsets[i + 1]], int(lengths[i])) + np.uint64(lengths[i])) for i in short]
        hashes = np.concatenate([hashes, *whole])
        doc = np.concatenate([doc, short])
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return np.searchsorted(doc[new], np.arange(len(lengths) + 1)), hashes[new]


def signatures(offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """A row of MinHash values for every non-empty set."""
    low = (shingles >> np.uint64(16)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(low * a + b, offsets[:-1]) for a, b in zip(FACTORS, SHIFTS)], axis=1)


def least_matches(least: float, miss: float) -> list[int]:
    """For 16, 32, ... compared hashes, the fewest equal ones that keep a pair.

    With a flat prior the posterior chance that the similarity is at least ``least``
    after ``m`` of ``n`` equal hashes is that of at most ``m`` successes in ``n + 1``
    trials of chance ``least``.
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.comb(n + 1, m) * least**m * (1 - least) ** (n + 1 - m)
        out.append(m)
    return out


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The size, a 128-bit key and the band hashes of each text's shingle set."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            offsets, shingles = shingle_sets(*word_hashes(part.column("text"), lower=True))
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            bands = np.zeros((0, BANDS), np.int64)
            keys = np.zeros((2, len(sizes)), np.int64)
            if len(full):
                heads = offsets[full]
                signed = signatures(np.append(heads, offsets[-1]), shingles).astype(np.uint64)
                signed = signed.reshape(len(full), BANDS, ROWS)
                joined = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(full), BANDS))
                for r in range(ROWS):
                    joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + signed[:, :, r])
                bands = joined.view(np.int64)
                keys[0, full] = np.add.reduceat(mix(shingles), heads).view(np.int64)
                keys[1, full] = np.add.reduceat(mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)), heads).view(np.int64)
            edges = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("row_id"), pa.array(sizes.astype(np.int64)), pa.array(keys[0]), pa.array(keys[1]),
                 pa.ListArray.from_arrays(pa.array(edges), pa.array(bands.ravel()))],
                ["row_id", "n_shingles", "key_a", "key_b", "bands"],
            )


def _candidates(signed: np.ndarray, component: np.ndarray, kept: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different components that survive every batch of hashes, likeliest first."""
    found = []
    for at in range(0, len(signed), 128):
        own = signed[at : at + 128]
        equal = np.zeros((len(own), len(signed) - at), np.int16)
        for h in range(STEP):
            equal += own[:, h, None] == signed[None, at:, h]
        a, b = np.nonzero((equal >= kept[0]) & (component[at : at + 128, None] != component[None, at:]))
        a, b, n = a[b > a] + at, b[b > a] + at, equal[a[b > a], b[b > a]]
        for i, least in enumerate(kept[1:], 1):
            cut = slice(i * STEP, (i + 1) * STEP)
            n = n + np.count_nonzero(signed[a, cut] == signed[b, cut], axis=1)
            a, b, n = a[n >= least], b[n >= least], n[n >= least]
        found.append((a, b, n))
    a, b, n = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(-n, kind="stable")
    return a[order], b[order]


def link_group(ids: np.ndarray, component: np.ndarray, offsets: np.ndarray, words: np.ndarray, kept: list[int]) -> list[tuple[int, int]]:
    """Confirmed links that join the components of one group of candidates."""
    offsets, shingles = shingle_sets(offsets, words)
    a, b = _candidates(signatures(offsets, shingles), component, kept)
    _, label = np.unique(component, return_inverse=True)
    links = []
    at, step = 0, 64
    while at < len(a):
        for i, j in zip(a[at : at + step].tolist(), b[at : at + step].tolist()):
            if label[i] == label[j]:
                continue
            x, y = shingles[offsets[i] : offsets[i + 1]], shingles[offsets[j] : offsets[j + 1]]
            if 100 * min(len(x), len(y)) < LEAST_PERCENT * max(len(x), len(y)):
                continue
            common = len(np.intersect1d(x, y, assume_unique=True))
            if 100 * common >= LEAST_PERCENT * (len(x) + len(y) - common):
                links.append((int(ids[i]), int(ids[j])))
                label[label == label[j]] = label[i]
        at += step
        apart = label[a[at:]] != label[b[at:]]
        a, b, at, step = a[at:][apart], b[at:][apart], 0, min(2 * step, 100_000)
    return links


def link_groups(batches: Iterator[pa.RecordBatch], kept: list[int]) -> Iterator[pa.RecordBatch]:
    """Links of every group, from rows sorted by group."""
    held: list[pa.RecordBatch] = []

    def done() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        ids, component = (table.column(c).to_numpy() for c in ("id", "component"))
        links = link_group(ids, component, *word_hashes(table.column("text"), lower=True), kept)
        a, b = zip(*links) if links else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    for batch in batches:
        group = batch.column("group").to_numpy()
        edges = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(group)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            if held and held[0].column("group")[0].as_py() != group[start]:
                yield done()
                held.clear()
            held.append(batch.slice(start, end - start))
    if held:
        yield done()


def _links(members: DataFrame, texts: DataFrame, parts: int, kept: list[int]) -> DataFrame:
    """Confirmed links inside the groups of ``members`` (group, id, component)."""
    rows = members.join(texts, "id").repartition(parts, "group").sortWithinPartitions("group")
    rows = rows.select("group", "id", "component", "text")
    return rows.mapInArrow(lambda b: link_groups(b, kept), "a long, b long")


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", miss: float = MISS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two texts are linked when 100 times the shingles they share is at least 75 times
    those that either has. ``component_id`` is the smallest id reachable over links;
    ``kept`` marks the text with that id. A-Z count as a-z.

    A text without words is linked with nothing. Ids should be unique: rows that share one
    get the same component only if their texts are alike. A null id has a null component
    and is kept. An empty table gives an empty result.
    ``miss`` is the chance at which a batch of signature hashes drops a pair.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    least = least_matches(LEAST_PERCENT / 100, miss)
    source = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    sketches = materialize(
        source.select(F.col("id").alias("row_id"), "text").mapInArrow(sketch, SKETCH),
        "sketches",
    )
    keys = ["key_a", "key_b", "n_shingles"]
    sets = sketches.where("n_shingles > 0 AND row_id IS NOT NULL").groupBy(*keys).agg(
        F.min_by("bands", "row_id").alias("bands"), F.min("row_id").alias("id")
    )
    sets = materialize(sets, "sets")
    banded = sets.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("lead"), F.count("*").alias("size")).where("size > 1")
    members = materialize(banded.join(shared, "band"), "buckets")
    texts = materialize(source.join(members.select("id").distinct(), "id", "left_semi"), "candidate-texts")

    home = members.where("id > lead").groupBy("id", "lead").count().groupBy("id").agg(F.max_by("lead", "count").alias("lead"))
    crowd = home.groupBy("lead").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    first = home.join(crowd, "lead").select("lead", "id", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
    leads = crowd.select("lead", F.col("lead").alias("id"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    groups = first.unionByName(leads).select(F.xxhash64("lead", "block").alias("group"), "id", F.col("id").alias("component"))
    links = materialize(_links(groups, texts, parts, least), "links")

    found = connected_components(links, "a", "b")
    placed = members.join(found, members["id"] == found["vertex"], "left").select(
        "band", "id", "size", F.coalesce("component", "id").alias("component")
    )
    mixed = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    blocks = F.ceil(F.col("size") / BLOCK)
    rest = placed.join(mixed, "band").select("band", "id", "component", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).alias("block"))
    rest = rest.select(
        "band", "id", "component", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    ).select(
        F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("group"), "id", "component"
    )
    more = materialize(_links(rest, texts, parts, least), "links")
    final = connected_components(links.unionByName(more), "a", "b")

    named = sets.join(final, sets["id"] == final["vertex"], "left").select(*keys, F.coalesce("component", "id").alias("component"))
    result = sketches.join(named, keys, "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "row_id")).otherwise(F.col("row_id"))
    return result.select(
        F.col("row_id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("row_id"), F.lit(True)).alias("kept"),
    )


def run_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every text of ``documents``."""
    return group_near_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
