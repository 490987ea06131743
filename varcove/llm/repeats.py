"""Removal of word passages that repeat across or within texts.

Every window of a fixed number of words gets a Rabin-Karp hash. Windows are dealt
to buckets by hash; each bucket finds the hashes that occur more than once and the
first place of each. All later places are covered, overlapping windows merge into
maximal intervals, and those intervals are cut from the texts.

Window hashes travel packed, many to a row. A task sends each hash at most once,
so a passage that stands in a third of all texts does not fill one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varcove.llm.hashing import concatenated_ranges, rolling, word_hashes
from varcove.llm.words import words
from varcove.sources.tables import read_table

WINDOW = 20
CHUNK_WORDS = 2_000_000
BUCKET_BYTES = 12_000_000
NO_ID = (1 << 63) - 1

PACKED = "bucket int, ids binary, tags binary, counts binary, places binary, hashes binary"
FOUND = "part int, ids binary, tags binary, counts binary, places binary"


def part_of_id(ids, parts: int, shift_right=np.right_shift, both=np.bitwise_and, either=np.bitwise_xor):
    """A part for each id, equally full whatever pattern the ids have; on arrays, or with other functions on columns."""
    mixed = both(either(ids, shift_right(ids, 31)), (1 << 31) - 1) * 1103515245
    return shift_right(mixed, 16) % parts


def pack(values: np.ndarray, kind: str) -> bytes:
    """Differences of ``values``, stored byte by byte so that they compress well."""
    steps = np.diff(values.astype(kind), prepend=np.zeros(1, kind))
    return steps.view(np.uint8).reshape(-1, steps.itemsize).T.tobytes()


def unpack(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    steps = np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()
    return np.cumsum(steps, dtype=kind)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, tags, word counts and joined word hashes of some texts, in order of id and tag."""
    ids, tags = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "tag"))
    offsets, values = word_hashes(batch.column("text"))
    at = 0
    while at < len(ids):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_WORDS, "right")) - 1)
        order = at + np.lexsort((tags[at:to], ids[at:to]))
        same = (ids[order][1:] == ids[order][:-1]) & (tags[order][1:] == tags[order][:-1])
        order = order[np.concatenate([[True], ~same])]
        lengths = offsets[order + 1] - offsets[order]
        yield ids[order], tags[order], lengths, values[concatenated_ranges(offsets[order], lengths)]
        at = to


def hash_windows(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Packed window hashes for each bucket, and the places already known to repeat."""
    names = [f.split()[0] for f in PACKED.split(", ")]
    for batch in batches:
        for ids, tags, lengths, flat in _chunks(batch):
            counts = np.maximum(lengths - window + 1, 0)
            if not counts.sum():
                continue
            starts = np.cumsum(lengths) - lengths
            h = rolling(flat, window)[concatenated_ranges(starts, counts)]
            order = np.argsort(h, kind="stable")
            ordered = h[order]
            first = np.zeros(len(h), bool)
            first[order[np.concatenate([[True], ordered[1:] != ordered[:-1]])]] = True
            doc = np.repeat(np.arange(len(ids), dtype=np.int32), counts)
            start = concatenated_ranges(np.zeros(len(ids), np.int64), counts).astype("<i4")

            def packed(own: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
                """Windows with only the texts that they stand in."""
                heads = np.flatnonzero(np.diff(doc[own], prepend=-1))
                texts = doc[own[heads]]
                each = np.diff(np.append(heads, len(own))).astype("<i4")
                return pack(ids[texts], "<i8"), tags[texts].astype("<i4").tobytes(), each.tobytes(), pack(start[own], "<i4")

            places = np.flatnonzero(first)
            bucket = ((h[places] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
            by = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[by], np.arange(buckets + 1))
            rows = []
            for b in range(buckets):
                own = places[by[edges[b] : edges[b + 1]]]
                if len(own):
                    rows.append((b, *packed(own), h[own].tobytes()))
            again = np.flatnonzero(~first)
            if len(again):
                rows.append((int(h[0] % np.uint64(buckets)), *packed(again), None))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32())] + [pa.array(c, pa.binary()) for c in columns[1:]], names
            )


def _found(ids: np.ndarray, tags: np.ndarray, doc: np.ndarray, start: np.ndarray, parts: int) -> pa.RecordBatch:
    """The window starts ``start`` of the texts ``doc``, packed into a row for each part of the texts."""
    part = part_of_id(ids, parts)[doc]
    order = np.lexsort((doc, part))
    part, doc, start = part[order], doc[order], start[order]
    rows = []
    for own in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
        heads = np.flatnonzero(np.diff(doc[own], prepend=-1))
        texts, each = doc[own[heads]], np.diff(np.append(heads, len(own)))
        rows.append((int(part[own[0]]), pack(ids[texts], "<i8"), tags[texts].astype("<i4").tobytes(), each.astype("<i4").tobytes(), pack(start[own], "<i4")))
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32())] + [pa.array(c, pa.binary()) for c in columns[1:]], [f.split()[0] for f in FOUND.split(", ")]
    )


def _places(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and tags of a packed row's texts, and each window's text index and start."""
    counts = np.frombuffer(row["counts"], "<i4")
    doc = np.repeat(np.arange(len(counts)), counts)
    return unpack(row["ids"], "<i8"), np.frombuffer(row["tags"], "<i4"), doc, unpack(row["places"], "<i4")


def _later_places(rows: list[dict], parts: int) -> pa.RecordBatch | None:
    """Of one bucket's windows, those whose hash also occurs at an earlier place."""
    ids, tags, docs, starts, hashes, base = [], [], [], [], [], 0
    for row in rows:
        i, t, d, s = _places(row)
        ids.append(i)
        tags.append(t)
        docs.append((d + base).astype(np.int32))
        starts.append(s.astype(np.int32))
        hashes.append(np.frombuffer(row["hashes"], np.uint64))
        base += len(i)
    ids, tags, docs, starts, hashes = (np.concatenate(x) for x in (ids, tags, docs, starts, hashes))
    order = np.argsort(hashes)
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    shared = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    if not len(shared):
        return None
    by_doc = np.lexsort((tags, ids))
    new = (ids[by_doc][1:] != ids[by_doc][:-1]) | (tags[by_doc][1:] != tags[by_doc][:-1])
    rank = np.empty(len(ids), np.int64)
    rank[by_doc] = np.concatenate([[0], np.cumsum(new)])
    place = (rank[docs[shared]] << 32) | starts[shared]
    sort = np.lexsort((place, hashes[shared]))
    shared, place = shared[sort], place[sort]
    head = np.concatenate([[True], hashes[shared][1:] != hashes[shared][:-1]])
    least = place[np.flatnonzero(head)[np.cumsum(head) - 1]]
    later = shared[place > least]
    return _found(ids, tags, docs[later], starts[later], parts) if len(later) else None


def find_repeats(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Window starts to remove, packed by part of the texts, from packed rows sorted by bucket."""
    rows, bucket = [], None
    for batch in batches:
        for row in batch.to_pylist():
            if row["hashes"] is None:
                ids, tags, doc, start = _places(row)
                yield _found(ids, tags, doc, start, parts)
                continue
            if row["bucket"] != bucket and rows:
                if (found := _later_places(rows, parts)) is not None:
                    yield found
                rows = []
            bucket = row["bucket"]
            rows.append(row)
    if rows and (found := _later_places(rows, parts)) is not None:
        yield found


def _by_text(rows: list[dict]) -> dict[tuple[int, int], np.ndarray]:
    """The window starts of each text, by id and tag."""
    found: dict[tuple[int, int], list[np.ndarray]] = {}
    for row in rows:
        counts = np.frombuffer(row["counts"], "<i4")
        texts = zip(unpack(row["ids"], "<i8").tolist(), np.frombuffer(row["tags"], "<i4").tolist())
        for key, starts in zip(texts, np.split(unpack(row["places"], "<i4"), np.cumsum(counts)[:-1])):
            found.setdefault(key, []).append(starts)
    return {key: np.unique(np.concatenate(starts)) for key, starts in found.items()}


def cut_repeats(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated windows, from rows where the texts of a part follow its windows."""
    part, packed, found = None, [], None
    for batch in batches:
        texts = batch.column("is_text")
        is_text, parts_of = texts.to_pylist(), batch.column("part").to_pylist()
        windows_of = batch.select(["ids", "tags", "counts", "places"])
        out = []
        for at, (id_, tag, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("id", "tag", "text")))):
            if parts_of[at] != part:
                part, packed, found = parts_of[at], [], None
            if not is_text[at]:
                packed += windows_of.slice(at, 1).to_pylist()
                continue
            if found is None:
                found, packed = _by_text(packed), []
            begins = found.get((id_, tag))
            parts = (text or "").encode().split()
            if begins is None:
                out.append((len(parts), 0, [], text))
                continue
            steps = np.zeros(len(parts) + 1, np.int32)
            steps[begins] += 1
            steps[begins + window] -= 1
            covered = np.cumsum(steps) > 0
            edges = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0)).tolist()
            spans = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
            kept = b" ".join(compress(parts, (~covered[:-1]).tolist())).decode()
            out.append((len(parts), int(covered.sum()), spans, kept))
        if out:
            n, removed, spans, kept = zip(*out)
            span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").filter(texts), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, span), pa.array(kept, pa.string())],
                ["row", "n_words", "n_removed", "removed", "kept_text"],
            )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` without ``text_col``, with ``n_words``, ``n_removed``, ``removed`` and ``kept_text``.

    A word is removed when a window of ``window`` words covers it whose word sequence
    also starts earlier: in a text with a smaller id, or earlier in the same text.
    ``removed`` holds the maximal intervals as word positions (end exclusive).
    ``kept_text`` is the text itself where nothing is removed, else the kept words
    joined by single spaces.

    Null texts have no words. Null ids order last. Rows alike in id and text get the
    same result, so a repeated row is not a repeat of itself; rows with one id and
    different texts order by a hash of the text. Columns of ``docs`` with a result's
    name are replaced. An empty table gives an empty result. Word sequences are
    compared by 64-bit hashes.
    """
    text = F.col(f"`{text_col}`")
    id_ = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NO_ID)).alias("id")
    tag = F.coalesce(F.hash(text), F.lit(0)).alias("tag")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    parts = max(buckets, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    packed = docs.select(id_, tag, text.alias("text")).mapInArrow(
        lambda b: hash_windows(b, window, buckets), PACKED
    )
    found = packed.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInArrow(
        lambda b: find_repeats(b, parts), FOUND
    )
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    part = part_of_id(id_, parts, F.shiftright, lambda a, b: a.bitwiseAND(F.lit(b)), lambda a, b: a.bitwiseXOR(b)).cast("int")
    texts = docs.select(part.alias("part"), id_, tag, F.lit(True).alias("is_text"), text.alias("text"), F.struct(*rest).alias("row"))
    row_type = texts.schema["row"].dataType.simpleString()
    both = texts.unionByName(found.withColumn("is_text", F.lit(False)), allowMissingColumns=True)
    cut = both.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "is_text").mapInArrow(
        lambda b: cut_repeats(b, window),
        f"row {row_type}, n_words long, n_removed long, removed array<struct<start:int,end:int>>, kept_text string",
    )
    results = ["n_words", "n_removed", "removed", "kept_text"]
    carried = [F.col(f"row.`{c}`") for c in docs.columns if c != text_col and c.lower() not in results]
    return cut.select(*carried, *results)


def run_remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every text of ``documents`` and a digest of what is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.array_join(words(F.col("kept_text")), " ")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
