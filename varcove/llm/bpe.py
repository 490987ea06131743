"""Byte-level BPE encoding and decoding with NumPy.

The distinct pieces of a batch of texts are laid into padded matrices of token ids,
one matrix for each range of lengths. In every round each row merges its leftmost
pair of minimum rank; ranks come from a hash table of token pairs, and rows that
have nothing left to merge leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varcove.llm.hashing import concatenated_ranges, lists
from varcove.llm.units import MOST_UNITS, UnitEncoder, kept_in_worker, strings
from varcove.sources.tables import read_table

#: How texts are split before merging; merges never cross these pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)
LONG_PIECE = 256
MATRIX_CELLS = 4_000_000
#: Units whose ids a Python worker remembers from one task to the next.
KEPT_UNITS = 600_000
#: The same for workers that lay out ids, as they hold these beside the texts.
KEPT_WITH_IDS = 200_000
#: Bytes of text, or token ids, that a worker handles at once; what it needs besides grows with them.
PART_SIZE = 1_000_000


class Vocabulary:
    """Token bytes by id, and the rank of every pair of tokens that joins to another one."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.digest = hashlib.sha256(self.lengths.tobytes() + self.bytes.tobytes()).digest()
        pairs = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        keys, values = (np.array(x, np.int64) for x in zip(*pairs))
        self.mask = (1 << int(4 * len(keys)).bit_length()) - 1
        self.keys = np.full(self.mask + 1, -1, np.int64)
        self.ranks = np.full(self.mask + 1, NONE, np.int32)
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]
            self.ranks[slots[free]] = values[free]
            left = self.keys[slots] != keys
            keys, values, slots = keys[left], values[left], (slots[left] + 1) & self.mask
        # A slot may have been written by several keys; the last one stands in both arrays.

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(40)).astype(np.int64) & self.mask

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each joined pair, or ``NONE``."""
        keys = (left.astype(np.int64) << 32) | right
        out = np.full(keys.shape, NONE, np.int32)
        where, slots = np.arange(keys.size), self._slot(keys.ravel())
        keys, flat = keys.ravel(), out.ravel()
        while len(where):
            found = self.keys[slots]
            hit = found == keys[where]
            flat[where[hit]] = self.ranks[slots[hit]]
            go = ~hit & (found >= 0)
            where, slots = where[go], (slots[go] + 1) & self.mask
        return flat.reshape(out.shape)


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge_rows(matrix: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids left when no pair of a row of ``matrix`` can be merged, row after row, and their number in each."""
    done, left = np.zeros_like(matrix), np.zeros(len(matrix), np.int64)
    rows = np.arange(len(matrix))
    ranks = np.full((len(matrix), max(matrix.shape[1] - 1, 1)), NONE, np.int32)
    if matrix.shape[1] > 1:
        inside = np.arange(1, matrix.shape[1]) < lengths[:, None]
        ranks[inside] = vocabulary.pair_ranks(matrix[:, :-1][inside], matrix[:, 1:][inside])
    while len(rows):
        at = ranks.argmin(axis=1)
        least = ranks[np.arange(len(rows)), at]
        open_ = least < NONE
        if not open_.all():
            closed = rows[~open_]
            done[closed, : matrix.shape[1]], left[closed] = matrix[~open_], lengths[~open_]
            rows, matrix, ranks, lengths, at, least = (x[open_] for x in (rows, matrix, ranks, lengths, at, least))
            if not len(rows):
                break
        width = int(lengths.max())
        matrix, ranks = matrix[:, :width], ranks[:, : max(width - 1, 1)]
        row = np.arange(len(rows))
        matrix[row, at] = least
        source = np.arange(width - 1) + (np.arange(width - 1) > at[:, None])
        matrix = np.take_along_axis(matrix, source, axis=1)
        lengths = lengths - 1
        last = np.full((len(rows), 1), NONE, np.int32)
        ranks = np.take_along_axis(np.hstack([ranks, last]), source, axis=1)[:, : max(width - 2, 1)]
        for i in (at - 1, at):  # the pairs on either side of the merged token
            real = (i >= 0) & (i + 1 < lengths)
            ranks[row[real], i[real]] = vocabulary.pair_ranks(matrix[row[real], i[real]], matrix[row[real], i[real] + 1])
            past = (i >= 0) & (i + 1 >= lengths) & (i < ranks.shape[1])
            ranks[row[past], i[past]] = NONE
    return done[np.arange(done.shape[1]) < left[:, None]], left


def merge_long(piece: bytes, vocabulary: Vocabulary) -> np.ndarray:
    """The same for one long piece, with a heap of pairs instead of a row scan."""
    ids = vocabulary.single[np.frombuffer(piece, np.uint8)]
    ranks = vocabulary.pair_ranks(ids[:-1], ids[1:]).tolist()
    ids, n = ids.tolist(), len(ids)
    after, before, alive = list(range(1, n + 1)), list(range(-1, n - 1)), [True] * n
    heap = [(r, i) for i, r in enumerate(ranks) if r < NONE]
    heapq.heapify(heap)
    ranks.append(NONE)
    while heap:
        rank, i = heapq.heappop(heap)
        if not alive[i] or ranks[i] != rank:
            continue
        j = after[i]
        ids[i], alive[j], after[i] = rank, False, after[j]
        if after[i] < n:
            before[after[i]] = i
        for k in (before[i], i):
            if k >= 0:
                ranks[k] = NONE
                if after[k] < n:
                    ranks[k] = int(vocabulary.pair_ranks(np.array([ids[k]]), np.array([ids[after[k]]]))[0])
                    if ranks[k] < NONE:
                        heapq.heappush(heap, (ranks[k], k))
    return np.array([t for t, a in zip(ids, alive) if a], np.int32)


def encode_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces, one piece after the other, and the number of each one's ids."""
    sizes = np.array([len(p) for p in pieces], np.int64)
    order = np.argsort(sizes, kind="stable")
    ids, counts = [np.empty(0, np.int32)], [np.empty(0, np.int64)]  # in that order
    at = 0
    while at < len(order):
        least = int(sizes[order[at]])
        if least > LONG_PIECE:
            ids.append(merge_long(pieces[order[at]], vocabulary))
            counts.append(np.array([len(ids[-1])]))
            at += 1
            continue
        width = min(LONG_PIECE, least + least // 4)
        to = int(np.searchsorted(sizes[order], width, "right"))
        to = min(to, at + max(1, MATRIX_CELLS // width))
        own = order[at:to]
        matrix = np.zeros((len(own), width), np.int32)
        inside = np.arange(width) < sizes[own][:, None]
        matrix[inside] = vocabulary.single[np.frombuffer(b"".join(pieces[i] for i in own.tolist()), np.uint8)]
        merged, left = merge_rows(matrix, sizes[own], vocabulary)
        ids.append(merged)
        counts.append(left)
        at = to
    ids, counts = np.concatenate(ids), np.concatenate(counts)
    back = np.argsort(order)
    return ids[concatenated_ranges((np.cumsum(counts) - counts)[back], counts[back])], counts[back]


class PieceEncoder(UnitEncoder):
    """An encoder of texts that splits units by ``pattern`` and merges each distinct piece once."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN, most_units: int = MOST_UNITS) -> None:
        super().__init__(None, most_units)
        self.vocabulary, self.split = vocabulary, regex.compile(pattern)

    def encode_all(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.split.findall(u) for u in units]
        pieces = pa.array(chain.from_iterable(found), pa.large_string()).dictionary_encode()
        ids, sizes = encode_pieces([p.encode() for p in strings(pieces.dictionary)], self.vocabulary)
        used, starts = pieces.indices.to_numpy(), np.cumsum(sizes) - sizes
        upto = np.append(0, np.cumsum(sizes[used]))[np.cumsum([0, *map(len, found)])]
        return ids[concatenated_ranges(starts[used], sizes[used])], np.diff(upto)


def unit_encoder(vocabulary: Vocabulary, pattern: str = PATTERN, most_units: int = MOST_UNITS) -> UnitEncoder:
    """An encoder of texts by the ids of ``vocabulary``."""
    return PieceEncoder(vocabulary, pattern, most_units)


def worker_encoder(vocabulary: Vocabulary, pattern: str = PATTERN, most_units: int = KEPT_UNITS) -> UnitEncoder:
    """The encoder of this Python worker, which remembers units between tasks."""
    key = ("token ids", pattern, vocabulary.digest, most_units)
    return kept_in_worker(key, lambda: unit_encoder(vocabulary, pattern, most_units))


def parts(column: pa.Array, most: int = PART_SIZE) -> Iterator[tuple[int, int]]:
    """Start and number of the rows of each part of a column of strings or lists.

    A part holds up to ``most`` bytes or list items, or a single row that has more.
    """
    length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    upto = np.cumsum(np.append(0, length(column).fill_null(0).to_numpy()), dtype=np.int64)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(upto, upto[at] + most, "right")) - 1)
        yield at, to - at
        at = to


def _add_column(docs: DataFrame, source: str, name: str, kind: str, maker) -> DataFrame:
    """``docs`` with the column ``source`` replaced by ``name``, built by what ``maker()`` returns."""
    rest = [c for c in docs.columns if c != source and c.lower() != name]
    rows = docs.select(F.struct(F.lit(0), *[F.col(f"`{c}`") for c in rest]).alias("row"), F.col(f"`{source}`").alias("source"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = maker()
        for batch in batches:
            for at, size in parts(batch.column("source")):
                part = batch.slice(at, size)
                yield pa.RecordBatch.from_arrays([part.column("row"), make(part.column("source"))], ["row", name])

    result = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, {name} {kind}")
    return result.select(*[F.col(f"row.`{c}`") for c in rest], name)


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``docs`` with ``text_col`` replaced by its token ids, ``ids``.

    ``ranks`` is the vocabulary (see ``read_ranks``); it is sent to every executor. A
    null or empty text has no ids. No special tokens are recognised or added. Repeated
    rows are encoded alike. A column named ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks))

    def maker():
        encoder = worker_encoder(shared.value, pattern, KEPT_WITH_IDS)
        return lambda texts: encoder(texts.to_pylist())

    return _add_column(docs, text_col, "ids", "array<int>", maker)


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``docs`` with ``text_col`` replaced by the number of its token ids, ``n_tokens``.

    The ids are those of ``encode``; a null or empty text has none. A column named
    ``n_tokens`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks))

    def maker():
        encoder = worker_encoder(shared.value, pattern)
        return lambda texts: encoder.count(texts.to_pylist())

    return _add_column(docs, text_col, "n_tokens", "long", maker)


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """``tokens`` with ``ids_col`` replaced by the bytes it stands for, ``decoded``.

    A null or empty list gives no bytes. A column named ``decoded`` is replaced.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(Vocabulary(ranks))

    def make(column: pa.Array) -> pa.Array:
        v = shared.value
        offsets, ids = lists(column)
        data, ends = [np.empty(0, np.uint8)], [0]
        for start, end in zip(offsets, offsets[1:]):
            own = ids[start:end]
            data.append(v.bytes[concatenated_ranges(v.starts[own], v.lengths[own])])
            ends.append(ends[-1] + len(data[-1]))
        data, ends = np.concatenate(data), np.array(ends, np.int32)
        return pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(ends), pa.py_buffer(data)])

    return _add_column(tokens, ids_col, "decoded", "binary", lambda: make)


def run_byte_bpe(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every text of ``documents``, with digests of the ids and the decoded bytes.

    ``tokenizer_dir`` holds ``byte_bpe_multi_50k.tiktoken``; it defaults to the
    environment variable TOKENIZER_DIR.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokens = encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    written = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    told = tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), written.alias("ids_sha256"), "ids")
    return decode(told, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
