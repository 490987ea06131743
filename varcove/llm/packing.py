"""Packing of texts into training sequences of several permitted lengths.

Each text is laid into the open sequence that it fills best. Where none has room, a
new one opens at the permitted length that costs least for each token, judged by the
pieces still to be packed. At the end every sequence shrinks to the shortest permitted length that
holds its contents.

Texts are dealt to shards of bounded size, which are packed independently; at most
one poorly filled sequence per shard and length is the price.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varcove.llm.bpe import count_tokens, encode, read_ranks
from varcove.llm.words import words
from varcove.sources.tables import read_table

LENGTHS = (512, 1024, 2048, 4096)
SHARD_ROWS = 100_000
#: Bytes of text in a shard whose token ids are carried along; a text has no more ids than bytes.
SHARD_BYTES = 32_000_000
OUTPUT_ROWS = 2_000
PACKED = (
    "doc_id long, piece int, start long, n_tokens long, sequence_id long, sequence_length int, position int"
)


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: linear layers plus attention."""
    return length * (1 + length / 16384) + 16


def cheapest_length(size: int, lengths: Sequence[int], waiting: dict[int, int], present: int) -> int:
    """The permitted length at which a sequence that opens with ``size`` costs least for each token.

    How full a length would get is tried on the pieces still to come, the largest that
    fit first: ``waiting`` has their number by size, and ``present`` a set bit for every
    such size. Among equal costs the shorter length wins.
    """

    def cost(length: int) -> float:
        room = below = length - size
        while (largest := (present & ((2 << below) - 1)).bit_length() - 1) > 0:
            taken = min(waiting[largest], room // largest)
            room -= taken * largest
            below = min(room, largest - 1)
        return sequence_cost(length) / (length - room)

    return min((n for n in lengths if n >= size), key=cost)


def pack_pieces(
    sizes: Sequence[int], lengths: Sequence[int] = LENGTHS
) -> tuple[list[int], list[int], list[int], list[int]]:
    """For each size its sequence and position there; for every sequence the length at which it opened and its final one.

    ``sizes`` lie between 1 and the largest of ``lengths`` and fill best when they
    come in falling order.
    """
    lengths = sorted(lengths)
    waiting = Counter(sizes)
    present = sum(1 << size for size in waiting)
    room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    with_room = 0  # bit r is set while a sequence has r tokens of room
    sequence, position, used, opened = [], [], [], []
    for size in sizes:
        waiting[size] -= 1
        if not waiting[size]:
            present ^= 1 << size
        fits = with_room >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            at = room[free].pop()
            if not room[free]:
                with_room ^= 1 << free
        else:
            at = len(used)
            free = cheapest_length(size, lengths, waiting, present)
            used.append(0)
            opened.append(free)
        sequence.append(at)
        position.append(used[at])
        used[at] += size
        if free > size:
            room[free - size].append(at)
            with_room |= 1 << (free - size)
    return sequence, position, opened, [next(n for n in lengths if n >= u) for u in used]


def _pack_shards(batches: Iterator[pa.RecordBatch], lengths: Sequence[int]) -> Iterator[pa.RecordBatch]:
    """Packed pieces of each shard, from rows sorted by shard and falling size."""
    held: list[pa.RecordBatch] = []

    def done() -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held)
        sizes = rows["n_tokens"].to_pylist()
        filled = [s for s in sizes if s]
        sequence, position, _, final = pack_pieces(filled, lengths)
        shard = held[0].column("shard")[0].as_py()
        empty = [None] * (len(sizes) - len(filled))
        packed = rows.drop_columns("shard")
        for name, values, kind in (
            ("sequence_id", [(shard << 32) + s for s in sequence], pa.int64()),
            ("sequence_length", [final[s] for s in sequence], pa.int32()),
            ("position", position, pa.int32()),
        ):
            packed = packed.append_column(name, pa.array(values + empty, kind))
        names = [f.split()[0] for f in PACKED.split(", ")]
        yield from packed.select(names + ["ids"] * ("ids" in packed.column_names)).to_batches(OUTPUT_ROWS)

    for batch in batches:
        shard = batch.column("shard").to_numpy()
        edges = [0, *(np.flatnonzero(shard[1:] != shard[:-1]) + 1).tolist(), len(shard)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            if held and held[0].column("shard")[0].as_py() != shard[start]:
                yield from done()
                held.clear()
            held.append(batch.slice(start, end - start))
    if held:
        yield from done()


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_tokens: Column | None = None,
    lengths: Sequence[int] = LENGTHS,
) -> DataFrame:
    """One row for every piece of a text: where it starts, how long it is, and where it is packed.

    ``n_tokens`` counts the tokens of a row; by default its words. A text longer than
    the largest of ``lengths`` is cut into pieces of that length and a rest. A
    piece lies at ``position`` in sequence ``sequence_id``, whose ``sequence_length``
    is one of ``lengths``.

    A null or blank text has one piece without tokens and without a sequence. Null and
    repeated ids are packed like any other. An empty table gives an empty result.
    """
    count = (F.size(words(F.col(f"`{text_col}`"))) if n_tokens is None else n_tokens).cast("long")
    sizes = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), count.alias("total"))
    return _pack_sizes(sizes, 1 + docs.count() // SHARD_ROWS, lengths)


def _pack_sizes(sizes: DataFrame, shards: int, lengths: Sequence[int]) -> DataFrame:
    """Packed pieces of texts given by ``doc_id`` and their number of tokens, ``total``.

    Where ``sizes`` has the token ids too, in ``ids``, each piece carries its own.
    """
    longest = max(lengths)
    carried = ["ids"] * ("ids" in sizes.columns)
    last = F.greatest(F.ceil(F.col("total") / longest) - 1, F.lit(0).cast("long"))
    own = lambda p: [F.slice("ids", (p * longest + 1).cast("int"), F.lit(longest)).alias("ids") for _ in carried]
    cut = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda p: F.struct(p.alias("piece"), *own(p)))
    pieces = sizes.select("doc_id", "total", F.inline(cut))
    start = F.col("piece") * longest
    pieces = pieces.select(
        F.pmod(F.xxhash64("doc_id", "total", "piece"), F.lit(shards)).alias("shard"), "doc_id",
        F.col("piece").cast("int").alias("piece"), start.alias("start"),
        F.least(F.col("total") - start, F.lit(longest)).alias("n_tokens"), *carried,
    )
    dealt = pieces.repartition(shards, "shard").sortWithinPartitions("shard", F.desc("n_tokens"), "doc_id", "piece")
    return dealt.mapInArrow(lambda b: _pack_shards(b, lengths), PACKED + ", ids array<int>" * len(carried))


def pack_texts(
    docs: DataFrame,
    ranks: dict[bytes, int],
    id_col: str = "doc_id",
    text_col: str = "text",
    lengths: Sequence[int] = LENGTHS,
    with_ids: bool = False,
) -> DataFrame:
    """``pack_documents`` by the token ids that the vocabulary ``ranks`` gives each text.

    ``start`` and ``n_tokens`` count ids of ``bpe.encode``, so a sequence never holds
    more of them than its length, whatever the language or spacing of the texts.
    With ``with_ids`` every piece has its own ones in the column ``ids``; those of a
    sequence, joined in order of ``position``, are what it is trained on.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    if with_ids:
        shards = 1 + (docs.agg(F.sum(F.octet_length(F.col(f"`{text_col}`")))).first()[0] or 0) // SHARD_BYTES
        tokens = encode(texts, ranks)
        return _pack_sizes(tokens.withColumn("total", F.size("ids").cast("long")), shards, lengths)
    sizes = count_tokens(texts, ranks).withColumnRenamed("n_tokens", "total")
    return _pack_sizes(sizes, 1 + docs.count() // SHARD_ROWS, lengths)


def training_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """The vocabulary ``byte_bpe_50k.tiktoken`` of ``tokenizer_dir``, by default of the folder TOKENIZER_DIR."""
    return read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def run_pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The sequence and position of every text of ``documents``, by its token ids."""
    return pack_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), training_ranks(tokenizer_dir))
