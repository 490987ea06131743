"""Token ids in compressed binary files from which single documents can be read.

A file is a series of independent zstandard frames, one for each document, that hold
its ids as little-endian unsigned 32-bit integers. Two skippable frames end it: the
document ids, and a seek table in the format of zstandard's seekable files, with the
sizes and a checksum of every frame. Any zstandard reader can read the whole file;
a reader that wants few documents finds their frames from the end.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varcove.llm.files import create, new_file, open_input
from varcove.llm.hashing import lists
from varcove.llm.units import UnitEncoder, kept_in_worker
from varcove.sources.tables import read_table
from varcove.workspace import materialize, new_run_folder

SKIPPABLE_IDS, SKIPPABLE_TABLE = 0x184D2A5D, 0x184D2A5E
SEEK_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FOOTER = struct.Struct("<IBI")
NO_ID = -(1 << 63)
#: Units whose ids a worker remembers from one task to the next.
KEPT_UNITS = 600_000
SEEK_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


class TokenFileWriter:
    """Writes documents one after another; ``close`` adds the ids and the seek table."""

    def __init__(self, stream) -> None:
        self.stream, self.ids, self.entries = stream, [], []
        self.compressor = zstandard.ZstdCompressor(level=1)

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        frame = self.compressor.compress(tokens)
        self.ids.append(NO_ID if doc_id is None else doc_id)
        self.entries.append((len(frame), len(tokens), xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF))
        self.stream.write(frame)

    def close(self) -> None:
        ids = np.array(self.ids, "<i8").tobytes()
        table = np.array(self.entries, SEEK_ENTRY).tobytes() + FOOTER.pack(len(self.ids), HAS_CHECKSUMS, SEEK_MAGIC)
        for magic, data in ((SKIPPABLE_IDS, ids), (SKIPPABLE_TABLE, table)):
            self.stream.write(struct.pack("<II", magic, len(data)) + data)
        self.stream.close()


class TokenFile:
    """Reads documents of one file by their place in it."""

    def __init__(self, file) -> None:
        self.file = file
        end = file.size()
        count, _, magic = FOOTER.unpack(self._at(end - FOOTER.size, FOOTER.size))
        if magic != SEEK_MAGIC:
            raise ValueError("not a token file: it has no seek table")
        table = end - FOOTER.size - count * SEEK_ENTRY.itemsize
        self.entries = np.frombuffer(self._at(table, count * SEEK_ENTRY.itemsize), SEEK_ENTRY)
        self.ids = np.frombuffer(self._at(table - 8 - 8 * count, 8 * count), "<i8")
        ends = np.cumsum(self.entries["packed"], dtype=np.int64)
        self.starts = ends - self.entries["packed"]
        self.decompressor = zstandard.ZstdDecompressor()

    def _at(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def tokens(self, places: np.ndarray) -> Iterator[bytes]:
        """The ids of each document, checked against its checksum; neighbours are read at once."""
        for run in np.split(places, np.flatnonzero(np.diff(places) != 1) + 1):
            first = int(self.starts[run[0]])
            frames = self._at(first, int(self.starts[run[-1]]) + int(self.entries["packed"][run[-1]]) - first)
            for place in run.tolist():
                packed, size, checksum = (int(x) for x in self.entries[place])
                at = int(self.starts[place]) - first
                data = self.decompressor.decompress(frames[at : at + packed], max_output_size=size)
                if len(data) != size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
                    raise ValueError(f"document {self.ids[place]} is damaged")
                yield data


def write_token_files(
    docs: DataFrame, tokenizer: str, end_id: int, folder: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode ``docs`` into files in ``folder`` and return their list: file_no, path, n_docs, n_tokens.

    ``tokenizer`` is the JSON of a byte-level BPE tokenizer of the tokenizers library. Every document
    is followed by ``end_id``. Ids ascend within and across files (null ids first,
    equal ones by a hash of the text). A null or empty text has the end id only. An
    empty table gives an empty list.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def new_encoder() -> UnitEncoder:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.encode_special_tokens = True
        encode = lambda units: [np.array(c.ids, np.int32) for c in tokenizer.encode_batch_fast(units, add_special_tokens=False)]
        return UnitEncoder(encode, KEPT_UNITS)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, writer, total = None, None, 0
        for batch in batches:
            if writer is None:
                encoder = kept_in_worker(("token files", hashlib.sha256(shared.value.encode()).digest()), new_encoder)
                path = new_file(folder, ".tokens.zst")
                writer = TokenFileWriter(create(path))
            for at in range(0, batch.num_rows, 4000):
                part = batch.slice(at, 4000)
                offsets, ids = lists(encoder(part.column("text").to_pylist()))
                for i, doc_id in enumerate(part.column("id").to_pylist()):
                    tokens = ids[offsets[i] : offsets[i + 1]].astype("<u4").tobytes() + end
                    writer.add(doc_id, tokens)
                    total += len(tokens) // 4
        if writer is not None:
            writer.close()
            row = {"file_no": TaskContext.get().partitionId(), "path": path, "n_docs": len(writer.ids), "n_tokens": total}
            yield pa.RecordBatch.from_pylist([row])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    ordered = rows.repartitionByRange(parts, "id").sortWithinPartitions("id", F.xxhash64("text"))
    files = ordered.mapInArrow(write, "file_no long, path string, n_docs long, n_tokens long")
    return materialize(files, "token-files")


def read_token_files(files: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` and ``tokens`` for the documents in ``files``, or only for ``doc_ids``.

    ``start`` counts the ids of all documents before it, over all files; ``tokens``
    holds the document's ids as stored. ``files`` is what ``write_token_files``
    returned. The driver sees one row for each file. With ``doc_ids`` other
    documents are not decompressed.
    """
    spark = files.sparkSession
    rows, start = [], 0
    for f in files.orderBy("file_no").collect():
        rows.append((f["path"], start))
        start += f["n_tokens"]
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_input(row["path"]) as stream:
                    file = TokenFile(stream)
                    sizes = file.entries["size"].astype(np.int64) // 4
                    starts = row["start"] + np.cumsum(sizes) - sizes
                    places = np.arange(len(file.ids)) if wanted is None else np.flatnonzero(np.isin(file.ids, wanted))
                    for at in range(0, len(places), 500):
                        own = places[at : at + 500]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([None if file.ids[i] == NO_ID else int(file.ids[i]) for i in own], pa.int64()),
                             pa.array(starts[own]), pa.array(file.tokens(own), pa.binary())],
                            ["doc_id", "start", "tokens"],
                        )

    listed = spark.createDataFrame(rows, "path string, start long").repartition(max(1, len(rows)), "path")
    return listed.mapInArrow(read, "doc_id long, start long, tokens binary")


def run_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of ``documents`` to files and tell what the files hold of each.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; it defaults to the environment
    variable TOKENIZER_DIR. Documents end with id 2.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    files = write_token_files(docs, tokenizer, 2, new_run_folder(spark, "token-files"))
    return read_token_files(files).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )
