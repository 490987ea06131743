"""Web archives (WARC) written by Spark jobs and read through a Spark data source.

Every record is a gzip member of its own. Pages with equal payloads are stored once,
as a response; the others become revisit records that refer to it. The data source
plans one partition for each run of files, takes predicates on record type, id and
URL, parses a record's headers first and skips the payloads of records or columns
that are not wanted.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, InputPartition

from varcove.llm.files import create, locate, new_file, open_input
from varcove.sources.tables import read_table
from varcove.workspace import materialize, new_run_folder

SCHEMA = (
    "record_type string, record_id string, page_id long, refers_to long, url string, payload_digest string, payload_bytes long, payload binary"
)
HEADER_COLUMNS = ["record_type", "record_id", "page_id", "refers_to", "url"]
READ_BYTES = 1 << 20
PARTITION_BYTES = 64 << 20
#: A folder with the names of the archives that finished tasks have written.
WRITTEN = "_written"


def page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(uri: str | None) -> int | None:
    """The page that a record id names; null for ids of another form."""
    named = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(named[1]) if named else None


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, is_revisit: bool) -> bytes:
    """One WARC record: the response itself, or a revisit that refers to page ``first``."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if is_revisit else 'response'}",
        f"WARC-Record-ID: {page_uri(page_id)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if url is not None:
        headers.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f-\x9f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url))
    if is_revisit:
        headers += [
            f"WARC-Refers-To: {page_uri(first)}",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    else:
        block += payload
    headers.append(f"Content-Length: {len(block)}")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for every row of ``pages`` into the new ``folder``; returns name and n_records of the files.

    The names are stored in the folder too, and readers take only those files. So what a task
    that failed has left behind is not read.

    Of rows with equal payloads of at least ``least_bytes`` bytes, those with the smallest
    id hold the response and the others revisit it. A null payload is an empty one. A
    null id orders last. An empty table writes no file.
    """
    payload = F.coalesce(F.col(f"`{html_col}`").cast("binary"), F.lit(b""))
    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{url_col}`").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    firsts = pages.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.sha2(payload, 256).alias("digest")).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")
    ).where("copies > 1").drop("copies")
    revisits = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id")) & (F.length("payload") >= least_bytes)
    told = rows.join(firsts, "digest", "left").select("id", "url", "payload", "first", F.coalesce(revisits, F.lit(False)).alias("is_revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, count, path = None, 0, new_file(folder, ".warc.gz")
        for batch in batches:
            stream = stream or create(path)
            for page in zip(*(c.to_pylist() for c in batch.columns)):
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                stream.write(packer.compress(record(*page)) + packer.flush())
                count += 1
        if stream:
            stream.close()
            yield pa.RecordBatch.from_pylist([{"name": path.rpartition("/")[2], "n_records": count}])

    files = materialize(told.mapInArrow(write, "name string, n_records long"), "warc-files")
    files.select("name").write.text(f"{folder.rstrip('/')}/{WRITTEN}")
    return files


def members(stream) -> Iterator["Member"]:
    """The gzip members of a file, one after another; unread ones are skipped."""
    rest = b""
    while rest or (rest := stream.read(READ_BYTES)):
        member = Member(stream, rest)
        yield member
        rest = member.skip()


class Member:
    """A gzip member that is unpacked only as far as it is read."""

    def __init__(self, stream, data: bytes) -> None:
        self.stream, self.packed, self.unpacker, self.ready = stream, data, zlib.decompressobj(31), b""

    def _more(self, least: int) -> bool:
        if self.unpacker.eof:
            return False
        data = self.packed or self.unpacker.unconsumed_tail or self.stream.read(READ_BYTES)
        if not data:
            raise EOFError("the last record is cut off")
        self.packed = b""
        self.ready += self.unpacker.decompress(data, least)
        return True

    def headers(self) -> tuple[dict[str, str], int]:
        """The lines up to the next empty one, by lower-cased name, and how many bytes they take."""
        while b"\r\n\r\n" not in self.ready:
            if not self._more(4096):
                raise EOFError("a record has no end of headers")
        head, self.ready = self.ready.split(b"\r\n\r\n", 1)
        lines = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
        return {name.strip().lower(): value.strip() for name, _, value in lines}, len(head) + 4

    def read(self, size: int) -> bytes:
        parts, got = [self.ready], len(self.ready)
        while got < size:
            self.ready = b""
            if not self._more(size - got):
                raise EOFError("a payload is cut off")
            parts.append(self.ready)
            got += len(self.ready)
        data = b"".join(parts)
        self.ready = data[size:]
        return data[:size]

    def skip(self) -> bytes:
        """Pass the rest of the member without keeping it; what follows is returned."""
        while self._more(READ_BYTES):
            self.ready = b""
        return self.unpacker.unused_data


class Files(InputPartition):
    def __init__(self, paths: list[str]) -> None:
        super().__init__(paths)
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.folder = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.wanted: dict[str, object] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality tests on header columns; Spark applies the others."""
        for f in filters:
            name = f.attribute[0] if isinstance(f, EqualTo) and len(f.attribute) == 1 else None
            if name in HEADER_COLUMNS and name not in self.wanted:
                self.wanted[name] = f.value
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        from pyarrow import fs

        system, path = locate(self.folder)
        found = system.get_file_info(fs.FileSelector(path, recursive=True, allow_not_found=True))
        root = path.rstrip("/")
        listed = [f.path for f in found if f.type == fs.FileType.File and f"{root}/{WRITTEN}/part-" in f.path]
        written = set()
        for part in listed:
            with system.open_input_stream(part) as stream:
                written |= set(stream.read().decode().split())
        marked = any(f.path == f"{root}/{WRITTEN}" for f in found)
        groups, size = [[]], 0
        for f in sorted(found, key=lambda f: f.path):
            if not f.path.endswith(".warc.gz") or marked and f.base_name not in written:
                continue
            if groups[-1] and size + f.size > PARTITION_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(self.folder.rstrip("/") + f.path[len(root) :])
            size += f.size
        return [Files(group) for group in groups]

    def _row(self, member: Member) -> tuple | None:
        head, _ = member.headers()
        known = {
            "record_type": head.get("warc-type"), "record_id": head.get("warc-record-id"), "page_id": page_of(head.get("warc-record-id")),
            "refers_to": page_of(head.get("warc-refers-to")), "url": head.get("warc-target-uri"),
        }
        if any(known[name] != value for name, value in self.wanted.items()):
            return None
        size, revisit = int(head.get("content-length", 0)), known["record_type"] == "revisit"
        if size and head.get("content-type", "").lower().startswith("application/http"):
            answer, taken = member.headers()
            # A revisit has no payload of its own; its headers describe the one it refers to.
            size = int(answer.get("content-length", 0)) if revisit else size - taken
        digest, payload = head.get("warc-payload-digest"), None
        digest = digest and digest.removeprefix("sha1:")
        if self.with_payload and not revisit:
            payload = member.read(size)
            if digest and len(digest) == 32 and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest.upper():
                raise ValueError(f"the payload of record {known['record_id']} is damaged")
        return *known.values(), digest, size, payload

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        names = [column.split()[0] for column in SCHEMA.split(", ")]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        rows, size = [], 0
        for path in partition.paths:
            with open_input(path) as stream:
                for member in members(stream):
                    if (row := self._row(member)) is not None:
                        rows.append(row)
                        size += len(row[-1] or b"")
                    if len(rows) >= 2000 or size > 16_000_000:
                        yield batch(rows)
                        rows, size = [], 0
        if rows:
            yield batch(rows)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``: a row for every record.

    With the option ``payload`` set to false the payloads are not unpacked and the
    column is null. It is null for revisits too; their ``payload_bytes`` and
    ``payload_digest`` describe the payload they refer to. It needs the session setting
    ``spark.sql.python.filterPushdown.enabled``; ``read_warc`` sees to that.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options)


def read_warc(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records of all archives in ``folder``, through ``WarcSource``.

    This lets the session hand predicates to Python data sources, which the reader needs.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)


def run_warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every row of ``pages`` and tell what the archives hold of each."""
    folder = new_run_folder(spark, "warc")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    write_warc(pages, folder)
    return read_warc(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
