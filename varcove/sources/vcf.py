"""VCF text as DataFrames: lines, then records.

Two inputs give the same line table (``file_name, line_no, line,
file_modified_at, landed_at``): a table of landed lines, or raw VCF files read
with Spark's text source, plain or gzip (several gzip members in one file are
all read). Records are the data lines split on tabs into ten named fields.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varcove.functions.records import (
    cohort_sample_id,
    is_blank,
    is_record,
    record_field_columns,
    sample_id_of,
    tab_fields,
)

# A split has at most one row more than bytes, so twice its byte offset plus the row
# number orders every line of a file, across splits.
_PARTITION_ROW_MASK = (1 << 33) - 1


class BatchError(ValueError):
    """A batch of VCF files that must not be loaded as it is."""


def _matched_files(spark: SparkSession, pattern: str) -> list[str]:
    """Names of all files that a path or glob matches, also those that Spark would skip."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(pattern)
    system = path.getFileSystem(sc._jsc.hadoopConfiguration())
    names = []
    for found in system.globStatus(path) or []:
        inside = system.listStatus(found.getPath()) if found.isDirectory() else [found]
        names += [f.getPath().getName() for f in inside]
    # Checksums and the end mark that Hadoop writers leave hold no lines.
    return [n for n in names if n != "_SUCCESS" and not (n.startswith(".") and n.endswith(".crc"))]


def _check_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    out = []
    for p in paths:
        names = _matched_files(spark, p)
        if not names:
            raise BatchError(f"{p}: no such file")
        for base in names:
            _check_name(p, base)
        out.append(p)
    if not out:
        raise BatchError("no input paths")
    return out


def _check_name(p: str, base: str) -> None:
    if base.startswith(("_", ".")):
        raise BatchError(f"{p}: Spark skips {base!r}, as its name starts with '_' or '.'")
    if base.endswith(".bgz"):
        raise BatchError(f"{p}: rename block-gzip file {base!r} to .gz so it is decompressed")


def read_vcf_files(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Raw VCF files (plain or .gz, paths or globs) as a line table.

    ``line_no`` increases with the position of the line in its file but is not
    contiguous; ``landed_at`` is the file's modification time, as files read
    straight from storage carry no separate arrival time.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(_check_paths(spark, paths))
    name = F.col("_metadata.file_name")
    # The metadata file name is URL-encoded; keep a literal '+' while decoding.
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    row = F.monotonically_increasing_id().bitwiseAND(F.lit(_PARTITION_ROW_MASK))
    line_no = 2 * F.col("_metadata.file_block_start") + row
    modified = F.col("_metadata.file_modification_time")
    return raw.select(
        decoded.alias("file_name"),
        line_no.alias("line_no"),
        F.col("value").alias("line"),
        modified.alias("file_modified_at"),
        modified.alias("landed_at"),
    )


def scan_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line, unchanged: ``file_name, line_no, value``."""
    return lines.where(~is_blank(F.col("line"))).select(
        "file_name", "line_no", F.col("line").alias("value")
    )


def split_vcf_records(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Record lines split on tabs into the ten fields, tagged with ``sample_id``.

    Fields are taken by position whatever the header says; a missing or empty
    field is null and fields after the tenth are ignored. With ``keep_line`` the
    raw line and the field count are kept as ``line`` and ``n_fields``.
    """
    # Split once per line, then pick fields from the array.
    split = lines.where(is_record(F.col("line"))).select(
        "file_name", "line_no", "line", tab_fields(F.col("line")).alias("_fields")
    )
    fields = F.col("_fields")
    extra = [F.col("line"), F.size(fields).alias("n_fields")] if keep_line else []
    return split.select(
        "file_name",
        "line_no",
        sample_id_of(F.col("file_name")).alias("sample_id"),
        *record_field_columns(fields),
        *extra,
    )


def check_one_file_per_sample(lines: DataFrame) -> None:
    """Raise BatchError when two files of a batch give the same sample id."""
    clashes = (
        lines.select("file_name")
        .distinct()
        .groupBy(cohort_sample_id(F.col("file_name")).alias("sample_id"))
        .agg(F.count("*").alias("n_files"), F.min("file_name").alias("example"))
        .where("n_files > 1")
        .limit(5)
        .collect()
    )
    if clashes:
        shown = ", ".join(f"{r.sample_id!r} ({r.n_files} files, e.g. {r.example!r})" for r in clashes)
        raise BatchError(f"several files share a sample id: {shown}")
