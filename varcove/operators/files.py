"""File-level views of landed VCF lines: kinds of line, headers, manifests.

Each is one aggregation by file name (partial aggregation keeps a large file
from landing whole on one task) or a small per-file step after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varcove.functions.names import normalized_name
from varcove.functions.records import RECORD, line_class, sample_id_of, tab_fields

_DAY_MICROS = 86_400 * 1_000_000


def line_class_counts(lines: DataFrame) -> DataFrame:
    """Lines per file and kind: blank, meta, header, comment, record."""
    return lines.groupBy("file_name", line_class(F.col("line")).alias("line_class")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def first_header_lines(lines: DataFrame) -> DataFrame:
    """Per file, its first line starting with '#CHROM' (by line number)."""
    return (
        lines.where(F.col("line").startswith("#CHROM"))
        .groupBy("file_name")
        .agg(F.min_by("line", "line_no").alias("header"))
    )


def header_sample_mismatch(lines: DataFrame) -> DataFrame:
    """Files whose header names a sample other than the file name's sample id."""
    headers = first_header_lines(lines).select(
        "file_name",
        sample_id_of(F.col("file_name")).alias("sample_id"),
        F.get(tab_fields(F.col("header")), 9).alias("header_sample"),
    )
    return headers.where(
        F.col("header_sample").isNull() | (F.col("header_sample") != F.col("sample_id"))
    )


def normalize_header_names(lines: DataFrame) -> DataFrame:
    """Header fields per file: position, original, normalized name, clash flag."""
    fields = first_header_lines(lines).select(
        "file_name", F.posexplode(tab_fields(F.col("header"))).alias("pos0", "original")
    )
    named = fields.select(
        "file_name",
        (F.col("pos0") + 1).cast("int").alias("position"),
        "original",
        normalized_name(F.col("original")).alias("normalized"),
    )
    same = Window.partitionBy("file_name", "normalized")
    return named.withColumn("clash", F.count(F.lit(1)).over(same) > 1)


def sample_file_manifest(lines: DataFrame) -> DataFrame:
    """One row per file: sample, header sample, sample columns, sizes, times."""
    kind = line_class(F.col("line"))
    is_header = F.col("line").startswith("#CHROM")
    per_file = lines.groupBy("file_name").agg(
        F.min_by(F.when(is_header, F.col("line")), F.when(is_header, F.col("line_no")))
        .alias("header"),
        F.count(F.when(kind == RECORD, 1)).alias("n_records"),
        F.count(F.when(F.col("line").startswith("##"), 1)).alias("n_meta_lines"),
        F.max("file_modified_at").alias("file_modified_at"),
        F.max("landed_at").alias("landed_at"),
    )
    fields = tab_fields(F.col("header"))
    return per_file.select(
        "file_name",
        sample_id_of(F.col("file_name")).alias("sample_id"),
        F.get(fields, 9).alias("header_sample"),
        F.when(F.col("header").isNotNull(), F.size(fields) - 9).cast("int").alias("n_sample_columns"),
        "n_records",
        "n_meta_lines",
        "file_modified_at",
        "landed_at",
    )


def sample_id_collisions(lines: DataFrame) -> DataFrame:
    """Files whose sample ids clash exactly or differ only in letter case."""
    files = lines.select("file_name").distinct().select(
        "file_name", sample_id_of(F.col("file_name")).alias("sample_id")
    ).withColumn("folded_id", F.lower("sample_id"))
    by_folded = Window.partitionBy("folded_id")
    by_exact = Window.partitionBy("sample_id")
    return (
        files.withColumn("n_folded", F.count(F.lit(1)).over(by_folded))
        .withColumn("n_exact", F.count(F.lit(1)).over(by_exact))
        .where("n_folded >= 2")
        .select("folded_id", "file_name", "sample_id", (F.col("n_exact") >= 2).alias("exact_clash"))
    )


def file_times(lines: DataFrame) -> DataFrame:
    """Per file: latest modification and landing times and the delay in micros."""
    per_file = lines.groupBy("file_name").agg(
        F.max("file_modified_at").alias("file_modified_at"), F.max("landed_at").alias("landed_at")
    )
    return per_file.withColumn(
        "delay_us", F.unix_micros("landed_at") - F.unix_micros("file_modified_at")
    )


def late_file_report(lines: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Files that landed more than ``max_delay_days`` after they were modified."""
    times = file_times(lines)
    return times.where(F.col("delay_us") > max_delay_days * _DAY_MICROS).select(
        "file_name",
        sample_id_of(F.col("file_name")).alias("sample_id"),
        "file_modified_at",
        "landed_at",
        F.floor(F.col("delay_us") / _DAY_MICROS).cast("int").alias("delay_days"),
    )


def utc_day(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _DAY_MICROS).cast("int"))


def header_definition_conflicts(lines: DataFrame) -> DataFrame:
    """Header definitions (reference, contigs, filters, attributes) that differ between files.

    One row per section, id and definition where an id has two or more definitions,
    with the files that hold it.
    """
    line = F.col("line")
    is_reference = line.startswith("##reference=")
    section = F.when(is_reference, "reference").otherwise(
        F.regexp_extract(line, "^##(FILTER|INFO|FORMAT|contig)=<ID=", 1)
    )
    name = F.when(is_reference, "").otherwise(F.regexp_extract(line, "^##[A-Za-z]+=<ID=([^,>]*)", 1))
    definitions = lines.where(line.startswith("##")).select(
        "file_name", section.alias("section"), name.alias("id"),
        F.substr(line, F.locate("=", line) + 1).alias("definition"),
    ).where("section <> ''")
    held = definitions.groupBy("section", "id", "definition").agg(
        F.countDistinct("file_name").alias("n_files"), F.min("file_name").alias("first_file")
    )
    several = held.groupBy("section", "id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return held.join(several, ["section", "id"], "left_semi")
