"""Line classes, record fields and sample ids of VCF text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from varcove.functions.text import is_blank, trimmed_or_null
from varcove.schema import RECORD_FIELDS

BLANK, META, HEADER, COMMENT, RECORD = "blank", "meta", "header", "comment", "record"


def line_class(line: Column) -> Column:
    """Kind of a VCF line: blank, meta (##), header (#CHROM), comment (#) or record."""
    return (
        F.when(is_blank(line), F.lit(BLANK))
        .when(line.startswith("##"), F.lit(META))
        .when(line.startswith("#CHROM"), F.lit(HEADER))
        .when(line.startswith("#"), F.lit(COMMENT))
        .otherwise(F.lit(RECORD))
    )


def is_record(line: Column) -> Column:
    """A data line: does not start with '#' and is not blank."""
    return ~line.startswith("#") & ~is_blank(line)


def sample_id_of(file_name: Column) -> Column:
    """Sample id of a file: its base name up to the first dot, case kept."""
    return F.substring_index(file_name, ".", 1)


def cohort_sample_id(file_name: Column) -> Column:
    """A file's sample id as the cohort stores it: without spaces around it, null if empty."""
    return trimmed_or_null(sample_id_of(file_name))


def tab_fields(line: Column) -> Column:
    """The tab-separated fields of a line, trailing empty fields kept."""
    return F.split(line, "\t", -1)


def field_at(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based); null when missing or empty."""
    return F.nullif(F.get(fields, index), F.lit(""))


def record_field_columns(fields: Column) -> list[Column]:
    """The ten fixed-position record fields, named chrom .. sample."""
    return [field_at(fields, i).alias(name) for i, name in enumerate(RECORD_FIELDS)]
