"""Column lists shared by every module."""

from __future__ import annotations

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The first seven fields of a VCF record, lower-cased: the "site columns".
SITE_COLUMNS: list[str] = ["chrom", "pos", "id", "ref", "alt", "qual", "filter"]

# A wide row is identified by its sample and its seven site fields.
IDENTITY_COLUMNS: list[str] = ["sample_id", *SITE_COLUMNS]

# The ten fixed-position fields of a record, named as the VCF format does.
RECORD_FIELDS: list[str] = [*SITE_COLUMNS, "info", "format", "sample"]

# The 24 attribute columns of the cohort table, in table order.
COHORT_KEYS: list[str] = [
    "ac", "ad", "af", "an", "dp", "f1r2", "f2r1", "fractioninformativereads",
    "fs", "gp", "gq", "gt", "lod", "mb", "mq", "mqranksum", "pri", "ps", "qd",
    "r2_5p_bias", "readposranksum", "sb", "sor", "sq",
]

# The 32 cohort columns, in table order; every one is a string.
COHORT_COLUMNS: list[str] = [*IDENTITY_COLUMNS, *COHORT_KEYS]

COHORT_SCHEMA = StructType([StructField(c, StringType()) for c in COHORT_COLUMNS])

# One row per line of a VCF file, as landed.
LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("file_modified_at", TimestampType()),
        StructField("landed_at", TimestampType()),
    ]
)


def cohort_ddl(columns: list[str] = COHORT_COLUMNS) -> str:
    """DDL column list for an all-string table with the given columns."""
    return ", ".join(f"`{c}` STRING" for c in columns)
