"""Names: quoted identifiers, header column names, staging table names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_ident(name: str) -> str:
    """Backtick-quote an identifier for SQL or ``F.col``."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column by exact name, whatever characters it holds."""
    return F.col(quote_ident(name))


def sql_string(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def normalized_name(name: Column) -> Column:
    """A header field as a column name: lower-cased, every '#' removed."""
    return F.replace(F.lower(name), F.lit("#"), F.lit(""))


def staging_table_name(sample_id: Column, prefix: str = "vcf_tmp_") -> Column:
    """A legal, collision-free table name for one sample's staged rows.

    The id is lower-cased with every character outside a-z and 0-9 replaced by
    '_', then suffixed with 8 hex digits of a hash of the original id, so ids
    that differ only in case or punctuation still get distinct names.
    """
    body = F.regexp_replace(F.lower(sample_id), r"[^a-z0-9]", "_")
    suffix = F.substr(F.sha2(sample_id, 256), F.lit(1), F.lit(8))
    return F.concat(F.lit(prefix), body, F.lit("_"), suffix)
