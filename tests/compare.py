"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ["vcf_lines", "variant_attributes", "staging_wide", "cohort_variants", "population_variants"]


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _cell(v) -> str:
    if v is None:
        return "<null>"
    if isinstance(v, float):
        if math.isnan(v):
            return "<null>"
        return f"{v:.9g}"
    if hasattr(v, "isoformat"):
        # Dates and timestamps from either engine: UTC, a bare date at midnight.
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_cell(x) for x in v) + "]"
    if hasattr(v, "tolist"):
        return _cell(v.tolist())
    try:
        if pd.isna(v):
            return "<null>"
    except (TypeError, ValueError):
        pass
    return str(v)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted(tuple(_cell(v) for v in row) for row in df[columns].itertuples(index=False))


def spark_rows(df: DataFrame) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def diff(got: DataFrame, tables_dir: str, sql: str, limit: int = 8) -> str:
    """An empty string when equal as multisets; else a short description."""
    expected = duckdb_result(tables_dir, sql)
    actual = spark_rows(got)
    if list(expected.columns) != list(actual.columns):
        return f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    e, a = rows_of(expected, list(expected.columns)), rows_of(actual, list(expected.columns))
    if e == a:
        return ""
    es, as_ = pd.Series(e).value_counts(), pd.Series(a).value_counts()
    only_e = [r for r in es.index if as_.get(r, 0) < es[r]][:limit]
    only_a = [r for r in as_.index if es.get(r, 0) < as_[r]][:limit]
    return f"rows {len(a)} vs expected {len(e)}\n missing: {only_e}\n extra: {only_a}"
