"""Each query with a SQL statement of its result returns the same rows in DuckDB."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.compare import diff
from tests.registry import job

SQL_FILES = sorted((Path(__file__).resolve().parent.parent / "varcove").rglob("*.sql"))


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_odd_tables(spark, odd_dir, sql_file):
    assert diff(job(sql_file.stem)(spark, odd_dir), odd_dir, sql_file.read_text()) == ""


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_smallest_scale(spark, small_dir, sql_file):
    assert diff(job(sql_file.stem)(spark, small_dir), small_dir, sql_file.read_text()) == ""
