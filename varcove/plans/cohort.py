"""The cohort table: a managed Parquet table partitioned by ``sample_id``.

Every change the loader makes concerns whole samples, so each maps onto
partition operations of a built-in Parquet table:

* merge new samples: a dynamic partition overwrite of only the samples the
  cohort lacks, decided once per load and recorded in a small ledger table,
  so rerunning a stopped load rewrites its own samples instead of doubling
  them;
* delete a sample: ``ALTER TABLE ... DROP PARTITION`` (managed tables only,
  so the files go with it);
* replace samples: a dynamic partition overwrite of the batch's samples;
* clear: ``TRUNCATE TABLE``; drop: ``DROP TABLE ... PURGE``.

One writer at a time is assumed; the table format has no snapshot isolation.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varcove.functions.names import quote_ident, sql_string
from varcove.operators.compare import samples_with_repeats
from varcove.operators.merge import anti_join_new_samples, rows_of_samples, sample_ids
from varcove.workspace import materialize as materialize_rows
from varcove.schema import COHORT_COLUMNS, cohort_ddl

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession) -> Iterator[None]:
    """Within the block, an overwrite replaces only the partitions it writes.

    ``spark`` must be the session that runs the write (inside a streaming
    ``foreachBatch`` that is the batch's own session). The mode is checked
    before yielding, because a static overwrite would empty the whole table.
    """
    old = spark.conf.get(_OVERWRITE_MODE)
    spark.conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        if spark.conf.get(_OVERWRITE_MODE).lower() != "dynamic":
            raise RuntimeError("dynamic partition overwrite could not be enabled")
        yield
    finally:
        spark.conf.set(_OVERWRITE_MODE, old)


def _qualified(name: str) -> str:
    return ".".join(quote_ident(p) for p in name.split("."))


class CohortTable:
    """A cohort table by qualified name, with the whole-sample operations."""

    def __init__(
        self, spark: SparkSession, name: str, columns: list[str] = COHORT_COLUMNS,
        key: str = "sample_id",
    ) -> None:
        self.spark = spark
        self.name = name
        self.columns = list(columns)
        self.key = key
        self.ledger = f"{name}__loads"
        self.quarantine = f"{name}__problems"
        self.files = f"{name}__files"
        self.reports = f"{name}__reports"

    # -- life cycle -------------------------------------------------------
    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self, if_absent: bool = True) -> "CohortTable":
        """Create the empty table (fails if it exists unless ``if_absent``)."""
        guard = "IF NOT EXISTS " if if_absent else ""
        self.spark.sql(
            f"CREATE TABLE {guard}{_qualified(self.name)} ({cohort_ddl(self.columns)}) "
            f"USING parquet PARTITIONED BY ({quote_ident(self.key)})"
        )
        return self

    def create_as(self, rows: DataFrame) -> "CohortTable":
        """Create the table holding ``rows`` (in cohort columns); fails if it exists."""
        (
            rows.select(*self.columns)
            .hint("rebalance", self.key)
            .write.format("parquet")
            .partitionBy(self.key)
            .mode("errorifexists")
            .saveAsTable(self.name)
        )
        return self

    def _fresh(self, name: str) -> DataFrame:
        # Writes from another session (a streaming batch runs on a clone) leave
        # this session's cached file listing stale; refresh before reading.
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def read(self) -> DataFrame:
        """Rows in cohort column order (the partition column is stored last)."""
        return self._fresh(self.name).select(*self.columns)

    def sample_ids(self) -> DataFrame:
        return sample_ids(self._fresh(self.name), self.key)

    def _ensure_managed(self) -> None:
        table = self.spark.catalog.getTable(self.name)
        if table.tableType.upper() != "MANAGED":
            raise ValueError(
                f"{self.name} is {table.tableType}; dropping its partitions would leave files behind"
            )

    def clear(self) -> None:
        """Delete every row, keeping the table and its schema."""
        self.spark.sql(f"TRUNCATE TABLE {_qualified(self.name)}")

    def drop(self) -> None:
        """Drop the table and its data files; an absent table is not an error."""
        self.spark.sql(f"DROP TABLE IF EXISTS {_qualified(self.name)} PURGE")
        for beside in (self.ledger, self.quarantine, self.files, self.reports):
            self.spark.sql(f"DROP TABLE IF EXISTS {_qualified(beside)} PURGE")

    # -- writes -----------------------------------------------------------
    def _table_order(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.spark.table(self.name).columns)

    def append(self, rows: DataFrame) -> None:
        """Append rows as they are (cohort columns)."""
        self._table_order(rows.select(*self.columns)).write.insertInto(self.name)

    def overwrite_samples(self, rows: DataFrame) -> None:
        """Replace every sample present in ``rows`` by its rows there.

        Rows are written first and each touched partition is swapped at job
        commit, so a failure while computing ``rows`` removes nothing.
        """
        staged = self._table_order(rows.select(*self.columns)).hint("rebalance", self.key)
        with dynamic_partition_overwrite(staged.sparkSession):
            staged.write.insertInto(self.name, overwrite=True)

    def dedupe(self) -> DataFrame:
        """Remove exact repeated rows, rewriting only the samples that hold them.

        Returns the ids of the rewritten samples. The distinct rows are written
        to the shared folder first, which also cuts the plan's link to the table
        about to be overwritten.
        """
        current = self.read()
        affected = materialize_rows(samples_with_repeats(current, self.columns), "dedupe-ids")
        distinct_rows = materialize_rows(
            rows_of_samples(current, affected, self.key).distinct(), "dedupe-rows"
        )
        self.overwrite_samples(distinct_rows)
        return affected

    def delete_sample(self, sample_id: str) -> None:
        """Remove all rows of one sample (exact, case-sensitive match)."""
        self.delete_samples([sample_id])

    def delete_samples(self, ids: list[str]) -> None:
        """Remove all rows of several samples in one statement."""
        self._ensure_managed()
        parts = ", ".join(f"PARTITION ({quote_ident(self.key)} = {sql_string(i)})" for i in ids)
        if parts:
            self.spark.sql(f"ALTER TABLE {_qualified(self.name)} DROP IF EXISTS {parts}")

    def _keep_beside(self, table: str, rows: DataFrame, load_id: str) -> DataFrame:
        """Store what a load tells in a table beside the cohort, replacing that of a rerun; returns it."""
        rows = rows.withColumn("load_id", F.lit(load_id))
        if not self.spark.catalog.tableExists(table):
            rows.limit(0).write.format("parquet").partitionBy("load_id").saveAsTable(table)
        with dynamic_partition_overwrite(rows.sparkSession):
            rows.write.insertInto(table, overwrite=True)
        return self._fresh(table).where(F.col("load_id") == load_id).drop("load_id")

    def set_aside(self, problems: DataFrame, load_id: str) -> None:
        """Keep a load's problem records in the quarantine table."""
        self._keep_beside(self.quarantine, problems, load_id)

    def keep_report(self, counts: DataFrame, load_id: str) -> DataFrame:
        """Keep a load's rows per sample in the table of reports; returns the stored report."""
        return self._keep_beside(self.reports, counts, load_id)

    def _ensure_files(self) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_qualified(self.files)} "
            "(sample_id STRING, file_name STRING, loaded_at TIMESTAMP) USING parquet"
        )

    def remember_files(self, chosen: DataFrame) -> None:
        """Record from which file (``file_name``) each ``sample_id`` is loaded."""
        self._ensure_files()
        chosen.select("sample_id", "file_name", F.current_timestamp()).write.insertInto(self.files)

    def loaded_files(self) -> DataFrame:
        """The file that each streamed sample was last loaded from."""
        self._ensure_files()
        return self._fresh(self.files).groupBy("sample_id").agg(
            F.max_by("file_name", "loaded_at").alias("file_name")
        )

    # -- merge ------------------------------------------------------------
    def _ensure_ledger(self) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_qualified(self.ledger)} "
            "(load_id STRING, sample_id STRING, kind STRING) USING parquet"
        )

    def _load_marks(self, load_id: str) -> set[str]:
        rows = (
            self._fresh(self.ledger)
            .where((F.col("load_id") == load_id) & F.col("sample_id").isNull())
            .select("kind").distinct().collect()
        )
        return {r.kind for r in rows}

    def _ledger_samples(self, load_id: str) -> DataFrame:
        return (
            self._fresh(self.ledger)
            .where((F.col("load_id") == load_id) & (F.col("kind") == "sample"))
            .select(F.col("sample_id").alias(self.key))
        )

    def merge_new_samples(
        self, rows: DataFrame, load_id: str | None = None, materialize: bool = True
    ) -> DataFrame:
        """Insert all rows of every sample the cohort does not hold yet.

        A sample with even one cohort row is skipped whole; existing rows are
        never changed. The decision is recorded under ``load_id`` before any row
        is written, so calling again with the same ``load_id`` after a stop
        finishes that load without adding a row twice. Creates the table if
        absent. Returns the ids of the samples this load inserts.

        With ``materialize`` the rows are written once to the shared folder
        first, so the plan and the insert read them rather than recomputing
        the batch.
        """
        if materialize:
            rows = materialize_rows(rows, "merge-batch")
        return self.load_new_samples(
            sample_ids(rows, self.key), lambda new: rows_of_samples(rows, new, self.key), load_id
        )

    def load_new_samples(
        self, ids: DataFrame, rows_of: Callable[[DataFrame], DataFrame], load_id: str | None = None
    ) -> DataFrame:
        """As ``merge_new_samples``, for rows that are made only once the samples are chosen.

        ``ids`` holds the batch's sample ids; ``rows_of`` gives the rows of the ids it
        is handed.
        """
        self.create(if_absent=True)
        self._ensure_ledger()
        load_id = load_id or uuid.uuid4().hex
        marks = self._load_marks(load_id)
        if "done" in marks:
            return self._ledger_samples(load_id)
        if "planned" not in marks:
            new_ids = anti_join_new_samples(ids, self._fresh(self.name), self.key)
            plan = new_ids.select(
                F.lit(load_id).alias("load_id"), F.col(self.key).alias("sample_id"),
                F.lit("sample").alias("kind"),
            ).unionByName(
                self.spark.createDataFrame(
                    [(load_id, None, "planned")], "load_id string, sample_id string, kind string"
                )
            )
            # One file, so the plan and its mark become visible together.
            plan.repartition(1).write.insertInto(self.ledger)
        planned = self._ledger_samples(load_id)
        self.overwrite_samples(rows_of(planned))
        self.spark.createDataFrame(
            [(load_id, None, "done")], "load_id string, sample_id string, kind string"
        ).write.insertInto(self.ledger)
        return planned

