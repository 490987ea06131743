"""A cohort's site frequencies as a stored table that follows every change of its samples.

Counts of different samples add up, so a change needs only the rows of the samples that it
touches: what they held is taken off and what they will hold is added. Each change writes
the counts as a new version, then changes the cohort, then makes that version the
current one. Both steps are recorded, so a change that was stopped goes on where it was
when it is called again under the same id, and one that was finished does nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varcove.functions.names import quote_ident, sql_string
from varcove.operators.merge import anti_join_new_samples, rows_of_samples, sample_ids
from varcove.operators.sites import SITE, cohort_site_frequency
from varcove.plans.cohort import CohortTable
from varcove.workspace import materialize

COUNTS = ["n_samples", "ac", "an"]


class SiteCounts:
    """The stored ``cohort_site_frequency`` of a cohort table; all its changes go through here."""

    def __init__(self, cohort: CohortTable) -> None:
        self.cohort, self.spark = cohort, cohort.spark
        self.name, self.log = f"{cohort.name}__site_counts", f"{cohort.name}__site_changes"

    def _quoted(self, name: str) -> str:
        return ".".join(quote_ident(p) for p in name.split("."))

    def create(self) -> SiteCounts:
        """Create cohort and counts where they are absent; a cohort that has rows is counted once."""
        self.cohort.create(if_absent=True)
        sites = ", ".join(f"{c} STRING" for c in SITE)
        counts = ", ".join(f"{c} BIGINT" for c in COUNTS)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._quoted(self.name)} ({sites}, {counts}, version STRING) USING parquet PARTITIONED BY (version)"
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self._quoted(self.log)} (change_id STRING, step STRING, number BIGINT) USING parquet")
        if not self._steps():
            self._change("start", self.cohort.read(), None, lambda: None)
        return self

    def _steps(self) -> list[tuple[str, str, int]]:
        """The recorded steps in order; each change has two."""
        self.spark.catalog.refreshTable(self.log)
        return [tuple(r) for r in self.spark.table(self.log).orderBy("number").collect()]

    def _record(self, change_id: str, step: str) -> None:
        row = [(change_id, step, len(self._steps()))]
        self.spark.createDataFrame(row, "change_id string, step string, number long").coalesce(1).write.insertInto(self.log)

    def _current(self) -> str | None:
        done = [change for change, step, _ in self._steps() if step == "done"]
        return done[-1] if done else None

    def _drop_version(self, version: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._quoted(self.name)} DROP IF EXISTS PARTITION (version = {sql_string(version)})")

    def _stored(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).where(F.col("version") == F.lit(self._current())).select(*SITE, *COUNTS)

    def read(self) -> DataFrame:
        """One row per site, with the columns of ``cohort_site_frequency``."""
        return self._stored().withColumn("af", F.when(F.col("an") != 0, F.col("ac") / F.col("an")))

    def _change(self, change_id: str, coming: DataFrame | None, leaving: DataFrame | None, apply: Callable[[], object]) -> None:
        steps = {step for change, step, _ in self._steps() if change == change_id}
        if "done" in steps:
            return
        before = self._current()
        if "counted" not in steps:
            parts = [self._stored()]
            for rows, sign in ((coming, 1), (leaving, -1)):
                if rows is not None:
                    parts.append(cohort_site_frequency(rows).select(*SITE, *[(F.col(c) * sign).alias(c) for c in COUNTS]))
            every = parts[0]
            for part in parts[1:]:
                every = every.unionByName(part)
            summed = every.groupBy(*SITE).agg(*[F.sum(c).alias(c) for c in COUNTS]).where("n_samples > 0")
            self._drop_version(change_id)  # what a stopped run may have left
            summed.withColumn("version", F.lit(change_id)).write.insertInto(self.name)
            self._record(change_id, "counted")
        apply()
        self._record(change_id, "done")
        if before is not None:
            self._drop_version(before)

    def load(self, rows: DataFrame, change_id: str) -> None:
        """Add every sample of ``rows`` that the cohort does not hold yet."""
        new = anti_join_new_samples(rows, self.cohort.read())
        self._change(change_id, new, None, lambda: self.cohort.merge_new_samples(rows, load_id=change_id))

    def replace(self, rows: DataFrame, change_id: str) -> None:
        """Put the samples of ``rows`` in the place of what the cohort holds of them."""
        rows = materialize(rows, "replacement")
        held = rows_of_samples(self.cohort.read(), sample_ids(rows))
        self._change(change_id, rows, held, lambda: self.cohort.overwrite_samples(rows))

    def delete(self, ids: list[str], change_id: str) -> None:
        """Remove all rows of the samples ``ids``."""
        held = self.cohort.read().where(F.col("sample_id").isin(ids))
        self._change(change_id, None, held, lambda: self.cohort.delete_samples(ids))
