"""Landed VCF lines as a stream: record counts, daily counts, continuous ingest.

Sources are file streams with a declared schema; progress lives in a
checkpoint folder, so a stopped query restarts where it left off. Sinks are
written so that replaying a micro-batch after a failure rewrites the same
output instead of adding to it: either the complete result of a stateful
aggregation, a folder keyed by batch id, or whole samples of the cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from varcove.functions.records import cohort_sample_id, is_record, sample_id_of
from varcove.operators.files import utc_day
from varcove.plans.cohort import CohortTable
from varcove.plans.ingest import batch_rows
from varcove.schema import LINES_SCHEMA
from varcove.sources.tables import spread
from varcove.workspace import materialize

_DAY_MICROS = 86_400 * 1_000_000


def read_landed_lines(
    spark: SparkSession, folder: str, file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the landed line files (Parquet) of ``folder`` matching ``file_pattern``.

    The schema is declared, so no file is read to infer it.
    """
    reader = spark.readStream.schema(LINES_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_sample_counts(
    spark: SparkSession, source: str, checkpoint: str, sink: str, file_pattern: str = "*.parquet"
) -> StreamingQuery:
    """Running record count per sample; the complete table is written each batch.

    State holds one count per sample; processes what has landed, then stops.
    """
    lines = read_landed_lines(spark, source, file_pattern)
    counts = (
        lines.where(is_record(F.col("line")))
        .groupBy(sample_id_of(F.col("file_name")).alias("sample_id"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return query


def stream_daily_partials(
    spark: SparkSession, source: str, checkpoint: str, sink: str, max_delay_days: int = 7,
    file_pattern: str = "*.parquet",
) -> StreamingQuery:
    """Per batch: record lines per (UTC day of modification, file, late flag).

    Each batch writes ``<sink>/batch=<id>``, replaced if the batch is replayed.
    """
    lines = read_landed_lines(spark, source, file_pattern)

    def write(batch: DataFrame, batch_id: int) -> None:
        late = (F.unix_micros("landed_at") - F.unix_micros("file_modified_at")) > (
            max_delay_days * _DAY_MICROS
        )
        partial = spread(batch).groupBy(
            utc_day(F.col("file_modified_at")).alias("day"), "file_name", late.alias("late")
        ).agg(F.count(F.when(is_record(F.col("line")), 1)).alias("n_records"))
        partial.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    query = (
        lines.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return query


def daily_counts(partials: DataFrame) -> DataFrame:
    """On-time files and records per day from the batch partials."""
    return (
        partials.where(~F.col("late"))
        .groupBy("day")
        .agg(F.countDistinct("file_name").alias("n_files"), F.sum("n_records").cast("bigint").alias("n_records"))
    )


def late_files(partials: DataFrame) -> DataFrame:
    """Files left out of the daily counts because they landed late."""
    return partials.where(F.col("late")).select("file_name", "day").distinct()


def files_to_load(batch: DataFrame, cohort: CohortTable) -> DataFrame:
    """``sample_id`` and ``file_name`` of the batch's files that the cohort takes.

    A sample that the cohort lacks takes its earliest-landed file of the batch. A sample
    that a stream loaded takes further lines of the same file, and no other file.
    """
    files = batch.groupBy("file_name").agg(F.min("landed_at").alias("landed_at")).withColumn(
        "sample_id", cohort_sample_id(F.col("file_name"))
    )
    held = cohort.sample_ids()
    first = F.min_by("file_name", F.struct("landed_at", "file_name")).alias("file_name")
    new = files.join(held, "sample_id", "left_anti").groupBy("sample_id").agg(first)
    more = files.join(held, "sample_id", "left_semi").join(cohort.loaded_files(), ["sample_id", "file_name"], "left_semi")
    return new.unionByName(more.select("sample_id", "file_name"))


def stream_ingest(
    spark: SparkSession, source: str, checkpoint: str, cohort: CohortTable,
    file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load landed VCF files into the cohort, each new sample once.

    The lines of one VCF file may arrive over several batches: a sample is then built
    again from all lines of its file that have landed. Every batch replaces whole
    samples, so a batch replayed after a stop gives the same cohort.
    """
    cohort.create(if_absent=True)
    lines = read_landed_lines(spark, source, file_pattern, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        chosen = materialize(files_to_load(spread(batch), cohort), "stream-files")
        cohort.remember_files(chosen)
        landed = batch.sparkSession.read.schema(LINES_SCHEMA).option("pathGlobFilter", file_pattern).parquet(source)
        cohort.overwrite_samples(batch_rows(spread(landed).join(chosen, "file_name", "left_semi")))

    query = (
        lines.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return query
