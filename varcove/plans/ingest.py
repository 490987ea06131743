"""VCF batch into the cohort: flatten, conform, merge or replace whole samples."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varcove.functions.records import cohort_sample_id
from varcove.functions.text import trimmed_or_null
from varcove.operators.checks import bad_position, record_problems
from varcove.operators.compare import blocked_samples_report
from varcove.operators.conform import conform_to_cohort
from varcove.operators.flatten import vcf_to_wide
from varcove.operators.merge import rows_of_samples, sample_ids
from varcove.operators.reports import count_by_sample
from varcove.plans.cohort import CohortTable
from varcove.schema import COHORT_KEYS, IDENTITY_COLUMNS, SITE_COLUMNS
from varcove.sources.vcf import BatchError, check_one_file_per_sample, split_vcf_records
from varcove.workspace import materialize


def batch_rows(lines: DataFrame, keys: list[str] = COHORT_KEYS) -> DataFrame:
    """A batch's wide rows conformed to the cohort columns."""
    return conform_to_cohort(vcf_to_wide(lines, keys))


def ingest_batch_counts(lines: DataFrame) -> DataFrame:
    """Wide rows per sample of a batch (what an ingest reports as staged)."""
    return count_by_sample(vcf_to_wide(lines, COHORT_KEYS))


def batch_summary(lines: DataFrame) -> DataFrame:
    """``sample_id, found, n``: what one reading of a batch tells about its records.

    Where ``found`` is null, ``n`` counts the sample's wide rows, that is its different
    sites. Elsewhere ``found`` is a malformed record with its place and ``problems``.
    """
    checked = record_problems(split_vcf_records(lines, keep_line=True))
    # ``problems`` is named once, as every use would parse the record again.
    malformed = F.transform(
        F.filter(F.array("problems"), lambda p: F.size(p) > 0),
        lambda p: F.struct("file_name", "line_no", p.alias("problems")),
    )
    rows = checked.select(*IDENTITY_COLUMNS, F.explode(F.concat(F.array(F.lit(None)), malformed)).alias("found"))
    sites = [F.when(F.col("found").isNull(), F.col(c)).alias(c) for c in SITE_COLUMNS]
    return rows.select("sample_id", *sites, "found").distinct().groupBy("sample_id", "found").agg(F.count("*").alias("n"))


def rows_of_files(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Cohort rows of only those files whose sample is one of ``ids``."""
    keyed = lines.withColumn("_sample", cohort_sample_id(F.col("file_name")))
    return batch_rows(keyed.join(ids.select(F.col("sample_id").alias("_sample")), "_sample", "left_semi").drop("_sample"))


def blocked_samples(lines: DataFrame, cohort_rows: DataFrame) -> DataFrame:
    """Batch samples that the cohort already holds, and whether their content changed.

    Only files of such samples are flattened, and only cohort rows of samples with a
    file in the batch are compared.
    """
    files = lines.select("file_name").distinct().select(cohort_sample_id(F.col("file_name")).alias("sample_id"))
    batch = rows_of_files(lines, sample_ids(cohort_rows))
    return blocked_samples_report(batch, rows_of_samples(cohort_rows, files))


def ingest_vcf(lines: DataFrame, cohort: CohortTable, load_id: str | None = None) -> DataFrame:
    """Add every sample of the batch that the cohort does not hold yet.

    Fails before writing anything if two files give one sample id. Creates the
    cohort if absent. The batch is read once for its checks, counts and sample ids; then
    only the files of new samples are flattened. Malformed records are loaded all the same, and listed with their
    problems in the table ``<cohort>__problems`` under the load's id. With a
    ``load_id``, rerunning a stopped load finishes it without inserting a row twice.
    The batch's wide rows per sample are stored in ``<cohort>__reports`` and returned.
    """
    check_one_file_per_sample(lines)
    load_id = load_id or uuid.uuid4().hex
    summary = materialize(batch_summary(lines), "batch-summary")
    malformed = summary.where("found IS NOT NULL")
    cohort.set_aside(malformed.select("found.file_name", "found.line_no", "sample_id", "found.problems"), load_id)
    counts = summary.where("found IS NULL").select("sample_id", F.col("n").alias("cnt"))
    ids = counts.select(trimmed_or_null(F.col("sample_id")).alias("sample_id")).distinct()
    cohort.load_new_samples(ids, lambda new: rows_of_files(lines, new), load_id)
    return cohort.keep_report(counts, load_id)


def check_batch_parses(lines: DataFrame) -> None:
    """Raise BatchError when a record lacks fields or a position, as text of another kind does."""
    broken = split_vcf_records(lines, keep_line=True).where((F.col("n_fields") < 8) | bad_position(F.col("pos")))
    found = record_problems(broken).select("file_name", "line_no", "problems").limit(5).collect()
    if found:
        shown = ", ".join(f"{r.file_name!r} line {r.line_no}: {', '.join(r.problems)}" for r in found)
        raise BatchError(f"records that do not parse: {shown}")


def replace_samples_from_batch(lines: DataFrame, cohort: CohortTable) -> None:
    """Every sample in the batch replaces whatever rows the cohort held for it.

    A batch with records that do not parse is refused. The batch is flattened and
    written before any partition is swapped, so a failure removes nothing; running it
    again gives the same cohort.
    """
    check_one_file_per_sample(lines)
    check_batch_parses(lines)
    cohort.create(if_absent=True)
    cohort.overwrite_samples(batch_rows(lines))
