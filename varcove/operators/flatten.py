"""From records to attributes: long form, key discovery, wide form, pivot.

The wide form is built without exploding records: each record's first value
per key is looked up inside the row, then records are sorted by sample, site and
place, and per key the value of the earliest record that has one is kept. That is
a single shuffle fed one row per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varcove.functions.attributes import attribute_entries, record_values
from varcove.functions.names import col
from varcove.schema import COHORT_KEYS, IDENTITY_COLUMNS
from varcove.sources.vcf import split_vcf_records


def _entries(records: DataFrame) -> Column:
    return attribute_entries(F.col("info"), F.col("format"), F.col("sample"))


def explode_attributes(lines: DataFrame) -> DataFrame:
    """One row per record and attribute, keys in their written case.

    ``attr_index`` counts from 0 over INFO then FORMAT attributes and
    ``source`` says which of the two the attribute came from.
    """
    records = split_vcf_records(lines)
    return records.select(
        "file_name",
        "line_no",
        *IDENTITY_COLUMNS,
        F.posexplode(_entries(records)).alias("attr_index", "entry"),
    ).select(
        "file_name",
        "line_no",
        F.col("attr_index").cast("int").alias("attr_index"),
        F.col("entry.source").alias("source"),
        *IDENTITY_COLUMNS,
        F.col("entry.key").alias("key"),
        F.col("entry.value").alias("value"),
    )


def discover_attribute_keys(lines: DataFrame) -> DataFrame:
    """Every lower-cased attribute key with the records and files using it.

    Flags count as keys; FORMAT keys without a value do not.
    """
    records = split_vcf_records(lines)
    per_record = records.select(
        "file_name",
        F.explode(
            F.array_distinct(F.transform(_entries(records), lambda e: F.lower(e["key"])))
        ).alias("key"),
    )
    per_file = per_record.groupBy("key", "file_name").agg(F.count("*").alias("n"))
    return per_file.groupBy("key").agg(
        F.sum("n").cast("bigint").alias("n_records"), F.count("*").alias("n_files")
    )


def _record_values(records: DataFrame, keys: list[str]) -> DataFrame:
    """Per record: identity, order and the first non-null value of each key."""
    values = record_values(F.col("info"), F.col("format"), F.col("sample"), keys)
    place = F.struct("line_no", "file_name").alias("_ord")
    return records.select(*IDENTITY_COLUMNS, place, *[v.alias(k) for k, v in zip(keys, values)])


def collect_keys(lines: DataFrame) -> list[str]:
    """Sorted distinct lower-cased keys present in the records: the columns of a wide table."""
    return [r.key for r in discover_attribute_keys(lines).select("key").orderBy("key").collect()]


def vcf_to_wide(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per (sample_id, site fields) with one text column per key.

    Keys are lower-cased; per key the first non-null value by line order, then
    attribute order, wins. Values stay exactly as written. With ``keys=None``
    the keys present in the data become the columns, sorted.
    """
    keys = list(keys) if keys is not None else collect_keys(lines)
    per_record = _record_values(split_vcf_records(lines), keys)
    # Sorted once, a site's first values are read off in order; an aggregation would keep and
    # compare the record's place for every key.
    in_order = Window.partitionBy(*IDENTITY_COLUMNS).orderBy("_ord")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = [F.first(col(k), ignorenulls=True).over(whole).alias(k) for k in keys]
    rows = per_record.select(*IDENTITY_COLUMNS, F.row_number().over(in_order).alias("_row"), *first)
    return rows.where("_row = 1").drop("_row")


def pivot_attributes(long: DataFrame, keys: list[str] = COHORT_KEYS) -> DataFrame:
    """Long attributes to one row per sample and site with a column per key.

    Keys match after lower-casing; each column takes the first non-null value
    in ``record_id``, then ``attr_index`` order. Other keys are ignored.
    """
    lk = F.lower(F.col("key"))
    order = F.struct("record_id", "attr_index")
    narrowed = long.select(
        *IDENTITY_COLUMNS,
        F.when(F.col("value").isNotNull() & lk.isin(keys), lk).alias("_key"),
        "value",
        order.alias("_ord"),
    )
    return narrowed.groupBy(*IDENTITY_COLUMNS).agg(
        *[
            F.min_by("value", F.when(F.col("_key") == k, F.col("_ord"))).alias(k)
            for k in keys
        ]
    )
