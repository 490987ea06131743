"""Record checks: malformed records, repeated sites, conflicting attributes.

All three look at one record (or one site group) at a time. The record checks
run inside each row with higher-order functions, so they need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varcove.functions.attributes import attribute_entries, lower_keys, valued
from varcove.schema import IDENTITY_COLUMNS
from varcove.sources.vcf import split_vcf_records

# Problem codes reported by ``validate_records``, in sorted order.
PROBLEM_CODES = [
    "bad_pos", "empty_value", "extra_equals", "format_length", "few_fields",
    "info_dot", "no_sample", "repeated_key",
]


def _has_repeat(items: Column) -> Column:
    return F.size(F.array_distinct(items)) < F.size(items)


def bad_position(pos: Column) -> Column:
    """True unless the text is a whole number above 0."""
    return F.coalesce(~pos.rlike("^[0-9]+$"), F.lit(True)) | (pos.try_cast("decimal(38,0)") == 0)


def record_problems(records: DataFrame) -> DataFrame:
    """Records (with ``n_fields``) plus ``problems``, a sorted array of codes."""
    info, fmt, sample, pos = F.col("info"), F.col("format"), F.col("sample"), F.col("pos")
    info_keys = F.split(F.lower(F.regexp_replace(info, "=[^;]*", "")), ";", -1)
    parsed = F.struct(
        F.when(info.isNotNull() & (info != "."), info_keys).alias("ikeys"),
        # No field holds a tab, and unlike ':' it never changes how the letters around it are lower-cased.
        F.split(F.lower(F.translate(fmt, ":", "\t")), "\t", -1).alias("fkeys"),
        F.split(sample, ":", -1).alias("fvals"),
    )
    empty_item = info.endswith("=") | info.contains("=;")
    empty_format_value = sample.startswith(":") | sample.endswith(":") | sample.contains("::")

    def codes(p: Column) -> Column:
        ikeys, fkeys, fvals = p["ikeys"], p["fkeys"], p["fvals"]
        checks = {
            "few_fields": F.col("n_fields") < 8,
            "bad_pos": bad_position(pos),
            "info_dot": info == ".",
            "empty_value": empty_item | (fmt.isNotNull() & empty_format_value),
            "extra_equals": info.rlike("=[^;]*="),
            "repeated_key": _has_repeat(ikeys) | _has_repeat(fkeys),
            "no_sample": fmt.isNotNull() & sample.isNull(),
            "format_length": fmt.isNotNull() & sample.isNotNull()
            & (F.size(fkeys) != F.size(fvals)),
        }
        flags = [F.when(F.coalesce(checks[c], F.lit(False)), F.lit(c)) for c in PROBLEM_CODES]
        return F.array_compact(F.array(*flags))

    return records.withColumn("problems", _once(parsed, codes))


def validate_records(lines: DataFrame) -> DataFrame:
    """Records with at least one shape problem and their sorted problem codes."""
    checked = record_problems(split_vcf_records(lines, keep_line=True))
    # A generator rather than a filter: a filter on ``problems`` would be pushed
    # below the parsing and parse every record twice.
    found = F.filter(F.array(F.col("problems")), lambda a: F.size(a) > 0)
    return checked.select("file_name", "line_no", "sample_id", F.explode(found).alias("problems"))


def duplicate_site_records(lines: DataFrame) -> DataFrame:
    """Sample-and-site groups holding two or more records.

    Counted in two aggregation steps (per distinct line, then per site) so no
    group ever collects its lines into one value.
    """
    records = split_vcf_records(lines, keep_line=True)
    per_line = records.groupBy(*IDENTITY_COLUMNS, "line").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line_no")
    )
    return (
        per_line.groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.sum("n").cast("bigint").alias("n_records"),
            F.min("first_line_no").alias("first_line_no"),
            F.count(F.lit(1)).alias("n_distinct_lines"),
        )
        .where("n_records >= 2")
    )


def _once(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    The value is the single element of an outer ``transform``; referencing it
    through the lambda variable keeps the optimizer from copying its
    computation into every use inside nested lambdas.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _conflicts(e: Column) -> Column:
    """Per record: ``struct(key, kept_value, n_values)`` for each conflicting key."""

    def from_pairs(p: Column) -> Column:
        neighbours = F.filter(
            F.sequence(F.lit(0), F.size(p) - 2),
            lambda i: F.get(p, i)["key"] == F.get(p, i + 1)["key"],
        )
        keys = F.array_distinct(F.transform(neighbours, lambda i: F.get(p, i)["key"]))
        return F.transform(
            keys,
            lambda k: F.struct(
                k.alias("key"),
                F.get(F.filter(e, lambda y: y["key"] == k), 0)["value"].alias("kept_value"),
                F.size(F.filter(p, lambda y: y["key"] == k)).cast("bigint").alias("n_values"),
            ),
        )

    pairs = F.array_sort(
        F.array_distinct(F.transform(e, lambda x: F.struct(x["key"].alias("key"), x["value"].alias("value"))))
    )
    return _once(pairs, from_pairs)


def conflicting_attribute_values(lines: DataFrame) -> DataFrame:
    """(record, lower-cased key) pairs carrying two or more distinct values.

    ``kept_value`` is the first non-null value in attribute order, the one the
    flattening keeps; ``n_values`` counts the distinct non-null values. Each
    record's distinct (key, value) pairs are sorted, so a key with two values
    shows as two neighbouring pairs; no shuffle and no pairwise comparison.
    """
    records = split_vcf_records(lines)
    entries = valued(lower_keys(attribute_entries(F.col("info"), F.col("format"), F.col("sample"))))
    return records.select(
        "file_name", "line_no", F.inline(_once(entries, _conflicts))
    )
