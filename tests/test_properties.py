"""Property tests on made-up VCF records (Hypothesis).

* The direct flattening equals exploding attributes and pivoting them back.
* Results do not depend on how the lines are partitioned.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from varcove.operators.flatten import explode_attributes, pivot_attributes, vcf_to_wide
from varcove.schema import IDENTITY_COLUMNS, LINES_SCHEMA

KEYS = ["DP", "dp", "AC", "GT", "GQ", "DB", "AF", "PS"]
VALUES = ["", ".", "1", "07", "0/1", "1|0", "a=b"]

info_item = st.one_of(
    st.sampled_from(KEYS),
    st.builds(lambda k, v: f"{k}={v}", st.sampled_from(KEYS), st.sampled_from(VALUES)),
)
info_field = st.one_of(st.just("."), st.lists(info_item, min_size=1, max_size=5).map(";".join))
format_part = st.tuples(
    st.lists(st.sampled_from(KEYS), min_size=1, max_size=4),
    st.lists(st.sampled_from([v for v in VALUES if "=" not in v]), min_size=0, max_size=5),
)
record = st.tuples(
    st.sampled_from(["S1.vcf", "S2.vcf.gz"]),
    st.sampled_from(["1", "2"]),
    info_field,
    st.one_of(st.none(), format_part),
)


def to_lines(spark, records):
    stamp = dt.datetime(2026, 1, 5)
    rows = []
    for n, (file_name, pos, info, fmt) in enumerate(records, start=1):
        fields = ["chr1", pos, ".", "A", "G", "1", "PASS", info]
        if fmt is not None:
            keys, values = fmt
            fields += [":".join(keys)] + ([":".join(values)] if values else [])
        rows.append((file_name, n, "\t".join(fields), stamp, stamp))
    return spark.createDataFrame(rows, LINES_SCHEMA)


def collected(df):
    return sorted(tuple("<null>" if v is None else v for v in r) for r in df.collect())


KEYS_LOWER = sorted({k.lower() for k in KEYS})


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=1, max_size=12))
def test_wide_equals_explode_then_pivot(spark, records):
    lines = to_lines(spark, records)
    wide = vcf_to_wide(lines, KEYS_LOWER)
    long = explode_attributes(lines).withColumnRenamed("line_no", "record_id")
    pivoted = pivot_attributes(long, KEYS_LOWER).select(*IDENTITY_COLUMNS, *KEYS_LOWER)
    # Records without any attribute have no long rows, so only the wide form
    # holds their sites; those rows carry no value at all.
    held = long.select(*IDENTITY_COLUMNS).distinct()
    on_long_sites = wide.join(held, [wide[c].eqNullSafe(held[c]) for c in IDENTITY_COLUMNS], "left_semi")
    assert collected(on_long_sites) == collected(pivoted)
    others = wide.join(held, [wide[c].eqNullSafe(held[c]) for c in IDENTITY_COLUMNS], "left_anti")
    assert all(all(r[k] is None for k in KEYS_LOWER) for r in others.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=1, max_size=12), st.integers(min_value=1, max_value=7))
def test_partitioning_does_not_change_results(spark, records, parts):
    lines = to_lines(spark, records)
    once = collected(vcf_to_wide(lines.repartition(1), KEYS_LOWER))
    spread = collected(vcf_to_wide(lines.repartition(parts, F.col("line_no")), KEYS_LOWER))
    assert once == spread
