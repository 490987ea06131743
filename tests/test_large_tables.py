"""Tables stored as many part files, long chains of links, and numbers out of range."""

from __future__ import annotations

import random

from varcove.operators.cohort_stats import depth_histogram
from varcove.operators.components import connected_components
from varcove.streaming import jobs


def test_streams_read_a_table_of_part_files(spark, small_dir, scratch):
    spark.read.parquet(f"{small_dir}/vcf_lines.parquet").repartition(4).write.parquet(f"{scratch}/vcf_lines.parquet")
    whole, parts = (jobs.run_stream_sample_counts(spark, d).collect() for d in (small_dir, str(scratch)))
    assert whole and sorted(whole) == sorted(parts)


def test_long_chain_is_one_component(spark):
    ids = list(range(300))
    random.Random(4).shuffle(ids)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (500, 501)], "a long, b long")
    rows = {r["vertex"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    assert rows == {**{i: 0 for i in ids}, 500: 500, 501: 500}


def test_depth_beyond_an_int_counts_as_missing(spark):
    rows = spark.createDataFrame([("s", "99999999999"), ("s", "12")], "sample_id string, dp string")
    assert {(r["bin_start"], r["cnt"]) for r in depth_histogram(rows).collect()} == {(None, 1), (10, 1)}
