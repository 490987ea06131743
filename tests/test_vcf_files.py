"""Raw VCF files end to end: hand-written files with known cohort rows.

All records below are made up for the tests.
"""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from varcove.functions.names import staging_table_name
from varcove.plans.cohort import CohortTable
from varcove.plans.ingest import batch_rows, ingest_vcf
from varcove.workspace import new_database
from varcove.sources.vcf import BatchError, read_vcf_files, scan_lines, split_vcf_records

S1 = """##fileformat=VCFv4.2
##INFO=<ID=DP,Number=1,Type=Integer,Description="Depth, all reads">
#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT NOT_S1
chr1 100 . A G 50.00 PASS AC=1;AF=0.500;AN=2;DP=31;FS=0.000;MQ=250.00;MQRankSum=1.2;QD=1.61;ReadPosRankSum=0.4;SOR=0.7;FractionInformativeReads=0.968;R2_5P_bias=-1.1 GT:AD:AF:DP:F1R2:F2R1:GQ:PL:GP:PRI:SB:MB:PS 0|1:16,14:0.467:30:8,7:8,7:48:85,0,50:50,0,53:0,34.77,37.77:8,8,7,7:9,7,6,8:100
chr1 20 rs1 C T,CA 12.30 LowQual AC=1,1;AN=2;DB GT:AD:DP 1/2:0,3,4:7
chrM 73 . A G . PASS DP=900;LOD=310.5 GT:SQ:DP 1/1:98.1:890
"""

S2 = """##fileformat=VCFv4.2
#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT S2
chr1 100 . A G 50.00 PASS AC=2;DP=18 GT:DP 1/1:17
chr2 5 . T C 9.10 PASS AC=1 GT:DP 0/1:4
"""

EDGE = """#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT A B
chr1 1 . A G 1 PASS AC=1 GT:DP:GQ 0/1
chr1 2 . A G 1 PASS AC=1 GT 0/1:9:9
chr1 3 . A G 1 PASS DP GT:DP 0/1:8
chr1 4 . A G 1 PASS AC=1=2 GT 0/1
chr1 5 . A G 1 PASS . GT:DP ./.:.
chr1 6 . A G 1 PASS DP=1;DP=2 GT:DP 0/1:3

chr1 7 . A G 1 PASS DP=5 GT 0/1
chr1 7 . A G 1 PASS DP=6;AC=2 GT:GQ 1/1:40
#comment
chr1 8 . A G 1 PASS DP= GT:DP 0/1:8
chr1 9 . A G 1 PASS AC=1 GT 0/1 1/1
chr1 10 . A G 1 PASS AC=1
chr1 11 . A G 1 PASS dp=1;DP=2 GT 0/1
"""


def vcf_text(spec: str) -> str:
    """Fields are shown space-separated; every line not starting with '##' uses tabs."""
    lines = [ln if ln.startswith("##") else ln.replace(" ", "\t") for ln in spec.splitlines()]
    return "\n".join(lines) + "\n"


def write(folder: Path, name: str, spec: str) -> str:
    path = folder / name
    data = vcf_text(spec).encode()
    path.write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
    return str(path)


def rows_by_pos(df, cols):
    return {r["pos"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_golden_cohort_rows(spark, scratch):
    paths = [write(scratch, "S1.hard-filtered.vcf.gz", S1), write(scratch, "S2.hard-filtered.vcf.gz", S2)]
    rows = batch_rows(read_vcf_files(spark, paths))
    cols = ["sample_id", "chrom", "pos", "id", "alt", "qual", "ac", "ad", "af", "dp", "gt", "lod"]
    got = sorted(tuple(r[c] for c in cols) for r in rows.collect())
    assert got == sorted([
        ("S1", "chr1", "100", ".", "G", "50.00", "1", "16,14", "0.500", "31", "0|1", None),
        ("S1", "chr1", "20", "rs1", "T,CA", "12.30", "1,1", "0,3,4", None, "7", "1/2", None),
        ("S1", "chrM", "73", ".", "G", ".", None, None, None, "900", "1/1", "310.5"),
        ("S2", "chr1", "100", ".", "G", "50.00", "2", None, None, "18", "1/1", None),
        ("S2", "chr2", "5", ".", "C", "9.10", "1", None, None, "4", "0/1", None),
    ])
    assert len(rows.columns) == 32


def test_edge_records(spark, scratch):
    rows = batch_rows(read_vcf_files(spark, write(scratch, "EDGE.vcf", EDGE)))
    got = rows_by_pos(rows, ["ac", "dp", "gq", "gt"])
    assert got == {
        "1": ("1", None, None, "0/1"),
        "2": ("1", None, None, "0/1"),
        "3": (None, "8", None, "0/1"),
        "4": ("1", None, None, "0/1"),
        "5": (None, ".", None, "./."),
        "6": (None, "1", None, "0/1"),
        "7": ("2", "5", "40", "0/1"),
        "8": (None, None, None, "0/1"),
        "9": ("1", None, None, "0/1"),
        "10": ("1", None, None, None),
        "11": (None, "1", None, "0/1"),
    }


def test_line_order_and_blank_lines(spark, scratch):
    lines = read_vcf_files(spark, write(scratch, "EDGE.vcf", EDGE))
    scanned = scan_lines(lines).orderBy("line_no").collect()
    assert len(scanned) == 14
    assert scanned[0]["value"].startswith("#CHROM")
    records = split_vcf_records(lines).orderBy("line_no").collect()
    assert [r["pos"] for r in records] == [str(i) for i in [1, 2, 3, 4, 5, 6, 7, 7, 8, 9, 10, 11]]


def test_file_names_give_sample_ids(spark, scratch):
    paths = [write(scratch, "007.vcf", S2), write(scratch, "A-1.x.vcf.gz", S2),
             write(scratch, "a b+c.vcf", S2)]
    ids = {r["sample_id"] for r in split_vcf_records(read_vcf_files(spark, paths)).collect()}
    assert ids == {"007", "A-1", "a b+c"}
    database, _ = new_database(spark, "names")
    table = CohortTable(spark, f"{database}.cohort")
    ingest_vcf(read_vcf_files(spark, paths), table)
    assert {r["sample_id"] for r in table.read().collect()} == {"007", "A-1", "a b+c"}
    name = spark.range(1).select(staging_table_name(F.lit("A-1")).alias("n")).first()["n"]
    assert name.startswith("vcf_tmp_a_1_")


def test_two_files_one_sample_fail_before_writing(spark, scratch):
    paths = [write(scratch, "S1.a.vcf", S2), write(scratch, "S1.b.vcf", S2)]
    database, _ = new_database(spark, "clash")
    table = CohortTable(spark, f"{database}.cohort")
    with pytest.raises(BatchError):
        ingest_vcf(read_vcf_files(spark, paths), table)
    assert not table.exists()


def test_concatenated_gzip_members(spark, scratch):
    text = vcf_text(S2).encode()
    head, tail = text.split(b"chr2")
    (scratch / "M.vcf.gz").write_bytes(gzip.compress(head) + gzip.compress(b"chr2" + tail))
    records = split_vcf_records(read_vcf_files(spark, str(scratch / "M.vcf.gz"))).collect()
    assert sorted(r["pos"] for r in records) == ["100", "5"]


def test_header_only_file_adds_nothing(spark, scratch):
    database, _ = new_database(spark, "empty")
    table = CohortTable(spark, f"{database}.cohort")
    ingest_vcf(read_vcf_files(spark, write(scratch, "S2.vcf", S2)), table)
    before = table.read().count()
    ingest_vcf(read_vcf_files(spark, write(scratch, "H.vcf", "#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT H\n")), table)
    assert table.read().count() == before == 2


def test_rejects_names_spark_would_skip(spark, scratch):
    with pytest.raises(BatchError):
        read_vcf_files(spark, str(scratch / "_hidden.vcf"))
    with pytest.raises(BatchError):
        read_vcf_files(spark, str(scratch / "x.vcf.bgz"))


def test_line_order_survives_file_splits(spark, scratch):
    header = "#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT BIG\n"
    body = "".join(f"chr1 {p} . A G 1 PASS DP={p} GT 0/1\n" for p in range(1, 2001))
    path = write(scratch, "BIG.vcf", header + body)
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "4096")
    try:
        lines = read_vcf_files(spark, path)
        assert lines.rdd.getNumPartitions() > 5
        ordered = [r["line"] for r in lines.orderBy("line_no").collect()]
    finally:
        spark.conf.set(key, old)
    assert ordered == vcf_text(header + body).splitlines()
