"""Samples written as VCF files keep every value, and the files follow the format."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from varcove.plans.sample_vcfs import read_sample_vcfs, write_sample_vcfs
from varcove.schema import COHORT_COLUMNS, COHORT_SCHEMA


def row(sample: str | None, **values: str) -> tuple:
    return tuple({"sample_id": sample, **values}.get(c) for c in COHORT_COLUMNS)


def files_of(folder: Path) -> dict[str, list[str]]:
    """Lines of each file by the sample that its '#CHROM' line names."""
    out = {}
    for path in folder.rglob("part-*"):
        lines = path.read_text().split("\n")[:-1]
        (title,) = [line for line in lines if line.startswith("#CHROM")]
        out[title.split("\t")[9]] = lines
    return out


def test_values_survive_and_order_is_genomic(spark, scratch):
    odd = "a%3A:b;c=d\te\nf\r %25,+é"
    rows = [
        row("S1", chrom="chr10", pos="5", ref="A", alt="C", filter="q10;low", gt="0/1", dp="007", ad="1,2"),
        row("S1", chrom="chr2", pos="30", ref="A", alt="C", filter="PASS", gt=odd, fs=odd, gq="."),
        row("S1", chrom="chr2", pos="4", id=odd, ref="A", alt="<DEL>", qual=""),
        row("S1", chrom="chr2", pos="4", id=odd, ref="A", alt="<DEL>", qual=""),
        row("s1", chrom="#odd", pos="x", sq=" "),
        row("s1"),
    ]
    write_sample_vcfs(spark.createDataFrame(rows, COHORT_SCHEMA), str(scratch / "out"))
    site = slice(1, 8)
    expected = [(r[0], *[v or "." for v in r[site]], *[v or None for v in r[8:]]) for r in rows]
    assert sorted(map(repr, map(tuple, read_sample_vcfs(spark, str(scratch / "out")).collect()))) == sorted(map(repr, expected))

    files = files_of(scratch / "out")
    assert set(files) == {"S1", "s1"}
    for lines in files.values():
        assert lines[0] == "##fileformat=VCFv4.3"
        head = [line for line in lines if line.startswith("#")]
        assert lines[: len(head)] == head and head[-1].startswith("#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\t")
        declared = set(re.findall(r"##(\w+)=<ID=([^,>]+)", "\n".join(head)))
        for record in lines[len(head):]:
            fields = record.split("\t")
            assert len(fields) == 10 and len(fields[8].split(":")) == len(fields[9].split(":"))
            used = [("FILTER", f) for f in fields[6].split(";")] + [("INFO", i.split("=")[0]) for i in fields[7].split(";")]
            used += [("FORMAT", k) for k in fields[8].split(":")]
            assert {(kind, name) for kind, name in used if name != "."} <= declared
    places = [line.split("\t")[:2] for line in files["S1"] if line[0] != "#"]
    assert places == [["chr2", "4"], ["chr2", "4"], ["chr2", "30"], ["chr10", "5"]]


def test_a_new_export_replaces_only_its_samples(spark, scratch):
    out = str(scratch / "out")
    frame = lambda *rows: spark.createDataFrame(list(rows), COHORT_SCHEMA)
    write_sample_vcfs(frame(row("A", pos="1"), row("A", pos="2"), row("a", pos="3"), row("B", pos="4")), out)
    write_sample_vcfs(frame(row("A", pos="9")), out)
    assert sorted((r["sample_id"], r["pos"]) for r in read_sample_vcfs(spark, out).collect()) == [("A", "9"), ("B", "4"), ("a", "3")]
    write_sample_vcfs(frame(), out)
    assert len(files_of(scratch / "out")) == 3


def test_rows_without_a_sample_stop_the_export(spark, scratch):
    with pytest.raises(Exception, match="no sample id"):
        write_sample_vcfs(spark.createDataFrame([row(None, pos="1")], COHORT_SCHEMA), str(scratch / "out"))
