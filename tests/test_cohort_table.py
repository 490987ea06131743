"""The cohort table scenario: per-sample merge, delete, reload, replace, clear."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.test_vcf_files import S1, S2, write
from varcove.plans.cohort import CohortTable
from varcove.plans.ingest import batch_rows
from varcove.workspace import new_database
from varcove.sources.vcf import read_vcf_files


def counts(table: CohortTable) -> dict:
    return {r["sample_id"]: r["n"] for r in table.read().groupBy("sample_id").agg(F.count("*").alias("n")).collect()}


def test_scenario(spark, scratch):
    s1 = batch_rows(read_vcf_files(spark, write(scratch, "S1.hard-filtered.vcf.gz", S1)))
    s2 = batch_rows(read_vcf_files(spark, write(scratch, "S2.hard-filtered.vcf.gz", S2)))
    database, _ = new_database(spark, "scenario")
    table = CohortTable(spark, f"{database}.cohort").create()
    assert counts(table) == {}
    table.merge_new_samples(s1)
    assert counts(table) == {"S1": 3}
    table.merge_new_samples(s1)
    assert counts(table) == {"S1": 3}
    table.merge_new_samples(s2.where("chrom = 'chr1'"))
    assert counts(table) == {"S1": 3, "S2": 1}
    table.merge_new_samples(s2)
    assert counts(table) == {"S1": 3, "S2": 1}
    table.delete_sample("S2")
    assert counts(table) == {"S1": 3}
    table.merge_new_samples(s2)
    assert counts(table) == {"S1": 3, "S2": 2}


def test_rerun_of_a_load_adds_nothing_twice(spark, scratch):
    s2 = batch_rows(read_vcf_files(spark, write(scratch, "S2.vcf", S2)))
    database, _ = new_database(spark, "rerun")
    table = CohortTable(spark, f"{database}.cohort")
    table.merge_new_samples(s2, load_id="load-1")
    # A rerun of the same load after it finished, and a stopped run resumed.
    table.merge_new_samples(s2, load_id="load-1")
    assert counts(table) == {"S2": 2}
    table.overwrite_samples(s2.where("chrom = 'chr1'"))
    assert counts(table) == {"S2": 1}
    # The plan for load-2 is recorded before rows are written: re-running it
    # rewrites the sample's partition instead of appending to it.
    table.merge_new_samples(s2.where("sample_id = 'none'"), load_id="load-2")
    assert counts(table) == {"S2": 1}


def test_replace_and_clear_keep_other_samples(spark, scratch):
    s1 = batch_rows(read_vcf_files(spark, write(scratch, "S1.vcf", S1)))
    s2 = batch_rows(read_vcf_files(spark, write(scratch, "S2.vcf", S2)))
    database, _ = new_database(spark, "replace")
    table = CohortTable(spark, f"{database}.cohort")
    table.merge_new_samples(s1)
    table.merge_new_samples(s2.where("chrom = 'chr1'"))
    table.overwrite_samples(s2)
    table.overwrite_samples(s2)
    assert counts(table) == {"S1": 3, "S2": 2}
    table.clear()
    assert table.read().count() == 0 and table.exists()
    table.merge_new_samples(s1)
    assert counts(table) == {"S1": 3}
    assert table.read().columns[0] == "sample_id" and len(table.read().columns) == 32


def test_stopped_load_resumes_under_its_load_id(spark, scratch):
    s2 = batch_rows(read_vcf_files(spark, write(scratch, "S2.vcf", S2)))
    database, _ = new_database(spark, "resume")
    table = CohortTable(spark, f"{database}.cohort")
    write_all = table.overwrite_samples

    def stop_halfway(rows):
        # Stands in for a load that dies after writing part of a sample.
        write_all(rows.where("chrom = 'chr1'"))
        raise RuntimeError("stopped")

    table.overwrite_samples = stop_halfway
    with pytest.raises(RuntimeError):
        table.merge_new_samples(s2, load_id="L")
    table.overwrite_samples = write_all
    assert counts(table) == {"S2": 1}
    # A new load would see S2 as present and skip it; the same load finishes it.
    table.merge_new_samples(s2, load_id="L")
    assert counts(table) == {"S2": 2}
    table.merge_new_samples(s2, load_id="L")
    table.merge_new_samples(s2, load_id="M")
    assert counts(table) == {"S2": 2}


def test_command_line(spark, scratch, capsys):
    from varcove.cli import main
    from varcove.plans.sample_vcfs import read_sample_vcfs

    database, _ = new_database(spark, "cli")
    name = f"{database}.cohort"
    paths = [write(scratch, "S1.vcf", S1), write(scratch, "S2.vcf.gz", S2)]
    assert main(["ingest", "--table", name, "--load-id", "first", *paths], spark) == 0
    assert counts(CohortTable(spark, name)) == {"S1": 3, "S2": 2}
    staged = str(scratch / "staged")
    batch_rows(read_vcf_files(spark, paths[1])).where("chrom = 'chr2'").write.parquet(staged)
    main(["reload", "--table", name, "--sample", "S2", "--staged", staged], spark)
    main(["export", "--table", name, "--sample", "S1", str(scratch / "vcfs")], spark)
    assert {r["sample_id"] for r in read_sample_vcfs(spark, str(scratch / "vcfs")).collect()} == {"S1"}
    main(["delete", "--table", name, "--sample", "S1"], spark)
    main(["counts", "--table", name], spark)
    assert counts(CohortTable(spark, name)) == {"S2": 1}
    assert "after_delete" in capsys.readouterr().out


def test_blocked_report_and_replace_twice(spark, scratch):
    from varcove.operators.compare import blocked_samples_report
    from varcove.plans.ingest import replace_samples_from_batch

    lines = read_vcf_files(spark, [write(scratch, "S1.vcf", S1), write(scratch, "S2.vcf", S2)])
    rows = batch_rows(lines)
    database, _ = new_database(spark, "blocked")
    table = CohortTable(spark, f"{database}.cohort")
    table.merge_new_samples(rows.where("sample_id = 'S1'"))
    table.merge_new_samples(rows.where("sample_id = 'S2' AND chrom = 'chr1'"))
    report = {r["sample_id"]: (r["batch_rows"], r["cohort_rows"], r["same_content"])
              for r in blocked_samples_report(rows, table.read()).collect()}
    assert report == {"S1": (3, 3, True), "S2": (2, 1, False)}
    replace_samples_from_batch(lines, table)
    once = sorted(map(tuple, table.read().collect()))
    replace_samples_from_batch(lines, table)
    assert sorted(map(tuple, table.read().collect())) == once and len(once) == 5


def test_dedupe_rewrites_only_samples_with_repeats(spark, scratch):
    s1 = batch_rows(read_vcf_files(spark, write(scratch, "S1.vcf", S1)))
    s2 = batch_rows(read_vcf_files(spark, write(scratch, "S2.vcf", S2)))
    database, folder = new_database(spark, "dedupe")
    table = CohortTable(spark, f"{database}.cohort").create()
    table.append(s1.unionByName(s1.limit(1)))
    table.append(s2)
    s2_dir = Path(folder.removeprefix("file:")) / "warehouse" / "cohort" / "sample_id=S2"
    before = {p.name: p.stat().st_mtime_ns for p in s2_dir.iterdir()}
    assert [r["sample_id"] for r in table.dedupe().collect()] == ["S1"]
    assert counts(table) == {"S1": 3, "S2": 2}
    assert {p.name: p.stat().st_mtime_ns for p in s2_dir.iterdir()} == before
