"""Command line: ingest VCF files into a cohort table and maintain it.

    spark-submit --py-files varcove.zip varcove/__main__.py ingest --table db.cohort s3a://landing/*.vcf.gz
    python -m varcove counts --table db.cohort

Commands:

* ``ingest``: add every sample of the files that the cohort does not hold
  yet, and print the batch's rows per sample;
* ``delete``: remove one sample;
* ``reload``: replace one sample by its rows in an exported (staged) folder;
* ``export``: write each sample as a VCF file of its own;
* ``counts``: print rows per sample and the total.

The cohort's database must exist (created with its own location).
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from varcove.operators.reports import count_by_sample, count_rows
from varcove.plans.cohort import CohortTable
from varcove.plans.exports import read_per_sample_parquet
from varcove.plans.ingest import ingest_vcf
from varcove.plans.sample_vcfs import write_sample_vcfs
from varcove.plans.staged import reload_sample
from varcove.schema import COHORT_COLUMNS


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="varcove", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    ingest = commands.add_parser("ingest", help="add new samples from VCF files")
    ingest.add_argument("--table", required=True)
    ingest.add_argument("--load-id", help="name of this load; reuse it to finish a stopped load")
    ingest.add_argument("paths", nargs="+")
    delete = commands.add_parser("delete", help="remove one sample")
    delete.add_argument("--table", required=True)
    delete.add_argument("--sample", required=True)
    reload = commands.add_parser("reload", help="replace one sample by its staged rows")
    reload.add_argument("--table", required=True)
    reload.add_argument("--sample", required=True)
    reload.add_argument("--staged", required=True, help="root folder of a per-sample Parquet export")
    export = commands.add_parser("export", help="write each sample as a VCF file")
    export.add_argument("--table", required=True)
    export.add_argument("--sample", action="append", help="only this sample; may be given more than once")
    export.add_argument("folder")
    counts = commands.add_parser("counts", help="rows per sample and in total")
    counts.add_argument("--table", required=True)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"varcove {args.command}").getOrCreate()
    table = CohortTable(spark, args.table)
    if args.command == "ingest":
        from varcove.sources.vcf import read_vcf_files

        report = ingest_vcf(read_vcf_files(spark, args.paths), table, args.load_id)
        report.orderBy("sample_id").show(truncate=False)
    elif args.command == "delete":
        table.delete_sample(args.sample)
    elif args.command == "reload":
        staged = read_per_sample_parquet(spark, args.staged, COHORT_COLUMNS)
        report = reload_sample(spark, staged, table, args.sample)
        report.orderBy("step", "sample_id").show(truncate=False)
    elif args.command == "export":
        rows = table.read()
        write_sample_vcfs(rows.where(rows["sample_id"].isin(args.sample)) if args.sample else rows, args.folder)
    elif args.command == "counts":
        count_by_sample(table.read()).orderBy("sample_id").show(truncate=False)
        count_rows(table.read()).show()
    return 0
