"""The cohort's samples as VCF 4.3 files, one for each sample, and back again.

A file holds all that the cohort knows of its sample: every row is a record, every
attribute that has a value stands in INFO or FORMAT. Characters with a meaning in the
format are percent-encoded, so reading the files gives the same values again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varcove.functions.names import staging_table_name
from varcove.plans.exports import genomic_order
from varcove.schema import COHORT_COLUMNS, COHORT_KEYS, SITE_COLUMNS

#: Attributes of a sample's own call, in the order in which FORMAT lists them.
FORMAT_KEYS = ["gt", "ad", "f1r2", "f2r1", "gp", "gq", "mb", "pri", "ps", "sb", "sq"]
INFO_KEYS = [k for k in COHORT_KEYS if k not in FORMAT_KEYS]

#: Number, type and description that a file's head declares for each attribute.
DECLARED = {
    "ac": ("A", "Integer", "Allele count in genotypes"),
    "ad": ("R", "Integer", "Read depth of each allele"),
    "af": ("A", "Float", "Allele frequency"),
    "an": ("1", "Integer", "Number of alleles in called genotypes"),
    "dp": ("1", "Integer", "Read depth"),
    "f1r2": ("R", "Integer", "Reads of each allele in F1R2 orientation"),
    "f2r1": ("R", "Integer", "Reads of each allele in F2R1 orientation"),
    "fractioninformativereads": ("1", "Float", "Share of reads that tell the alleles apart"),
    "fs": ("1", "Float", "Strand bias, Phred-scaled p-value of Fisher's exact test"),
    "gp": ("G", "Float", "Genotype posterior probabilities"),
    "gq": ("1", "Integer", "Genotype quality"),
    "gt": ("1", "String", "Genotype"),
    "lod": ("1", "Float", "Log odds of the variant"),
    "mb": (".", "Integer", "Mate bias counts"),
    "mq": ("1", "Float", "Root mean square of mapping qualities"),
    "mqranksum": ("1", "Float", "Rank sum test of mapping qualities"),
    "pri": ("G", "Float", "Genotype prior probabilities"),
    "ps": ("1", "Integer", "Phase set"),
    "qd": ("1", "Float", "Variant quality by depth"),
    "r2_5p_bias": ("1", "Float", "Bias of second reads by distance from their 5' end"),
    "readposranksum": ("1", "Float", "Rank sum test of positions in reads"),
    "sb": (".", "Integer", "Strand bias counts"),
    "sor": ("1", "Float", "Strand odds ratio"),
    "sq": ("1", "Float", "Somatic quality"),
}

# Percent codes. "%" comes first for writing and last for reading.
_CODES = {"%": "%25", "\t": "%09", "\n": "%0A", "\r": "%0D"}
_VALUE_CODES = _CODES | {":": "%3A", ";": "%3B", "=": "%3D"}
_CHROM_CODES = _CODES | {"#": "%23"}


def _encoded(text: Column, codes: dict[str, str] = _CODES) -> Column:
    for char, code in codes.items():
        text = F.replace(text, F.lit(char), F.lit(code))
    return text


def _decoded(text: Column) -> Column:
    for char, code in reversed((_VALUE_CODES | _CHROM_CODES).items()):
        if char != "%":
            text = F.replace(text, F.lit(code), F.lit(char))
    return F.replace(text, F.lit("%25"), F.lit("%"))


def _or_dot(text: Column) -> Column:
    return F.when(text != "", text).otherwise(".")


def _record(columns: list[str]) -> Column:
    """A row as a line of ten fields; an attribute without a value is left out."""
    site = [_or_dot(_encoded(F.col(c), _CHROM_CODES if c == "chrom" else _CODES)) for c in columns]

    def present(keys: list[str]) -> Column:
        items = F.array(*[F.struct(F.lit(k.upper()).alias("key"), F.col(k).alias("value")) for k in keys])
        return F.transform(
            F.filter(items, lambda i: i["value"] != ""),
            lambda i: F.struct(i["key"].alias("key"), _encoded(i["value"], _VALUE_CODES).alias("value")),
        )

    info, call = present(INFO_KEYS), present(FORMAT_KEYS)
    return F.concat_ws(
        "\t", *site,
        _or_dot(F.array_join(F.transform(info, lambda i: F.concat(i["key"], F.lit("="), i["value"])), ";")),
        _or_dot(F.array_join(call["key"], ":")), _or_dot(F.array_join(call["value"], ":")),
    )


def _declarations() -> list[str]:
    """The meta lines that all files share."""
    lines = ["##fileformat=VCFv4.3", '##FILTER=<ID=PASS,Description="All filters passed">']
    for kind, keys in (("INFO", INFO_KEYS), ("FORMAT", FORMAT_KEYS)):
        for key in keys:
            number, type_, text = DECLARED[key]
            lines.append(f'##{kind}=<ID={key.upper()},Number={number},Type={type_},Description="{text}">')
    return lines


def _heads(rows: DataFrame) -> DataFrame:
    """``sample_id, part, line``: the lines before the first record of each sample's file."""
    names = F.array_distinct(F.split(F.coalesce("filter", F.lit("")), ";"))
    used = rows.select("sample_id", F.explode(names).alias("name")).distinct()
    own = used.where("name NOT IN ('', '.', 'PASS')").select(
        "sample_id", F.lit(1).alias("part"),
        F.concat(F.lit("##FILTER=<ID="), _encoded(F.col("name")), F.lit(',Description="Filter of the caller">')).alias("line"),
    )
    titles = "\t".join(["#" + SITE_COLUMNS[0].upper(), *[c.upper() for c in SITE_COLUMNS[1:]], "INFO", "FORMAT", ""])
    fixed = F.array(
        F.struct(F.lit(0).alias("part"), F.lit("\n".join(_declarations())).alias("line")),
        F.struct(F.lit(2).alias("part"), F.concat(F.lit(titles), _encoded(F.col("sample_id"))).alias("line")),
    )
    return rows.select("sample_id").distinct().select("sample_id", F.inline(fixed)).unionByName(own)


def write_sample_vcfs(rows: DataFrame, folder: str) -> None:
    """One VCF file for each sample of ``rows``, which has the cohort's columns.

    The file lies in a folder of its own, named by the sample id in lower case and a
    short hash, so that ids which differ only in case never meet, whatever the store. A
    sample's older file is replaced; files of other samples stay. Records are in genomic
    order, and repeated rows are repeated records. Null and empty site fields are written
    as ``.``. Every row needs a sample id: one without stops the export.
    An empty table writes nothing.

    A file is written from its first line to its last, so one task writes all of a
    sample; it sorts on disk where memory is short.
    """
    sample = F.coalesce("sample_id", F.raise_error(F.lit("a row has no sample id")).cast("string"))
    rows = rows.select(sample.alias("sample_id"), *[c for c in COHORT_COLUMNS if c != "sample_id"])
    place = F.struct(*[F.col(c) for c in ("chrom", "pos", "ref", "alt")])
    records = rows.select("sample_id", F.lit(3).alias("part"), _record(SITE_COLUMNS).alias("line"), place.alias("place"))
    lines = _heads(rows).unionByName(records, allowMissingColumns=True)
    lines = lines.select(staging_table_name(F.col("sample_id"), "").alias("sample"), "part", "line", "place.*")
    (
        lines.repartition("sample")
        .sortWithinPartitions("sample", "part", *genomic_order(lines), "line")
        .select("sample", F.col("line").alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("sample")
        .text(folder)
    )


def read_sample_vcfs(spark: SparkSession, folder: str) -> DataFrame:
    """The records of ``write_sample_vcfs`` as cohort rows, named by their file's '#CHROM' line.

    Site fields keep their ``.``; an attribute that a record lacks is null.
    """
    text = spark.read.schema("value string").option("recursiveFileLookup", True).text(folder, lineSep="\n")
    text = text.select("value", F.col("_metadata.file_path").alias("path"))
    fields = F.split("value", "\t")
    named = text.where(F.col("value").startswith("#CHROM\t")).select("path", _decoded(fields[9]).alias("sample_id"))
    info = F.transform(
        F.split(fields[7], ";"),
        lambda i: F.struct(F.substring_index(i, "=", 1).alias("key"), F.substring_index(i, "=", -1).alias("value")),
    )
    call = F.zip_with(
        F.split(fields[8], ":"), F.split(fields[9], ":"), lambda k, v: F.struct(k.alias("key"), v.alias("value"))
    )
    items = F.transform(
        F.filter(F.concat(info, call), lambda i: i["key"] != "."),
        lambda i: F.struct(i["key"].alias("key"), _decoded(i["value"]).alias("value")),
    )
    records = text.where(~F.col("value").startswith("#")).select(
        "path", *[_decoded(fields[i]).alias(c) for i, c in enumerate(SITE_COLUMNS)],
        F.map_from_entries(items).alias("attributes"),
    )
    return records.join(named, "path").select(
        "sample_id", *SITE_COLUMNS, *[F.col("attributes")[k.upper()].alias(k) for k in COHORT_KEYS]
    )
