"""Genotype calls, variant kinds and substitution classes from text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def alleles(gt: Column) -> Column:
    """The alleles of a call, split on '/' or '|'."""
    return F.split(gt, r"[/|]", -1)


def called_alleles(gt: Column) -> Column:
    """Only the alleles written as digit strings (called alleles)."""
    return F.filter(alleles(gt), lambda a: a.rlike("^[0-9]+$"))


def is_het(gt: Column) -> Column:
    """Two alleles, both digit strings, that differ."""
    a = alleles(gt)
    return (
        (F.size(a) == 2)
        & F.get(a, 0).rlike("^[0-9]+$")
        & F.get(a, 1).rlike("^[0-9]+$")
        & (F.get(a, 0) != F.get(a, 1))
    )


def is_hom_alt(gt: Column) -> Column:
    """Two equal alleles forming a non-zero digit string."""
    a = alleles(gt)
    return (
        (F.size(a) == 2)
        & F.get(a, 0).rlike("^[0-9]+$")
        & (F.get(a, 0) == F.get(a, 1))
        & (F.get(a, 0) != "0")
    )


def is_missing_call(gt: Column) -> Column:
    """Null, empty after trimming, or containing '.'."""
    return gt.isNull() | (F.trim(gt) == "") | gt.contains(".")


def variant_type(ref: Column, alt: Column) -> Column:
    """multiallelic, none, snv, insertion, deletion or mnv from allele lengths."""
    return (
        F.when(alt.contains(","), F.lit("multiallelic"))
        .when(alt.isNull() | (alt == "."), F.lit("none"))
        .when((F.length(ref) == 1) & (F.length(alt) == 1), F.lit("snv"))
        .when(F.length(ref) < F.length(alt), F.lit("insertion"))
        .when(F.length(ref) > F.length(alt), F.lit("deletion"))
        .otherwise(F.lit("mnv"))
    )


def substitution_class(ref: Column, alt: Column) -> Column:
    """'ti' or 'tv' for a single-base substitution of A, C, G, T; else null."""
    r, a = F.upper(ref), F.upper(alt)
    bases = ["A", "C", "G", "T"]
    single = r.isin(bases) & a.isin(bases) & (r != a)
    pair = F.concat(r, a)
    transition = pair.isin("AG", "GA", "CT", "TC")
    return F.when(single, F.when(transition, F.lit("ti")).otherwise(F.lit("tv")))


# Natural chromosome order: chr1..chr22, chrX, chrY, chrM; others after.
CHROM_ORDER = [f"chr{i}" for i in range(1, 23)] + ["chrX", "chrY", "chrM"]


def chrom_rank(chrom: Column) -> Column:
    """1..25 for the named chromosomes in natural order, 26 for any other."""
    position = F.array_position(F.array(*[F.lit(c) for c in CHROM_ORDER]), chrom)
    return F.when(position > 0, position.cast("int")).otherwise(F.lit(len(CHROM_ORDER) + 1))
