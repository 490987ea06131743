"""Words of a text as Spark expressions.

A word is a longest run of characters other than the space and U+0009-U+000D.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for a null or blank text."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(
        F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")
    ).otherwise(F.array().cast("array<string>"))


def word_hashes(text: Column) -> Column:
    """One 64-bit hash per word of ``text``."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def without(text: Column, characters: str) -> Column:
    """``text`` with every one of ``characters`` taken out."""
    return F.translate(text, characters, "")


def replace_columns(df, **columns: Column):
    """``df`` with ``columns`` added last; columns of the same names make way."""
    taken = {name.lower() for name in columns}
    kept = [df[f"`{c}`"] for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *[value.alias(name) for name, value in columns.items()])
