"""Reading text fields: blanks, trimming, and numbers written as plain text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole plain decimal number, optionally signed: 12, -0.5, 50.00, .5
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A whole plain integer, optionally signed.
_PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def is_blank(c: Column) -> Column:
    """True when the text holds nothing but spaces and tabs (or nothing)."""
    return c.rlike(r"^[ \t]*$")


def trimmed_or_null(c: Column) -> Column:
    """Remove leading and trailing spaces; an empty result becomes null."""
    t = F.trim(c)
    return F.when(t != "", t)


def plain_number(c: Column) -> Column:
    """A double from trimmed text holding one plain number, else null."""
    t = F.trim(c)
    return F.when(t.rlike(_PLAIN_NUMBER), t.try_cast("double"))


def plain_long(c: Column) -> Column:
    """A bigint from trimmed text holding one plain integer, else null."""
    t = F.trim(c)
    return F.when(t.rlike(_PLAIN_INTEGER), t.try_cast("bigint"))


def plain_int(c: Column) -> Column:
    """An int from trimmed text holding one plain integer, else null."""
    t = F.trim(c)
    return F.when(t.rlike(_PLAIN_INTEGER), t.try_cast("int"))


def short_whole_number(c: Column) -> Column:
    """A bigint from trimmed text of 1 to 18 digits, else null."""
    t = F.trim(c)
    return F.when(t.rlike("^[0-9]{1,18}$"), t.try_cast("bigint"))
