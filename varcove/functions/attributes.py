"""INFO and FORMAT attributes of a record as arrays of entries.

An entry is ``struct<key, value, source>``. INFO items come first, split on
';': the key is the text before the first '=', the value the text between the
first and any second '=' (null for a flag such as ``DB``), and an INFO field of
'.' holds no attributes. FORMAT keys follow, paired by position with the
sample's ':'-separated values; a key with no value is dropped and surplus values
are ignored. FORMAT values are never split again.

The helpers work inside one row, so attributes are looked up without exploding
records into one row per attribute. ``record_values`` finds many keys at once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTRY_TYPE = "array<struct<key:string,value:string,source:string>>"


def _empty() -> Column:
    return F.array().cast(ENTRY_TYPE)


def info_entries(info: Column) -> Column:
    """INFO items as entries, in written order; none for a null or '.' INFO."""
    items = F.split(info, ";", -1)
    parsed = F.transform(
        items,
        lambda x: F.struct(
            F.substring_index(x, "=", 1).alias("key"),
            F.get(F.split(x, "=", -1), 1).alias("value"),
            F.lit("INFO").alias("source"),
        ),
    )
    return F.when(info.isNull() | (info == "."), _empty()).otherwise(parsed)


def format_entries(fmt: Column, sample: Column) -> Column:
    """FORMAT keys paired with the sample's values; keys lacking a value dropped."""
    keys = F.split(fmt, ":", -1)
    values = F.split(sample, ":", -1)
    paired = F.transform(
        keys,
        lambda k, i: F.struct(
            k.alias("key"), F.get(values, i).alias("value"), F.lit("FORMAT").alias("source")
        ),
    )
    return F.coalesce(
        F.filter(paired, lambda e: e["value"].isNotNull()).cast(ENTRY_TYPE), _empty()
    )


def attribute_entries(info: Column, fmt: Column, sample: Column) -> Column:
    """All attributes of a record: INFO entries, then FORMAT entries."""
    return F.concat(info_entries(info), format_entries(fmt, sample))


def lower_keys(entries: Column) -> Column:
    """The same entries with lower-cased keys."""
    return F.transform(
        entries,
        lambda e: F.struct(
            F.lower(e["key"]).alias("key"), e["value"].alias("value"), e["source"].alias("source")
        ),
    )


def valued(entries: Column) -> Column:
    """Only the entries that carry a non-null value."""
    return F.filter(entries, lambda e: e["value"].isNotNull())


def record_values(info: Column, fmt: Column, sample: Column, keys: list[str]) -> list[Column]:
    """The first non-null value of each of ``keys`` (INFO, then FORMAT), one column per key.

    Keys are compared as ``key=``, so an INFO flag, which has no value, equals none. A
    FORMAT key's later repeat sits further right, so when its first occurrence lacks a
    value every later one does too.

    Select the columns straight from the fields. The split fields are then computed once per
    record, and the ``transform`` among them keeps the lookups in many small compiled methods;
    without it all of them would share one too large for the JIT.
    """
    none = F.array().cast("array<string>")
    info_keys = F.split(F.lower(F.regexp_replace(info, "=[^;]*", "=")), ";", -1)
    info_values = F.transform(F.split(info, ";", -1), lambda x: F.substring_index(F.substring_index(x, "=", 2), "=", -1))
    format_keys = F.split(F.concat(F.replace(F.lower(fmt), F.lit(":"), F.lit("=:")), F.lit("=")), ":", -1)
    all_keys = F.concat(F.coalesce(info_keys, none), F.coalesce(format_keys, none))
    values = F.concat(F.coalesce(info_values, none), F.coalesce(F.split(sample, ":", -1), none))
    return [F.get(values, (F.array_position(all_keys, F.lit(f"{k}=")) - 1).cast("int")) for k in keys]
