"""Column functions whose meaning differs from Spark's built-ins of the same flavour.

All of them are compositions of built-in expressions, so they run inside whole-stage
code generation with no Python in the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ---------------------------------------------------------------- masking
def mask_partial(col: str | Column, prefix: int, pad: str, suffix: int) -> Column:
    """Show ``prefix`` leading and ``suffix`` trailing characters around ``pad``.

    Values no longer than ``prefix + suffix`` characters show only ``pad``; NULL stays
    NULL.  ``'0123-4567890'`` with ``(2, 'xxx', 5)`` gives ``'01xxx67890'``.
    """
    c = _c(col)
    shown = F.concat(F.substring(c, 1, prefix), F.lit(pad), F.right(c, F.lit(suffix)))
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.char_length(c) > prefix + suffix, shown)
        .otherwise(F.lit(pad))
    )


# ---------------------------------------------------------------- date and time
def minutes_crossed(start: str | Column, end: str | Column) -> Column:
    """Number of minute boundaries crossed from ``start`` to ``end`` (negative if earlier).

    Both instants are cut to the minute before differencing, so 00:00:59 to 00:01:00
    counts one boundary.  Zone-less arithmetic: the session zone plays no part.
    """

    def minute_no(c: Column) -> Column:
        micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c)
        return F.floor(micros / F.lit(60_000_000))

    return (minute_no(_c(end)) - minute_no(_c(start))).cast("long")


def utc_to_local(col: str | Column, zone: str) -> Column:
    """Wall time in ``zone`` of a UTC wall time, using the offset in force at that instant."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _c(col))


def utc_offset_minutes(col: str | Column, zone: str) -> Column:
    """Offset of ``zone`` from UTC, in minutes, at the instant given as UTC wall time."""
    c = _c(col)
    return F.timestamp_diff("MINUTE", c, utc_to_local(c, zone)).cast("int")


def local_to_utc(col: str | Column, zone: str) -> Column:
    """UTC wall time of a wall time read in ``zone`` (earlier instant in a repeated hour)."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _c(col))


# ---------------------------------------------------------------- strings
def trimmed_length(col: str | Column) -> Column:
    """Characters without trailing blanks; leading blanks count."""
    return F.char_length(F.rtrim(_c(col)))


def quote_name(col: str | Column, open_: str = "[", close: str = "]") -> Column:
    """Wrap in delimiters, doubling any closing delimiter inside."""
    c = _c(col)
    return F.concat(F.lit(open_), F.replace(c, F.lit(close), F.lit(close * 2)), F.lit(close))


# ---------------------------------------------------------------- binary counters
def counter_to_long(col: str | Column) -> Column:
    """An unsigned big-endian binary counter as a number (``X'00'`` and ``X'0000'`` are 0)."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(None).cast("long")).otherwise(
        F.coalesce(F.conv(F.nullif(F.hex(c), F.lit("")), 16, 10).cast("long"), F.lit(0).cast("long"))
    )


def long_to_counter(col: str | Column, width: int = 4) -> Column:
    """A number as a ``width``-byte big-endian binary counter."""
    digits = 2 * width
    h = F.concat(F.lit("0" * digits), F.hex(_c(col)))
    return F.unhex(F.substring(h, -digits, digits))


# ---------------------------------------------------------------- XML items
def first_item(items: str | Column, name: str, field: str = "value") -> Column:
    """``field`` of the first ``(name, value, text)`` item called ``name``; NULL if none."""
    hit = F.try_element_at(F.filter(_c(items), lambda x: x["name"] == F.lit(name)), F.lit(1))
    return hit.getField(field)


def whole_number(col: str | Column, type_: str = "bigint") -> Column:
    """The value as a whole number of ``type_``; NULL when missing, not whole or out of range."""
    return _c(col).try_cast(type_)
