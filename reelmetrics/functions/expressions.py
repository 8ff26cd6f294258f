"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmetrics.contracts import DATE_FORMATS

_MICROS_PER_DAY = 86_400_000_000

# An exact-format gate per accepted date format; the cast then checks the
# calendar (so 2023-02-30 or month 13 become null).
_DATE_PATTERNS = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "yyyy-MM-dd HH:mm:ss": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
    "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
}


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Lenient text-to-timestamp_ntz parse.

    A value is accepted only when it matches one of ``formats`` exactly (no
    trimming) and names a real calendar instant; anything else is null.
    """
    s = col_of(c).cast("string")
    branches = []
    for fmt in formats:
        pattern = _DATE_PATTERNS[fmt]
        if fmt == "MM/dd/yyyy":
            iso = F.concat(F.substring(s, 7, 4), F.lit("-"), F.substring(s, 1, 2), F.lit("-"), F.substring(s, 4, 2))
        else:
            iso = s
        branches.append(F.when(s.rlike(pattern), iso.try_cast("timestamp_ntz")))
    return F.coalesce(*branches)


def as_timestamp_ntz(c: str | Column, data_type: str) -> Column:
    """Bring a column of any date-like type to timestamp_ntz; text is parsed leniently."""
    if data_type in ("string", "varchar", "char") or data_type.startswith(("varchar", "char")):
        return parse_timestamp(c)
    if data_type == "timestamp_ntz":
        return col_of(c)
    if data_type == "timestamp":
        return F.to_timestamp_ntz(F.date_format(col_of(c), "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return col_of(c).try_cast("timestamp_ntz")


def floored_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, floored (-12 h gives -1)."""
    micros = F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))
    return F.floor(micros / F.lit(_MICROS_PER_DAY))


def ts_literal(value: _dt.datetime) -> Column:
    """A timestamp_ntz literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


_EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_to_instant(c: str | Column) -> Column:
    """A timestamp_ntz wall-clock value as the instant of the same UTC wall clock.

    Streaming watermarks and windows need instants; reading the wall clock
    as UTC keeps hour and day windows independent of the session time zone.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), col_of(c))
    return F.timestamp_micros(micros)


def instant_to_ntz(c: str | Column) -> Column:
    """Inverse of ``ntz_to_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_of(c)), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def nan_to_null(c: str | Column) -> Column:
    """NaN is treated as missing everywhere."""
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def to_double(c: str | Column) -> Column:
    """Lenient numeric parse to double; unparseable values and NaN become null."""
    return nan_to_null(col_of(c).try_cast("double"))


def in_range_or_null(c: str | Column, lo: float, hi: float) -> Column:
    """Keep a value inside [lo, hi]; anything else, null included, is null."""
    x = col_of(c)
    return F.when(x.between(lo, hi), x)


def clamp(c: str | Column, lo: float, hi: float) -> Column:
    """Clip into [lo, hi]; null stays null."""
    x = col_of(c)
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def normalize_by(c: str | Column, maximum: Column) -> Column:
    """x / maximum when the maximum is positive, else 0."""
    x = col_of(c).cast("double")
    return F.when(maximum > 0, x / maximum).otherwise(F.lit(0.0))


def trimmed(c: str | Column) -> Column:
    """Text without outer white space, Unicode kinds included."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def normalized_text(c: str | Column) -> Column:
    """Collapse runs of (Unicode) white space to one space, trim, lower-case."""
    return F.lower(F.trim(F.regexp_replace(col_of(c), r"(?U)\s+", " ")))
