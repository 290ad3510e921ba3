"""Lenient parsing of text fields into typed values.

Raw tables carry numbers and dates as text with stray spaces, suffixes like ``.0`` and junk such
as ``n/a``. Spark runs with ANSI semantics, where a bad cast raises, so every parser here uses the
``try_`` forms and returns NULL for anything it cannot read. None depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any count or price in the sources; integral part up to 29 digits.
_DECIMAL = "decimal(38,9)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_decimal(c) -> Column:
    """Trimmed text read as a decimal number (no NaN or infinity), else NULL."""
    return F.trim(_col(c)).try_cast(_DECIMAL)


def text_to_long(c) -> Column:
    """Trimmed text read as a decimal number and truncated toward zero, as bigint; else NULL."""
    return text_to_decimal(c).try_cast("bigint")


def text_to_int(c) -> Column:
    """As :func:`text_to_long`, as int; values outside the int range become NULL."""
    return text_to_decimal(c).try_cast("int")


def text_to_double(c) -> Column:
    """Trimmed text read as a decimal number, as double; else NULL."""
    return text_to_decimal(c).cast("double")


def yy_dd_mm_to_date(c) -> Column:
    """A ``yy.dd.mm`` day such as ``24.13.05`` (13 May 2024) as a date in 20yy; else NULL."""
    c = _col(c)
    iso = F.concat(F.lit("20"), F.substring(c, 1, 2), F.lit("-"),
                   F.substring(c, 7, 2), F.lit("-"), F.substring(c, 4, 2))
    return F.when(c.rlike(r"^\d{2}\.\d{2}\.\d{2}$"), iso.try_cast("date"))


def iso_z_to_timestamp(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` as timestamp_ntz keeping the wall-clock time; else NULL."""
    c = _col(c)
    body = F.regexp_replace(F.substring(c, 1, 23), "T", " ")
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"),
                  body.try_cast("timestamp_ntz"))


def iso_to_date(c) -> Column:
    """A ``yyyy-MM-dd`` text (or the date prefix of a longer ISO text) as a date; else NULL."""
    c = _col(c)
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), head.try_cast("date"))
