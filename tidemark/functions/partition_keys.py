"""Ingestion-time partition values (date, day and hour as text)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_number(col: Column | str) -> Column:
    """A day or hour partition value read as an integer: '05' and '5' both give 5.

    Text that is not an integer gives null.
    """
    return _col(col).try_cast("int")


def two_digits(col: Column | str) -> Column:
    """A day or hour value rewritten with at least two digits ('5' -> '05', '123' stays); null if not an integer."""
    number = hour_number(col)
    return F.when(number.isNotNull(), F.format_string("%02d", number))
