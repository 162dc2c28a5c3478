"""Parsing of instants written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def parse_utc_timestamp(col: Column | str) -> Column:
    """Parse text such as ``2026-03-01T20:56:54.123Z`` into an instant.

    'Z' or a numeric offset (``-03:00``) is honoured; text without a zone, with 'T' or a
    space between date and time, is read in the session's zone, which the jobs set to UTC.
    Digits below a microsecond are cut. Null, empty or unparseable text gives null, as does
    text without a full date, which a plain cast would complete with today's.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(text.rlike(r"^\d{4}-\d{1,2}-\d{1,2}"), text.try_cast("timestamp"))


def utc_timestamp_sql(column: str) -> str:
    """The same parsing rule as DuckDB SQL (text without a zone is given 'Z')."""
    text = f"trim({column})"
    zone = r"'\d{2}:\d{2}(:\d{2})?(\.\d*)?\s*([Zz]|[+-]\d{2}(:?\d{2})?)$'"
    return f"TRY_CAST(CASE WHEN regexp_matches({text}, {zone}) THEN {text} ELSE {text} || 'Z' END AS TIMESTAMPTZ)"
