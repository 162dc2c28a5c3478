"""Joining large tables to small ones whose size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast of a checkpointed table of short rows, but only where it is known to be small."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table
