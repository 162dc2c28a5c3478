"""Column expressions shared by the operators."""

from tidemark.functions.partition_keys import hour_number, two_digits
from tidemark.functions.timestamps import parse_utc_timestamp

__all__ = ["hour_number", "two_digits"]
