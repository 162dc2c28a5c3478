"""Order-insensitive comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.6g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, int):
        return v
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = [
        F.unix_micros(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return [tuple(_canon(v) for v in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names = rel.columns
    return names, [tuple(_canon(v) for v in r) for r in rel.fetchall()]


def assert_same_rows(df: DataFrame, con, sql: str) -> None:
    names, expected = duck_rows(con, sql)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    got = spark_rows(df)
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, f"{len(got)} vs {len(expected)} rows; missing {list(missing)[:3]}; extra {list(extra)[:3]}"
