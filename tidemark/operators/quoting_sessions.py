"""When each asset was quoted without a longer break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import parse_utc_timestamp, utc_timestamp_sql
from tidemark.session import read_table

LONGEST_PAUSE_HOURS = 2


def quoting_sessions(quotes: DataFrame, pause_hours: float = LONGEST_PAUSE_HOURS) -> DataFrame:
    """The spans in which an asset's quotes are never more than ``pause_hours`` apart, and their distinct instants.

    Quotes less than the pause apart always share a session, so those of one slice of time are first
    reduced to its first and last instant. The session windows run over these slices, which keeps a
    much-quoted asset small.
    """
    pause = int(pause_hours * 3_600_000_000)
    instants = quotes.select("id", parse_utc_timestamp("last_updated").alias("t")).where("id is not null and t is not null").distinct()
    slices = instants.groupBy("id", F.floor(F.unix_micros("t") / pause).alias("slice")).agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("n")
    )
    # A session window ends before its gap is over; one more microsecond lets a pause of exactly that length go on.
    gap = F.concat((F.unix_micros("last") - F.unix_micros("first") + pause + 1).cast("string"), F.lit(" microseconds"))
    sessions = slices.groupBy("id", F.session_window("first", gap).alias("session"))
    return sessions.agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("quotes")).drop("session")


def quoting_sessions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quoting sessions of all bronze quotes."""
    return quoting_sessions(read_table(spark, tables_dir, "market_quotes_raw"))


# Sessions from where a quote comes more than two hours after the one before.
QUOTING_SESSIONS_SQL = f"""
WITH t AS (SELECT DISTINCT id, {utc_timestamp_sql('last_updated')} AS t FROM market_quotes_raw),
b AS (
  SELECT *, t > lag(t) OVER (PARTITION BY id ORDER BY t) + INTERVAL 2 HOUR AS breaks FROM t WHERE id IS NOT NULL AND t IS NOT NULL
), s AS (SELECT *, count(*) FILTER (WHERE breaks) OVER (PARTITION BY id ORDER BY t) AS session FROM b)
SELECT id, min(t) AS started_at, max(t) AS ended_at, count(*) AS quotes FROM s GROUP BY id, session
"""
