"""Audits of runs and catalog snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import contracts
from tidemark.operators.dedup import keep_first
from tidemark.session import read_table

# Spacing of runs of one job: under the minimum is too soon, over the maximum is a gap.
MIN_RUN_SPACING = "INTERVAL 1 HOUR"
MAX_RUN_SPACING = "INTERVAL 2 HOURS"


def run_cadence_audit(run_log: DataFrame) -> DataFrame:
    """Label each run by the exact time since the previous run of the same job.

    'first' for a job's first run; under 1 hour 'too_soon'; 1 to 2 hours inclusive
    'on_time'; over 2 hours 'gap'. Interval arithmetic on instants, so nothing is rounded.
    The run log holds one row per run and grows with time, not with market data.
    """
    runs = run_log.dropDuplicates(["run_id"])
    w = Window.partitionBy("job_name").orderBy("run_ts", "run_id")
    prev = F.lag("run_ts").over(w)
    with_prev = runs.withColumn("prev_run_ts", prev)
    ts, p = F.col("run_ts"), F.col("prev_run_ts")
    label = (
        F.when(p.isNull(), F.lit("first"))
        .when(ts < p + F.expr(MIN_RUN_SPACING), F.lit("too_soon"))
        .when(ts <= p + F.expr(MAX_RUN_SPACING), F.lit("on_time"))
        .otherwise(F.lit("gap"))
    )
    return with_prev.select("job_name", "run_id", "run_ts", "prev_run_ts", label.alias("label"))


def run_row_counts(run_log: DataFrame, quotes: DataFrame, job_name: str = contracts.MARKETS_JOB) -> DataFrame:
    """Quotes landed by each run of a job, 0 for runs that landed none.

    Quotes are counted per run_id with a map-side-combined aggregation before the join,
    so the join sees one row per run.
    """
    runs = run_log.where(F.col("job_name") == F.lit(job_name)).select("run_id", "run_ts").dropDuplicates(["run_id"])
    counts = quotes.groupBy("run_id").agg(F.count(F.lit(1)).alias("quotes"))
    return runs.join(counts, on="run_id", how="left").select(
        "run_id", "run_ts", F.coalesce(F.col("quotes"), F.lit(0)).cast("long").alias("quotes")
    )


def catalog_snapshot_diff(catalog: DataFrame) -> DataFrame:
    """Assets added, removed or renamed between consecutive catalog snapshots.

    Snapshots are the distinct ``timestamp`` values in text order. Within a snapshot each
    non-null id is represented by its first-arrived row. Each snapshot's assets are
    joined with the previous snapshot's on (snapshot, id): a full outer join whose keys
    are whole asset lists, so no single key gathers the table.
    """
    reps = keep_first(catalog.where(F.col("id").isNotNull()), ["timestamp", "id"], [F.col("_seq")]).select(
        "timestamp", "id", "name"
    )
    # One row per snapshot: the sequence of snapshots is small (about one a day).
    snaps = catalog.select("timestamp").distinct()
    order = Window.orderBy("timestamp")
    links = snaps.select(F.col("timestamp"), F.lag("timestamp").over(order).alias("prev_ts")).where(
        F.col("prev_ts").isNotNull()
    )
    # The snapshot links have one row per snapshot (time-bounded, not data-bounded), so they
    # are broadcast: joining on the snapshot alone must never gather a whole listing per task.
    links = F.broadcast(links)
    cur = reps.join(links.select("timestamp"), on="timestamp", how="left_semi").select(
        "timestamp", "id", F.col("name").alias("new_name")
    )
    prev = reps.withColumnRenamed("timestamp", "prev_ts").join(links, on="prev_ts", how="inner").select(
        "timestamp", "id", F.col("name").alias("old_name")
    )
    change = (
        F.when(~F.col("_in_prev"), F.lit("added"))
        .when(~F.col("_in_cur"), F.lit("removed"))
        .when(~F.col("old_name").eqNullSafe(F.col("new_name")), F.lit("renamed"))
    )
    return (
        cur.withColumn("_in_cur", F.lit(True))
        .join(prev.withColumn("_in_prev", F.lit(True)), on=["timestamp", "id"], how="full_outer")
        .withColumns(
            {
                "_in_cur": F.coalesce(F.col("_in_cur"), F.lit(False)),
                "_in_prev": F.coalesce(F.col("_in_prev"), F.lit(False)),
            }
        )
        .withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select("timestamp", "id", "change", "old_name", "new_name")
    )


def run_cadence_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cadence label of every logged run."""
    return run_cadence_audit(read_table(spark, tables_dir, "run_log"))


def run_row_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze quotes landed per market run."""
    return run_row_counts(read_table(spark, tables_dir, "run_log"), read_table(spark, tables_dir, "market_quotes_raw"))


def catalog_snapshot_diff_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes between consecutive catalog snapshots."""
    return catalog_snapshot_diff(read_table(spark, tables_dir, "coin_listing"))


# Cadence label of every logged run.
RUN_CADENCE_AUDIT_SQL = """
WITH r AS (SELECT run_id, any_value(job_name) AS job_name, any_value(run_ts) AS run_ts FROM run_log GROUP BY run_id),
l AS (SELECT *, lag(run_ts) OVER (PARTITION BY job_name ORDER BY run_ts, run_id) AS prev_run_ts FROM r)
SELECT job_name, run_id, run_ts, prev_run_ts,
  CASE WHEN prev_run_ts IS NULL THEN 'first'
       WHEN run_ts < prev_run_ts + INTERVAL 1 HOUR THEN 'too_soon'
       WHEN run_ts <= prev_run_ts + INTERVAL 2 HOUR THEN 'on_time'
       ELSE 'gap' END AS label
FROM l
"""

# Bronze quotes landed per market run, 0 for none.
RUN_ROW_COUNTS_SQL = """
WITH r AS (SELECT run_id, any_value(run_ts) AS run_ts FROM run_log WHERE job_name = 'markets_incremental' GROUP BY run_id),
c AS (SELECT run_id, count(*) AS n FROM market_quotes_raw GROUP BY run_id)
SELECT r.run_id, r.run_ts, CAST(coalesce(c.n, 0) AS BIGINT) AS quotes FROM r LEFT JOIN c ON r.run_id = c.run_id
"""

# Changes between consecutive catalog snapshots.
CATALOG_SNAPSHOT_DIFF_SQL = """
WITH reps AS (
  SELECT timestamp, id, name FROM coin_listing WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY timestamp, id ORDER BY _seq) = 1
), snaps AS (SELECT DISTINCT timestamp FROM coin_listing),
links AS (SELECT timestamp, lag(timestamp) OVER (ORDER BY timestamp) AS prev_ts FROM snaps),
cur AS (SELECT r.timestamp, r.id, r.name FROM reps r JOIN links l ON r.timestamp = l.timestamp WHERE l.prev_ts IS NOT NULL),
prev AS (SELECT l.timestamp, r.id, r.name FROM reps r JOIN links l ON r.timestamp = l.prev_ts)
SELECT coalesce(c.timestamp, p.timestamp) AS timestamp, coalesce(c.id, p.id) AS id,
  CASE WHEN p.id IS NULL THEN 'added' WHEN c.id IS NULL THEN 'removed' ELSE 'renamed' END AS change,
  p.name AS old_name, c.name AS new_name
FROM cur c FULL OUTER JOIN prev p ON c.timestamp = p.timestamp AND c.id = p.id
WHERE p.id IS NULL OR c.id IS NULL OR c.name IS DISTINCT FROM p.name
"""
