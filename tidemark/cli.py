"""Command line for the pipeline jobs, for ``spark-submit`` or ``python -m tidemark``.

Every path is a table folder; ``spark.checkpoint.dir`` must name a shared folder.

    python -m tidemark silver --bronze B --silver S
    python -m tidemark backfill --bronze B --silver S --first 2026-03-01 --last 2026-03-07
    python -m tidemark fetch --watchlist W --base-url URL --responses R --run-id 42
    python -m tidemark hour --watchlist W --base-url URL --root R --run-id 42
    python -m tidemark bronze-markets --responses R --run-log L --bronze B --run-id 42
    python -m tidemark bronze-catalog --responses R --run-log L --catalog C --run-id 43
    python -m tidemark silver-catalog --catalog C --silver S --date 2026-03-05 --hour 07
    python -m tidemark stream-silver --landing D --root W
    python -m tidemark compact --table S --layout date,hour --into S2 --view quotes
"""

from __future__ import annotations

import argparse
import json
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidemark import contracts
from tidemark.plans.bronze import bronze_catalog_refresh, bronze_markets_load, silver_catalog_refresh
from tidemark.plans.hourly_run import HourlyRunTables, fetch_and_run
from tidemark.plans.silver_markets import publish_silver_markets, silver_markets_backfill
from tidemark.session import apply_cluster_conf, prepare_session, read_stored
from tidemark.sinks.writes import compact_partitions, publish_version
from tidemark.sources.rest import HttpTransport, land_responses, market_requests
from tidemark.streaming.incremental_markets import SilverStreamPaths, incremental_markets_stream


def _layout(text: str) -> tuple[str, ...]:
    return tuple(c for c in text.split(",") if c)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tidemark", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--shuffle-partitions", type=int, default=None, help="initial shuffle width on a cluster")
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("silver", help="build silver quotes from a bronze table and upsert them")
    s.add_argument("--bronze", required=True)
    s.add_argument("--silver", required=True)
    s.add_argument("--layout", default=",".join(contracts.QUOTE_PARTITIONS))

    b = sub.add_parser("backfill", help="rebuild silver quotes of a range of ingestion dates")
    b.add_argument("--bronze", required=True)
    b.add_argument("--silver", required=True)
    b.add_argument("--first", required=True)
    b.add_argument("--last", required=True)
    b.add_argument("--layout", default=",".join(contracts.QUOTE_PARTITIONS))

    m = sub.add_parser("bronze-markets", help="upsert one run's landed markets responses into bronze")
    m.add_argument("--responses", required=True)
    m.add_argument("--run-log", required=True)
    m.add_argument("--bronze", required=True)
    m.add_argument("--run-id", type=int, required=True)
    m.add_argument("--layout", default="date")

    c = sub.add_parser("bronze-catalog", help="replace the raw catalog with one run's listing")
    c.add_argument("--responses", required=True)
    c.add_argument("--run-log", required=True)
    c.add_argument("--catalog", required=True)
    c.add_argument("--run-id", type=int, required=True)

    sc = sub.add_parser("silver-catalog", help="replace the silver catalog with one snapshot hour")
    sc.add_argument("--catalog", required=True)
    sc.add_argument("--silver", required=True)
    sc.add_argument("--date", required=True)
    sc.add_argument("--hour", required=True)

    f = sub.add_parser("fetch", help="request the watched assets' quotes and land every answer")
    f.add_argument("--watchlist", required=True)
    f.add_argument("--base-url", required=True)
    f.add_argument("--responses", required=True)
    f.add_argument("--run-id", type=int, required=True)

    h = sub.add_parser("hour", help="request the catalog and the watched quotes, and load both through bronze into silver")
    h.add_argument("--watchlist", required=True)
    h.add_argument("--base-url", required=True)
    h.add_argument("--root", required=True, help="folder for the answers, all tables and the run log")
    h.add_argument("--run-id", type=int, required=True)

    st = sub.add_parser("stream-silver", help="stream newly landed bronze quotes into silver")
    st.add_argument("--landing", required=True)
    st.add_argument("--root", required=True, help="folder for the bronze store, silver, quarantine and checkpoint")
    st.add_argument("--files-per-batch", type=int, default=None)
    st.add_argument("--layout", default="date", help="silver and bronze store folders, e.g. date,hour at scale")

    k = sub.add_parser("compact", help="rewrite each partition of a silver table into fewer files")
    k.add_argument("--table", required=True)
    k.add_argument("--layout", required=True)
    k.add_argument("--into", required=True, help="new folder for the compacted table")
    k.add_argument("--view", default=None, help="catalog view to move to the compacted table")
    return p


def run(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run one job; returns a small summary."""
    prepare_session(spark)
    read = spark.read.parquet
    if args.job == "silver":
        result, audit = publish_silver_markets(
            spark, read_stored(spark, args.bronze, contracts.BRONZE_QUOTES), args.silver, _layout(args.layout)
        )
        return {"rows_written": result.rows_written, "hours": audit.count()}
    if args.job == "backfill":
        bronze = read_stored(spark, args.bronze, contracts.BRONZE_QUOTES)
        result = silver_markets_backfill(spark, bronze, args.silver, args.first, args.last, _layout(args.layout))
        return {"rows_written": result.rows_written, "partitions_emptied": result.partitions_emptied}
    if args.job == "bronze-markets":
        runs = spark.createDataFrame([(args.run_id,)], "run_id long")
        result = bronze_markets_load(spark, read(args.responses), read(args.run_log), runs, args.bronze, _layout(args.layout))
        return {"rows_written": 0 if result is None else result.rows_written}
    if args.job == "bronze-catalog":
        runs = spark.createDataFrame([(args.run_id,)], "run_id long")
        result = bronze_catalog_refresh(spark, read(args.responses), read(args.run_log), runs, args.catalog)
        return {"written": result.written, "rows": result.rows}
    if args.job == "silver-catalog":
        catalog = read_stored(spark, args.catalog, contracts.BRONZE_CATALOG)
        result = silver_catalog_refresh(spark, catalog, args.date, args.hour, args.silver)
        return {"written": result.written, "rows": result.rows}
    if args.job == "fetch":
        requests = market_requests(read(args.watchlist), args.run_id)
        land_responses(requests, HttpTransport(args.base_url), args.responses)
        return {"answers": read(args.responses).where(F.col("run_id") == args.run_id).count()}
    if args.job == "hour":
        root = args.root.rstrip("/")
        tables = HourlyRunTables(*(f"{root}/{name}" for name in ("bronze_catalog", "silver_catalog", "bronze_quotes", "silver_quotes", "run_log")))
        now = datetime.now(timezone.utc)
        report = fetch_and_run(spark, read(args.watchlist), HttpTransport(args.base_url), args.run_id, now, f"{root}/responses", tables)
        return {row["step"]: row["rows"] for row in report.collect()}
    if args.job == "stream-silver":
        root = args.root.rstrip("/")
        paths = SilverStreamPaths(f"{root}/bronze", f"{root}/silver", f"{root}/quarantine", f"{root}/checkpoint")
        layout = _layout(args.layout)
        silver = incremental_markets_stream(spark, args.landing, paths, args.files_per_batch, layout, layout)
        return {"silver_rows": silver.count()}
    if args.job == "compact":
        layout = _layout(args.layout)
        result = compact_partitions(spark, args.table, contracts.SILVER_QUOTES, layout, args.into)
        if args.view:
            publish_version(spark, args.view, args.into, contracts.SILVER_QUOTES, layout)
        return {"rows": result.rows}
    raise ValueError(f"unknown job {args.job}")


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    apply_cluster_conf(spark, args.shuffle_partitions)
    print(json.dumps(run(spark, args)))


if __name__ == "__main__":
    main()
