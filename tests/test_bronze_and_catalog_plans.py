"""Bronze loads, catalog refreshes and the hourly run on small built inputs.

All response bodies are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tidemark import contracts
from tidemark.operators.ordering import order_by_market_cap, preview_rows
from tidemark.plans.hourly_run import HourlyRunTables, hourly_run
from tidemark.sinks.writes import write_table
from tests.rows import frame

RUN_TS = dt.datetime(2026, 3, 5, 7, 4, 5)


def _responses(spark, rows):
    out = []
    for request_id, attempt, run_id, endpoint, status, body in rows:
        out.append({"request_id": request_id, "attempt": attempt, "run_id": run_id, "endpoint": endpoint, "query": "vs_currency=usd",
                    "status": status, "body": body, "fetched_at": RUN_TS})
    return frame(spark, contracts.API_RESPONSES, out)


def _run_log(spark):
    rows = [{"run_id": 7, "job_name": "markets_incremental", "run_ts": RUN_TS},
            {"run_id": 7, "job_name": "markets_incremental", "run_ts": RUN_TS},
            {"run_id": 8, "job_name": "catalog_full", "run_ts": RUN_TS}]
    return frame(spark, contracts.RUN_LOG, rows)


def _q(id_, lu, price):
    id_text = "null" if id_ is None else f'"{id_}"'
    return f'{{"id":{id_text},"last_updated":"{lu}","current_price":{price},"roi":{{"times":1.5}}}}'


MARKET_RESPONSES = [
    (1, 1, 7, "coins/markets", 200, f"[{_q('a', 't1', 1)},{_q('b', 't1', 2)}]"),
    (1, 2, 7, "coins/markets", 200, f"[{_q('a', 't1', 10)},{_q('b', 't9', 20)},{_q('a', 't1', 11)}]"),
    (2, 1, 7, "coins/markets", 200, f"[{_q(None, 't5', 5)},{_q('c', 't2', 30)}]"),
    (3, 1, 7, "coins/markets", 500, None),
    (4, 1, 6, "coins/markets", 200, f"[{_q('z', 't1', 99)}]"),
]


CATALOG_RESPONSES = [
    (10, 1, 8, "coins/list", 200, '[{"id":"old","symbol":"o","name":"Old"}]'),
    (10, 2, 8, "coins/list", 200, '[{"id":"a","symbol":"x","name":"A","platforms":{"chain":"0x1"}},{"id":"a","symbol":"y"}]'),
    (11, 1, 8, "coins/list", 429, None),
]


def test_order_by_market_cap_matches_a_sort(spark):
    caps = [5.0, None, 7.0, 5.0, 5.0, 1.0]
    ids = ["b", "a", "c", "a", "a", None]
    rows = [{"id": i, "market_cap": m, "last_updated": dt.datetime(2026, 3, 1, k)} for k, (i, m) in enumerate(zip(ids, caps))]
    out = order_by_market_cap(frame(spark, contracts.SILVER_QUOTES, rows)).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(1, 7))
    assert [(r["market_cap"], r["id"], r["last_updated"].hour) for r in out] == [
        (7.0, "c", 2), (5.0, "a", 3), (5.0, "a", 4), (5.0, "b", 0), (1.0, None, 5), (None, "a", 1)
    ]


def test_preview_rows_takes_nulls_first(spark):
    rows = [{"id": i, "last_updated": None if i == "b" else dt.datetime(2026, 3, 1), "date": "2026-03-01", "hour": "00"}
            for i in ["c", "b", "a", None, "b", "d", "e"]]
    out = [(r["id"], r["last_updated"] is None) for r in preview_rows(frame(spark, contracts.SILVER_QUOTES, rows)).collect()]
    assert out == [(None, False), ("a", False), ("b", True), ("b", True), ("c", False)]


def test_hourly_run_skips_a_run_too_soon_after_the_last(spark, work_dir):
    responses = _responses(spark, MARKET_RESPONSES + CATALOG_RESPONSES)
    tables = HourlyRunTables(
        bronze_catalog=f"{work_dir}/bc", silver_catalog=f"{work_dir}/sc", bronze_quotes=f"{work_dir}/bq",
        silver_quotes=f"{work_dir}/sq", run_log=f"{work_dir}/log", silver_layout=("date",),
    )
    last = RUN_TS - dt.timedelta(minutes=59, seconds=59)
    write_table(frame(spark, contracts.RUN_LOG, [{"run_id": 6, "job_name": "markets_incremental", "run_ts": last}]), tables.run_log, "overwrite")
    report = [r["step"] for r in hourly_run(spark, responses, 7, 8, RUN_TS, tables).collect()]
    assert report == ["skipped_too_soon"]
    assert not os.path.exists(tables.bronze_quotes)
    gap_log = f"{work_dir}/log2"
    write_table(frame(spark, contracts.RUN_LOG, [{"run_id": 6, "job_name": "markets_incremental", "run_ts": RUN_TS - dt.timedelta(hours=3)}]), gap_log, "overwrite")
    tables.run_log = gap_log
    steps = [r["step"] for r in hourly_run(spark, responses, 7, 8, RUN_TS, tables).collect()]
    assert steps[0] == "gap_since_last_run" and "silver_markets" in steps


def test_spacing_gate_boundaries(spark, work_dir):
    from tidemark.plans.hourly_run import spacing_since_last_run

    path = f"{work_dir}/log"
    assert spacing_since_last_run(spark, path, RUN_TS, 7) == "first"
    cases = {
        dt.timedelta(minutes=59, seconds=59): "too_soon",
        dt.timedelta(hours=1): "on_time",
        dt.timedelta(hours=2): "on_time",
        dt.timedelta(hours=2, microseconds=1): "gap",
    }
    for i, (gap, label) in enumerate(cases.items()):
        log = f"{path}{i}"
        rows = [{"run_id": 6, "job_name": "markets_incremental", "run_ts": RUN_TS - gap},
                {"run_id": 7, "job_name": "markets_incremental", "run_ts": RUN_TS},
                {"run_id": 5, "job_name": "catalog_full", "run_ts": RUN_TS - dt.timedelta(minutes=1)}]
        write_table(frame(spark, contracts.RUN_LOG, rows), log, "overwrite")
        assert spacing_since_last_run(spark, log, RUN_TS, 7) == label
