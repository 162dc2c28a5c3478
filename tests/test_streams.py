"""Streams converge to the batch results however the input is split, ordered, restarted
or replayed."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark import contracts
from tidemark.plans.silver_markets import build_silver_markets, enrich_hourly_quotes
from tidemark.sources.responses import json_records_scan
from tidemark.sources.tables import table_scan
from tidemark.streaming import incremental_markets
from tidemark.streaming.bronze_markets import BronzeStreamPaths, bronze_markets_stream, newest_of_runs
from tidemark.streaming.current_quotes import CurrentQuotePaths, current_quotes_stream
from tidemark.streaming.incremental_markets import SilverStreamPaths, incremental_markets_stream, process_quotes_batch
from tidemark.streaming.landed_responses import ResponseStreamPaths, landed_responses_stream
from tests.rows import frame


def _bronze_rows():
    rng = random.Random(7)
    rows, seq = [], 0
    for hour in range(6):
        for coin in ["a", "b", "c", None]:
            for k in range(3):
                seq += 1
                minute = rng.choice([1, 1, 30, 59])
                lu = f"2026-03-01T{max(hour - rng.choice([0, 0, 1]), 0):02d}:{minute:02d}:00.000Z"
                if rng.random() < 0.1:
                    lu = rng.choice(["", "not-a-date", None, lu.replace(".000Z", "+00:00")])
                price = rng.choice([None, float("nan"), 10.0 * seq, 60000.0])
                rows.append({"_seq": seq, "run_id": hour, "id": coin, "coin": coin, "last_updated": lu,
                             "current_price": price, "market_cap": 1.0, "total_volume": 2.0,
                             "date": "2026-03-01", "day": "01", "hour": str(hour) if k == 0 else f"{hour:02d}"})
    for k, hour in enumerate(["noon", "", None, "123"]):  # hours that are no hour of a day
        seq += 1
        rows.append({"_seq": seq, "run_id": 9, "id": "a", "coin": "a", "last_updated": f"2026-03-01T00:0{k}:30.000Z",
                     "current_price": float(k), "date": "2026-03-01", "day": "01", "hour": hour})
    rows.append(dict(rows[5]))  # a row landed twice
    return rows


def _land(spark, rows, folder, schema):
    frame(spark, schema, rows).coalesce(1).write.mode("append").parquet(folder)


def _chunks(rows, n, seed):
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    return [shuffled[i::n] for i in range(n)]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_silver_stream_matches_batch_build_across_restarts(spark, work_dir):
    rows = _bronze_rows()
    chunks = _chunks(rows, 4, seed=3)
    landing = f"{work_dir}/landing"
    paths = SilverStreamPaths(f"{work_dir}/bronze", f"{work_dir}/silver", f"{work_dir}/quarantine", f"{work_dir}/ck")
    for chunk in chunks[:2]:
        _land(spark, chunk, landing, contracts.BRONZE_QUOTES)
    incremental_markets_stream(spark, landing, paths, files_per_batch=1)
    for chunk in chunks[2:]:
        _land(spark, chunk, landing, contracts.BRONZE_QUOTES)
    incremental_markets_stream(spark, landing, paths, files_per_batch=1)
    silver = table_scan(spark, paths.silver, contracts.SILVER_QUOTES)
    expected = build_silver_markets(frame(spark, contracts.BRONZE_QUOTES, rows)).where(
        F.col("id").isNotNull() & F.col("last_updated").isNotNull()
    )
    assert _same(silver, expected)
    # A restart with nothing new reads nothing and adds no rows.
    incremental_markets_stream(spark, landing, paths, files_per_batch=1)
    assert _same(table_scan(spark, paths.silver, contracts.SILVER_QUOTES), expected)
    quarantined = spark.read.parquet(paths.quarantine)
    assert quarantined.where(F.col("reason").isNull()).count() == 0 and quarantined.count() > 0


def test_replaying_a_batch_changes_nothing(spark, work_dir):
    rows = _bronze_rows()
    paths = SilverStreamPaths(f"{work_dir}/bronze", f"{work_dir}/silver", f"{work_dir}/quarantine", f"{work_dir}/ck")
    first, second = _chunks(rows, 2, seed=5)
    process_quotes_batch(spark, frame(spark, contracts.BRONZE_QUOTES, first), 0, paths)
    process_quotes_batch(spark, frame(spark, contracts.BRONZE_QUOTES, second), 1, paths)
    before = table_scan(spark, paths.silver, contracts.SILVER_QUOTES).collect()
    process_quotes_batch(spark, frame(spark, contracts.BRONZE_QUOTES, second), 1, paths)
    after = table_scan(spark, paths.silver, contracts.SILVER_QUOTES)
    assert _same(after, spark.createDataFrame(before, contracts.SILVER_QUOTES))
    assert table_scan(spark, paths.bronze_store, contracts.BRONZE_QUOTES).count() == len({r["_seq"] for r in rows})


def test_quotes_without_keys_alone_leave_silver_empty(spark, work_dir):
    rows = [r for r in _bronze_rows() if r["id"] is None]
    paths = SilverStreamPaths(f"{work_dir}/bronze", f"{work_dir}/silver", f"{work_dir}/quarantine", f"{work_dir}/ck")
    for epoch in range(2):
        process_quotes_batch(spark, frame(spark, contracts.BRONZE_QUOTES, rows), epoch, paths)
        assert table_scan(spark, paths.silver, contracts.SILVER_QUOTES).count() == 0
    process_quotes_batch(spark, frame(spark, contracts.BRONZE_QUOTES, _bronze_rows()), 2, paths)
    assert table_scan(spark, paths.silver, contracts.SILVER_QUOTES).count() > 0


def test_a_batch_keeps_no_whole_quotes_in_work_tables(spark, work_dir, monkeypatch):
    # Whole rows are wide, so only the columns that decide about them are computed beforehand.
    columns, land = [], incremental_markets.landed
    monkeypatch.setattr(incremental_markets, "landed", lambda df, label: columns.append(df.columns) or land(df, label))
    paths = SilverStreamPaths(f"{work_dir}/bronze", f"{work_dir}/silver", f"{work_dir}/quarantine", f"{work_dir}/ck")
    process_quotes_batch(spark, frame(spark, contracts.BRONZE_QUOTES, _bronze_rows()), 0, paths)
    assert columns and not any("image" in names for names in columns)


@pytest.mark.parametrize("seed", [1, 2])
def test_current_quotes_do_not_depend_on_arrival_or_restarts(spark, work_dir, seed):
    rows, landing = _bronze_rows(), f"{work_dir}/landing"
    paths = CurrentQuotePaths(f"{work_dir}/newest", f"{work_dir}/quarantine", f"{work_dir}/ck")
    for chunk in _chunks(rows, 3, seed):
        _land(spark, chunk, landing, contracts.BRONZE_QUOTES)
        got = current_quotes_stream(spark, landing, paths, files_per_batch=1)
    keyed = enrich_hourly_quotes(frame(spark, contracts.BRONZE_QUOTES, rows)).where("id is not null and last_updated is not null")
    latest = {r["id"]: r["t"] for r in keyed.groupBy("id").agg(F.max("last_updated").alias("t")).collect()}
    assert {r["id"]: r["last_updated"] for r in got.collect()} == latest
    assert spark.read.parquet(paths.quarantine).where("reason is null").count() == 0


def _responses(runs):
    out, rid = [], 0
    for run, bodies in runs:
        for attempt, status, body in bodies:
            rid += 1 if attempt == 1 else 0
            out.append({"request_id": rid, "attempt": attempt, "run_id": run, "endpoint": "coins/markets",
                        "query": "vs_currency=usd", "status": status, "body": body, "fetched_at": dt.datetime(2026, 3, 1)})
    return out


def _quote(id_, lu, price):
    lu_text = "null" if lu is None else f'"{lu}"'
    id_text = "null" if id_ is None else f'"{id_}"'
    return f'{{"id":{id_text},"last_updated":{lu_text},"current_price":{price}}}'


# Made-up markets responses of three runs; run 2 retries one request after a rate limit.
RUNS = [
    (1, [(1, 200, f"[{_quote('a', 't1', 1)},{_quote('b', 't1', 2)},{_quote(None, 't1', 3)}]")]),
    (2, [(1, 429, None), (2, 200, f"[{_quote('a', 't1', 10)},{_quote('c', '', 4)}]")]),
    (3, [(1, 200, f"[{_quote('b', 't1', 20)},{_quote('b', 't2', 21)}]"), (1, 200, "[1,")]),
]
RUN_LOG = [(1, dt.datetime(2026, 3, 1, 1)), (2, dt.datetime(2026, 3, 1, 2)), (3, dt.datetime(2026, 3, 1, 3))]


def _bronze_paths(root):
    return BronzeStreamPaths(f"{root}/responses", f"{root}/bronze", f"{root}/quarantine", f"{root}/ck")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bronze_stream_does_not_depend_on_landing_order(spark, work_dir, seed):
    # Late runs, a run split over batches, a retry that lands before or after what it replaces.
    retried = (2, [(1, 200, f"[{_quote('b', 't1', 5)},{_quote('gone', 't1', 6)}]"), (2, 200, f"[{_quote('b', 't3', 7)}]")])
    split = (3, [(1, 200, f"[{_quote('b', 't1', 20)}]"), (1, 200, f"[{_quote('b', 't1', 22)},{_quote('d', 't1', 23)}]")])
    rows = _responses([RUNS[0], retried, split])
    run_log = frame(spark, contracts.RUN_LOG, [{"run_id": r, "job_name": "markets_incremental", "run_ts": t} for r, t in RUN_LOG])
    random.Random(seed).shuffle(rows)
    paths = _bronze_paths(work_dir)
    for row in rows:
        _land(spark, [row], f"{work_dir}/landing", contracts.API_RESPONSES)
    got = bronze_markets_stream(spark, f"{work_dir}/landing", run_log, paths, files_per_batch=1).collect()
    assert {(r["id"], r["last_updated"], r["current_price"], r["run_id"]) for r in got} == {
        ("a", "t1", 1.0, 1), ("b", "t3", 7.0, 2), ("b", "t1", 20.0, 3), ("d", "t1", 23.0, 3)
    }
    assert [r["run_id"] for r in sorted(got, key=lambda r: r["_seq"])] == [1, 2, 3, 3]


def test_bronze_stream_keeps_the_latest_run_per_key(spark, work_dir):
    landing = f"{work_dir}/landing"
    for run in RUNS:
        _land(spark, _responses([run]), landing, contracts.API_RESPONSES)
    run_log = frame(spark, contracts.RUN_LOG, [{"run_id": r, "job_name": "markets_incremental", "run_ts": t} for r, t in RUN_LOG])
    paths = _bronze_paths(work_dir)
    bronze = bronze_markets_stream(spark, landing, run_log, paths, files_per_batch=1).collect()
    got = sorted((r["id"], r["last_updated"], r["current_price"], r["run_id"], r["hour"]) for r in bronze)
    assert got == [("a", "t1", 10.0, 2, "02"), ("b", "t1", 20.0, 3, "03"), ("b", "t2", 21.0, 3, "03")]
    seqs = {r["run_id"]: r["_seq"] for r in bronze}
    assert seqs[2] < seqs[3]
    assert newest_of_runs(spark, paths.quarantine, paths).count() == 2
    again = bronze_markets_stream(spark, landing, run_log, paths, files_per_batch=1)
    assert again.count() == 3


def test_answers_landed_twice_give_their_quotes_once(spark, work_dir):
    run_log = frame(spark, contracts.RUN_LOG, [{"run_id": r, "job_name": "markets_incremental", "run_ts": t} for r, t in RUN_LOG])
    paths, once = _bronze_paths(work_dir), _responses(RUNS)
    for rows in (once + once[:2], once):
        _land(spark, rows, f"{work_dir}/landing", contracts.API_RESPONSES)
        got = bronze_markets_stream(spark, f"{work_dir}/landing", run_log, paths, files_per_batch=1)
        assert sorted((r["id"], r["last_updated"], r["run_id"]) for r in got.collect()) == [("a", "t1", 2), ("b", "t1", 3), ("b", "t2", 3)]
        assert newest_of_runs(spark, paths.quarantine, paths).count() == 2


def test_landed_responses_stream_reads_each_file_once(spark, work_dir):
    landing = f"{work_dir}/landing"
    responses = _responses(RUNS)
    for chunk in _chunks(responses, 3, seed=1):
        _land(spark, chunk, landing, contracts.API_RESPONSES)
    paths = ResponseStreamPaths(f"{work_dir}/records", f"{work_dir}/quarantine", f"{work_dir}/ck")
    got = landed_responses_stream(spark, landing, paths, files_per_batch=1)
    expected = json_records_scan(frame(spark, contracts.API_RESPONSES, responses))
    assert _same(got, expected)
    assert _same(landed_responses_stream(spark, landing, paths, files_per_batch=1), expected)
    assert sorted(r["reason"] for r in spark.read.parquet(paths.quarantine).collect()) == ["bad_json", "http_error"]


def test_silver_stream_with_hourly_layouts_matches_batch_build(spark, work_dir):
    rows = _bronze_rows()
    landing = f"{work_dir}/landing"
    for chunk in _chunks(rows, 3, seed=9):
        _land(spark, chunk, landing, contracts.BRONZE_QUOTES)
    paths = SilverStreamPaths(f"{work_dir}/bronze", f"{work_dir}/silver", f"{work_dir}/quarantine", f"{work_dir}/ck")
    silver = incremental_markets_stream(
        spark, landing, paths, files_per_batch=1, layout=("date", "hour"), bronze_layout=("date", "hour")
    )
    expected = build_silver_markets(frame(spark, contracts.BRONZE_QUOTES, rows)).where(
        F.col("id").isNotNull() & F.col("last_updated").isNotNull()
    )
    assert _same(silver, expected)
    assert table_scan(spark, paths.bronze_store, contracts.BRONZE_QUOTES).count() == len({r["_seq"] for r in rows})
