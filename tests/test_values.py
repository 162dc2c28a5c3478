"""Odd hours, update times and response bodies. All values are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark import contracts
from tidemark.functions.partition_keys import two_digits
from tidemark.functions.timestamps import parse_utc_timestamp
from tidemark.operators.ordering import with_positions
from tidemark.plans.silver_markets import build_silver_markets, watchlist_silver_markets
from tidemark.sources.responses import json_field, json_records_scan, quarantine_bad_payloads
from tests.rows import frame


def _one(spark, values, column):
    rows = spark.createDataFrame(list(enumerate(values)), "n int, v string").withColumn("out", column)
    return [r["out"] for r in rows.orderBy("n").collect()]


def test_hours_have_at_least_two_digits(spark):
    assert _one(spark, ["5", "05", "123", "noon", "", None], two_digits("v")) == ["05", "05", "123", None, None, None]


def test_update_times_need_a_date_and_may_lack_seconds_or_zone(spark):
    text = F.date_format(parse_utc_timestamp("v"), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    given = ["2026-03-01T01:02", "2026-03-01T01:02:03+3:00", "2026-03-01 01:02:03.1234567Z", "2026-03-01T01:02:03-03:00", "12:30:00", "2026", "x", "", None]
    assert _one(spark, given, text) == [
        "2026-03-01 01:02:00.000000", "2026-02-28 22:02:03.000000", "2026-03-01 01:02:03.123456", "2026-03-01 04:02:03.000000",
        None, None, None, None, None,
    ]


def test_every_body_is_parsed_or_has_a_reason(spark):
    bodies = {'\n[{"id":"a"}]': "ok", '[{"id":"a","id":"b"}]': "ok", "[]": "ok", '[{"id":"a"}] x': "bad_json", '[{"id":"a"': "bad_json",
              '{"id":"a"}': "wrong_shape", " 7 ": "wrong_shape", "null": "wrong_shape", "": "bad_json", None: "bad_json"}
    rows = [{"request_id": n, "attempt": 1, "endpoint": "coins/markets", "status": 200, "body": body} for n, body in enumerate(bodies)]
    responses = frame(spark, contracts.API_RESPONSES, rows)
    reasons = {r["request_id"]: r["reason"] for r in quarantine_bad_payloads(responses).collect()}
    assert [reasons[n] for n in range(len(bodies))] == list(bodies.values())
    assert {r["request_id"] for r in json_records_scan(responses).collect()} == {0, 1}


def test_a_field_comes_back_as_json(spark):
    bodies = ['{"f":"abc"}', '{"f":null}', '{"f":[1,{"a":"b"}]}', '{"g":1}', '[{"f":1}]', '{"f":1} x']
    rows = [{"request_id": n, "attempt": 1, "body": body} for n, body in enumerate(bodies)]
    got = [tuple(r)[2:] for r in json_field(frame(spark, contracts.API_RESPONSES, rows), "f").orderBy("request_id").collect()]
    assert got == [(True, '"abc"'), (True, "null"), (True, '[1,{"a":"b"}]'), (False, None), (False, None), (False, None)]


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_positions_have_no_gaps_over_many_partitions(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = spark.range(30_000).select((F.xxhash64("id") % 5000).alias("v"), "id").repartition(13)
        got = with_positions(rows, [F.desc("v"), F.asc("id")]).orderBy("position").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [r["position"] for r in got] == list(range(1, 30_001))
    assert [(r["v"], r["id"]) for r in got] == sorted(((r["v"], r["id"]) for r in got), key=lambda r: (-r[0], r[1]))


def test_the_watchlist_is_applied_before_the_first_shuffle(spark):
    rows = [{"_seq": n, "id": i, "coin": c, "symbol": "s", "name": "n", "current_price": float(n), "market_cap": 1.0, "total_volume": 1.0,
             "last_updated": f"2026-03-01T01:0{n}:00Z", "date": "2026-03-01", "day": "01", "hour": "01"}
            for n, (i, c) in enumerate([("a", "a"), ("b", "a"), ("b", "b"), ("c", "c"), (None, "a")])]
    raw = frame(spark, contracts.BRONZE_QUOTES, rows)
    watchlist = frame(spark, contracts.WATCHLIST, [{"coin_id": "a", "vs_currency": "usd"}, {"coin_id": "c", "vs_currency": "eur"}])
    watched = watchlist_silver_markets(raw, watchlist)
    assert watched.collect() == build_silver_markets(raw).where("id = 'a'").collect()
    plan = watched._jdf.queryExecution().optimizedPlan().toString().split("\n")
    first_window = max(n for n, line in enumerate(plan) if "Window [" in line and "last_updated" in line)
    assert any("LeftSemi" in line for line in plan[first_window:])
