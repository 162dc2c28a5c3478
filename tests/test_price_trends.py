"""Smoothed prices, outliers and quantiles against plain loops. All quotes are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import time
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import duck
from tests.rows import frame
from tidemark import contracts
from tidemark.operators.price_trends import (
    SMOOTHED_PRICES_SQL,
    price_outliers,
    price_quantiles,
    price_quantiles_from_tables,
    smoothed_prices,
    smoothed_prices_from_tables,
    summarize_days,
)
from tidemark.plans.silver_markets import PRICE_OUTLIERS_SQL, price_outliers_from_tables

START = dt.datetime(2026, 2, 27)


def quotes(rng: random.Random) -> list[tuple[str, dt.datetime, float]]:
    """Distinct instants with dense hours, exact days apart, long pauses, and a price that never changes."""
    times = {START + dt.timedelta(seconds=rng.randrange(40 * 86400)) for _ in range(150)}
    times |= {START + dt.timedelta(hours=5, seconds=s) for s in range(0, 7200, 37)} | {START + dt.timedelta(days=d) for d in range(12)}
    rows = [("a", t, rng.choice([1e-9, 1e6, 1]) * rng.uniform(1, 2)) for t in times]
    return rows + [("b", t, rng.gauss(100, 1) * rng.choice([1] * 20 + [3])) for t in times] + [("same", t, 0.1) for t in times]


def table(spark, rows):
    odd = [("a", START, price) for price in (None, float("nan"), float("inf"), -float("inf"), -1.0)]
    odd += [(None, START, 5.0), ("a", None, 5.0), *[(coin, t, price - 1) for coin, t, price in rows[:20] if price != 0]]
    names = ("id", "last_updated", "current_price", "coin")
    return frame(spark, contracts.SILVER_QUOTES, [dict(zip(names, (*row, row[0]))) for row in rows + odd])


def test_smoothing_equals_a_plain_loop(spark):
    rows = quotes(random.Random(61))
    found = {(r["coin"], r["last_updated"]): r for r in smoothed_prices(table(spark, rows)).collect()}
    assert len(found) == len(rows)
    past = {}
    for coin, t, price in sorted(rows):
        value, before, low, high = past.get(coin, (price, t, price, price))
        w = 0.5 ** ((t - before).total_seconds() / 86400)
        value, low, high = w * value + (1 - w) * price, min(low, price), max(high, price)
        past[coin] = value, t, low, high
        row = found[coin, t]
        assert row["price"] == price and row["smoothed_price"] == pytest.approx(value, rel=1e-9)
        assert low <= row["smoothed_price"] <= high


def test_outliers_equal_a_plain_search(spark):
    rows = quotes(random.Random(62))
    unique = frame(spark, contracts.SILVER_QUOTES, [dict(zip(("id", "last_updated", "current_price"), r)) for r in rows])
    found = {(r["id"], r["last_updated"]): tuple(r)[2:] for r in price_outliers(unique).collect()}
    expected = {}
    for coin, t, price in rows:
        window = [p for c, other, p in rows if c == coin and dt.timedelta(0) < t - other <= dt.timedelta(hours=24)]
        if len(window) >= 5:
            middle = median(window)
            apart = median(abs(p - middle) for p in window)
            if abs(price - middle) > 5 * apart:
                expected[coin, t] = (price, len(window), middle, apart, (price - middle) / apart if apart else None)
    assert found == expected and expected


def test_much_quoted_days_take_little_time_per_quote(spark):
    """20,000 quotes in two days, with one price of 500 among prices of 99 to 101."""
    at = F.timestamp_seconds(F.lit(1_772_323_200) + F.col("id") * 8)
    price = F.when(F.col("id") == 15_000, 500.0).otherwise(99.0 + F.col("id") % 3)
    busy = spark.range(20_000).select(F.lit("a").alias("id"), at.alias("last_updated"), price.alias("current_price"))
    began = time.monotonic()
    found = [tuple(r)[2:] for r in price_outliers(busy).collect()]
    assert time.monotonic() - began < 60
    assert (500.0, 10_800, 100.0, 1.0, 400.0) in found and len(found) == 1


def test_monthly_quantiles_are_within_two_percent_of_the_ranks(spark):
    rng = random.Random(63)
    rows = [(coin, START + dt.timedelta(seconds=7 * n), round(rng.lognormvariate(0, 2), 2) + 0.5) for coin in "ab" for n in range(60_000)]
    rows = [row for row in rows if row[0] == "a" or row[1].day == 1]
    months = defaultdict(list)
    for coin, t, price in rows:
        months[coin, t.strftime("%Y-%m")].append(price)
    found = price_quantiles(summarize_days(spark.createDataFrame(rows, "coin string, last_updated timestamp, current_price double"))).collect()
    assert {(r["coin"], r["month"]): r["quotes"] for r in found} == {month: len(prices) for month, prices in months.items()}
    for row in found:
        prices, values = months[row["coin"], row["month"]], tuple(row)[3:]
        assert list(values) == sorted(values) and set(values) <= set(prices)
        for q, value in zip((0.05, 0.25, 0.5, 0.75, 0.95), values):
            assert sum(p < value for p in prices) <= (q + 0.02) * len(prices)
            assert sum(p <= value for p in prices) >= (q - 0.02) * len(prices)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_match_sql_statements(spark, data_dir, dataset):
    tables_dir = f"{data_dir}/{dataset}"
    assert_same_rows(smoothed_prices_from_tables(spark, tables_dir), duck(tables_dir), SMOOTHED_PRICES_SQL)
    assert_same_rows(price_outliers_from_tables(spark, tables_dir), duck(tables_dir), PRICE_OUTLIERS_SQL)
    assert price_quantiles_from_tables(spark, tables_dir).where("quotes < 1 or p05 > p95").count() == 0
