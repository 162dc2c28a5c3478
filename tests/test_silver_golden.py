"""Silver rules on a hand-built ingestion slice, including odd rows.

All quotes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tidemark import contracts
from tidemark.plans.silver_markets import build_silver_markets, enrich_hourly_quotes
from tests.rows import frame


def _quote(seq, id_, lu, hour, price, date="2025-03-05", **extra):
    row = {"_seq": seq, "run_id": 1, "id": id_, "coin": id_, "last_updated": lu, "date": date, "day": "05", "hour": hour,
           "current_price": price, "market_cap": 1.0, "total_volume": 1.0}
    row.update(extra)
    return row


SLICE = [
    _quote(1, "alpha", "2025-03-05T07:01:00.000Z", "07", 60000.0),
    _quote(2, "alpha", "2025-03-05T07:01:00.000Z", "07", 99999.0),
    _quote(3, "alpha", "2025-03-05T07:31:00.000Z", "07", 50000.0),
    _quote(4, "beta", "2025-03-05T07:02:00.000Z", "07", None),
    _quote(5, "beta", "2025-03-05T07:32:00.000Z", "7", 3.0),
    _quote(6, "gamma", "2025-03-05T07:03:00.000Z", "07", float("nan")),
    _quote(7, "alpha", "2025-03-05T06:01:00.000Z", "06", 10.0),
]


def _by_seq_price(rows):
    return sorted((r["id"], r["current_price"], r["avg_price"], r["is_high_value"], r["hour"]) for r in rows)


def test_enrich_keeps_first_fills_and_averages_per_hour(spark):
    out = enrich_hourly_quotes(frame(spark, contracts.BRONZE_QUOTES, SLICE)).collect()
    assert _by_seq_price(out) == sorted(
        [
            ("alpha", 60000.0, 55000.0, True, "07"),
            ("alpha", 50000.0, 55000.0, False, "07"),
            ("beta", -1.0, 1.0, False, "07"),
            ("beta", 3.0, 1.0, False, "07"),
            ("gamma", -1.0, -1.0, False, "07"),
            ("alpha", 10.0, 10.0, False, "06"),
        ]
    )


def test_build_collapses_one_instant_to_the_latest_hour(spark):
    rows = [
        _quote(1, "alpha", "2025-03-05T05:59:00.000Z", "06", 10.0),
        _quote(2, "alpha", "2025-03-05T06:01:00.000Z", "06", 30.0),
        # The same instant spelled with an offset, landed again an hour later at another price.
        _quote(3, "alpha", "2025-03-05T05:59:00+00:00", "07", 20.0),
        _quote(4, None, "2025-03-05T05:59:00.000Z", "07", 5.0),
        _quote(5, None, "2025-03-05T05:59:00.000Z", "07", 6.0),
        _quote(6, "beta", "not-a-date", "07", 1.0),
        _quote(7, "beta", "", "07", 2.0),
    ]
    out = build_silver_markets(frame(spark, contracts.BRONZE_QUOTES, rows)).collect()
    alpha = sorted((r["current_price"], r["avg_price"], r["hour"]) for r in out if r["id"] == "alpha")
    # 05:59 is kept from hour 07 (the latest); hour 06 keeps 06:01 with the mean of both of its rows.
    assert alpha == [(20.0, 20.0, "07"), (30.0, 20.0, "06")]
    assert sorted(r["current_price"] for r in out if r["id"] is None) == [5.0]
    assert sorted(r["current_price"] for r in out if r["id"] == "beta") == [1.0, 2.0]
    assert all(r["avg_price"] is None for r in out if r["id"] is None)


def test_typing_and_padding(spark):
    rows = [_quote(1, "a", "2025-06-18T19:01:02-03:00", "5", 1.0, market_cap_rank=40000, price_change_percentage_24h=1.5)]
    r = build_silver_markets(frame(spark, contracts.BRONZE_QUOTES, rows)).collect()[0]
    assert r["last_updated"].replace(tzinfo=None) == dt.datetime(2025, 6, 18, 22, 1, 2)
    assert r["market_cap_rank"] is None
    assert r["hour"] == "05" and r["day"] == "05"
    assert isinstance(r["price_change_percentage_24h"], float)
