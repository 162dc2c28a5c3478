"""Market shares, quoting sessions and watchlist suggestions. Made-up rows, and the stored tables against SQL."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck
from tests.rows import frame
from tidemark import contracts
from tidemark.operators.market_index import MARKET_INDEX_SQL, market_index, market_index_from_tables
from tidemark.operators.market_share import MARKET_SHARE_ROLLUP_SQL, market_share_rollup, market_share_rollup_from_tables
from tidemark.operators.quoting_sessions import QUOTING_SESSIONS_SQL, quoting_sessions, quoting_sessions_from_tables
from tidemark.operators.watchlist_suggestions import watchlist_suggestions, watchlist_suggestions_from_tables


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (market_share_rollup_from_tables, MARKET_SHARE_ROLLUP_SQL),
        (quoting_sessions_from_tables, QUOTING_SESSIONS_SQL),
        (market_index_from_tables, MARKET_INDEX_SQL),
    ],
)
def test_match_sql_statements(spark, data_dir, dataset, job, sql):
    assert_same_rows(job(spark, f"{data_dir}/{dataset}"), duck(f"{data_dir}/{dataset}"), sql)


def test_a_nameless_asset_is_not_a_total(spark):
    names = ("coin", "date", "hour", "market_cap")
    rows = [(None, "d", "5", 1.0), ("a", "d", "05", 3.0), ("a", "d", "5", 5.0), ("b", "d", "6", -1.0), ("z", "e", "6", 0.0)]
    found = {tuple(r)[:5]: tuple(r)[5:] for r in market_share_rollup(frame(spark, contracts.SILVER_QUOTES, [dict(zip(names, r)) for r in rows])).collect()}
    assert found["hour", "d", "05", None, False] == (1.0, 20.0) and found["hour", "d", "05", None, True] == (5.0, 100.0)
    assert found["hour", "d", "05", "a", False] == (4.0, 80.0) and found["hour", "e", "06", "z", False] == (0.0, None)
    assert found["all", None, None, None, True] == (5.0, 100.0) and len(found) == 3 + 2 + 3 + 2 + 3 + 1


def test_assets_join_and_leave_the_index_without_a_jump(spark):
    def day(n: int, hour: int = 5) -> dt.datetime:
        return dt.datetime(2026, 3, n, hour)

    rows = [("a", day(1), 10, 100), ("b", day(1), 1, 300), ("a", day(2), 99, 1), ("a", day(2, 6), 20, 900), ("b", day(2), 1, 100), ("new", day(2), 1e6, 1e9), ("b", day(5), 7, 7)]
    rows += [("a", day(2, 7), -1, 5), ("a", day(2, 8), float("inf"), 5), (None, day(2), 1, 1)]
    table = frame(spark, contracts.SILVER_QUOTES, [dict(zip(("coin", "last_updated", "current_price", "market_cap"), (c, t, float(p), float(m)))) for c, t, p, m in rows])
    found = [(r["date"][-2:], r["members"], round(r["return_pct"], 9), round(r["index_value"], 9)) for r in market_index(table).orderBy("date").collect()]
    assert found == [("01", 0, 0.0, 100.0), ("02", 2, 25.0, 125.0), ("03", 0, 0.0, 125.0), ("04", 0, 0.0, 125.0), ("05", 0, 0.0, 125.0)]


def test_a_pause_of_exactly_two_hours_goes_on(spark):
    start = dt.datetime(2026, 3, 1, 1)
    times = [0, 7_200_000, 7_200_001, 14_400_002, 14_400_002, 90_000_000]

    def written(ms: int, zone: str) -> str:
        return (start + dt.timedelta(milliseconds=ms)).isoformat(timespec="milliseconds") + zone

    rows = [{"id": coin, "last_updated": written(ms, zone)} for coin, zone in (("a", "Z"), ("b", "+00:00")) for ms in times]
    rows += [{"id": "a", "last_updated": written(0, "+00:00")}, {"id": None, "last_updated": written(0, "Z")}, {"id": "a", "last_updated": "never"}]
    found = sorted(map(tuple, quoting_sessions(frame(spark, contracts.BRONZE_QUOTES, rows)).collect()))
    at = [start + dt.timedelta(milliseconds=ms) for ms in times]
    assert found == [row for coin in "ab" for row in ((coin, at[0], at[2], 3), (coin, at[3], at[3], 1), (coin, at[5], at[5], 1))]


def plain_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_suggestions(watched: set[str], listed: set[str]) -> set[tuple[str, str, int]]:
    def plain(name: str) -> str:
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in name.strip(" "))

    found = set()
    for coin in watched - listed:
        distances = {name: plain_distance(plain(coin), plain(name)) for name in listed}
        found |= {(coin, name, d) for name, d in distances.items() if d == min(distances.values())}
    return found


def test_suggestions_equal_comparing_with_the_whole_catalog(spark):
    rng = random.Random(71)
    listed = {"".join(rng.choice("abcdé-") for _ in range(rng.randrange(1, 12))) for _ in range(300)} | {"bitcoin", "Éclair"}
    watched = set(rng.sample(sorted(listed), 5)) | {"".join(rng.choice("abcdxy ") for _ in range(rng.randrange(12))) for _ in range(60)}
    watched |= {"Bitcoin", " bitcoin ", "bitcoins", "zzzzzzzzzzzzzzzzzzzzzzzzz", "", "q", "éclair"}
    watchlist = spark.createDataFrame([(c, "usd") for c in sorted(watched)] + [("q", "eur"), (None, "usd")], "coin_id string, vs_currency string")
    catalog = spark.createDataFrame([(c,) for c in sorted(listed)] + [(None,), ("bitcoin",)], "id string")
    assert {tuple(r) for r in watchlist_suggestions(watchlist, catalog).collect()} == plain_suggestions(watched, listed)
    assert watchlist_suggestions(watchlist, catalog.where("false")).count() == 0


def test_suggestions_for_the_stored_watchlist(spark, data_dir):
    con = duck(f"{data_dir}/sf0.01")
    listed = {r[0] for r in con.execute("SELECT DISTINCT id FROM coin_listing WHERE timestamp = (SELECT max(timestamp) FROM coin_listing) AND id IS NOT NULL").fetchall()}
    watched = {r[0] for r in con.execute("SELECT DISTINCT coin_id FROM watchlist").fetchall()}
    assert {tuple(r) for r in watchlist_suggestions_from_tables(spark, f"{data_dir}/sf0.01").collect()} == plain_suggestions(watched, listed)
