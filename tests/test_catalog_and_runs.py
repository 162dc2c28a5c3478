"""Catalog cleaning, snapshot changes and run cadence on hand-built rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from tidemark import contracts
from tidemark.operators.audits import catalog_snapshot_diff, run_cadence_audit
from tidemark.operators.catalog_history import quotes_with_catalog
from tests.rows import frame


def _catalog(spark, rows, timestamp="2026-03-01 00:00:00"):
    names = ["id", "symbol", "name"]
    out = []
    for i, r in enumerate(rows, start=1):
        row = dict(zip(names, r[:3]))
        row.update({"_seq": i, "timestamp": r[3] if len(r) > 3 else timestamp, "date": "2026-03-01", "hour": "00", "run_id": 1})
        out.append(row)
    return frame(spark, contracts.BRONZE_CATALOG, out)


def test_snapshot_diff(spark):
    rows = [
        ("a", "x", "Alpha", "2026-03-01 00:00:00"),
        ("b", "y", "Beta", "2026-03-01 00:00:00"),
        ("c", "z", None, "2026-03-01 00:00:00"),
        ("a", "x", "Alpha", "2026-03-02 00:00:00"),
        ("a", "x", "Other", "2026-03-02 00:00:00"),
        ("c", "z", "Gamma", "2026-03-02 00:00:00"),
        ("d", "w", "Delta", "2026-03-02 00:00:00"),
        (None, "n", "Null", "2026-03-02 00:00:00"),
    ]
    out = sorted(tuple(r) for r in catalog_snapshot_diff(_catalog(spark, rows)).collect())
    assert out == [
        ("2026-03-02 00:00:00", "b", "removed", "Beta", None),
        ("2026-03-02 00:00:00", "c", "renamed", None, "Gamma"),
        ("2026-03-02 00:00:00", "d", "added", None, "Delta"),
    ]


def test_run_cadence_labels(spark):
    t0 = dt.datetime(2026, 3, 1, 0, 0, 0)
    gaps = [None, dt.timedelta(minutes=59, seconds=59), dt.timedelta(hours=1), dt.timedelta(hours=2),
            dt.timedelta(hours=2, seconds=1), dt.timedelta(hours=2, microseconds=1)]
    rows, t = [], t0
    for i, g in enumerate(gaps):
        t = t if g is None else t + g
        rows.append({"run_id": i, "job_name": "markets_incremental", "run_ts": t})
    rows.append(dict(rows[2]))  # a run logged twice counts once
    rows.append({"run_id": 99, "job_name": "catalog_full", "run_ts": t0})
    labels = {r["run_id"]: r["label"] for r in run_cadence_audit(frame(spark, contracts.RUN_LOG, rows)).collect()}
    assert labels == {0: "first", 1: "too_soon", 2: "on_time", 3: "on_time", 4: "gap", 5: "gap", 99: "first"}


def test_quotes_find_entries_from_earlier_months(spark):
    listed = [("2026-01-05 01:00:00", "old"), ("2026-01-20 01:00:00", "new"), ("2026-06-01 00:00:00", "late"), ("2027-01-01 00:00:00", "future")]
    catalog = frame(spark, contracts.BRONZE_CATALOG, [{"_seq": n, "id": "a", "symbol": s, "name": s, "timestamp": t} for n, (t, s) in enumerate(listed)])
    times = [dt.datetime(2026, *t) for t in ((1, 1), (1, 5, 1), (1, 20), (4, 30), (5, 31, 23), (6, 1), (9, 9))] + [None]
    quotes = frame(spark, contracts.SILVER_QUOTES, [{"id": "a", "last_updated": t} for t in times])
    found = {r["last_updated"]: r["catalog_symbol"] for r in quotes_with_catalog(quotes, catalog).collect()}
    assert [found[t] for t in times] == [None, "old", "old", "new", "new", "late", "late", None]
