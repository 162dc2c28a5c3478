"""Fields and types of API answers over time. All bodies are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck
from tests.rows import frame
from tidemark import contracts
from tidemark.sources.response_schema import RESPONSE_SCHEMA_DRIFT_SQL, response_schema_drift, response_schema_drift_from_tables


def drift_of(spark, answers: list[tuple]) -> dict[tuple, tuple]:
    rows = [
        {"request_id": n, "attempt": 1, "run_id": run, "endpoint": endpoint, "status": status, "body": body, "fetched_at": dt.datetime(2026, 3, 1, hour)}
        for n, (endpoint, run, hour, body, status) in enumerate(answers)
    ]
    found = response_schema_drift(frame(spark, contracts.API_RESPONSES, rows)).collect()
    assert len({tuple(r)[:3] for r in found}) == len(found)
    return {tuple(r)[:3]: tuple(r)[3:] for r in found}


def test_changed_and_vanished_fields(spark):
    markets = "coins/markets"
    found = drift_of(
        spark,
        [
            (markets, 1, 1, '[{"id": "a", "price": 1, "roi": {"times": 2.5}}, {"id": "b", "price": null}]', 200),
            (markets, 2, 2, '[{"id": "a", "price": "1.0"}]', 200),
            (markets, 3, 2, '[{"id": "a", "price": 7}]', 200),
            (markets, 9, 9, '[{"id": "a", "late": true', 200),
            (markets, 9, 9, '{"error": "busy"}', 500),
            ("simple/price", 4, 5, '{"a": {"usd": 1}, "b.c": {}}', 200),
            ("simple/price", 5, 6, "{}", 200),
        ],
    )
    assert found == {
        (markets, "$", "array"): (3, 1, 2, True),
        (markets, "$[]", "object"): (3, 1, 2, True),
        (markets, "$[].id", "string"): (3, 1, 2, True),
        (markets, "$[].price", "number"): (2, 1, 3, False),
        (markets, "$[].price", "null"): (1, 1, 1, False),
        (markets, "$[].price", "string"): (1, 2, 2, True),
        (markets, "$[].roi", "object"): (1, 1, 1, False),
        (markets, "$[].roi.times", "number"): (1, 1, 1, False),
        ("simple/price", "$", "object"): (2, 4, 5, True),
        ("simple/price", "$.*", "object"): (1, 4, 4, False),
        ("simple/price", "$.*.usd", "number"): (1, 4, 4, False),
    }


def test_deep_lists_plain_values_and_no_answers(spark):
    found = drift_of(spark, [("x", 1, 1, "[[[1, [true]], []], null]", 200), ("x", 1, 2, '"text"', 200), ("x", 2, 3, None, 200)])
    assert {k[1:]: v[0] for k, v in found.items()} == {
        ("$", "array"): 1, ("$[]", "array"): 1, ("$[]", "null"): 1, ("$[][]", "array"): 1, ("$[][][]", "number"): 1,
        ("$[][][]", "array"): 1, ("$[][][][]", "boolean"): 1, ("$", "string"): 1,
    }
    assert drift_of(spark, []) == {}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, data_dir, dataset):
    tables_dir = f"{data_dir}/{dataset}"
    assert_same_rows(response_schema_drift_from_tables(spark, tables_dir), duck(tables_dir), RESPONSE_SCHEMA_DRIFT_SQL)
