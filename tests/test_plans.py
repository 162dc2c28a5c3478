"""Plan shapes the jobs rely on at scale."""

from __future__ import annotations
from tidemark.plans.silver_markets import build_silver_markets
from tidemark.session import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_build_runs_without_python_and_limits_groups_early(spark, data_dir):
    plan = _plan(build_silver_markets(read_table(spark, f"{data_dir}/sf0.001", "market_quotes_raw")))
    assert "WindowGroupLimit" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
