"""The command line runs a job end to end on a small built bronze table (made up for the test)."""

from __future__ import annotations

from tidemark import contracts
from tidemark.cli import _parser, run
from tidemark.sinks.writes import write_table
from tidemark.sources.tables import table_scan
from tests.rows import frame


def test_silver_job_from_the_command_line(spark, work_dir):
    rows = [
        {"_seq": i, "run_id": 1, "id": c, "coin": c, "last_updated": f"2026-03-05T07:0{i}:00Z", "current_price": 10.0 * i,
         "date": "2026-03-05", "day": "05", "hour": "07"}
        for i, c in enumerate(["a", "a", "b"], start=1)
    ]
    write_table(frame(spark, contracts.BRONZE_QUOTES, rows), f"{work_dir}/bronze", "overwrite", ("date",))
    args = _parser().parse_args(["silver", "--bronze", f"{work_dir}/bronze", "--silver", f"{work_dir}/silver", "--layout", "date,hour"])
    summary = run(spark, args)
    assert summary == {"rows_written": 3, "hours": 1}
    means = {r["id"]: r["avg_price"] for r in table_scan(spark, f"{work_dir}/silver", contracts.SILVER_QUOTES).collect()}
    assert means == {"a": 15.0, "b": 30.0}
