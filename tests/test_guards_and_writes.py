"""Load guards and write modes. All rows are made up for the tests."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import types as T

from tidemark import contracts
from tidemark.operators.quality import (
    LoadCheckError,
    assert_partition_keys,
    assert_required_columns,
    check_partition_keys,
    require_columns,
)
from tidemark.plans.silver_markets import publish_silver_markets
from tidemark.sinks import writes
from tidemark.sinks.folders import scan_files
from tidemark.sinks.writes import compact_partitions, publish_version, write_table
from tidemark.sources.tables import table_scan
from tests.rows import frame

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("hour", T.StringType()), T.StructField("v", T.LongType())])


def _df(spark, rows):
    return frame(spark, SCHEMA, [dict(zip(["k", "hour", "v"], r)) for r in rows])


def test_require_columns_reports_and_stops(spark):
    df = frame(spark, contracts.BRONZE_QUOTES, [{"_seq": 1}]).drop("market_cap")
    report = {r["column_name"]: r["present"] for r in require_columns(df).collect()}
    assert report["market_cap"] is False and report["id"] is True
    with pytest.raises(LoadCheckError):
        assert_required_columns(df, contracts.REQUIRED_QUOTE_COLUMNS)


def test_missing_required_column_writes_nothing(spark, work_dir):
    raw = frame(spark, contracts.BRONZE_QUOTES, [{"_seq": 1, "id": "a", "date": "2026-03-01", "day": "01", "hour": "01"}])
    with pytest.raises(LoadCheckError):
        publish_silver_markets(spark, raw.drop("market_cap"), f"{work_dir}/silver")
    assert not os.path.exists(f"{work_dir}/silver")


def test_partition_check_counts_null_and_empty_not_blank(spark):
    df = _df(spark, [("a", None, 1), ("b", "", 2), ("c", " ", 3), ("d", "04", 4)])
    rows = {r["column_name"]: r for r in check_partition_keys(df, ["hour", "missing"]).collect()}
    assert rows["hour"]["bad_rows"] == 2 and rows["hour"]["ok"] is False
    assert rows["missing"]["present"] is False and rows["missing"]["ok"] is False
    with pytest.raises(LoadCheckError):
        assert_partition_keys(df, ["hour"])


def test_empty_batch_never_blanks_a_table(spark, work_dir):
    path = f"{work_dir}/t"
    write_table(_df(spark, [("a", "01", 1)]), path, "overwrite", ["hour"])
    result = write_table(_df(spark, []), path, "overwrite", ["hour"])
    assert not result.written
    assert table_scan(spark, path, SCHEMA).count() == 1


def test_overwrite_replaces_every_partition(spark, work_dir):
    path = f"{work_dir}/t"
    write_table(_df(spark, [("a", "01", 1), ("b", "02", 2)]), path, "overwrite", ["hour"])
    write_table(_df(spark, [("c", "03", 3)]), path, "overwrite", ["hour"])
    assert [tuple(r) for r in table_scan(spark, path, SCHEMA).collect()] == [("c", "03", 3)]


def test_write_modes(spark, work_dir):
    path = f"{work_dir}/t"
    write_table(_df(spark, [("a", "01", 1)]), path, "overwrite", ["hour"])
    write_table(_df(spark, [("a", "01", 1)]), path, "append", ["hour"])
    assert table_scan(spark, path, SCHEMA).count() == 2
    with pytest.raises(Exception):
        write_table(_df(spark, [("b", "02", 2)]), path, "error", ["hour"])
    result = write_table(_df(spark, [("b", "02", 2)]), path, "ignore", ["hour"])
    assert not result.written
    assert table_scan(spark, path, SCHEMA).count() == 2


def test_partitioned_write_keeps_padding_and_refuses_null_values(spark, work_dir):
    path = f"{work_dir}/t"
    write_table(_df(spark, [("a", "05", 1), ("b", "5", 2)]), path, "overwrite", ["hour"])
    assert sorted(r["hour"] for r in table_scan(spark, path, SCHEMA).collect()) == ["05", "5"]
    with pytest.raises(LoadCheckError):
        write_table(_df(spark, [("c", None, 3)]), f"{work_dir}/u", "overwrite", ["hour"])


def _writing_tasks(path):
    return {os.path.basename(f).split("-")[1] for f in glob.glob(f"{path}/*/*.parquet")}


def test_many_small_folders_are_written_without_a_process_for_each(spark, work_dir, monkeypatch):
    monkeypatch.setattr(writes, "FOLDERS_PER_TASK", 4)
    path, odd = f"{work_dir}/t", ["a/b", "50%", "x=y", "+ 1", "05", "5", "*[:]?", "%41", '"q"', "#", "a\nb", "{c}^'\\"]
    rows = [(k, f"{i % 2:02d}", i) for i, k in enumerate(odd * 2)]
    result = write_table(_df(spark, rows), path, "error", ["k", "hour"])
    assert result.written and result.rows == len(rows) and result.folder_tasks >= 3
    # Hadoop's local writer leaves a checksum file, and starts processes, for each data file.
    assert not glob.glob(f"{path}/*/*/.*.crc") and os.listdir(work_dir) == ["t"]
    for table in (table_scan(spark, path, SCHEMA), scan_files(spark, path, SCHEMA, result.folder_tasks)):
        assert sorted(map(tuple, table.collect())) == sorted(rows)
    with pytest.raises(Exception, match="ALREADY_EXISTS|already exists"):
        write_table(_df(spark, rows), path, "error", ["k", "hour"])
    write_table(_df(spark, rows[:1]), path, "append", ["k", "hour"])
    assert table_scan(spark, path, SCHEMA).count() == len(rows) + 1


def test_large_folder_among_small_ones_is_shared_by_tasks(spark, work_dir, monkeypatch):
    monkeypatch.setattr(writes, "FOLDERS_PER_TASK", 4)
    path, rows = f"{work_dir}/t", [(f"k{i % 16}", "01", i) for i in range(16)] + [("k5", "01", i) for i in range(400)]
    write_table(_df(spark, rows), path, "overwrite", ["k"])
    assert len(glob.glob(f"{path}/k=k5/*.parquet")) >= 3
    assert sorted(map(tuple, table_scan(spark, path, SCHEMA).collect())) == sorted(rows)


def test_compaction_of_many_small_folders_is_shared_by_tasks(spark, work_dir, monkeypatch):
    monkeypatch.setattr(writes, "FOLDERS_PER_TASK", 4)
    path, rows = f"{work_dir}/t", [(f"k{i % 16}", "01", i) for i in range(32)]
    _df(spark, rows).repartition(2).write.partitionBy("k").parquet(path)
    compact_partitions(spark, path, SCHEMA, ["k"], f"{work_dir}/compacted")
    assert len(_writing_tasks(f"{work_dir}/compacted")) >= 3
    assert sorted(map(tuple, table_scan(spark, f"{work_dir}/compacted", SCHEMA).collect())) == sorted(rows)


@pytest.mark.parametrize("file_bytes", [256 << 20, 1500, 1])
def test_compaction_keeps_rows_and_never_adds_files(spark, work_dir, file_bytes):
    path, compacted = f"{work_dir}/t", f"{work_dir}/compacted"
    df = _df(spark, [(str(i), f"{i % 3:02d}", i) for i in range(60)] + [("none", None, 1)] * 2)
    df.repartition(6).write.partitionBy("hour").parquet(path)
    files = lambda root: {h: len(glob.glob(f"{root}/hour={h}/*.parquet")) for h in ("00", "01", "02", "__HIVE_DEFAULT_PARTITION__")}
    rows = lambda table: sorted(map(tuple, table.collect()), key=str)
    before = files(path)
    compact_partitions(spark, path, SCHEMA, ["hour"], compacted, file_bytes)
    assert rows(table_scan(spark, compacted, SCHEMA)) == rows(table_scan(spark, path, SCHEMA)) == rows(df)
    after = files(compacted)
    assert files(path) == before and all(after[h] <= before[h] for h in before)
    if file_bytes > 1 << 20:
        assert set(after.values()) == {1}


def test_readers_of_a_view_move_to_the_compacted_table_at_once(spark, work_dir):
    for version, rows in enumerate(([("a", "05", 1)], [("a", "05", 1), ("b", "06", 2)])):
        write_table(_df(spark, rows), f"{work_dir}/v{version}", "overwrite", ["hour"])
        publish_version(spark, "quotes_view", f"{work_dir}/v{version}", SCHEMA, ["hour"])
        assert sorted(map(tuple, spark.table("quotes_view").collect())) == rows
