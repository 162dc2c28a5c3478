"""Writing Parquet tables: save modes, partitioned layouts, compaction and keyed merges."""
