"""tidemark: Spark jobs that turn landed crypto-market API responses into bronze and silver tables.

Subpackages:

- ``sources``: read stored tables and parse landed JSON responses into rows.
- ``functions``: column expressions (timestamp parsing, partition keys, ingestion stamps).
- ``operators``: DataFrame-to-DataFrame steps (typing, deduplication, filling, averages, checks).
- ``sinks``: overwrite, partitioned and keyed-merge writes to Parquet tables.
- ``plans``: whole jobs (bronze loads, silver builds, backfills, the hourly run).
- ``streaming``: restart-safe Structured Streaming versions of the incremental jobs.
"""
