"""The shape of the API's answers over time: every field, the types it had, and the runs that sent it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import contracts
from tidemark.session import landed, read_table
from tidemark.sources.responses import json_shape

ANSWER = ["endpoint", "run_id", "fetched_at", "request_id", "attempt"]
# Variant types by the start of their name; every other type is a number.
JSON_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def json_type(value: Column) -> Column:
    """The JSON type of a variant: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    name = F.schema_of_variant(value)
    kind = F.when(F.lit(False), "")
    for start, json_name in JSON_TYPES.items():
        kind = kind.when(name.startswith(start), json_name)
    return kind.otherwise("number")


def _inner_values(containers: DataFrame) -> DataFrame:
    """The values right inside objects and arrays, with their paths. Spot prices are keyed by asset id,
    so the fields of such a body are all written ``*``."""
    keyed_by_asset = (F.col("endpoint") == contracts.SPOT_PRICE_ENDPOINT) & (F.col("path") == "$")
    fields = F.transform(
        F.map_entries(F.col("value").cast("map<string,variant>")),
        lambda e: F.struct(F.concat("path", F.lit("."), F.when(keyed_by_asset, "*").otherwise(e["key"])).alias("path"), e["value"].alias("value")),
    )
    elements = F.transform(F.col("value").cast("array<variant>"), lambda v: F.struct(F.concat("path", F.lit("[]")).alias("path"), v.alias("value")))
    inner = F.explode(F.when(F.col("json_type") == "object", fields).otherwise(elements)).alias("inner")
    return containers.select(*ANSWER, inner).select(*ANSWER, "inner.*").withColumn("json_type", json_type(F.col("value")))


def response_schema_drift(responses: DataFrame) -> DataFrame:
    """One row per endpoint, field path and JSON type that successful answers had.

    ``answers`` counts the answers that hold such a value, ``first_run`` and ``last_run`` are the runs
    of the earliest and latest of them, and ``in_latest_run`` tells whether the endpoint's latest run
    still sent one. So a field that changed its type has several rows, and one that vanished has only
    false. Answers are opened level by level: only their objects and arrays are written out for the
    next level, and each level's fields are counted where they are found, before anything is shuffled.
    """
    usable = responses.where((F.col("status") == 200) & json_shape("body").isNotNull())
    bodies = usable.select(*ANSWER, F.lit("$").alias("path"), F.parse_json("body").alias("value"))
    values, found = bodies.withColumn("json_type", json_type(F.col("value"))), None
    while True:
        own = values.groupBy(*ANSWER, "path", "json_type").agg(F.lit(1).alias("_one")).drop("_one")
        found = own if found is None else found.union(own)
        containers = landed(values.where(F.col("json_type").isin("object", "array")), "json-level")
        if containers.isEmpty():
            break
        values = _inner_values(containers)

    earliest, latest = F.struct("fetched_at", "run_id"), F.struct("fetched_at", -F.col("run_id"))
    # One row per endpoint.
    newest = usable.groupBy("endpoint").agg((-F.max(latest)["col2"]).alias("newest_run"))
    return (
        found.join(F.broadcast(newest), "endpoint")
        .groupBy("endpoint", "path", "json_type")
        .agg(
            F.count(F.lit(1)).alias("answers"),
            F.min(earliest)["run_id"].alias("first_run"),
            (-F.max(latest)["col2"]).alias("last_run"),
            F.bool_or(F.col("run_id") == F.col("newest_run")).alias("in_latest_run"),
        )
    )


def response_schema_drift_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields of all landed answers."""
    return response_schema_drift(read_table(spark, tables_dir, "api_responses"))


# DuckDB's json_tree lists every value with its path, in which list places and quoted names are put right here.
RESPONSE_SCHEMA_DRIFT_SQL = r"""
WITH r AS (
  SELECT endpoint, run_id, fetched_at, request_id, attempt, body FROM api_responses WHERE status = 200 AND json_valid(body)
), newest AS (
  SELECT endpoint, run_id AS newest_run FROM r QUALIFY row_number() OVER (PARTITION BY endpoint ORDER BY fetched_at DESC, run_id) = 1
), v AS (
  SELECT DISTINCT endpoint, run_id, fetched_at, request_id, attempt,
    regexp_replace(CASE WHEN endpoint = 'simple/price' THEN regexp_replace(fullkey, '^\$\.("[^"]*"|[^.\[]*)', '$.*') ELSE fullkey END, '\[\d+\]', '[]', 'g') AS path,
    CASE type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM r, json_tree(r.body)
)
SELECT endpoint, replace(path, '"', '') AS path, json_type, count(*) AS answers,
  first(run_id ORDER BY fetched_at, run_id) AS first_run, first(run_id ORDER BY fetched_at DESC, run_id) AS last_run,
  bool_or(run_id = newest_run) AS in_latest_run
FROM v JOIN newest USING (endpoint) GROUP BY ALL
"""
