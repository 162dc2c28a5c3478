"""Landed API responses to rows.

Responses are landed once, as text, one row per attempt (see ``rest.py``); everything
here parses that table with Spark's JSON functions, so re-running a parse never repeats a
request. Shape is checked before parsing: ``from_json`` with an array schema would
otherwise read a lone error object as a one-element array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import contracts
from tidemark.operators.filters import watchlist_ids
from tidemark.session import read_table

CATALOG_ELEMENT = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("symbol", T.StringType()), T.StructField("name", T.StringType())]
)
CATALOG_ELEMENT_WITH_PLATFORMS = T.StructType(list(CATALOG_ELEMENT.fields) + [T.StructField("platforms", T.StringType())])
SPOT_PRICES = T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType()))


# Put behind a body to see whether the body is one whole JSON value.
END_OF_BODY = "end of body"


def json_shape(body: Column | str = "body") -> Column:
    """'array', 'object' or 'value' for a text that is one complete JSON value; null for any other text.

    Spark's JSON functions stop at the end of the first value, so text after it is found by
    reading the body as the first element of a list whose second is known.
    """
    body = F.col(body) if isinstance(body, str) else body
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{END_OF_BODY}"]')))
    first_char = F.regexp_extract(body, r"^\s*(\S)", 1)
    shape = F.when(first_char == "[", "array").when(first_char == "{", "object").otherwise("value")
    return F.when(F.try_variant_get(listed, "$[1]", "string") == END_OF_BODY, shape)


def is_json_array(body: Column | str = "body") -> Column:
    """The text is a complete, valid JSON array (null bodies and cut-off text are not)."""
    return F.coalesce(json_shape(body) == "array", F.lit(False))


def is_json_object(body: Column | str = "body") -> Column:
    """The text is a complete, valid JSON object."""
    return F.coalesce(json_shape(body) == "object", F.lit(False))


def successful(responses: DataFrame, endpoint: str) -> DataFrame:
    """Responses of one endpoint that arrived with HTTP 200."""
    return responses.where((F.col("endpoint") == F.lit(endpoint)) & (F.col("status") == 200))


def _array_elements(body: Column, element: T.StructType) -> Column:
    """The elements of a body that is a complete JSON array; null for any other text.

    The body is read as a field of an object whose last field is known, so one pass both
    checks and parses it. It is put in a list for the same reason: Spark would otherwise
    parse it once for each field that is taken.
    """
    whole = F.concat(F.lit('{"body":'), body, F.lit(f',"{END_OF_BODY}":true}}'))
    schema = T.StructType([T.StructField("body", T.ArrayType(element)), T.StructField(END_OF_BODY, T.BooleanType())])
    parsed = F.array(F.from_json(whole, schema, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}))
    return F.get(F.transform(F.filter(parsed, lambda p: p[END_OF_BODY]), lambda p: p["body"]), F.lit(0))


def explode_array_body(responses: DataFrame, element: T.StructType, keep=("request_id", "attempt")) -> DataFrame:
    """One row per element of each array body, with its 0-based ``pos`` and fields by name.

    A field absent from an element, JSON null, or of the wrong type gives null; the other
    fields of the element are kept. Nested objects declared as text keep their JSON text.
    """
    parsed = responses.select(*keep, F.posexplode(_array_elements(F.col("body"), element)).alias("pos", "_rec"))
    return parsed.select(*keep, F.col("pos").cast("int").alias("pos"), *[F.col(f"_rec.{f.name}").alias(f.name) for f in element.fields])


def json_records_scan(responses: DataFrame) -> DataFrame:
    """Quote rows of every successful markets response, every attempt."""
    return explode_array_body(successful(responses, contracts.MARKETS_ENDPOINT), contracts.PARSED_QUOTE)


def catalog_full_extract(responses: DataFrame) -> DataFrame:
    """Catalog rows (id, symbol, name) of every successful catalog response, every attempt."""
    return explode_array_body(successful(responses, contracts.CATALOG_ENDPOINT), CATALOG_ELEMENT)


def spot_prices_extract(responses: DataFrame) -> DataFrame:
    """One row per (asset, currency) of every successful spot-price response.

    The body maps asset id to an object of currency to price. An asset with an empty
    currency object gives no rows; a null price gives a null price.
    """
    ok = successful(responses, contracts.SPOT_PRICE_ENDPOINT).where(is_json_object("body"))
    per_asset = ok.select("request_id", "attempt", F.explode(F.from_json("body", SPOT_PRICES)).alias("id", "_prices"))
    return per_asset.select("request_id", "attempt", "id", F.explode("_prices").alias("currency", "price"))


def json_field(responses: DataFrame, field: str) -> DataFrame:
    """Unwrap one top-level field: ``found`` when the body is a JSON object having it, and
    ``value``, the field's JSON text (``null`` text for a JSON null)."""
    found = is_json_object("body") & F.coalesce(F.array_contains(F.json_object_keys("body"), F.lit(field)), F.lit(False))
    value = F.to_json(F.try_variant_get(F.try_parse_json("body"), f"$.{field}", "variant"))
    return responses.select("request_id", "attempt", found.alias("found"), F.when(found, value).alias("value"))


# Endpoints whose body must be an array, and those whose body must be an object.
ARRAY_ENDPOINTS = (contracts.MARKETS_ENDPOINT, contracts.CATALOG_ENDPOINT)
OBJECT_ENDPOINTS = (contracts.SPOT_PRICE_ENDPOINT, contracts.TICKERS_ENDPOINT)
# Top-level fields each object endpoint must carry.
REQUIRED_FIELDS = {contracts.TICKERS_ENDPOINT: "tickers"}


def payload_reason(status: Column | str = "status", body: Column | str = "body", endpoint: Column | str = "endpoint") -> Column:
    """Why a landed response is unusable, or 'ok'. The parsers read the same shape, so no body is both."""
    status, body, endpoint = (F.col(c) if isinstance(c, str) else c for c in (status, body, endpoint))
    shape = json_shape(body)
    reason = F.when(status.isNull() | (status < 200) | (status > 299), F.lit("http_error")).when(shape.isNull(), F.lit("bad_json"))
    reason = reason.when(endpoint.isin(*ARRAY_ENDPOINTS) & (shape != "array"), F.lit("wrong_shape"))
    reason = reason.when(endpoint.isin(*OBJECT_ENDPOINTS) & (shape != "object"), F.lit("wrong_shape"))
    for ep, field in REQUIRED_FIELDS.items():
        has = F.coalesce(F.array_contains(F.json_object_keys(body), F.lit(field)), F.lit(False))
        reason = reason.when((endpoint == F.lit(ep)) & ~has, F.lit("missing_field"))
    return reason.otherwise(F.lit("ok"))


def quarantine_bad_payloads(responses: DataFrame) -> DataFrame:
    """Every landed response with its reason; rows not 'ok' belong in the quarantine."""
    return responses.select("request_id", "attempt", "endpoint", "status", payload_reason().alias("reason"))


def latest_attempts(responses: DataFrame) -> DataFrame:
    """Per request, only its highest attempt among the given responses.

    The highest attempts are found from the ids alone, so bodies are not sorted by request.
    """
    highest = responses.groupBy("request_id").agg(F.max("attempt").alias("attempt"))
    return responses.join(highest, ["request_id", "attempt"], "left_semi")


def market_quotes_extract(responses: DataFrame, watchlist: DataFrame, run_ids: DataFrame, currency: str = "usd"):
    """One run's quotes for the watched assets in one currency.

    ``run_ids`` is a one-column (``run_id``) frame naming the run. Only responses whose
    request asked for the currency count, and only quotes of watched ids are kept. An
    empty watchlist gives an empty, typed result.
    """
    asked = responses.join(run_ids, on="run_id", how="left_semi").where(
        F.col("query").contains(f"vs_currency={currency}")
    )
    quotes = json_records_scan(asked)
    return quotes.join(watchlist_ids(watchlist, currency), on="id", how="left_semi").select(
        "request_id", "attempt", "pos", *contracts.QUOTE_FIELDS
    )


def latest_run_with(responses: DataFrame, endpoint: str) -> DataFrame:
    """The most recent run (highest run_id) that landed a successful array body for the endpoint."""
    ok = successful(responses, endpoint).where(is_json_array("body"))
    return ok.agg(F.max("run_id").alias("run_id")).where(F.col("run_id").isNotNull())


def json_records_scan_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote rows of all landed markets responses."""
    return json_records_scan(read_table(spark, tables_dir, "api_responses"))


def catalog_full_extract_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows of all landed catalog responses."""
    return catalog_full_extract(read_table(spark, tables_dir, "api_responses"))


def spot_prices_extract_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spot prices of all landed spot-price responses."""
    return spot_prices_extract(read_table(spark, tables_dir, "api_responses"))


def json_field_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'tickers' field of every landed tickers response."""
    responses = read_table(spark, tables_dir, "api_responses")
    return json_field(responses.where(F.col("endpoint") == F.lit(contracts.TICKERS_ENDPOINT)), "tickers")


def quarantine_bad_payloads_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usability of every landed response."""
    return quarantine_bad_payloads(read_table(spark, tables_dir, "api_responses"))


def market_quotes_extract_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched USD quotes of the latest run that landed markets data."""
    responses = read_table(spark, tables_dir, "api_responses")
    run = latest_run_with(responses, contracts.MARKETS_ENDPOINT)
    return market_quotes_extract(responses, read_table(spark, tables_dir, "watchlist"), run)


def _json_value_sql(element: str, field: T.StructField) -> str:
    path = f"'$.{field.name}'"
    kind = f"json_type({element}, {path})"
    if isinstance(field.dataType, T.DoubleType):
        return f"CASE WHEN {kind} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract({element}, {path}) AS DOUBLE) END AS {field.name}"
    if isinstance(field.dataType, T.LongType):
        return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract({element}, {path}) AS BIGINT) END AS {field.name}"
    return (
        f"CASE WHEN {kind} IN ('OBJECT', 'ARRAY') THEN CAST(json_extract({element}, {path}) AS VARCHAR)"
        f" ELSE json_extract_string({element}, {path}) END AS {field.name}"
    )


def array_records_sql(where: str, element: T.StructType) -> str:
    """DuckDB text: one row per element of the array bodies selected by ``where``."""
    fields = ", ".join(_json_value_sql("el", f) for f in element.fields)
    return f"""
WITH r AS (
  SELECT request_id, attempt, body FROM api_responses
  WHERE {where} AND json_valid(body) AND json_type(body) = 'ARRAY'
), e AS (
  SELECT request_id, attempt, CAST(i AS INTEGER) AS pos, json_extract(body, '$[' || i || ']') AS el
  FROM r, range(CAST(json_array_length(body) AS BIGINT)) t(i)
)
SELECT request_id, attempt, pos, {fields} FROM e
"""


# Quote rows of every successful markets response.
JSON_RECORDS_SCAN_SQL = array_records_sql("endpoint = 'coins/markets' AND status = 200", contracts.PARSED_QUOTE)

# The same rows, as the landed-responses stream converges to them.
LANDED_RESPONSES_STREAM_SQL = JSON_RECORDS_SCAN_SQL

# Catalog rows of every successful catalog response.
CATALOG_FULL_EXTRACT_SQL = array_records_sql("endpoint = 'coins/list' AND status = 200", CATALOG_ELEMENT)

# Spot prices, one row per asset and currency.
SPOT_PRICES_EXTRACT_SQL = """
WITH r AS (
  SELECT request_id, attempt, body FROM api_responses
  WHERE endpoint = 'simple/price' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), a AS (
  SELECT request_id, attempt, k AS id, json_extract(body, '$."' || k || '"') AS prices
  FROM r, unnest(json_keys(body)) u(k)
)
SELECT request_id, attempt, id, c AS currency,
  CASE WHEN json_type(prices, '$."' || c || '"') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(prices, '$."' || c || '"') AS DOUBLE) END AS price
FROM a, unnest(json_keys(prices)) v(c)
"""

# Usability of every landed response.
QUARANTINE_BAD_PAYLOADS_SQL = """
SELECT request_id, attempt, endpoint, status,
  CASE WHEN status IS NULL OR status < 200 OR status > 299 THEN 'http_error'
       WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
       WHEN endpoint IN ('coins/markets', 'coins/list') AND json_type(body) <> 'ARRAY' THEN 'wrong_shape'
       WHEN endpoint IN ('simple/price', 'coins/tickers') AND json_type(body) <> 'OBJECT' THEN 'wrong_shape'
       WHEN endpoint = 'coins/tickers' AND NOT list_contains(json_keys(body), 'tickers') THEN 'missing_field'
       ELSE 'ok' END AS reason
FROM api_responses
"""

# Watched USD quotes of the latest run with markets data.
MARKET_QUOTES_EXTRACT_SQL = f"""
WITH run AS (
  SELECT max(run_id) AS run_id FROM api_responses
  WHERE endpoint = 'coins/markets' AND status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
), recs AS ({array_records_sql(
    "endpoint = 'coins/markets' AND status = 200 AND run_id = (SELECT run_id FROM run)"
    " AND query LIKE '%vs_currency=usd%'",
    contracts.PARSED_QUOTE,
)})
SELECT * FROM recs WHERE id IN (SELECT coin_id FROM watchlist WHERE vs_currency = 'usd')
"""


def _flatten_struct_columns(df: DataFrame) -> DataFrame:
    """Expand nested struct columns into dotted top-level columns (``market.name``)."""
    while True:
        nested = [f for f in df.schema.fields if isinstance(f.dataType, T.StructType)]
        if not nested:
            return df
        cols = []
        for f in df.schema.fields:
            if isinstance(f.dataType, T.StructType):
                cols += [F.col(f"`{f.name}`.`{c.name}`").alias(f"{f.name}.{c.name}") for c in f.dataType.fields]
            else:
                cols.append(F.col(f"`{f.name}`"))
        df = df.select(*cols)


def json_flatten(
    responses: DataFrame,
    record_path: list[str],
    element: T.StructType,
    meta: T.StructType | None = None,
    keep=("request_id", "attempt"),
) -> DataFrame:
    """One row per element of the array found at ``record_path`` inside each object body.

    Each row carries the body's top-level ``meta`` fields; nested objects become dotted
    columns (``market.identifier``); an empty or missing list gives no rows, and so does a
    body that is not a complete JSON object. ``pos`` is the element's position in its list.
    """
    meta = meta or T.StructType([])
    inner: T.DataType = T.ArrayType(element)
    for name in reversed(record_path[1:]):
        inner = T.ArrayType(T.StructType([T.StructField(name, inner)]))
    envelope = T.StructType(list(meta.fields) + [T.StructField(record_path[0], inner)])
    parsed = responses.where(is_json_object("body")).select(*keep, F.from_json("body", envelope).alias("_env"))
    rows = parsed.select(*keep, *[F.col(f"_env.{f.name}").alias(f.name) for f in meta.fields], F.col(f"_env.{record_path[0]}").alias("_items"))
    meta_names = [f.name for f in meta.fields]
    for name in record_path[1:]:
        rows = rows.select(*keep, *meta_names, F.explode("_items").alias("_outer")).select(
            *keep, *meta_names, F.col(f"_outer.{name}").alias("_items")
        )
    exploded = rows.select(*keep, *meta_names, F.posexplode("_items").alias("pos", "_rec"))
    flat = exploded.select(
        *keep, *meta_names, F.col("pos").cast("int").alias("pos"), *[F.col(f"_rec.{f.name}").alias(f.name) for f in element.fields]
    )
    return _flatten_struct_columns(flat)


# One exchange ticker of a tickers response.
TICKER = T.StructType(
    [
        T.StructField("base", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField(
            "market",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("identifier", T.StringType()),
                    T.StructField("has_trading_incentive", T.BooleanType()),
                ]
            ),
        ),
        T.StructField("last", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
    ]
)
TICKER_META = T.StructType([T.StructField("name", T.StringType())])


def json_flatten_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchange tickers of every successful tickers response, one row each, with the asset name."""
    responses = successful(read_table(spark, tables_dir, "api_responses"), contracts.TICKERS_ENDPOINT)
    return json_flatten(responses, ["tickers"], TICKER, TICKER_META)


# Exchange tickers flattened, with the asset name of their response.
JSON_FLATTEN_SQL = """
WITH r AS (
  SELECT request_id, attempt, body FROM api_responses
  WHERE endpoint = 'coins/tickers' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.tickers') = 'ARRAY'
), e AS (
  SELECT request_id, attempt, json_extract_string(body, '$.name') AS name, CAST(i AS INTEGER) AS pos,
    json_extract(body, '$.tickers[' || i || ']') AS el
  FROM r, range(CAST(json_array_length(body, '$.tickers') AS BIGINT)) t(i)
)
SELECT request_id, attempt, name, pos,
  json_extract_string(el, '$.base') AS base,
  json_extract_string(el, '$.target') AS target,
  json_extract_string(el, '$.market.name') AS "market.name",
  json_extract_string(el, '$.market.identifier') AS "market.identifier",
  CASE WHEN json_type(el, '$.market.has_trading_incentive') = 'BOOLEAN'
       THEN CAST(json_extract(el, '$.market.has_trading_incentive') AS BOOLEAN) END AS "market.has_trading_incentive",
  CASE WHEN json_type(el, '$.last') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.last') AS DOUBLE) END AS last,
  CASE WHEN json_type(el, '$.volume') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.volume') AS DOUBLE) END AS volume,
  json_extract_string(el, '$.timestamp') AS timestamp
FROM e
"""


def read_json_array_files(spark: SparkSession, path: str, element: T.StructType) -> DataFrame:
    """Rows of landed response files, each holding one JSON array of objects (a body as sent).

    Multi-line JSON is read whole per file, with the element schema given (no inference);
    an object that does not parse as the schema lands in ``_corrupt_record`` instead of
    being dropped, and the source file of every row is kept in ``source_file``.
    """
    schema = T.StructType(list(element.fields) + [T.StructField("_corrupt_record", T.StringType())])
    reader = spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE")
    df = reader.json(path)
    return df.select(*[f.name for f in schema.fields], F.col("_metadata.file_path").alias("source_file"))
