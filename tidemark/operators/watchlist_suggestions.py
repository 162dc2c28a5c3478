"""For watchlist ids that the catalog does not list, the catalog ids that were probably meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.catalog import latest_catalog_snapshot
from tidemark.operators.filters import watchlist_ids
from tidemark.session import landed, read_table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
EDGE = "\u0001\u0001"


def _plain(name: Column) -> Column:
    """The id without spaces around it and with small letters for A to Z."""
    return F.translate(F.trim(name), CAPITALS, SMALL)


def _trigrams(plain: Column) -> Column:
    """The distinct runs of three characters, with both ends marked."""
    marked = F.concat(F.lit(EDGE), plain, F.lit(EDGE))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(marked) - 2), lambda i: F.substring(marked, i, F.lit(3))))


def _closest(pairs: DataFrame) -> DataFrame:
    distance = F.levenshtein("plain", "listed_plain")
    by_id = Window.partitionBy("coin_id")
    return pairs.withColumn("distance", distance).withColumn("least", F.min("distance").over(by_id)).where("distance = least").drop("least")


def watchlist_suggestions(watchlist: DataFrame, catalog: DataFrame) -> DataFrame:
    """(coin_id, suggestion, distance): for each unknown id, every catalog id at the smallest edit distance.

    ``catalog`` (id) is one snapshot. An inverted index of character trigrams finds the ids that share
    one with an unknown id, and the closest of them sets how far others may be. One edit changes at
    most three trigrams, so an id that shares none can only be as close if the ids are short for
    that distance; only then is the unknown id compared with all ids of a fitting length. The
    watchlist has a fixed, short length, so it is the side that is broadcast.
    """
    listed = catalog.select(F.col("id").alias("suggestion"), _plain(F.col("id")).alias("listed_plain")).where("suggestion is not null").distinct()
    known = listed.select(F.col("suggestion").alias("id"))
    unknown = landed(watchlist_ids(watchlist).join(known, "id", "left_anti").select(F.col("id").alias("coin_id"), _plain(F.col("id")).alias("plain")), "unknown-ids")
    index = listed.select("*", F.explode(_trigrams(F.col("listed_plain"))).alias("trigram"))
    asked = unknown.select("*", F.explode(_trigrams(F.col("plain"))).alias("trigram"))
    sharing = index.join(F.broadcast(asked), "trigram").select("coin_id", "plain", "suggestion", "listed_plain").distinct()
    nearest = landed(_closest(sharing), "nearest-ids")

    reach = nearest.groupBy(F.col("coin_id").alias("id")).agg(F.min("distance").alias("reach"))
    # A distance of d leaves at least length + 2 - 3 * d trigram places as they were.
    open_ids = unknown.join(reach, F.col("coin_id") == F.col("id"), "left").where(F.col("reach").isNull() | (F.length("plain") + 2 <= 3 * F.col("reach")))
    fitting = F.col("reach").isNull() | (F.abs(F.length("plain") - F.length("listed_plain")) <= F.col("reach"))
    compared = listed.join(F.broadcast(open_ids), fitting).select("coin_id", "plain", "suggestion", "listed_plain")
    columns = ["coin_id", "plain", "suggestion", "listed_plain"]
    return _closest(nearest.select(*columns).union(compared).distinct()).select("coin_id", "suggestion", "distance")


def watchlist_suggestions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggestions for the watchlist from the most recent catalog snapshot."""
    catalog = latest_catalog_snapshot(read_table(spark, tables_dir, "coin_listing"))
    return watchlist_suggestions(read_table(spark, tables_dir, "watchlist"), catalog)
