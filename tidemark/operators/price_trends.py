"""Prices against their own past: smoothed prices, quotes far from the day before, and monthly quantiles."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import contracts
from tidemark.operators.price_series import known_prices
from tidemark.session import new_work_dir, read_table

HOUR = 3_600_000_000  # in microseconds
DAY = 24 * HOUR
HALF_LIFE_HOURS = 24.0
QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
# Size of a quantile summary: ranks are off by about 0.4 % of the prices, rarely by more.
SUMMARY_SIZE = 800


def _is_finite(price: Column) -> Column:
    return ~F.isnan(price) & (F.abs(price) != float("inf"))


def _finite_known_prices(quotes: DataFrame) -> DataFrame:
    return known_prices(quotes.where(_is_finite(F.col("current_price"))))


def _decay(hours: float | Column, half_life: float) -> Column | float:
    return F.pow(F.lit(0.5), hours / F.lit(half_life)) if isinstance(hours, Column) else 0.5 ** (hours / half_life)


def _chain_hours(hours: pd.DataFrame, half_life: float) -> pd.DataFrame:
    """What each hour of one asset starts from: its first smoothed price, and the lowest and highest price before it."""
    entered, smoothed, end, low, high = [], None, 0, float("inf"), float("-inf")
    for hour in hours.sort_values("start").itertuples():
        kept = 0.0 if smoothed is None else _decay((hour.start - end) / HOUR, half_life)
        entry = kept * (smoothed or 0.0) + (1 - kept) * hour.first_price
        entered.append((hour.coin, hour.start, entry, low, high))
        smoothed, end = _decay((hour.end - hour.start) / HOUR, half_life) * (entry + hour.added), hour.end
        low, high = min(low, hour.low), max(high, hour.high)
    return pd.DataFrame(entered, columns=["coin", "start", "entry", "low_before", "high_before"])


def smoothed_prices(quotes: DataFrame, half_life_hours: float = HALF_LIFE_HOURS) -> DataFrame:
    """Each asset's price, exponentially smoothed over the time between its quotes.

    Smoothing is a chain: every quote weakens what came before and adds its own share. Quotes are cut
    into hours, and each hour is reduced to one such step. The steps of an asset, one for each hour
    in which it was quoted, are chained, and every hour applies what it starts from to its own quotes.
    So no task holds all quotes of an asset. A smoothed price stays between the lowest and highest
    price so far, whatever rounding does.
    """
    t, hour = F.unix_micros("last_updated"), Window.partitionBy("coin", "hour")
    in_order = hour.orderBy("t")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    # The shares of an hour's quotes are written as of its first quote, so that they can be summed.
    since, pause = (F.col("t") - F.col("start")) / HOUR, (F.col("t") - F.lag("t").over(in_order)) / HOUR
    share = (1 - _decay(pause, half_life_hours)) * F.col("price") / _decay(since, half_life_hours)
    within = (
        _finite_known_prices(quotes)
        .select("*", t.alias("t"), F.floor(t / HOUR).alias("hour"))
        .withColumn("start", F.min("t").over(hour))
        .withColumn("share", F.coalesce(share, F.lit(0.0)))
        .select("*", F.sum("share").over(so_far).alias("added"), F.min("price").over(so_far).alias("low"), F.max("price").over(so_far).alias("high"))
    )
    steps = within.groupBy("coin", "start").agg(
        F.max("t").alias("end"), F.min_by("price", "t").alias("first_price"), F.max_by("added", "t").alias("added"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    entries = steps.groupBy("coin").applyInPandas(
        lambda hours: _chain_hours(hours, half_life_hours), "coin string, start long, entry double, low_before double, high_before double"
    )
    smoothed = _decay(since, half_life_hours) * (F.col("entry") + F.col("added"))
    bounded = F.greatest(F.least(smoothed, F.greatest("high", "high_before")), F.least("low", "low_before"))
    return within.join(entries, ["coin", "start"]).select("coin", "last_updated", "price", bounded.alias("smoothed_price"))


def _median_and_deviation(ordered: list[float]) -> tuple[float, float]:
    """The median of sorted prices, and the median of their distances from it."""
    n = len(ordered)
    median = (ordered[(n - 1) // 2] + ordered[n // 2]) / 2

    def distance(k: int) -> float:
        """The k-th smallest distance: the k + 1 nearest prices lie side by side, so only their start is searched."""
        start = bisect_left(range(n - k - 1), True, key=lambda i: median - ordered[i] <= ordered[i + k + 1] - median)
        return max(median - ordered[start], ordered[start + k] - median)

    return median, (distance((n - 1) // 2) + distance(n // 2)) / 2


def _against_day_before(batches: Iterator[pd.DataFrame], least_quotes: int) -> Iterator[pd.DataFrame]:
    """Each quote with the median price and deviation of the 24 hours before it.

    Quotes arrive by asset and day, in order of time. The prices of the last 24 hours are kept
    sorted while time moves on: each price enters once and leaves once.
    """
    group, recent, waiting, ordered = None, deque(), [], []
    for batch in batches:
        found = []
        for row in zip(batch["id"], batch["day"], batch["t"].tolist(), batch["current_price"].tolist()):
            asset, day, t, price = row
            if group != (asset, day):
                group, recent, waiting, ordered = (asset, day), deque(), [], []
            if waiting and waiting[0][0] < t:
                for earlier in waiting:
                    insort(ordered, earlier[1])
                recent.extend(waiting)
                waiting = []
            while recent and recent[0][0] < t - DAY:
                del ordered[bisect_left(ordered, recent.popleft()[1])]
            if t // DAY == day and len(ordered) >= least_quotes:
                found.append((asset, t, price, len(ordered), *_median_and_deviation(ordered)))
            waiting.append((t, price))
        yield pd.DataFrame(found, columns=["id", "t", "current_price", "window_quotes", "median_price", "median_deviation"])


def price_outliers(quotes: DataFrame, most_deviations: float = 5, least_quotes: int = 5) -> DataFrame:
    """Quotes whose price is far from the asset's median price in the 24 hours before, measured in median deviations.

    ``quotes`` (id, last_updated, current_price) has one row per asset and instant. Quotes are dealt
    by asset and day, and each is also given to the next day, whose first quotes look back at it. So
    a much-quoted asset is spread over its days.
    """
    price = F.col("current_price")
    known = quotes.where("id is not null and last_updated is not null").where(_is_finite(price) & (price != contracts.QUOTE_FILLS["current_price"]))
    t = F.unix_micros("last_updated")
    day = F.floor(t / DAY)
    dealt = known.select("id", "current_price", t.alias("t"), F.explode(F.array(day, day + 1)).alias("day"))
    compared = dealt.repartition("id", "day").sortWithinPartitions("id", "day", "t").mapInPandas(
        lambda batches: _against_day_before(batches, max(least_quotes, 1)),
        "id string, t long, current_price double, window_quotes long, median_price double, median_deviation double",
    )
    return compared.where(F.abs(price - F.col("median_price")) > most_deviations * F.col("median_deviation")).select(
        "id", F.timestamp_micros("t").alias("last_updated"), "current_price", "window_quotes", "median_price", "median_deviation",
        F.when(F.col("median_deviation") != 0, (price - F.col("median_price")) / F.col("median_deviation")).alias("deviations"),
    )


def summarize_days(quotes: DataFrame) -> DataFrame:
    """(coin, date, summary): a small summary of each asset's prices per UTC day, from which quantiles
    of any span of days can be read."""
    date = F.date_format("last_updated", "yyyy-MM-dd")
    return _finite_known_prices(quotes).groupBy("coin", date.alias("date")).agg(F.kll_sketch_agg_double("price", SUMMARY_SIZE).alias("summary"))


def price_quantiles(summaries: DataFrame) -> DataFrame:
    """Each asset's price quantiles per month, from the daily summaries alone."""
    month = F.substring("date", 1, 7).alias("month")
    merged = summaries.groupBy("coin", month).agg(F.kll_merge_agg_double("summary", SUMMARY_SIZE).alias("summary"))
    ranks = [F.kll_sketch_get_quantile_double("summary", F.lit(q)).alias(f"p{round(100 * q):02d}") for q in QUANTILES]
    return merged.select("coin", "month", F.kll_sketch_get_n_double("summary").alias("quotes"), *ranks)


def smoothed_prices_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed prices of the stored silver quotes."""
    return smoothed_prices(read_table(spark, tables_dir, "quote_history"))


def price_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly price quantiles of the stored silver quotes, whose daily summaries are stored first."""
    path = new_work_dir(spark, "price-summaries")
    summarize_days(read_table(spark, tables_dir, "quote_history")).write.parquet(path)
    return price_quantiles(spark.read.parquet(path))


_PRICES_SQL = """
SELECT coin, last_updated AS t, max(current_price) AS price FROM quote_history
WHERE coin IS NOT NULL AND last_updated IS NOT NULL AND isfinite(current_price) AND current_price <> -1 GROUP BY ALL
"""

# Each price weighted by what the quotes after it leave of it.
SMOOTHED_PRICES_SQL = f"""
WITH p AS ({_PRICES_SQL}),
w AS (SELECT *, 1 - coalesce(pow(0.5, epoch(t - lag(t) OVER (PARTITION BY coin ORDER BY t)) / 86400), 0) AS share FROM p)
SELECT a.coin, a.t AS last_updated, any_value(a.price) AS price, sum(b.share * b.price * pow(0.5, epoch(a.t - b.t) / 86400)) AS smoothed_price
FROM w a JOIN w b ON a.coin = b.coin AND b.t <= a.t GROUP BY a.coin, a.t
"""
