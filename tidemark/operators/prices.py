"""Operators over the stored price tables ``gold_price`` and ``crypto_price``.

A row's day is the date of its ``created_at``; rows without one belong to no
day. Per-coin and per-day aggregates use partial aggregation, so the hot coin
(a tenth of all rows) is combined on every map task before it is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import month_label
from .positions import with_positions


def rows_of_span(table: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows created from ``first`` to ``last``, both included; of a table stored by day, only these days are read."""
    rows = table.where((F.col("created_at") >= F.lit(first).cast("timestamp_ntz"))
                       & (F.col("created_at") < F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz")))
    return rows.where(F.col("day").between(F.lit(first), F.lit(last))) if "day" in table.columns else rows


def rows_of_days(table: DataFrame, days: DataFrame) -> DataFrame:
    """Rows from the first to the last ``day`` in ``days`` (two scalars to the driver)."""
    first, last = days.agg(F.min("day"), F.max("day")).first()
    return rows_of_span(table, first, last) if first else table.limit(0)


def daily_gold_prices(gold: DataFrame, as_of: dt.date) -> DataFrame:
    """Gold rows created on ``as_of`` (literal bounds, pushed to the scan)."""
    return rows_of_span(gold, as_of, as_of).select("id", "price_usd", "created_at")


def daily_crypto_prices(crypto: DataFrame, as_of: dt.date) -> DataFrame:
    """Coin rows created on ``as_of``."""
    return rows_of_span(crypto, as_of, as_of).select("id", "symbol", "price_usd", "created_at")


def latest_day(prices: DataFrame) -> dt.date | None:
    """Date of the latest insert (one scalar to the driver)."""
    value = prices.agg(F.max("created_at")).first()[0]
    return value.date() if value is not None else None


def daily_coin_ohlc(crypto: DataFrame) -> DataFrame:
    """Per coin and day: rows, open, high, low and close of non-null prices."""
    priced = F.col("price_usd").isNotNull()
    first_key = F.when(priced, F.struct("created_at", F.col("id")))
    last_key = F.when(priced, F.struct("created_at", F.col("id")))
    return (crypto.where(F.col("created_at").isNotNull() & F.col("symbol").isNotNull())
            .groupBy("symbol", F.col("created_at").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min_by("price_usd", first_key).alias("open"),
                 F.max("price_usd").alias("high"),
                 F.min("price_usd").alias("low"),
                 F.max_by("price_usd", last_key).alias("close")))


def gold_daily_summary(gold: DataFrame) -> DataFrame:
    """Per day: rows, first and last price by insert time, low, high and mean."""
    priced = F.col("price_usd").isNotNull()
    key = F.when(priced, F.struct("created_at", F.col("id")))
    return (gold.where(F.col("created_at").isNotNull())
            .groupBy(F.col("created_at").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min_by("price_usd", key).alias("first_usd"),
                 F.max_by("price_usd", key).alias("last_usd"),
                 F.min("price_usd").alias("min_usd"),
                 F.max("price_usd").alias("max_usd"),
                 F.avg(F.col("price_usd").cast("double")).alias("avg_usd")))


def latest_price_per_coin(crypto: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Each coin's most recent priced row at ``as_of`` (latest created_at, ties by largest id)."""
    rows = crypto.where(F.col("symbol").isNotNull() & F.col("price_usd").isNotNull()
                        & F.col("created_at").isNotNull())
    if as_of is not None:
        rows = rows.where(F.col("created_at") <= F.lit(as_of).cast("timestamp_ntz"))
    best = F.max_by(F.struct("id", "price_usd", "created_at"), F.struct("created_at", "id"))
    return (rows.groupBy("symbol").agg(best.alias("r"))
            .select("symbol", "r.id", "r.price_usd", "r.created_at"))


def approx_distinct_coins_per_day(crypto: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact rows and a HyperLogLog estimate of distinct coins."""
    return (crypto.where(F.col("created_at").isNotNull() & F.col("symbol").isNotNull())
            .groupBy(F.col("created_at").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("symbol", rsd).alias("coins")))


def approx_monthly_price_median(crypto: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per coin and month: exact count and approximate median of non-null prices."""
    price = F.col("price_usd").cast("double")
    return (crypto.where(F.col("created_at").isNotNull() & F.col("symbol").isNotNull()
                         & F.col("price_usd").isNotNull())
            .groupBy("symbol", month_label("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(price, 0.5, accuracy).alias("median")))


def top_coins_by_rows(crypto: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most-stored coins of every month, ranked by rows, ties by symbol.

    Counting comes first; the ranking window only sees one row per coin and month.
    """
    counts = (crypto.where(F.col("created_at").isNotNull() & F.col("symbol").isNotNull())
              .groupBy(month_label("created_at").alias("month"), "symbol")
              .agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("month").orderBy(F.col("rows").desc(), F.col("symbol").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("month", "rank", "symbol", "rows"))


def gold_poll_gaps(gold: DataFrame) -> DataFrame:
    """Every day from the first to the last insert: hours with rows and the missing hours."""
    stamped = gold.where(F.col("created_at").isNotNull())
    hours = (stamped.groupBy(F.col("created_at").cast("date").alias("day"))
             .agg(F.collect_set(F.hour("created_at")).alias("hrs")))
    days = (stamped.agg(F.min("created_at").cast("date").alias("lo"),
                        F.max("created_at").cast("date").alias("hi"))
            .where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")))
    hrs = F.coalesce(F.col("hrs"), F.array().cast("array<int>"))
    return days.join(hours, "day", "left").select(
        "day", F.size(hrs).cast("int").alias("hours_with_rows"),
        F.array_sort(F.array_except(F.sequence(F.lit(0), F.lit(23)), hrs)).alias("missing_hours"))


def stamped_price_rows(gold: DataFrame, crypto: DataFrame) -> DataFrame:
    """Both tables' rows with a created_at: target, id, symbol, price_usd, price_text, created_at, day.

    ``price_text`` is the price as stored (two places for gold, eight for coins).
    """
    g = gold.select(F.lit("gold_price").alias("target"), "id", F.lit(None).cast("string").alias("symbol"),
                    F.col("price_usd").cast("decimal(18,8)").alias("price_usd"),
                    F.col("price_usd").cast("string").alias("price_text"), "created_at")
    c = crypto.select(F.lit("crypto_price").alias("target"), "id", "symbol", "price_usd",
                      F.col("price_usd").cast("string").alias("price_text"), "created_at")
    return (g.unionByName(c).where(F.col("created_at").isNotNull())
            .withColumn("day", F.col("created_at").cast("date")))


def prices_newest_first(gold: DataFrame, crypto: DataFrame) -> DataFrame:
    """Number each day's rows of each table newest first (created_at, then id, descending)."""
    rows = stamped_price_rows(gold, crypto).select("target", "id", "day", "created_at")
    ranked = with_positions(rows, [F.col("created_at").desc(), F.col("id").desc()],
                            partition_by=["target", "day"])
    return ranked.select("target", "id", "day", "position")
