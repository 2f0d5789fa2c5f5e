"""How risky gold and the coins were: how much their daily closes swing, and their worst fall from a peak."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .prices import daily_coin_ohlc, gold_daily_summary

_CENTS = 100_000_000


def daily_closes(gold: DataFrame, crypto: DataFrame) -> DataFrame:
    """target, symbol (null for gold), day and close of every series, from days with a last price above 0."""
    gold_closes = gold_daily_summary(gold).select(F.lit("gold_price").alias("target"), F.lit(None).cast("string").alias("symbol"),
                                                  "day", F.col("last_usd").cast("decimal(24,8)").alias("close"))
    coin_closes = daily_coin_ohlc(crypto).select(F.lit("crypto_price").alias("target"), "symbol", "day",
                                                 F.col("close").cast("decimal(24,8)").alias("close"))
    return gold_closes.unionByName(coin_closes).where("close > 0")


def price_risk_profile(gold: DataFrame, crypto: DataFrame) -> DataFrame:
    """Per series: days, volatility of the log changes between closes, and the largest fall with its two days.

    Of equal falls the one that ends first counts, from the latest peak. Closes are whole numbers of the smallest unit
    here, so that equal falls give equal numbers. A series has one row per day, which bounds its window.
    """
    series = Window.partitionBy("target", "symbol").orderBy("day")
    peak = F.max(F.struct("units", "day")).over(series.rowsBetween(Window.unboundedPreceding, 0))
    closes = (daily_closes(gold, crypto).withColumn("units", (F.col("close") * _CENTS).cast("double"))
              .withColumn("change", F.ln(F.col("units") / F.lag("units").over(series))).withColumn("peak", peak)
              .withColumn("fall", (F.col("peak.units") - F.col("units")) / F.col("peak.units")))
    worst = F.max_by(F.struct("fall", F.col("peak.day").alias("peak_day"), F.col("day").alias("trough_day")),
                     F.struct("fall", -F.unix_date("day")))
    fell = F.col("worst.fall") > 0
    return (closes.groupBy("target", "symbol")
            .agg(F.count(F.lit(1)).alias("days"), F.count("change").alias("changes"), F.stddev_samp("change").alias("swing"),
                 worst.alias("worst"))
            .select("target", "symbol", "days", F.when(F.col("changes") > 1, F.col("swing")).alias("volatility"),
                    (F.col("worst.fall") * 100).alias("max_fall_pct"), F.when(fell, F.col("worst.peak_day")).alias("peak_day"),
                    F.when(fell, F.col("worst.trough_day")).alias("trough_day")))
