"""Forecasts of the next daily close, by exponential smoothing of each series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .price_risk import daily_closes

#: Weights of the newest close that are tried for each series; 1 repeats the last close.
WEIGHTS = (0.1, 0.2, 0.35, 0.5, 0.7, 0.85, 1.0)


def _smoothed(logs: Column, weight: float) -> Column:
    """Level after the last close, and the summed squared error of forecasting each close from those before it."""
    start = F.struct(logs[0].alias("level"), F.lit(0.0).alias("error"))
    def step(state: Column, log: Column) -> Column:
        miss = log - state["level"]
        return F.struct((state["level"] + weight * miss).alias("level"), (state["error"] + miss * miss).alias("error"))
    return F.aggregate(F.slice(logs, F.lit(2), F.size(logs)), start, step)


def price_forecast(gold: DataFrame, crypto: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Per series: its last day and close, and the close expected for the day after, with a range for four days of five.

    The logarithms of a series' closes are smoothed with each of ``weights``. The weight that would have forecast the
    past closes best is taken (of equal ones the largest), and ``usual_error_pct`` tells by how much it missed them.
    That error and the range are null for series of fewer than three days. Days without a price are passed over. A series
    is one number per day, so it fits into one row however many prices there were.
    """
    series = (daily_closes(gold, crypto).groupBy("target", "symbol")
              .agg(F.array_sort(F.collect_list(F.struct("day", "close"))).alias("closes"))
              .withColumn("last", F.element_at("closes", -1))
              .withColumn("logs", F.transform("closes", lambda x: F.ln(x["close"].cast("double")))))
    tried = F.array(*(F.struct(_smoothed(F.col("logs"), w).alias("state"), F.lit(float(w)).alias("weight")) for w in weights))
    ranked = F.transform(tried, lambda x: F.struct(x["state"]["error"].alias("error"), (-x["weight"]).alias("order"), x["state"]["level"].alias("level")))
    days = F.size("logs")
    miss = F.when(days > 2, F.sqrt(F.col("best.error") / (days - 1)))
    return (series.withColumn("best", F.array_min(ranked)).withColumn("miss", miss)
            .select("target", "symbol", days.cast("long").alias("days"), F.col("last.day").alias("last_day"),
                    F.col("last.close").alias("last_close"), F.date_add("last.day", 1).alias("forecast_day"),
                    F.exp("best.level").alias("forecast_close"), F.exp(F.col("best.level") - 1.2816 * F.col("miss")).alias("low"),
                    F.exp(F.col("best.level") + 1.2816 * F.col("miss")).alias("high"), (-F.col("best.order")).alias("weight"),
                    (100 * F.expm1("miss")).alias("usual_error_pct")))
