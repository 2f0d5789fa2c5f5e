"""Attendance operators: month filter, per-row detail and monthly summaries.

Hours worked are ``(departure - arrival)`` in microseconds / 3.6e9; an arrival is
on time when its time of day is at or before the cutoff (09:00:00 by default),
microseconds included. A month's summary counts rows (not distinct dates), so
reruns and rows without a departure count as days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import (at_time, hours_between, in_month, month_label, on_time,
                         round_even, time_of_day)
from ..functions.clock import MICROS_PER_HOUR
from .positions import with_positions

ARRIVAL_CUTOFF = "09:00:00"
ARRIVAL_TIME = "09:00:00"
DEPARTURE_TIME = "18:00:00"


def latest_date(att: DataFrame) -> dt.date | None:
    """Latest attendance date in the table (one scalar to the driver)."""
    return att.agg(F.max("date")).first()[0]


def attendance_in_month(att: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows whose date lies in ``as_of``'s calendar month; null dates excluded."""
    return att.where(in_month("date", as_of))


def _hours() -> Column:
    return hours_between("arrival_time", "departure_time")


def attendance_detail(att: DataFrame, cutoff: str = ARRIVAL_CUTOFF) -> DataFrame:
    """Per row: date, arrival and departure time of day, hours worked, on time."""
    return att.select(
        "id", "date",
        time_of_day("arrival_time").alias("arrival"),
        time_of_day("departure_time").alias("departure"),
        _hours().alias("hours_worked"),
        on_time(F.col("arrival_time"), cutoff).alias("on_time"),
    )


def _summary_aggs(cutoff: str) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_days"),
        F.avg(_hours()).alias("_mean_hours"),
        F.count_if(on_time(F.col("arrival_time"), cutoff)).alias("on_time_arrivals"),
    ]


def _avg_hours(empty_is_zero: bool) -> Column:
    mean = round_even(F.col("_mean_hours"), 2)
    if empty_is_zero:
        return F.when(F.col("total_days") == 0, F.lit(0.0)).otherwise(mean).alias("avg_hours")
    return mean.alias("avg_hours")


def attendance_summary(att: DataFrame, as_of: dt.date, report_date: dt.date | None = None,
                       cutoff: str = ARRIVAL_CUTOFF) -> DataFrame:
    """The month-to-date summary of ``as_of``'s month, exactly one row.

    ``avg_hours`` is the NumPy-rounded mean of non-null hours: 0.0 for an empty
    month, null when the month has rows but none with hours.
    """
    label = report_date or as_of
    agg = attendance_in_month(att, as_of).agg(*_summary_aggs(cutoff))
    return agg.select(F.lit(label).alias("report_date"), "total_days", _avg_hours(True),
                      "on_time_arrivals")


def attendance_summary_by(att: DataFrame, as_of: dt.date, by: Sequence[str] = ("intern_id",),
                          cutoff: str = ARRIVAL_CUTOFF) -> DataFrame:
    """The monthly summary per group (null keys form their own group)."""
    first = as_of.replace(day=1)
    agg = attendance_in_month(att, as_of).groupBy(*by).agg(*_summary_aggs(cutoff))
    return agg.select(*by, F.lit(first.strftime("%Y-%m")).alias("month"), "total_days",
                      _avg_hours(False), "on_time_arrivals")


def attendance_month_series(att: DataFrame, cutoff: str = ARRIVAL_CUTOFF) -> DataFrame:
    """The summary for every month that has a row with a date."""
    agg = (att.where(F.col("date").isNotNull())
           .groupBy(month_label("date").alias("month"))
           .agg(*_summary_aggs(cutoff)))
    return agg.select("month", "total_days", _avg_hours(False), "on_time_arrivals")


def late_arrivals_by_intern(att: DataFrame, cutoff: str = ARRIVAL_CUTOFF) -> DataFrame:
    """Rows, late arrivals and missing arrivals per intern and month."""
    arrival = F.col("arrival_time")
    return (att.where(F.col("date").isNotNull())
            .groupBy("intern_id", month_label("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(arrival.isNotNull() & ~on_time(arrival, cutoff)).alias("late"),
                 F.count_if(arrival.isNull()).alias("no_arrival")))


def monthly_timesheets(att: DataFrame, cutoff: str = ARRIVAL_CUTOFF) -> DataFrame:
    """Per intern and month: workdays, days present and absent, late arrivals and hours worked.

    A day that was recorded again counts once, by its smallest id. Days are first reduced to one row, so an
    intern with very many rows is combined before the shuffle. Weekend days add hours but no presence.
    """
    times = F.min_by(F.struct("arrival_time", "departure_time"), "id")
    days = (att.where(F.col("intern_id").isNotNull() & F.col("date").isNotNull())
            .groupBy("intern_id", "date").agg(times.alias("t")).select("intern_id", "date", "t.*"))
    first = F.to_date(F.concat("month", F.lit("-01")))
    workdays = F.size(F.filter(F.sequence(first, F.last_day(first)), lambda d: F.weekday(d) < 5)).cast("long")
    arrival = F.col("arrival_time")
    micros = F.timestamp_diff("MICROSECOND", arrival, F.col("departure_time"))
    return (days.groupBy("intern_id", month_label("date").alias("month"))
            .agg(F.count_if(F.weekday("date") < 5).alias("present"),
                 F.count_if(arrival.isNotNull() & ~on_time(arrival, cutoff)).alias("late"),
                 (F.sum(micros).cast("double") / float(MICROS_PER_HOUR)).alias("hours"))
            .select("intern_id", "month", workdays.alias("workdays"), "present",
                    (workdays - F.col("present")).alias("absent"), "late", "hours"))


def duplicate_attendance_days(att: DataFrame) -> DataFrame:
    """(intern, date) pairs recorded more than once, with their ids; smallest id kept."""
    return (att.where(F.col("date").isNotNull())
            .groupBy("intern_id", "date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sort_array(F.collect_list("id")).alias("ids"),
                 F.min("id").alias("keep_id"))
            .where(F.col("rows") >= 2))


def hours_quantiles(att: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of hours worked per month.

    ``percentile_approx`` merges per-partition sketches, so a hot month costs no
    more than any other; its rank error is at most n / ``accuracy``.
    """
    hours = _hours()
    q = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    return (att.where(F.col("date").isNotNull() & hours.isNotNull())
            .groupBy(month_label("date").alias("month"))
            .agg(F.count(hours).alias("n"), q.alias("_q"))
            .select("month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def attendance_by_date(att: DataFrame) -> DataFrame:
    """Number rows 1..n oldest date first (null dates last), then by id."""
    return with_positions(att.select("id", "date"),
                          [F.col("date").asc_nulls_last(), F.col("id").asc()])


def workday_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Monday-to-Friday dates from ``start`` to ``end`` inclusive (no holidays); none if ``end`` is earlier."""
    days = spark.range(0, max(0, (end - start).days + 1), 1, 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    return days.where(F.weekday("date") < 5)


def arrival_rows(days: DataFrame, arrival: str = ARRIVAL_TIME) -> DataFrame:
    """Half-filled attendance rows for days: arrival at a fixed time, no departure, no intern."""
    return days.select(
        F.lit(None).cast("long").alias("intern_id"),
        F.col("date"),
        at_time("date", arrival).alias("arrival_time"),
        F.lit(None).cast("timestamp_ntz").alias("departure_time"),
    )
