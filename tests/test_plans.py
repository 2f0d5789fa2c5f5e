"""Plan checks: filters reach the Parquet scan and only needed columns are read."""

import datetime as dt

from tidemark.plans import attendance, pets, prices


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_is_pushed(spark, sf01):
    plan = _plan(prices.daily_gold_prices(spark, sf01, dt.date(2025, 3, 1)))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def test_month_filter_is_pushed(spark, sf01):
    plan = _plan(attendance.attendance_in_month(spark, sf01, dt.date(2025, 3, 14)))
    assert "GreaterThanOrEqual(date,2025-03-01)" in plan and "LessThan(date,2025-04-01)" in plan


def test_symmetric_range_is_pushed(spark, sf01):
    plan = _plan(pets.pets_born_between(spark, sf01))
    assert "PushedFilters: [Or(" in plan


def test_summary_reads_only_needed_columns(spark, sf01):
    plan = _plan(attendance.monthly_attendance_summary(spark, sf01, dt.date(2025, 3, 14)))
    assert "ReadSchema: struct<date:date,arrival_time:timestamp_ntz,departure_time:timestamp_ntz>" in plan


def test_gold_parse_has_no_python(spark, sf01):
    plan = _plan(prices.gold_spot_prices(spark, sf01))
    assert "Python" not in plan and "ArrowEval" not in plan
