import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import attendance as ops
from tidemark.plans import attendance as jobs
from tidemark.plans import attendance_sql as sql
from tidemark.schemas import INTERN_ATTENDANCE, nullable

from .oracle import assert_matches

CASES = [
    ("attendance_in_month", sql.ATTENDANCE_IN_MONTH_SQL),
    ("attendance_detail", sql.ATTENDANCE_DETAIL_SQL),
    ("monthly_attendance_summary", sql.MONTHLY_ATTENDANCE_SUMMARY_SQL),
    ("monthly_attendance_by_intern", sql.MONTHLY_ATTENDANCE_BY_INTERN_SQL),
    ("attendance_by_date", sql.ATTENDANCE_BY_DATE_SQL),
    ("attendance_month_series", sql.ATTENDANCE_MONTH_SERIES_SQL),
    ("late_arrivals_by_intern", sql.LATE_ARRIVALS_BY_INTERN_SQL),
    ("duplicate_attendance_days", sql.DUPLICATE_ATTENDANCE_DAYS_SQL),
    ("open_attendance_rows", sql.OPEN_ATTENDANCE_ROWS_SQL),
    ("workday_calendar", sql.WORKDAY_CALENDAR_SQL),
    ("monthly_timesheets", sql.MONTHLY_TIMESHEETS_SQL),
]


@pytest.mark.parametrize("name,query", CASES)
@pytest.mark.parametrize("root_name", ["sf01", "odd"])
def test_matches_sql(spark, request, name, query, root_name):
    root = request.getfixturevalue(root_name)
    assert_matches(getattr(jobs, name)(spark, root), query, root)


@pytest.mark.parametrize("name,query", [("apply_departure_updates", sql.APPLY_DEPARTURE_UPDATES_SQL),
                                        ("record_departures", sql.RECORD_DEPARTURES_SQL)])
def test_snapshot_jobs_match_sql(spark, sf01, workdir, name, query):
    assert_matches(getattr(jobs, name)(spark, sf01, out_root=workdir), query, sf01)


def _att(spark, rows):
    return spark.createDataFrame(rows, nullable(INTERN_ATTENDANCE))


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_on_time_keeps_microseconds(spark):
    d = dt.date(2025, 1, 6)
    att = _att(spark, [(1, 1, d, ts("2025-01-06 09:00:00"), None),
                       (2, 1, d, ts("2025-01-06 09:00:00.000001"), None),
                       (3, 1, d, None, None)])
    got = {r.id: r.on_time for r in ops.attendance_detail(att).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_summary_counts_rows_and_rounds_like_numpy(spark):
    d = dt.date(2025, 1, 6)
    att = _att(spark, [(1, 1, d, ts("2025-01-06 09:00:00"), ts("2025-01-06 17:07:30")),
                       (2, 1, d, ts("2025-01-06 09:00:00"), None)])
    row = ops.attendance_summary(att, d).first()
    # 8.125 hours: NumPy rounds the tie to even.
    assert (row.total_days, row.avg_hours, row.on_time_arrivals) == (2, 8.12, 2)


def test_empty_month_is_zero_and_no_hours_is_null(spark):
    d = dt.date(2025, 1, 6)
    att = _att(spark, [(1, 1, d, ts("2025-01-06 09:00:00"), None)])
    empty = ops.attendance_summary(att, dt.date(2025, 3, 1)).first()
    assert (empty.total_days, empty.avg_hours, empty.on_time_arrivals) == (0, 0.0, 0)
    assert ops.attendance_summary(att, d).first().avg_hours is None


def test_workday_week(spark):
    days = ops.workday_calendar(spark, dt.date(2025, 1, 6), dt.date(2025, 1, 12))
    rows = ops.arrival_rows(days)
    att = rows.withColumn("id", F.monotonically_increasing_id()).withColumn(
        "departure_time", ops.at_time("date", "18:00:00"))
    s = ops.attendance_summary(att, dt.date(2025, 1, 6)).first()
    assert (s.total_days, s.avg_hours, s.on_time_arrivals) == (5, 9.0, 5)


def test_positions_do_not_depend_on_partitioning(spark, sf01):
    att = jobs._attendance(spark, sf01)
    a = {r.id: r.position for r in ops.attendance_by_date(att.repartition(3)).collect()}
    b = {r.id: r.position for r in ops.attendance_by_date(att.repartition(17, "id")).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(a) + 1))


def test_rows_with_bad_keys_are_refused_with_every_reason(spark, workdir):
    day = dt.date(2025, 1, 6)
    _att(spark, [(1, 5, day, None, None), (2, 5, day, None, None)]).write.parquet(f"{workdir}/intern_attendance.parquet")
    rows = spark.createDataFrame([(10, 1), (11, 1), (12, 2), (13, None), (14, 7), (15, 8), (16, 8)], "update_id long, id long")
    judged = {r.update_id: tuple(r)[2:] for r in jobs.insert_keyed_attendance(spark, workdir, rows).collect()}
    both, taken, null, sound, repeated = ((False, True, True, False), (False, False, True, False), (True, False, False, False),
                                          (False, False, False, True), (False, True, False, False))
    assert judged == {10: both, 11: both, 12: taken, 13: null, 14: sound, 15: repeated, 16: repeated}
    stored = spark.read.parquet(f"{workdir}/intern_attendance.parquet").orderBy("id").collect()
    assert [tuple(r) for r in stored] == [(1, 5, day, None, None), (2, 5, day, None, None), (7, None, None, None, None)]
    assert spark.read.parquet(f"{workdir}/intern_attendance_rejects.parquet").count() == 6


def test_calendar_that_ends_before_it_starts_is_empty(spark):
    assert ops.workday_calendar(spark, dt.date(2025, 1, 8), dt.date(2025, 1, 6)).count() == 0
