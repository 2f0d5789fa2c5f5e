"""Attendance jobs over a folder of tables.

Each job reads ``intern_attendance`` (and ``departure_updates``) from ``root``
and returns a DataFrame. ``as_of`` defaults to the latest attendance date in the
table, so a job reports on the most recent month the data covers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import attendance as ops
from ..operators import updates as upd
from ..operators.keys import with_key_faults
from ..operators.positions import current_max_id, with_serial_ids
from ..operators.reports import attendance_outbox as outbox_rows
from ..operators.reports import attendance_report
from ..schemas import INTERN_ATTENDANCE
from ..session import scratch_path
from ..sources.tables import read_table, table_path
from .warehouse import append_rows, create_table, materialize, write_snapshot


#: First day on which the weekday job ran.
SCHEDULE_START = dt.date(2025, 1, 6)


def _attendance(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "intern_attendance")


def _as_of(att: DataFrame, as_of: dt.date | None) -> dt.date:
    if as_of is not None:
        return as_of
    latest = ops.latest_date(att)
    return latest or dt.date.today()


def attendance_in_month(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    att = _attendance(spark, root)
    return ops.attendance_in_month(att, _as_of(att, as_of))


def attendance_detail(spark: SparkSession, root: str) -> DataFrame:
    return ops.attendance_detail(_attendance(spark, root))


def monthly_attendance_summary(spark: SparkSession, root: str, as_of: dt.date | None = None,
                               report_date: dt.date | None = None) -> DataFrame:
    att = _attendance(spark, root)
    return ops.attendance_summary(att, _as_of(att, as_of), report_date)


def monthly_attendance_by_intern(spark: SparkSession, root: str,
                                 as_of: dt.date | None = None) -> DataFrame:
    att = _attendance(spark, root)
    return ops.attendance_summary_by(att, _as_of(att, as_of), ("intern_id",))


def attendance_report_html(spark: SparkSession, root: str, as_of: dt.date | None = None,
                           report_date: dt.date | None = None) -> DataFrame:
    att = _attendance(spark, root)
    return attendance_report(ops.attendance_summary(att, _as_of(att, as_of), report_date))


def attendance_by_date(spark: SparkSession, root: str) -> DataFrame:
    return ops.attendance_by_date(_attendance(spark, root))


def attendance_month_series(spark: SparkSession, root: str) -> DataFrame:
    return ops.attendance_month_series(_attendance(spark, root))


def late_arrivals_by_intern(spark: SparkSession, root: str) -> DataFrame:
    return ops.late_arrivals_by_intern(_attendance(spark, root))


def duplicate_attendance_days(spark: SparkSession, root: str) -> DataFrame:
    return ops.duplicate_attendance_days(_attendance(spark, root))


def approx_hours_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.hours_quantiles(_attendance(spark, root))


def open_attendance_rows(spark: SparkSession, root: str) -> DataFrame:
    return upd.open_attendance_rows(_attendance(spark, root),
                                    read_table(spark, root, "departure_updates"))


def apply_departure_updates(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Apply the latest update per row and write the result as a new snapshot.

    The snapshot goes to ``<out_root>/intern_attendance.parquet`` (a fresh folder
    under the shared checkpoint folder by default); updates that change nothing
    are written beside it as ``departure_update_rejects.parquet``.
    """
    att = _attendance(spark, root)
    updates = read_table(spark, root, "departure_updates")
    out_root = out_root or scratch_path(spark, "attendance-snapshot")
    upd.unknown_updates(att, updates).write.mode("errorifexists").parquet(
        table_path(out_root, "departure_update_rejects"))
    return write_snapshot(upd.apply_departure_updates(att, updates),
                          table_path(out_root, "intern_attendance"))


def record_departures(spark: SparkSession, root: str, run_date: dt.date | None = None,
                      out_root: str | None = None) -> DataFrame:
    """Set the run date's fixed departure on rows named by ``departure_updates``.

    ``run_date`` defaults to the latest attendance date. The result is written
    as a new snapshot under ``out_root``.
    """
    att = _attendance(spark, root)
    ids = read_table(spark, root, "departure_updates").select(F.col("attendance_id").alias("id"))
    out_root = out_root or scratch_path(spark, "attendance-snapshot")
    return write_snapshot(upd.record_departures(att, ids, _as_of(att, run_date)),
                          table_path(out_root, "intern_attendance"))


def _default_days(att: DataFrame, start: dt.date | None, end: dt.date | None) -> tuple[dt.date, dt.date]:
    if start is None:
        start = _as_of(att, None) + dt.timedelta(days=1)
    if end is None:
        end = start + dt.timedelta(days=6)
    return start, end


def new_arrivals(att: DataFrame, start: dt.date, end: dt.date,
                 arrival: str = ops.ARRIVAL_TIME) -> DataFrame:
    """One arrival row per workday with new ids above the table's largest, by date."""
    days = ops.workday_calendar(att.sparkSession, start, end)
    rows = ops.arrival_rows(days, arrival)
    return with_serial_ids(rows, ["date"], start=current_max_id(att, "id")).select(
        *upd.ATTENDANCE_COLUMNS)


def record_arrivals(spark: SparkSession, warehouse: str, start: dt.date | None = None,
                    end: dt.date | None = None) -> DataFrame:
    """Append one half-filled arrival row per workday to the warehouse's attendance table."""
    path = table_path(warehouse, "intern_attendance")
    create_table(spark, path, INTERN_ATTENDANCE)
    att = spark.read.parquet(path)
    start, end = _default_days(att, start, end)
    rows = materialize(new_arrivals(att, start, end))
    append_rows(rows, path)
    return rows


def attendance_daily_run(spark: SparkSession, warehouse: str, start: dt.date | None = None,
                         end: dt.date | None = None, arrival: str = ops.ARRIVAL_TIME,
                         departure: str = ops.DEPARTURE_TIME) -> DataFrame:
    """The weekday job over a range of days: create, arrive, depart, summarise.

    Arrivals get new ids; each new row then gets its own day's departure by id.
    The keyed update touches only rows this run inserts, so it is applied to the
    new rows before they are appended rather than by rewriting the whole table.
    The month summary of ``end`` and its HTML fragment are appended to
    ``attendance_reports.parquet``. Returns the appended rows.
    """
    path = table_path(warehouse, "intern_attendance")
    create_table(spark, path, INTERN_ATTENDANCE)
    att = spark.read.parquet(path)
    start, end = _default_days(att, start, end)
    arrivals = materialize(new_arrivals(att, start, end, arrival))
    departed = upd.update_by_key(
        arrivals,
        arrivals.select(F.col("id").alias("_key"),
                        ops.at_time("date", departure).alias("_new_departure"))
    ).select(*upd.ATTENDANCE_COLUMNS)
    rows = materialize(departed)
    append_rows(rows, path)
    after = spark.read.parquet(path)
    report = attendance_report(ops.attendance_summary(after, end, end))
    append_rows(report, table_path(warehouse, "attendance_reports"))
    return rows


def workday_calendar(spark: SparkSession, root: str, start: dt.date = SCHEDULE_START,
                     end: dt.date | None = None) -> DataFrame:
    """Days on which the weekday job runs; ``end`` defaults to the latest attendance date."""
    end = end or ops.latest_date(_attendance(spark, root)) or start - dt.timedelta(days=1)
    return ops.workday_calendar(spark, start, end)


def attendance_outbox(spark: SparkSession, root: str, start: dt.date = SCHEDULE_START,
                      end: dt.date | None = None) -> DataFrame:
    """The attendance mail of every weekday run to each active recipient; nothing is sent."""
    months = ops.attendance_month_series(_attendance(spark, root))
    return outbox_rows(workday_calendar(spark, root, start, end), months, read_table(spark, root, "recipients"))


def monthly_timesheets(spark: SparkSession, root: str) -> DataFrame:
    """Timesheets of all interns and months, after the logged departures."""
    return ops.monthly_timesheets(upd.apply_departure_updates(
        _attendance(spark, root), read_table(spark, root, "departure_updates")))


def insert_keyed_attendance(spark: SparkSession, warehouse: str, rows: DataFrame) -> DataFrame:
    """Append attendance rows that bring their own ids, unless an id is null, repeated or taken.

    Columns that ``rows`` lacks become null. Refused rows go to ``intern_attendance_rejects.parquet`` with
    their reasons. Returns ``rows`` with a flag for each reason and ``inserted``.
    """
    path = table_path(warehouse, "intern_attendance")
    create_table(spark, path, INTERN_ATTENDANCE)
    sound = ~(F.col("key_null") | F.col("key_repeated") | F.col("key_taken"))
    judged = materialize(with_key_faults(rows, spark.read.parquet(path)).withColumn("inserted", sound))
    append_rows(judged.where("inserted").select(
        *[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
          for f in INTERN_ATTENDANCE.fields]), path)
    append_rows(judged.where("NOT inserted"), table_path(warehouse, "intern_attendance_rejects"))
    return judged
