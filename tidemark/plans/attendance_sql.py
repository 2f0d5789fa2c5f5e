"""Equivalent SQL (DuckDB dialect) for the attendance jobs.

Each constant states in plain SQL what the job of the same name returns over
views named after the tables, with the jobs' default parameters (the month of
the latest attendance date). Tests run them on DuckDB and compare.
"""

_HOURS = "date_diff('microsecond', arrival_time, departure_time) / 3600000000.0"
_ON_TIME = ("(arrival_time IS NOT NULL AND date_diff('microsecond', "
            "CAST(CAST(arrival_time AS DATE) AS TIMESTAMP), arrival_time) <= 32400000000)")
_MONTH = ("date >= date_trunc('month', (SELECT max(date) FROM intern_attendance)) AND "
          "date < date_trunc('month', (SELECT max(date) FROM intern_attendance)) + INTERVAL 1 MONTH")

ATTENDANCE_IN_MONTH_SQL = f"SELECT * FROM intern_attendance WHERE {_MONTH}"

ATTENDANCE_DETAIL_SQL = f"""
SELECT id, date,
       strftime(arrival_time, '%H:%M:%S.%f') AS arrival,
       strftime(departure_time, '%H:%M:%S.%f') AS departure,
       {_HOURS} AS hours_worked,
       {_ON_TIME} AS on_time
FROM intern_attendance
"""

MONTHLY_ATTENDANCE_SUMMARY_SQL = f"""
SELECT (SELECT max(date) FROM intern_attendance) AS report_date,
       count(*) AS total_days,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(avg({_HOURS}) * 100, 0) / 100 END AS avg_hours,
       count(*) FILTER (WHERE {_ON_TIME}) AS on_time_arrivals
FROM intern_attendance WHERE {_MONTH}
"""

MONTHLY_ATTENDANCE_BY_INTERN_SQL = f"""
SELECT intern_id,
       strftime((SELECT max(date) FROM intern_attendance), '%Y-%m') AS month,
       count(*) AS total_days,
       round_even(avg({_HOURS}) * 100, 0) / 100 AS avg_hours,
       count(*) FILTER (WHERE {_ON_TIME}) AS on_time_arrivals
FROM intern_attendance WHERE {_MONTH}
GROUP BY intern_id
"""

ATTENDANCE_BY_DATE_SQL = """
SELECT id, date, row_number() OVER (ORDER BY date ASC NULLS LAST, id ASC) AS position
FROM intern_attendance
"""

ATTENDANCE_MONTH_SERIES_SQL = f"""
SELECT strftime(date, '%Y-%m') AS month, count(*) AS total_days,
       round_even(avg({_HOURS}) * 100, 0) / 100 AS avg_hours,
       count(*) FILTER (WHERE {_ON_TIME}) AS on_time_arrivals
FROM intern_attendance WHERE date IS NOT NULL
GROUP BY 1
"""

LATE_ARRIVALS_BY_INTERN_SQL = f"""
SELECT intern_id, strftime(date, '%Y-%m') AS month, count(*) AS rows,
       count(*) FILTER (WHERE arrival_time IS NOT NULL AND NOT {_ON_TIME}) AS late,
       count(*) FILTER (WHERE arrival_time IS NULL) AS no_arrival
FROM intern_attendance WHERE date IS NOT NULL
GROUP BY 1, 2
"""

DUPLICATE_ATTENDANCE_DAYS_SQL = """
SELECT intern_id, date, count(*) AS rows, list_sort(list(id)) AS ids, min(id) AS keep_id
FROM intern_attendance WHERE date IS NOT NULL
GROUP BY intern_id, date HAVING count(*) >= 2
"""

_WINNERS = """
SELECT attendance_id, departure_time AS new_departure FROM (
  SELECT *, row_number() OVER (PARTITION BY attendance_id
                               ORDER BY logged_at DESC, update_id DESC) AS rk
  FROM departure_updates WHERE attendance_id IS NOT NULL) WHERE rk = 1
"""

APPLY_DEPARTURE_UPDATES_SQL = f"""
SELECT a.id, a.intern_id, a.date, a.arrival_time,
       CASE WHEN w.attendance_id IS NOT NULL THEN w.new_departure ELSE a.departure_time END AS departure_time
FROM intern_attendance a LEFT JOIN ({_WINNERS}) w ON a.id = w.attendance_id
"""

OPEN_ATTENDANCE_ROWS_SQL = f"""
SELECT a.id, a.intern_id, a.date, w.attendance_id IS NOT NULL AS updated
FROM intern_attendance a LEFT JOIN ({_WINNERS}) w ON a.id = w.attendance_id
WHERE CASE WHEN w.attendance_id IS NOT NULL THEN w.new_departure ELSE a.departure_time END IS NULL
"""

RECORD_DEPARTURES_SQL = """
SELECT a.id, a.intern_id, a.date, a.arrival_time,
       CASE WHEN a.id IN (SELECT attendance_id FROM departure_updates WHERE attendance_id IS NOT NULL)
            THEN CAST((SELECT max(date) FROM intern_attendance) AS TIMESTAMP) + INTERVAL 18 HOUR
            ELSE a.departure_time END AS departure_time
FROM intern_attendance a
"""

WORKDAY_CALENDAR_SQL = """
SELECT CAST(day AS DATE) AS date
FROM generate_series(TIMESTAMP '2025-01-06', (SELECT CAST(max(date) AS TIMESTAMP) FROM intern_attendance), INTERVAL 1 DAY) t(day)
WHERE isodow(day) < 6
"""

MONTHLY_TIMESHEETS_SQL = f"""
WITH days AS (
  SELECT *, strftime(date, '%Y-%m') AS month FROM ({APPLY_DEPARTURE_UPDATES_SQL})
  WHERE intern_id IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY intern_id, date ORDER BY id) = 1),
months AS (
  SELECT month, count(*) AS workdays
  FROM (SELECT DISTINCT month, CAST(date_trunc('month', date) AS TIMESTAMP) AS first FROM days),
       generate_series(0, 30) t(n)
  WHERE isodow(first + to_days(CAST(n AS INT))) < 6 AND strftime(first + to_days(CAST(n AS INT)), '%Y-%m') = month
  GROUP BY month)
SELECT intern_id, month, workdays, count(*) FILTER (WHERE isodow(date) < 6) AS present, workdays - present AS absent,
       count(*) FILTER (WHERE CAST(arrival_time AS TIME) > TIME '09:00:00') AS late,
       sum(date_diff('microsecond', arrival_time, departure_time)) / 3.6e9 AS hours
FROM days JOIN months USING (month) GROUP BY intern_id, month, workdays
"""
