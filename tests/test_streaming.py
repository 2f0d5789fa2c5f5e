import datetime as dt
import os
from tidemark.operators.prices import stamped_price_rows
from tidemark.schemas import  nullable
from tidemark.schemas import DEPARTURE_UPDATES, INTERN_ATTENDANCE, nullable
from tidemark.streaming.departures import DepartureUpdates, departure_updates_stream


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_late_older_update_does_not_win_and_replay_changes_nothing(spark, workdir):
    d = dt.date(2025, 1, 6)
    att = spark.createDataFrame([(1, 5, d, ts("2025-01-06 09:00:00"), None),
                                 (2, 5, d, ts("2025-01-06 09:00:00"), ts("2025-01-06 17:00:00"))],
                                nullable(INTERN_ATTENDANCE))
    schema = nullable(DEPARTURE_UPDATES)
    first = spark.createDataFrame([(10, 1, ts("2025-01-06 18:30:00"), ts("2025-01-07 08:00:00")),
                                   (11, 99, ts("2025-01-06 18:30:00"), ts("2025-01-07 08:00:00"))], schema)
    # Arrives later but was logged earlier: must not replace update 10.
    late = spark.createDataFrame([(12, 1, ts("2025-01-06 17:45:00"), ts("2025-01-06 20:00:00")),
                                  (13, 2, None, ts("2025-01-06 20:00:00"))], schema)
    source = os.path.join(workdir, "updates")
    snapshot = os.path.join(workdir, "attendance.parquet")
    checkpoint = os.path.join(workdir, "ckpt")
    first.coalesce(1).write.parquet(os.path.join(source, "f=1"))
    departure_updates_stream(spark, att, source, snapshot, checkpoint, bucket_rows=1)
    late.coalesce(1).write.parquet(os.path.join(source, "f=2"))
    first.coalesce(1).write.parquet(os.path.join(source, "f=3"))   # a replayed landing
    job = departure_updates_stream(spark, att, source, snapshot, checkpoint, bucket_rows=1)
    got = {r.id: r.departure_time for r in job.table().collect()}
    assert got == {1: ts("2025-01-06 18:30:00"), 2: None}


AT = dt.datetime(2025, 3, 1, 8)


def _gold_answer(run_id: int, minute: int, body: str) -> tuple:
    """A landed answer made up for the test."""
    at = dt.datetime(2025, 3, 1, 8, minute)
    return (run_id, run_id, "gold", "u", 1, at, at, 200, body, None)


def test_updates_of_recent_rows_leave_older_files_alone(spark, workdir):
    day, at = dt.date(2025, 1, 6), ts("2025-01-06 09:00:00")
    att = spark.createDataFrame([(i, 5, day, at, None) for i in range(40)], nullable(INTERN_ATTENDANCE))
    source, snapshot = f"{workdir}/updates", f"{workdir}/attendance.parquet"
    spark.createDataFrame([(1, 35, at, at)], nullable(DEPARTURE_UPDATES)).write.parquet(f"{source}/f=1")
    DepartureUpdates(spark, att, snapshot, bucket_rows=10)
    before = {b: set(os.listdir(f"{snapshot}/bucket={b}")) for b in range(4)}
    job = departure_updates_stream(spark, att, source, snapshot, f"{workdir}/ckpt", bucket_rows=10)
    after = {b: set(os.listdir(f"{snapshot}/bucket={b}")) for b in range(4)}
    assert [before[b] == after[b] for b in range(4)] == [True, True, True, False]
    assert sorted(r.id for r in job.table().collect()) == list(range(40))


def test_a_large_table_has_few_buckets_with_one_file_each(spark, workdir):
    snapshot, at = f"{workdir}/attendance.parquet", ts("2025-01-06 09:00:00")
    att = spark.range(0, 3000, 1, 8).selectExpr("id", "5L AS intern_id", "DATE'2025-01-06' AS date", "TIMESTAMP_NTZ'2025-01-06 09:00:00' AS arrival_time",
                                                "CAST(NULL AS TIMESTAMP_NTZ) AS departure_time")
    DepartureUpdates(spark, att, snapshot, bucket_rows=1)
    job = DepartureUpdates(spark, att, snapshot, bucket_rows=1)  # resumed
    job.process(spark.createDataFrame([(i, i, at, at) for i in range(0, 3000, 2)], nullable(DEPARTURE_UPDATES)), 0)
    files = [[f for f in os.listdir(f"{snapshot}/{b}") if f.endswith(".parquet")] for b in os.listdir(snapshot) if b.startswith("bucket=")]
    assert len(files) <= 100 and all(len(f) == 1 for f in files)
    assert sorted((r.id, r.departure_time) for r in job.table().collect()) == [(i, None if i % 2 else at) for i in range(3000)]
