"""Streaming departure updates into a bucketed attendance snapshot.

The snapshot is the attendance table plus the (logged_at, update_id) of the
update that set each row, partitioned into buckets of ``bucket_rows`` consecutive
ids: updates mostly concern recent rows, which share few buckets. A large table
has wider buckets, as each costs a folder and a file. Each batch
reduces its updates to one winner per row, reads only the buckets it touches,
keeps for every row the later of its current and its new update, and rewrites
just those buckets (dynamic partition overwrite). Taking the later update makes
a replayed or reordered batch give the same table, so the final snapshot equals
applying all updates at once, whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.updates import ATTENDANCE_COLUMNS, winning_updates
from ..plans.warehouse import materialize, table_exists
from ..schemas import DEPARTURE_UPDATES, nullable


#: Buckets that a new snapshot is split into at most.
MOST_BUCKETS = 100


class DepartureUpdates:
    def __init__(self, spark: SparkSession, attendance: DataFrame, snapshot: str, bucket_rows: int = 1_000_000):
        self.spark = spark
        self.snapshot = snapshot
        self.bucket_rows = bucket_rows
        if table_exists(spark, snapshot):
            stored = spark.read.parquet(snapshot)
            width = stored.select("bucket_rows").first() if "bucket_rows" in stored.columns else None
            self.bucket_rows = width[0] if width else bucket_rows
        else:
            first, last = attendance.agg(F.min("id"), F.max("id")).first()
            if first is not None:
                self.bucket_rows = max(bucket_rows, -(-(last - first + 1) // (MOST_BUCKETS - 1)))
            init = attendance.select(*ATTENDANCE_COLUMNS,
                                     F.lit(None).cast("timestamp_ntz").alias("applied_logged_at"),
                                     F.lit(None).cast("long").alias("applied_update_id"),
                                     F.lit(self.bucket_rows).cast("long").alias("bucket_rows"),
                                     self._bucket(F.col("id")).alias("bucket"))
            init.hint("rebalance", "bucket").write.mode("errorifexists").partitionBy("bucket").parquet(snapshot)

    def _bucket(self, key):
        return F.floor(key / self.bucket_rows).cast("long")

    def process(self, batch: DataFrame, epoch: int) -> None:
        winners = materialize(winning_updates(batch).withColumn("bucket", self._bucket(F.col("_key"))))
        touched = [r.bucket for r in winners.select("bucket").distinct().collect()]
        if not touched:
            return
        current = self.spark.read.parquet(self.snapshot).where(F.col("bucket").isin(touched))
        joined = current.join(winners.drop("bucket"), current["id"] == winners["_key"], "left")
        newer = F.col("_key").isNotNull() & (
            F.col("applied_logged_at").isNull()
            | (F.struct("_logged_at", "_update_id") > F.struct("applied_logged_at", "applied_update_id")))
        merged = joined.withColumns({
            "departure_time": F.when(newer, F.col("_new_departure")).otherwise(F.col("departure_time")),
            "applied_logged_at": F.when(newer, F.col("_logged_at")).otherwise(F.col("applied_logged_at")),
            "applied_update_id": F.when(newer, F.col("_update_id")).otherwise(F.col("applied_update_id"))}).select(current.columns)
        # Each bucket's rows meet in one task, so that it gets one file and not one from every task.
        (materialize(merged.hint("rebalance", "bucket")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(self.snapshot))

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.snapshot).select(*ATTENDANCE_COLUMNS)


def departure_updates_stream(spark: SparkSession, attendance: DataFrame, source: str, snapshot: str,
                             checkpoint: str, bucket_rows: int = 1_000_000, max_files_per_trigger: int = 1,
                             available_now: bool = True) -> DepartureUpdates:
    """Apply departure update files as a stream to the attendance snapshot at ``snapshot``."""
    job = DepartureUpdates(spark, attendance, snapshot, bucket_rows)
    stream = (spark.readStream.schema(nullable(DEPARTURE_UPDATES))
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    writer = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return job
