"""Alerts for coins whose price jumps or falls sharply against their last stored price.

Stored coin prices are read as a stream in id order. Each batch leaves the last
price of every coin for the next one, in a folder of its own, so a replayed batch
starts from the same prices and writes its alerts over those of its first attempt.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.warehouse import materialize, table_exists
from ..schemas import CRYPTO_PRICE, nullable
from ..sources.tables import table_path

#: Rows of one coin are compared in spans of this many ids, so a much traded coin is spread over many tasks.
_SPAN_IDS = 1_000_000
_LAST = "symbol string, last struct<id:long,price_usd:decimal(18,8)>"
_ALERTS = ("id long, symbol string, price_usd decimal(18,8), created_at timestamp_ntz, previous_id long, "
           "previous_usd decimal(18,8), change_pct double")


def with_previous_price(rows: DataFrame, last: DataFrame) -> DataFrame:
    """``rows`` of coin prices with ``previous``, the id and price of the same coin's row before it in id order.

    ``last`` gives each coin's price before all of these rows.
    """
    here = F.struct("id", "price_usd")
    spans = rows.withColumn("span", F.floor(F.col("id") / _SPAN_IDS))
    ends = spans.groupBy("symbol", "span").agg(F.max(here).alias("last")).unionByName(last.withColumn("span", F.lit(None).cast("long")))
    before = ends.select("symbol", "span", F.lag("last").over(Window.partitionBy("symbol").orderBy(F.col("span").asc_nulls_first())).alias("before"))
    inside = F.lag(here).over(Window.partitionBy("symbol", "span").orderBy("id"))
    return (spans.withColumn("inside", inside).join(before, ["symbol", "span"])
            .select(*rows.columns, F.coalesce("inside", "before").alias("previous")))


class CoinJumpAlerts:
    """Alerts under ``folder`` for changes of at least ``threshold`` percent."""

    def __init__(self, spark: SparkSession, folder: str, threshold: Decimal | int = 10):
        self.spark = spark
        self.alerts_path = table_path(folder, "coin_jump_alerts")
        self.last_path = table_path(folder, "coin_last_prices")
        self.threshold = F.lit(Decimal(threshold))

    def process(self, batch: DataFrame, epoch: int) -> None:
        """Write the batch's alerts. Rows that landed before, with ids up to the largest one seen, are passed over."""
        stream = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"
        before = f"{self.last_path}/stream={stream}/epoch={epoch - 1}"
        last = self.spark.read.parquet(before) if table_exists(self.spark, before) else self.spark.createDataFrame([], _LAST)
        seen = last.agg(F.max("last.id")).first()[0]
        rows = batch.where("symbol IS NOT NULL AND price_usd > 0").dropDuplicates(["id"])
        rows = materialize(rows if seen is None else rows.where(F.col("id") > seen))
        change = F.col("price_usd") - F.col("previous.price_usd")
        due = F.abs(change) * 100 >= F.col("previous.price_usd") * self.threshold
        alerts = with_previous_price(rows, last).where(due).select(
            "id", "symbol", "price_usd", "created_at", F.col("previous.id").alias("previous_id"), F.col("previous.price_usd").alias("previous_usd"),
            (change.cast("double") / F.col("previous.price_usd").cast("double") * 100).alias("change_pct"))
        alerts.write.mode("overwrite").parquet(f"{self.alerts_path}/stream={stream}/epoch={epoch}")
        now = last.unionByName(rows.select("symbol", F.struct("id", "price_usd").alias("last")))
        now.groupBy("symbol").agg(F.max("last").alias("last")).write.mode("overwrite").parquet(f"{self.last_path}/stream={stream}/epoch={epoch}")

    def alerts(self) -> DataFrame:
        """All alerts raised so far."""
        if not table_exists(self.spark, self.alerts_path):
            return self.spark.createDataFrame([], _ALERTS)
        return self.spark.read.schema(_ALERTS).parquet(self.alerts_path).select("id", "symbol", "price_usd", "created_at", "previous_id",
                                                                               "previous_usd", "change_pct")


def coin_jump_alerts_stream(spark: SparkSession, source: str, folder: str, checkpoint: str, threshold: Decimal | int = 10,
                            max_files_per_trigger: int = 1) -> CoinJumpAlerts:
    """Compare all coin prices that have landed in ``source``, a folder of files in id order, and return the alerts' table."""
    job = CoinJumpAlerts(spark, folder, threshold)
    stream = (spark.readStream.schema(nullable(CRYPTO_PRICE)).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    query = (stream.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return job
