"""Health of the polls: error rates, run completeness and response outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import with_json

# A landing more than this many microseconds after its request is late.
LATE_AFTER_MICROS = 3_600_000_000


def _late():
    return F.timestamp_diff("MICROSECOND", F.col("requested_at"), F.col("landed_at")) > LATE_AFTER_MICROS


def response_error_rates(responses: DataFrame) -> DataFrame:
    """Per endpoint and day: attempts, ok, HTTP and transport errors, retries, late landings, runs."""
    slim = responses.select("response_id", "run_id", "endpoint", "attempt", "requested_at",
                            "landed_at", "status").dropDuplicates(["response_id"])
    status = F.col("status")
    return (slim.groupBy("endpoint", F.col("requested_at").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(status == 200).alias("ok"),
                 F.count_if(status.isNotNull() & (status != 200)).alias("http_error"),
                 F.count_if(status.isNull()).alias("transport_error"),
                 F.count_if(F.col("attempt") > 1).alias("retried"),
                 F.count_if(_late()).alias("late"),
                 F.countDistinct("run_id").alias("runs")))


def run_completeness(responses: DataFrame) -> DataFrame:
    """Per run and endpoint: distinct attempts, answered, first request and last landing.

    Every measure ignores repeated rows, so replayed copies need no de-duplication.
    """
    answered = (F.col("status") == 200) & F.col("body").isNotNull()
    return (responses.groupBy("run_id", "endpoint")
            .agg(F.countDistinct("attempt").cast("int").alias("attempts"),
                 F.coalesce(F.bool_or(answered), F.lit(False)).alias("answered"),
                 F.min("requested_at").alias("first_requested"),
                 F.max("landed_at").alias("last_landed")))


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add ``outcome``: transport, http, empty, malformed or ok, and ``late``."""
    shape = F.when(F.col("endpoint") == "catalog", F.lit("array")).otherwise(F.lit("object"))
    judged = with_json(responses.withColumn("text", F.col("body")), shape).withColumnRenamed("text", "body")
    outcome = (F.when(F.col("status").isNull(), F.lit("transport"))
               .when(F.col("status") != 200, F.lit("http"))
               .when(F.col("body").isNull(), F.lit("empty"))
               .when(F.col("v").isNull(), F.lit("malformed"))
               .otherwise(F.lit("ok")))
    return judged.withColumn("outcome", outcome).withColumn("late", _late()).drop("v")


OUTCOME_COLUMNS = ["response_id", "run_id", "endpoint", "attempt", "status", "outcome", "late"]


def response_outcomes(responses: DataFrame) -> DataFrame:
    """One row per distinct response with its outcome (judged where the body is read)."""
    return with_outcome(responses).select(*OUTCOME_COLUMNS).dropDuplicates(["response_id"])


def quarantined_responses(responses: DataFrame) -> DataFrame:
    """Distinct responses whose outcome is not ok, with their body and error."""
    return (with_outcome(responses).where(F.col("outcome") != "ok")
            .select(*OUTCOME_COLUMNS, "body", "error").dropDuplicates(["response_id"]))
