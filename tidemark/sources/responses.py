"""Landed HTTP responses: each run's answer per endpoint.

A replayed landing repeats a whole row, so rows sharing a ``response_id`` are
copies. A run's *answer* for an endpoint is its row with status 200 and a body,
from the highest attempt, ties by smallest ``response_id``.

Bodies are parsed where they are read, before answers are picked, so only small
parsed values cross the shuffle. Runs are tiny groups (a few attempts and
replays), and Spark picks within each task before it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import with_json

OK_STATUS = 200


def answer_candidates(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Rows of the endpoints with status 200 and a body."""
    return responses.where(F.col("endpoint").isin(*endpoints) & (F.col("status") == OK_STATUS) & F.col("body").isNotNull())


def answers(responses: DataFrame, endpoint: str, *payload: Column) -> DataFrame:
    """Each run's answer for ``endpoint``: run_id, response_id, attempt, requested_at and the payload, columns over ``v``."""
    cand = with_json(answer_candidates(responses, endpoint)).select("run_id", "response_id", "attempt", "requested_at", *payload)
    w = Window.partitionBy("run_id").orderBy(F.col("attempt").desc(), F.col("response_id").asc())
    return cand.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1).drop("_rk")


def answers_by_run(responses: DataFrame, payloads: Mapping[str, Column]) -> DataFrame:
    """All endpoints' answers of each run side by side, from one scan and one aggregate.

    One row per run with a row of any endpoint in ``payloads``, whatever its status. Each endpoint is a struct column of
    ``polled_at`` and ``value``, its payload over ``v``; null when the run has no answer for it.
    """
    asked = responses.where(F.col("endpoint").isin(*payloads))
    answered = (F.col("status") == OK_STATUS) & F.col("body").isNotNull()
    rows = with_json(asked.withColumn("answered", answered).withColumn("body", F.when(F.col("answered"), F.col("body"))))
    parsed = rows.select("run_id", F.struct("attempt", (-F.col("response_id")).alias("earliest")).alias("place"), *[
        F.when(F.col("answered") & (F.col("endpoint") == endpoint),
               F.struct(F.col("requested_at").alias("polled_at"), payload.alias("value"))).alias(endpoint)
        for endpoint, payload in payloads.items()])
    return parsed.groupBy("run_id").agg(*[
        F.max_by(endpoint, F.when(F.col(endpoint).isNotNull(), F.col("place"))).alias(endpoint) for endpoint in payloads])
