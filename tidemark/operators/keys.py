"""Checking keys of rows before they are written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def with_key_faults(rows: DataFrame, table: DataFrame, key: str = "id") -> DataFrame:
    """``rows`` with the flags ``key_null``, ``key_repeated`` (another row has it) and ``key_taken`` (in ``table``).

    The table's keys are first reduced to those between the smallest and largest new one, which the scan does, and to
    those among the new ones. For a small insert that is a broadcast, and no key of the table is shuffled.
    """
    counted = materialize(rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")))
    low, high = counted.agg(F.min("_key"), F.max("_key")).first()
    near = table.where(F.col(key).between(F.lit(low), F.lit(high))).select(F.col(key).alias("_key"))
    taken = near.join(counted.select("_key"), "_key", "left_semi").distinct().withColumn("_taken", F.lit(True))
    keys = counted.join(taken, "_key", "left")
    return (rows.join(keys, F.col(key) == F.col("_key"), "left")
            .select(*rows.columns, F.col(key).isNull().alias("key_null"),
                    F.coalesce(F.col("_n") > 1, F.lit(False)).alias("key_repeated"),
                    F.coalesce("_taken", F.lit(False)).alias("key_taken")))
