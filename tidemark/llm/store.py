"""Intermediate results as tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import scratch_path

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Compute once, write to the shared folder and go on from there.

    A written table survives lost executors, and Spark plans later joins by its real size. After many
    joins in a loop, the size that a checkpoint inherits from its plan would be meaninglessly large.
    The computation's shuffle files go once the table is written, so a job of many steps needs the
    disk of its largest step and not of all together.
    """
    spark = df.sparkSession
    path, before = scratch_path(spark, "stage"), spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
