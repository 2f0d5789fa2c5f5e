"""Writing tables: create-if-absent, append, and new snapshots.

A table is a Parquet dataset at ``<root>/<name>.parquet``. Appends add part
files; rewrites go to a new snapshot location and never replace files in place,
so a reader of the old snapshot is never disturbed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ..operators.positions import current_max_id, with_serial_ids
from ..schemas import TABLES, nullable
from ..session import materialize
from ..sources.tables import table_path

__all__ = ["table_exists", "create_table", "append_rows", "write_by_day", "insert_given_rows", "write_snapshot", "materialize"]


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet dataset can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty table with ``schema`` unless one exists; returns True if created.

    Existing rows are kept.
    """
    if table_exists(spark, path):
        return False
    spark.createDataFrame([], nullable(schema)).write.mode("append").parquet(path)
    return True


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a table (new part files; existing files untouched), split by day if the table is."""
    if table_exists(df.sparkSession, path) and "day" in df.sparkSession.read.parquet(path).columns and "day" not in df.columns:
        write_by_day(df, path)
    else:
        df.write.mode("append").parquet(path)


def write_by_day(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write rows into one folder per day of ``created_at``; rows without one get a folder of their own.

    Rows of a day go to one task, or to several if they are many, so a write adds few files to each day. With
    ``replace``, the days that get rows lose the ones they had; all other days stay as they are.
    """
    days = df.withColumn("day", F.col("created_at").cast("date")).hint("rebalance", "day")
    mode = "overwrite" if replace else "append"
    days.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write a full snapshot to a new location and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _whole_rows(given: DataFrame, schema: T.StructType, last: int, now: dt.datetime) -> DataFrame:
    """Given rows with all columns of the table, checked and without a driver's part in them."""
    key = schema.names[0]
    if unknown := set(given.columns) - set(schema.names):
        raise ValueError(f"there is no column {', '.join(sorted(unknown))}")
    rows = given if key in given.columns else with_serial_ids(given, given.columns, last, key)
    if "created_at" in schema.names and "created_at" not in given.columns:
        rows = rows.withColumn("created_at", F.lit(now).cast("timestamp_ntz"))
    rows = materialize(rows.select([(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                                    for f in schema.fields]))
    needed = [f.name for f in schema.fields if not f.nullable]
    missing = rows.agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in needed)).first().asDict() if needed else {}
    if any(missing.values()):
        raise ValueError(f"a value is needed for {', '.join(c for c, n in missing.items() if n)}")
    return rows


def insert_given_rows(spark: SparkSession, root: str, table: str, rows: Sequence[Mapping] | DataFrame) -> DataFrame:
    """Append rows given for some of a table's columns; the others take their defaults.

    A few rows may be given as mappings, any number as a DataFrame. As those of a DataFrame have no order,
    their new keys follow the order of their values.

    An omitted key (the table's first column) continues after the largest one in the order given, an omitted
    ``created_at`` is the time of the insert, anything else is null. An unknown column, or a null where the
    table allows none, raises ValueError before anything is written. Returns the appended rows.
    """
    schema, path = TABLES[table], table_path(root, table)
    create_table(spark, path, schema)
    key, now = schema.names[0], dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    last = current_max_id(spark.read.parquet(path), key)
    if isinstance(rows, DataFrame):
        new = _whole_rows(rows, schema, last, now)
        append_rows(new, path)
        return new
    whole = [{key: last + i, **({"created_at": now} if "created_at" in schema.names else {}), **row}
             for i, row in enumerate(rows, 1)]
    for row in whole:
        if unknown := set(row) - set(schema.names):
            raise ValueError(f"{table} has no column {', '.join(sorted(unknown))}")
        if missing := [f.name for f in schema.fields if not f.nullable and row.get(f.name) is None]:
            raise ValueError(f"{table} needs a value for {', '.join(missing)}")
    new = spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in whole], nullable(schema))
    append_rows(new, path)
    return new
