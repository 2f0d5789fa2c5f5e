"""Reading the project's tables from a folder of Parquet datasets.

A folder holds one dataset per table, ``<root>/<name>.parquet`` (a file or a
directory of part files). The declared schema is always given to the reader, so
no job pays for schema inference and every column has its table type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLES, nullable


def table_path(root: str, name: str) -> str:
    """Location of a table's dataset under a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one project table with its declared schema."""
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(nullable(schema))
    return reader.parquet(table_path(root, name))


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every row and column of a table, unfiltered and unordered."""
    return read_table(spark, root, name)
