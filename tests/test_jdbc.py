"""Reading and writing a database; an embedded one in memory stands in for it."""

import datetime as dt
import uuid

from tidemark.plans.prices import jdbc_price_tables


def test_all_tables_are_copied(spark, sf001):
    counts = {r.table_name: (r.rows_written, r.rows_read) for r in jdbc_price_tables(spark, sf001).collect()}
    tables = {name: spark.read.parquet(f"{sf001}/{name}.parquet").count() for name in ("gold_price", "crypto_price", "intern_attendance")}
    assert counts == {name: (n, n) for name, n in tables.items()}
