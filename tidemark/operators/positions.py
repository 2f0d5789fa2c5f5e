"""Gap-free row numbers over a total order, without a single-task window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into one
task, and ``row_number() OVER (PARTITION BY day ...)`` moves a whole hot day into
one task. Instead the rows are range-partitioned on the full order (balanced by
sampling, whatever the key skew), sorted within each partition and checkpointed,
so partition contents are fixed. Each row's place inside its partition comes
from ``monotonically_increasing_id`` (partition index in the upper bits, local
index in the lower 33 bits). A small table of per-partition (and per-group)
counts then gives every partition its starting offset.

The only data brought together is that small table: one row per partition and
group boundary, never a group's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_LOCAL_BITS = 33


def _sort_col(c: Column | str) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def with_positions(df: DataFrame, order_by: Sequence[Column | str], *,
                   partition_by: Sequence[str] = (), name: str = "position",
                   start: int | Column = 0) -> DataFrame:
    """Add ``name`` = ``start`` + the row's 1-based place in the order.

    With ``partition_by`` the numbering restarts at ``start`` + 1 in every group,
    as ``row_number() OVER (PARTITION BY ... ORDER BY ...)`` would number it.
    The order should be total (end with a unique key) for a reproducible result.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    groups = list(partition_by)
    order = [F.col(g).asc_nulls_last() for g in groups] + [_sort_col(c) for c in order_by]

    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    tagged = (ordered.withColumn("_mid", mid)
              .withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
              .drop("_mid"))

    keys = ["_pid"] + groups
    spans = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    # Rows of the same group (or of all rows, without groups) in earlier partitions.
    w = Window.partitionBy(*groups).orderBy("_pid") if groups else Window.orderBy("_pid")
    spans = spans.withColumn(
        "_before", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    spans = spans.select(*keys, F.coalesce("_before", F.lit(0)).alias("_before"), "_first")
    # Without groups there is one row per partition, which is safe to broadcast.

    begin = start if isinstance(start, Column) else F.lit(start)
    spans = spans.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_before", "_first")
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    joined = tagged.join(F.broadcast(spans) if not groups else spans, on=same, how="inner").drop(*[f"_k{i}" for i in range(len(keys))])
    pos = begin + F.col("_before") + (F.col("_local") - F.col("_first")) + 1
    return joined.withColumn(name, pos.cast("long")).drop("_pid", "_local", "_before", "_first")


def with_serial_ids(df: DataFrame, order_by: Sequence[Column | str], start: int | Column,
                    name: str = "id") -> DataFrame:
    """Give new rows ids ``start + 1 ... start + n`` increasing in ``order_by``.

    ``start`` is normally the target table's current largest id (0 when empty).
    The result does not depend on how ``df`` is partitioned.
    """
    return with_positions(df, order_by, name=name, start=start)


def current_max_id(table: DataFrame, key: str) -> int:
    """Largest key in a table, 0 when it is empty (one scalar comes back to the driver)."""
    value = table.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0
