"""Running a user's SQL statement with bound values over the project's tables."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ..session import materialize
from .tables import read_table

SQL_TABLES = ("pet", "intern_attendance", "gold_price", "crypto_price")
_RETRY_SECONDS = 0.2
#: Joins read more matches of a row than this from a buffer that notices when its task is cancelled.
_JOIN_BUFFER = 64
_JOIN_BUFFERS = ("spark.sql.sortMergeJoinExec.buffer.in.memory.threshold", "spark.sql.cartesianProductExec.buffer.in.memory.threshold")


class StatementTimeout(TimeoutError):
    """A statement reached its time limit and was stopped."""


def register_tables(spark: SparkSession, root: str, names: Sequence[str] = SQL_TABLES) -> None:
    """Expose the tables under ``root`` as temporary views named after them."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, root: str, statement: str,
            args: Mapping[str, Any] | Sequence[Any] | None = None) -> DataFrame:
    """Run one statement with ``:name`` (mapping) or ``?`` (sequence) markers bound to ``args``.

    Values are bound, never pasted into the text, so they cannot change the statement.
    """
    register_tables(spark, root)
    return spark.sql(statement, args=args)


def run_sql_within(spark: SparkSession, root: str, statement: str, args: Mapping[str, Any] | Sequence[Any] | None = None,
                   limit_ms: int = 3000, name: str = "statement") -> DataFrame:
    """The whole result of ``run_sql``, or StatementTimeout if it takes longer than ``limit_ms``.

    The result is computed within the limit and stored, so reading it needs no more of the statement's work. At the
    limit all of its jobs are cancelled. A runaway join by sorted keys stops at once; one with a broadcast table is one
    long loop that doesn't notice, but on a cluster ``spark.task.reaper.enabled`` ends its executor.
    """
    context, tag = spark.sparkContext, f"sql-{uuid.uuid4().hex}"
    finished, late = threading.Event(), threading.Event()

    def watch():
        # Cancelling reaches only jobs that run at the moment, and a statement can start several.
        wait = limit_ms / 1000
        while not finished.wait(wait):
            late.set()
            context.cancelJobsWithTag(tag)
            wait = _RETRY_SECONDS

    watcher = threading.Thread(target=watch, name=tag, daemon=True)
    before = {setting: spark.conf.get(setting) for setting in _JOIN_BUFFERS}
    context.addJobTag(tag)
    watcher.start()
    try:
        for setting in _JOIN_BUFFERS:
            spark.conf.set(setting, _JOIN_BUFFER)
        result = materialize(run_sql(spark, root, statement, args))
    except Exception as error:
        if late.is_set():
            raise StatementTimeout(f"{name} was stopped at its limit of {limit_ms} ms") from error
        raise
    finally:
        finished.set()
        for setting, value in before.items():
            spark.conf.set(setting, value)
        context.removeJobTag(tag)
        watcher.join()
    if late.is_set():
        raise StatementTimeout(f"{name} was stopped at its limit of {limit_ms} ms")
    return result
