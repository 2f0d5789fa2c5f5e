"""A user's SQL statements, each under its own time limit."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ..sources.sql import StatementTimeout, run_sql_within
from .prices import PETS_BORN_STATEMENT, PETS_BORN_VALUES

_OUTCOME = "name string, limit_ms long, outcome string, rows long"


@dataclass(frozen=True)
class Statement:
    name: str
    sql: str
    values: Mapping[str, Any] | Sequence[Any] = field(default_factory=dict)
    limit_ms: int = 3000


#: Counts all combinations of five coin prices. Every row has the same join key, so it goes on for ages.
RUNAWAY = """
SELECT /*+ MERGE(b, c, d, e) */ count(*) AS combinations
FROM crypto_price a JOIN crypto_price b ON a.id % 1 = b.id % 1 JOIN crypto_price c ON a.id % 1 = c.id % 1
JOIN crypto_price d ON a.id % 1 = d.id % 1 JOIN crypto_price e ON a.id % 1 = e.id % 1
"""

DEFAULT_STATEMENTS = (
    Statement("pets_born", PETS_BORN_STATEMENT, PETS_BORN_VALUES, 600_000),
    Statement("runaway", RUNAWAY),
)


def run_statements_with_limit(spark: SparkSession, root: str, statements: Sequence[Statement] = DEFAULT_STATEMENTS) -> DataFrame:
    """``name, limit_ms, outcome, rows`` of every statement, run one after the other.

    ``outcome`` is ``done``, with the number of rows returned, or ``timed_out``, with null. A statement that reaches
    its limit is stopped and its error logged; the others still answer. Any other error ends the job.
    """
    outcomes = []
    for one in statements:
        try:
            rows = run_sql_within(spark, root, one.sql, one.values, one.limit_ms, one.name).count()
            outcomes.append((one.name, one.limit_ms, "done", rows))
        except StatementTimeout as error:
            logging.getLogger(__name__).warning("%s", error)
            outcomes.append((one.name, one.limit_ms, "timed_out", None))
    return spark.createDataFrame(outcomes, _OUTCOME)
