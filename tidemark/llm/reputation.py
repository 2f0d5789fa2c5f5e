"""Failure rates of hosts, shrunk towards what is usual, so that a few pages don't condemn a host.

A group with ``n`` rows, ``f`` of them failed, gets the beta prior ``strength * (mean, 1 - mean)``. The
strength follows from how far the groups' rates spread beyond what chance explains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WEAKEST, _STRONGEST = 2.0, 1000.0


def prior_strength(groups: DataFrame) -> float:
    """Strength of the beta prior that fits the rates of ``groups`` (``n, failed``), by moments."""
    total = groups.agg(F.sum("n").alias("n"), F.sum("failed").alias("f"), F.count(F.lit(1)).alias("k")).first()
    if not total.n or not 0 < total.f < total.n or total.k < 2:
        return _STRONGEST
    mean = total.f / total.n
    spread = groups.agg((F.sum(F.col("n") * F.pow(F.col("failed") / F.col("n") - mean, 2)) / total.n).alias("s")).first().s
    chance = mean * (1 - mean) * total.k / total.n  # what sampling alone would give
    beyond = max(spread - chance, 1e-9)
    return min(_STRONGEST, max(_WEAKEST, mean * (1 - mean) / beyond - 1))


def posterior(failed: Column, n: Column, mean: Column, strength: float) -> tuple[Column, Column]:
    """Mean and standard deviation of a group's failure rate."""
    a, b = failed + strength * mean, n - failed + strength * (1 - mean)
    rate = a / (a + b)
    return rate, F.sqrt(rate * (1 - rate) / (a + b + 1))
