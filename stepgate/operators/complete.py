"""Count-gated aggregation: release a group only when it holds exactly its
expected count.

This is the central rule of step-gated analytics: a tile (or step) result is
only meaningful when every cell of it has arrived, and a group that is short
or over-full (a repeated frame) must not pass. Equality, never ``>=``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_when_complete(
    df: DataFrame,
    keys: Sequence[str],
    count: Column,
    sums: dict[str, Column],
    expected: str,
    gates: DataFrame | None = None,
    join_on: Sequence[str] = ("run_id",),
) -> DataFrame:
    """Adds up a group's count and additive columns and keeps the group only if
    its count equals ``expected``.

    ``expected`` names a column, either of ``df`` (carried in the data, like a
    particle step's ``n_global``: it must then be one of ``keys``) or of
    ``gates``, a small per-run table joined after the aggregation. The join
    runs on already-reduced rows, so whichever strategy the planner picks for
    it, it never touches raw input.
    """
    agg = df.groupBy(*keys).agg(count.alias("n"), *[c.alias(name) for name, c in sums.items()])
    if gates is not None:
        agg = agg.join(gates, list(join_on))
    return complete_groups(agg, expected)


def complete_groups(df: DataFrame, expected: str) -> DataFrame:
    """Groups whose count ``n`` equals the expected count exactly."""
    return df.filter(F.col("n") == F.col(expected))


def incomplete_groups(df: DataFrame, expected: str) -> DataFrame:
    """The complement: short and over-full groups, with a status."""
    return df.filter(F.col("n") != F.col(expected)).withColumn(
        "status", F.when(F.col("n") < F.col(expected), "short").otherwise("overfull")
    )
