"""Arrival counts over wall-clock time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_per_second(
    events: DataFrame,
    time_col: str,
    keys: Sequence[str],
    weights: dict[str, Column] | None = None,
) -> DataFrame:
    """Events per key and whole second, with every idle second between a key's
    first and last event shown as 0.

    ``weights`` names extra sums (e.g. bytes). Events are first reduced to one
    row per busy second; each busy row then fills the idle seconds up to the
    next busy one of its key, found with ``lead``: the window holds one row
    per busy second of one key, however many events arrived. A gap is cut into
    hours first and each hour into seconds, so a gap of years makes no long array.
    """
    weights = weights or {}
    keys = list(keys)
    second = F.date_trunc("second", F.col(time_col)).alias("second")
    busy = events.select(*keys, second, *[c.alias(n) for n, c in weights.items()]).groupBy(*keys, "second").agg(
        F.count("*").alias("n"), *[F.sum(n).alias(n) for n in weights]
    )
    w = Window.partitionBy(*keys).orderBy("second")
    until = F.coalesce(F.lead("second").over(w) - F.expr("INTERVAL 1 SECOND"), F.col("second"))
    hours = busy.withColumn("until", until).withColumn(
        "hour", F.explode(F.sequence("second", "until", F.expr("INTERVAL 1 HOUR")))
    )
    hour_end = F.least("until", F.col("hour") + F.expr("INTERVAL 3599 SECONDS"))
    filled = hours.withColumn("at", F.explode(F.sequence("hour", hour_end, F.expr("INTERVAL 1 SECOND"))))
    here = F.col("at") == F.col("second")
    return filled.select(
        *keys,
        F.col("at").alias("second"),
        F.when(here, F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("n"),
        *[F.when(here, F.col(n)).otherwise(F.lit(0)).cast("bigint").alias(n) for n in weights],
    )
