"""Ordered scans that stay balanced when one key holds a large share of rows.

A running sum, running maximum, last non-null value, previous-row value or
row count over ``partitionBy(key).orderBy(order)`` puts every row of a key in
one task. ``prefix_scan`` computes the same values in two phases instead:

1. rows are cut into chunks of the ordering (``bucket``) and scanned locally
   per (key, chunk), in parallel;
2. each chunk is reduced to one summary row; an exclusive prefix over the
   summaries of a key (one row per non-empty chunk) gives what the earlier
   chunks carry into each chunk, which is joined back and combined with the
   local values.

The carried table has one row per non-empty chunk, so its size is the data
size divided by the chunk length; the planner decides at run time whether it
is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPS = ("sum", "max", "last", "lag", "count")


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    ops: dict[str, tuple[str, Column | None]],
    chunked: bool = True,
) -> DataFrame:
    """Adds one column per entry of ``ops`` (name -> (op, value)):

    * ``sum``: running sum of the value (nulls ignored; null before any value);
    * ``max``: running maximum (nulls ignored);
    * ``last``: last non-null value up to and including the row;
    * ``lag``: the value of the previous row (null for a key's first row);
    * ``count``: 1-based position of the row within its key.

    ``bucket`` must be non-decreasing along ``order`` within a key; rows tied
    on ``order`` must fall in the same bucket. With ``chunked=False`` the same
    columns come from plain windows per key: one stage instead of four, for
    inputs whose largest key is known to fit one task (see ``longest_key``).
    """
    keys, order = list(keys), list(order)
    for name, (op, _) in ops.items():
        if op not in OPS:
            raise ValueError(f"unknown scan {op!r} for {name}")
    if not chunked:
        return _plain_scan(df, keys, order, ops)
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    local, summary = [], []
    rn = F.col("_rn")
    for name, (op, value) in ops.items():
        lv = F.col(f"_l_{name}")
        if op == "sum":
            local.append(F.sum(value).over(upto).alias(f"_l_{name}"))
            summary.append(F.max_by(lv, rn).alias(f"_s_{name}"))
        elif op == "max":
            local.append(F.max(value).over(upto).alias(f"_l_{name}"))
            summary.append(F.max_by(lv, rn).alias(f"_s_{name}"))
        elif op == "last":
            local.append(F.last(value, ignorenulls=True).over(upto).alias(f"_l_{name}"))
            summary.append(F.max_by(lv, rn).alias(f"_s_{name}"))
        elif op == "lag":
            local.append(F.lag(value).over(w).alias(f"_l_{name}"))
            summary.append(F.max_by(value, rn).alias(f"_s_{name}"))
    scanned = b.select("*", F.row_number().over(w).alias("_rn"), *local)
    # The chunk summary is the last local value of each chunk: it reads the
    # window's outputs, so both branches share the window's exchange and the
    # input is computed once.
    sums = scanned.groupBy(*keys, "_bucket").agg(F.max("_rn").alias("_s_rows"), *summary)

    wb = Window.partitionBy(*keys).orderBy("_bucket")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.sum("_s_rows").over(before).alias("_c_rows")]
    for name, (op, _) in ops.items():
        s = F.col(f"_s_{name}")
        if op == "sum":
            carry_cols.append(F.sum(s).over(before).alias(f"_c_{name}"))
        elif op == "max":
            carry_cols.append(F.max(s).over(before).alias(f"_c_{name}"))
        elif op == "last":
            carry_cols.append(F.last(s, ignorenulls=True).over(before).alias(f"_c_{name}"))
        elif op == "lag":
            carry_cols.append(F.lag(s).over(wb).alias(f"_c_{name}"))
    carry = sums.select(*keys, "_bucket", *carry_cols)

    joined = scanned.join(carry, [*keys, "_bucket"])
    out = []
    for name, (op, _) in ops.items():
        lv, cv = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        if op == "sum":
            out.append(F.when(lv.isNull() & cv.isNull(), F.lit(None)).otherwise(
                F.coalesce(cv, F.lit(0)) + F.coalesce(lv, F.lit(0))).alias(name))
        elif op == "max":
            out.append(F.greatest(cv, lv).alias(name))
        elif op == "last":
            out.append(F.coalesce(lv, cv).alias(name))
        elif op == "lag":
            out.append(F.when(F.col("_rn") == 1, cv).otherwise(lv).alias(name))
        elif op == "count":
            out.append((F.coalesce(F.col("_c_rows"), F.lit(0)) + F.col("_rn")).alias(name))
    base_cols = [c for c in df.columns]
    return joined.select(*base_cols, *out)


def _plain_scan(df: DataFrame, keys, order, ops) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = []
    for name, (op, value) in ops.items():
        if op == "sum":
            cols.append(F.sum(value).over(upto).alias(name))
        elif op == "max":
            cols.append(F.max(value).over(upto).alias(name))
        elif op == "last":
            cols.append(F.last(value, ignorenulls=True).over(upto).alias(name))
        elif op == "lag":
            cols.append(F.lag(value).over(w).alias(name))
        elif op == "count":
            cols.append(F.row_number().over(w).cast("bigint").alias(name))
    return df.select("*", *cols)


SECONDS_PER_CHUNK = 3600


def second_chunks(second: Column | str = "second", seconds: int = SECONDS_PER_CHUNK) -> Column:
    """Chunk of an integer second column."""
    second = F.col(second) if isinstance(second, str) else second
    return F.floor(second / seconds)


def time_chunks(ts: Column | str, seconds: int = SECONDS_PER_CHUNK) -> Column:
    """Chunk of a timestamp column."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / (seconds * 1_000_000))
