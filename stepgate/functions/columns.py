"""Column expressions that stay inside the JVM (whole-stage code generation).

Header fields of frames are read with ``hex``/``conv``, so filters and rejects on
them never leave the JVM; only payload decoding runs in Arrow tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_BINS = 10


def le_int32(frame: Column | str, offset: int) -> Column:
    """Little-endian signed i32 at byte ``offset`` of a binary column (null if short)."""
    frame = F.col(frame) if isinstance(frame, str) else frame
    h = F.hex(F.substring(frame, offset + 1, 4))
    swapped = F.concat(F.substring(h, 7, 2), F.substring(h, 5, 2), F.substring(h, 3, 2), F.substring(h, 1, 2))
    u = F.conv(swapped, 16, 10).cast("bigint")
    signed = F.when(u >= F.lit(2**31), u - F.lit(2**32)).otherwise(u)
    return F.when(F.length(frame) >= offset + 4, signed.cast("int"))


def modulo_bin(value: Column | str, bins: int = NUM_BINS) -> Column:
    """Bin of a value: remainder on division by ``bins`` keeping the value's sign,
    truncated toward zero, then taken non-negative; NaN and infinities give 0.

    -0.5 -> 0, -1.5 -> 9, -10.2 -> 0, 9.99 -> 9, 23.7 -> 3, 3e10 -> 0.
    """
    value = F.col(value) if isinstance(value, str) else value
    rem = value.cast("double") % F.lit(float(bins))
    truncated =F.when(F.isnan(rem) | rem.isNull(), F.lit(0)).otherwise(
        F.when(rem < 0, F.ceil(rem)).otherwise(F.floor(rem)).cast("int")
    )
    return F.pmod(truncated, F.lit(bins)).cast("int")


def bin_counts_of_array(values: Column | str, bins: int = NUM_BINS) -> Column:
    """Ten (``bins``) counts of the elements of a numeric array, by ``modulo_bin``."""
    values = F.col(values) if isinstance(values, str) else values
    binned = F.transform(values, lambda v: modulo_bin(v, bins))
    return F.transform(
        F.sequence(F.lit(0), F.lit(bins - 1)),
        lambda b: F.size(F.filter(binned, lambda x: x == b)).cast("bigint"),
    )


def array_count(values: Column | str) -> Column:
    """Number of elements of an array, as bigint."""
    values = F.col(values) if isinstance(values, str) else values
    return F.size(values).cast("bigint")


def array_total(values: Column | str) -> Column:
    """Left-to-right double sum of a float array (NaN propagates)."""
    values = F.col(values) if isinstance(values, str) else values
    return F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))


def sum_arrays(column: str, size: int = NUM_BINS) -> Column:
    """Aggregate: element-wise sum of fixed-size bigint arrays."""
    return F.array(*[F.sum(F.col(column)[i]) for i in range(size)])


def gate_sizes(runs: DataFrame) -> DataFrame:
    """Per run, the tile side and expected counts derived from the message budget.

    side = floor(sqrt((message_bytes - 8) div 4)), per_rank = side squared,
    per_step = per_rank x n_ranks, payload_bytes = 4 x per_rank and
    frame_bytes = payload_bytes + 8. Budgets 264, 10000 and 30000 give 64, 2401
    and 7396 cells per rank.
    """
    cells = F.floor((F.col("message_bytes") - 8) / 4).cast("bigint")
    approx = F.floor(F.sqrt(cells.cast("double"))).cast("bigint")
    # Correct a floating-point square root that lands one off near large squares.
    side = (
        F.when(approx * approx > cells, approx - 1)
        .when((approx + 1) * (approx + 1) <= cells, approx + 1)
        .otherwise(approx)
    )
    side = F.when(cells >= 0, side)
    per_rank = side * side
    return runs.select(
        "run_id",
        side.cast("int").alias("side"),
        per_rank.alias("per_rank"),
        (per_rank * F.col("n_ranks").cast("bigint")).alias("per_step"),
        (per_rank * 4).alias("payload_bytes"),
        (per_rank * 4 + 8).alias("frame_bytes"),
    )


def with_array_totals(df: DataFrame, column: str = "values") -> DataFrame:
    """Adds ``n`` (array length) and ``total`` (left-to-right double sum)."""
    return df.withColumn("n", array_count(column)).withColumn("total", array_total(column))


def with_modulo_bin(df: DataFrame, column: str, bins: int = NUM_BINS, name: str = "bin") -> DataFrame:
    """Adds the bin of a numeric column (see ``modulo_bin``)."""
    return df.withColumn(name, modulo_bin(column, bins))
