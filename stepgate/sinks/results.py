"""Result sinks: binary result frames, CSV result files and text reports.

Result frames are what a downstream consumer reads:

* mean result, 16 bytes: ``rank:i32, step:i32, value:f32`` and four zero bytes;
* histogram result: ``rank:i32, step:i32``, then per bin ``bin:f32, percent:f32``,
  each percentage in its own slot.

All numbers little-endian; doubles are rounded to the nearest float.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepgate.functions.codec import NUM_BINS


def _binary_array(buf: np.ndarray, width: int) -> pa.Array:
    rows = len(buf) // width if width else 0
    offsets = (np.arange(rows + 1, dtype=np.int32) * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(buf.tobytes())])


def _encode_mean_batches(batches, keep, rank, step, value):
    for b in batches:
        n = b.num_rows
        rec = np.zeros(n, dtype=[("rank", "<i4"), ("step", "<i4"), ("value", "<f4"), ("pad", "<i4")])
        rec["rank"] = b.column(rank).to_numpy(zero_copy_only=False)
        rec["step"] = b.column(step).to_numpy(zero_copy_only=False)
        v = b.column(value).to_numpy(zero_copy_only=False).astype(np.float64)
        # Any NaN is written as the canonical quiet NaN (bytes 00 00 c0 7f).
        rec["value"] = np.where(np.isnan(v), np.float32(np.nan), v.astype(np.float32))
        cols = [b.column(k) for k in keep] + [_binary_array(rec.view(np.uint8), 16)]
        yield pa.RecordBatch.from_arrays(cols, names=keep + ["frame"])


def encode_means(df: DataFrame, keep=("run_id",), rank="rank", step="step", value="mean") -> DataFrame:
    """Packs ``(rank, step, value)`` rows into 16-byte result frames; the value is
    the mean, or any other scalar such as an atom's species."""
    keep = list(keep)
    schema = T.StructType([df.schema[k] for k in keep] + [T.StructField("frame", T.BinaryType())])
    src = df.select(*keep, F.col(rank).cast("int").alias("_rank"), F.col(step).cast("int").alias("_step"),
                    F.col(value).cast("double").alias("_value"))
    fn = functools.partial(_encode_mean_batches, keep=keep, rank="_rank", step="_step", value="_value")
    return src.mapInArrow(fn, schema)


def _encode_hist_batches(batches, keep, bins):
    width = 8 + 8 * bins
    for b in batches:
        n = b.num_rows
        rec = np.zeros(n, dtype=[("rank", "<i4"), ("step", "<i4"), ("slots", "<f4", (bins, 2))])
        rec["rank"] = b.column("_rank").to_numpy(zero_copy_only=False)
        rec["step"] = b.column("_step").to_numpy(zero_copy_only=False)
        pct = b.column("_percent")
        flat = pct.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, bins) if n else np.zeros((0, bins))
        rec["slots"][:, :, 0] = np.arange(bins, dtype=np.float32)
        rec["slots"][:, :, 1] = flat.astype(np.float32)
        cols = [b.column(k) for k in keep] + [_binary_array(rec.view(np.uint8), width)]
        yield pa.RecordBatch.from_arrays(cols, names=keep + ["frame"])


def encode_histograms(hist: DataFrame, keys=("run_id", "rank", "step"), bins: int = NUM_BINS) -> DataFrame:
    """Packs ``(keys, bin, percent)`` histogram rows, one histogram per key,
    into one result frame per histogram, ordered by bin."""
    keys = list(keys)
    grouped = hist.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("bin", "percent"))).alias("h"))
    return pack_histograms(grouped.withColumn("percents", F.transform("h", lambda s: s["percent"])), bins)


def pack_histograms(df: DataFrame, bins: int = NUM_BINS) -> DataFrame:
    """Packs rows of ``run_id, rank, step, percents`` (one array of ``bins``
    percentages per row) into result frames, each percentage in its own slot."""
    src = df.select(
        "run_id",
        F.col("rank").cast("int").alias("_rank"),
        F.col("step").cast("int").alias("_step"),
        F.transform("percents", lambda x: x.cast("double")).alias("_percent"),
    )
    schema = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("frame", T.BinaryType())])
    fn = functools.partial(_encode_hist_batches, keep=["run_id"], bins=bins)
    return src.mapInArrow(fn, schema)


def write_mean_csv(means: DataFrame, path: str, columns=("rank", "step", "mean")) -> None:
    """Writes result rows as CSV, one folder per run (``run_id=<run>``), with a
    header, comma separator and doubled quotes; doubles are written with
    enough digits to read back unchanged."""
    out = means.select("run_id", *[F.col(c) for c in columns])
    (
        out.write.mode("error")
        .option("header", "true")
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .partitionBy("run_id")
        .csv(path)
    )


def read_mean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads result CSV folders back; the run id comes from the folder name."""
    schema = "rank int, step int, mean double, run_id string"
    reader = spark.read.schema(schema).option("header", "true").option("escape", '"')
    reader = reader.option("positiveInf", "Infinity").option("negativeInf", "-Infinity")
    return reader.csv(path).select(
        "run_id", "rank", "step", "mean"
    )


def report_lines(results: DataFrame, kind: str) -> DataFrame:
    """Renders results as text lines, one per row, keyed by step.

    ``mean``: ``step=<s> rank=<r> n=<n> mean=<m>``; ``histogram``:
    ``step=<s> rank=<r> bins=<b0>,<b1>,...``; ``particle``:
    ``step=<s> n=<n> lag_r1=<..> msd=<..>``.
    """
    rank = F.coalesce(F.col("rank").cast("string"), F.lit("*")) if "rank" in results.columns else F.lit("*")
    if kind == "mean":
        line = F.format_string("step=%d rank=%s n=%d mean=%.6f", "step", rank, "n", "mean")
    elif kind == "histogram":
        line = F.format_string(
            "step=%d rank=%s bins=%s", F.col("step"), rank, F.array_join(F.transform("counts", lambda c: c.cast("string")), ",")
        )
    elif kind == "particle":
        line = F.format_string(
            "step=%d n=%d lag_r1=%.6f msd=%.6f", "step", "n", "lag_product_r1", "msd"
        )
    else:
        raise ValueError(f"unknown report kind {kind!r}")
    return results.select("run_id", "step", F.lit(kind).alias("kind"), line.alias("line"))
