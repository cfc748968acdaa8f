"""Readers for the small configuration and log-line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stepgate.session import table_path

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("duration_s", T.IntegerType()),
        T.StructField("message_bytes", T.IntegerType()),
        T.StructField("n_ranks", T.IntegerType()),
        T.StructField("tiles_x", T.IntegerType()),
        T.StructField("tiles_y", T.IntegerType()),
        T.StructField("n_brokers", T.IntegerType()),
        T.StructField("n_sockets", T.IntegerType()),
        T.StructField("broker_mode", T.StringType()),
        T.StructField("window_ms", T.IntegerType()),
        T.StructField("min_gib", T.IntegerType()),
        T.StructField("max_gib", T.IntegerType()),
        T.StructField("max_loss", T.IntegerType()),
        T.StructField("limit_gib", T.IntegerType()),
        T.StructField("real_width", T.IntegerType()),
        T.StructField("n_atoms", T.IntegerType()),
    ]
)

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-run configuration sheet (one row per run)."""
    return spark.read.schema(RUNS_SCHEMA).parquet(table_path(data_dir, "runs"))


def read_log_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Text logs stored one row per line: ``path, line_no, line``."""
    if not streaming:
        return spark.read.schema(LOG_LINES_SCHEMA).parquet(path)
    from stepgate.sources.frames import stream_glob

    return spark.readStream.schema(LOG_LINES_SCHEMA).parquet(stream_glob(path))
