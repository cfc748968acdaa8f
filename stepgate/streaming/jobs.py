"""Streaming jobs over arriving frames and log lines.

Every job reads its input with a file stream source and a fixed schema, keeps
its state in checkpointed Structured Streaming state, and appends results to
Parquet tables (exactly once, through the file sink's log). A job's folders
(outputs, checkpoints, metrics and its control input) live below one folder
that the job owns.

End of input: besides its data source, a stateful job reads a control folder
of its own, with the frame schema. ``StreamRun.end_input`` writes one
end-of-stream marker there (a 0-byte frame, as producers send at the end of a
stream) stamped far in the future; it carries no data but moves the
watermark past every open group, so their timeouts fire and the attempts
still open are reported.
"""

from __future__ import annotations

import datetime
import functools
import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from stepgate.functions import codec
from stepgate.functions.columns import array_count, array_total, bin_counts_of_array, gate_sizes
from stepgate.sources import frames as fr
from stepgate.streaming.state import ALL_RANKS, SEEN_SECONDS, gated_attempts

END_OF_INPUT = datetime.datetime(2200, 1, 1)
#: Rows and state rows that Spark exchanges with Python at a time. A state row may take
#: 250 KB, and a task holds a whole batch of them several times over.
BATCH_ROWS = 250
#: State partitions of a query are at most two per core, but so many are always allowed. Spark
#: never merges them, and each micro-batch pays for every one, with or without rows.
STATE_PARTITIONS = 24
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


class StreamRun:
    """Folders and queries of one run of a streaming job."""

    def __init__(self, spark: SparkSession, folder: str, trigger_seconds: float | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.trigger_seconds = trigger_seconds
        self.control = f"{self.folder}/control"
        self._make_folder(self.control)

    def _make_folder(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).mkdirs(path)

    def output(self, name: str) -> str:
        return f"{self.folder}/out/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.folder}/checkpoints/{name}"

    def query_name(self, name: str) -> str:
        return f"{os.path.basename(self.folder)}-{name}".replace("-", "_")

    # -- sources -------------------------------------------------------------

    def frames(self, paths: str | Sequence[str], max_files_per_trigger: int | None = None, with_control: bool = True) -> DataFrame:
        """Arriving frames of one or more sources, with the event-time watermark on ``received_at``.

        Files may be picked up out of ``received_at`` order; see ``streaming.state``
        for how far behind a frame may be.
        """
        paths = [paths] if isinstance(paths, str) else paths
        data = fr.merge_sources(fr.read_frames(self.spark, p, streaming=True, max_files_per_trigger=max_files_per_trigger) for p in paths)
        if with_control:
            control = (
                self.spark.readStream.schema(fr.FRAME_SCHEMA).option("maxFilesPerTrigger", "1").parquet(self.control)
            )
            data = data.unionByName(control)
        return data.withWatermark("received_at", f"{SEEN_SECONDS} seconds")

    def follow(self, name: str, schema: T.StructType) -> DataFrame:
        """The rows that another query of this run appends to its table, as a stream."""
        self._make_folder(self.output(name))
        return self.spark.readStream.schema(schema).parquet(self.output(name))

    def end_input(self) -> None:
        """Writes the end-of-stream markers that close every open group.

        The control source reads one file per micro-batch: the first marker
        moves the watermark past every group, the second gives the batch in
        which their timeouts fire. The first may come in the batch of the last
        frames, as a batch moves the watermark only when it ends.
        """
        values = {"received_at": F.lit(END_OF_INPUT), "frame": F.expr("X''")}
        marker = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fr.FRAME_SCHEMA]
        self.spark.range(0, 2, numPartitions=2).select(*marker).write.mode("append").parquet(self.control)  # a file each

    # -- sinks ---------------------------------------------------------------

    def start(
        self,
        df: DataFrame,
        name: str,
        available_now: bool = True,
        replace: bool = False,
        foreach_batch: Callable | None = None,
    ) -> StreamingQuery:
        """Starts a query that appends to the table ``name``.

        With ``replace`` rows are new versions of earlier ones: each micro-batch is
        written under its batch id, and again under the same one on replay.
        """
        writer = df.writeStream.option("checkpointLocation", self.checkpoint(name)).queryName(self.query_name(name))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif self.trigger_seconds:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds} seconds")
        if replace:
            target = self.output(name)

            def foreach_batch(batch: DataFrame, batch_id: int) -> None:
                batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

        if foreach_batch is not None:
            writer = writer.foreachBatch(foreach_batch)
        else:
            writer = writer.format("parquet").outputMode("append").option("path", self.output(name))
        before = {name: self.spark.conf.get(name) for name in (_BATCH_CONF, _PARTITIONS_CONF)}
        if not 0 < int(before[_BATCH_CONF]) <= BATCH_ROWS:
            self.spark.conf.set(_BATCH_CONF, BATCH_ROWS)  # a query keeps the settings that it starts with
        most = max(STATE_PARTITIONS, 2 * self.spark.sparkContext.defaultParallelism)
        self.spark.conf.set(_PARTITIONS_CONF, min(int(before[_PARTITIONS_CONF]), most))
        try:
            return writer.start()
        finally:
            for name, value in before.items():
                self.spark.conf.set(name, value)

    def run(self, queries: Sequence[StreamingQuery]) -> None:
        """Waits for queries started with ``available_now``."""
        for q in queries:
            q.awaitTermination()
            exc = q.exception()
            if exc is not None:
                raise RuntimeError(f"streaming query {q.name} failed: {exc}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.output(name))


class BatchLog(StreamingQueryListener):
    """Writes a text log line for each finished micro-batch of one query.

    The format is that of the consumers' batch logs: a header, then batch time in
    epoch ms, records, processing and scheduling delay. A file is written anew with
    each line until it holds ``LINES``; files are named by their first batch.
    """

    HEADER = "batchTime;numRecords;processingDelay;schedulingDelay;"
    LINES = 500

    def __init__(self, spark: SparkSession, folder: str, query: str):
        self.spark, self.folder, self.query = spark, folder, query
        self.lines: list[str] = []
        self.file, self.last = "", -1
        spark.streams.addListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        if p.name != self.query or p.batchId == self.last or "addBatch" not in p.durationMs:
            return
        if not self.file or len(self.lines) > self.LINES:
            self.lines, self.file = [self.HEADER], f"{self.folder}/batches-{p.batchId:010d}.csv"
        started = pd.Timestamp(p.timestamp).value // 1_000_000
        processing = int(p.durationMs["addBatch"])
        scheduling = max(int(p.durationMs.get("triggerExecution", processing)) - processing, 0)
        self.lines.append(f"{started};{p.numInputRows};{processing};{scheduling}")
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.file)
        out = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(path, True)
        out.write(bytearray("\n".join(self.lines) + "\n", "ascii"))
        out.close()
        self.last = p.batchId

    def close(self) -> None:
        """Stops logging, after the events that are still on their way."""
        self.spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(600_000)
        self.spark.streams.removeListener(self)


def read_batch_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a ``BatchLog`` as ``path, line_no, line``, as log readers take them."""
    lines = spark.read.text(f"{folder}/log", wholetext=True).select(F.col("_metadata.file_path").alias("path"), F.split("value", "\n").alias("lines"))
    return lines.select("path", F.posexplode("lines").alias("at", "line")).where("line != ''").select("path", (F.col("at") + 1).alias("line_no"), "line")


# ---------------------------------------------------------------------------
# Grid pipelines

KEY_FIELDS = {
    "level": T.StructField("level", T.StringType()),
    "run_id": T.StructField("run_id", T.StringType()),
    "rank": T.StructField("rank", T.IntegerType()),
    "step": T.StructField("step", T.IntegerType()),
    "n_global": T.StructField("n_global", T.IntegerType()),
}


def _gated(df: DataFrame, keys: Sequence[str], **options) -> DataFrame:
    return gated_attempts(df, [KEY_FIELDS[k] for k in keys], **options)


def _frame_sums(batches: Iterator[pa.RecordBatch], keep: Sequence[str], with_counts: bool) -> Iterator[pa.RecordBatch]:
    """Adds up the cells of one frame that stand together, so that few rows leave the task."""
    for cells in batches:
        if cells.num_rows:
            starts = np.flatnonzero(np.r_[True, cells.column("pos").to_numpy()[1:] == 0])
            values, n = cells.column("value").to_numpy(), np.diff([*starts, cells.num_rows])
            sums = {k: cells.column(k).take(pa.array(starts)) for k in keep}
            sums |= {"n": pa.array(n, pa.int64()), "total": pa.array(codec.segment_sums(values, n), pa.float64())}
            if with_counts:
                sums["counts"] = codec.fixed_lists(codec.segment_bin_counts(codec.modulo_bins(values, codec.NUM_BINS), n, codec.NUM_BINS), pa.int64())
            yield pa.RecordBatch.from_pydict(sums)


def grid_partials(
    frames: DataFrame, runs: DataFrame | None, path: str = "frames", gated: bool = True, fixed: tuple[int | None, int | None] = (None, None),
    with_counts: bool = True,
) -> DataFrame:
    """Per valid frame ``run_id, received_at, rank, step, n, total`` and, ``with_counts``,
    its bin ``counts``, plus the run's gate sizes; runs absent from ``runs`` are dropped if ``gated``,
    as no group of theirs can be complete, and have null sizes otherwise. Without
    ``runs`` all have the gates of a ``fixed`` tile size and number of ranks.

    ``path`` chooses how a frame is reduced: ``frames`` sums the packed payload
    in an Arrow task, ``arrays`` decodes a float array and sums it with JVM
    array functions, ``cells`` turns the frame into one row per cell.
    """
    base = frames.select("run_id", "received_at", "frame")
    if path == "frames":
        parts = fr.summarize_grid(base, codec.NUM_BINS if with_counts else None)
    elif path == "arrays":
        tiles = fr.decode_grid(base)
        parts = tiles.select(
            "run_id",
            "received_at",
            "rank",
            "step",
            array_count("values").alias("n"),
            array_total("values").alias("total"),
            *[bin_counts_of_array("values").alias("counts")] * with_counts,
        )
    elif path == "cells":
        cells = fr.decode_cells(base)
        keep = [f for f in cells.schema.fields if f.name not in ("pos", "value")]
        sums = [T.StructField("n", T.LongType()), T.StructField("total", T.DoubleType())]
        sums += [T.StructField("counts", T.ArrayType(T.LongType()))] * with_counts
        add = functools.partial(_frame_sums, keep=[f.name for f in keep], with_counts=with_counts)
        parts = cells.mapInArrow(add, T.StructType(keep + sums))
    else:
        raise ValueError(f"unknown reduction path {path!r}")
    if runs is None:
        gate, n_ranks = fixed
        return parts.withColumns({"per_rank": F.lit(gate).cast("bigint"), "per_step": F.lit(gate * n_ranks).cast("bigint")})
    gates = gate_sizes(runs).select("run_id", "per_rank", "per_step")
    return parts.join(gates, "run_id", "inner" if gated else "left")


def gated_grid(partials: DataFrame, levels: Sequence[str] = ("rank", "step"), with_counts: bool = False, when_closed: bool = False) -> DataFrame:
    """Count-gated attempts per rank tile and/or per step, in one stateful operator.

    Each frame's partials are routed to one group per level (the step level
    uses rank ``ALL_RANKS``), so both levels count each frame once and share one state
    store.
    """
    routes = []
    if "rank" in levels:
        routes.append(F.struct(F.lit("rank").alias("level"), F.col("rank").alias("rk"), F.col("per_rank").alias("gate")))
    if "step" in levels:
        routes.append(F.struct(F.lit("step").alias("level"), F.lit(ALL_RANKS).alias("rk"), F.col("per_step").alias("gate")))
    cols = ["received_at", "n", "total"] + (["counts"] if with_counts else [])
    routed = partials.select("run_id", "step", *cols, F.explode(F.array(*routes)).alias("r")).select(
        F.col("r.level").alias("level"), "run_id", F.col("r.rk").cast("int").alias("rank"), "step", *cols,
        F.col("r.gate").alias("gate"),
    )
    out = _gated(routed, ["level", "run_id", "rank", "step"], with_counts=with_counts, when_closed=when_closed)
    return out.withColumn("rank", F.when(F.col("level") == "rank", F.col("rank")))


def running_grid_totals(partials: DataFrame) -> DataFrame:
    """Running count, sum and bin counts of each tile attempt, as 'update' rows."""
    df = partials.select(
        "run_id", "rank", "step", "received_at", "n", "total", "counts", F.lit(-1).cast("bigint").alias("gate")
    )
    return _gated(df, ["run_id", "rank", "step"], with_counts=True, emit_updates=True)


# ---------------------------------------------------------------------------
# Particle pipelines


def particle_partials(frames: DataFrame) -> DataFrame:
    """Per valid particle frame: header fields, atom count, position sums and r1 bins."""
    return fr.summarize_particles(frames.select("run_id", "received_at", "frame"))


def gated_particle_steps(partials: DataFrame, with_counts: bool = False) -> DataFrame:
    """Count-gated attempts per (run, step, n_global), gate n_global."""
    cols = ["received_at", "n", F.lit(0.0).alias("total"), "sums"] + (["counts"] if with_counts else [])
    held = partials.filter("n > 0")  # an empty frame adds no atom row
    df = held.select("run_id", "step", "n_global", *cols, F.col("n_global").cast("bigint").alias("gate"))
    return _gated(df, ["run_id", "step", "n_global"], with_counts=with_counts, with_sums=True)
