"""Streaming jobs, each runnable as ``(spark, data_dir)`` over a stored table.

A job reads its table as a stream (``availableNow``), keeps checkpointed
state, appends its outputs to tables in a folder it owns, then signals the end
of input so that open groups close, and returns what it wrote. The same
builders run continuously with a processing-time trigger (``start_*``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepgate.plans.grid_jobs import _FRAME_SUMS_SQL
from stepgate.plans.particle_jobs import ATOMS_SQL
from stepgate.session import job_folder, table_path
from stepgate.sinks import results as sinks
from stepgate.sources import frames as fr
from stepgate.sources.tables import read_runs
from stepgate.streaming.jobs import StreamRun
from stepgate.streaming.start import JOBS, run_stream


def run_gated(spark: SparkSession, data_dir: str, name: str, source: str | None = None, folder: str | None = None, **options) -> StreamRun:
    """Runs the count-gated grid stream over what its source holds.

    ``source`` defaults to the data folder's ``grid_frames`` table; a folder
    that keeps receiving files works too. With the same ``folder`` a later
    call resumes from the checkpoints. ``options`` go to ``run_stream``.
    """
    source = source or table_path(data_dir, "grid_frames")
    return run_stream(spark, "groups", [source], folder or job_folder(spark, name), read_runs(spark, data_dir), **options)


def _run(spark: SparkSession, data_dir: str, job: str, name: str, **options) -> StreamRun:
    """Runs another job over the table of its frames."""
    table = table_path(data_dir, f"{JOBS[job][0]}_frames")
    return run_stream(spark, job, [table], job_folder(spark, name), read_runs(spark, data_dir), **options)


def _results(run: StreamRun) -> DataFrame:
    return run.read("groups").filter(F.col("kind") == "result")


def _means(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(*keys, "n", "total", (F.col("total") / F.col("n")).alias("mean"))


def _bins(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(*keys, "expected", F.posexplode("counts").alias("bin", "n")).select(
        *keys, F.col("bin").cast("int").alias("bin"), "n", (F.lit(100.0) * F.col("n") / F.col("expected")).alias("percent")
    )


# ---------------------------------------------------------------------------
# Stateless grid streams


def frame_mean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-frame cell mean of every valid grid frame as it arrives."""
    return _run(spark, data_dir, "frame means", "frame-mean-stream").read("means").select("run_id", "rank", "step", "received_at", "n", "total", "mean")


def frame_mean_result_frames_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-frame means packed into 16-byte result frames as frames arrive."""
    run = StreamRun(spark, job_folder(spark, "frame-mean-result-frames"))
    frames = fr.read_frames(spark, table_path(data_dir, "grid_frames"), streaming=True)
    summ = fr.summarize_grid(frames.select("run_id", "frame"))
    packed = sinks.encode_means(summ.withColumn("mean", F.col("total") / F.col("n")))
    run.run([run.start(packed.withColumnRenamed("frame", "result"), "results")])
    return run.read("results").select("run_id", "result")


def grid_frames_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously decodes grid frames into a typed tile table, with a quarantine."""
    return _run(spark, data_dir, "tiles", "grid-ingest").read("tiles").select("run_id", "source", "received_at", "rank", "step", "values")


# ---------------------------------------------------------------------------
# Count-gated grid streams


def rank_mean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile mean per (run, rank, step), released once when the tile is complete;
    also written as ``rank,step,mean`` CSV per run."""
    run = run_gated(spark, data_dir, "rank-mean-stream", levels=("rank",))
    out = _means(_results(run), "run_id", "rank", "step")
    sinks.write_mean_csv(out, f"{run.folder}/csv")
    return out


def global_mean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and step means, each released once when its cells are all in."""
    run = run_gated(spark, data_dir, "global-mean-stream")
    return _means(_results(run), "level", "run_id", "rank", "step")


def cell_global_mean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The step mean computed from one row per cell."""
    run = run_gated(spark, data_dir, "cell-global-mean-stream", levels=("step",), path="cells")
    return _means(_results(run), "run_id", "step")


def array_global_mean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The step mean computed from each frame's decoded float array."""
    run = run_gated(spark, data_dir, "array-global-mean-stream", levels=("step",), path="arrays")
    return _means(_results(run), "run_id", "step")


def rank_histogram_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten bins with percentages per complete rank tile; also packed as
    histogram result frames."""
    run = run_gated(spark, data_dir, "rank-histogram-stream", levels=("rank",), with_counts=True)
    released = _results(run)
    percents = F.transform("counts", lambda c: F.lit(100.0) * c / F.col("expected"))
    sinks.pack_histograms(released.withColumn("percents", percents)).write.mode("error").parquet(
        f"{run.folder}/result_frames"
    )
    return _bins(released, "run_id", "rank", "step")


def global_histogram_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten bins per complete step and per complete rank tile."""
    run = run_gated(spark, data_dir, "global-histogram-stream", with_counts=True)
    return _bins(_results(run), "level", "run_id", "rank", "step")


def frame_histogram_global_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step histograms built from per-frame bin counts, without rank-level state."""
    run = run_gated(spark, data_dir, "frame-histogram-global-stream", levels=("step",), with_counts=True)
    return _bins(_results(run), "run_id", "step")


def expired_groups_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile attempts that never completed: short ones after 20 s without
    frames, over-full ones that were never released."""
    run = run_gated(spark, data_dir, "expired-groups-stream", levels=("rank",))
    return run.read("groups").filter(F.col("kind") == "expiry").select(
        "run_id", "rank", "step", "first_at", "n", "expected", "status"
    )


def current_totals(run: StreamRun) -> DataFrame:
    """The latest totals of each tile attempt that a running-totals job wrote."""
    return latest_by_key(run.read("totals"), ["run_id", "rank", "step", "first_at"]).where("n > 0")


def running_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count, sum and bin counts per tile attempt, upserted by key.

    Each micro-batch writes the new totals of the attempts it touched; the current
    value of a key is its row from the latest batch, none if another attempt took it in.
    """
    return current_totals(_run(spark, data_dir, "running totals", "running-totals-stream"))


def latest_by_key(versions: DataFrame, keys) -> DataFrame:
    """The row of the greatest ``batch_id`` per key: the current value of an
    upserted table kept as versioned appends."""
    cols = [c for c in versions.columns if c not in keys and c != "batch_id"]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------------------
# Telemetry stream


def backlog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog per run and second while batch and broker log lines arrive."""
    lines = [table_path(data_dir, f"{log}_log_lines") for log in ("batch", "broker")]
    return run_backlog(spark, *lines, read_runs(spark, data_dir), job_folder(spark, "backlog-stream"))


def run_backlog(spark: SparkSession, batch_lines: str, broker_lines: str, runs: DataFrame, folder: str) -> DataFrame:
    """Takes in what two sources of log lines hold; the same folder resumes the job.

    Each micro-batch stages its new lines (rewritten on replay), recomputes
    the backlog of the runs those lines belong to from all their staged
    lines, and upserts the result under the batch id; the current backlog of
    a (run, second) is its row from the latest batch.
    """
    from stepgate.plans.telemetry_jobs import chain_of
    from stepgate.sources.logs import run_of
    from stepgate.sources.tables import read_log_lines

    run = StreamRun(spark, folder)
    lines = (
        read_log_lines(spark, batch_lines, streaming=True)
        .withColumn("log", F.lit("batch"))
        .unionByName(
            read_log_lines(spark, broker_lines, streaming=True).withColumn(
                "log", F.lit("broker")
            )
        )
    )
    staged, target = run.output("lines"), run.output("backlog")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{staged}/batch_id={batch_id}")
        fresh = spark.read.parquet(f"{staged}/batch_id={batch_id}")
        touched = fresh.select(run_of("path").alias("run_id")).distinct()
        known = spark.read.parquet(staged).withColumn("run_id", run_of("path")).join(touched, "run_id", "left_semi")
        c = chain_of(runs, known.filter(F.col("log") == "batch"), known.filter(F.col("log") == "broker"))
        c.backlog.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    run.run([run.start(lines, "backlog", foreach_batch=upsert)])
    return latest_by_key(spark.read.parquet(target), ["run_id", "second"]).select("run_id", "second", "backlog_gib")


# ---------------------------------------------------------------------------
# Particle streams


def particle_frames_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodes particle frames of all brokers into one typed atom table; also
    emits one (rank, step, species) result frame per atom."""
    run = _run(spark, data_dir, "atoms", "particle-frames-stream")
    sinks.encode_means(run.read("atoms"), value="species").write.mode("error").parquet(run.output("result_frames"))
    return run.read("atoms").select(
        "run_id", "received_at", "step", "gid", "rank", "n_local", "n_global", "species",
        "r1", "r2", "r3", "p1", "p2", "p3", "f1", "f2", "f3", "u",
    )


def particle_mean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-frame mean positions, and each step's centroid once all n_global atoms are in."""
    run = _run(spark, data_dir, "particle steps", "particle-mean-stream")

    def means(df):
        return [(F.col("sums")[i] / F.col("n")).alias(f"mean_r{i + 1}") for i in range(3)]

    frames = run.read("frames")
    steps = run.read("steps").filter(F.col("kind") == "result")
    return frames.select(F.lit("rank").alias("level"), "run_id", "step", "rank", "n", *means(frames)).unionByName(
        steps.select(F.lit("step").alias("level"), "run_id", "step", F.lit(None).cast("int").alias("rank"), "n", *means(steps))
    )


def particle_histogram_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bins of r1 per frame, and per step once all n_global atoms are in."""
    run = _run(spark, data_dir, "particle steps", "particle-histogram-stream", with_counts=True)
    frames = run.read("frames").withColumn("expected", F.col("n"))
    steps = run.read("steps").filter(F.col("kind") == "result")

    def exploded(df, level, rank):
        return df.select(
            F.lit(level).alias("level"), "run_id", "step", rank.alias("rank"), "expected",
            F.posexplode("counts").alias("bin", "n"),
        ).select(
            "level", "run_id", "step", "rank", F.col("bin").cast("int").alias("bin"), "n",
            (F.lit(100.0) * F.col("n") / F.col("expected")).alias("percent"),
        )

    return exploded(frames, "rank", F.col("rank")).unionByName(exploded(steps, "step", F.lit(None).cast("int")))


def particle_displacement_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-step displacement statistics, released once every atom is paired."""
    steps = _run(spark, data_dir, "displacement", "particle-displacement-stream").read("steps")
    return steps.select("run_id", "step", "n", "lag_product_r1", "lag_product_r2", "lag_product_r3", "msd")



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for one pass over the whole table in received_at order.
# Frames of a group split into attempts where consecutive arrivals are more
# than 20 s apart; an attempt is released when its count equals the gate.



def _attempts(source: str, keys: str, gate: str, extra: str = "") -> str:
    return f"""
SELECT {keys}, min(received_at) AS first_at, sum(n)::BIGINT AS n, sum(total) AS total, {extra}
       list_reduce(list(counts), lambda a, b: list_transform(list_zip(a, b), lambda p: p[1] + p[2])) AS counts,
       any_value({gate})::BIGINT AS expected
FROM (
  SELECT *, sum(CASE WHEN gap_us > 20000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY {keys} ORDER BY received_at, fid ROWS UNBOUNDED PRECEDING) AS attempt
  FROM (SELECT *, epoch_us(received_at) - epoch_us(lag(received_at) OVER (PARTITION BY {keys} ORDER BY received_at, fid)) AS gap_us
        FROM {source})
)
GROUP BY {keys}, attempt
"""


_GRID_ATTEMPTS_SQL = (
    _FRAME_SUMS_SQL
    + f""",
framed AS (SELECT p.*, g.per_rank, g.per_step FROM per_frame p JOIN gates g ON p.run_id = g.run_id),
rank_attempts AS ({_attempts('framed', 'run_id, rank, step', 'per_rank')}),
step_attempts AS ({_attempts('framed', 'run_id, step', 'per_step')})
"""
)

RANK_MEAN_STREAM_SQL = (
    _GRID_ATTEMPTS_SQL + "SELECT run_id, rank, step, n, total, total / n AS mean FROM rank_attempts WHERE n = expected"
)

GLOBAL_MEAN_STREAM_SQL = (
    _GRID_ATTEMPTS_SQL
    + """
SELECT 'rank' AS level, run_id, rank, step, n, total, total / n AS mean FROM rank_attempts WHERE n = expected
UNION ALL
SELECT 'step', run_id, NULL::INTEGER, step, n, total, total / n FROM step_attempts WHERE n = expected
"""
)

STEP_MEAN_STREAM_SQL = (
    _GRID_ATTEMPTS_SQL + "SELECT run_id, step, n, total, total / n AS mean FROM step_attempts WHERE n = expected"
)

RANK_HISTOGRAM_STREAM_SQL = (
    _GRID_ATTEMPTS_SQL
    + """
SELECT run_id, rank, step, (b - 1)::INTEGER AS bin, counts[b] AS n, 100.0 * counts[b] / expected AS percent
FROM (SELECT *, unnest(range(1, 11)) AS b FROM rank_attempts WHERE n = expected)
"""
)

GLOBAL_HISTOGRAM_STREAM_SQL = (
    _GRID_ATTEMPTS_SQL
    + """
SELECT 'rank' AS level, run_id, rank, step, (b - 1)::INTEGER AS bin, counts[b] AS n, 100.0 * counts[b] / expected AS percent
FROM (SELECT *, unnest(range(1, 11)) AS b FROM rank_attempts WHERE n = expected)
UNION ALL
SELECT 'step', run_id, NULL::INTEGER, step, (b - 1)::INTEGER, counts[b], 100.0 * counts[b] / expected
FROM (SELECT *, unnest(range(1, 11)) AS b FROM step_attempts WHERE n = expected)
"""
)

FRAME_HISTOGRAM_GLOBAL_STREAM_SQL = (
    _GRID_ATTEMPTS_SQL
    + """
SELECT run_id, step, (b - 1)::INTEGER AS bin, counts[b] AS n, 100.0 * counts[b] / expected AS percent
FROM (SELECT *, unnest(range(1, 11)) AS b FROM step_attempts WHERE n = expected)
"""
)

EXPIRED_GROUPS_STREAM_SQL = (
    _GRID_ATTEMPTS_SQL
    + """
SELECT run_id, rank, step, first_at, n, expected, CASE WHEN n < expected THEN 'expired' ELSE 'overfull' END AS status
FROM rank_attempts WHERE n <> expected
"""
)

RUNNING_TOTALS_STREAM_SQL = (
    _FRAME_SUMS_SQL
    + f""",
framed AS (SELECT p.*, 0 AS gate FROM per_frame p)
SELECT run_id, rank, step, first_at, n, total, counts FROM ({_attempts('framed', 'run_id, rank, step', 'gate')})
"""
)

FRAME_MEAN_STREAM_SQL = (
    _FRAME_SUMS_SQL + "SELECT run_id, rank, step, received_at, n, total, total / n AS mean FROM per_frame"
)

_BIN_COUNTS = "[" + ", ".join(f"count(b.fid) FILTER (WHERE b.bin = {i})" for i in range(10)) + "]"

_PARTICLE_FRAMES_SQL = (
    ATOMS_SQL
    + f""",
frame_sums AS (
  SELECT v.fid, v.run_id, v.received_at, v.step, v.rank, v.n_local, v.n_global, count(b.fid) AS n, 0.0 AS total,
         coalesce(sum(b.r1), 0) AS s1, coalesce(sum(b.r2), 0) AS s2, coalesce(sum(b.r3), 0) AS s3,
         {_BIN_COUNTS} AS counts
  FROM valid v LEFT JOIN binned b ON b.fid = v.fid
  GROUP BY v.fid, v.run_id, v.received_at, v.step, v.rank, v.n_local, v.n_global
),
step_attempts AS ({_attempts('frame_sums', 'run_id, step, n_global', 'n_global', 'sum(s1) AS s1, sum(s2) AS s2, sum(s3) AS s3,')})
"""
)

PARTICLE_MEAN_STREAM_SQL = (
    _PARTICLE_FRAMES_SQL
    + """
SELECT 'rank' AS level, run_id, step, rank, n, s1 / n AS mean_r1, s2 / n AS mean_r2, s3 / n AS mean_r3
FROM frame_sums WHERE n_local > 0
UNION ALL
SELECT 'step', run_id, step, NULL::INTEGER, n, s1 / n, s2 / n, s3 / n FROM step_attempts WHERE n = expected
"""
)

PARTICLE_HISTOGRAM_STREAM_SQL = (
    _PARTICLE_FRAMES_SQL
    + """
SELECT 'rank' AS level, run_id, step, rank, (i - 1)::INTEGER AS bin, counts[i] AS n, 100.0 * counts[i] / n AS percent
FROM (SELECT *, unnest(range(1, 11)) AS i FROM frame_sums WHERE n_local > 0)
UNION ALL
SELECT 'step', run_id, step, NULL::INTEGER, (i - 1)::INTEGER, counts[i], 100.0 * counts[i] / expected
FROM (SELECT *, unnest(range(1, 11)) AS i FROM step_attempts WHERE n = expected)
"""
)

PARTICLE_DISPLACEMENT_STREAM_SQL = (
    ATOMS_SQL
    + """
SELECT c.run_id, c.step, count(*) AS n,
       avg(c.r1 * p.r1) AS lag_product_r1, avg(c.r2 * p.r2) AS lag_product_r2, avg(c.r3 * p.r3) AS lag_product_r3,
       avg((c.r1 - p.r1) ^ 2 + (c.r2 - p.r2) ^ 2 + (c.r3 - p.r3) ^ 2) AS msd
FROM atoms c JOIN atoms p
  ON c.run_id = p.run_id AND c.gid = p.gid AND c.n_global = p.n_global AND c.step = p.step + 1
GROUP BY c.run_id, c.step, c.n_global HAVING count(*) = c.n_global
"""
)
