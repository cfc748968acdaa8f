"""Result delivery and summaries, each taking ``(spark, data_dir)``.

Result frames and CSV files are written below a fresh folder under the
session's checkpoint folder and read back, so a job's output is what a
downstream consumer would find.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepgate.functions.columns import gate_sizes, le_int32, sum_arrays
from stepgate.operators import atoms as at
from stepgate.operators import grid
from stepgate.operators import telemetry as tm
from stepgate.plans import grid_jobs, telemetry_jobs
from stepgate.session import job_folder, table_path
from stepgate.sinks import results as sinks
from stepgate.sources import frames as fr
from stepgate.sources.tables import read_runs


def encode_mean_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rank means packed into 16-byte result frames, written to a folder."""
    packed = sinks.encode_means(grid_jobs.rank_mean(spark, data_dir))
    path = f"{job_folder(spark, 'mean-result-frames')}/frames"
    packed.write.mode("error").partitionBy("run_id").parquet(path)
    return spark.read.schema(packed.schema).parquet(path).select("run_id", "frame")


def encode_histogram_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rank histograms packed into result frames, one slot per bin."""
    packed = sinks.encode_histograms(grid_jobs.rank_histogram(spark, data_dir))
    path = f"{job_folder(spark, 'histogram-result-frames')}/frames"
    packed.write.mode("error").partitionBy("run_id").parquet(path)
    return spark.read.schema(packed.schema).parquet(path).select("run_id", "frame")


def mean_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rank means written as CSV, one folder per run, and read back."""
    path = f"{job_folder(spark, 'mean-results-csv')}/csv"
    sinks.write_mean_csv(grid_jobs.rank_mean(spark, data_dir), path)
    return sinks.read_mean_csv(spark, path)


REPORT_PREVIEW_ROWS = 10


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, histogram and particle results rendered as text lines, plus a
    preview of the first decoded atoms of each run (at most ten lines per run)."""
    runs = read_runs(spark, data_dir)
    gates = gate_sizes(runs)
    summaries = fr.summarize_grid(fr.read_frames(spark, table_path(data_dir, "grid_frames")).select("run_id", "frame"))
    means = grid.global_mean(summaries, gates)
    hist = summaries.groupBy("run_id", "step").agg(F.sum("n").alias("n"), sum_arrays("counts").alias("counts"))
    hist = hist.join(gates.select("run_id", "per_step"), "run_id").filter(F.col("n") == F.col("per_step"))
    positions = fr.atom_positions(
        fr.decode_atoms(fr.read_frames(spark, table_path(data_dir, "particle_frames")).select("run_id", "received_at", "frame"))
    )
    particles = at.step_displacement(positions)
    from pyspark.sql import Window

    first = Window.partitionBy("run_id").orderBy("step", "gid", "rank")
    preview = (
        positions.withColumn("i", F.row_number().over(first))
        .filter(F.col("i") <= REPORT_PREVIEW_ROWS)
        .select(
            "run_id",
            "step",
            F.lit("preview").alias("kind"),
            F.format_string("step=%d gid=%d rank=%d r=(%.4f, %.4f, %.4f)", "step", "gid", "rank", "r1", "r2", "r3").alias("line"),
        )
    )
    return (
        sinks.report_lines(means, "mean")
        .unionByName(sinks.report_lines(hist, "histogram"))
        .unionByName(sinks.report_lines(particles, "particle"))
        .unionByName(preview)
    )


def run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run: frames, rejects, complete and incomplete steps,
    batches, final average throughput and score.

    Frame counts need headers only: each frame table is scanned once and
    reduced per (run, step) to its frames, rejects and cells (grid:
    (length - 8) / 4 per valid frame) or atoms (particle: n_local per valid
    frame), then per run; nothing is decoded.
    """
    runs = read_runs(spark, data_dir)
    gates = gate_sizes(runs).select("run_id", "per_step")

    grid = fr.read_frames(spark, table_path(data_dir, "grid_frames")).select("run_id", "frame")
    glen = fr.frame_length()
    gvalid = fr.is_valid_grid()
    grid_steps = grid.select(
        "run_id",
        F.when(gvalid, le_int32("frame", 4)).alias("step"),
        gvalid.alias("valid"),
        ((glen > 8) & ~gvalid).alias("reject"),
        F.when(gvalid, ((glen - 8) / 4).cast("bigint")).alias("cells"),
    ).groupBy("run_id", "step").agg(
        F.count("*").alias("frames"),
        F.count_if("reject").alias("rejected"),
        F.count_if("valid").alias("valid_frames"),
        F.sum("cells").alias("n"),
    ).join(gates, "run_id", "left")
    grid_runs = grid_steps.groupBy("run_id").agg(
        F.sum("frames").alias("frames"),
        F.sum("rejected").alias("rejected"),
        F.count_if((F.col("valid_frames") > 0) & (F.col("n") == F.col("per_step"))).alias("complete"),
        F.count_if((F.col("valid_frames") > 0) & (F.col("n") != F.col("per_step"))).alias("incomplete"),
    )

    particles = fr.read_frames(spark, table_path(data_dir, "particle_frames")).select("run_id", "frame")
    plen = fr.frame_length()
    pvalid = fr.is_valid_particle()
    particle_runs = particles.select(
        "run_id",
        F.when(pvalid, le_int32("frame", 0)).alias("step"),
        F.when(pvalid, le_int32("frame", 12)).alias("n_global"),
        pvalid.alias("valid"),
        ((plen > 2) & ~pvalid).alias("reject"),
        F.when(pvalid, le_int32("frame", 8).cast("bigint")).alias("atoms"),
    ).groupBy("run_id", "step", "n_global").agg(
        F.count("*").alias("frames"),
        F.count_if("reject").alias("rejected"),
        F.sum("atoms").alias("n"),
    ).groupBy("run_id").agg(
        F.sum("frames").alias("frames"),
        F.sum("rejected").alias("rejected"),
        F.count_if(F.col("step").isNotNull() & (F.col("n") > 0) & (F.col("n") == F.col("n_global"))).alias("complete"),
        F.count_if(F.col("step").isNotNull() & (F.col("n") > 0) & (F.col("n") != F.col("n_global"))).alias("incomplete"),
    )

    c = telemetry_jobs.chain(spark, data_dir)
    batches = c.batches.groupBy("run_id").agg(F.count("*").alias("batches"))
    final = c.throughput.groupBy("run_id").agg(F.max_by("avg_mib_s", "second").alias("final_avg_mib_s"))
    scores = tm.run_scores(c.rewards).select("run_id", "score")

    g = grid_runs.select("run_id", *[F.col(x).alias(f"g_{x}") for x in ("frames", "rejected", "complete", "incomplete")])
    p = particle_runs.select("run_id", *[F.col(x).alias(f"p_{x}") for x in ("frames", "rejected", "complete", "incomplete")])
    out = runs.select("run_id")
    for part in (g, p, batches, final, scores):
        out = out.join(part, "run_id", "left")

    def total(x):
        return (F.coalesce(F.col(f"g_{x}"), F.lit(0)) + F.coalesce(F.col(f"p_{x}"), F.lit(0))).cast("bigint")

    return out.select(
        "run_id",
        total("frames").alias("frames"),
        total("rejected").alias("rejected"),
        total("complete").alias("complete_steps"),
        total("incomplete").alias("incomplete_steps"),
        F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"),
        "final_avg_mib_s",
        "score",
    )
