"""Starting any stream job: its sources, trigger, folder and batch log.

A job's folder holds its output tables (``out``), checkpoints and the log of its
finished micro-batches (``log``). Starting a job again in the same folder resumes
it from its checkpoints and goes on with the same tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stepgate.sources import frames as fr
from stepgate.streaming import jobs
from stepgate.streaming.displacement import PAIR_SUMS, pair_sums, step_displacements
from stepgate.streaming.jobs import BatchLog, StreamRun

Tables = dict[str, DataFrame]


def _frame_means(run: StreamRun, frames: DataFrame, runs: DataFrame | None) -> Tables:
    sums = fr.summarize_grid(frames.select("run_id", "received_at", "frame"))
    return {"means": sums.select("run_id", "rank", "step", "received_at", "n", "total", (F.col("total") / F.col("n")).alias("mean"))}


def _tiles(run: StreamRun, frames: DataFrame, runs: DataFrame | None) -> Tables:
    return {"tiles": fr.decode_grid(frames)}


def _groups(
    run: StreamRun, frames: DataFrame, runs: DataFrame | None, levels: Sequence[str] = ("rank", "step"), with_counts: bool = False,
    path: str = "frames", when_closed: bool = False, gate: int | None = None, n_ranks: int | None = None,
) -> Tables:
    """Gates come from ``runs`` or, for every run, from a tile size ``gate`` in cells and ``n_ranks``."""
    if runs is None and (gate is None or n_ranks is None):
        raise ValueError("give either runs or both gate and n_ranks")
    partials = jobs.grid_partials(frames, runs, path, fixed=(gate, n_ranks), with_counts=with_counts)
    return {"groups": jobs.gated_grid(partials, levels, with_counts, when_closed)}


def _running_totals(run: StreamRun, frames: DataFrame, runs: DataFrame | None) -> Tables:
    totals = jobs.running_grid_totals(jobs.grid_partials(frames, runs, gated=False))
    return {"totals": totals.where("kind = 'update'").select("run_id", "rank", "step", "first_at", "n", "total", "counts")}


def _atoms(run: StreamRun, frames: DataFrame, runs: DataFrame | None) -> Tables:
    return {"atoms": fr.decode_atoms(frames.select("run_id", "received_at", "frame"))}


def _particle_steps(run: StreamRun, frames: DataFrame, runs: DataFrame | None, with_counts: bool = False) -> Tables:
    partials = jobs.particle_partials(frames)
    per_frame = partials.where("n_local > 0").select("run_id", "step", "rank", "n", "sums", "counts")
    return {"frames": per_frame, "steps": jobs.gated_particle_steps(partials, with_counts)}


def _displacement(run: StreamRun, frames: DataFrame, runs: DataFrame | None) -> Tables:
    atoms = fr.decode_atoms(frames.select("run_id", "received_at", "frame"))
    return {"pairs": pair_sums(atoms), "steps": step_displacements(run.follow("pairs", PAIR_SUMS))}


#: Per job: the kind of frames it reads, what builds its tables, whether it keeps
#: groups open, and tables whose rows replace earlier ones.
JOBS: dict[str, tuple[str, Callable[..., Tables], bool, tuple[str, ...]]] = {
    "frame means": ("grid", _frame_means, False, ()),
    "tiles": ("grid", _tiles, False, ()),
    "groups": ("grid", _groups, True, ()),
    "running totals": ("grid", _running_totals, True, ("totals",)),
    "atoms": ("particle", _atoms, False, ()),
    "particle steps": ("particle", _particle_steps, True, ()),
    "displacement": ("particle", _displacement, True, ()),
}


def start_stream(
    spark: SparkSession,
    job: str,
    sources: Sequence[str],
    folder: str,
    runs: DataFrame | None = None,
    trigger_seconds: float | None = 2.0,
    max_files_per_trigger: int | None = None,
    **options,
) -> tuple[StreamRun, list[StreamingQuery]]:
    """Starts a job of ``JOBS`` over the frames of one or more source folders.

    With ``trigger_seconds`` it runs until stopped; with None it takes in what the
    sources hold and ends. Malformed frames go to the table ``rejects``. The log
    gets a line as each micro-batch of the job's first table finishes. ``options``
    go to the function that builds the job's tables.
    """
    kind, build, keeps_open, replacing = JOBS[job]
    run = StreamRun(spark, folder, trigger_seconds)
    frames = run.frames(sources, max_files_per_trigger, with_control=keeps_open)
    tables = build(run, frames, runs, **options)
    raw = fr.merge_sources(fr.read_frames(spark, s, streaming=True, max_files_per_trigger=max_files_per_trigger) for s in sources)
    tables["rejects"] = fr.grid_rejects(raw) if kind == "grid" else fr.particle_rejects(raw)
    run.log = BatchLog(spark, f"{run.folder}/log", run.query_name(next(iter(tables))))
    queries = []
    for name, table in tables.items():
        if trigger_seconds is None and name == "steps" and job == "displacement":
            run.run(queries)  # the second stage reads what the first one wrote
            queries = []
        queries.append(run.start(table, name, available_now=trigger_seconds is None, replace=name in replacing))
    return run, queries


def run_stream(
    spark: SparkSession, job: str, sources: Sequence[str], folder: str, runs: DataFrame | None = None, end_input: bool = True,
    max_files_per_trigger: int | None = None, **options,
) -> StreamRun:
    """Runs a job over what its sources hold. ``end_input`` then closes all open
    groups; without it a later call with the same folder goes on where this one ended."""
    def once() -> StreamRun:
        run, queries = start_stream(spark, job, sources, folder, runs, None, max_files_per_trigger, **options)
        try:
            run.run(queries)
        finally:
            run.log.close()
        return run

    closes = end_input and JOBS[job][2]
    if closes and max_files_per_trigger:
        once()  # frames come in several micro-batches, and none may follow the end of input
    if closes:
        StreamRun(spark, folder).end_input()
    return once()
