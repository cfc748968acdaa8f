"""Grid analytics over per-frame partials.

Inputs are the per-frame summaries of ``sources.frames.summarize_grid``
(``run_id, rank, step, n, total, counts``) and the per-run gate sizes of
``functions.columns.gate_sizes``. Rank-level groups are ``(run_id, rank,
step)`` with gate ``per_rank`` (d squared); step-level groups are ``(run_id,
step)`` with gate ``per_step`` (d squared times the ranks). Fragments and
repeats of a tile all add up; the gate then decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepgate.functions.columns import le_int32, sum_arrays
from stepgate.operators.complete import aggregate_when_complete, complete_groups, incomplete_groups

RANK_KEYS = ["run_id", "rank", "step"]
STEP_KEYS = ["run_id", "step"]


def frame_mean(summaries: DataFrame) -> DataFrame:
    """Mean of every single frame: no merging, no gate."""
    return summaries.select(
        "run_id", "received_at", "rank", "step", "n", "total", (F.col("total") / F.col("n")).alias("mean")
    )


def frame_histogram(summaries: DataFrame) -> DataFrame:
    """Bin counts of every single frame (payload only, never header bytes)."""
    return summaries.select("run_id", "received_at", "rank", "step", "counts")


def rank_totals(summaries: DataFrame) -> DataFrame:
    """Merges all fragments and copies of each rank's tile per step, ungated."""
    return summaries.groupBy(*RANK_KEYS).agg(
        F.count("*").alias("frames"), F.sum("n").alias("n"), F.sum("total").alias("total")
    )


def rank_mean(summaries: DataFrame, gates: DataFrame) -> DataFrame:
    """Mean of each rank's tile per step, kept only when its count is d squared."""
    complete = aggregate_when_complete(
        summaries, RANK_KEYS, F.sum("n"), {"total": F.sum("total")}, "per_rank", gates.select("run_id", "per_rank")
    )
    return complete.select(*RANK_KEYS, "n", "total", (F.col("total") / F.col("n")).alias("mean"))


def step_totals(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*STEP_KEYS).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def global_mean(summaries: DataFrame, gates: DataFrame) -> DataFrame:
    """Mean over all ranks' cells per step: the sum of totals over the sum of
    counts (not a mean of rank means), kept only when the step holds exactly
    ``per_step`` cells."""
    complete = aggregate_when_complete(
        summaries, STEP_KEYS, F.sum("n"), {"total": F.sum("total")}, "per_step", gates.select("run_id", "per_step")
    )
    return complete.select(*STEP_KEYS, "n", "total", (F.col("total") / F.col("n")).alias("mean"))


def _two_levels(summaries: DataFrame, with_counts: bool) -> DataFrame:
    """Rank-level and step-level sums from one pass (grouping sets), labelled by level."""
    aggs = [F.sum("n").alias("n"), F.sum("total").alias("total")]
    if with_counts:
        aggs.append(sum_arrays("counts").alias("counts"))
    grouped = summaries.groupingSets([["run_id", "step", "rank"], ["run_id", "step"]], "run_id", "step", "rank")
    return grouped.agg(*aggs, F.grouping_id().alias("gid")).withColumn(
        "level", F.when(F.col("gid") == 0, "rank").otherwise("step")
    )


def _level_gate(levels: DataFrame, gates: DataFrame) -> DataFrame:
    joined = levels.join(gates.select("run_id", "per_rank", "per_step"), "run_id")
    return joined.withColumn(
        "expected", F.when(F.col("level") == "rank", F.col("per_rank")).otherwise(F.col("per_step"))
    )


def incomplete_grid_groups(summaries: DataFrame, gates: DataFrame) -> DataFrame:
    """Rank tiles and steps whose cell count misses the expected count."""
    gated = _level_gate(_two_levels(summaries, with_counts=False), gates)
    return incomplete_groups(gated, "expected").select(
        "level", "run_id", F.when(F.col("level") == "rank", F.col("rank")).alias("rank"),
        "step", "n", "expected", "status",
    )


def two_level_summary(summaries: DataFrame, gates: DataFrame) -> DataFrame:
    """Rank-level and step-level means and bin counts from one pass, each level
    with its own gate. The step level is computed from frames, never by
    re-adding rank results."""
    gated = _level_gate(_two_levels(summaries, with_counts=True), gates)
    return complete_groups(gated, "expected").select(
        "level",
        "run_id",
        F.when(F.col("level") == "rank", F.col("rank")).alias("rank"),
        "step",
        "n",
        (F.col("total") / F.col("n")).alias("mean"),
        "counts",
    )


def _explode_bins(df: DataFrame, keys: list[str], expected: str) -> DataFrame:
    return df.select(*keys, expected, F.posexplode("counts").alias("bin", "n")).select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        "n",
        (F.lit(100.0) * F.col("n") / F.col(expected)).alias("percent"),
    )


def rank_histogram(summaries: DataFrame, gates: DataFrame) -> DataFrame:
    """Ten bins per complete rank tile, empty bins kept, with percentages."""
    agg = summaries.groupBy(*RANK_KEYS).agg(F.sum("n").alias("n"), sum_arrays("counts").alias("counts"))
    gated = complete_groups(agg.join(gates.select("run_id", "per_rank"), "run_id"), "per_rank")
    return _explode_bins(gated, RANK_KEYS, "per_rank")


def global_histogram(summaries: DataFrame, gates: DataFrame) -> DataFrame:
    """Ten bins over all cells of each complete step, empty bins kept."""
    agg = summaries.groupBy(*STEP_KEYS).agg(F.sum("n").alias("n"), sum_arrays("counts").alias("counts"))
    gated = complete_groups(agg.join(gates.select("run_id", "per_step"), "run_id"), "per_step")
    return _explode_bins(gated, STEP_KEYS, "per_step")


def histogram_percent(hist: DataFrame, keys: list[str]) -> DataFrame:
    """``100 x n / sum(n)`` within one histogram, from ``(keys, bin, n)`` rows."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys)
    return hist.withColumn("percent", F.lit(100.0) * F.col("n") / F.sum("n").over(w))


# ---------------------------------------------------------------------------
# Five-point smoothing across tile edges


def smoothable_steps(frames: DataFrame, runs: DataFrame, gates: DataFrame) -> DataFrame:
    """``(run_id, step)`` where every rank 0..n_ranks-1 has exactly one valid
    frame of d squared cells and nothing else. Reads headers only."""
    n = F.length("frame")
    headers = frames.filter((n > 8) & (((n - 8) % 4) == 0)).select(
        "run_id",
        le_int32("frame", 0).alias("rank"),
        le_int32("frame", 4).alias("step"),
        ((n - 8) / 4).cast("bigint").alias("cells"),
    )
    per_rank = headers.groupBy("run_id", "step", "rank").agg(
        F.count("*").alias("frames"), F.min("cells").alias("min_cells"), F.max("cells").alias("max_cells")
    )
    per_step = per_rank.groupBy("run_id", "step").agg(
        F.sum("frames").alias("frames"),
        F.count("*").alias("ranks"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
        F.min("min_cells").alias("min_cells"),
        F.max("max_cells").alias("max_cells"),
    )
    layout = runs.select("run_id", "n_ranks").join(gates.select("run_id", "per_rank"), "run_id")
    ok = per_step.join(layout, "run_id").filter(
        (F.col("frames") == F.col("n_ranks"))
        & (F.col("ranks") == F.col("n_ranks"))
        & (F.col("min_rank") == 0)
        & (F.col("max_rank") == F.col("n_ranks") - 1)
        & (F.col("min_cells") == F.col("per_rank"))
        & (F.col("max_cells") == F.col("per_rank"))
    )
    return ok.select("run_id", "step")


#: Cells that one output batch of a tile job may hold.
CELLS_PER_BATCH = 1 << 20


def _floats(column: pa.Array, shape: tuple[int, ...]) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(shape).astype(np.float64)


def _smooth_batches(batches):
    """Five-point means of tiles with their four edge strips, equal tile sides at once."""
    for whole in batches:
        sides = whole.column("side").to_numpy()
        for side in np.unique(sides).tolist():
            same = np.flatnonzero(sides == side)
            per_batch = max(CELLS_PER_BATCH // (side * side), 1)
            for start in range(0, len(same), per_batch):
                b = whole.take(pa.array(same[start : start + per_batch]))
                n = b.num_rows
                v = _floats(b.column("v"), (n, side, side))
                up, down, left, right = (_floats(b.column(k), (n, side)) for k in ("up", "down", "lft", "rgt"))
                total = v + np.concatenate([up[:, None], v[:, :-1]], axis=1)
                total += np.concatenate([v[:, 1:], down[:, None]], axis=1)
                total += np.concatenate([left[:, :, None], v[:, :, :-1]], axis=2)
                total += np.concatenate([v[:, :, 1:], right[:, :, None]], axis=2)
                rank, across = b.column("target").to_numpy(), b.column("tiles_x").to_numpy()
                row = ((rank // across) * side)[:, None, None] + np.arange(side)[:, None] + np.zeros(side, np.int64)
                col = ((rank % across) * side)[:, None, None] + np.arange(side) + np.zeros((side, 1), np.int64)
                each = pa.array(np.repeat(np.arange(n), side * side))
                yield pa.RecordBatch.from_arrays(
                    [b.column("run_id").take(each), b.column("step").take(each), pa.array(row.ravel(), pa.int32()),
                     pa.array(col.ravel(), pa.int32()), pa.array((total / 5.0).ravel(), pa.float64())],
                    names=["run_id", "step", "row", "col", "value"],
                )


def smooth_tiles(tiles: DataFrame, runs: DataFrame, gates: DataFrame) -> DataFrame:
    """One five-point smoothing pass, ``(self + up + down + left + right) / 5``,
    over complete global grids stored as tiles, across tile edges and wrapping
    at the border.

    Each tile sends its whole array to itself and one edge strip to each of its
    four neighbours, so the exchange moves one copy of the cells plus 4d values
    per tile instead of five copies of every cell. The stencil runs in NumPy over
    Arrow batches of whole tiles. Where a neighbour is missing, its cells count as NaN.

    ``tiles``: ``run_id, step, rank, values`` with exactly one tile per rank.
    """
    layout = runs.select("run_id", "tiles_x", "tiles_y").join(gates.select("run_id", "side"), "run_id")
    t = tiles.join(layout, "run_id")
    tx, ty, d, r = F.col("tiles_x"), F.col("tiles_y"), F.col("side"), F.col("rank")
    tr, tc = (r / tx).cast("int"), F.pmod(r, tx)
    above = F.pmod(tr - 1, ty) * tx + tc
    below = F.pmod(tr + 1, ty) * tx + tc
    left = tr * tx + F.pmod(tc - 1, tx)
    right = tr * tx + F.pmod(tc + 1, tx)
    v = F.col("values")
    top_row = F.slice(v, 1, d)
    bottom_row = F.slice(v, d * d - d + 1, d)
    left_col = F.expr("transform(sequence(0, side - 1), i -> values[i * side])")
    right_col = F.expr("transform(sequence(0, side - 1), i -> values[i * side + side - 1])")

    def msg(target, side, strip):
        return F.struct(target.cast("int").alias("target"), F.lit(side).alias("kind"), strip.alias("strip"))

    messages = t.select(
        "run_id",
        "step",
        "side",
        "tiles_x",
        F.explode(
            F.array(
                msg(r, "self", v),
                msg(below, "up", bottom_row),
                msg(above, "down", top_row),
                msg(right, "lft", right_col),
                msg(left, "rgt", left_col),
            )
        ).alias("m"),
    ).select("run_id", "step", "side", "tiles_x", "m.*")

    def pick(kind):
        return F.first(F.when(F.col("kind") == kind, F.col("strip")), ignorenulls=True).alias(
            "v" if kind == "self" else kind
        )

    gathered = messages.groupBy("run_id", "step", "target", "side", "tiles_x").agg(
        *[pick(k) for k in ("self", "up", "down", "lft", "rgt")]
    )
    unknown = F.array_repeat(F.lit(float("nan")).cast("float"), F.col("side").cast("int"))
    whole = gathered.where(F.col("v").isNotNull()).select(
        "run_id", "step", "target", "side", "tiles_x", "v", *[F.coalesce(k, unknown).alias(k) for k in ("up", "down", "lft", "rgt")]
    )
    return whole.mapInArrow(_smooth_batches, "run_id string, step int, row int, col int, value double")


# ---------------------------------------------------------------------------
# Change from one step to the next


def _change_batches(batches):
    """Per pair of tiles: finite cell pairs, their greatest difference and sum of squares."""
    for b in batches:
        if b.num_rows == 0:
            continue
        now, before = (b.column(k).flatten().to_numpy(zero_copy_only=False).astype(np.float64) for k in ("now", "before"))
        starts = np.append(0, np.cumsum(b.column("now").value_lengths().to_numpy(zero_copy_only=False)))[:-1]
        kept = np.isfinite(now) & np.isfinite(before)
        change = np.abs(np.subtract(now, before, out=np.zeros(len(now)), where=kept))
        compared = np.add.reduceat(kept.astype(np.int64), starts)
        yield pa.RecordBatch.from_arrays(
            [b.column("run_id"), b.column("step"), pa.array(compared),
             pa.array(np.maximum.reduceat(change, starts), mask=compared == 0), pa.array(np.add.reduceat(change**2, starts))],
            names=["run_id", "step", "compared", "max_change", "squares"],
        )


def step_changes(tiles: DataFrame) -> DataFrame:
    """How much each grid differs from the grid of its run one step earlier.

    ``tiles``: ``run_id, step, rank, values`` of complete grids, one tile per
    rank (see ``smoothable_steps``). Cells are compared as double; pairs with a
    NaN or an infinity are left out. Returns ``compared`` pairs, the greatest
    difference and the root mean square of all, null where no pair is left.

    Each tile goes to its own step and to the next one, where the two meet:
    the frames are decoded once, and one exchange moves each tile twice.
    """
    one = F.lit(1).cast("long")
    at = F.explode(F.array(F.struct(F.col("step").cast("long").alias("at"), F.lit(True).alias("own")),
                           F.struct((F.col("step") + one).alias("at"), F.lit(False).alias("own"))))
    sent = tiles.select("run_id", "rank", "values", at.alias("m")).select("run_id", "rank", "values", "m.*")
    pairs = sent.groupBy("run_id", "rank", "at").agg(
        F.first(F.when(F.col("own"), F.col("values")), ignorenulls=True).alias("now"),
        F.first(F.when(~F.col("own"), F.col("values")), ignorenulls=True).alias("before"),
    ).where(F.col("now").isNotNull() & F.col("before").isNotNull())
    parts = pairs.select("run_id", F.col("at").cast("int").alias("step"), "now", "before").mapInArrow(
        _change_batches, "run_id string, step int, compared bigint, max_change double, squares double"
    )
    total = parts.groupBy(*STEP_KEYS).agg(
        F.sum("compared").alias("compared"), F.max("max_change").alias("max_change"), F.sum("squares").alias("squares")
    )
    mean = F.when(F.col("compared") > 0, F.sqrt(F.col("squares") / F.col("compared")))
    return total.select(*STEP_KEYS, "compared", "max_change", mean.alias("rms_change"))


__all__ = [
    "frame_mean",
    "frame_histogram",
    "rank_totals",
    "rank_mean",
    "step_totals",
    "global_mean",
    "incomplete_grid_groups",
    "two_level_summary",
    "rank_histogram",
    "global_histogram",
    "histogram_percent",
    "smoothable_steps",
    "smooth_tiles",
    "step_changes",
]
