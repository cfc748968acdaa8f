"""Particle analytics over decoded atom rows.

Atoms are ``run_id, step, gid, rank, n_global, r1, r2, r3, ...`` rows from
``sources.frames.decode_atoms``. Step-level results are gated on the atom count
equalling ``n_global``, which each frame carries in its header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepgate.functions.columns import NUM_BINS, modulo_bin
from stepgate.operators.complete import complete_groups, incomplete_groups

AXES = ("r1", "r2", "r3")
STEP_KEYS = ["run_id", "step", "n_global"]


def _means():
    return [F.avg(a).alias(f"mean_{a}") for a in AXES]


def atom_rank_mean(atoms: DataFrame) -> DataFrame:
    """Mean position per run, step and rank; no gate. All three axes, right labels."""
    return atoms.groupBy("run_id", "step", "rank").agg(F.count("*").alias("n"), *_means())


def atom_global_mean(atoms: DataFrame) -> DataFrame:
    """Unweighted centroid per step, kept only when the step holds exactly n_global atoms."""
    agg = atoms.groupBy(*STEP_KEYS).agg(F.count("*").alias("n"), *_means())
    return complete_groups(agg, "n_global").select(*STEP_KEYS, "n", "mean_r1", "mean_r2", "mean_r3")


def incomplete_particle_steps(atoms: DataFrame) -> DataFrame:
    """Steps whose atom count differs from n_global, short or over-full."""
    agg = atoms.groupBy(*STEP_KEYS).agg(F.count("*").alias("n"))
    agg = agg.withColumn("expected", F.col("n_global").cast("bigint"))
    return incomplete_groups(agg, "expected").select(*STEP_KEYS, "n", "expected", "status")


def _bin_counts(column: str = "r1", bins: int = NUM_BINS):
    b = modulo_bin(column, bins)
    return F.array(*[F.count_if(b == i) for i in range(bins)]).alias("counts")


def atom_rank_histogram(atoms: DataFrame, bins: int = NUM_BINS) -> DataFrame:
    """Bins of r1 per run, step and rank, empty bins kept, with percentages; no gate."""
    agg = atoms.groupBy("run_id", "step", "rank").agg(F.count("*").alias("atoms"), _bin_counts("r1", bins))
    return agg.select(
        "run_id", "step", "rank", "atoms", F.posexplode("counts").alias("bin", "n")
    ).select(
        "run_id",
        "step",
        "rank",
        F.col("bin").cast("int").alias("bin"),
        "n",
        (F.lit(100.0) * F.col("n") / F.col("atoms")).alias("percent"),
    )


def atom_global_histogram(atoms: DataFrame, bins: int = NUM_BINS) -> DataFrame:
    """Bins of r1 over all atoms of each complete step, empty bins kept."""
    agg = atoms.groupBy(*STEP_KEYS).agg(F.count("*").alias("n"), _bin_counts("r1", bins))
    gated = complete_groups(agg, "n_global")
    return gated.select(*STEP_KEYS, F.posexplode("counts").alias("bin", "n")).select(
        *STEP_KEYS, F.col("bin").cast("int").alias("bin"), "n"
    )


def pair_steps(atoms: DataFrame) -> DataFrame:
    """Inner match of each atom row at step t with the same atom (run, gid,
    n_global) at step t - 1, whichever rank holds it; labelled t.

    Repeated atom rows multiply the pairs, as an equi-join does.
    """
    cur = atoms.select("run_id", "step", "gid", "n_global", "rank", *AXES)
    prev = atoms.select(
        "run_id",
        F.try_add("step", F.lit(1)).alias("step"),
        "gid",
        "n_global",
        F.col("rank").alias("prev_rank"),
        *[F.col(a).alias(f"prev_{a}") for a in AXES],
    )
    return cur.join(prev, ["run_id", "step", "gid", "n_global"]).select(
        "run_id", "step", "gid", "n_global", "rank", "prev_rank", *AXES, *[f"prev_{a}" for a in AXES]
    )


def step_displacement(atoms: DataFrame) -> DataFrame:
    """Per step: mean lag products ``avg(r_k x prev_r_k)`` and the mean squared
    displacement over all atom pairs, kept when the pair count equals n_global.

    Both sides are reduced to one row per atom key (count, sums and sums of
    squares) in a single aggregation, so copies of an atom never expand into
    all their pairs: with ``k`` rows at t and ``m`` at t - 1 a key
    contributes ``k x m`` pairs, ``sum(r) x sum(p)`` to each lag product and
    ``m x sum(r^2) - 2 sum(r) sum(p) + k x sum(p^2)`` to the squared
    displacement. A key with a single row on each side, the normal case, uses
    the exact difference instead.
    """
    sq = sum(F.col(a) * F.col(a) for a in AXES)
    # Each row feeds its own step as the current position and the next step
    # as the previous one; one aggregation per atom key collects both sides,
    # so the atoms are decoded once and shuffled once, with no join.
    routed = atoms.select(
        "run_id", "gid", "n_global", *AXES, sq.alias("sq"),
        F.explode(
            F.array(
                F.struct(F.col("step").alias("key_step"), F.lit(True).alias("cur")),
                F.struct(F.try_add("step", F.lit(1)).alias("key_step"), F.lit(False).alias("cur")),
            )
        ).alias("route"),
    ).select("run_id", F.col("route.key_step").alias("step"), "gid", "n_global", *AXES, "sq", F.col("route.cur").alias("cur"))

    def side(prefix: str, cond):
        return [F.count_if(cond).alias(f"{prefix}k")] + [
            F.sum(F.when(cond, F.col(c))).alias(f"{prefix}{c}") for c in (*AXES, "sq")
        ]

    paired = (
        routed.groupBy("run_id", "step", "gid", "n_global")
        .agg(*side("c_", F.col("cur")), *side("p_", ~F.col("cur")))
        .filter((F.col("c_k") > 0) & (F.col("p_k") > 0))
    )
    k, m = F.col("c_k"), F.col("p_k")
    single = (k == 1) & (m == 1)
    exact_sq = sum((F.col(f"c_{a}") - F.col(f"p_{a}")) ** 2 for a in AXES)
    expanded_sq = m * F.col("c_sq") - 2 * sum(F.col(f"c_{a}") * F.col(f"p_{a}") for a in AXES) + k * F.col("p_sq")
    contrib = paired.select(
        "run_id",
        "step",
        "n_global",
        (k * m).alias("pairs"),
        *[(F.col(f"c_{a}") * F.col(f"p_{a}")).alias(f"lp_{a}") for a in AXES],
        F.when(single, exact_sq).otherwise(expanded_sq).alias("sqd"),
    )
    agg = contrib.groupBy("run_id", "step", "n_global").agg(
        F.sum("pairs").alias("n"),
        *[F.sum(f"lp_{a}").alias(f"s_{a}") for a in AXES],
        F.sum("sqd").alias("s_sqd"),
    )
    gated = complete_groups(agg, "n_global")
    return gated.select(
        "run_id",
        "step",
        "n_global",
        "n",
        *[(F.col(f"s_{a}") / F.col("n")).alias(f"lag_product_{a}") for a in AXES],
        (F.col("s_sqd") / F.col("n")).alias("msd"),
    )
