"""Telemetry analytics: the broker's flow-control measurements replayed as
queries over recorded runs.

Inputs are the typed logs of ``sources.logs`` and the ``runs`` sheet with its
gate sizes. Per-run series (running totals, last values, previous seconds) are
ordered scans over the logged seconds of a run; they run as two-phase
chunked scans (``operators.scans.prefix_scan``), so a run with a very long
log is split over many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stepgate.operators.scans import SECONDS_PER_CHUNK, prefix_scan, second_chunks
from stepgate.session import materialize

MIB = 1048576.0
GIB = 1073741824.0


def fleet_sent(send_log: DataFrame, runs: DataFrame, chunked: bool = True) -> DataFrame:
    """Messages sent by all brokers of a run per logged second.

    ``reporting`` counts brokers that logged the second; the total is fresh
    only when all ``n_brokers`` did, and otherwise holds the last fresh total
    (0 before the first).
    """
    per_broker = send_log.groupBy("run_id", "broker", "second").agg(F.max("broker_sent").alias("broker_sent"))
    per_second = per_broker.groupBy("run_id", "second").agg(
        F.count("*").alias("reporting"), F.sum("broker_sent").alias("total")
    )
    joined = per_second.join(runs.select("run_id", "n_brokers"), "run_id")
    fresh = F.col("reporting") == F.col("n_brokers")
    marked = joined.withColumn("fresh", fresh).withColumn("fresh_total", F.when(fresh, F.col("total")))
    held = prefix_scan(marked, ["run_id"], ["second"], second_chunks(), {"held": ("last", F.col("fresh_total"))}, chunked=chunked)
    return held.select(
        "run_id",
        "second",
        "reporting",
        "fresh",
        F.coalesce("held", F.lit(0)).cast("bigint").alias("sent_total"),
    )


def align_progress(fleet: DataFrame, batch_log: DataFrame, runs: DataFrame, chunked: bool = True) -> DataFrame:
    """Backward as-of join: each logged broker second sees the consumer's
    progress at ``start_ms + 1000 x second``.

    Seconds and finished batches are merged into one time line per run;
    batches sort before a second at the same instant (finished at or before
    it) and among themselves by batch time, so running sums and last values
    give the records done and the delays of the latest finished batch.
    """
    seconds = fleet.join(runs.select("run_id", "start_ms"), "run_id").select(
        "run_id",
        (F.col("start_ms") + F.col("second").cast("bigint") * 1000).alias("t"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("bigint").alias("batch_time_ms"),
        "second",
        "sent_total",
        "fresh",
        F.lit(None).cast("bigint").alias("num_records"),
        F.lit(None).cast("bigint").alias("processing_ms"),
        F.lit(None).cast("bigint").alias("scheduling_ms"),
    )
    batches = batch_log.join(runs.select("run_id"), "run_id").select(
        "run_id",
        F.col("finished_ms").alias("t"),
        F.lit(0).alias("kind"),
        "batch_time_ms",
        F.lit(None).cast("int").alias("second"),
        F.lit(None).cast("bigint").alias("sent_total"),
        F.lit(None).cast("boolean").alias("fresh"),
        "num_records",
        "processing_ms",
        "scheduling_ms",
    )
    timeline = prefix_scan(
        seconds.unionByName(batches),
        ["run_id"],
        ["t", "kind", "batch_time_ms"],
        F.floor(F.col("t") / (SECONDS_PER_CHUNK * 1000)),
        {
            "done": ("sum", F.col("num_records")),
            "last_processing": ("last", F.col("processing_ms")),
            "last_scheduling": ("last", F.col("scheduling_ms")),
        }, chunked=chunked).select(
        "run_id",
        "kind",
        "second",
        "sent_total",
        "fresh",
        F.col("done").alias("done_total"),
        F.col("last_processing").alias("processing_ms"),
        F.col("last_scheduling").alias("scheduling_ms"),
    )
    return timeline.filter(F.col("kind") == 1).select(
        "run_id",
        "second",
        "sent_total",
        "fresh",
        F.coalesce("done_total", F.lit(0)).cast("bigint").alias("done_total"),
        F.coalesce("processing_ms", F.lit(0)).cast("bigint").alias("processing_ms"),
        F.coalesce("scheduling_ms", F.lit(0)).cast("bigint").alias("scheduling_ms"),
    )


def send_rates(send_log: DataFrame, gates: DataFrame, chunked: bool = True) -> DataFrame:
    """Per-interval messages and MiB of each socket, from its cumulative counter."""
    df = prefix_scan(
        send_log.join(gates.select("run_id", "payload_bytes"), "run_id"),
        ["run_id", "broker", "socket"], ["second"], second_chunks(),
        {"previous": ("lag", F.col("sent_total"))}, chunked=chunked)
    msgs = F.col("sent_total") - F.coalesce("previous", F.lit(0))
    return df.select(
        "run_id",
        "broker",
        "socket",
        "second",
        msgs.cast("bigint").alias("msgs"),
        (msgs * F.col("payload_bytes") / MIB).alias("mib"),
        (F.col("sent_total") * F.col("payload_bytes") / MIB).alias("total_mib"),
    )


def broker_totals(send_log: DataFrame, gates: DataFrame) -> DataFrame:
    """Per broker and second: messages sent over all sockets, queued,
    received = sent + queued, MiB and average MiB/s since the start."""
    agg = send_log.groupBy("run_id", "broker", "second").agg(
        F.sum("sent_total").alias("sent"), F.max("queued").alias("queued")
    )
    df = agg.join(gates.select("run_id", "payload_bytes"), "run_id")
    mib = F.col("sent") * F.col("payload_bytes") / MIB
    return df.select(
        "run_id",
        "broker",
        "second",
        F.col("sent").cast("bigint").alias("sent"),
        "queued",
        (F.col("sent") + F.col("queued")).cast("bigint").alias("received"),
        mib.alias("mib"),
        F.when(F.col("second") != 0, mib / F.col("second")).alias("avg_mib_s"),
    )


def running_throughput(align: DataFrame, gates: DataFrame, chunked: bool = True) -> DataFrame:
    """Cumulative processed MiB over elapsed seconds, its change since the
    previous logged second, and total batch delay."""
    df = align.join(gates.select("run_id", "payload_bytes"), "run_id")
    processed = F.col("done_total") * F.col("payload_bytes") / MIB
    avg = F.when(F.col("second") != 0, processed / F.col("second"))
    with_avg = df.select("*", processed.alias("processed_mib"), avg.alias("avg_mib_s"))
    with_avg = prefix_scan(
        with_avg, ["run_id"], ["second"], second_chunks(),
        {"prev_avg": ("lag", F.col("avg_mib_s")), "tick": ("count", None)}, chunked=chunked)
    prev = F.col("prev_avg")
    first = F.col("tick") == 1
    return with_avg.select(
        "run_id",
        "second",
        "processed_mib",
        "avg_mib_s",
        F.when(first, F.lit(0.0)).otherwise(F.col("avg_mib_s") - prev).alias("delta"),
        (F.col("processing_ms") + F.col("scheduling_ms")).alias("total_delay_ms"),
    )


def throughput_loss(throughput: DataFrame, chunked: bool = True) -> DataFrame:
    """Loss against the running peak, ``100 x (1 - avg / peak)``; when a new
    peak is reached the last positive loss is kept, 0 before any."""
    df = prefix_scan(
        throughput.select("run_id", "second", "avg_mib_s"), ["run_id"], ["second"], second_chunks(),
        {"peak": ("max", F.col("avg_mib_s"))}, chunked=chunked)
    raw = F.when(
        F.col("peak").isNull() | (F.col("peak") == 0) | F.col("avg_mib_s").isNull(), F.lit(0.0)
    ).otherwise(F.lit(100.0) * (F.lit(1.0) - F.col("avg_mib_s") / F.col("peak")))
    df = df.withColumn("positive", F.when(raw > 0, raw))
    df = prefix_scan(df, ["run_id"], ["second"], second_chunks(), {"sticky": ("last", F.col("positive"))}, chunked=chunked)
    return df.select("run_id", "second", "peak", F.coalesce("sticky", F.lit(0.0)).alias("loss_pct"))


HOLDING_MODES = ("dynamic",)


def backlog(align: DataFrame, runs: DataFrame, gates: DataFrame, chunked: bool = True) -> DataFrame:
    """GiB sent but not yet processed, per run and second.

    A stale fleet total keeps the previous value; a negative difference
    becomes 0 for static and learned brokers and keeps the previous value for
    dynamic ones; 0 before the first value. Each rule is a forward fill of the
    seconds that define a new value.
    """
    df = align.join(gates.select("run_id", "payload_bytes"), "run_id").join(
        runs.select("run_id", "broker_mode"), "run_id"
    )
    raw = (F.col("sent_total") - F.col("done_total")) * F.col("payload_bytes") / GIB
    defined = (
        F.when(~F.col("fresh"), F.lit(None).cast("double"))
        .when(raw >= 0, raw)
        .when(F.col("broker_mode").isin(*HOLDING_MODES), F.lit(None).cast("double"))
        .otherwise(F.lit(0.0))
    )
    df = prefix_scan(df.withColumn("defined", defined), ["run_id"], ["second"], second_chunks(),
                     {"held": ("last", F.col("defined"))}, chunked=chunked)
    return df.select("run_id", "second", F.coalesce("held", F.lit(0.0)).alias("backlog_gib"))


def logged_limits(send_log: DataFrame) -> DataFrame:
    """The smallest limit any broker of a run logged at each second."""
    return send_log.groupBy("run_id", "second").agg(F.min("limit_gib").alias("limit"))


def limit_breaches(backlog_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Seconds whose backlog is strictly above the run's fixed limit."""
    fixed = runs.filter(F.col("limit_gib").isNotNull()).select("run_id", "limit_gib")
    return backlog_df.join(fixed, "run_id").filter(F.col("backlog_gib") > F.col("limit_gib")).select(
        "run_id", "second", "backlog_gib", "limit_gib"
    )


def overload_alerts(
    backlog_df: DataFrame,
    align: DataFrame,
    loss: DataFrame,
    limits: DataFrame,
    runs: DataFrame,
    chunked: bool = True,
) -> DataFrame:
    """Seconds in which the dynamic broker's overload conditions hold.

    ``delay_loss``: scheduling delay above the trigger interval with loss at
    or above the threshold; ``above_max``: backlog over the maximum;
    ``above_limit``: backlog over the limit logged at the previous second,
    when that limit exceeds the minimum. Seconds with no processing time or a
    backlog below the minimum never alert.
    """
    df = (
        backlog_df.join(align.select("run_id", "second", "processing_ms", "scheduling_ms"), ["run_id", "second"])
        .join(loss.select("run_id", "second", "loss_pct"), ["run_id", "second"])
        .join(limits, ["run_id", "second"], "left")
        .join(runs.select("run_id", "window_ms", "min_gib", "max_gib", "max_loss"), "run_id")
    )
    df = prefix_scan(df, ["run_id"], ["second"], second_chunks(), {"lim": ("lag", F.col("limit"))}, chunked=chunked)
    b = F.col("backlog_gib")
    lim = F.col("lim")
    reason = (
        F.when((F.col("scheduling_ms") > F.col("window_ms")) & (F.col("loss_pct") >= F.col("max_loss")), "delay_loss")
        .when(b > F.col("max_gib"), "above_max")
        .when(lim.isNotNull() & (b > lim) & (lim > F.col("min_gib")), "above_limit")
    )
    skip = (F.col("processing_ms") == 0) | (b < F.col("min_gib"))
    return df.filter(~skip).select("run_id", "second", reason.alias("reason")).filter(F.col("reason").isNotNull())


def cost_reward(limit) -> "F.Column":
    """Cost term favouring small limits: ``2 x (4 - limit) / 26 + 1``; 4, 17, 30 give 1, 0, -1."""
    return F.lit(2.0) * (F.lit(4.0) - limit) / F.lit(26.0) + F.lit(1.0)


def score_rewards(throughput: DataFrame, limits: DataFrame) -> DataFrame:
    """Rewards a flow controller would receive each logged second."""
    df = throughput.join(limits, ["run_id", "second"], "left")
    return df.select(
        "run_id",
        "second",
        F.col("avg_mib_s").alias("reward_thpt"),
        F.col("delta").alias("reward_change"),
        cost_reward(F.col("limit")).alias("reward_cost"),
    )


def run_scores(rewards: DataFrame) -> DataFrame:
    """Per run: mean throughput reward, mean cost reward, and ``(sum of both)^2``."""
    agg = rewards.groupBy("run_id").agg(F.avg("reward_thpt").alias("avg_perf"), F.avg("reward_cost").alias("avg_cost"))
    s = F.col("avg_perf") + F.col("avg_cost")
    return agg.select("run_id", "avg_perf", "avg_cost", (s * s).alias("score"))


def rolling_rewards(rewards: DataFrame, k: int = 20, chunked: bool = True) -> DataFrame:
    """Statistics of the last ``k`` rewards at the first tick and every ``k``-th tick.

    The ticks reported are 1 and the multiples of ``k``, whose windows are
    exactly the blocks of ticks ``(t - k, t]``; each block is one ordinary
    aggregation, and tick 1 is its own block.
    """
    ticks = prefix_scan(rewards, ["run_id"], ["second"], second_chunks(), {"tick": ("count", None)}, chunked=chunked)
    block = F.floor((F.col("tick") - 1) / k).cast("bigint")
    blocks = ticks.withColumn("block", block).groupBy("run_id", "block").agg(
        F.max("tick").alias("last_tick"), *_reward_stats()
    )
    full = blocks.filter(F.col("last_tick") == (F.col("block") + 1) * k).select(
        "run_id", F.col("last_tick").cast("int").alias("tick"), *REWARD_STATS
    )
    first = ticks.filter(F.col("tick") == 1).groupBy("run_id").agg(*_reward_stats()).select(
        "run_id", F.lit(1).alias("tick"), *REWARD_STATS
    )
    return first.unionByName(full.filter(F.col("tick") != 1))


REWARD_STATS = ["avg_perf", "min_perf", "max_perf", "avg_cost", "min_cost", "max_cost"]


def _reward_stats():
    return [
        F.avg("reward_thpt").alias("avg_perf"),
        F.min("reward_thpt").alias("min_perf"),
        F.max("reward_thpt").alias("max_perf"),
        F.avg("reward_cost").alias("avg_cost"),
        F.min("reward_cost").alias("min_cost"),
        F.max("reward_cost").alias("max_cost"),
    ]


def host_temperatures(resources: DataFrame, hot: float = 80.0) -> DataFrame:
    """Per run, host and CPU temperature metric: samples, mean, maximum and how many lie above ``hot``."""
    return resources.filter(F.col("metric").startswith("temp_")).groupBy("run_id", "host", "metric").agg(
        F.count("value").alias("samples"),
        F.avg("value").alias("mean_c"),
        F.max("value").alias("max_c"),
        F.count_if(F.col("value") > hot).alias("hot"),
    )


def host_resource_summary(resources: DataFrame) -> DataFrame:
    """Sample count, mean, minimum and maximum per run, host and metric."""
    return resources.groupBy("run_id", "host", "metric").agg(
        F.count("*").alias("samples"),
        F.avg("value").alias("avg_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def batch_keepup(batch_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Whether each run's consumer kept up with its trigger interval."""
    df = batch_log.join(runs.select("run_id", "window_ms"), "run_id")
    late = (F.col("processing_ms") + F.col("scheduling_ms")) > F.col("window_ms")
    agg = df.groupBy("run_id").agg(
        F.count("*").alias("batches"),
        F.sum("num_records").alias("records"),
        F.count_if(late).alias("late"),
        F.max("scheduling_ms").alias("max_scheduling_ms"),
    )
    return agg.withColumn("keeps_up", F.col("late") == 0)


def state_key(state) -> "F.Column":
    """Discretised controller state: throughput band (log2 MiB/s), backlog
    band (whole GiB) and logged limit (GiB), as one key."""
    thpt = F.floor(F.log2(F.lit(1.0) + F.greatest(F.coalesce(state[0], F.lit(0.0)), F.lit(0.0))))
    backlog_band = F.floor(F.coalesce(state[6], F.lit(0.0)))
    limit = F.round(F.coalesce(state[7], F.lit(-1.0)))
    return F.format_string("t%d|b%d|l%d", thpt.cast("int"), backlog_band.cast("int"), limit.cast("int"))


def fit_limit_policy(transitions: DataFrame, gamma: float = 0.9, iterations: int = 10) -> DataFrame:
    """Tabular fitted Q-iteration over recorded transitions.

    Reward is the throughput reward plus the cost reward of the next tick.
    Each iteration joins the transitions with the current state values of
    their next states and averages ``reward + gamma x value`` per (state,
    action); the value table is written out between iterations so lineage
    stays short. Returns every visited (state, action) with its value, its
    visit count and whether it is the state's best action.
    """
    t = transitions.filter(F.col("action").isNotNull()).select(
        state_key(F.col("state")).alias("s"),
        F.col("action").cast("int").alias("a"),
        (F.coalesce("reward_thpt", F.lit(0.0)) + F.coalesce("reward_cost", F.lit(0.0))).alias("r"),
        state_key(F.col("next_state")).alias("s_next"),
        F.col("done").alias("done"),
    )
    q = t.groupBy("s", "a").agg(F.avg("r").alias("q"), F.count("*").alias("visits"))
    for _ in range(iterations):
        v = q.groupBy("s").agg(F.max("q").alias("v")).withColumnRenamed("s", "s_next")
        target = t.join(v, "s_next", "left").select(
            "s", "a", (F.col("r") + F.when(F.col("done"), 0.0).otherwise(gamma * F.coalesce("v", F.lit(0.0)))).alias("y")
        )
        q = materialize(target.groupBy("s", "a").agg(F.avg("y").alias("q"), F.count("*").alias("visits")), "policy-q")
    best = Window.partitionBy("s").orderBy(F.desc("q"), F.asc("a"))
    return q.select(
        F.col("s").alias("state_key"),
        F.col("a").alias("action"),
        F.col("q").alias("q_value"),
        "visits",
        (F.row_number().over(best) == 1).alias("best"),
    )


def control_view(align: DataFrame, runs: DataFrame, gates: DataFrame, limits: DataFrame, chunked: bool = True) -> DataFrame:
    """The broker's control view of every logged second in one pass.

    Throughput, its change, the running peak and sticky loss, the backlog
    rule, the logged limit and the overload reason are columns of one frame:
    all windows share the partitioning by run and the order by second, so the
    plan sorts the seconds of each run once and needs no self-joins.
    """
    df = (
        align.join(gates.select("run_id", "payload_bytes"), "run_id")
        .join(runs.select("run_id", "broker_mode", "window_ms", "min_gib", "max_gib", "max_loss"), "run_id")
        .join(limits, ["run_id", "second"], "left")
    )
    processed = F.col("done_total") * F.col("payload_bytes") / MIB
    df = df.withColumn("processed_mib", processed).withColumn(
        "avg_mib_s", F.when(F.col("second") != 0, F.col("processed_mib") / F.col("second"))
    )
    df = prefix_scan(
        df, ["run_id"], ["second"], second_chunks(),
        {
            "prev_avg": ("lag", F.col("avg_mib_s")),
            "tick": ("count", None),
            "peak": ("max", F.col("avg_mib_s")),
            "prev_limit": ("lag", F.col("limit")),
        }, chunked=chunked)
    df = df.withColumn(
        "delta", F.when(F.col("tick") == 1, F.lit(0.0)).otherwise(F.col("avg_mib_s") - F.col("prev_avg"))
    )
    raw_loss = F.when(
        F.col("peak").isNull() | (F.col("peak") == 0) | F.col("avg_mib_s").isNull(), F.lit(0.0)
    ).otherwise(F.lit(100.0) * (F.lit(1.0) - F.col("avg_mib_s") / F.col("peak")))
    raw_backlog = (F.col("sent_total") - F.col("done_total")) * F.col("payload_bytes") / GIB
    defined = (
        F.when(~F.col("fresh"), F.lit(None).cast("double"))
        .when(raw_backlog >= 0, raw_backlog)
        .when(F.col("broker_mode").isin(*HOLDING_MODES), F.lit(None).cast("double"))
        .otherwise(F.lit(0.0))
    )
    df = df.withColumn("positive_loss", F.when(raw_loss > 0, raw_loss)).withColumn("defined_backlog", defined)
    df = prefix_scan(
        df, ["run_id"], ["second"], second_chunks(),
        {"sticky_loss": ("last", F.col("positive_loss")), "held_backlog": ("last", F.col("defined_backlog"))}, chunked=chunked)
    df = df.withColumn("loss_pct", F.coalesce("sticky_loss", F.lit(0.0))).withColumn(
        "backlog_gib", F.coalesce("held_backlog", F.lit(0.0))
    )
    b, lim = F.col("backlog_gib"), F.col("prev_limit")
    reason = (
        F.when((F.col("scheduling_ms") > F.col("window_ms")) & (F.col("loss_pct") >= F.col("max_loss")), "delay_loss")
        .when(b > F.col("max_gib"), "above_max")
        .when(lim.isNotNull() & (b > lim) & (lim > F.col("min_gib")), "above_limit")
    )
    skip = (F.col("processing_ms") == 0) | (b < F.col("min_gib"))
    return df.withColumn("reason", F.when(~skip, reason)).withColumn("reward_cost", cost_reward(F.col("limit")))


def overload_episodes(view: DataFrame) -> DataFrame:
    """Unbroken series of alerting seconds in the control view, one row each.

    A calm row ends an episode, a second that nobody logged does not. The
    number of calm rows so far is the same for all rows of an episode; it comes
    from a chunked scan, so an episode may cross any number of chunks.
    ``recovered`` says whether the run has a later row.
    """
    calm = F.col("reason").isNull().cast("long")
    rows = view.select("run_id", "second", "reason", "backlog_gib")
    marked = materialize(prefix_scan(rows, ["run_id"], ["second"], second_chunks(), {"calm": ("sum", calm)}), "episodes")
    episodes = marked.where(F.col("reason").isNotNull()).groupBy("run_id", "calm").agg(
        F.min("second").alias("start_second"),
        F.max("second").alias("end_second"),
        F.count("*").alias("alerts"),
        F.max("backlog_gib").alias("peak_backlog_gib"),
        F.min_by("reason", "second").alias("first_reason"),
    )
    ends = marked.groupBy("run_id").agg(F.max("second").alias("last_second"))
    return episodes.join(ends, "run_id").select(
        "run_id", "start_second", "end_second", "alerts", "peak_backlog_gib", "first_reason",
        (F.col("last_second") > F.col("end_second")).alias("recovered"),
    )


def transitions_from_view(view: DataFrame, chunked: bool = True) -> DataFrame:
    """Training table of state, action, reward and next state per run tick,
    from the control view (one row per logged second).

    The next tick's values are the previous row's in descending order of
    seconds, so both directions use the same chunked scan.
    """
    state = F.array(
        F.col("avg_mib_s").cast("double"),
        F.col("delta").cast("double"),
        F.col("scheduling_ms").cast("double"),
        F.col("processing_ms").cast("double"),
        (F.col("done_total") * F.col("payload_bytes") / GIB).cast("double"),
        (F.col("sent_total") * F.col("payload_bytes") / GIB).cast("double"),
        F.col("backlog_gib").cast("double"),
        F.col("limit").cast("double"),
    )
    rows = view.select(
        "run_id", "second", "tick", "limit", "avg_mib_s", "reward_cost", state.alias("state"),
        (-F.col("second")).alias("back"),
    )
    nxt = prefix_scan(
        rows, ["run_id"], ["back"], second_chunks("back"),
        {
            "next_limit": ("lag", F.col("limit")),
            "next_thpt": ("lag", F.col("avg_mib_s")),
            "next_cost": ("lag", F.col("reward_cost")),
            "next_state": ("lag", F.col("state")),
            "from_end": ("count", None),
        }, chunked=chunked)
    return nxt.filter(F.col("from_end") >= 2).select(
        "run_id",
        F.col("tick").cast("int").alias("tick"),
        "state",
        F.signum(F.col("next_limit") - F.col("limit")).cast("int").alias("action"),
        F.col("next_thpt").alias("reward_thpt"),
        F.col("next_cost").alias("reward_cost"),
        "next_state",
        (F.col("from_end") == 2).alias("done"),
    )
