"""Telemetry jobs over the logs of recorded runs, each taking ``(spark, data_dir)``.

The batch log, broker log and runs sheet feed one chain of derived tables:
fleet totals, an as-of alignment with the consumer's progress, throughput,
loss and backlog; the jobs below read from that chain. The SQL constants state
the same results for DuckDB over the raw line tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepgate.functions.columns import gate_sizes
from stepgate.operators import telemetry as tm
from stepgate.session import materialize, table_path
from stepgate.sinks.tables import write_by_run
from stepgate.sources import logs
from stepgate.sources.tables import read_log_lines, read_runs


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_log_lines(spark, table_path(data_dir, name))


def batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.read_batch_log(_lines(spark, data_dir, "batch_log_lines"))


def send_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.read_send_log(_lines(spark, data_dir, "broker_log_lines"))


class Chain:
    """The derived telemetry tables of all runs, each built on first use.

    The as-of alignment is written out and read back when first needed: every
    later series is an ordered scan over it, and without the cut each scan
    would re-plan and re-derive the parse and the alignment.
    """

    def __init__(self, runs: DataFrame, batch_lines: DataFrame, broker_lines: DataFrame):
        self.runs = runs
        self.gates = gate_sizes(runs)
        self.send = logs.read_send_log(broker_lines)
        self.batches = logs.read_batch_log(batch_lines)

    @cached_property
    def fleet(self) -> DataFrame:
        return tm.fleet_sent(self.send, self.runs)

    @cached_property
    def align(self) -> DataFrame:
        aligned = tm.align_progress(self.fleet, self.batches, self.runs)
        return materialize(aligned, "align-progress")

    @cached_property
    def throughput(self) -> DataFrame:
        return tm.running_throughput(self.align, self.gates)

    @cached_property
    def loss(self) -> DataFrame:
        return tm.throughput_loss(self.throughput)

    @cached_property
    def backlog(self) -> DataFrame:
        return tm.backlog(self.align, self.runs, self.gates)

    @cached_property
    def limits(self) -> DataFrame:
        return tm.logged_limits(self.send)

    @cached_property
    def rewards(self) -> DataFrame:
        return tm.score_rewards(self.throughput, self.limits)


def chain(spark: SparkSession, data_dir: str) -> Chain:
    """The derived telemetry tables of all runs, as lazy DataFrames."""
    return chain_of(
        read_runs(spark, data_dir),
        _lines(spark, data_dir, "batch_log_lines"),
        _lines(spark, data_dir, "broker_log_lines"),
    )


def chain_of(runs: DataFrame, batch_lines: DataFrame, broker_lines: DataFrame) -> Chain:
    """The derived telemetry tables from any batch-log and broker-log lines."""
    return Chain(runs, batch_lines, broker_lines)


# ---------------------------------------------------------------------------
# Parsed logs


def read_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consumer's per-batch log lines of all runs as typed rows."""
    return batch_log(spark, data_dir)


def read_send_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide broker log lines as one row per run, broker, second and socket."""
    return send_log(spark, data_dir)


def read_resource_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host-monitor logs as one row per run, host, second and metric."""
    return logs.read_resource_log(_lines(spark, data_dir, "dstat_lines"))


# ---------------------------------------------------------------------------
# Derived series


def fleet_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages sent by all brokers of a run per logged second."""
    return chain(spark, data_dir).fleet


def align_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged broker second with the consumer's progress at that instant."""
    return chain(spark, data_dir).align


def send_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-interval messages and MiB of each broker socket."""
    c = chain(spark, data_dir)
    return tm.send_rates(c.send, c.gates)


def broker_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker and second: sent, queued, received, MiB and average MiB/s."""
    c = chain(spark, data_dir)
    return tm.broker_totals(c.send, c.gates)


def running_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative processed MiB per elapsed second, its change, and batch delay."""
    return chain(spark, data_dir).throughput


def throughput_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throughput loss against the running peak, sticky at the last positive value."""
    return chain(spark, data_dir).loss


def backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """GiB sent but not yet processed, per run and second."""
    return chain(spark, data_dir).backlog


def limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds in which a static-limit run's backlog exceeded its fixed limit."""
    c = chain(spark, data_dir)
    return tm.limit_breaches(c.backlog, c.runs)


def control_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged second with throughput, loss, backlog, limit and alert reason."""
    c = chain(spark, data_dir)
    return tm.control_view(c.align, c.runs, c.gates, c.limits)


def overload_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds in which the dynamic broker's overload conditions hold."""
    view = control_view(spark, data_dir)
    return view.filter(F.col("reason").isNotNull()).select("run_id", "second", "reason")


def overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive overload alerts of a run joined into episodes."""
    return tm.overload_episodes(control_view(spark, data_dir))


def score_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second throughput, change and cost rewards."""
    return chain(spark, data_dir).rewards


def build_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """State, action, reward and next state per run tick."""
    c = chain(spark, data_dir)
    view = tm.control_view(c.align, c.runs, c.gates, c.limits)
    return tm.transitions_from_view(view)


def run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean throughput and cost reward per run, and their combined score."""
    return tm.run_scores(chain(spark, data_dir).rewards)


ROLLING_WINDOW_TICKS = 20


def rolling_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of the last 20 rewards at the first and every 20th tick."""
    c = chain(spark, data_dir)
    return tm.rolling_rewards(c.rewards, ROLLING_WINDOW_TICKS)


def host_resource_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample count, mean, minimum and maximum per run, host and metric."""
    return tm.host_resource_summary(read_resource_log(spark, data_dir))


def batch_keepup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each run's consumer kept up with its trigger interval."""
    return tm.batch_keepup(batch_log(spark, data_dir), read_runs(spark, data_dir))


def backpressure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and logged second: throughput, loss, backlog, limit and alert,
    written with one folder for each run below the checkpoint folder."""
    report = control_view(spark, data_dir).select(
        "run_id",
        "second",
        "avg_mib_s",
        "loss_pct",
        "backlog_gib",
        F.col("limit").cast("double").alias("limit_gib"),
        F.col("reason").isNotNull().alias("alert"),
    )
    return write_by_run(report, "backpressure-report")


POLICY_DISCOUNT = 0.9
POLICY_ITERATIONS = 10


def limit_policy_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action values of the backlog-limit controller, fitted from all runs' transitions."""
    return tm.fit_limit_policy(build_transitions(spark, data_dir), POLICY_DISCOUNT, POLICY_ITERATIONS)


def run_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and lines rejected per run and log kind, over all three logs."""
    from stepgate.plans.ingest import log_ingest_counts

    return log_ingest_counts(spark, data_dir)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_NUMBER = r"^-?[0-9]+(\.[0-9]*)?([eE][-+]?[0-9]+)?$"
_UPTO = "OVER (PARTITION BY run_id ORDER BY second ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

TELEMETRY_SQL = f"""
WITH gates AS (
  SELECT run_id, 4 * side * side AS payload_bytes
  FROM (SELECT *, floor(sqrt(((message_bytes - 8) // 4)::DOUBLE))::BIGINT AS side FROM runs)
),
bl_raw AS (
  SELECT regexp_extract(path, 'logs/([^/]+)/', 1) AS run_id, line_no, string_split(trim(line), ';') AS p
  FROM batch_log_lines WHERE regexp_matches(trim(line), '^-?[0-9]+;-?[0-9]+;-?[0-9]+;-?[0-9]+$')
),
bl AS (
  SELECT run_id, batch_time_ms, num_records, processing_ms, scheduling_ms,
         batch_time_ms + scheduling_ms + processing_ms AS finished_ms
  FROM (
    SELECT run_id, p[1]::BIGINT AS batch_time_ms, arg_min(p[2]::BIGINT, line_no) AS num_records,
           arg_min(p[3]::BIGINT, line_no) AS processing_ms, arg_min(p[4]::BIGINT, line_no) AS scheduling_ms
    FROM bl_raw GROUP BY run_id, p[1]::BIGINT)
),
sl_raw AS (
  SELECT regexp_extract(path, 'logs/([^/]+)/', 1) AS run_id, regexp_extract(path, '([^/]+)\\.csv$', 1) AS broker,
         line_no, string_split(trim(line), ',') AS f
  FROM broker_log_lines
),
sl_ok AS (
  SELECT *, len(f) AS nf, f[1]::DOUBLE::INTEGER AS second FROM sl_raw
  WHERE len(f) >= 18 AND (len(f) - 12) % 6 = 0
    AND list_bool_and(list_transform(f, lambda x: regexp_matches(trim(x), '{_NUMBER}')))
),
sl_first AS (SELECT run_id, broker, second, arg_min(f, line_no) AS f, arg_min(nf, line_no) AS nf FROM sl_ok GROUP BY ALL),
send_log AS (
  SELECT run_id, broker, second, f[2 + 6 * j]::DOUBLE::INTEGER AS socket, f[3 + 6 * j]::DOUBLE::BIGINT AS sent_total,
         f[7 + 6 * j]::DOUBLE::INTEGER AS status, f[3 + 6 * k]::DOUBLE::BIGINT AS queued,
         f[4 + 6 * k]::DOUBLE::BIGINT AS broker_sent, f[10 + 6 * k]::DOUBLE AS backlog_gib,
         f[11 + 6 * k]::DOUBLE AS limit_gib, f[12 + 6 * k]::DOUBLE AS loss_pct
  FROM (SELECT *, (nf - 12) // 6 AS k, unnest(range((nf - 12) // 6)) AS j FROM sl_first)
),
pb AS (SELECT run_id, broker, second, max(broker_sent) AS broker_sent FROM send_log GROUP BY ALL),
ps AS (SELECT run_id, second, count(*) AS reporting, sum(broker_sent) AS total FROM pb GROUP BY ALL),
fleet AS (
  SELECT ps.run_id, ps.second, ps.reporting, ps.reporting = r.n_brokers AS fresh,
         coalesce(last_value(CASE WHEN ps.reporting = r.n_brokers THEN ps.total END IGNORE NULLS)
                  OVER (PARTITION BY ps.run_id ORDER BY ps.second ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT AS sent_total
  FROM ps JOIN runs r ON ps.run_id = r.run_id
),
align AS (
  SELECT f.run_id, f.second, any_value(f.sent_total) AS sent_total, any_value(f.fresh) AS fresh,
         coalesce(sum(b.num_records), 0)::BIGINT AS done_total,
         coalesce(arg_max(b.processing_ms, [b.finished_ms, b.batch_time_ms]), 0)::BIGINT AS processing_ms,
         coalesce(arg_max(b.scheduling_ms, [b.finished_ms, b.batch_time_ms]), 0)::BIGINT AS scheduling_ms
  FROM fleet f JOIN runs r ON f.run_id = r.run_id
  LEFT JOIN bl b ON b.run_id = f.run_id AND b.finished_ms <= r.start_ms + 1000 * f.second
  GROUP BY f.run_id, f.second
),
rt0 AS (
  SELECT a.*, a.done_total * g.payload_bytes / 1048576.0 AS processed_mib,
         CASE WHEN a.second <> 0 THEN a.done_total * g.payload_bytes / 1048576.0 / a.second END AS avg_mib_s
  FROM align a JOIN gates g ON a.run_id = g.run_id
),
rt AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 THEN 0.0 ELSE avg_mib_s - lag(avg_mib_s) OVER w END AS delta,
         processing_ms + scheduling_ms AS total_delay_ms
  FROM rt0 WINDOW w AS (PARTITION BY run_id ORDER BY second)
),
lo AS (SELECT run_id, second, avg_mib_s, max(avg_mib_s) {_UPTO} AS peak FROM rt),
lo2 AS (SELECT *, CASE WHEN peak IS NULL OR peak = 0 OR avg_mib_s IS NULL THEN 0.0 ELSE 100.0 * (1 - avg_mib_s / peak) END AS raw FROM lo),
loss AS (
  SELECT run_id, second, peak,
         coalesce(last_value(CASE WHEN raw > 0 THEN raw END IGNORE NULLS) {_UPTO}, 0.0) AS loss_pct
  FROM lo2
),
bk AS (
  SELECT a.run_id, a.second, a.fresh, r.broker_mode,
         (a.sent_total - a.done_total) * g.payload_bytes / 1073741824.0 AS raw
  FROM align a JOIN gates g ON a.run_id = g.run_id JOIN runs r ON a.run_id = r.run_id
),
backlog AS (
  SELECT run_id, second,
         coalesce(last_value(CASE WHEN NOT fresh THEN NULL WHEN raw >= 0 THEN raw
                                  WHEN broker_mode = 'dynamic' THEN NULL ELSE 0.0 END IGNORE NULLS) {_UPTO}, 0.0) AS backlog_gib
  FROM bk
),
lim AS (SELECT run_id, second, min(limit_gib) AS "limit" FROM send_log GROUP BY ALL),
rewards AS (
  SELECT rt.run_id, rt.second, rt.avg_mib_s AS reward_thpt, rt.delta AS reward_change,
         2.0 * (4 - l."limit") / 26.0 + 1 AS reward_cost
  FROM rt LEFT JOIN lim l ON rt.run_id = l.run_id AND rt.second = l.second
),
alerts AS (
  SELECT run_id, second, reason FROM (
    SELECT b.run_id, b.second,
      CASE WHEN a.scheduling_ms > r.window_ms AND lo.loss_pct >= r.max_loss THEN 'delay_loss'
           WHEN b.backlog_gib > r.max_gib THEN 'above_max'
           WHEN pl IS NOT NULL AND b.backlog_gib > pl AND pl > r.min_gib THEN 'above_limit' END AS reason,
      a.processing_ms, b.backlog_gib, r.min_gib
    FROM (SELECT b.*, lag(l."limit") OVER (PARTITION BY b.run_id ORDER BY b.second) AS pl
          FROM backlog b LEFT JOIN lim l ON b.run_id = l.run_id AND b.second = l.second) b
    JOIN align a ON a.run_id = b.run_id AND a.second = b.second
    JOIN loss lo ON lo.run_id = b.run_id AND lo.second = b.second
    JOIN runs r ON r.run_id = b.run_id)
  WHERE NOT (processing_ms = 0 OR backlog_gib < min_gib) AND reason IS NOT NULL
)
"""

READ_BATCH_LOG_SQL = TELEMETRY_SQL + "SELECT * FROM bl"
READ_SEND_LOG_SQL = TELEMETRY_SQL + "SELECT * FROM send_log"
FLEET_SENT_SQL = TELEMETRY_SQL + "SELECT * FROM fleet"
ALIGN_PROGRESS_SQL = TELEMETRY_SQL + "SELECT * FROM align"
SEND_RATES_SQL = (
    TELEMETRY_SQL
    + """
SELECT s.run_id, s.broker, s.socket, s.second,
       (s.sent_total - lag(s.sent_total, 1, 0) OVER (PARTITION BY s.run_id, s.broker, s.socket ORDER BY s.second))::BIGINT AS msgs,
       (s.sent_total - lag(s.sent_total, 1, 0) OVER (PARTITION BY s.run_id, s.broker, s.socket ORDER BY s.second)) * g.payload_bytes / 1048576.0 AS mib,
       s.sent_total * g.payload_bytes / 1048576.0 AS total_mib
FROM send_log s JOIN gates g ON s.run_id = g.run_id
"""
)
BROKER_TOTALS_SQL = (
    TELEMETRY_SQL
    + """
SELECT t.run_id, t.broker, t.second, t.sent::BIGINT AS sent, t.queued, (t.sent + t.queued)::BIGINT AS received,
       t.sent * g.payload_bytes / 1048576.0 AS mib,
       CASE WHEN t.second <> 0 THEN t.sent * g.payload_bytes / 1048576.0 / t.second END AS avg_mib_s
FROM (SELECT run_id, broker, second, sum(sent_total) AS sent, max(queued) AS queued FROM send_log GROUP BY ALL) t
JOIN gates g ON t.run_id = g.run_id
"""
)
RUNNING_THROUGHPUT_SQL = (
    TELEMETRY_SQL + "SELECT run_id, second, processed_mib, avg_mib_s, delta, total_delay_ms FROM rt"
)
THROUGHPUT_LOSS_SQL = TELEMETRY_SQL + "SELECT * FROM loss"
BACKLOG_SQL = TELEMETRY_SQL + "SELECT * FROM backlog"
LIMIT_BREACHES_SQL = (
    TELEMETRY_SQL
    + """
SELECT b.run_id, b.second, b.backlog_gib, r.limit_gib
FROM backlog b JOIN runs r ON b.run_id = r.run_id
WHERE r.limit_gib IS NOT NULL AND b.backlog_gib > r.limit_gib
"""
)
OVERLOAD_ALERTS_SQL = TELEMETRY_SQL + "SELECT * FROM alerts"
OVERLOAD_EPISODES_SQL = (
    TELEMETRY_SQL
    + """,
marked AS (
  SELECT b.run_id, b.second, b.backlog_gib, al.reason, max(b.second) OVER (PARTITION BY b.run_id) AS last_second,
         count(*) FILTER (WHERE al.reason IS NULL) OVER (PARTITION BY b.run_id ORDER BY b.second) AS calm
  FROM backlog b LEFT JOIN alerts al ON al.run_id = b.run_id AND al.second = b.second
)
SELECT run_id, min(second) AS start_second, max(second) AS end_second, count(*) AS alerts,
       max(backlog_gib) AS peak_backlog_gib, arg_min(reason, second) AS first_reason, max(last_second) > max(second) AS recovered
FROM marked WHERE reason IS NOT NULL GROUP BY run_id, calm
"""
)
SCORE_REWARDS_SQL = TELEMETRY_SQL + "SELECT * FROM rewards"
RUN_SCORES_SQL = (
    TELEMETRY_SQL
    + """
SELECT run_id, avg(reward_thpt) AS avg_perf, avg(reward_cost) AS avg_cost,
       (avg(reward_thpt) + avg(reward_cost)) ^ 2 AS score
FROM rewards GROUP BY run_id
"""
)
ROLLING_REWARDS_SQL = (
    TELEMETRY_SQL
    + """,
ticks AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY second) AS tick FROM rewards)
SELECT a.run_id, a.tick::INTEGER AS tick,
       avg(b.reward_thpt) AS avg_perf, min(b.reward_thpt) AS min_perf, max(b.reward_thpt) AS max_perf,
       avg(b.reward_cost) AS avg_cost, min(b.reward_cost) AS min_cost, max(b.reward_cost) AS max_cost
FROM ticks a JOIN ticks b ON a.run_id = b.run_id AND b.tick BETWEEN greatest(1, a.tick - 19) AND a.tick
WHERE a.tick = 1 OR a.tick % 20 = 0
GROUP BY a.run_id, a.tick
"""
)
BATCH_KEEPUP_SQL = (
    TELEMETRY_SQL
    + """
SELECT b.run_id, count(*) AS batches, sum(num_records)::BIGINT AS records,
       count(*) FILTER (WHERE processing_ms + scheduling_ms > r.window_ms) AS late,
       max(scheduling_ms) AS max_scheduling_ms,
       count(*) FILTER (WHERE processing_ms + scheduling_ms > r.window_ms) = 0 AS keeps_up
FROM bl b JOIN runs r ON b.run_id = r.run_id GROUP BY b.run_id
"""
)
BUILD_TRANSITIONS_SQL = (
    TELEMETRY_SQL
    + """,
st AS (
  SELECT rt.run_id, rt.second,
         row_number() OVER (PARTITION BY rt.run_id ORDER BY rt.second) AS tick,
         count(*) OVER (PARTITION BY rt.run_id) AS ticks,
         [rt.avg_mib_s, rt.delta, rt.scheduling_ms::DOUBLE, rt.processing_ms::DOUBLE,
          rt.done_total * g.payload_bytes / 1073741824.0, rt.sent_total * g.payload_bytes / 1073741824.0,
          b.backlog_gib, l."limit"::DOUBLE] AS state,
         l."limit" AS lim, w.reward_thpt, w.reward_cost
  FROM rt JOIN gates g ON rt.run_id = g.run_id
  JOIN backlog b ON b.run_id = rt.run_id AND b.second = rt.second
  JOIN rewards w ON w.run_id = rt.run_id AND w.second = rt.second
  LEFT JOIN lim l ON l.run_id = rt.run_id AND l.second = rt.second
)
SELECT a.run_id, a.tick::INTEGER AS tick, a.state, sign(n.lim - a.lim)::INTEGER AS action,
       n.reward_thpt, n.reward_cost, n.state AS next_state, n.tick = a.ticks AS done
FROM st a JOIN st n ON n.run_id = a.run_id AND n.tick = a.tick + 1
"""
)
BACKPRESSURE_REPORT_SQL = (
    TELEMETRY_SQL
    + """
SELECT f.run_id, f.second, rt.avg_mib_s, lo.loss_pct, b.backlog_gib, l."limit"::DOUBLE AS limit_gib,
       al.reason IS NOT NULL AS alert
FROM fleet f
LEFT JOIN rt ON rt.run_id = f.run_id AND rt.second = f.second
LEFT JOIN loss lo ON lo.run_id = f.run_id AND lo.second = f.second
LEFT JOIN backlog b ON b.run_id = f.run_id AND b.second = f.second
LEFT JOIN lim l ON l.run_id = f.run_id AND l.second = f.second
LEFT JOIN alerts al ON al.run_id = f.run_id AND al.second = f.second
"""
)
