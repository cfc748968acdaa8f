"""Telemetry jobs against their DuckDB reference SQL on sf0.01."""

import pytest

from compare import assert_same_rows, duck_rows
from stepgate.plans import telemetry_jobs as t

CASES = [
    ("read_batch_log", t.read_batch_log, t.READ_BATCH_LOG_SQL),
    ("read_send_log", t.read_send_log, t.READ_SEND_LOG_SQL),
    ("fleet_sent", t.fleet_sent, t.FLEET_SENT_SQL),
    ("align_progress", t.align_progress, t.ALIGN_PROGRESS_SQL),
    ("send_rates", t.send_rates, t.SEND_RATES_SQL),
    ("broker_totals", t.broker_totals, t.BROKER_TOTALS_SQL),
    ("running_throughput", t.running_throughput, t.RUNNING_THROUGHPUT_SQL),
    ("throughput_loss", t.throughput_loss, t.THROUGHPUT_LOSS_SQL),
    ("backlog", t.backlog, t.BACKLOG_SQL),
    ("limit_breaches", t.limit_breaches, t.LIMIT_BREACHES_SQL),
    ("overload_alerts", t.overload_alerts, t.OVERLOAD_ALERTS_SQL),
    ("overload_episodes", t.overload_episodes, t.OVERLOAD_EPISODES_SQL),
    ("score_rewards", t.score_rewards, t.SCORE_REWARDS_SQL),
    ("build_transitions", t.build_transitions, t.BUILD_TRANSITIONS_SQL),
    ("run_scores", t.run_scores, t.RUN_SCORES_SQL),
    ("rolling_rewards", t.rolling_rewards, t.ROLLING_REWARDS_SQL),
    ("batch_keepup", t.batch_keepup, t.BATCH_KEEPUP_SQL),
    ("backpressure_report", t.backpressure_report, t.BACKPRESSURE_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_telemetry_job_matches_reference_sql(spark, duck, sf_dir, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck_rows(duck, sql), rel=1e-9, abs_=1e-9)


def test_resource_log_matches_reference_sql(spark, duck, sf_dir):
    from stepgate.plans.ingest import READ_RESOURCE_LOG_SQL, HOST_RESOURCE_SUMMARY_SQL

    assert_same_rows(t.read_resource_log(spark, sf_dir), duck_rows(duck, READ_RESOURCE_LOG_SQL))
    assert_same_rows(t.host_resource_summary(spark, sf_dir), duck_rows(duck, HOST_RESOURCE_SUMMARY_SQL), rel=1e-9)


def test_log_ingest_counts_add_up(spark, duck, sf_dir):
    counts = {(r.run_id, r.log): (r.rows, r.rejected) for r in t.run_log_ingest(spark, sf_dir).collect()}
    assert counts, "no logs ingested"
    batch_rows = dict(duck.execute(
        "SELECT run_id, count(*) FROM (" + t.READ_BATCH_LOG_SQL + ") GROUP BY run_id").fetchall())
    send_rows = dict(duck.execute(
        "SELECT run_id, count(*) FROM (" + t.READ_SEND_LOG_SQL + ") GROUP BY run_id").fetchall())
    for (run, log), (rows, rejected) in counts.items():
        if log == "batch":
            assert rows == batch_rows.get(run, 0)
        if log == "broker":
            assert rows == send_rows.get(run, 0)
        assert rejected >= 0
    # Non-header lines are either kept or rejected: kept batch lines plus rejects cover them all.
    data_lines = dict(duck.execute(
        "SELECT regexp_extract(path, 'logs/([^/]+)/', 1), count(*) FROM batch_log_lines "
        "WHERE regexp_matches(trim(line), '^[0-9]') GROUP BY 1").fetchall())
    for run, n in data_lines.items():
        rows, rejected = counts[(run, "batch")]
        assert rows + rejected == n


def test_standalone_alert_operator_equals_control_view(spark, sf_dir):
    from stepgate.operators import telemetry as tm

    c = t.chain(spark, sf_dir)
    standalone = tm.overload_alerts(c.backlog, c.align, c.loss, c.limits, c.runs)
    fused = t.overload_alerts(spark, sf_dir)
    assert sorted(map(tuple, standalone.collect())) == sorted(map(tuple, fused.collect()))
