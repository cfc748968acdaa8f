"""Plan checks: Python only in Arrow batches, no step that moves every row into one task."""

import re

import pytest

from stepgate.plans import grid_jobs, particle_jobs, quality_jobs, result_jobs, telemetry_jobs

JOBS = [
    grid_jobs.decode_grid_frames, grid_jobs.decode_grid_cells, grid_jobs.split_frame_headers,
    grid_jobs.frame_payload_totals, grid_jobs.frames_per_second, grid_jobs.step_completion_time,
    grid_jobs.late_arrivals, grid_jobs.frame_mean, grid_jobs.frame_histogram, grid_jobs.rank_totals,
    grid_jobs.rank_mean, grid_jobs.global_mean, grid_jobs.incomplete_grid_groups, grid_jobs.rank_histogram,
    grid_jobs.global_histogram, grid_jobs.two_level_summary, grid_jobs.grid_smoothing, grid_jobs.grid_convergence,
    particle_jobs.decode_particle_frames, particle_jobs.atom_rank_mean, particle_jobs.atom_global_mean,
    particle_jobs.atom_rank_histogram, particle_jobs.atom_global_histogram, particle_jobs.atom_step_pairs,
    particle_jobs.step_displacement, particle_jobs.incomplete_particle_steps,
    quality_jobs.frame_rejects, quality_jobs.repeated_frames,
    telemetry_jobs.read_batch_log, telemetry_jobs.read_send_log, telemetry_jobs.read_resource_log,
    telemetry_jobs.fleet_sent, telemetry_jobs.align_progress, telemetry_jobs.send_rates,
    telemetry_jobs.broker_totals, telemetry_jobs.running_throughput, telemetry_jobs.throughput_loss,
    telemetry_jobs.backlog, telemetry_jobs.limit_breaches, telemetry_jobs.overload_alerts,
    telemetry_jobs.score_rewards, telemetry_jobs.build_transitions, telemetry_jobs.run_scores,
    telemetry_jobs.rolling_rewards, telemetry_jobs.host_resource_summary, telemetry_jobs.batch_keepup,
    telemetry_jobs.backpressure_report, result_jobs.run_overview,
]

UNPARTITIONED_WINDOW = re.compile(r"Window \[.*\], \[\], \[")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_keeps_work_distributed(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan, "row-at-a-time Python UDF"
    assert "SinglePartition" not in plan, "all rows moved into one partition"
    assert not UNPARTITIONED_WINDOW.search(plan), "window without a partition key"
