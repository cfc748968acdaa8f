"""Result frames, CSV results, reports, run overview and policy fit."""

import math
import struct

from compare import assert_same_rows, duck_rows
from stepgate.plans import grid_jobs as g
from stepgate.plans import result_jobs as r
from stepgate.plans import telemetry_jobs as t


def test_mean_result_frames_decode_to_rank_means(spark, sf_dir):
    frames = {(row.run_id, bytes(row.frame)) for row in r.encode_mean_results(spark, sf_dir).collect()}
    means = g.rank_mean(spark, sf_dir).collect()
    assert len(frames) == len({(m.run_id, m.rank, m.step) for m in means})
    decoded = {}
    for run_id, frame in frames:
        assert len(frame) == 16 and frame[12:] == b"\0\0\0\0"
        rank, step, mean = struct.unpack("<iif", frame[:12])
        decoded[(run_id, rank, step)] = mean
    for m in means:
        got = decoded[(m.run_id, m.rank, m.step)]
        want = struct.unpack("<f", struct.pack("<f", m.mean))[0] if not math.isnan(m.mean) else float("nan")
        assert (math.isnan(got) and math.isnan(want)) or got == want


def test_histogram_result_frames_hold_each_percent_in_its_slot(spark, sf_dir):
    hist = {}
    for row in g.rank_histogram(spark, sf_dir).collect():
        hist.setdefault((row.run_id, row.rank, row.step), {})[row.bin] = row.percent
    frames = r.encode_histogram_results(spark, sf_dir).collect()
    assert len(frames) == len(hist)
    for row in frames:
        frame = bytes(row.frame)
        assert len(frame) == 88
        rank, step = struct.unpack("<ii", frame[:8])
        slots = struct.unpack("<20f", frame[8:])
        expected = hist[(row.run_id, rank, step)]
        for b in range(10):
            assert slots[2 * b] == float(b)
            assert math.isclose(slots[2 * b + 1], expected[b], rel_tol=1e-6, abs_tol=1e-6)


def test_mean_results_csv_reads_back_unchanged(spark, duck, sf_dir):
    source = g.rank_mean(spark, sf_dir).select("run_id", "rank", "step", "mean")
    back = r.mean_results_csv(spark, sf_dir)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, source.collect()))
    sql = "SELECT run_id, rank, step, mean FROM (" + g.RANK_MEAN_SQL + ")"
    assert_same_rows(back, duck_rows(duck, sql), rel=1e-9, abs_=1e-9)


def test_report_lines_render_every_result(spark, sf_dir):
    from stepgate.plans import particle_jobs as p

    lines = r.report_lines(spark, sf_dir)
    per_kind = {row.kind: row["count"] for row in lines.groupBy("kind").count().collect()}
    assert per_kind.get("mean", 0) == g.global_mean(spark, sf_dir).count()
    assert per_kind.get("histogram", 0) == g.global_histogram(spark, sf_dir).count() // 10
    assert per_kind.get("particle", 0) == p.step_displacement(spark, sf_dir).count()
    assert per_kind.get("preview", 0) > 0
    per_run = lines.filter("kind = 'preview'").groupBy("run_id").count().collect()
    assert all(row["count"] <= r.REPORT_PREVIEW_ROWS for row in per_run)


def test_run_overview_adds_up_the_other_jobs(spark, sf_dir):
    from stepgate.plans import particle_jobs as p
    from stepgate.plans import quality_jobs as q

    over = {row.run_id: row for row in r.run_overview(spark, sf_dir).collect()}
    runs = {row.run_id for row in spark.read.parquet(f"{sf_dir}/runs.parquet").select("run_id").collect()}
    assert set(over) == runs

    def per_run(df):
        return {row.run_id: row["count"] for row in df.groupBy("run_id").count().collect()}

    grid = spark.read.parquet(f"{sf_dir}/grid_frames.parquet").select("run_id")
    parts = spark.read.parquet(f"{sf_dir}/particle_frames.parquet").select("run_id")
    frames = per_run(grid.unionByName(parts))
    rejected = per_run(q.frame_rejects(spark, sf_dir))
    complete = per_run(g.global_mean(spark, sf_dir).select("run_id").unionByName(
        p.atom_global_mean(spark, sf_dir).select("run_id")))
    incomplete = per_run(g.incomplete_grid_groups(spark, sf_dir).filter("level = 'step'").select("run_id").unionByName(
        p.incomplete_particle_steps(spark, sf_dir).select("run_id")))
    batches = per_run(t.read_batch_log(spark, sf_dir))
    scores = {row.run_id: row.score for row in t.run_scores(spark, sf_dir).collect()}
    for run_id, row in over.items():
        assert row.frames == frames.get(run_id, 0)
        assert row.rejected == rejected.get(run_id, 0)
        assert row.complete_steps == complete.get(run_id, 0)
        assert row.incomplete_steps == incomplete.get(run_id, 0)
        assert row.batches == batches.get(run_id, 0)
        want = scores.get(run_id)
        assert (want is None and row.score is None) or math.isclose(row.score, want, rel_tol=1e-9)


def test_limit_policy_fit_scores_every_visited_state(spark, sf_dir):
    q = t.limit_policy_fit(spark, sf_dir).collect()
    assert q, "no transitions"
    best = {}
    for row in q:
        assert row.action in (-1, 0, 1)
        assert math.isfinite(row.q_value)
        best[row.state_key] = best.get(row.state_key, 0) + int(row.best)
    assert all(v == 1 for v in best.values())
