"""Streaming jobs over the whole sf0.01 tables against their reference SQL.

Each job reads its table as a stream, ends its input and returns what it
wrote; the SQL states the result of one pass in arrival order, with frames
of a group split into attempts at gaps of more than 20 s.
"""

import os

import pytest

from compare import assert_same_rows, close, duck_rows
from stepgate.plans import grid_jobs as g
from stepgate.plans import particle_jobs as p
from stepgate.plans import stream_jobs as s

CASES = [
    ("frame_mean_stream", s.frame_mean_stream, s.FRAME_MEAN_STREAM_SQL),
    ("rank_mean_stream", s.rank_mean_stream, s.RANK_MEAN_STREAM_SQL),
    ("global_mean_stream", s.global_mean_stream, s.GLOBAL_MEAN_STREAM_SQL),
    ("cell_global_mean_stream", s.cell_global_mean_stream, s.STEP_MEAN_STREAM_SQL),
    ("array_global_mean_stream", s.array_global_mean_stream, s.STEP_MEAN_STREAM_SQL),
    ("rank_histogram_stream", s.rank_histogram_stream, s.RANK_HISTOGRAM_STREAM_SQL),
    ("global_histogram_stream", s.global_histogram_stream, s.GLOBAL_HISTOGRAM_STREAM_SQL),
    ("frame_histogram_global_stream", s.frame_histogram_global_stream, s.FRAME_HISTOGRAM_GLOBAL_STREAM_SQL),
    ("expired_groups_stream", s.expired_groups_stream, s.EXPIRED_GROUPS_STREAM_SQL),
    ("running_totals_stream", s.running_totals_stream, s.RUNNING_TOTALS_STREAM_SQL),
    ("grid_frames_ingest_stream", s.grid_frames_ingest_stream, g.DECODE_GRID_FRAMES_SQL),
    ("particle_frames_stream", s.particle_frames_stream, p.DECODE_PARTICLE_FRAMES_SQL),
    ("particle_mean_stream", s.particle_mean_stream, s.PARTICLE_MEAN_STREAM_SQL),
    ("particle_histogram_stream", s.particle_histogram_stream, s.PARTICLE_HISTOGRAM_STREAM_SQL),
    ("particle_displacement_stream", s.particle_displacement_stream, s.PARTICLE_DISPLACEMENT_STREAM_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_job_matches_reference_sql(spark, duck, sf_dir, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck_rows(duck, sql), rel=1e-6, abs_=1e-6)


def test_backlog_stream_matches_batch_backlog(spark, duck, sf_dir):
    from stepgate.plans import telemetry_jobs as t

    assert_same_rows(s.backlog_stream(spark, sf_dir), duck_rows(duck, t.BACKLOG_SQL), rel=1e-9, abs_=1e-9)


def test_stream_over_several_micro_batches_equals_one_pass(spark, duck, sf_dir, tmp_path):
    # The test splits the table by arrival time into four files, one per micro-batch.
    from pyspark.sql import functions as F

    frames = spark.read.parquet(f"{sf_dir}/grid_frames.parquet")
    t = F.unix_micros("received_at").cast("double")
    cuts = frames.select(t.alias("t")).approxQuantile("t", [0.25, 0.5, 0.75], 0.0)
    bounds = [float("-inf"), *cuts, float("inf")]
    source = str(tmp_path / "frames")
    for lo, hi in zip(bounds, bounds[1:]):
        frames.filter((t > lo) & (t <= hi)).coalesce(1).write.mode("append").parquet(source)
    run = s.run_gated(spark, sf_dir, "split", levels=("step",), source=source, max_files_per_trigger=1,
                      folder=str(tmp_path / "job"))
    got = {(r.run_id, r.step): (r.n, r.total) for r in run.read("groups").filter("kind = 'result'").collect()}
    _, one_pass = duck_rows(duck, s.STEP_MEAN_STREAM_SQL)
    want = {(r[0], r[1]): (r[2], r[3]) for r in one_pass}
    _, overfull = duck_rows(duck, s._GRID_ATTEMPTS_SQL + "SELECT run_id, step FROM step_attempts WHERE n > expected")
    # Every attempt released by one pass is released with the same values; a
    # stream may also release an attempt that turns over-full later.
    for key, (n, total) in want.items():
        assert key in got and got[key][0] == n
        assert close(got[key][1], total, rel=1e-6, abs_=1e-6)
    assert set(got) - set(want) <= {(r[0], r[1]) for r in overfull}


def test_stream_histogram_result_frames_hold_the_released_histograms(spark, sf_dir):
    import glob
    import struct

    # A tile may be released by more than one attempt, so compare, per
    # (run, rank, step, bin), the sorted percentages of all its releases.
    hist = s.rank_histogram_stream(spark, sf_dir)
    released = {}
    for r in hist.collect():
        released.setdefault((r.run_id, r.rank, r.step, r.bin), []).append(r.percent)
    root = spark.conf.get("spark.checkpoint.dir")
    folder = sorted(glob.glob(f"{root}/rank-histogram-stream-*/result_frames"), key=os.path.getmtime)[-1]
    packed = {}
    for r in spark.read.parquet(folder).collect():
        frame = bytes(r.frame)
        assert len(frame) == 88
        rank, step = struct.unpack("<ii", frame[:8])
        slots = struct.unpack("<20f", frame[8:])
        for b in range(10):
            assert slots[2 * b] == float(b)
            packed.setdefault((r.run_id, rank, step, b), []).append(slots[2 * b + 1])
    assert set(packed) == set(released)
    for key, values in released.items():
        got = sorted(packed[key])
        assert len(got) == len(values)
        assert all(abs(a - b) <= 1e-4 for a, b in zip(got, sorted(values)))
