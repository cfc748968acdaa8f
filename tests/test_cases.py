"""Hand-checkable cases on small inputs built here (all frames are made up for the tests)."""

import datetime
import math
import os
import struct
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepgate.functions import codec
from stepgate.functions.columns import gate_sizes, modulo_bin
from stepgate.operators import atoms as at
from stepgate.operators import grid
from stepgate.operators import telemetry as tm
from stepgate.sinks import results as sinks
from stepgate.sources import frames as fr
from stepgate.sources.tables import RUNS_SCHEMA
from stepgate.streaming.jobs import read_batch_lines
from stepgate.streaming.start import start_stream

T0 = datetime.datetime(2026, 1, 1, 12, 0, 0)


def grid_frame(rank, step, cells):
    return struct.pack(f"<ii{len(cells)}f", rank, step, *cells)


def particle_frame(step, rank, n_global, width, atoms):
    body = b""
    for gid, species, reals in atoms:
        fmt = "<ii10f" if width == 4 else "<ii10d"
        body += struct.pack(fmt, gid, species, *reals)
    return struct.pack("<5i", step, rank, len(atoms), n_global, width) + body


def frames_df(spark, rows):
    data = [("run-x", "mq-01:5560", T0 + datetime.timedelta(seconds=s), bytearray(f)) for s, f in rows]
    return spark.createDataFrame(data, fr.FRAME_SCHEMA)


def runs_df(spark, **kw):
    base = dict(
        run_id="run-x", job="global_mean", start_ms=0, duration_s=10, message_bytes=24, n_ranks=2, tiles_x=2,
        tiles_y=1, n_brokers=1, n_sockets=1, broker_mode="static", window_ms=2000, min_gib=4, max_gib=8,
        max_loss=5, limit_gib=None, real_width=None, n_atoms=None,
    )
    base.update(kw)
    return spark.createDataFrame([tuple(base[f.name] for f in RUNS_SCHEMA.fields)], RUNS_SCHEMA)


def test_grid_frame_decodes_and_summarizes(spark):
    frame = bytes.fromhex("00000000" "01000000" "0000803f" "00000040" "00004040" "00008040")
    df = frames_df(spark, [(0, frame)])
    (row,) = fr.decode_grid(df).collect()
    assert (row.rank, row.step, row.values) == (0, 1, [1.0, 2.0, 3.0, 4.0])
    (s,) = grid.frame_mean(fr.summarize_grid(df)).collect()
    assert (s.n, s.total, s.mean) == (4, 10.0, 2.5)
    (h,) = fr.summarize_grid(df).collect()
    assert h.counts == [0, 1, 1, 1, 1, 0, 0, 0, 0, 0]


def test_bins_truncate_then_wrap(spark):
    values = [-0.5, -1.5, -10.2, 9.99, 23.7, 3e10, float("nan"), float("inf"), float("-inf")]
    expected = [0, 9, 0, 9, 3, 0, 0, 0, 0]
    assert list(codec.modulo_bins(np.array(values, dtype=np.float64))) == expected
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r.b for r in df.select(modulo_bin("v").alias("b")).collect()] == expected
    # 3e10 stored as f32 is 30000001024, whose remainder on division by 10 is 4.
    assert codec.modulo_bins(np.array([3e10], dtype=np.float32))[0] == 4


def test_gate_sizes_follow_the_message_budget(spark):
    df = spark.createDataFrame(
        [("a", 264, 1), ("b", 10000, 1), ("c", 30000, 4)], "run_id string, message_bytes int, n_ranks int"
    )
    got = {r.run_id: (r.side, r.per_rank, r.per_step, r.frame_bytes) for r in gate_sizes(df).collect()}
    assert got == {"a": (8, 64, 64, 264), "b": (49, 2401, 2401, 9612), "c": (86, 7396, 29584, 29592)}


def test_markers_are_dropped_and_bad_lengths_rejected(spark):
    rows = [(0, b""), (1, b"\0\0"), (2, b"\0" * 8), (3, b"\0" * 14), (4, grid_frame(0, 1, [1.0]))]
    df = frames_df(spark, rows)
    assert fr.decode_grid(df).count() == 1
    rejects = fr.grid_rejects(df).collect()
    assert [(r.length, r.reason) for r in rejects] == [(14, "bad_length")]
    assert fr.split_headers(df).count() == 3


def test_global_mean_weights_cells_not_ranks(spark):
    df = frames_df(spark, [(0, grid_frame(0, 1, [1.0])), (1, grid_frame(1, 1, [2.0, 3.0, 6.0]))])
    gates = spark.createDataFrame([("run-x", 4, 4)], "run_id string, per_rank long, per_step long")
    (row,) = grid.global_mean(fr.summarize_grid(df.select("run_id", "frame")), gates).collect()
    assert (row.n, row.mean) == (4, 3.0)


def test_equal_atoms_at_both_widths_give_equal_rows(spark):
    atoms = [(0, 1, [1.5, -2.0, 3.25, 0, 0, 0, 0, 0, 0, 7.0]), (1, 0, [4.0, 5.0, 6.0, 1, 2, 3, 4, 5, 6, 8.0])]
    narrow = particle_frame(1, 0, 2, 4, atoms)
    wide = particle_frame(1, 0, 2, 8, atoms)
    assert (len(narrow), len(wide)) == (116, 196)
    df = frames_df(spark, [(0, narrow), (1, wide)])
    rows = fr.decode_atoms(df.select("run_id", "frame")).collect()
    assert len(rows) == 4
    assert [tuple(r)[1:] for r in rows[:2]] == [tuple(r)[1:] for r in rows[2:]]


def test_displacement_example_and_step_gap(spark):
    def atom(gid, r):
        return (gid, 0, list(r) + [0.0] * 7)

    rows = [
        (0, particle_frame(1, 0, 2, 8, [atom(0, (1, 0, 0))])),
        (1, particle_frame(1, 1, 2, 8, [atom(1, (3, 1, 0))])),
        (2, particle_frame(2, 1, 2, 8, [atom(0, (2, 0, 0))])),
        (3, particle_frame(2, 0, 2, 8, [atom(1, (3, 3, 0))])),
        (4, particle_frame(5, 0, 1, 8, [atom(0, (1, 1, 1))])),
        (5, particle_frame(7, 0, 1, 8, [atom(0, (1, 1, 1))])),
    ]
    atoms = fr.atom_positions(fr.decode_atoms(frames_df(spark, rows).select("run_id", "frame")))
    (row,) = at.step_displacement(atoms).collect()
    assert (row.step, row.n) == (2, 2)
    assert math.isclose(row.lag_product_r1, 5.5) and math.isclose(row.msd, 2.5)
    assert at.pair_steps(atoms).filter("step = 7").count() == 0


def test_smoothing_spreads_a_corner_over_its_neighbours(spark):
    # One 4 x 4 grid as four 2 x 2 tiles; the corner cell (0, 0) holds 5.
    tiles = spark.createDataFrame(
        [("run-x", 1, 0, [5.0, 0.0, 0.0, 0.0]), ("run-x", 1, 1, [0.0] * 4), ("run-x", 1, 2, [0.0] * 4),
         ("run-x", 1, 3, [0.0] * 4)],
        "run_id string, step int, rank int, values array<float>",
    )
    runs = runs_df(spark, n_ranks=4, tiles_x=2, tiles_y=2, message_bytes=24)
    out = {(r.row, r.col): r.value for r in grid.smooth_tiles(tiles, runs, gate_sizes(runs)).collect()}
    assert len(out) == 16
    ones = {(0, 0), (1, 0), (3, 0), (0, 1), (0, 3)}
    assert all(math.isclose(v, 1.0 if k in ones else 0.0) for k, v in out.items())
    assert math.isclose(sum(out.values()), 5.0)


def test_loss_is_sticky_at_a_new_peak(spark):
    df = spark.createDataFrame([("r", 1, 100.0), ("r", 2, 80.0), ("r", 3, 120.0)], "run_id string, second int, avg_mib_s double")
    assert [round(r.loss_pct, 9) for r in tm.throughput_loss(df).orderBy("second").collect()] == [0, 20, 20]


@pytest.mark.parametrize("mode,expected", [("static", [2.0, 0.0]), ("learned", [2.0, 0.0]), ("dynamic", [2.0, 2.0])])
def test_negative_backlog_clamps_or_holds(spark, mode, expected):
    gib = 1 << 30
    align = spark.createDataFrame(
        [("run-x", 1, 2 * gib // 4, 0, True), ("run-x", 2, 0, gib // 4, True)],
        "run_id string, second int, sent_total long, done_total long, fresh boolean",
    )
    runs = runs_df(spark, broker_mode=mode, message_bytes=12)  # one cell: payload 4 bytes
    got = [r.backlog_gib for r in tm.backlog(align, runs, gate_sizes(runs)).orderBy("second").collect()]
    assert got == expected


def test_cost_reward(spark):
    df = spark.createDataFrame([(4,), (17,), (30,)], "limit int")
    assert [round(r.c, 9) for r in df.select(tm.cost_reward(F.col("limit")).alias("c")).collect()] == [1, 0, -1]


def test_mean_result_frame_bytes(spark):
    df = spark.createDataFrame([("run-x", 0, 1, 2.5), ("run-x", 2, 3, float("nan"))], "run_id string, rank int, step int, mean double")
    frames = [bytes(r.frame).hex() for r in sinks.encode_means(df).collect()]
    assert frames == ["00000000010000000000204000000000", "02000000030000000000c07f00000000"]


def test_stream_releases_split_tile_once_and_reports_short_and_overfull(spark):
    from stepgate.plans.stream_jobs import run_gated

    base = tempfile.mkdtemp(prefix="stepgate-case-")
    data_dir, source = os.path.join(base, "data"), os.path.join(base, "frames")
    # Side 1 (12-byte budget) and four ranks: a step is complete with exactly 4 cells.
    runs_df(spark, message_bytes=12, n_ranks=4, tiles_x=4).write.parquet(os.path.join(data_dir, "runs.parquet"))
    batches = [
        [(0, grid_frame(0, 1, [1.0, 2.0])), (1, grid_frame(1, 1, [3.0])),
         (2, grid_frame(0, 2, [1.0, 1.0, 1.0])), (3, grid_frame(0, 3, [1.0] * 5))],
        [(5, grid_frame(1, 1, [4.0]))],
    ]
    for i, rows in enumerate(batches):
        frames_df(spark, rows).coalesce(1).write.mode("append").parquet(source)
    run = run_gated(spark, data_dir, "case", levels=("step",), source=source,
                    max_files_per_trigger=1, folder=os.path.join(base, "job"))
    groups = run.read("groups").collect()
    results = [(r.step, r.n, r.total / r.n) for r in groups if r.kind == "result"]
    expiries = sorted((r.step, r.n, r.status) for r in groups if r.kind == "expiry")
    assert results == [(1, 4, 2.5)]
    assert expiries == [(2, 3, "expired"), (3, 5, "overfull")]
    assert read_batch_lines(spark, os.path.join(base, "job")).where("line not like 'batch%'").count() >= 2


def test_long_running_stream_with_fixed_gate_logs_batches(spark):
    base = tempfile.mkdtemp(prefix="stepgate-run-")
    source, job = os.path.join(base, "frames"), os.path.join(base, "job")
    rows = [(0, grid_frame(0, 1, [1.0, 2.0])), (1, grid_frame(1, 1, [3.0, 5.0])), (2, b"\0" * 13)]
    frames_df(spark, rows).coalesce(1).write.parquet(source)
    run, queries = start_stream(spark, "groups", [source], job, trigger_seconds=0.5, gate=2, n_ranks=2)
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
        run.log.close()
    results = {(r.level, r.rank, r.step): r.total / r.n for r in run.read("groups").collect() if r.kind == "result"}
    assert results == {("rank", 0, 1): 1.5, ("rank", 1, 1): 4.0, ("step", None, 1): 2.75}
    assert run.read("rejects").count() == 1
    assert read_batch_lines(spark, job).count() >= 2


def test_fast_bins_equal_fmod_bins_on_f32_edge_values():
    rng = np.random.default_rng(3)
    tens = (np.arange(-100000, 100000) * 10).astype(np.float32)
    values = np.concatenate([
        rng.standard_normal(100000).astype(np.float32) * 1000,
        tens,
        np.nextafter(tens, np.float32(0)),
        np.array([-0.5, -1.5, -10.2, 9.99, 23.7, 3e10, 1e38, -1e38, np.nan, np.inf, -np.inf,
                  2**31, -2**31, 2**31 - 128, 9.9999995, -9.9999995], dtype=np.float32),
    ])
    with np.errstate(invalid="ignore"):
        reference = np.trunc(np.fmod(values.astype(np.float64), 10))
    reference[~np.isfinite(reference)] = 0
    assert np.array_equal(codec.modulo_bins(values), np.mod(reference.astype(np.int64), 10))


def test_array_helpers_agree_with_the_arrow_summary(spark):
    from stepgate.functions.columns import bin_counts_of_array, with_array_totals

    rows = [(0, grid_frame(0, 1, [1.0, -1.5, 23.7, float("nan")])), (1, grid_frame(1, 1, [9.99, -10.2, 0.0])),
            (2, grid_frame(0, 2, [float("inf"), 3e10, -0.5]))]
    df = frames_df(spark, rows).select("run_id", "received_at", "frame")
    arrays = with_array_totals(fr.decode_grid(df)).withColumn("counts", bin_counts_of_array("values"))
    by_arrays = {(r.rank, r.step): (r.n, r.total, r.counts) for r in arrays.collect()}
    by_arrow = {(r.rank, r.step): (r.n, r.total, r.counts) for r in fr.summarize_grid(df).collect()}
    assert by_arrays.keys() == by_arrow.keys()
    for key, (n, total, counts) in by_arrow.items():
        a_n, a_total, a_counts = by_arrays[key]
        assert (a_n, a_counts) == (n, counts)
        assert (math.isnan(a_total) and math.isnan(total)) or a_total == total


def test_histogram_percent_is_share_of_its_histogram(spark):
    hist = spark.createDataFrame([("a", 0, 3), ("a", 1, 1), ("b", 0, 0), ("b", 1, 2)], "k string, bin int, n long")
    got = {(r.k, r.bin): r.percent for r in grid.histogram_percent(hist, ["k"]).collect()}
    assert got == {("a", 0): 75.0, ("a", 1): 25.0, ("b", 0): 0.0, ("b", 1): 100.0}
