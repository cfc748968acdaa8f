"""Written tables, idle gaps, episodes and grid changes on small made-up rows."""

import math
import struct

import pytest
from pyspark.sql import functions as F

from stepgate.operators import grid
from stepgate.operators.arrivals import count_per_second
from stepgate.operators.telemetry import overload_episodes
from stepgate.session import job_folder
from stepgate.sinks.tables import write_decoded
from stepgate.sources import frames as fr


def test_tiles_and_quarantine_are_written_apart(spark):
    good, short, marker = struct.pack("<ii2f", 0, 1, 1.5, math.inf), struct.pack("<ii", 0, 1) + b"abc", b""
    rows = [("r", "b1", f) for f in (good, good, short, marker)]
    frames = spark.createDataFrame(rows, "run_id string, source string, frame binary").withColumn("received_at", F.lit(0).cast("timestamp"))
    folder = job_folder(spark, "tiles")
    write_decoded(fr.decode_grid(frames), fr.grid_rejects(frames), folder)
    tiles, rejects = spark.read.parquet(f"{folder}/rows"), spark.read.parquet(f"{folder}/quarantine")
    assert [r["values"] for r in tiles.collect()] == [[1.5, math.inf]] * 2
    assert [(r.length, r.reason) for r in rejects.collect()] == [(11, "bad_length")]


def test_only_named_atom_columns_are_decoded(spark):
    atom = struct.pack("<ii10d", 7, 2, *range(10))
    frames = spark.createDataFrame([("r", struct.pack("<5i", 3, 0, 1, 1, 8) + atom)], "run_id string, frame binary")
    whole = fr.decode_atoms(frames)
    assert fr.decode_atoms(frames, ["r2", "gid"]).collect() == whole.select("run_id", "gid", "r2").collect()
    with pytest.raises(ValueError):
        fr.decode_atoms(frames, ["speed"])


def test_idle_gap_of_days_is_filled(spark):
    times = [0, 0, 3600, 200_000]
    events = spark.createDataFrame([("a", t) for t in times], "k string, t long").select("k", F.timestamp_seconds("t").alias("at"))
    found = count_per_second(events, "at", ["k"]).select(F.unix_seconds("second").alias("s"), "n").collect()
    assert sorted(r.s for r in found) == list(range(200_001))
    assert {r.s: r.n for r in found if r.n} == {0: 2, 3600: 1, 200_000: 1}


def test_an_episode_crosses_chunks_and_unlogged_seconds(spark):
    alerts = {s: "above_max" for s in range(3590, 3610) if s != 3600} | {3590: "delay_loss", 9000: "above_limit"}
    seconds = sorted({*alerts, 10, 3610, 3700})
    view = spark.createDataFrame([("r", s, alerts.get(s), float(s % 3605)) for s in seconds], "run_id string, second int, reason string, backlog_gib double")
    found = sorted(tuple(r) for r in overload_episodes(view).collect())
    assert found == [("r", 3590, 3609, 19, 3604.0, "delay_loss", True), ("r", 9000, 9000, 1, 1790.0, "above_limit", False)]
    assert overload_episodes(view.where("false")).collect() == []


def test_change_between_steps(spark):
    nan, inf = math.nan, math.inf
    tiles = [(1, 0, [1.0, 2.0]), (2, 0, [1.0, 5.0]), (3, 0, [nan, 5.0]), (4, 0, [1.0, inf]), (6, 0, [0.0, 0.0])]
    table = spark.createDataFrame([("r", *t) for t in tiles], "run_id string, step int, rank int, values array<float>")
    found = {r.step: (r.compared, r.max_change, r.rms_change) for r in grid.step_changes(table).collect()}
    assert found == {2: (2, 3.0, math.sqrt(4.5)), 3: (1, 0.0, 0.0), 4: (0, None, None)}
