"""Valid but unusual input: largest steps, oversized numbers, late files, unknown runs."""

import datetime
import struct

import pytest
from pyspark.sql import functions as F

from stepgate.operators.atoms import pair_steps, step_displacement
from stepgate.operators.telemetry import host_temperatures
from stepgate.sources import frames as fr
from stepgate.sources import logs
from stepgate.sources.logs import read_send_log
from stepgate.streaming import displacement
from stepgate.streaming import jobs as sj
from stepgate.streaming.start import run_stream


def _atoms(spark, steps):
    rows = [("r", s, 0, 1, 0, 1.0, 2.0, 3.0) for s in steps]
    return spark.createDataFrame(rows, "run_id string, step int, gid int, n_global int, rank int, r1 double, r2 double, r3 double")


def test_the_largest_step_has_no_next_one(spark):
    atoms = _atoms(spark, [2147483646, 2147483647])
    assert [r.step for r in pair_steps(atoms).collect()] == [2147483647]
    assert [r.step for r in step_displacement(atoms).collect()] == [2147483647]


def test_a_broker_line_with_an_oversized_second_is_rejected(spark):
    line = ",".join(["{}", *["1"] * 17])
    rows = [("logs/r/mq/b.csv", 2, line.format("99999999999999")), ("logs/r/mq/b.csv", 3, line.format("5"))]
    lines = spark.createDataFrame(rows, "path string, line_no int, line string")
    assert {r.second for r in read_send_log(lines).collect()} == {5}


def _frame(rank, step, cells, second):
    at = datetime.datetime(2024, 1, 1) + datetime.timedelta(seconds=second)
    return ("r", "b:1", at, bytearray(struct.pack(f"<ii{len(cells)}f", rank, step, *cells)))


def test_a_frame_behind_newer_ones_still_completes_its_step(spark, tmp_path):
    """One made-up frame a file; the second half of step 1 is picked up last."""
    frames = [_frame(0, 1, [1.0], 0), _frame(0, 2, [1.0], 5), _frame(1, 2, [3.0], 6), _frame(0, 3, [1.0], 10), _frame(1, 1, [3.0], 1)]
    source = str(tmp_path / "frames")
    for frame in frames:
        spark.createDataFrame([frame], fr.FRAME_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    runs = spark.createDataFrame([("r", 12, 2)], "run_id string, message_bytes int, n_ranks int")
    run = sj.StreamRun(spark, str(tmp_path / "run"))
    out = sj.gated_grid(sj.grid_partials(run.frames(source, max_files_per_trigger=1), runs), levels=("step",))
    run.run([run.start(out, "steps")])
    done = run.read("steps").where("kind = 'result'").select("step", F.col("n")).collect()
    assert {(r.step, r.n) for r in done} == {(1, 2), (2, 2)}


def _steps(spark, folder, frames, **options):
    """Groups that the step stream writes when it reads one made-up frame a file."""
    for frame in frames:
        spark.createDataFrame([frame], fr.FRAME_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/frames")
    runs = spark.createDataFrame([("r", 12, 2)], "run_id string, message_bytes int, n_ranks int")
    run = run_stream(spark, "groups", [f"{folder}/frames"], f"{folder}/job", runs, max_files_per_trigger=1, levels=("step",), **options)
    return {(r.kind, r.step, r.n, r.status) for r in run.read("groups").collect()}


def test_a_frame_that_comes_too_late_is_reported(spark, tmp_path):
    frames = [_frame(0, 1, [1.0], 0), _frame(0, 2, [1.0], 200), _frame(0, 3, [1.0], 201), _frame(1, 1, [3.0], 2)]
    found = _steps(spark, tmp_path, frames)
    assert ("late", 1, 1, "late") in found and ("expiry", 1, 1, "expired") in found


def test_attempts_do_not_depend_on_reading_order(spark, tmp_path):
    """Two frames 30 s apart are two attempts until one between them joins them; two others stay apart."""
    frames = [_frame(0, 1, [1.0], 0), _frame(1, 1, [2.0], 30), _frame(0, 2, [1.0], 0), _frame(1, 2, [2.0], 30), _frame(0, 1, [4.0], 15), _frame(1, 2, [2.0], 31)]
    found = _steps(spark, tmp_path, frames, when_closed=True)
    assert found == {("expiry", 1, 3, "overfull"), ("expiry", 2, 1, "expired"), ("result", 2, 2, None)}


@pytest.mark.parametrize("size", [1024, 2])
def test_displacement_over_buckets_and_batches(spark, tmp_path, monkeypatch, size):
    """Atoms of a made-up step come in two frames, the earlier step's after it."""
    monkeypatch.setattr(displacement, "BUCKET", size)

    def atoms(step, ids, shift, second):
        body = b"".join(struct.pack("<ii10d", i, 1, i + shift, 2.0, 3.0, *[0.0] * 7) for i in ids)
        return ("r", "b:1", datetime.datetime(2024, 1, 1, 0, 0, second), bytearray(struct.pack("<5i", step, 0, len(ids), 5, 8) + body))

    for frame in [atoms(2, [0, 1, 2], 0.5, 1), atoms(1, [4, 3, 2], 0.0, 2), atoms(2, [3, 4], 0.5, 3), atoms(1, [0, 1], 0.0, 9)]:
        spark.createDataFrame([frame], fr.FRAME_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/frames")
    run = run_stream(spark, "displacement", [f"{tmp_path}/frames"], f"{tmp_path}/job", max_files_per_trigger=1)
    (row,) = run.read("steps").collect()
    assert (row.step, row.n, row.msd, row.lag_product_r2) == (2, 5, 0.25, 4.0)


def test_monitor_headers_and_temperatures(spark, monkeypatch):
    """A made-up monitor log whose second header block lists other devices, scanned in small pieces."""
    monkeypatch.setattr(logs, "LINES_PER_PIECE", 3)

    def header(cpus, disks):
        names = ["epoch", *"abcdefghij", *["usr"] * 6 * len(cpus), *["read", "writ"] * 2 * len(disks), *[f"cpu{c}" for c in cpus]]
        cmd = f'"Cmdline:","sysmon -C {",".join(cpus)} -D {",".join(disks)} x"'
        return ['"Monitor"', '"Tool:"', '"Host:"', cmd, "", '"epoch","memory usage"', ",".join(f'"{n}"' for n in names)]

    def row(second, cpus, disks, temperature):
        return ",".join([f"{second}.5", *["1"] * (10 + 6 * len(cpus) + 4 * len(disks)), *[str(temperature)] * len(cpus)])

    text = ["7.5,1", *header(["0"], ["sda"]), *[row(k, ["0"], ["sda"], 60 + k * 10) for k in range(4)]]
    text += [*header(["0", "total"], ["sdb"]), row(9, ["0", "total"], ["sdb"], 95), row(10, ["0"], ["sda"], 95)]
    lines = spark.createDataFrame([("logs/r/dstat/h.csv", k + 1, x) for k, x in enumerate(text)], "path string, line_no int, line string")
    resources = logs.read_resource_log(lines)
    assert {r.ts for r in resources.select("ts").distinct().collect()} == {0, 1, 2, 3, 9}
    found = {r.metric: (r.samples, r.mean_c, r.max_c, r.hot) for r in host_temperatures(resources).collect()}
    assert found == {"temp_cpu0": (5, 79.0, 95.0, 2), "temp_cputotal": (1, 95.0, 95.0, 1)}
