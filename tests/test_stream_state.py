"""How stream jobs keep and hand over their state, on frames made up for the tests."""

import datetime
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stepgate.sources import frames as fr
from stepgate.streaming import displacement, jobs, state
from stepgate.streaming.start import run_stream
from stepgate.streaming.state import GatedAttempts


class _State:
    """Stands in for the state of one block."""

    def __init__(self):
        self.value, self.hasTimedOut, self.watermark = None, False, 0

    exists = property(lambda self: self.value is not None)
    get = property(lambda self: self.value)

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.value = value

    def remove(self):
        self.value = None

    def setTimeoutTimestamp(self, ms):
        pass


def _packed(add, ranks, steps, gate=2):
    """Frames of one cell each, as they reach the state."""
    at = pa.array([10**15] * len(ranks), pa.int64())
    columns = {"run_id": ["a"] * len(ranks), "rank": pa.array(ranks, pa.int32()), "step": pa.array(steps, pa.int32()), "at": at}
    columns |= {"n": pa.array([1] * len(ranks)), "total": at.cast("double"), "gate": pa.array([gate] * len(ranks))}
    return pa.Table.from_batches(add.pack([pa.RecordBatch.from_pydict(columns)]))


def _closed(add, held):
    """What a block reports once its time is over."""
    held.hasTimedOut, held.watermark = True, 10**13
    return list(add(("a",), iter([]), held))


def _source(spark, folder, ranks, steps):
    at = datetime.datetime(2024, 1, 1)
    frames = [("r", "b:1", at, bytearray(struct.pack("<iiff", rank, step, rank, step))) for rank in range(ranks) for step in range(steps)]
    spark.createDataFrame(frames, fr.FRAME_SCHEMA).coalesce(1).write.parquet(folder)
    return folder


def test_neighbouring_groups_share_a_state_row(spark, tmp_path):
    source = _source(spark, f"{tmp_path}/frames", ranks=8, steps=60)
    run = jobs.StreamRun(spark, f"{tmp_path}/run")
    query = run.start(jobs.gated_grid(jobs.grid_partials(run.frames(source), None, fixed=(2, 8))), "groups")
    run.run([query])
    assert sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress) == 2
    found = run.read("groups").where("kind = 'result'").groupBy("level").agg(F.count("*").alias("groups"), F.sum("total").alias("total"))
    total = sum(rank + step for rank in range(8) for step in range(60))
    assert {(r.level, r.groups, r.total) for r in found.collect()} == {("rank", 480, total), ("step", 60, total)}


def test_streams_hand_rows_to_python_in_small_batches(spark, tmp_path):
    """The session's own setting stays as it is."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    source = _source(spark, f"{tmp_path}/frames", ranks=50, steps=50)
    run = jobs.StreamRun(spark, f"{tmp_path}/run")

    def sizes(batches):
        import pyarrow as pa

        for b in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([b.num_rows], pa.int64())})

    run.run([run.start(run.frames(source, with_control=False).mapInArrow(sizes, "n long"), "sizes")])
    found = [r.n for r in run.read("sizes").collect()]
    assert sum(found) == 2500 and max(found) <= 1000
    assert spark.conf.get(name) == before


def test_cells_are_added_up_without_bins_where_none_are_asked_for(spark, tmp_path):
    frames = spark.read.parquet(_source(spark, f"{tmp_path}/frames", ranks=3, steps=4))
    runs = spark.createDataFrame([("r", 12, 3)], "run_id string, message_bytes int, n_ranks int")
    for with_counts in (False, True):
        cells, whole = (jobs.grid_partials(frames, runs, path, with_counts=with_counts) for path in ("cells", "frames"))
        assert ("counts" in cells.columns) == with_counts
        assert sorted(cells.collect()) == sorted(whole.collect())


def test_state_has_few_partitions_whatever_the_session_sets(spark, tmp_path):
    """Each micro-batch pays for every state partition, also for those without rows."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    source = _source(spark, f"{tmp_path}/frames", ranks=2, steps=2)
    run = jobs.StreamRun(spark, f"{tmp_path}/run")
    spark.conf.set(name, 150)
    try:
        query = run.start(jobs.gated_grid(jobs.grid_partials(run.frames(source), None, fixed=(2, 2))), "groups")
        run.run([query])
        assert spark.conf.get(name) == "150"
    finally:
        spark.conf.set(name, before)
    most = max(jobs.STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    assert {p["stateOperators"][0]["numShufflePartitions"] for p in query.recentProgress} == {most}


def test_frames_of_a_block_reach_the_state_as_one_row():
    add = GatedAttempts(["run_id", "rank", "step"])
    at = pa.array([5, 6, 7, 8], pa.int64())
    columns = {"run_id": ["a", "b", "a", None], "rank": pa.array([0, 0, 15, 16], pa.int32()), "step": pa.array([1, 1, 63, 1], pa.int32())}
    columns |= {"at": at, "n": at, "total": at.cast("double"), "gate": at}
    packed = pa.Table.from_batches(add.pack([pa.RecordBatch.from_pydict(columns)] * 2))
    rows = {(r["run_id"], r["rank_block"], r["step_block"]): r for r in packed.to_pylist()}
    assert packed.num_rows == len(rows) == 3
    held = add._unpacked(*(rows["a", 0, 0][k] for k in ("bins", "sums", "attempts")))
    assert sorted(zip(held["key"].tolist(), held["n"].tolist())) == [([0, 1], 5)] * 2 + [([15, 63], 7)] * 2


def test_attempts_that_close_are_not_joined_again(monkeypatch):
    add, held = GatedAttempts(["run_id", "rank", "step"]), _State()
    assert not list(add(("a",), iter([_packed(add, [0, 1], [5, 5]).to_pandas()]), held)) and held.exists
    monkeypatch.setattr(state, "join_attempts", None)
    (found,) = _closed(add, held)
    assert found["status"].tolist() == ["expired"] and not held.exists


def test_attempts_leave_their_blocks_together():
    add = GatedAttempts(["run_id", "rank", "step"])
    rows = _packed(add, [0, 16, 32, 33], [5] * 4)
    assert rows.num_rows == 3
    for name, value in {"kind": "result", "status": None}.items():
        rows = rows.append_column(name, pa.array([value] * 3, pa.string()))
    (found,) = add.unpack(rows.combine_chunks().to_batches())
    assert sorted(found["rank"].to_pylist()) == [0, 16, 32, 33] and found["run_id"].to_pylist() == ["a"] * 4
    assert not list(add.unpack([rows.to_batches()[0].slice(0, 0)]))


def test_tiles_of_many_steps_share_a_state_row():
    """Each state row costs a call into Python, with or without frames."""
    assert _packed(GatedAttempts(["run_id", "rank", "step"]), [0, 15], [0, 127]).num_rows == 1


def test_running_totals_report_nothing_when_they_close():
    add, held = GatedAttempts(["run_id", "rank", "step"], emit_updates=True), _State()
    (found,) = add(("a",), iter([_packed(add, [0, 1], [5, 5], gate=-1).to_pandas()]), held)
    assert found["kind"].tolist() == ["update"]
    assert not _closed(add, held) and not held.exists


def test_whole_steps_share_a_state_row_with_more_steps():
    """They have no neighbouring ranks to share it with."""
    assert _packed(GatedAttempts(["run_id", "rank", "step"]), [state.ALL_RANKS] * 2, [0, 255]).num_rows == 1
    assert _packed(GatedAttempts(["run_id", "rank", "step"]), [0, 0], [0, 255]).num_rows == 2


@pytest.mark.parametrize(
    "job, table, options, rows",
    [
        ("groups", "groups", {"levels": ("rank",), "gate": 3, "n_ranks": 2}, {("expired", 4)}),
        ("groups", "groups", {"with_counts": True, "gate": 2, "n_ranks": 2}, {(None, 6)}),
        ("groups", "groups", {"levels": ("rank",), "with_counts": True, "gate": 1, "n_ranks": 2}, {("overfull", 4)}),
        ("groups", "groups", {"levels": ("rank",), "gate": 2, "n_ranks": 2}, {(None, 4)}),
        ("running totals", "totals", {}, {(None, 4)}),
    ],
)
def test_groups_close_in_the_batch_after_the_last_frames(spark, tmp_path, job, table, options, rows):
    """The end of input comes along with the frames, as each micro-batch pays for all of the state."""
    source, folder = _source(spark, f"{tmp_path}/frames", ranks=2, steps=2), f"{tmp_path}/job"
    if job == "running totals":
        options = {"runs": spark.createDataFrame([("r", 12, 2)], "run_id string, message_bytes int, n_ranks int")}
    found = run_stream(spark, job, [source], folder, **options).read(table)
    status = F.col("status") if "status" in found.columns else F.lit(None)
    assert {tuple(r) for r in found.groupBy(status).count().collect()} == rows
    assert jobs.read_batch_lines(spark, folder).where("line_no > 1").count() == 2


def test_a_resumed_stream_closes_in_the_batch_after_its_last_frames(spark, tmp_path):
    source, folder, gates = _source(spark, f"{tmp_path}/frames", ranks=1, steps=2), f"{tmp_path}/job", {"gate": 2, "n_ranks": 2}
    run_stream(spark, "groups", [source], folder, end_input=False, levels=("step",), **gates)
    other = spark.read.parquet(source).withColumn("frame", F.expr("concat(X'01000000', substr(frame, 5))"))
    other.localCheckpoint().write.mode("append").parquet(source)
    before = len(list((tmp_path / "job/checkpoints/groups/commits").glob("[0-9]*")))
    run = run_stream(spark, "groups", [source], folder, levels=("step",), **gates)
    assert {(r.kind, r.step, r.n) for r in run.read("groups").collect()} == {("result", 0, 4), ("result", 1, 4)}
    assert len(list((tmp_path / "job/checkpoints/groups/commits").glob("[0-9]*"))) == before + 2


def test_atoms_of_a_bucket_reach_the_state_as_one_row():
    """Atoms of two steps, the last of which has no next one."""
    last = 2**31 - 1
    columns = {"run_id": ["a", None, "a"], "received_at": pa.array([5, 6, 7], pa.timestamp("us", "UTC"))}
    columns |= {"step": pa.array([1, last, 1], pa.int32()), "gid": pa.array([0, 1, 3], pa.int32()), "n_global": pa.array([4] * 3, pa.int32())}
    atoms = pa.RecordBatch.from_pydict(columns | {r: pa.array([1.0, 2.0, 3.0]) for r in ("r1", "r2", "r3")})
    rows = pa.Table.from_batches(displacement._pack([atoms] * 2, size=4)).to_pylist()
    held = {(r["run_id"], r["step"], r["bucket"]): displacement.np.frombuffer(r["atoms"], displacement._SEEN) for r in rows}
    assert {k: (sorted(v["gid"].tolist()), set(v["now"].tolist())) for k, v in held.items()} == {
        ("a", 1, 0): ([0, 0, 3, 3], {True}), ("a", 2, 0): ([0, 0, 3, 3], {False}), (None, last, 0): ([1, 1], {True}),
    }
    assert len(rows) == len(held)
