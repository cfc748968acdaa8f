"""Pairing particles with themselves one step earlier, while frames arrive.

Two stateful stages share the work, so that no state row grows with a step:

1. atoms wait for their partner in buckets of at most ``BUCKET`` neighbouring ids.
   After each micro-batch a bucket adds what its new pairs contribute to a table;
2. a second stream reads that table and sums the contributions of a step, which is
   released once its pairs number exactly ``n_global``.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepgate.streaming.state import LATE_SECONDS, SEEN_SECONDS, gated_attempts, together

#: Atom ids per bucket.
BUCKET = 1024
#: How long atoms wait for the other frames of their steps.
WAIT_SECONDS = 151

KEYS = [T.StructField("run_id", T.StringType()), T.StructField("step", T.IntegerType()), T.StructField("n_global", T.IntegerType())]
#: What new pairs add: their number, three lag products and the squared displacement.
PAIR_SUMS = T.StructType([*KEYS, T.StructField("received_at", T.TimestampType()), T.StructField("n", T.LongType()), T.StructField("sums", T.ArrayType(T.DoubleType()))])
#: The atoms of a bucket: ids, and for either step their rows, sums of r1 to r3 and of squares.
_STATE = T.StructType([T.StructField("last_ms", T.LongType()), T.StructField("atoms", T.BinaryType())])
_ATOM = np.dtype([("gid", "<i8"), ("now", "<f8", 5), ("before", "<f8", 5)])
#: An atom on its way to a bucket: at the bucket's step or, if not ``now``, one step earlier.
_SEEN = np.dtype([("gid", "<i8"), ("now", "?"), ("r", "<f8", 3)])
#: How many atoms a task sorts into buckets at a time.
SORTED_ATOMS = 100_000


def _pair_sums(atoms: np.ndarray) -> np.ndarray:
    """Pairs, lag products and squared displacement of all atoms seen at both steps."""
    both = atoms[(atoms["now"][:, 0] > 0) & (atoms["before"][:, 0] > 0)]
    c, p = both["now"], both["before"]
    k, m = c[:, 0], p[:, 0]
    exact = ((c[:, 1:4] - p[:, 1:4]) ** 2).sum(axis=1)
    copies = m * c[:, 4] - 2 * (c[:, 1:4] * p[:, 1:4]).sum(axis=1) + k * p[:, 4]
    squares = np.where((k == 1) & (m == 1), exact, copies)
    return np.concatenate([[(k * m).sum()], (c[:, 1:4] * p[:, 1:4]).sum(axis=0), [squares.sum()]])


def _pack(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Puts the atoms of a bucket of ``size`` ids that a task reads near each other into one row.

    Every atom goes to its own step and, as the earlier position, to the next one.
    """
    for rows in together(batches, SORTED_ATOMS):
        step, n_global, gid = (rows[k].to_numpy().astype(np.int64) for k in ("step", "n_global", "gid"))
        at = rows["received_at"].cast(pa.int64()).to_numpy()
        run = rows["run_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        seen = np.zeros((2, len(rows)), _SEEN)
        seen["gid"], seen["now"], seen["r"] = gid, [[True], [False]], np.column_stack([rows[k].to_numpy() for k in ("r1", "r2", "r3")])
        buckets = np.column_stack([np.tile(run, 2), np.r_[step, step + 1], np.tile(n_global, 2), np.tile(gid // size, 2)])
        order = np.lexsort(buckets.T)
        order = order[buckets[order, 1] <= np.iinfo(np.int32).max]  # the last step has no next one
        if not len(order):
            continue
        starts = np.flatnonzero(np.r_[True, (buckets[order[1:]] != buckets[order[:-1]]).any(axis=1)])
        own, parts = buckets[order[starts]], np.split(seen.reshape(-1)[order], starts[1:])
        yield pa.RecordBatch.from_pydict(
            {
                "run_id": rows["run_id"].combine_chunks().take(pa.array(order[starts] % len(rows))),
                "step": pa.array(own[:, 1], pa.int32()), "n_global": pa.array(own[:, 2], pa.int32()), "bucket": pa.array(own[:, 3]),
                "received_at": pa.array(np.maximum.reduceat(np.tile(at, 2)[order], starts), pa.timestamp("us", "UTC")),
                "atoms": pa.array([part.tobytes() for part in parts], pa.binary()),
            }
        )


def _pair(key, pdfs, state):
    """Adds a micro-batch's atoms to their bucket and reports what its pairs add."""
    names = [f.name for f in PAIR_SUMS.fields]
    frames = [] if state.hasTimedOut else [p for p in pdfs if len(p)]
    if not frames:
        state.remove()
        yield pd.DataFrame(columns=names)
        return
    last_ms, held = state.get if state.exists else (0, b"")
    old = np.frombuffer(bytes(held), _ATOM)
    pdf = pd.concat(frames, ignore_index=True)
    seen = np.concatenate([np.frombuffer(bytes(atoms), _SEEN) for atoms in pdf["atoms"]])
    r = seen["r"]
    values = np.column_stack([np.ones(len(r)), r, (r * r).sum(axis=1)])
    ids, place = np.unique(np.concatenate([old["gid"], seen["gid"]]), return_inverse=True)
    atoms = np.zeros(len(ids), _ATOM)
    atoms["gid"] = ids
    atoms[place[: len(old)]] = old
    now, place = seen["now"], place[len(old) :]
    np.add.at(atoms["now"], place[now], values[now])
    np.add.at(atoms["before"], place[~now], values[~now])

    newest = pd.to_datetime(pdf["received_at"], utc=True).max().tz_localize(None)
    last_ms = max(last_ms, newest.value // 1_000_000 + 1)
    state.update((last_ms, atoms.tobytes()))
    state.setTimeoutTimestamp(last_ms + (WAIT_SECONDS + LATE_SECONDS - SEEN_SECONDS) * 1000)
    added = _pair_sums(atoms) - _pair_sums(old)
    rows = [[*key[:3], newest, int(added[0]), list(added[1:])]] if added[0] else []
    yield pd.DataFrame(rows, columns=names)


def pair_sums(atoms: DataFrame) -> DataFrame:
    """What each micro-batch's new pairs add to their step, in rows of ``PAIR_SUMS``."""
    rows = atoms.where("n_global > 0").select("run_id", "received_at", "step", "gid", "n_global", "r1", "r2", "r3")
    bucket = [*KEYS, T.StructField("bucket", T.LongType())]
    packed = rows.mapInArrow(functools.partial(_pack, size=BUCKET), T.StructType([*bucket, atoms.schema["received_at"], T.StructField("atoms", T.BinaryType())]))
    return packed.groupBy(*[k.name for k in bucket]).applyInPandasWithState(_pair, PAIR_SUMS, _STATE, "append", "EventTimeTimeout")


def step_displacements(sums: DataFrame) -> DataFrame:
    """Mean lag products and squared displacement of each step, once all its atoms are paired."""
    rows = sums.withWatermark("received_at", f"{SEEN_SECONDS} seconds").select(
        "run_id", "step", "n_global", "received_at", "n", F.lit(0.0).alias("total"), "sums", F.col("n_global").cast("long").alias("gate")
    )
    steps = gated_attempts(rows, KEYS, with_sums=True, gap_seconds=WAIT_SECONDS)
    names = ("lag_product_r1", "lag_product_r2", "lag_product_r3", "msd")
    return steps.where("kind = 'result'").select("run_id", "step", "n_global", "n", *[(F.col("sums")[k] / F.col("n")).alias(c) for k, c in enumerate(names)])
