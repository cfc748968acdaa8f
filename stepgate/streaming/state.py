"""Count-gated attempts kept in Structured Streaming state.

A group (a rank tile, a step, a particle step) collects per-frame partials:
a count ``n``, a double ``total``, optional bin ``counts`` and optional
position sums. Frames of one group arriving more than ``gap`` apart in event
time belong to separate *attempts*, whatever order they are read in: a group
keeps all its open attempts, and a frame between two of them joins them.

An attempt whose count reaches exactly its gate is released once, at the end of
the micro-batch that completed it or, with ``when_closed``, once no frame can
join it any more. Short attempts and over-full ones that were never released are
reported when they close. An attempt closes when the newest arrival is more than
``gap`` and the allowed lateness ahead of its last frame; that frees its state.

Frames that come later than allowed are reported too, as rows of kind ``late``.
For that the stream's watermark trails the newest arrival by ``SEEN_SECONDS``, so
Spark hands late frames on, and timers are set back by as much.

A group often has a single frame, and a call into Python costs more than adding it.
So groups of neighbouring ranks and steps (``BLOCKS``) share one state row, an array
with a record per open attempt, and are worked on together. State grows with open
groups, never with frames, and no row holds more groups than a block has.

Frames come to their state row, and attempts leave it, as such records too: many in
one value of a row, since Spark hands rows to the state one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepgate.functions import codec

GAP_SECONDS = 20
#: How far a frame may arrive behind the newest one and still count.
LATE_SECONDS = 120
#: How far behind the newest one a frame is still seen, and reported as late.
SEEN_SECONDS = 365 * 24 * 3600
#: How many neighbouring ranks and steps share a state row.
BLOCKS = {"rank": 16, "step": 128}
#: The same for steps whose ranks are added up, which have no neighbouring ranks.
WHOLE_STEPS = 256
#: The rank of such steps.
ALL_RANKS = -1
#: How many frames a task sorts into blocks, or attempts it takes out of them, at a time.
SORTED_FRAMES = 50_000

#: Attempts of a block as records, and how many bins and sums each has.
STATE_SCHEMA = T.StructType(
    [T.StructField("bins", T.IntegerType()), T.StructField("sums", T.IntegerType()), T.StructField("attempts", T.BinaryType())]
)

# kind: 'result' (released once), 'expiry' (closed without release), 'late' (frames
# that came too late, with status 'late') or 'update' (running totals of an attempt
# touched in this micro-batch; n is 0 where an attempt became part of another).
OUTPUT_FIELDS = [
    T.StructField("kind", T.StringType()),
    T.StructField("first_at", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("counts", T.ArrayType(T.LongType())),
    T.StructField("sums", T.ArrayType(T.DoubleType())),
    T.StructField("expected", T.LongType()),
    T.StructField("status", T.StringType()),
]


def _record(keys: int, bins: int, sums: int) -> np.dtype:
    """An attempt: its group, first and last arrival in epoch µs, and what it adds up.
    ``fresh`` marks attempts that the current micro-batch touched."""
    return np.dtype(
        [
            ("key", "<i4", (keys,)), ("first", "<i8"), ("last", "<i8"), ("n", "<i8"), ("total", "<f8"), ("gate", "<i8"),
            ("released", "?"), ("fresh", "?"), ("counts", "<i8", (bins,)), ("sums", "<f8", (sums,)),
        ]
    )


def join_attempts(pieces: np.ndarray, gap_us: int) -> tuple[np.ndarray, np.ndarray]:
    """Joins pieces of a group that lie at most ``gap_us`` apart.

    Also returns the pieces that were attempts before and are now part of one that starts earlier.
    """
    if not len(pieces):
        return pieces, pieces
    pieces = pieces[np.lexsort([pieces["first"], *pieces["key"].T])]
    other = np.r_[True, (pieces["key"][1:] != pieces["key"][:-1]).any(axis=1)]
    # The latest arrival so far within the group: running maxima that start anew with each group.
    times, place = np.unique(pieces["last"], return_inverse=True)
    base = np.cumsum(other) * len(times)
    reached = times[np.maximum.accumulate(base + place) - base]
    starts = np.flatnonzero(other | np.r_[True, pieces["first"][1:] - reached[:-1] > gap_us])
    joined = pieces[starts]
    for name, add in {"last": np.maximum, "released": np.logical_or, "fresh": np.logical_or}.items():
        joined[name] = add.reduceat(pieces[name], starts)
    for name in ("n", "total", "counts", "sums"):
        joined[name] = np.add.reduceat(pieces[name], starts, axis=0)
    first = np.repeat(joined["first"], np.diff([*starts, len(pieces)]))
    return joined, pieces[~pieces["fresh"] & (pieces["first"] != first)]


class GatedAttempts:
    """The state function of ``gated_attempts``, for all groups of one block.

    ``names`` are the groups' keys in output order; those in ``BLOCKS`` vary within a block.
    """

    def __init__(
        self,
        names: Sequence[str],
        with_counts: bool = False,
        with_sums: bool = False,
        emit_updates: bool = False,
        when_closed: bool = False,
        gap_seconds: float = GAP_SECONDS,
    ):
        self.names = list(names)
        self.inner = [k for k in names if k in BLOCKS]
        self.outer = [k for k in names if k not in BLOCKS]
        self.with_counts = with_counts
        self.with_sums = with_sums
        self.emit_updates = emit_updates
        self.when_closed = when_closed
        self.gap_us = int(gap_seconds * 1_000_000)

    def _frames(self, rows: pa.Table) -> np.ndarray:
        """A record per frame."""

        def matrix(name: str, wanted: bool) -> np.ndarray:
            return np.asarray(rows[name].combine_chunks().flatten()).reshape(len(rows), -1) if wanted else np.zeros((len(rows), 0))

        counts, sums = matrix("counts", self.with_counts), matrix("sums", self.with_sums)
        out = np.zeros(len(rows), _record(len(self.inner), counts.shape[1], sums.shape[1]))
        for i, name in enumerate(self.inner):
            out["key"][:, i] = rows[name].to_numpy()
        out["first"] = out["last"] = rows["at"].to_numpy()
        for name in ("n", "total", "gate"):
            out[name] = rows[name].to_numpy()
        out["counts"], out["sums"], out["fresh"] = counts, sums, True
        return out

    def _blocks(self, key: np.ndarray) -> dict[str, np.ndarray]:
        """The block of each group."""
        whole = key[:, self.inner.index("rank")] == ALL_RANKS if "rank" in self.inner else True
        sizes = BLOCKS | {"step": np.where(whole, WHOLE_STEPS, BLOCKS["step"])}
        return {f"{k}_block": key[:, i] // sizes[k] for i, k in enumerate(self.inner)}

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Puts the frames of a block that a task reads near each other into one row."""
        for rows in together(batches, SORTED_FRAMES):
            frames = self._frames(rows)
            blocks = self._blocks(frames["key"].astype(np.int64))
            outer = [rows[k].combine_chunks().dictionary_encode("encode").indices.to_numpy() for k in self.outer]
            groups = np.column_stack([*outer, *blocks.values()])
            order = np.lexsort(groups.T)
            starts = np.flatnonzero(np.r_[True, (groups[order[1:]] != groups[order[:-1]]).any(axis=1)])
            own = rows.select(self.outer).take(order[starts])
            yield pa.RecordBatch.from_pydict(
                {k: own[k].combine_chunks() for k in self.outer}
                | {k: pa.array(v[order[starts]]) for k, v in blocks.items()}
                # Spark leaves out rows behind the watermark: the newest frame speaks for its row.
                | {"received_at": pa.array(np.maximum.reduceat(frames["first"][order], starts), pa.timestamp("us", "UTC"))}
                | self._packed(np.split(frames[order], starts[1:]))
            )

    def _packed(self, parts: Sequence[np.ndarray]) -> dict[str, pa.Array]:
        """Columns as in ``STATE_SCHEMA``."""
        sizes = {k: pa.array([part[name].shape[1] for part in parts], pa.int32()) for k, name in (("bins", "counts"), ("sums", "sums"))}
        return sizes | {"attempts": pa.array([part.tobytes() for part in parts], pa.binary())}

    def _unpacked(self, bins: int, sums: int, attempts: bytes) -> np.ndarray:
        return np.frombuffer(bytes(attempts), _record(len(self.inner), bins, sums))

    def unpack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per attempt that the state function reported."""
        for batch in batches:
            parts = [self._unpacked(*packed) for packed in zip(*(batch.column(f.name).to_pylist() for f in STATE_SCHEMA.fields))]
            sizes = np.array([len(part) for part in parts], np.int64)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SORTED_FRAMES)) + 1
            for rows in np.split(np.arange(len(parts)), cuts) if parts else ():
                a = np.concatenate([parts[i] for i in rows])
                at = pa.array(np.repeat(rows, sizes[rows]))
                columns = {k: batch.column(k).take(at) for k in (*self.outer, "kind", "status")}
                columns |= {k: pa.array(a["key"][:, i]) for i, k in enumerate(self.inner)}
                columns |= {"first_at": pa.array(a["first"]), "n": pa.array(a["n"]), "total": pa.array(a["total"]), "expected": pa.array(a["gate"])}
                columns["counts"] = codec.fixed_lists(a["counts"], pa.int64()) if self.with_counts else pa.nulls(len(a), pa.list_(pa.int64()))
                columns["sums"] = codec.fixed_lists(a["sums"], pa.float64()) if self.with_sums else pa.nulls(len(a), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_pydict({k: columns[k] for k in (*self.names, *[f.name for f in OUTPUT_FIELDS])})

    def __call__(self, key: tuple, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        found = []
        bar_us = (state.getCurrentWatermarkMs() + (SEEN_SECONDS - LATE_SECONDS) * 1000) * 1000
        pieces = []
        if state.exists:
            pieces.append(self._unpacked(*state.get))
        if not state.hasTimedOut:
            for pdf in pdfs:
                if len(pdf):
                    frames = np.concatenate([self._unpacked(*packed) for packed in zip(*(pdf[f.name] for f in STATE_SCHEMA.fields))])
                    late = frames["first"] < bar_us
                    found.append(("late", "late", frames[late]))
                    pieces.append(join_attempts(frames[~late], self.gap_us)[0])
        if len(pieces) > 1:
            attempts, gone = join_attempts(np.concatenate(pieces), self.gap_us)
        else:  # attempts that were held, or frames of a new block, are joined already
            attempts, gone = pieces[0].copy(), pieces[0][:0]
        if self.emit_updates:
            gone = gone.copy()
            gone["n"] = 0
            found += [("update", None, attempts[attempts["fresh"]]), ("update", None, gone)]
            attempts["released"] = True  # running totals wait for no gate

        full, waiting = attempts["n"] == attempts["gate"], ~attempts["released"]
        closed = attempts["last"] + self.gap_us < bar_us
        released = full & waiting & (closed | (not self.when_closed))
        found.append(("result", None, attempts[released]))
        for status, missed in {"expired": attempts["n"] < attempts["gate"], "overfull": attempts["n"] > attempts["gate"]}.items():
            found.append(("expiry", status, attempts[closed & waiting & missed]))
        attempts["released"] |= released
        attempts["fresh"] = False
        still = attempts[~closed]
        if len(still):
            state.update((still["counts"].shape[1], still["sums"].shape[1], still.tobytes()))
            first_ends = math.ceil((int(still["last"].min()) + self.gap_us) / 1000) + 1
            state.setTimeoutTimestamp(first_ends + (LATE_SECONDS - SEEN_SECONDS) * 1000)
        elif state.exists:
            state.remove()
        found = [part for part in found if len(part[2])]
        if found:
            kinds, statuses, parts = zip(*found)
            columns = dict(zip(self.outer, key)) | {"kind": kinds, "status": statuses}
            yield pd.DataFrame(columns | {k: v.to_pandas() for k, v in self._packed(parts).items()})


def together(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Batches joined until they hold so many rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held += [batch] * (batch.num_rows > 0)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def gated_attempts(df: DataFrame, keys: Sequence[T.StructField], **options) -> DataFrame:
    """The attempts of each group of ``keys``: their rows as in ``OUTPUT_FIELDS``, ``first_at`` as a timestamp.

    Rows of ``df`` carry ``received_at``, ``n``, ``total``, ``gate`` and, when asked for,
    ``counts`` (bin counts) and ``sums`` (further additive values); their watermark must
    trail by ``SEEN_SECONDS``. Rows without a gate are left out, as their group cannot be
    complete. Of the ``options``, ``emit_updates`` adds an 'update' row per attempt touched
    in a batch, for running totals, in place of results and expiries; ``gap_seconds`` sets the attempt gap.
    """
    add = GatedAttempts([k.name for k in keys], **options)
    rows = df.where("gate is not null").withColumn("at", F.unix_micros("received_at"))
    outer, blocks = [k for k in keys if k.name in add.outer], [T.StructField(f"{k}_block", T.LongType()) for k in add.inner]
    packed = rows.mapInArrow(add.pack, T.StructType([*outer, *blocks, df.schema["received_at"], *STATE_SCHEMA.fields]))
    reported = T.StructType([*outer, *[f for f in OUTPUT_FIELDS if f.name in ("kind", "status")], *STATE_SCHEMA.fields])
    found = packed.groupBy(*add.outer, *[b.name for b in blocks]).applyInPandasWithState(add, reported, STATE_SCHEMA, "append", "EventTimeTimeout")
    out = found.mapInArrow(add.unpack, T.StructType([*keys, *OUTPUT_FIELDS]))
    return out.withColumn("first_at", F.timestamp_micros("first_at"))


__all__ = ["GatedAttempts", "gated_attempts", "join_attempts", "together", "STATE_SCHEMA", "SEEN_SECONDS", "GAP_SECONDS"]
