"""Removing long byte strings that occur more than once in a corpus.

Which strings can repeat is narrowed down by anchors: byte runs chosen by their
content alone, of which every string of the given length holds at least one. A
string with an anchor that occurs once occurs once itself. The windows left over
are cut out and sent to the partition of their smallest anchor, where all
occurrences of a string meet.

There each block of text gets a Burrows-Wheeler transform. Breadth-first backward
extension of its intervals finds the common prefixes of neighbouring suffixes by
increasing length and stops at the given length: the neighbours that are still
undecided then share that many bytes, so these strings repeat.

Strings of an anchor that is too common for one block are dealt over all partitions
instead. Each block there reduces its windows to distinct digests, and windows of
different blocks meet by digest, so no anchor and no window has to fit one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepgate.llm.hashing import prefix_hash, range_hash
from stepgate.llm.rows import row_key
from stepgate.session import materialize

#: Bytes of the short runs whose hashes pick the anchors.
SEED = 20
#: Bytes of text that are judged together. Anchors whose strings may exceed it are crowded.
BLOCK_BYTES = 1 << 20


def anchors(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors: runs of ``size`` bytes whose smallest
    seed stands first or last. Of any ``size - SEED`` neighbouring runs one is an anchor."""
    runs = len(data) - size + 1
    if runs < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    prefix = prefix_hash(data)
    at = np.arange(len(data) - SEED + 1)
    seeds = range_hash(prefix, at, at + SEED)
    span, low, width = size - SEED + 1, seeds, 1
    while width < span:
        step = min(width, span - width)
        low = np.minimum(low[: len(low) - step], low[step:])
        width += step
    places = np.flatnonzero((low == seeds[:runs]) | (low == seeds[span - 1 :]))
    return places, range_hash(prefix, places, places + size)


def undecided_neighbours(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of the joined strings, and where a suffix shares at least
    ``length`` symbols with the one before it. No match runs over a string's end."""
    sizes = np.array([len(s) + 1 for s in strings])
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int64) + len(strings)
    text[np.cumsum(sizes) - 1] = np.arange(len(strings))  # every end is a symbol of its own
    n, symbols = len(text), len(strings) + 257
    reach = int(62 / np.log2(symbols))  # so many symbols fit one number
    key = np.zeros(n, np.int64)
    for k in range(reach):
        key *= symbols
        key[: max(n - k, 0)] += text[k:] + 1
    order = np.argsort(key)
    while reach < length:
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        key = rank * (n + 1)
        key[: max(n - reach, 0)] += rank[reach:] + 1
        order = np.argsort(key)
        reach *= 2

    before = text[order - 1]  # the Burrows-Wheeler transform
    back = np.empty(n, np.int64)  # where the suffix that starts one symbol earlier stands
    small = before.astype(np.uint16) if before.max() < 1 << 16 else before  # sorted much faster
    back[np.argsort(small, kind="stable")] = np.arange(n)
    first, owner, marked = text[order], np.empty(n, np.int32), np.zeros(n, bool)
    open_ = np.ones(n + 1, bool)
    open_[[0, n]] = False
    lows, highs = np.array([0]), np.array([n])
    for _ in range(length):
        widths = highs - lows
        interval = np.repeat(np.arange(len(lows), dtype=np.int32), widths)
        place = back[np.arange(len(interval)) + np.repeat(lows - np.cumsum(widths) + widths, widths)]
        if len(place) > n // 16:  # places are distinct: marking them sorts them
            owner[place], marked[place] = interval, True
            place = np.flatnonzero(marked)
            interval, marked[place] = owner[place], False
        else:
            earlier = np.argsort(place)
            interval, place = interval[earlier], place[earlier]
        symbol = first[place]
        cut = np.flatnonzero((np.diff(interval) != 0) | (np.diff(symbol) != 0)) + 1
        lows, highs = place[np.concatenate([[0], cut])], place[np.append(cut, len(place)) - 1] + 1
        new = open_[highs]
        lows, highs = lows[new], highs[new]
        open_[highs] = False
        if not len(lows):
            break
    return order, open_[:n]


def repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, the starts of its windows that occur in another place too."""
    distinct, which, counts = np.unique(np.array(strings, dtype=object), return_inverse=True, return_counts=True)
    order, shared = undecided_neighbours(list(distinct), length)
    hit = np.zeros(len(order), bool)
    hit[order[shared]] = True
    hit[order[np.flatnonzero(shared) - 1]] = True
    ends = np.cumsum([len(s) + 1 for s in distinct])
    found = []
    for k, s in enumerate(distinct):
        windows = max(len(s) - length + 1, 0)
        found.append(np.arange(windows) if counts[k] > 1 else np.flatnonzero(hit[ends[k] - len(s) - 1 :][:windows]))
    return [found[k] for k in which]


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last members of runs of consecutive numbers."""
    cut = np.flatnonzero(np.diff(starts) != 1) + 1
    return starts[np.concatenate([[0], cut])], starts[np.append(cut, len(starts)) - 1]


def _anchor_table(texts: DataFrame, size: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [anchors(np.frombuffer(t.as_py().encode(), np.uint8), size) for t in part.column(1)]
                keys = np.repeat(part.column(0).to_numpy(), [len(p) for p, _ in found])
                places, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(places.astype(np.int32)), pa.array(hashes.view(np.int64))], ["key", "place", "anchor"])

    return texts.mapInArrow(find, "key long, place int, anchor long")


def _candidates(texts: DataFrame, size: int, length: int) -> DataFrame:
    """Cuts out the windows of which all anchors repeat, by their smallest anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column(1)[row].as_py().encode()
                places, hashes = anchors(np.frombuffer(text, np.uint8), size)
                once = ~np.isin(places, batch.column(2)[row].values.to_numpy())
                windows, slots = len(text) - length + 1, length - size + 1
                bar = np.zeros(len(text) + 1, np.int64)
                bar[places[once] + 1] = 1
                bar = np.cumsum(bar)
                alive = np.flatnonzero(bar[slots : slots + windows] == bar[:windows])
                if not len(alive):
                    continue
                least = np.full(len(text), np.iinfo(np.uint64).max)
                least[places] = hashes
                width = 1
                while width < slots:
                    step = min(width, slots - width)
                    least = np.minimum(least[: len(least) - step], least[step:])
                    width += step
                edges = np.flatnonzero((np.diff(alive) != 1) | (np.diff(least[alive].view(np.int64)) != 0)) + 1
                first, last = alive[np.concatenate([[0], edges])], alive[np.append(edges, len(alive)) - 1]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(least[first].view(np.int64)), pa.array(np.full(len(first), batch.column(0)[row].as_py())), pa.array(first),
                        pa.array([text[a : b + length] for a, b in zip(first, last, strict=True)], pa.binary()),
                    ],
                    ["anchor", "key", "start", "string"],
                )

    return texts.mapInArrow(cut, "anchor long, key long, start long, string binary")


def _dealt(candidates: DataFrame, crowded: DataFrame) -> DataFrame:
    """Brings the strings of each anchor together, but spreads those of crowded anchors."""
    marked = candidates.join(crowded.select("anchor", F.lit(True).alias("spread")), "anchor", "left")
    marked = marked.select(F.col("spread").isNotNull().alias("spread"), "anchor", "key", "start", "string")
    deal = F.when(F.col("spread"), F.xxhash64("key", "start")).otherwise(0)
    return marked.repartition("anchor", deal).sortWithinPartitions("spread", "anchor")


def _window_rows(rows: list[tuple], length: int) -> list[tuple]:
    """Ranges of the windows that repeat among ``rows``, without a digest; then each
    distinct window by its digest, with its range if it occurs once here."""
    copies = Counter(r[4] for r in rows)
    windows = {s: [blake2b(s[k : k + length], digest_size=16).digest() for k in range(len(s) - length + 1)] for s in copies}
    counts: Counter[bytes] = Counter()
    for s, n in copies.items():
        for w in windows[s]:
            counts[w] += n
    hits = {s: np.flatnonzero([counts[w] > 1 for w in own]) for s, own in windows.items()}
    out: list[tuple] = [(None, None, None, w) for w, n in counts.items() if n > 1]
    for _, _, key, start, s in rows:
        if len(hits[s]):
            out += [(key, start + int(a), start + int(b) + length, None) for a, b in zip(*_runs(hits[s]), strict=True)]
        if len(hits[s]) < len(windows[s]):
            out += [(key, start + k, start + k + length, w) for k, w in enumerate(windows[s]) if counts[w] == 1]
    return out


def _repeats(dealt: DataFrame, length: int, block_bytes: int) -> DataFrame:
    """Byte ranges covered by strings that repeat, from dealt candidates."""

    def judge(rows: list[tuple]) -> pa.RecordBatch:
        if rows[0][0]:
            found = _window_rows(rows, length)
        else:
            found = []
            for (_, _, key, start, _), hits in zip(rows, repeated_starts([r[4] for r in rows], length), strict=True):
                if len(hits):
                    found += [(key, start + int(a), start + int(b) + length, None) for a, b in zip(*_runs(hits), strict=True)]
        columns = zip(*found, strict=True) if found else [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["key", "low", "high", "digest"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if rows and (row[0] != rows[-1][0] or held >= block_bytes and (row[0] or row[1] != rows[-1][1])):
                    yield judge(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[4])
        if rows:
            yield judge(rows)

    found = materialize(dealt.mapInArrow(run, "key long, low long, high long, digest binary"), "repeats")
    met = found.where("digest is not null").withColumn("n", F.count("*").over(Window.partitionBy("digest")))  # a block has a digest once
    return found.where("digest is null").select("key", "low", "high").union(met.where("n > 1 and key is not null").select("key", "low", "high"))


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Removes every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Texts are UTF-8 bytes, matches stay inside one document and are judged on the
    input, overlaps included. Returns one row per row of ``docs``: ``doc``,
    ``n_bytes``, ``removed`` (maximal byte ranges) and ``kept``, the remaining bytes.

    A null text is empty. Rows that repeat id and text are copies of each other
    like any other equal texts. Other columns are ignored. ``block_bytes`` bounds
    the text that a task judges at once and does not change the result.
    """
    size = (length + SEED + 1) // 2  # so that each string holds an anchor
    plain = docs.select(F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("key", row_key("doc", "text"))
    digests = materialize(plain.where(F.octet_length("text") >= length).select("key", F.sha2("text", 256).alias("digest"), F.octet_length("text").cast("long").alias("n")), "digests")
    equal = digests.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    equal = materialize(digests.join(equal, "digest").select("key", "n", "first").distinct(), "copies")
    others = equal.where("key != first").select("key")

    found = _anchor_table(plain.where(F.octet_length("text") >= length).select("key", "text"), size).join(others, "key", "left_anti")
    found = materialize(found, "anchors")
    often = materialize(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "often")
    crowded = often.where(F.col("n") * (2 * length - size) > block_bytes).select("anchor")  # no place adds more bytes
    rest = found.join(crowded, "anchor", "left_anti").join(often.select("anchor"), "anchor")
    places = found.join(crowded, "anchor").union(rest).groupBy("key").agg(F.collect_set("place").alias("places"))
    suspects = plain.select("key", "text").join(places, "key")
    ranges = _repeats(_dealt(_candidates(suspects, size, length), crowded), length, block_bytes)
    ranges = ranges.union(equal.select("key", F.lit(0).cast("long"), "n"))
    ranges = materialize(ranges.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("low", "high"))).alias("ranges")), "ranges")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, ranges in zip(batch.column(1), batch.column(2), strict=True):
                data, spans = text.as_py().encode(), []
                for r in ranges.as_py() or []:
                    if spans and r["low"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], r["high"])
                    else:
                        spans.append({"start": r["low"], "end": r["high"]})
                edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(data)]
                sizes.append(len(data))
                removed.append(spans)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, part), pa.array(kept, pa.binary())], ["doc", "n_bytes", "removed", "kept"])

    joined = plain.join(ranges, "key", "left").select("doc", "text", "ranges")
    return joined.mapInArrow(keep, f"doc {plain.schema[0].dataType.simpleString()}, n_bytes long, removed array<struct<start:bigint,end:bigint>>, kept binary")
