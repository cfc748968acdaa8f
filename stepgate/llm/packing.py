"""Packing documents into fixed-length training sequences along a Hilbert curve.

Each document's tokens are hashed into a vector and projected to three
dimensions. The position of that point on a Hilbert curve orders the documents,
so neighbours on the curve, which use similar words, end up in one sequence.
The ordered token stream is cut into full sequences; the rest of each partition
is cut at powers of two, so nothing is padded.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepgate.session import materialize

#: Entries of the hashed document vector, dimensions and bits of the curve.
VECTOR, DIMENSIONS, BITS = 1024, 3, 16
#: How a byte-level tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encodings: dict[str, tiktoken.Encoding] = {}


def load_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from its JSON file, loaded once per process.

    In such a file ids follow the order of merges, and every byte is written as
    one printable character: itself if printable, else one from 256 upwards.
    """
    if path not in _encodings:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*plain}))}
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        _encodings[path] = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return _encodings[path]


def encode(text: str | None, encoding: tiktoken.Encoding) -> list[int]:
    """Token ids of a text; special tokens spelled out in it count as such."""
    if any(token in (text or "") for token in encoding.special_tokens_set):
        return encoding.encode(text, allowed_special="all")
    return encoding.encode_ordinary(text or "")


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of grid points, given as one row of cells each."""
    axes = [column.astype(np.int64) for column in points.T]
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for k in range(len(axes)):
            turned = (axes[k] & bit) != 0
            swap = np.where(turned, 0, (axes[0] ^ axes[k]) & low)
            axes[k] = axes[k] ^ swap
            axes[0] = axes[0] ^ np.where(turned, low, swap)
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ flip) >> level) & 1)
    return key


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Token ids of every text, closed by ``end_id``, and its projected vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer)
        kind = "<u2" if encoding.n_vocab <= 1 << 16 else "<u4"
        planes = np.random.default_rng(3).standard_normal((VECTOR, DIMENSIONS))
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids, counts, points = [], [], np.zeros((DIMENSIONS, part.num_rows))
                for k, text in enumerate(part.column(1)):
                    own = np.array([*encode(text.as_py(), encoding), end_id], kind)
                    vector = np.sqrt(np.bincount(own % VECTOR, minlength=VECTOR))
                    points[:, k] = vector @ planes / np.linalg.norm(vector)
                    ids.append(own.tobytes())
                    counts.append(len(own))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(counts, pa.int64()), *map(pa.array, points)],
                    ["doc", "ids", "doc_tokens", *(f"x{k}" for k in range(DIMENSIONS))],
                )

    axes = ", ".join(f"x{k} double" for k in range(DIMENSIONS))
    return docs.mapInArrow(run, f"doc {docs.schema[0].dataType.simpleString()}, ids binary, doc_tokens long, {axes}")


class _Sequences:
    """Cuts a stream of documents into sequences; ``rows`` gathers finished pieces."""

    def __init__(self, first_id: int, length: int) -> None:
        self.id, self.length = first_id, length
        self.open: list[tuple] = []
        self.filled = 0
        self.last: list[int] = []
        self.rows: list[tuple] = []

    def add(self, doc: object, start: int, ids: np.ndarray, total: int) -> None:
        while len(ids):
            size = self.last[0] if self.last else self.length
            piece, ids = ids[: size - self.filled], ids[size - self.filled :]
            self.open.append((doc, start, piece, total, self.filled))
            self.filled += len(piece)
            start += len(piece)
            if self.filled == size:
                self.rows += [(d, s, len(p), p.astype("<u4").tobytes(), t, self.id, o) for d, s, p, t, o in self.open]
                self.id, self.open, self.filled, self.last = self.id + 1, [], 0, self.last[1:]

    def close(self) -> None:
        """Lays what fills no whole sequence into falling powers of two."""
        pieces, left = self.open, self.filled
        self.open, self.filled = [], 0
        self.last = [1 << k for k in reversed(range(left.bit_length())) if left >> k & 1]
        for doc, start, ids, total, _ in pieces:
            self.add(doc, start, ids, total)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", length: int = 2048) -> DataFrame:
    """Packs all documents into sequences of ``length`` tokens without padding.

    A document is its token ids followed by ``end_id`` and may be cut anywhere.
    Returns one row per piece: ``doc``, ``start`` (the document's tokens before
    it), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. All sequences are full but the
    last of each partition, whose lengths are falling powers of two.

    A null or empty text is ``end_id`` alone; repeated rows and null ids are
    packed like any other; other columns are ignored.
    """
    plain = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    tokens = materialize(tokenized(plain, tokenizer, end_id), "tokens")
    axes = [f"x{k}" for k in range(DIMENSIONS)]
    spread = tokens.agg(*[f(a).alias(f"{n}_{a}") for a in axes for n, f in (("mean", F.avg), ("width", F.stddev_pop))]).first()
    middle = np.array([spread[f"mean_{a}"] or 0.0 for a in axes])
    width = np.array([spread[f"width_{a}"] or 1.0 for a in axes])

    @F.arrow_udf("long")
    def place(x: pa.Array, y: pa.Array, z: pa.Array) -> pa.Array:
        points = np.column_stack([a.to_numpy(zero_copy_only=False) for a in (x, y, z)])
        cells = ((np.clip((points - middle) / width, -3, 3) + 3) / 6 * ((1 << BITS) - 1)).astype(np.int64)
        return pa.array(hilbert_key(cells, BITS))

    kind = "<u2" if load_encoding(tokenizer).n_vocab <= 1 << 16 else "<u4"
    names = ["doc", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Sequences(TaskContext.get().partitionId() << 40, length)

        def taken() -> pa.RecordBatch:
            rows, out.rows = out.rows, []
            columns = zip(*rows, strict=True)
            types = [id_type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        id_type = pa.null()
        for batch in batches:
            id_type = batch.column(0).type
            for k in range(batch.num_rows):
                out.add(batch.column(0)[k].as_py(), 0, np.frombuffer(batch.column(1)[k].as_py(), kind), batch.column(2)[k].as_py())
                if len(out.rows) >= 1000:
                    yield taken()
        out.close()
        if out.rows:
            yield taken()

    ordered = tokens.withColumn("curve", place(*axes)).select("doc", "ids", "doc_tokens", "curve")
    ordered = ordered.repartitionByRange("curve", "doc").sortWithinPartitions("curve", "doc", F.xxhash64("ids")).drop("curve")
    return ordered.mapInArrow(cut, f"doc {plain.schema[0].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
