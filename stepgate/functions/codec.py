"""Vectorised byte codecs used inside Arrow tasks.

Every function works on one Arrow record batch at a time, with NumPy over the
batch's contiguous data buffer: no Python loop runs per frame or per cell.
All numbers in frames are little-endian.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

NUM_BINS = 10

# Byte layouts of the two frame kinds.
GRID_HEADER_BYTES = 8  # rank:i32, step:i32
PARTICLE_HEADER_BYTES = 20  # step, rank, n_local, n_global, width: all i32
PARTICLE_REALS = ("r1", "r2", "r3", "p1", "p2", "p3", "f1", "f2", "f3", "u")

ATOM_DTYPES = {
    4: np.dtype([("gid", "<i4"), ("species", "<i4"), ("reals", "<f4", (10,))]),
    8: np.dtype([("gid", "<i4"), ("species", "<i4"), ("reals", "<f8", (10,))]),
}


def atom_bytes(width: np.ndarray) -> np.ndarray:
    """Bytes per atom for a header's real width: 48 when width is 4, else 88."""
    return np.where(width == 4, ATOM_DTYPES[4].itemsize, ATOM_DTYPES[8].itemsize).astype(np.int64)


def binary_parts(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Data buffer, start offsets and lengths of a (large) binary Arrow array."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    large = pa.types.is_large_binary(arr.type)
    bufs = arr.buffers()
    off_dtype = np.int64 if large else np.int32
    n = len(arr)
    offsets = np.frombuffer(bufs[1], dtype=off_dtype)[arr.offset : arr.offset + n + 1].astype(np.int64)
    if bufs[2] is None or n == 0:
        data = np.zeros(0, dtype=np.uint8)
    else:
        data = np.frombuffer(bufs[2], dtype=np.uint8)
    return data, offsets[:-1], np.diff(offsets)


def read_i32(data: np.ndarray, pos: np.ndarray) -> np.ndarray:
    """Little-endian i32 at byte positions ``pos`` of ``data``."""
    if len(pos) == 0:
        return np.zeros(0, dtype=np.int32)
    idx = pos.astype(np.int64)[:, None] + np.arange(4)
    return np.ascontiguousarray(data[idx]).view("<i4").ravel().astype(np.int32)


def gather_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, skip: int) -> np.ndarray:
    """Concatenate bytes ``[start + skip, start + length)`` of each frame, in frame order.

    Frames are non-overlapping and in buffer order (as in any Arrow binary
    array), so one mask over the spanned buffer selects every payload byte.
    """
    keep = lengths - skip
    if len(starts) == 0 or int(keep.sum()) == 0:
        return np.zeros(0, dtype=np.uint8)
    width = int(lengths[0])
    if width > skip and np.all(lengths == width) and np.all(np.diff(starts) == width):
        # Frames of one size laid end to end: a reshape and a column slice.
        block = data[int(starts[0]) : int(starts[0]) + width * len(starts)].reshape(len(starts), width)
        return np.ascontiguousarray(block[:, skip:]).reshape(-1)
    lo = int(starts.min())
    hi = int((starts + lengths).max())
    span = hi - lo
    delta = np.zeros(span + 1, dtype=np.int8)
    sel = keep > 0
    np.add.at(delta, (starts[sel] + skip - lo), 1)
    np.add.at(delta, (starts[sel] + lengths[sel] - lo), -1)
    mask = np.cumsum(delta[:-1], dtype=np.int8) > 0
    return data[lo:hi][mask]


def modulo_bins(values: np.ndarray, bins: int = NUM_BINS) -> np.ndarray:
    """Bin of each value: remainder on division by ``bins`` (sign of the value),
    truncated toward zero, then taken non-negative. NaN and infinities give 0.

    So -0.5 -> 0, -1.5 -> 9, -10.2 -> 0, 9.99 -> 9, 23.7 -> 3, 3e10 -> 0.
    """
    if values.dtype == np.float32:
        # For |v| < 2**31 the truncated remainder equals the remainder of the
        # truncated integer: trunc(fmod(v, b)) == trunc(v) rem b. One integer
        # cast and one integer modulo; huge, NaN and infinite values take fmod.
        ok = np.abs(values) < 2.0**31
        out = np.mod(np.where(ok, values, np.float32(0)).astype(np.int32), bins)
        if not ok.all():
            out[~ok] = _fmod_bins(values[~ok].astype(np.float64), bins)
        return out
    return _fmod_bins(values.astype(np.float64, copy=False), bins)


def _fmod_bins(v: np.ndarray, bins: int) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        t = np.trunc(np.fmod(v, bins))
    t[~np.isfinite(t)] = 0.0
    return np.mod(t.astype(np.int64), bins)


def segment_starts(counts: np.ndarray) -> np.ndarray:
    """Start index of each segment in a concatenation of segments of these sizes."""
    starts = np.zeros(len(counts), dtype=np.int64)
    if len(counts) > 1:
        np.cumsum(counts[:-1], out=starts[1:])
    return starts


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Double sum of each segment; every segment must be non-empty."""
    if len(counts) == 0:
        return np.zeros(0, dtype=np.float64)
    return np.add.reduceat(values.astype(np.float64), segment_starts(counts))


def segment_bin_counts(bins_of: np.ndarray, counts: np.ndarray, bins: int = NUM_BINS) -> np.ndarray:
    """Per segment, how many values fall in each bin: shape (segments, bins)."""
    n = len(counts)
    if n == 0:
        return np.zeros((0, bins), dtype=np.int64)
    seg = np.repeat(np.arange(n, dtype=np.int64), counts)
    flat = np.bincount(seg * bins + bins_of, minlength=n * bins)
    return flat.reshape(n, bins).astype(np.int64)


def list_array(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Arrow list array whose i-th list holds the next ``counts[i]`` values."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def fixed_lists(matrix: np.ndarray, value_type: pa.DataType) -> pa.ListArray:
    """Arrow list array with one list per row of a 2-D matrix."""
    rows, cols = matrix.shape
    counts = np.full(rows, cols, dtype=np.int64)
    return list_array(pa.array(matrix.reshape(-1), value_type), counts)


def grid_payload_floats(data, starts, lengths) -> tuple[np.ndarray, np.ndarray]:
    """All cells of the given grid frames as one float32 array, plus cells per frame."""
    payload = gather_bytes(data, starts, lengths, GRID_HEADER_BYTES)
    cells = ((lengths - GRID_HEADER_BYTES) // 4).astype(np.int64)
    return payload.view("<f4"), cells


def grid_payload_words(data, starts, lengths) -> np.ndarray:
    """All payload words of the given grid frames read as little-endian i32."""
    return gather_bytes(data, starts, lengths, GRID_HEADER_BYTES).view("<i4")


def batch_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 32 << 20):
    """Split a record batch into consecutive slices of at most ``max_bytes`` of
    binary data, so that per-cell temporaries stay small."""
    n = batch.num_rows
    if n == 0:
        return
    _, _, lengths = binary_parts(batch.column(column))
    cum = np.cumsum(lengths)
    start = 0
    while start < n:
        base = cum[start - 1] if start > 0 else 0
        stop = int(np.searchsorted(cum, base + max_bytes, side="right"))
        stop = max(stop, start + 1)
        yield batch.slice(start, stop - start)
        start = stop
