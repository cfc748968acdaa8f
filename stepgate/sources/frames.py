"""Raw frames: reading, validity, decoding, rejects, headers and repeats.

Grid frame: ``rank:i32, step:i32`` then ``(length - 8) / 4`` f32 cells of one
rank's tile, row-major. Particle frame: a 20-byte header ``step, rank,
n_local, n_global, width`` (i32, step first), then ``n_local`` atoms of
``gid:i32, species:i32`` and ten reals, f32 when width is 4, else f64.

Validity checks read only the header and length, with JVM expressions, so that
Catalyst keeps them next to the scan. Payloads are decoded in Arrow tasks
(``mapInArrow``) with NumPy over whole record batches. Decoders pass through
every input column except ``frame``, so callers prune columns before decoding.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepgate.functions import codec
from stepgate.functions.columns import le_int32

FRAME_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("frame", T.BinaryType()),
    ]
)


# ---------------------------------------------------------------------------
# Reading


def stream_glob(path: str) -> str:
    """A path a file stream source accepts: a single file becomes a one-name glob."""
    path = path.rstrip("/")
    head, _, tail = path.rpartition("/")
    if tail.endswith(".parquet") and "{" not in tail:
        return f"{head}/{{{tail}}}"
    return path


def read_frames(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Frames as the receiver stored them (``run_id, source, received_at, frame``).

    Batch reads use Parquet with a fixed schema. Streaming reads use a file
    stream source over the same layout, optionally bounding intake per trigger.
    """
    if not streaming:
        return spark.read.schema(FRAME_SCHEMA).parquet(path)
    reader = spark.readStream.schema(FRAME_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_glob(path))


# ---------------------------------------------------------------------------
# Validity


def frame_length(frame: str = "frame") -> Column:
    return F.length(F.col(frame)).cast("int")


def is_data_frame(frame: str = "frame") -> Column:
    """Frames that can hold cells: longer than a grid header (drops end markers)."""
    return frame_length(frame) > codec.GRID_HEADER_BYTES


def is_valid_grid(frame: str = "frame") -> Column:
    """A grid frame is valid if longer than 8 bytes with a whole number of f32 cells."""
    n = frame_length(frame)
    return (n > codec.GRID_HEADER_BYTES) & (((n - codec.GRID_HEADER_BYTES) % 4) == 0)


def is_particle_marker(frame: str = "frame") -> Column:
    """End-of-stream markers of a particle stream: frames of 0 to 2 bytes."""
    return frame_length(frame) <= 2


def particle_expected_length(frame: str = "frame") -> Column:
    n_local = le_int32(frame, 8).cast("bigint")
    width = le_int32(frame, 16)
    per_atom = F.when(width == 4, F.lit(48)).otherwise(F.lit(88))
    return n_local * per_atom + codec.PARTICLE_HEADER_BYTES


def is_valid_particle(frame: str = "frame") -> Column:
    """Valid if it holds a header, ``n_local >= 0`` and exactly ``n_local`` atoms."""
    n = frame_length(frame).cast("bigint")
    ok = (
        (n >= codec.PARTICLE_HEADER_BYTES)
        & (le_int32(frame, 8) >= 0)
        & (n == particle_expected_length(frame))
    )
    return F.coalesce(ok, F.lit(False))


def data_frames(frames: DataFrame) -> DataFrame:
    """Drops end markers (0 and 2 bytes) and header-only frames (8 bytes)."""
    return frames.filter(is_data_frame())


def _keep(frames: DataFrame, predicate: Column) -> DataFrame:
    """Filters frames. On a stream the predicate is tied to the event time in
    one expression, so it cannot be pushed below a watermark: end-of-stream
    markers still move the watermark before they are dropped."""
    if frames.isStreaming and "received_at" in frames.columns:
        predicate = F.when(F.col("received_at").isNotNull(), predicate).otherwise(F.lit(False))
    return frames.filter(predicate)


def valid_grid_frames(frames: DataFrame) -> DataFrame:
    return _keep(frames, is_valid_grid())


def valid_particle_frames(frames: DataFrame) -> DataFrame:
    return _keep(frames, is_valid_particle())


# ---------------------------------------------------------------------------
# Decoders (Arrow tasks)


def _passthrough(frames: DataFrame) -> list[T.StructField]:
    return [f for f in frames.schema.fields if f.name != "frame"]


def _decode_grid_batches(batches, keep):
    for whole in batches:
        for b in codec.batch_slices(whole, "frame"):
            data, starts, lengths = codec.binary_parts(b.column("frame"))
            rank = codec.read_i32(data, starts)
            step = codec.read_i32(data, starts + 4)
            vals, cells = codec.grid_payload_floats(data, starts, lengths)
            cols = [b.column(k) for k in keep]
            cols += [pa.array(rank, pa.int32()), pa.array(step, pa.int32())]
            cols.append(codec.list_array(pa.array(vals, pa.float32()), cells))
            yield pa.RecordBatch.from_arrays(cols, names=keep + ["rank", "step", "values"])


def decode_grid(frames: DataFrame) -> DataFrame:
    """One typed row per valid grid frame: input columns, ``rank, step, values``.

    Cells are f32, bit-exact (NaN and infinities kept). Repeated frames give
    repeated rows; fragments of a tile stay separate rows.
    """
    keep = _passthrough(frames)
    schema = T.StructType(
        keep
        + [
            T.StructField("rank", T.IntegerType()),
            T.StructField("step", T.IntegerType()),
            T.StructField("values", T.ArrayType(T.FloatType())),
        ]
    )
    fn = functools.partial(_decode_grid_batches, keep=[f.name for f in keep])
    return valid_grid_frames(frames).mapInArrow(fn, schema)


def _summarize_grid_batches(batches, keep, bins):
    for whole in batches:
        for b in codec.batch_slices(whole, "frame"):
            data, starts, lengths = codec.binary_parts(b.column("frame"))
            rank = codec.read_i32(data, starts)
            step = codec.read_i32(data, starts + 4)
            vals, cells = codec.grid_payload_floats(data, starts, lengths)
            totals = codec.segment_sums(vals, cells)
            cols = [b.column(k) for k in keep]
            cols += [
                pa.array(rank, pa.int32()),
                pa.array(step, pa.int32()),
                pa.array(cells, pa.int64()),
                pa.array(totals, pa.float64()),
            ]
            names = keep + ["rank", "step", "n", "total"]
            if bins:
                counts = codec.segment_bin_counts(codec.modulo_bins(vals, bins), cells, bins)
                cols.append(codec.fixed_lists(counts, pa.int64()))
                names = names + ["counts"]
            yield pa.RecordBatch.from_arrays(cols, names=names)


def summarize_grid(frames: DataFrame, bins: int | None = codec.NUM_BINS) -> DataFrame:
    """Reduce every valid grid frame to ``rank, step, n, total, counts`` in one pass.

    ``n`` is its cell count, ``total`` the double sum of its cells (NaN
    propagates) and ``counts`` its ``bins`` bin counts, left out with
    ``bins=None`` for jobs that need no histogram. Every grid aggregate starts
    from these per-frame partials, so the cells themselves never reach a shuffle.
    """
    keep = _passthrough(frames)
    schema = T.StructType(
        keep
        + [
            T.StructField("rank", T.IntegerType()),
            T.StructField("step", T.IntegerType()),
            T.StructField("n", T.LongType()),
            T.StructField("total", T.DoubleType()),
        ]
        + ([T.StructField("counts", T.ArrayType(T.LongType()))] if bins else [])
    )
    fn = functools.partial(_summarize_grid_batches, keep=[f.name for f in keep], bins=bins)
    return valid_grid_frames(frames).mapInArrow(fn, schema)


def _payload_total_batches(batches, keep):
    for whole in batches:
        for b in codec.batch_slices(whole, "frame"):
            data, starts, lengths = codec.binary_parts(b.column("frame"))
            rank = codec.read_i32(data, starts)
            step = codec.read_i32(data, starts + 4)
            vals, cells = codec.grid_payload_floats(data, starts, lengths)
            words = vals.view("<i4")
            totals = codec.segment_sums(vals, cells)
            int_totals = (
                np.add.reduceat(words.astype(np.int64), codec.segment_starts(cells))
                if len(cells)
                else np.zeros(0, np.int64)
            )
            cols = [b.column(k) for k in keep]
            cols += [
                pa.array(rank, pa.int32()),
                pa.array(step, pa.int32()),
                pa.array(cells, pa.int64()),
                pa.array(totals, pa.float64()),
                pa.array(int_totals, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(cols, names=keep + ["rank", "step", "n", "total", "int_total"])


def payload_totals(frames: DataFrame) -> DataFrame:
    """Sums each valid grid frame's packed payload directly: the words as f32
    into a double (``total``) and as signed i32 into a long (``int_total``)."""
    keep = _passthrough(frames)
    schema = T.StructType(
        keep
        + [
            T.StructField("rank", T.IntegerType()),
            T.StructField("step", T.IntegerType()),
            T.StructField("n", T.LongType()),
            T.StructField("total", T.DoubleType()),
            T.StructField("int_total", T.LongType()),
        ]
    )
    fn = functools.partial(_payload_total_batches, keep=[f.name for f in keep])
    return valid_grid_frames(frames).mapInArrow(fn, schema)


def decode_cells(frames: DataFrame) -> DataFrame:
    """One row per cell of every valid grid frame: ``rank, step, pos, value``.

    ``pos`` is the 0-based index of the cell inside its frame; a second fragment
    of a tile starts again at 0.
    """
    tiles = decode_grid(frames)
    keep = [c for c in tiles.columns if c != "values"]
    return tiles.select(*keep, F.posexplode("values").alias("pos", "value"))


ATOM_FIELDS = [
    T.StructField("step", T.IntegerType()),
    T.StructField("gid", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("n_local", T.IntegerType()),
    T.StructField("n_global", T.IntegerType()),
    T.StructField("species", T.IntegerType()),
] + [T.StructField(name, T.DoubleType()) for name in codec.PARTICLE_REALS]


def _decode_particle_batches(batches, keep, fields):
    names = keep + fields
    wanted = [i for i, name in enumerate(codec.PARTICLE_REALS) if name in fields]
    for whole in batches:
        for b in codec.batch_slices(whole, "frame"):
            data, starts, lengths = codec.binary_parts(b.column("frame"))
            step = codec.read_i32(data, starts)
            rank = codec.read_i32(data, starts + 4)
            n_local = codec.read_i32(data, starts + 8).astype(np.int64)
            n_global = codec.read_i32(data, starts + 12)
            width = codec.read_i32(data, starts + 16)
            wide = width != 4
            frame_ix, gid, species, reals = [], [], [], []
            for is_wide, real_width in ((False, 4), (True, 8)):
                sel = np.nonzero(wide == is_wide)[0]
                if len(sel) == 0:
                    continue
                payload = codec.gather_bytes(data, starts[sel], lengths[sel], codec.PARTICLE_HEADER_BYTES)
                atoms = payload.view(codec.ATOM_DTYPES[real_width])
                frame_ix.append(np.repeat(sel, n_local[sel]))
                gid.append(atoms["gid"].astype(np.int32))
                species.append(atoms["species"].astype(np.int32))
                reals.append(atoms["reals"][:, wanted].astype(np.float64))
            if frame_ix:
                fi = np.concatenate(frame_ix)
                order = np.argsort(fi, kind="stable")
                fi = fi[order]
                gid_a = np.concatenate(gid)[order]
                species_a = np.concatenate(species)[order]
                reals_a = np.concatenate(reals)[order]
            else:
                fi = np.zeros(0, np.int64)
                gid_a = np.zeros(0, np.int32)
                species_a = np.zeros(0, np.int32)
                reals_a = np.zeros((0, len(wanted)), np.float64)
            take = pa.array(fi, pa.int64())
            cols = [b.column(k).take(take) for k in keep]
            whole_numbers = {
                "step": step[fi],
                "gid": gid_a,
                "rank": rank[fi],
                "n_local": n_local[fi].astype(np.int32),
                "n_global": n_global[fi],
                "species": species_a,
            }
            cols += [pa.array(v, pa.int32()) for name, v in whole_numbers.items() if name in fields]
            cols += [pa.array(np.ascontiguousarray(reals_a[:, i]), pa.float64()) for i in range(len(wanted))]
            yield pa.RecordBatch.from_arrays(cols, names=names)


def decode_atoms(frames: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One typed row per atom of every valid particle frame, either real width.

    Reals come out as double (f32 widened exactly), so equal atoms at width 4
    and 8 give equal rows. A valid frame with ``n_local = 0`` gives no rows.
    ``columns`` names the atom columns to decode; without it all come out.
    """
    keep = _passthrough(frames)
    unknown = set(columns or ()) - {f.name for f in ATOM_FIELDS}
    if unknown:
        raise ValueError(f"unknown atom columns: {sorted(unknown)}")
    fields = [f for f in ATOM_FIELDS if columns is None or f.name in columns]
    schema = T.StructType(keep + fields)
    fn = functools.partial(_decode_particle_batches, keep=[f.name for f in keep], fields=[f.name for f in fields])
    return valid_particle_frames(frames).mapInArrow(fn, schema)


POSITION_COLUMNS = ["step", "gid", "rank", "n_global", "r1", "r2", "r3"]


def atom_positions(atoms: DataFrame) -> DataFrame:
    """Keeps only what position analytics need."""
    return atoms.select("run_id", *POSITION_COLUMNS)


# ---------------------------------------------------------------------------
# Headers, rejects and repeats (JVM only)


def split_headers(frames: DataFrame) -> DataFrame:
    """Every frame of at least 8 bytes, valid or not, split into its header
    fields and undecoded payload: ``rank, step, payload, payload_len``."""
    keep = [c for c in frames.columns if c != "frame"]
    return frames.filter(frame_length() >= codec.GRID_HEADER_BYTES).select(
        *keep,
        le_int32("frame", 0).alias("rank"),
        le_int32("frame", 4).alias("step"),
        F.expr("substr(frame, 9)").alias("payload"),
        (frame_length() - codec.GRID_HEADER_BYTES).alias("payload_len"),
    )


def grid_rejects(frames: DataFrame) -> DataFrame:
    """Grid frames longer than 8 bytes whose payload is not a whole number of cells."""
    n = frame_length()
    return frames.filter((n > codec.GRID_HEADER_BYTES) & (((n - codec.GRID_HEADER_BYTES) % 4) != 0)).select(
        F.lit("grid").alias("kind"),
        "run_id",
        "source",
        "received_at",
        n.alias("length"),
        F.lit("bad_length").alias("reason"),
    )


def particle_rejects(frames: DataFrame) -> DataFrame:
    """Particle frames longer than 2 bytes that are not valid: ``short_header``
    for 3 to 19 bytes, else ``bad_length``."""
    n = frame_length()
    return frames.filter((n > 2) & ~is_valid_particle()).select(
        F.lit("particle").alias("kind"),
        "run_id",
        "source",
        "received_at",
        n.alias("length"),
        F.when(n < codec.PARTICLE_HEADER_BYTES, "short_header").otherwise("bad_length").alias("reason"),
    )


def frame_rejects(grid_frames: DataFrame, particle_frames: DataFrame) -> DataFrame:
    """Quarantine list of both frame kinds; repeated input rows stay repeated."""
    return grid_rejects(grid_frames).unionByName(particle_rejects(particle_frames))


def repeated_frames(frames: DataFrame, kind: str) -> DataFrame:
    """Frames delivered more than once with identical bytes, per run.

    Frames are grouped by a SHA-256 fingerprint and their length instead of
    their bytes, so the shuffle carries 40 bytes per distinct frame and a
    partial aggregate folds the copies of each map task first.
    """
    if kind == "grid":
        min_len, rank_at, step_at = codec.GRID_HEADER_BYTES, 0, 4
    else:
        min_len, rank_at, step_at = codec.PARTICLE_HEADER_BYTES, 4, 0
    n = frame_length()
    return (
        frames.filter(n > min_len)
        .select(
            "run_id",
            "received_at",
            n.alias("length"),
            F.sha2(F.col("frame"), 256).alias("digest"),
            le_int32("frame", rank_at).alias("rank"),
            le_int32("frame", step_at).alias("step"),
        )
        .groupBy("run_id", "length", "digest")
        .agg(
            F.count("*").alias("copies"),
            F.min("received_at").alias("first_at"),
            F.min("rank").alias("rank"),
            F.min("step").alias("step"),
        )
        .filter(F.col("copies") > 1)
        .select(F.lit(kind).alias("kind"), "run_id", "rank", "step", "length", "copies", "first_at")
    )


PARTICLE_SUMMARY_FIELDS = [
    T.StructField("step", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("n_local", T.IntegerType()),
    T.StructField("n_global", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("sums", T.ArrayType(T.DoubleType())),
    T.StructField("counts", T.ArrayType(T.LongType())),
]


def _summarize_particle_batches(batches, keep, bins):
    names = keep + [f.name for f in PARTICLE_SUMMARY_FIELDS]
    for whole in batches:
        for b in codec.batch_slices(whole, "frame"):
            data, starts, lengths = codec.binary_parts(b.column("frame"))
            step = codec.read_i32(data, starts)
            rank = codec.read_i32(data, starts + 4)
            n_local = codec.read_i32(data, starts + 8).astype(np.int64)
            n_global = codec.read_i32(data, starts + 12)
            width = codec.read_i32(data, starts + 16)
            nf = len(starts)
            sums = np.zeros((nf, 3), np.float64)
            counts = np.zeros((nf, bins), np.int64)
            for is_wide, real_width in ((False, 4), (True, 8)):
                sel = np.nonzero((width != 4) == is_wide)[0]
                sel = sel[n_local[sel] > 0]
                if len(sel) == 0:
                    continue
                payload = codec.gather_bytes(data, starts[sel], lengths[sel], codec.PARTICLE_HEADER_BYTES)
                reals = payload.view(codec.ATOM_DTYPES[real_width])["reals"].astype(np.float64)
                seg = codec.segment_starts(n_local[sel])
                sums[sel] = np.add.reduceat(reals[:, :3], seg, axis=0)
                counts[sel] = codec.segment_bin_counts(codec.modulo_bins(reals[:, 0], bins), n_local[sel], bins)
            cols = [b.column(k) for k in keep]
            cols += [
                pa.array(step, pa.int32()),
                pa.array(rank, pa.int32()),
                pa.array(n_local.astype(np.int32), pa.int32()),
                pa.array(n_global, pa.int32()),
                pa.array(n_local, pa.int64()),
                codec.fixed_lists(sums, pa.float64()),
                codec.fixed_lists(counts, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(cols, names=names)


def summarize_particles(frames: DataFrame, bins: int = codec.NUM_BINS) -> DataFrame:
    """Reduce every valid particle frame to its header fields, atom count
    ``n``, the sums of r1, r2 and r3 (``sums``) and the bin counts of r1."""
    keep = _passthrough(frames)
    schema = T.StructType(keep + PARTICLE_SUMMARY_FIELDS)
    fn = functools.partial(_summarize_particle_batches, keep=[f.name for f in keep], bins=bins)
    return valid_particle_frames(frames).mapInArrow(fn, schema)


def merge_sources(sources) -> DataFrame:
    """UNION ALL of frames from any number of sources (brokers, receivers);
    a frame delivered twice stays twice."""
    sources = list(sources)
    merged = sources[0]
    for other in sources[1:]:
        merged = merged.unionByName(other)
    return merged
