"""Grid jobs over stored frames: one function per job, taking ``(spark, data_dir)``.

Each job reads ``grid_frames`` (and ``runs`` where a gate is needed) from the
data folder and returns a DataFrame. The SQL constants beside them state the
same results for DuckDB over the raw tables; they decode frames with hex and
bit arithmetic, independently of the Arrow decoders, and serve as tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepgate.functions.columns import gate_sizes, le_int32
from stepgate.operators import grid
from stepgate.operators.arrivals import count_per_second
from stepgate.operators.scans import prefix_scan, time_chunks
from stepgate.session import job_folder, table_path
from stepgate.sinks.tables import write_decoded
from stepgate.sources import frames as fr
from stepgate.sources.tables import read_runs


def _frames(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    df = fr.read_frames(spark, table_path(data_dir, "grid_frames"))
    return df.select(*cols, "frame") if cols else df


def _gates(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate_sizes(read_runs(spark, data_dir))


def _summaries(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return fr.summarize_grid(_frames(spark, data_dir, "run_id", *cols))


def _sums(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Summaries without bin counts."""
    return fr.summarize_grid(_frames(spark, data_dir, "run_id", *cols), bins=None)


# ---------------------------------------------------------------------------
# Decoding


def decode_grid_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed tile rows of every valid grid frame; markers and header-only frames
    are left out. The rows are written as a table beside the quarantine of
    malformed frames, below the checkpoint folder, and read back."""
    frames = _frames(spark, data_dir)
    rows, _ = write_decoded(fr.decode_grid(frames), fr.grid_rejects(frames), job_folder(spark, "grid-tiles"))
    return rows


def decode_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cell with its position inside the frame."""
    cells = fr.decode_cells(_frames(spark, data_dir, "run_id", "received_at"))
    return cells.select("run_id", "received_at", "rank", "step", F.col("pos").cast("int").alias("pos"), "value")


def split_frame_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header fields and undecoded payload of every grid frame of 8 bytes or more."""
    return fr.split_headers(_frames(spark, data_dir, "run_id", "received_at"))


def frame_payload_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid frame, its payload summed as f32 (double) and as i32 (long)."""
    return fr.payload_totals(_frames(spark, data_dir, "run_id", "received_at"))


def run_gate_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile side, expected cells per rank and step, and frame sizes per run."""
    return _gates(spark, data_dir)


# ---------------------------------------------------------------------------
# Arrival analytics (headers only)


def frames_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames and bytes per run, source and wall-clock second, idle seconds as 0."""
    kinds = [
        fr.read_frames(spark, table_path(data_dir, f"{kind}_frames")).select(
            F.lit(kind).alias("kind"), "run_id", "source", "received_at", F.length("frame").cast("bigint").alias("len")
        )
        for kind in ("grid", "particle")
    ]
    counted = count_per_second(
        fr.merge_sources(kinds), "received_at", ["kind", "run_id", "source"], {"bytes": F.col("len")}
    )
    return counted.select("kind", "run_id", "source", "second", F.col("n").alias("frames"), "bytes")


def _valid_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _frames(spark, data_dir, "run_id", "received_at")
    return fr.valid_grid_frames(df).select(
        "run_id",
        "received_at",
        le_int32("frame", 0).alias("rank"),
        le_int32("frame", 4).alias("step"),
        ((F.length("frame") - 8) / 4).cast("bigint").alias("cells"),
    )


def step_completion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each complete step, when its first and last frames arrived."""
    agg = _valid_headers(spark, data_dir).groupBy("run_id", "step").agg(
        F.sum("cells").alias("n"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("completed_at"),
    )
    gated = agg.join(_gates(spark, data_dir).select("run_id", "per_step"), "run_id").filter(
        F.col("n") == F.col("per_step")
    )
    spread = F.floor((F.unix_micros("completed_at") - F.unix_micros("first_at")) / 1000).cast("bigint")
    return gated.select("run_id", "step", "first_at", "completed_at", spread.alias("spread_ms"))


LATE_GAP_SECONDS = 20


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames arriving more than 20 s after the previous frame of their tile.

    The previous frame comes from a chunked scan over arrival time, so a tile
    delivered many times over still spreads over many tasks.
    """
    h = prefix_scan(
        _valid_headers(spark, data_dir), ["run_id", "rank", "step"], ["received_at"], time_chunks("received_at"),
        {"previous": ("lag", F.col("received_at"))},
    )
    gap = (F.unix_micros("received_at") - F.unix_micros("previous")) / 1e6
    return (
        h.withColumn("gap_s", gap.cast("double"))
        .filter(F.col("gap_s") > LATE_GAP_SECONDS)
        .select("run_id", "rank", "step", "received_at", "gap_s")
    )


# ---------------------------------------------------------------------------
# Means and histograms


def frame_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the cells of every single frame; no merging, no gate."""
    return grid.frame_mean(_sums(spark, data_dir, "received_at"))


def frame_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of every single frame's cells; no gate."""
    return grid.frame_histogram(_summaries(spark, data_dir, "received_at"))


def rank_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell count and sum of each rank's tile per step, over all its fragments and copies."""
    return grid.rank_totals(_sums(spark, data_dir))


def rank_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each complete rank tile per step."""
    return grid.rank_mean(_sums(spark, data_dir), _gates(spark, data_dir))


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over all ranks' cells of each complete step."""
    return grid.global_mean(_sums(spark, data_dir), _gates(spark, data_dir))


def incomplete_grid_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short and over-full rank tiles and steps, with their counts."""
    return grid.incomplete_grid_groups(_sums(spark, data_dir), _gates(spark, data_dir))


def rank_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten bins with percentages per complete rank tile."""
    return grid.rank_histogram(_summaries(spark, data_dir), _gates(spark, data_dir))


def global_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten bins with percentages per complete step."""
    return grid.global_histogram(_summaries(spark, data_dir), _gates(spark, data_dir))


def two_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank- and step-level means and bin counts from one pass, each gated."""
    return grid.two_level_summary(_summaries(spark, data_dir), _gates(spark, data_dir))


def _whole_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiles of the steps in which every rank sent exactly one whole tile."""
    runs = read_runs(spark, data_dir)
    frames = _frames(spark, data_dir, "run_id")
    steps = grid.smoothable_steps(frames, runs, gate_sizes(runs))
    keyed = frames.withColumn("step", le_int32("frame", 4)).join(steps, ["run_id", "step"], "left_semi")
    return fr.decode_grid(keyed.drop("step")).select("run_id", "step", "rank", "values")


def grid_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One five-point smoothing pass over each complete stored global grid."""
    return grid.smooth_tiles(_whole_grids(spark, data_dir), read_runs(spark, data_dir), _gates(spark, data_dir))


def grid_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each complete grid against the step before, to see whether a run converges."""
    return grid.step_changes(_whole_grids(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). Frames are decoded with hex and bit arithmetic.

# Ten bin counts of a group as one list.
_BIN_COUNTS = "[" + ", ".join(f"count(*) FILTER (WHERE bin = {i})" for i in range(10)) + "]"

# Little-endian i32 at byte offset {o} of the hex string h (two hex digits per byte).
_I32 = (
    "(('0x' || substr(h, {p}+6, 2) || substr(h, {p}+4, 2) || substr(h, {p}+2, 2) || substr(h, {p}, 2))::BIGINT"
    " - CASE WHEN ('0x' || substr(h, {p}+6, 2))::BIGINT >= 128 THEN 4294967296 ELSE 0 END)"
)


def _i32(offset: int) -> str:
    return _I32.format(p=2 * offset + 1)


GRID_CELLS_SQL = f"""
WITH gf AS (
  SELECT run_id, source, received_at, frame, octet_length(frame) AS len, hex(frame) AS h,
         row_number() OVER () AS fid
  FROM grid_frames
),
valid AS (
  SELECT run_id, source, received_at, len, h, fid,
         {_i32(0)}::INTEGER AS rank, {_i32(4)}::INTEGER AS step
  FROM gf WHERE len > 8 AND (len - 8) % 4 = 0
),
words AS (
  SELECT run_id, source, received_at, len, fid, rank, step, pos,
         ('0x' || substr(h, 17 + 8 * pos + 6, 2) || substr(h, 17 + 8 * pos + 4, 2)
               || substr(h, 17 + 8 * pos + 2, 2) || substr(h, 17 + 8 * pos, 2))::BIGINT AS bits
  FROM (SELECT *, unnest(range((len - 8) // 4)) AS pos FROM valid)
),
cells AS (
  SELECT run_id, source, received_at, len, fid, rank, step, pos, bits,
    CASE WHEN e = 255 THEN (CASE WHEN m <> 0 THEN 'nan'::DOUBLE WHEN s = 1 THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END)
         WHEN e = 0 THEN (1 - 2 * s) * m * pow(2.0, -149)
         ELSE (1 - 2 * s) * (1 + m / 8388608.0) * pow(2.0, e - 127) END AS value
  FROM (SELECT *, bits >> 31 AS s, (bits >> 23) & 255 AS e, bits & 8388607 AS m FROM words)
),
binned AS (
  SELECT *, CASE WHEN isnan(value) OR isinf(value) THEN 0
                 ELSE (((trunc(value % 10)::BIGINT) % 10) + 10) % 10 END AS bin
  FROM cells
),
gates AS (
  SELECT run_id, n_ranks, tiles_x, tiles_y, side, side * side AS per_rank, side * side * n_ranks AS per_step
  FROM (SELECT *, floor(sqrt(((message_bytes - 8) // 4)::DOUBLE))::BIGINT AS side FROM runs)
)
"""

DECODE_GRID_FRAMES_SQL = (
    GRID_CELLS_SQL
    + """
SELECT run_id, source, received_at, rank, step, list(value::FLOAT ORDER BY pos) AS "values"
FROM cells GROUP BY fid, run_id, source, received_at, rank, step
"""
)

DECODE_GRID_CELLS_SQL = (
    GRID_CELLS_SQL
    + "SELECT run_id, received_at, rank, step, pos::INTEGER AS pos, value::FLOAT AS value FROM cells"
)

SPLIT_FRAME_HEADERS_SQL = f"""
WITH gf AS (SELECT run_id, received_at, octet_length(frame) AS len, hex(frame) AS h FROM grid_frames)
SELECT run_id, received_at, {_i32(0)}::INTEGER AS rank, {_i32(4)}::INTEGER AS step,
       unhex(substr(h, 17)) AS payload, (len - 8)::INTEGER AS payload_len
FROM gf WHERE len >= 8
"""

FRAME_PAYLOAD_TOTALS_SQL = (
    GRID_CELLS_SQL
    + """
SELECT run_id, received_at, rank, step, count(*) AS n, sum(value) AS total,
       sum(bits - CASE WHEN bits >= 2147483648 THEN 4294967296 ELSE 0 END)::BIGINT AS int_total
FROM cells GROUP BY fid, run_id, received_at, rank, step
"""
)

RUN_GATE_SIZES_SQL = """
SELECT run_id, side::INTEGER AS side, side * side AS per_rank, side * side * n_ranks AS per_step,
       4 * side * side AS payload_bytes, 4 * side * side + 8 AS frame_bytes
FROM (SELECT *, floor(sqrt(((message_bytes - 8) // 4)::DOUBLE))::BIGINT AS side FROM runs)
"""

FRAMES_PER_SECOND_SQL = """
WITH f AS (
  SELECT 'grid' AS kind, run_id, source, date_trunc('second', received_at) AS second, octet_length(frame) AS len FROM grid_frames
  UNION ALL
  SELECT 'particle', run_id, source, date_trunc('second', received_at), octet_length(frame) FROM particle_frames
),
per AS (SELECT kind, run_id, source, second, count(*) AS frames, sum(len) AS bytes FROM f GROUP BY ALL),
span AS (
  SELECT kind, run_id, source, unnest(generate_series(min(second), max(second), INTERVAL 1 SECOND)) AS second
  FROM per GROUP BY kind, run_id, source
)
SELECT s.kind, s.run_id, s.source, s.second, coalesce(p.frames, 0)::BIGINT AS frames, coalesce(p.bytes, 0)::BIGINT AS bytes
FROM span s LEFT JOIN per p
  ON s.kind = p.kind AND s.run_id = p.run_id AND s.source IS NOT DISTINCT FROM p.source AND s.second = p.second
"""

_VALID_HEADERS_SQL = f"""
WITH gf AS (SELECT run_id, received_at, octet_length(frame) AS len, hex(frame) AS h FROM grid_frames),
hd AS (
  SELECT run_id, received_at, {_i32(0)}::INTEGER AS rank, {_i32(4)}::INTEGER AS step, (len - 8) // 4 AS cells
  FROM gf WHERE len > 8 AND (len - 8) % 4 = 0
),
gates AS (
  SELECT run_id, side * side * n_ranks AS per_step
  FROM (SELECT *, floor(sqrt(((message_bytes - 8) // 4)::DOUBLE))::BIGINT AS side FROM runs)
)
"""

STEP_COMPLETION_TIME_SQL = (
    _VALID_HEADERS_SQL
    + """
SELECT a.run_id, a.step, a.first_at, a.completed_at,
       ((epoch_us(a.completed_at) - epoch_us(a.first_at)) // 1000)::BIGINT AS spread_ms
FROM (SELECT run_id, step, sum(cells) AS n, min(received_at) AS first_at, max(received_at) AS completed_at
      FROM hd GROUP BY run_id, step) a
JOIN gates g ON a.run_id = g.run_id
WHERE a.n = g.per_step
"""
)

LATE_ARRIVALS_SQL = (
    _VALID_HEADERS_SQL
    + """
SELECT run_id, rank, step, received_at, gap_s FROM (
  SELECT run_id, rank, step, received_at,
         (epoch_us(received_at) - epoch_us(lag(received_at) OVER (PARTITION BY run_id, rank, step ORDER BY received_at))) / 1e6 AS gap_s
  FROM hd)
WHERE gap_s > 20
"""
)

_FRAME_SUMS_SQL = (
    GRID_CELLS_SQL
    + """,
per_frame AS (
  SELECT fid, run_id, received_at, rank, step, count(*) AS n, sum(value) AS total,
         {_BIN_COUNTS} AS counts
  FROM binned GROUP BY fid, run_id, received_at, rank, step
)
"""
).replace("{_BIN_COUNTS}", _BIN_COUNTS)

FRAME_MEAN_SQL = (
    _FRAME_SUMS_SQL + "SELECT run_id, received_at, rank, step, n, total, total / n AS mean FROM per_frame"
)

FRAME_HISTOGRAM_SQL = _FRAME_SUMS_SQL + "SELECT run_id, received_at, rank, step, counts FROM per_frame"

RANK_TOTALS_SQL = (
    _FRAME_SUMS_SQL
    + """
SELECT run_id, rank, step, count(*) AS frames, sum(n)::BIGINT AS n, sum(total) AS total
FROM per_frame GROUP BY run_id, rank, step
"""
)

RANK_MEAN_SQL = (
    GRID_CELLS_SQL
    + """
SELECT c.run_id, c.rank, c.step, count(*) AS n, sum(value) AS total, sum(value) / count(*) AS mean
FROM cells c JOIN gates g ON c.run_id = g.run_id
GROUP BY c.run_id, c.rank, c.step, g.per_rank HAVING count(*) = g.per_rank
"""
)

GLOBAL_MEAN_SQL = (
    GRID_CELLS_SQL
    + """
SELECT c.run_id, c.step, count(*) AS n, sum(value) AS total, sum(value) / count(*) AS mean
FROM cells c JOIN gates g ON c.run_id = g.run_id
GROUP BY c.run_id, c.step, g.per_step HAVING count(*) = g.per_step
"""
)

INCOMPLETE_GRID_GROUPS_SQL = (
    GRID_CELLS_SQL
    + """
SELECT 'rank' AS level, c.run_id, c.rank, c.step, count(*) AS n, g.per_rank AS expected,
       CASE WHEN count(*) < g.per_rank THEN 'short' ELSE 'overfull' END AS status
FROM cells c JOIN gates g ON c.run_id = g.run_id
GROUP BY c.run_id, c.rank, c.step, g.per_rank HAVING count(*) <> g.per_rank
UNION ALL
SELECT 'step', c.run_id, NULL::INTEGER, c.step, count(*), g.per_step,
       CASE WHEN count(*) < g.per_step THEN 'short' ELSE 'overfull' END
FROM cells c JOIN gates g ON c.run_id = g.run_id
GROUP BY c.run_id, c.step, g.per_step HAVING count(*) <> g.per_step
"""
)

RANK_HISTOGRAM_SQL = (
    GRID_CELLS_SQL
    + """,
complete AS (
  SELECT c.run_id, c.rank, c.step, g.per_rank FROM cells c JOIN gates g ON c.run_id = g.run_id
  GROUP BY c.run_id, c.rank, c.step, g.per_rank HAVING count(*) = g.per_rank
),
bins AS (SELECT unnest(range(10))::INTEGER AS bin)
SELECT k.run_id, k.rank, k.step, b.bin, count(x.bin) AS n, 100.0 * count(x.bin) / k.per_rank AS percent
FROM complete k CROSS JOIN bins b
LEFT JOIN binned x ON x.run_id = k.run_id AND x.rank = k.rank AND x.step = k.step AND x.bin = b.bin
GROUP BY k.run_id, k.rank, k.step, b.bin, k.per_rank
"""
)

GLOBAL_HISTOGRAM_SQL = (
    GRID_CELLS_SQL
    + """,
complete AS (
  SELECT c.run_id, c.step, g.per_step FROM cells c JOIN gates g ON c.run_id = g.run_id
  GROUP BY c.run_id, c.step, g.per_step HAVING count(*) = g.per_step
),
bins AS (SELECT unnest(range(10))::INTEGER AS bin)
SELECT k.run_id, k.step, b.bin, count(x.bin) AS n, 100.0 * count(x.bin) / k.per_step AS percent
FROM complete k CROSS JOIN bins b
LEFT JOIN binned x ON x.run_id = k.run_id AND x.step = k.step AND x.bin = b.bin
GROUP BY k.run_id, k.step, b.bin, k.per_step
"""
)

TWO_LEVEL_SUMMARY_SQL = (
    GRID_CELLS_SQL
    + """
SELECT 'rank' AS level, b.run_id, b.rank, b.step, count(*) AS n, sum(value) / count(*) AS mean,
       {_BIN_COUNTS} AS counts
FROM binned b JOIN gates g ON b.run_id = g.run_id
GROUP BY b.run_id, b.rank, b.step, g.per_rank HAVING count(*) = g.per_rank
UNION ALL
SELECT 'step', b.run_id, NULL::INTEGER, b.step, count(*), sum(value) / count(*),
       {_BIN_COUNTS}
FROM binned b JOIN gates g ON b.run_id = g.run_id
GROUP BY b.run_id, b.step, g.per_step HAVING count(*) = g.per_step
"""
).replace("{_BIN_COUNTS}", _BIN_COUNTS)

WHOLE_GRIDS_SQL = (
    GRID_CELLS_SQL
    + """,
ok AS (
  SELECT v.run_id, v.step FROM valid v JOIN gates g ON v.run_id = g.run_id
  GROUP BY v.run_id, v.step, g.n_ranks, g.per_rank
  HAVING count(*) = g.n_ranks AND count(DISTINCT v.rank) = g.n_ranks AND min(v.rank) = 0
     AND max(v.rank) = g.n_ranks - 1 AND min((v.len - 8) // 4) = g.per_rank AND max((v.len - 8) // 4) = g.per_rank
)"""
)

GRID_CONVERGENCE_SQL = (
    WHOLE_GRIDS_SQL
    + """,
kept AS (SELECT c.run_id, c.step, c.rank, c.pos, c.value FROM cells c JOIN ok USING (run_id, step)),
pairs AS (
  SELECT n.run_id, n.step, CASE WHEN isfinite(n.value) AND isfinite(b.value) THEN abs(n.value - b.value) END AS change
  FROM kept n JOIN kept b ON b.run_id = n.run_id AND b.step = n.step - 1 AND b.rank = n.rank AND b.pos = n.pos
)
SELECT run_id, step, count(change) AS compared, max(change) AS max_change, sqrt(avg(change * change)) AS rms_change
FROM pairs GROUP BY run_id, step
"""
)

GRID_SMOOTHING_SQL = (
    WHOLE_GRIDS_SQL
    + """,
placed AS (
  SELECT c.run_id, c.step, g.side * g.tiles_y AS h, g.side * g.tiles_x AS w,
         (c.rank // g.tiles_x) * g.side + c.pos // g.side AS row,
         (c.rank % g.tiles_x) * g.side + c.pos % g.side AS col, c.value
  FROM cells c JOIN ok USING (run_id, step) JOIN gates g ON c.run_id = g.run_id
)
SELECT run_id, step, row::INTEGER AS row, col::INTEGER AS col, sum(value) / 5.0 AS value
FROM (
  SELECT run_id, step, row, col, value FROM placed
  UNION ALL SELECT run_id, step, (row + 1) % h, col, value FROM placed
  UNION ALL SELECT run_id, step, (row - 1 + h) % h, col, value FROM placed
  UNION ALL SELECT run_id, step, row, (col + 1) % w, value FROM placed
  UNION ALL SELECT run_id, step, row, (col - 1 + w) % w, value FROM placed
)
GROUP BY run_id, step, row, col
"""
)
