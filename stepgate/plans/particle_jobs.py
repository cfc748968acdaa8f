"""Particle jobs over stored particle frames, each taking ``(spark, data_dir)``.

The SQL constants state the same results for DuckDB over the raw tables,
decoding headers and atoms (f32 or f64 reals) with hex and bit arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stepgate.operators import atoms as at
from stepgate.session import job_folder, table_path
from stepgate.sinks.tables import write_decoded
from stepgate.sources import frames as fr


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = fr.read_frames(spark, table_path(data_dir, "particle_frames")).select("run_id", "frame")
    return fr.atom_positions(fr.decode_atoms(frames, fr.POSITION_COLUMNS))


def decode_particle_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per atom of every valid particle frame, written as a table
    beside the quarantine of malformed frames, and read back."""
    frames = fr.read_frames(spark, table_path(data_dir, "particle_frames"))
    atoms = fr.decode_atoms(frames.select("run_id", "received_at", "frame"))
    rows, _ = write_decoded(atoms, fr.particle_rejects(frames), job_folder(spark, "atoms"))
    return rows


def atom_rank_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean atom position per run, step and rank."""
    return at.atom_rank_mean(_positions(spark, data_dir))


def atom_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroid of each complete particle step."""
    return at.atom_global_mean(_positions(spark, data_dir))


def atom_rank_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of r1 per run, step and rank."""
    return at.atom_rank_histogram(_positions(spark, data_dir))


def atom_global_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of r1 over each complete step."""
    return at.atom_global_histogram(_positions(spark, data_dir))


def atom_step_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each atom at step t paired with itself at step t - 1."""
    return at.pair_steps(_positions(spark, data_dir))


def step_displacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag products and mean squared displacement per fully paired step."""
    return at.step_displacement(_positions(spark, data_dir))


def incomplete_particle_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Particle steps whose atom count differs from n_global."""
    return at.incomplete_particle_steps(_positions(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)


def _le_hex(offset: str, nbytes: int) -> str:
    """Hex digits of ``nbytes`` little-endian bytes at byte ``offset`` of h, most significant first."""
    parts = [f"substr(h, 2 * ({offset}) + {2 * i + 1}, 2)" for i in reversed(range(nbytes))]
    return " || ".join(parts)


def _i32(offset: str) -> str:
    u = f"('0x' || {_le_hex(offset, 4)})::BIGINT"
    return f"({u} - CASE WHEN {u} >= 2147483648 THEN 4294967296 ELSE 0 END)"


def _f32(offset: str) -> str:
    b = f"('0x' || {_le_hex(offset, 4)})::BIGINT"
    s, e, m = f"({b} >> 31)", f"(({b} >> 23) & 255)", f"({b} & 8388607)"
    return (
        f"(CASE WHEN {e} = 255 THEN (CASE WHEN {m} <> 0 THEN 'nan'::DOUBLE WHEN {s} = 1 THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END)"
        f" WHEN {e} = 0 THEN (1 - 2 * {s}) * {m} * pow(2.0, -149)"
        f" ELSE (1 - 2 * {s}) * (1 + {m} / 8388608.0) * pow(2.0, {e} - 127) END)"
    )


def _f64(offset: str) -> str:
    b = f"('0x' || {_le_hex(offset, 8)})::UBIGINT"
    s, e, m = f"({b} >> 63)", f"(({b} >> 52) & 2047)", f"({b} & 4503599627370495)"
    return (
        f"(CASE WHEN {e} = 2047 THEN (CASE WHEN {m} <> 0 THEN 'nan'::DOUBLE WHEN {s} = 1 THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END)"
        f" WHEN {e} = 0 THEN (1 - 2 * {s}::BIGINT) * {m}::DOUBLE * pow(2.0, -1074)"
        f" ELSE (1 - 2 * {s}::BIGINT) * (1 + {m}::DOUBLE / 4503599627370496.0) * pow(2.0, {e}::BIGINT - 1023) END)"
    )


_REALS = ["r1", "r2", "r3", "p1", "p2", "p3", "f1", "f2", "f3", "u"]

_REAL_COLUMNS = ",\n    ".join(
    f"CASE WHEN width = 4 THEN {_f32(f'base + 8 + {4 * k}')} ELSE {_f64(f'base + 8 + {8 * k}')} END AS {name}"
    for k, name in enumerate(_REALS)
)

PARTICLE_HEADERS_SQL = f"""
WITH pf AS (
  SELECT run_id, source, received_at, octet_length(frame) AS len, hex(frame) AS h, row_number() OVER () AS fid
  FROM particle_frames
),
hd AS (
  SELECT *, {_i32('0')}::INTEGER AS step, {_i32('4')}::INTEGER AS rank, {_i32('8')} AS n_local,
         {_i32('12')}::INTEGER AS n_global, {_i32('16')}::INTEGER AS width
  FROM pf WHERE len >= 20
),
valid AS (
  SELECT * FROM hd
  WHERE n_local >= 0 AND len = 20 + n_local * (CASE WHEN width = 4 THEN 48 ELSE 88 END)
)
"""

ATOMS_SQL = (
    PARTICLE_HEADERS_SQL
    + f""",
slots AS (
  SELECT *, 20 + i * (CASE WHEN width = 4 THEN 48 ELSE 88 END) AS base
  FROM (SELECT *, unnest(range(n_local)) AS i FROM valid)
),
atoms AS (
  SELECT fid, run_id, received_at, step, {_i32('base')}::INTEGER AS gid, rank, n_local::INTEGER AS n_local, n_global,
    {_i32('base + 4')}::INTEGER AS species,
    {_REAL_COLUMNS}
  FROM slots
),
binned AS (
  SELECT *, CASE WHEN isnan(r1) OR isinf(r1) THEN 0
                 ELSE (((trunc(r1 % 10)::BIGINT) % 10) + 10) % 10 END AS bin
  FROM atoms
)
"""
)

DECODE_PARTICLE_FRAMES_SQL = ATOMS_SQL + "SELECT * EXCLUDE (bin, fid) FROM binned"

ATOM_RANK_MEAN_SQL = (
    ATOMS_SQL
    + """
SELECT run_id, step, rank, count(*) AS n, avg(r1) AS mean_r1, avg(r2) AS mean_r2, avg(r3) AS mean_r3
FROM atoms GROUP BY run_id, step, rank
"""
)

ATOM_GLOBAL_MEAN_SQL = (
    ATOMS_SQL
    + """
SELECT run_id, step, n_global, count(*) AS n, avg(r1) AS mean_r1, avg(r2) AS mean_r2, avg(r3) AS mean_r3
FROM atoms GROUP BY run_id, step, n_global HAVING count(*) = n_global
"""
)

ATOM_RANK_HISTOGRAM_SQL = (
    ATOMS_SQL
    + """,
groups AS (SELECT run_id, step, rank, count(*) AS atoms FROM atoms GROUP BY ALL),
bins AS (SELECT unnest(range(10))::INTEGER AS bin)
SELECT g.run_id, g.step, g.rank, b.bin, count(x.bin) AS n, 100.0 * count(x.bin) / g.atoms AS percent
FROM groups g CROSS JOIN bins b
LEFT JOIN binned x ON x.run_id = g.run_id AND x.step = g.step AND x.rank = g.rank AND x.bin = b.bin
GROUP BY g.run_id, g.step, g.rank, b.bin, g.atoms
"""
)

ATOM_GLOBAL_HISTOGRAM_SQL = (
    ATOMS_SQL
    + """,
groups AS (SELECT run_id, step, n_global FROM atoms GROUP BY ALL HAVING count(*) = n_global),
bins AS (SELECT unnest(range(10))::INTEGER AS bin)
SELECT g.run_id, g.step, g.n_global, b.bin, count(x.bin) AS n
FROM groups g CROSS JOIN bins b
LEFT JOIN binned x ON x.run_id = g.run_id AND x.step = g.step AND x.n_global = g.n_global AND x.bin = b.bin
GROUP BY g.run_id, g.step, g.n_global, b.bin
"""
)

ATOM_STEP_PAIRS_SQL = (
    ATOMS_SQL
    + """
SELECT c.run_id, c.step, c.gid, c.n_global, c.rank, p.rank AS prev_rank, c.r1, c.r2, c.r3,
       p.r1 AS prev_r1, p.r2 AS prev_r2, p.r3 AS prev_r3
FROM atoms c JOIN atoms p
  ON c.run_id = p.run_id AND c.gid = p.gid AND c.n_global = p.n_global AND c.step = p.step + 1
"""
)

STEP_DISPLACEMENT_SQL = (
    ATOMS_SQL
    + """
SELECT c.run_id, c.step, c.n_global, count(*) AS n,
       avg(c.r1 * p.r1) AS lag_product_r1, avg(c.r2 * p.r2) AS lag_product_r2, avg(c.r3 * p.r3) AS lag_product_r3,
       avg((c.r1 - p.r1) ^ 2 + (c.r2 - p.r2) ^ 2 + (c.r3 - p.r3) ^ 2) AS msd
FROM atoms c JOIN atoms p
  ON c.run_id = p.run_id AND c.gid = p.gid AND c.n_global = p.n_global AND c.step = p.step + 1
GROUP BY c.run_id, c.step, c.n_global HAVING count(*) = c.n_global
"""
)

INCOMPLETE_PARTICLE_STEPS_SQL = (
    ATOMS_SQL
    + """
SELECT run_id, step, n_global, count(*) AS n, n_global::BIGINT AS expected,
       CASE WHEN count(*) < n_global THEN 'short' ELSE 'overfull' END AS status
FROM atoms GROUP BY run_id, step, n_global HAVING count(*) <> n_global
"""
)
