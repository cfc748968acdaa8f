"""Frame-quality jobs: the quarantine list and repeated deliveries.

Both read headers and lengths only (JVM expressions); no payload is decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stepgate.plans.particle_jobs import _i32
from stepgate.session import table_path
from stepgate.sources import frames as fr


def _read(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return fr.read_frames(spark, table_path(data_dir, f"{kind}_frames"))


def frame_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid and particle frames whose length contradicts their layout."""
    return fr.frame_rejects(_read(spark, data_dir, "grid"), _read(spark, data_dir, "particle"))


def repeated_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames delivered more than once with identical bytes, per run and kind."""
    grid = fr.repeated_frames(_read(spark, data_dir, "grid"), "grid")
    particle = fr.repeated_frames(_read(spark, data_dir, "particle"), "particle")
    return grid.unionByName(particle)


FRAME_REJECTS_SQL = f"""
WITH g AS (SELECT run_id, source, received_at, octet_length(frame) AS len FROM grid_frames),
p AS (SELECT run_id, source, received_at, octet_length(frame) AS len, hex(frame) AS h FROM particle_frames),
ph AS (
  SELECT *, CASE WHEN len >= 20 THEN {_i32('8')} END AS n_local,
            CASE WHEN len >= 20 THEN {_i32('16')} END AS width
  FROM p
)
SELECT 'grid' AS kind, run_id, source, received_at, len::INTEGER AS length, 'bad_length' AS reason
FROM g WHERE len > 8 AND (len - 8) % 4 <> 0
UNION ALL
SELECT 'particle', run_id, source, received_at, len::INTEGER,
       CASE WHEN len < 20 THEN 'short_header' ELSE 'bad_length' END
FROM ph
WHERE len > 2 AND NOT coalesce(len >= 20 AND n_local >= 0
      AND len = 20 + n_local * (CASE WHEN width = 4 THEN 48 ELSE 88 END), false)
"""

REPEATED_FRAMES_SQL = f"""
WITH g AS (SELECT run_id, received_at, frame, octet_length(frame) AS len, hex(frame) AS h FROM grid_frames),
p AS (SELECT run_id, received_at, frame, octet_length(frame) AS len, hex(frame) AS h FROM particle_frames)
SELECT 'grid' AS kind, run_id, min({_i32('0')})::INTEGER AS rank, min({_i32('4')})::INTEGER AS step,
       len::INTEGER AS length, count(*) AS copies, min(received_at) AS first_at
FROM g WHERE len > 8 GROUP BY run_id, frame, len HAVING count(*) > 1
UNION ALL
SELECT 'particle', run_id, min({_i32('4')})::INTEGER, min({_i32('0')})::INTEGER,
       len::INTEGER, count(*), min(received_at)
FROM p WHERE len > 20 GROUP BY run_id, frame, len HAVING count(*) > 1
"""
