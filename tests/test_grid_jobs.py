"""Grid jobs against their DuckDB reference SQL on the sf0.01 tables."""

import pytest

from compare import assert_same_rows, duck_rows
from stepgate.plans import grid_jobs as g

CASES = [
    ("decode_grid_frames", g.decode_grid_frames, g.DECODE_GRID_FRAMES_SQL),
    ("decode_grid_cells", g.decode_grid_cells, g.DECODE_GRID_CELLS_SQL),
    ("split_frame_headers", g.split_frame_headers, g.SPLIT_FRAME_HEADERS_SQL),
    ("frame_payload_totals", g.frame_payload_totals, g.FRAME_PAYLOAD_TOTALS_SQL),
    ("run_gate_sizes", g.run_gate_sizes, g.RUN_GATE_SIZES_SQL),
    ("frames_per_second", g.frames_per_second, g.FRAMES_PER_SECOND_SQL),
    ("step_completion_time", g.step_completion_time, g.STEP_COMPLETION_TIME_SQL),
    ("late_arrivals", g.late_arrivals, g.LATE_ARRIVALS_SQL),
    ("frame_mean", g.frame_mean, g.FRAME_MEAN_SQL),
    ("frame_histogram", g.frame_histogram, g.FRAME_HISTOGRAM_SQL),
    ("rank_totals", g.rank_totals, g.RANK_TOTALS_SQL),
    ("rank_mean", g.rank_mean, g.RANK_MEAN_SQL),
    ("global_mean", g.global_mean, g.GLOBAL_MEAN_SQL),
    ("incomplete_grid_groups", g.incomplete_grid_groups, g.INCOMPLETE_GRID_GROUPS_SQL),
    ("rank_histogram", g.rank_histogram, g.RANK_HISTOGRAM_SQL),
    ("global_histogram", g.global_histogram, g.GLOBAL_HISTOGRAM_SQL),
    ("two_level_summary", g.two_level_summary, g.TWO_LEVEL_SUMMARY_SQL),
    ("grid_smoothing", g.grid_smoothing, g.GRID_SMOOTHING_SQL),
    ("grid_convergence", g.grid_convergence, g.GRID_CONVERGENCE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_grid_job_matches_reference_sql(spark, duck, sf_dir, name, job, sql):
    result = job(spark, sf_dir)
    expected = duck_rows(duck, sql)
    assert_same_rows(result, expected, rel=1e-5, abs_=1e-4)
