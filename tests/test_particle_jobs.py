"""Particle and frame-quality jobs against their DuckDB reference SQL on sf0.01."""

import pytest

from compare import assert_same_rows, duck_rows
from stepgate.plans import particle_jobs as p
from stepgate.plans import quality_jobs as q

CASES = [
    ("decode_particle_frames", p.decode_particle_frames, p.DECODE_PARTICLE_FRAMES_SQL),
    ("atom_rank_mean", p.atom_rank_mean, p.ATOM_RANK_MEAN_SQL),
    ("atom_global_mean", p.atom_global_mean, p.ATOM_GLOBAL_MEAN_SQL),
    ("atom_rank_histogram", p.atom_rank_histogram, p.ATOM_RANK_HISTOGRAM_SQL),
    ("atom_global_histogram", p.atom_global_histogram, p.ATOM_GLOBAL_HISTOGRAM_SQL),
    ("atom_step_pairs", p.atom_step_pairs, p.ATOM_STEP_PAIRS_SQL),
    ("step_displacement", p.step_displacement, p.STEP_DISPLACEMENT_SQL),
    ("incomplete_particle_steps", p.incomplete_particle_steps, p.INCOMPLETE_PARTICLE_STEPS_SQL),
    ("frame_rejects", q.frame_rejects, q.FRAME_REJECTS_SQL),
    ("repeated_frames", q.repeated_frames, q.REPEATED_FRAMES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_particle_job_matches_reference_sql(spark, duck, sf_dir, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck_rows(duck, sql), rel=1e-6, abs_=1e-6)
