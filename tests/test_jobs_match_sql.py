"""Test that every deterministic job returns the same rows as its DuckDB reference query."""

import pytest

from adloom import catalog
from tests.support import assert_matches_sql

JOBS = catalog.discover_jobs()


@pytest.mark.parametrize("name", [name for name in JOBS if catalog.has_sql(name)])
def test_job_matches_reference_sql(spark, small_dir, name):
    assert_matches_sql(JOBS[name](spark, small_dir), name, small_dir)
