"""Each job against its reference SQL in DuckDB, row for row, on small and odd tables."""

from __future__ import annotations

import os

import pytest

from botlens.plans import jobs, jobs_sql
from helpers import diff, duck, duck_rows, spark_rows

PAIRS = sorted(
    name
    for name in dir(jobs)
    if not name.startswith("_") and hasattr(jobs_sql, name.upper() + "_SQL") and callable(getattr(jobs, name))
)

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def ducks(data_root):
    return {f: duck(os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", PAIRS)
def test_job_matches_reference_sql(spark, data_root, ducks, name, folder):
    data_dir = os.path.join(data_root, folder)
    got = spark_rows(getattr(jobs, name)(spark, data_dir))
    want = duck_rows(ducks[folder], getattr(jobs_sql, name.upper() + "_SQL"))
    assert got == want, diff(got, want)


def test_every_pair_is_covered():
    assert len(PAIRS) >= 50
