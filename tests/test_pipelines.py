"""End-to-end jobs over real files: ingest, store, TSV export, reports, resume and upsert."""

from __future__ import annotations

import os
import tempfile

import pytest

from botlens.operators import enrich, export, report
from botlens.plans import inputs, jobs
from botlens.sources import tables
from helpers import spark_rows, write_line_files


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def id_files(spark, sf):
    folder = tempfile.mkdtemp(prefix="ids-", dir="/tmp")
    write_line_files(tables.id_lines(spark, sf), "value", folder)
    return folder


def test_combined_series_equal_the_fused_report(spark, sf):
    clean = inputs.clean(spark, sf)
    combined = report.combine_daily(report.daily_bot_percent(clean), report.daily_bot_retweet_percent(clean))
    assert spark_rows(combined) == spark_rows(report.daily_bot_report(clean))
