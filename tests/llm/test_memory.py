"""Python workers take few long texts at once, and hold little memory between tasks."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from botlens.llm import bpe, near_duplicates, quality, scoring
from botlens.llm.queries import word_tokenizer
from botlens.llm.text import memory_returned
from botlens.session import BATCH_CONF, BATCH_ROWS, materialize


def near(docs):
    return near_duplicates.near_duplicates(docs)


def judged(docs):
    return quality.judge(docs, docs)


def encoded(docs):
    return bpe.encode(docs, word_tokenizer())


def scored(docs):
    return scoring.score(docs.sparkSession, materialize(docs, "documents").inputFiles()[0])


def lengths(batches):
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})


@pytest.mark.parametrize("operator", [near, judged, encoded, scored])
def test_few_rows_go_to_python_at_once(spark, documents, operator):
    spark.conf.unset(BATCH_CONF)
    operator(documents("one two three"))
    sizes = [r.n for r in spark.range(0, 5 * BATCH_ROWS, 1, 1).mapInArrow(lengths, "n bigint").collect()]
    assert sum(sizes) == 5 * BATCH_ROWS and max(sizes) <= BATCH_ROWS


def test_a_lower_setting_stays(spark, documents):
    spark.conf.set(BATCH_CONF, 10)
    near(documents("one two three"))
    assert spark.conf.get(BATCH_CONF) == "10"
    spark.conf.unset(BATCH_CONF)


def in_memory() -> float:
    """MB of this process."""
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_a_finished_task_returns_its_memory():
    rng = np.random.default_rng(1)

    def run(batches):
        for batch in batches:
            table = pa.table({str(i): rng.random(200_000) for i in range(20)})
            yield table.sort_by("0").combine_chunks().to_batches()[0].slice(0, 1)

    few = pa.RecordBatch.from_pydict({"n": [1]})
    assert sum(batch.num_rows for batch in run(iter([few] * 5))) == 5
    held = in_memory()
    assert sum(batch.num_rows for batch in memory_returned(run)(iter([few] * 5))) == 5
    assert in_memory() < held - 30
