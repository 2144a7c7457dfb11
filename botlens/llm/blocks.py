"""Rows on their way to their block: those that follow each other travel as one compressed value.

A block is a run of neighbouring documents that one task works on. Its texts, and
what was found out about them elsewhere, meet there again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from botlens.llm.text import memory_returned, slices

#: Rows collected before they are sorted and packed.
PENDING = 2_000_000
#: Level of zstandard; higher ones take more time and save little more.
PACKING = 6


def packed(rows: DataFrame, sort: list[str] | None = None) -> DataFrame:
    """(block, rows): rows of one block that follow each other in one compressed value, so that little is shuffled.

    The first column of ``rows`` is the block. With ``sort``, up to ``PENDING`` rows
    at a time are sorted by these columns first, so that blocks come together.
    """

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size >= PENDING:
                yield pa.Table.from_batches(waiting).sort_by([(name, "ascending") for name in sort])
                waiting, size = [], 0
        if waiting:
            yield pa.Table.from_batches(waiting).sort_by([(name, "ascending") for name in sort])

    @memory_returned
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=PACKING))
        for part in gathered(batches) if sort else slices(batches):
            blocks = part.column(0).to_numpy()
            starts = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
            for start, end in zip(starts, starts[1:]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=options) as out:
                    out.write(part.slice(start, end - start))
                value = pa.array([sink.getvalue().to_pybytes()], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([blocks[start]], pa.int64()), value], ["block", "rows"])

    return rows.mapInArrow(run, "block bigint, rows binary")


def unpacked(table: pa.Table) -> Iterator[pa.Table]:
    """The rows behind each value of a table from ``packed``."""
    for rows in table.column("rows"):
        yield pa.ipc.open_stream(rows.as_py()).read_all()
