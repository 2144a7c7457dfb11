"""Broadcast a join side only when its measured size allows it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few short columns that may be sent to every executor, about 50 MB.
BROADCAST_ROWS = 500_000


def small_enough(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``rows`` rows, and as it is beyond that.

    Counts the rows, so ``df`` should be a written table or cheap to compute.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
