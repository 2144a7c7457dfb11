"""Forecast how long pending lookups take at the throughput seen so far.

Both services cap requests per fifteen-minute window. A window's capacity is
the number of requests it answered without a rate-limit refusal; the forecast
divides the pending work by the mean capacity of the windows in which the
service was used, which folds refusals and idle gaps into one observed rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botlens.functions.common import count_where

WINDOW = "15 minutes"
WINDOW_HOURS = 0.25


def _window_rates(lookups: DataFrame, service: str) -> DataFrame:
    s = F.col("http_status")
    per = lookups.groupBy(F.window("requested_at", WINDOW)).agg(
        F.count(F.lit(1)).alias("requests"),
        count_where(s == 429).alias("refused"),
    )
    per = per.withColumn("answered", F.col("requests") - F.col("refused"))
    return per.agg(
        F.lit(service).alias("service"),
        F.count(F.lit(1)).cast("bigint").alias("active_windows"),
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("refused").cast("bigint").alias("refused"),
        F.avg("answered").cast("double").alias("answers_per_window"),
    )


def backlog_forecast(
    status_lookups: DataFrame, score_lookups: DataFrame, pending_ids: DataFrame, pending_names: DataFrame
) -> DataFrame:
    """One row per service: pending work, observed capacity and the estimated hours to clear it."""
    pending = pending_ids.agg(F.count(F.lit(1)).cast("bigint").alias("pending")).withColumn("service", F.lit("tweets"))
    pending = pending.unionByName(
        pending_names.agg(F.count(F.lit(1)).cast("bigint").alias("pending")).withColumn("service", F.lit("scores"))
    )
    rates = _window_rates(status_lookups, "tweets").unionByName(_window_rates(score_lookups, "scores"))
    out = rates.join(pending, "service", "right")
    windows = F.ceil(F.try_divide(F.col("pending").cast("double"), F.col("answers_per_window")))
    return out.select(
        "service",
        "pending",
        "active_windows",
        "requests",
        "refused",
        F.round(F.try_divide(F.col("refused").cast("double"), F.col("requests")) * 100, 2).alias("percent_refused"),
        "answers_per_window",
        windows.cast("bigint").alias("windows_needed"),
        (windows * F.lit(WINDOW_HOURS)).alias("hours_needed"),
    )
