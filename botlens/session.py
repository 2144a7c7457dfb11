"""Session settings and shared working folders.

Every job in the library works in UTC: tweet times, request times and report
days are all UTC. Jobs that must write intermediate tables, stores or stream
checkpoints place them under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared by all executors.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Documents that go to Python at once.
BATCH_ROWS = 1000


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every date rule here assumes."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_small_batches(spark: SparkSession) -> None:
    """Let at most ``BATCH_ROWS`` rows at once go to Python functions, from now on.

    Spark's default of 10,000 long texts takes tens of megabytes, which the
    executor and its Python worker each hold more than once. A lower setting
    of the session stays.
    """
    if not 0 < int(spark.conf.get(BATCH_CONF)) <= BATCH_ROWS:
        spark.conf.set(BATCH_CONF, BATCH_ROWS)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, stores and stream checkpoints.

    ``spark.checkpoint.dir`` when the session was started with it; otherwise
    the checkpoint folder already set on the SparkContext with
    ``setCheckpointDir`` (``spark.checkpoint.dir`` cannot be changed once the
    context runs). Raises when neither is set: a machine-local fallback would
    break on a cluster.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        f"{CHECKPOINT_CONF} is not set and the SparkContext has no checkpoint folder; "
        "point either at a folder all executors share"
    )


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder, for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def nothing_written(error: AnalysisException) -> bool:
    """Whether reading failed only because no data was written to the folder yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def cluster_settings(total_cores: int) -> dict[str, str]:
    """Session settings for large runs, to pass to ``SparkSession.builder.config``.

    * Adaptive execution re-plans joins and partition counts from measured
      shuffle sizes: the score table is broadcast only when its measured size
      is under the threshold, skewed sort-merge partitions (the hot accounts)
      are split, and many small shuffle partitions are coalesced.
    * The initial shuffle partition count is generous (four per core, at least
      2000) so no partition outgrows executor memory at full scale; coalescing
      brings it down where the data is small.
    * Scans split files into 256 MB partitions.
    """
    partitions = max(2000, 4 * int(total_cores))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
    }


def materialize(df, name: str):
    """Write ``df`` as Parquet to a new folder under the shared folder and read it back.

    Cuts the lineage in one job: unlike ``DataFrame.checkpoint()``, which computes
    an unpersisted plan once to count it and again to save it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
