"""Tables that are changed in place, one part at a time.

The rows of such a table lie in parts: folders named for a value that follows
from a row's key, such as the day of a tweet or a hash of an account. A change
reads and rewrites only the parts it touches, and the files of all others stay
as they are. New contents are first written beside the table, in the shared
folder, and then swapped in; if the swap is broken off, that copy is still there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from botlens.session import materialize, nothing_written

PART = "part"
#: False in the one row that marks a part as present, so that a part can be emptied.
HELD = "held"


def hash_part(key: str, parts: int) -> Column:
    """Part of a row when keys are spread over a fixed number of parts."""
    return F.pmod(F.xxhash64(key), F.lit(parts))


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    every = StructType([*schema.fields, StructField(HELD, BooleanType()), StructField(PART, StringType())])
    try:
        return spark.read.schema(every).parquet(path)
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return spark.createDataFrame([], every)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of the table at ``path``; none when it has not been written yet."""
    return _stored(spark, path, schema).where(HELD).select(*schema.names)


def change_table(
    spark: SparkSession, path: str, schema: StructType, part: Column, touched: DataFrame, change: Callable[[DataFrame], DataFrame]
) -> None:
    """Replace the parts that hold the rows of ``touched`` by what ``change`` makes of their rows.

    ``part`` gives a row's part, both in the table and in ``touched``, and must be
    the same for every change of a table. ``change`` must return no rows of other
    parts. Only the list of touched parts comes to the driver.
    """
    name = F.coalesce(part.cast("string"), F.lit("none"))
    parts = [row[0] for row in touched.select(name).distinct().collect()]
    if not parts:
        return
    current = _stored(spark, path, schema).where(F.col(HELD) & F.col(PART).isin(parts)).select(*schema.names)
    rows = change(current).select(*schema.names).withColumns({HELD: F.lit(True), PART: name})
    marks = spark.createDataFrame([(value,) for value in parts], f"{PART} string").withColumn(HELD, F.lit(False))
    staged = materialize(rows.unionByName(marks, allowMissingColumns=True), "changed-parts")
    together = staged.repartition(PART, F.pmod(F.xxhash64(*schema.names[:1]), F.lit(8)))
    together.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(path)


def upsert(spark: SparkSession, path: str, schema: StructType, part: Column, rows: DataFrame, key: str) -> None:
    """Put ``rows`` into the table in place of those with the same ``key``."""
    fresh = materialize(rows.select(*schema.names), "upsert-rows")
    change_table(spark, path, schema, part, fresh, lambda current: current.join(fresh.select(key), key, "left_anti").unionByName(fresh))
