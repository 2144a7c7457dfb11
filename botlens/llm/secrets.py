"""Secret scan: candidates by their shape, false positives removed by a random forest.

A candidate is a long run of key characters with at least one digit. What it
looks like and where it stands become features: its length, how often it
changes between capitals, small letters and digits, how much of it is made of
words that occur near candidates, the words beside it and the source it comes
from. A random forest trained on labelled findings gives each candidate the
probability of being a real secret. Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botlens.session import materialize

CANDIDATE = r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/=_-]{0,199}[0-9])[A-Za-z0-9+/=_-]{16,200}+(?![A-Za-z0-9+/=_-])"
#: Characters on either side that count as the neighbourhood of a candidate.
NEAR = 60
#: Labelled findings of each class that the forest learns from, at most.
SAMPLE = 20_000

FEATURES = ["length", "changes", "digits", "capitals", "different", "words", "assigned", "named", "spare_name", "source_kind"]


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, source, number, candidate, before, after): every candidate of each text, with its neighbourhood."""
    found = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text", F.regexp_extract_all("text", F.lit(CANDIDATE), 0).alias("_found"))
    found = found.where(F.size("_found") > 0).withColumn("_parts", F.split("text", CANDIDATE, -1))
    listed = found.select("doc_id", "source", "_parts", F.posexplode("_found").alias("number", "candidate"))
    near = listed.select(
        "doc_id",
        "source",
        "number",
        "candidate",
        F.right(F.get("_parts", F.col("number")), F.lit(NEAR)).alias("before"),
        F.left(F.get("_parts", F.col("number") + 1), F.lit(NEAR)).alias("after"),
    )
    return materialize(near, "secret-candidates")  # few rows, read several times


def _share(pattern: str) -> Column:
    return F.regexp_count("candidate", F.lit(pattern)) / F.length("candidate")


def described(found: DataFrame) -> DataFrame:
    """``found`` with the columns of ``FEATURES``."""
    pieces = found.select("doc_id", "number", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{3,}"), 0))).alias("word"))
    near = found.select(F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit("[a-z]{3,}"), 0)).alias("word")).distinct()
    covered = pieces.join(near, "word").groupBy("doc_id", "number").agg(F.sum(F.length("word")).alias("_covered"))
    joined = found.join(covered, ["doc_id", "number"], "left")
    beside = F.lower(F.col("before"))
    return joined.select(
        *found.columns,
        F.length("candidate").cast("double").alias("length"),
        _share("[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])").alias("changes"),
        _share("[0-9]").alias("digits"),
        _share("[A-Z]").alias("capitals"),
        (F.size(F.array_distinct(F.split("candidate", ""))) / F.length("candidate")).alias("different"),
        (F.coalesce("_covered", F.lit(0)) / F.length("candidate")).alias("words"),
        F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double").alias("assigned"),
        beside.rlike("key|token|secret|passw|credential").cast("double").alias("named"),
        F.concat(beside, F.lower("after")).rlike("example|sample|test|dummy|sha|hash|card|id").cast("double").alias("spare_name"),
        F.pmod(F.hash("source"), F.lit(16)).cast("double").alias("source_kind"),
    )


def train(findings: DataFrame) -> PipelineModel | None:
    """A forest learned from ``findings``: rows of ``described`` with ``label``, 1 for real secrets. None without both labels."""
    known = findings.where(F.col("label").isin(0, 1))
    parts = [known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id", "number"), "doc_id", "number").limit(SAMPLE) for label in (0, 1)]
    sample = materialize(parts[0].unionByName(parts[1]).select(*FEATURES, F.col("label").cast("double").alias("label")), "secret-findings")
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=1, featuresCol="features")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(sample)


def scan(found: DataFrame, model: PipelineModel | None) -> DataFrame:
    """(doc_id, number, candidate, probability, secret) for rows of ``described``. Without a model all candidates are secrets."""
    if model is None:
        return found.select("doc_id", "number", "candidate", F.lit(None).cast("double").alias("probability"), F.lit(True).alias("secret"))
    scored = model.transform(found).withColumn("probability", vector_to_array("probability")[1])
    return scored.select("doc_id", "number", "candidate", "probability", (F.col("probability") >= 0.5).alias("secret"))
