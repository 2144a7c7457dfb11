"""Jobs that learn from or plan around the stored data: classifier and lookup backlog."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botlens.operators import classifier, lookups
from botlens.operators.accounts import pending_score_lookups
from botlens.operators.backlog import backlog_forecast
from botlens.operators.enrich import scored_tweets
from botlens.plans import inputs
from botlens.session import fresh_dir, materialize
from botlens.sources import tables


def _training_set(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Features of all accounts, account scores, and the labelled accounts. Payloads are parsed once, and features written once."""
    tweets = materialize(inputs.english_fields(spark, data_dir, classifier.TWEET_FIELDS), "classifier-tweets")
    features = materialize(classifier.account_features(tweets, inputs.valid_ids(spark, data_dir)), "account-features")
    scores = inputs.scores(spark, data_dir)
    # Training passes over the accounts hundreds of times, so they lie in few partitions. Its sums depend
    # slightly on the order of rows, which follows from the names alone.
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    labelled = classifier.labelled_accounts(features, scores).repartition(partitions, "name_key").sortWithinPartitions("name_key")
    return features, scores, labelled


def _train_and_save(labelled: DataFrame, model_path: str) -> PipelineModel:
    model = classifier.train(labelled.cache())
    model.write().overwrite().save(model_path)
    return model


def train_and_save(spark: SparkSession, data_dir: str, model_path: str) -> PipelineModel:
    """Fit the classifier on the non-hold-out accounts and save it to ``model_path``."""
    _, _, labelled = _training_set(spark, data_dir)
    return _train_and_save(labelled, model_path)


def train_bot_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train, save the model, and return hold-out predictions (name_key, label, probability)."""
    model_path = model_path or fresh_dir(spark, "bot-classifier")
    _, _, labelled = _training_set(spark, data_dir)
    labelled = labelled.cache()
    model = classifier.train(labelled)
    model.write().save(model_path)
    return classifier.holdout_predictions(PipelineModel.load(model_path), labelled)


def predict_unscored_accounts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Probability of automation for English-tweet authors without a score.

    Uses the saved model at ``model_path`` when given, else trains one first.
    """
    features, scores, labelled = _training_set(spark, data_dir)
    if model_path is None:
        model_path = fresh_dir(spark, "bot-classifier")
        _train_and_save(labelled, model_path)
    return classifier.predict_unscored(PipelineModel.load(model_path), features, scores)


def lookup_backlog_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the pending tweet and score lookups would take at the observed rates."""
    status = tables.status_lookups(spark, data_dir)
    score = tables.score_lookups(spark, data_dir)
    valid = inputs.valid_ids(spark, data_dir)
    pending_ids = lookups.pending_status_lookups(valid, inputs.summaries(spark, data_dir))
    scored = scored_tweets(valid, inputs.english_authors(spark, data_dir), inputs.scores(spark, data_dir))
    pending_names = pending_score_lookups(scored, score)
    return backlog_forecast(status, score, pending_ids, pending_names)
