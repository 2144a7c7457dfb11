"""Screen accounts for automation from tweet behaviour, without the scoring service.

Features are per-account aggregates of the account's found tweets and the ID
lines that list them; nothing comes from the score lookups, which only provide
the training label (score at or above the bot threshold). Training and scoring
are Spark ML pipelines, so feature building, fitting and prediction all run
distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botlens.functions.common import BOT_THRESHOLD, name_key, utc_date, utc_hour
from botlens.operators.accounts import HASHTAG, RETWEET_SOURCE

FEATURES = [
    "tweets",
    "retweet_share",
    "source_count",
    "tweets_per_day",
    "night_share",
    "mean_text_length",
    "hashtags_per_tweet",
    "mention_retweet_share",
    "name_length",
    "name_digits",
    "name_underscores",
    "log_followers",
    "log_friends",
    "log_statuses",
    "verified",
    "account_age_days",
    "id_lines_per_tweet",
    "top_source_share",
    "mobile_client_share",
    "web_client_share",
    "third_party_client_share",
]

#: Parsed fields of a tweet that features are made of.
TWEET_FIELDS = [
    "screen_name",
    "text",
    "source",
    "created_at",
    "user_created_at",
    "is_retweet",
    "followers_count",
    "friends_count",
    "statuses_count",
    "verified",
]

# Twitter's own clients, by the name they put in a tweet's ``source``. Posting
# through a third-party client is a classic sign of scheduled or automated posting.
MOBILE_CLIENT = r"^Twitter for "
WEB_CLIENT = r"^Twitter Web "

# Hold-out rule: accounts whose MD5 hex of name_key starts with one of these.
HOLDOUT_PREFIXES = ("c", "d", "e", "f")


def account_features(parsed: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per English-tweeting account (name_key) with numeric behaviour features."""
    english = parsed.where((F.col("lang") == "en") & F.col("screen_name").isNotNull())
    lines = ids.groupBy("tweet_id").agg(F.count(F.lit(1)).alias("_lines"))
    rows = english.join(lines, "tweet_id", "left").withColumn("name_key", name_key("screen_name"))
    per_source = rows.where(F.col("source").isNotNull()).groupBy("name_key", "source").agg(
        F.count(F.lit(1)).alias("_n")
    )
    top_source = per_source.groupBy("name_key").agg(
        F.max("_n").alias("_top_source_n"), F.count(F.lit(1)).alias("source_count")
    )
    hashtags = F.size(F.regexp_extract_all(F.coalesce(F.col("text"), F.lit("")), F.lit(HASHTAG), 1))
    agg = rows.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.avg(F.col("is_retweet").cast("double")).alias("retweet_share"),
        F.countDistinct(utc_date("created_at")).alias("_days"),
        F.avg(F.when(utc_hour("created_at") < 6, 1.0).otherwise(0.0)).alias("night_share"),
        F.avg(F.length("text")).alias("mean_text_length"),
        F.avg(hashtags).alias("hashtags_per_tweet"),
        F.avg(F.col("text").rlike(RETWEET_SOURCE).cast("double")).alias("mention_retweet_share"),
        F.max_by(
            F.struct("followers_count", "friends_count", "statuses_count", "verified", "user_created_at"),
            F.col("created_at"),
        ).alias("_p"),
        F.min("user_created_at").alias("_user_created"),
        F.max("created_at").alias("_last"),
        F.avg(F.coalesce(F.col("_lines"), F.lit(0))).alias("id_lines_per_tweet"),
        F.first("screen_name").alias("_name"),
        F.count("source").alias("_with_source"),
        F.sum(F.col("source").rlike(MOBILE_CLIENT).cast("double")).alias("_mobile"),
        F.sum(F.col("source").rlike(WEB_CLIENT).cast("double")).alias("_web"),
    )
    feats = agg.join(top_source, "name_key", "left").select(
        "name_key",
        F.col("tweets").cast("double"),
        "retweet_share",
        F.coalesce(F.col("source_count"), F.lit(0)).cast("double").alias("source_count"),
        (F.col("tweets") / F.greatest(F.col("_days"), F.lit(1))).cast("double").alias("tweets_per_day"),
        "night_share",
        F.coalesce(F.col("mean_text_length"), F.lit(0.0)).alias("mean_text_length"),
        F.coalesce(F.col("hashtags_per_tweet"), F.lit(0.0)).alias("hashtags_per_tweet"),
        F.coalesce(F.col("mention_retweet_share"), F.lit(0.0)).alias("mention_retweet_share"),
        F.length("name_key").cast("double").alias("name_length"),
        F.length(F.regexp_replace("name_key", "[^0-9]", "")).cast("double").alias("name_digits"),
        F.length(F.regexp_replace("name_key", "[^_]", "")).cast("double").alias("name_underscores"),
        F.log1p(F.coalesce(F.col("_p.followers_count"), F.lit(0)).cast("double")).alias("log_followers"),
        F.log1p(F.coalesce(F.col("_p.friends_count"), F.lit(0)).cast("double")).alias("log_friends"),
        F.log1p(F.coalesce(F.col("_p.statuses_count"), F.lit(0)).cast("double")).alias("log_statuses"),
        F.coalesce(F.col("_p.verified").cast("double"), F.lit(0.0)).alias("verified"),
        F.coalesce(
            (F.unix_seconds("_last") - F.unix_seconds("_user_created")) / F.lit(86400.0), F.lit(-1.0)
        ).alias("account_age_days"),
        "id_lines_per_tweet",
        F.coalesce(F.col("_top_source_n") / F.greatest(F.col("_with_source"), F.lit(1)), F.lit(0.0))
        .cast("double")
        .alias("top_source_share"),
        F.coalesce(F.col("_mobile") / F.greatest(F.col("_with_source"), F.lit(1)), F.lit(0.0)).alias("mobile_client_share"),
        F.coalesce(F.col("_web") / F.greatest(F.col("_with_source"), F.lit(1)), F.lit(0.0)).alias("web_client_share"),
        F.coalesce(
            (F.col("_with_source") - F.col("_mobile") - F.col("_web")) / F.greatest(F.col("_with_source"), F.lit(1)),
            F.lit(0.0),
        ).alias("third_party_client_share"),
    )
    return feats.na.fill(0.0, subset=FEATURES)


def labelled_accounts(features: DataFrame, scores: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """Accounts with a score, labelled 1.0 for likely bots, with the hold-out flag."""
    scored = scores.where(F.col("english_score").isNotNull()).select("name_key", "english_score")
    return (
        features.join(scored, "name_key")
        .withColumn("label", (F.col("english_score") >= F.lit(threshold)).cast("double"))
        .withColumn("holdout", F.substring(F.md5("name_key"), 1, 1).isin(*HOLDOUT_PREFIXES))
        .drop("english_score")
    )


def train(labelled: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit a gradient-boosted tree classifier on the non-hold-out accounts."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=60, maxDepth=4, stepSize=0.1, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(labelled.where(~F.col("holdout")))


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of automation for each account of ``features``."""
    out = model.transform(features)
    return out.withColumn("probability", vector_to_array("probability")[1]).drop("features", "rawPrediction")


def holdout_predictions(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """(name_key, label, probability) for the hold-out accounts."""
    scored = predict(model, labelled.where(F.col("holdout")))
    return scored.select("name_key", (F.col("label") == 1.0).alias("label"), "probability")


def predict_unscored(model: PipelineModel, features: DataFrame, scores: DataFrame) -> DataFrame:
    """(name_key, probability, predicted_bot) for accounts without a score."""
    scored = scores.where(F.col("english_score").isNotNull()).select("name_key")
    unscored = features.join(scored, "name_key", "left_anti")
    return predict(model, unscored).select(
        "name_key", "probability", (F.col("probability") >= F.lit(0.5)).alias("predicted_bot")
    )
