"""The registry of likely-bot accounts: one row per account, across renames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botlens.functions.common import BOT_THRESHOLD, count_where, is_bot, name_key
from botlens.schemas import BOT_REGISTRY

#: Fields of English tweets that an assessment needs.
REGISTRY_FIELDS = ["screen_name", "user_id", "created_at", "user_created_at", "is_retweet"]


def assessed_accounts(tweets: DataFrame, scores: DataFrame) -> DataFrame:
    """Every account that wrote one of ``tweets`` (one row per tweet) in the layout of the registry.

    ``bot_score`` is the highest score under any name that the account used;
    a name that two accounts used scores both. It is null for accounts never
    scored. Tweets shrink to one row per account and name before names are
    joined with their scores, so an account with very many tweets is cheap.
    """
    names = (
        tweets.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "screen_name")
        .agg(
            F.count(F.lit(1)).alias("tweets"),
            count_where(F.col("is_retweet")).alias("retweets"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            F.min("user_created_at").alias("account_created_at"),
            F.max(F.struct("created_at", "tweet_id")).alias("_latest"),
        )
        .withColumn("_key", name_key("screen_name"))
    )
    scored = names.join(scores.select(F.col("name_key").alias("_key"), "english_score"), "_key", "left")
    named = F.col("screen_name").isNotNull()
    accounts = scored.groupBy("user_id").agg(
        F.max_by("screen_name", F.when(named, F.col("_latest"))).alias("screen_name"),
        F.sort_array(F.collect_set("screen_name")).alias("_names"),
        F.max("english_score").alias("bot_score"),
        *[F.min(c).alias(c) for c in ("account_created_at", "first_seen")],
        F.max("last_seen").alias("last_seen"),
        *[F.sum(c).alias(c) for c in ("tweets", "retweets")],
    )
    return accounts.withColumn("other_names", F.array_remove("_names", F.coalesce("screen_name", F.lit("")))).select(*BOT_REGISTRY.names)


def updated_registry(registry: DataFrame, assessed: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """The registry after an assessment.

    An account assessed as a likely bot has the new row, which also keeps the
    names only the registry remembers. One assessed as no bot leaves the
    registry, and one that was not assessed, or never scored, stays as it was.
    """
    known = registry.select("user_id", F.array_append("other_names", F.col("screen_name")).alias("_known"), F.struct(*BOT_REGISTRY.names).alias("_old"))
    both = known.join(assessed.select("user_id", F.struct(*BOT_REGISTRY.names).alias("_new")), "user_id", "full")
    names = F.array_union(F.coalesce("_new.other_names", F.array()), F.coalesce("_known", F.array()))
    names = F.sort_array(F.array_compact(F.array_remove(names, F.coalesce("_new.screen_name", F.lit("")))))
    scored = F.col("_new.bot_score").isNotNull()
    row = F.when(scored, F.col("_new").withField("other_names", names)).otherwise(F.col("_old"))
    return both.select(row.alias("_row")).select("_row.*").where(is_bot("bot_score", threshold))
