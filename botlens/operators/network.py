"""The retweet network: who retweets whom, and how far influence reaches in it.

Accounts are keyed by name with ASCII letters lower-cased. An edge from u to v
counts the tweets in which u retweets v; retweets of oneself are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botlens.functions.common import BOT_THRESHOLD, is_bot, name_key
from botlens.operators.accounts import retweet_sources
from botlens.session import materialize

#: Share of an account's influence that comes from those who retweet it.
DAMPING = 0.85
#: Largest error of an influence, relative to the least that any account can have.
PRECISION = 1e-4


def retweet_edges(english: DataFrame) -> DataFrame:
    """(u, v, tweets): how many tweets of u retweet v; ``english`` has one row per tweet with screen_name and text."""
    pairs = retweet_sources(english.where(F.col("screen_name").isNotNull())).select(
        name_key("screen_name").alias("u"), F.col("source_key").alias("v")
    )
    return pairs.where("u != v").groupBy("u", "v").agg(F.count(F.lit(1)).alias("tweets"))


def retweet_influence(edges: DataFrame, scores: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """(name_key, influence, organic_influence): PageRank over retweets, with and without those by likely bots.

    An account passes its influence on to those it retweets, by number of
    tweets; accounts that retweet nobody share theirs out among all. Each column
    sums to 1. Accounts without a score count as human.

    What accounts without retweets share out is the same for everyone, so it
    only scales the result: influence is spread without it, and scaled to a sum
    of 1 at the end. A round passes on only what reached an account in the round
    before. That soon leaves little but accounts that retweet in circles, and it
    stops when nothing that is left could still change a result noticeably.
    Rounds are joined by sorting: copies of a table sent to every task would add
    up over the rounds, and all of them pass through the driver.
    """
    bots = scores.where(is_bot("english_score", threshold)).select(F.col("name_key").alias("u"), F.lit(0.0).alias("_organic"))
    sums = edges.groupBy("u").agg(F.sum("tweets").alias("_all"))
    passing = edges.join(sums.join(bots, "u", "left"), "u").select(
        "u",
        "v",
        (DAMPING * F.col("tweets") / F.col("_all")).alias("share"),
        (DAMPING * F.col("tweets") / F.col("_all") * F.coalesce("_organic", F.lit(1.0))).alias("organic_share"),
    )
    passing = materialize(passing, "retweet-shares")
    names = passing.select(F.col("u").alias("name_key")).unionByName(passing.select(F.col("v").alias("name_key"))).distinct()
    # Every account starts with 1. Columns "new_" hold what the last round brought.
    columns = ["influence", "organic", "new_influence", "new_organic"]
    state = materialize(names.select("name_key", *[F.lit(1.0).alias(c) for c in columns]), "influence")
    left = 1.0
    while left > PRECISION * (1 - DAMPING):
        moved = (
            state.where("new_influence > 0")
            .select(F.col("name_key").alias("u"), "new_influence", "new_organic")
            .join(passing.hint("merge"), "u")
            .select(F.col("v").alias("name_key"), (F.col("new_influence") * F.col("share")).alias("new_influence"), (F.col("new_organic") * F.col("organic_share")).alias("new_organic"))
        )
        moved = moved.select("name_key", F.col("new_influence").alias("influence"), F.col("new_organic").alias("organic"), "new_influence", "new_organic")
        before = state.select("name_key", "influence", "organic", F.lit(0.0).alias("new_influence"), F.lit(0.0).alias("new_organic"))
        state = materialize(before.unionByName(moved).groupBy("name_key").agg(*[F.sum(c).alias(c) for c in columns]), "influence")
        left = state.agg(F.coalesce(F.sum("new_influence"), F.lit(0.0))).first()[0]
    influence, organic = state.agg(F.sum("influence"), F.sum("organic")).first()
    return state.select(
        "name_key", (F.col("influence") / F.lit(influence)).alias("influence"), (F.col("organic") / F.lit(organic)).alias("organic_influence")
    )
