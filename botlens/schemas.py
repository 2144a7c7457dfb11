"""Declared schemas of the raw inputs and of the typed tables built from them."""

from __future__ import annotations

from pyspark.sql import types as T

# Lines of the daily tweet-ID files, one row per line.
ID_LINES = T.StructType(
    [
        T.StructField("value", T.StringType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
    ]
)

# Stored answers of the tweet lookup service, several per ID when retried.
STATUS_LOOKUPS = T.StructType(
    [
        T.StructField("tweet_id", T.StringType(), False),
        T.StructField("requested_at", T.TimestampType(), False),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

# Stored answers of the account scoring service.
SCORE_LOOKUPS = T.StructType(
    [
        T.StructField("screen_name", T.StringType(), False),
        T.StructField("requested_at", T.TimestampType(), False),
        T.StructField("http_status", T.IntegerType(), False),
        T.StructField("scores", T.StringType(), True),
    ]
)

# Lines of the tab-separated exports of the old result store.
EXPORT_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

RAW_TABLES = {
    "id_lines": ID_LINES,
    "status_lookups": STATUS_LOOKUPS,
    "score_lookups": SCORE_LOOKUPS,
    "export_lines": EXPORT_LINES,
}

# The layout of the result store that the ingest job appends to.
STORE = T.StructType(
    [
        T.StructField("tweet_id", T.StringType(), True),
        T.StructField("screen_name", T.StringType(), True),
        T.StructField("retweet", T.StringType(), True),
        T.StructField("date", T.TimestampType(), True),
        T.StructField("score", T.FloatType(), True),
    ]
)

# The subset of the public v1.1 tweet layout that the parser reads.
_JSON_USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("friends_count", T.LongType()),
        T.StructField("statuses_count", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("verified", T.BooleanType()),
    ]
)

JSON_STATUS = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("full_text", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("user", _JSON_USER),
    ]
)

DAILY_REPORT = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("percent_bots", T.DoubleType()),
        T.StructField("bot_retweet_pcnt", T.DoubleType()),
    ]
)

# Likely-bot accounts, one row per user_id.
BOT_REGISTRY = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("other_names", T.ArrayType(T.StringType())),
        T.StructField("bot_score", T.DoubleType()),
        T.StructField("account_created_at", T.TimestampType()),
        T.StructField("tweets", T.LongType()),
        T.StructField("retweets", T.LongType()),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
    ]
)

# Scored English tweets, one row per ID line, as kept in a store.
SCORED_TWEETS = T.StructType(
    [
        T.StructField("tweet_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("is_retweet", T.BooleanType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("bot_score", T.DoubleType()),
    ]
)

# Tweets deleted from a store because they were removed by their authors or the service.
REMOVED_TWEETS = T.StructType(
    [
        T.StructField("tweet_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
    ]
)

# One score per account, with how often it was asked for and scored.
ACCOUNT_SCORES = T.StructType(
    [
        T.StructField("name_key", T.StringType()),
        T.StructField("english_score", T.DoubleType()),
        T.StructField("requests", T.LongType()),
        T.StructField("scored_requests", T.LongType()),
    ]
)
