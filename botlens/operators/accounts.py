"""Per-account analyses: activity, top lists, bursts, profiles, hashtags and sources.

Accounts are keyed by ``name_key`` (the screen name with ASCII letters
lower-cased) unless a rule says otherwise. One automated account may write a
tenth of all tweets, so grouping by account relies on partial aggregation
before the shuffle, and the one per-account ordered scan (bursts) is split by
time so no single task receives the hot account whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botlens.functions.common import BOT_THRESHOLD, count_where, is_bot, name_key, percent, utc_date, utc_hour

# A retweet names its source right after 'RT @': 1 to 15 name characters, then ':'.
RETWEET_SOURCE = r"^RT @([A-Za-z0-9_]{1,15}):"
HASHTAG = r"#([A-Za-z0-9_]+)"


def _top(df: DataFrame, n: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-n and one small merge;
    the rank is then numbered over at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def account_activity(scored: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """Per account: distinct tweets and retweets, active days, first and last post, score."""
    rows = scored.where(F.col("screen_name").isNotNull()).withColumn("name_key", name_key("screen_name"))
    return (
        rows.groupBy("name_key")
        .agg(
            F.countDistinct("tweet_id").alias("tweets"),
            F.countDistinct(F.when(F.col("is_retweet"), F.col("tweet_id"))).alias("retweets"),
            F.countDistinct(utc_date("posted_at")).alias("active_days"),
            F.min("posted_at").alias("first_posted"),
            F.max("posted_at").alias("last_posted"),
            F.max("bot_score").alias("bot_score"),
        )
        .withColumn("is_bot", is_bot("bot_score", threshold))
        .select(
            "name_key",
            F.col("tweets").cast("bigint"),
            F.col("retweets").cast("bigint"),
            F.col("active_days").cast("bigint"),
            "first_posted",
            "last_posted",
            "bot_score",
            "is_bot",
        )
    )


def top_bot_accounts(clean: DataFrame, n: int = 20, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """The ``n`` likely-bot accounts with the most clean rows."""
    per = (
        clean.where(is_bot("bot_score", threshold))
        .withColumn("name_key", name_key("screen_name"))
        .groupBy("name_key")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("tweets"),
            count_where(F.col("is_retweet")).alias("retweets"),
            F.countDistinct("date").cast("bigint").alias("active_days"),
            F.max("bot_score").alias("bot_score"),
        )
    )
    top = _top(per, n, [F.col("tweets").desc(), F.col("name_key").asc()])
    return top.select("rank", "name_key", "tweets", "retweets", "active_days", "bot_score")


def daily_distinct_bot_accounts(clean: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """Per date, distinct active accounts and how many of them are likely bots.

    Rows collapse to one per (date, account) first, map-side for hot accounts,
    and the second aggregation counts those few rows per date.
    """
    per_account = clean.groupBy("date", name_key("screen_name").alias("name_key")).agg(
        F.max(is_bot("bot_score", threshold)).alias("_bot")
    )
    return (
        per_account.groupBy("date")
        .agg(F.count(F.lit(1)).cast("bigint").alias("accounts"), count_where(F.col("_bot")).alias("bot_accounts"))
        .withColumn("percent_bot_accounts", percent(F.col("bot_accounts"), F.col("accounts")))
    )


def new_bot_accounts_daily(clean: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """Per date: active accounts, accounts seen for the first time, how many of those
    are likely bots, and running totals of both.

    Rows collapse to one per (date, account) first, map-side for hot accounts.
    A window over each account's rows (at most one per day, so a hot account
    stays small) gives its first date and bot flag, and one aggregation by
    date counts active and new accounts together. The running totals are taken
    over the per-date table, one row per day whatever the data volume, so its
    single ordered window stays small.
    """
    per = clean.groupBy("date", name_key("screen_name").alias("name_key")).agg(
        F.max(is_bot("bot_score", threshold)).alias("_bot")
    )
    account = Window.partitionBy("name_key")
    first = F.col("date") == F.min("date").over(account)
    days = (
        per.withColumn("_first", first)
        .withColumn("_bot", F.max("_bot").over(account))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("accounts"),
            count_where(F.col("_first")).alias("new_accounts"),
            count_where(F.col("_first") & F.col("_bot")).alias("new_bot_accounts"),
        )
    )
    to_date = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "date",
        "accounts",
        "new_accounts",
        "new_bot_accounts",
        F.sum("new_accounts").over(to_date).cast("bigint").alias("total_accounts"),
        F.sum("new_bot_accounts").over(to_date).cast("bigint").alias("total_bot_accounts"),
        percent(F.col("new_bot_accounts"), F.col("new_accounts")).alias("percent_bots_among_new"),
    )


def hot_account_share(clean: DataFrame, top_n: int = 10) -> DataFrame:
    """Per date, the share of rows from the most active account and the top ``top_n``.

    The rank filter directly follows the window, so Spark keeps only the top
    ``top_n`` accounts of each day within every partition before shuffling.
    """
    per = clean.groupBy("date", name_key("screen_name").alias("name_key")).agg(F.count(F.lit(1)).alias("n"))
    totals = per.groupBy("date").agg(F.sum("n").cast("bigint").alias("tweets"))
    w = Window.partitionBy("date").orderBy(F.col("n").desc(), F.col("name_key").asc())
    top = per.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= top_n)
    agg = top.groupBy("date").agg(
        F.max(F.when(F.col("_rk") == 1, F.col("name_key"))).alias("top_account"),
        F.sum(F.when(F.col("_rk") == 1, F.col("n"))).alias("_top1"),
        F.sum("n").alias("_topn"),
    )
    return agg.join(totals, "date").select(
        "date",
        "tweets",
        "top_account",
        percent(F.col("_top1"), F.col("tweets")).alias("top_share"),
        percent(F.col("_topn"), F.col("tweets")).alias("top10_share"),
    )


def account_bursts(
    scored: DataFrame,
    scores: DataFrame,
    gap_seconds: int = 60,
    min_tweets: int = 5,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Runs of one account's tweets with no gap over ``gap_seconds``, of ``min_tweets`` or more.

    The ordered scan is split into (account, time bucket) partitions, so a hot
    account spreads over many tasks. Each bucket's tweets collapse into
    segments (maximal runs inside the bucket) without another shuffle; the
    segments of one account are then chained in time order, joining a
    bucket's first segment to the previous one when the gap allows. Segments
    are separated by more than ``gap_seconds``, so an account has at most
    (span of the data / ``gap_seconds``) of them however many tweets it
    writes, and no step joins the tweets back to a table derived from them.
    """
    tweets = (
        scored.where(F.col("screen_name").isNotNull() & F.col("posted_at").isNotNull())
        .select(name_key("screen_name").alias("name_key"), "tweet_id", "posted_at")
        .distinct()
        .withColumn("_s", F.unix_seconds("posted_at"))
        .withColumn("_b", F.floor(F.col("_s") / F.lit(bucket_seconds)))
    )
    # Within a bucket: a tweet after the first starts a new segment when its gap exceeds the limit.
    in_bucket = Window.partitionBy("name_key", "_b").orderBy("_s", "tweet_id")
    gap = F.col("_s") - F.lag("_s").over(in_bucket)
    starts = F.when(gap > F.lit(gap_seconds), F.lit(1)).otherwise(F.lit(0))
    tweets = tweets.withColumn("_seg", F.sum(starts).over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Grouping keys extend the window's, so this aggregation reuses its partitioning.
    segments = tweets.groupBy("name_key", "_b", "_seg").agg(
        F.min("_s").alias("_first"),
        F.max("_s").alias("_last"),
        F.min("posted_at").alias("_start"),
        F.max("posted_at").alias("_end"),
        F.count(F.lit(1)).alias("_n"),
    )
    # Across segments of one account, in time order: a segment starts a burst unless it
    # follows the previous one within the limit (possible only for a bucket's first segment).
    in_account = Window.partitionBy("name_key").orderBy("_b", "_seg")
    prev_last = F.lag("_last").over(in_account)
    new_burst = F.when(prev_last.isNull() | (F.col("_first") - prev_last > F.lit(gap_seconds)), F.lit(1)).otherwise(
        F.lit(0)
    )
    numbered = segments.withColumn(
        "_burst", F.sum(new_burst).over(in_account.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    bursts = (
        numbered.groupBy("name_key", "_burst")
        .agg(
            F.min("_start").alias("burst_start"),
            F.max("_end").alias("burst_end"),
            F.sum("_n").cast("bigint").alias("tweets"),
        )
        .where(F.col("tweets") >= min_tweets)
    )
    score = scores.select("name_key", F.col("english_score").alias("bot_score"))
    return bursts.join(score, "name_key", "left").select("name_key", "burst_start", "burst_end", "tweets", "bot_score")


def account_profiles_latest(parsed: DataFrame) -> DataFrame:
    """Latest profile of each posting account, from its newest JSON tweet."""
    rows = parsed.where(
        (F.col("payload_form") == "json") & F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
    )
    latest = rows.groupBy("user_id").agg(
        F.max_by(
            F.struct("screen_name", "followers_count", "friends_count", "statuses_count", "verified", "created_at"),
            F.struct(F.col("created_at"), F.col("tweet_id").try_cast("decimal(20,0)")),
        ).alias("p")
    )
    return latest.select(
        "user_id",
        F.col("p.screen_name").alias("screen_name"),
        F.col("p.followers_count").alias("followers_count"),
        F.col("p.friends_count").alias("friends_count"),
        F.col("p.statuses_count").alias("statuses_count"),
        F.col("p.verified").alias("verified"),
        F.col("p.created_at").alias("last_tweet_at"),
    )


def screen_name_history(parsed: DataFrame) -> DataFrame:
    """Each (user_id, screen_name) pair seen, with first and last sighting."""
    rows = parsed.where(
        F.col("user_id").isNotNull() & F.col("screen_name").isNotNull() & F.col("created_at").isNotNull()
    )
    pairs = rows.groupBy("user_id", "screen_name").agg(
        F.count("tweet_id").cast("bigint").alias("tweets"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    return pairs.withColumn("names_used", F.count(F.lit(1)).over(Window.partitionBy("user_id")).cast("bigint"))


def bot_share_by_account_age(parsed: DataFrame, scores: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """Share of likely-bot accounts by the UTC year each account was created."""
    english = parsed.where((F.col("lang") == "en") & F.col("user_created_at").isNotNull())
    created = english.groupBy(name_key("screen_name").alias("name_key")).agg(
        F.min("user_created_at").alias("_created")
    )
    scored = created.join(
        scores.where(F.col("english_score").isNotNull()).select("name_key", "english_score"), "name_key"
    )
    return (
        scored.groupBy(F.year(utc_date("_created")).cast("int").alias("created_year"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("accounts"),
            count_where(is_bot("english_score", threshold)).alias("bot_accounts"),
        )
        .withColumn("percent_bot_accounts", percent(F.col("bot_accounts"), F.col("accounts")))
    )


def score_histogram(scores: DataFrame, bins: int = 20) -> DataFrame:
    """Accounts per score bin of width 1/bins over [0, 1]; 1.0 falls in the last bin."""
    s = F.col("english_score")
    binned = scores.where(s.isNotNull() & (s >= 0) & (s <= 1)).select(
        F.least(F.floor(s * F.lit(float(bins))), F.lit(bins - 1)).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).cast("bigint").alias("accounts"))
    spark = scores.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.col("bin") / F.lit(float(bins))).alias("lower"),
            ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
            F.coalesce(F.col("accounts"), F.lit(0)).cast("bigint").alias("accounts"),
        )
        .orderBy("bin")
    )


def hourly_activity_by_class(scored: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """Tweets per UTC hour for likely bots and for other accounts, with each class's share."""
    rows = scored.where(F.col("bot_score").isNotNull() & F.col("posted_at").isNotNull())
    cls = F.when(is_bot("bot_score", threshold), F.lit("bot")).otherwise(F.lit("human"))
    per = rows.groupBy(cls.alias("class"), utc_hour("posted_at").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("tweets")
    )
    total = F.sum("tweets").over(Window.partitionBy("class"))
    return per.withColumn("percent_of_class", percent(F.col("tweets"), total))


def language_mix_daily(parsed: DataFrame) -> DataFrame:
    """Per UTC posting day, found tweets per language and their share of the day."""
    rows = parsed.where(F.col("created_at").isNotNull() & F.col("lang").isNotNull())
    per = rows.groupBy(utc_date("created_at").alias("date"), "lang").agg(
        F.count(F.lit(1)).cast("bigint").alias("tweets")
    )
    total = F.sum("tweets").over(Window.partitionBy("date"))
    return per.withColumn("percent", percent(F.col("tweets"), total))


def bot_share_by_source_client(parsed: DataFrame, scores: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """Bot share of English tweets by the posting client named in the tweet."""
    english = parsed.where((F.col("lang") == "en") & F.col("source").isNotNull()).select(
        "tweet_id", "source", name_key("screen_name").alias("name_key")
    )
    joined = english.join(scores.select("name_key", "english_score"), "name_key", "left")
    scored_id = F.when(F.col("english_score").isNotNull(), F.col("tweet_id"))
    bot_id = F.when(is_bot("english_score", threshold), F.col("tweet_id"))
    return (
        joined.groupBy("source")
        .agg(
            F.count("tweet_id").cast("bigint").alias("tweets"),
            F.count(scored_id).cast("bigint").alias("scored"),
            F.count(bot_id).cast("bigint").alias("bot_tweets"),
        )
        .withColumn("percent_bots", percent(F.col("bot_tweets"), F.col("scored")))
    )


def top_hashtags_by_class(
    english: DataFrame, scores: DataFrame, n: int = 10, threshold: float = BOT_THRESHOLD
) -> DataFrame:
    """Per class (bot or human), the ``n`` hashtags used in the most tweets.

    ``english`` has one row per tweet. Hashtags are taken out of the texts
    before the join with the scores, so texts are not shuffled.
    """
    tags = F.array_distinct(F.transform(F.regexp_extract_all(F.col("text"), F.lit(HASHTAG), 1), lambda t: F.lower(t)))
    cls = F.when(is_bot("english_score", threshold), F.lit("bot")).otherwise(F.lit("human"))
    tagged = english.select(name_key("screen_name").alias("name_key"), tags.alias("_tags"))
    rows = tagged.join(scores.where(F.col("english_score").isNotNull()).select("name_key", "english_score"), "name_key")
    per = (
        rows.select(cls.alias("class"), F.explode("_tags").alias("hashtag"))
        .groupBy("class", "hashtag")
        .agg(F.count(F.lit(1)).cast("bigint").alias("tweets"))
    )
    w = Window.partitionBy("class").orderBy(F.col("tweets").desc(), F.col("hashtag").asc())
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("class", "rank", "hashtag", "tweets")
    )


def retweet_sources(english: DataFrame) -> DataFrame:
    """English retweets with the lower-cased name of the account they retweet."""
    src = F.regexp_extract(F.col("text"), RETWEET_SOURCE, 1)
    return english.where(F.col("text").rlike(RETWEET_SOURCE)).withColumn("source_key", F.lower(src))


def top_retweeted_sources_by_bots(
    english: DataFrame, scores: DataFrame, n: int = 20, threshold: float = BOT_THRESHOLD
) -> DataFrame:
    """Accounts whose posts likely bots retweeted most, with how many bots did so; ``english`` has one row per tweet."""
    retweets = retweet_sources(english).select("source_key", name_key("screen_name").alias("name_key"))
    rows = retweets.join(scores.where(is_bot("english_score", threshold)).select("name_key"), "name_key")
    per = rows.groupBy("source_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("retweets"),
        F.countDistinct("name_key").cast("bigint").alias("bot_accounts"),
    )
    top = _top(per, n, [F.col("retweets").desc(), F.col("source_key").asc()])
    return top.select("rank", "source_key", "retweets", "bot_accounts")


def pending_score_lookups(scored: DataFrame, score_lookups: DataFrame) -> DataFrame:
    """Authors of English tweets that still lack a score, with their tweets and past requests."""
    unscored = (
        scored.where(F.col("screen_name").isNotNull() & F.col("bot_score").isNull())
        .groupBy(name_key("screen_name").alias("name_key"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("tweets"))
    )
    requests = score_lookups.groupBy(name_key("screen_name").alias("name_key")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests")
    )
    return unscored.join(requests, "name_key", "left").select(
        "name_key", "tweets", F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests")
    )


def hashtag_uptake(english: DataFrame, scores: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """Per hashtag, when likely bots and other accounts took it up, and the lead of the bots in hours.

    A class has taken a hashtag up once half of its tweets with it are posted.
    Tweets are counted per second first, so even the most used hashtag leaves one
    row for each second of the period at most.
    """
    scored = scores.where("english_score is not null").select("name_key", is_bot("english_score", threshold).alias("bot"))
    dated = english.where("screen_name is not null and created_at is not null").withColumn("name_key", name_key("screen_name"))
    tags = F.explode(F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(HASHTAG), 1), F.lower)))
    seconds = dated.select("name_key", "created_at", tags.alias("hashtag")).join(scored, "name_key").groupBy("hashtag", "bot", "created_at").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("hashtag", "bot")
    so_far = F.sum("_n").over(group.orderBy("created_at").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seconds = seconds.withColumn("_half", 2 * so_far >= F.sum("_n").over(group))

    def of(bot: bool, value: str) -> Column:
        return F.when(F.col("bot") == bot, F.col(value))

    classes = {"bot": True, "human": False}
    uptake = seconds.withColumn("_half_at", F.when(F.col("_half"), F.col("created_at"))).groupBy("hashtag").agg(
        *[F.coalesce(F.sum(of(bot, "_n")), F.lit(0)).alias(f"{name}_tweets") for name, bot in classes.items()],
        *[F.min(of(bot, "created_at")).alias(f"{name}_first_at") for name, bot in classes.items()],
        *[F.min(of(bot, "_half_at")).alias(f"{name}_half_at") for name, bot in classes.items()],
    )
    return uptake.withColumn("lead_hours", (F.unix_micros("human_half_at") - F.unix_micros("bot_half_at")) / F.lit(3.6e9))
