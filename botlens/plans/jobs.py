"""Jobs over the raw tables in a folder: each takes (spark, data_dir) and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each composes the
operators over the lazy chain in ``inputs`` and returns the result plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botlens.functions.ids import posted_between
from botlens.operators import accounts, approx, enrich, export, graph, ids, lookups, network, report, sampling, timing
from botlens.operators.registry import REGISTRY_FIELDS
from botlens.plans import inputs, stores
from botlens.session import fresh_dir, use_utc
from botlens.sources import tables

# ------------------------------------------------------------------ ID lines


def tweet_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tweet-ID lines of the ID files."""
    return inputs.valid_ids(spark, data_dir)


def rejected_id_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the ID files that are not well-formed IDs, with a reason."""
    return ids.rejected_id_lines(inputs.id_rows(spark, data_dir))


def sample_tweet_ids(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Seeded repeatable sample of the valid ID lines."""
    sampled = ids.sample_tweet_ids(inputs.valid_ids(spark, data_dir), fraction, seed)
    return sampled.select("tweet_id", "source_file", "line_no")


def tweet_id_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting time encoded in each distinct listed tweet ID."""
    return ids.tweet_id_times(inputs.valid_ids(spark, data_dir))


def repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweet IDs listed on more than one line."""
    return ids.repeated_ids(inputs.valid_ids(spark, data_dir))


def late_id_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """ID lines that arrived in a file dated after the tweet's posting day."""
    return ids.late_id_lines(inputs.valid_ids(spark, data_dir))


def id_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ID file: valid, rejected, repeated and late lines."""
    return ids.id_file_quality(inputs.id_rows(spark, data_dir))


# ------------------------------------------------------------------ lookups


def final_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """One final outcome per requested tweet ID."""
    return inputs.finals(spark, data_dir)


def hydrated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid ID line with its final lookup outcome (null when never looked up)."""
    return lookups.hydrated_ids(inputs.valid_ids(spark, data_dir), inputs.summaries(spark, data_dir))


def parsed_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Found tweet payloads, JSON or dump, parsed into typed fields."""
    return inputs.parsed(spark, data_dir).select(*lookups.PARSED_COLUMNS)


def english_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Found tweets whose own language is English."""
    return inputs.english(spark, data_dir)


def account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One English automation score per account."""
    return inputs.scores(spark, data_dir)


def account_score_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts scored more than once, with the spread of their scores."""
    use_utc(spark)
    return lookups.account_score_spread(tables.score_lookups(spark, data_dir))


def pending_status_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed IDs that still need a tweet lookup."""
    return lookups.pending_status_lookups(inputs.valid_ids(spark, data_dir), inputs.summaries(spark, data_dir))


def lookup_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting day, listed tweets by final lookup outcome."""
    return lookups.lookup_outcomes_daily(inputs.valid_ids(spark, data_dir), inputs.summaries(spark, data_dir))


def lookup_requests_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request day, load on the lookup service by answer status."""
    use_utc(spark)
    return lookups.lookup_requests_daily(tables.status_lookups(spark, data_dir))


def next_lookup_batch(spark: SparkSession, data_dir: str, budget: int = 900, seed: int = 42) -> DataFrame:
    """The pending tweets to look up next, so that the days with the fewest found tweets fill up first."""
    return sampling.next_lookup_batch(inputs.valid_ids(spark, data_dir), inputs.summaries(spark, data_dir), budget, seed)


def scores_at_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each English tweet with the author's score taken closest in time to the tweet's lookup."""
    use_utc(spark)
    found = lookups.found_tweets(tables.status_lookups(spark, data_dir), ["lang", "screen_name", "requested_at"])
    tweets = found.where("lang = 'en'").withColumnRenamed("requested_at", "looked_up_at")
    return timing.scores_at_lookup(tweets, tables.score_lookups(spark, data_dir))


# ------------------------------------------------------------------ enrichment


def scored_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """English tweets of the valid ID lines with author, retweet flag, time and bot score."""
    return inputs.scored(spark, data_dir)


def clean_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named, scored tweets dated 2020 or later, ready for the daily report."""
    return inputs.clean(spark, data_dir)


def unscored_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the English tweets that lacked a name or a score."""
    return enrich.unscored_share_daily(inputs.scored(spark, data_dir))


# ------------------------------------------------------------------ daily reports


def daily_tweet_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.daily_tweet_count(inputs.clean(spark, data_dir))


def daily_bot_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.daily_bot_count(inputs.clean(spark, data_dir))


def daily_bot_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.daily_bot_percent(inputs.clean(spark, data_dir))


def daily_bot_retweet_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.daily_bot_retweet_count(inputs.clean(spark, data_dir))


def daily_bot_retweet_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.daily_bot_retweet_percent(inputs.clean(spark, data_dir))


def daily_bot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: per day, the share of tweets from likely bots and of those that were retweets."""
    return report.daily_bot_report(inputs.clean(spark, data_dir))


def dashboard_series(
    spark: SparkSession, data_dir: str, start: str = "2020-04-01", end: str = "2020-04-30"
) -> DataFrame:
    """The chart's data: the daily report between two dates, inclusive; tweets of other days are skipped at the scans."""
    use_utc(spark)
    lines = inputs.id_rows(spark, data_dir).where(posted_between("value", start, end))
    answers = tables.status_lookups(spark, data_dir).where(posted_between("tweet_id", start, end))
    tweets = lookups.found_tweets(answers, ["lang", "screen_name", "created_at", "is_retweet"]).where("lang = 'en'")
    scored = enrich.scored_tweets(ids.tweet_ids(lines), tweets, inputs.scores(spark, data_dir))
    return report.filter_date_range(report.daily_bot_report(enrich.clean_tweets(scored)), start, end)


def weekly_bot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.weekly_bot_report(inputs.clean(spark, data_dir))


def bot_report_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.bot_report_rollup(inputs.clean(spark, data_dir))


def rolling_bot_share_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.rolling_bot_share_7d(inputs.clean(spark, data_dir))


def daily_bot_share_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.daily_bot_share_change(daily_bot_report(spark, data_dir))


def bot_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.bot_threshold_sweep(inputs.clean(spark, data_dir))


def bot_vs_human_retweet_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.bot_vs_human_retweet_share(inputs.clean(spark, data_dir))


def bot_share_by_retweet_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.bot_share_by_retweet_flag(inputs.clean(spark, data_dir))


def sampled_daily_bot_report(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """The daily report over a seeded sample of the ID lines."""
    sampled = ids.sample_tweet_ids(inputs.valid_ids(spark, data_dir), fraction, seed)
    scored = enrich.scored_tweets(sampled, inputs.english_authors(spark, data_dir), inputs.scores(spark, data_dir))
    return report.daily_bot_report(enrich.clean_tweets(scored))


def fixed_sample_daily_report(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """The daily report over the same number of tweets for each posting day, with the sampling error of each share."""
    sample = sampling.smallest_hashes(inputs.valid_ids(spark, data_dir).select("tweet_id").distinct(), n, seed)
    drawn = sample.select("tweet_id")
    looked_up = tables.status_lookups(spark, data_dir).join(drawn, "tweet_id", "left_semi")
    english = lookups.found_tweets(looked_up, ["lang", "screen_name", "created_at", "is_retweet"]).where("lang = 'en'")
    lines = inputs.valid_ids(spark, data_dir).join(drawn, "tweet_id", "left_semi")
    scored = enrich.scored_tweets(lines, english, inputs.scores(spark, data_dir))
    return sampling.fixed_sample_report(sample, enrich.clean_tweets(scored))


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report as it stood at the end of each day with lookups."""
    return timing.report_revisions(inputs.valid_ids(spark, data_dir), tables.status_lookups(spark, data_dir), tables.score_lookups(spark, data_dir))


# ------------------------------------------------------------------ old store export


def clean_export(spark: SparkSession, data_dir: str, month_offset: int = 1) -> DataFrame:
    """Validated, typed lines of the old store's export, dates shifted back into place."""
    use_utc(spark)
    return export.clean_export(tables.export_lines(spark, data_dir), month_offset)


def export_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines the cleaning drops, each with the first reason it fails."""
    use_utc(spark)
    return export.export_rejections(tables.export_lines(spark, data_dir))


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The old store's export against a fresh computation, tweet by tweet."""
    return export.export_reconciliation(clean_export(spark, data_dir, 1), inputs.scored(spark, data_dir))


def mended_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repair the old store from its export; writes the mended store and a quarantine of lines without a tweet ID to ``out_dir``."""
    use_utc(spark)
    out_dir = out_dir or fresh_dir(spark, "mended-store")
    lines = tables.export_lines(spark, data_dir)
    export.lines_without_id(lines).write.mode("errorifexists").parquet(f"{out_dir}/lines_without_id")
    found = lookups.found_tweets(tables.status_lookups(spark, data_dir), ["screen_name", "is_retweet"])
    export.mended_store(lines, found, inputs.scores(spark, data_dir)).write.mode("errorifexists").parquet(f"{out_dir}/tweets")
    return spark.read.parquet(f"{out_dir}/tweets")


def merged_store_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after merging a fresh run into the cleaned export (not written)."""
    target = clean_export(spark, data_dir, 1).select("tweet_id", "screen_name", "is_retweet", "date", "bot_score")
    return export.merge_scored(target, inputs.scored(spark, data_dir))



# ------------------------------------------------------------------ accounts


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account summary of English tweeting activity with its score."""
    return accounts.account_activity(inputs.scored(spark, data_dir))


def top_bot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty likely-bot accounts with the most clean tweets."""
    return accounts.top_bot_accounts(inputs.clean(spark, data_dir))


def daily_distinct_bot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the share of active accounts that are likely bots."""
    return accounts.daily_distinct_bot_accounts(inputs.clean(spark, data_dir))


def new_bot_accounts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, accounts seen for the first time, the likely bots among them, and running totals."""
    return accounts.new_bot_accounts_daily(inputs.clean(spark, data_dir))


def hot_account_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how concentrated posting is in the most active accounts."""
    return accounts.hot_account_share(inputs.clean(spark, data_dir))


def account_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of five or more tweets by one account with gaps of at most a minute."""
    return accounts.account_bursts(inputs.scored(spark, data_dir), inputs.scores(spark, data_dir))


def account_profiles_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known profile of each posting account."""
    return accounts.account_profiles_latest(inputs.parsed(spark, data_dir))


def screen_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen names each account used, with first and last sighting."""
    return accounts.screen_name_history(inputs.parsed(spark, data_dir))


def bot_share_by_account_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of likely-bot accounts by account creation year."""
    return accounts.bot_share_by_account_age(inputs.parsed(spark, data_dir), inputs.scores(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per automation-score bin of width 0.05."""
    return accounts.score_histogram(inputs.scores(spark, data_dir))


def hourly_activity_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day profile of likely bots versus other accounts."""
    return accounts.hourly_activity_by_class(inputs.scored(spark, data_dir))


def language_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting day, the share of found tweets in each language."""
    return accounts.language_mix_daily(inputs.parsed(spark, data_dir))


def bot_share_by_source_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot share of English tweets by posting client."""
    return accounts.bot_share_by_source_client(inputs.parsed(spark, data_dir), inputs.scores(spark, data_dir))


def top_hashtags_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most used hashtags of likely bots and of other accounts."""
    return accounts.top_hashtags_by_class(inputs.english(spark, data_dir), inputs.scores(spark, data_dir))


def top_retweeted_sources_by_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose posts likely bots retweeted most."""
    return accounts.top_retweeted_sources_by_bots(inputs.english(spark, data_dir), inputs.scores(spark, data_dir))


def pending_score_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """English-tweet authors that still lack an automation score."""
    return accounts.pending_score_lookups(inputs.scored(spark, data_dir), tables.score_lookups(spark, data_dir))


def coordinated_retweet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts linked by retweeting the same source within the same minute."""
    return graph.coordinated_retweet_clusters(inputs.english(spark, data_dir))


def retweet_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of each account in the retweet network, and what is left of it without likely bots."""
    edges = network.retweet_edges(inputs.english_fields(spark, data_dir, ["screen_name", "text"]))
    return network.retweet_influence(edges, inputs.scores(spark, data_dir))


def hashtag_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag, whether likely bots took it up before other accounts or after them."""
    english = inputs.english_fields(spark, data_dir, ["screen_name", "created_at", "text"])
    return accounts.hashtag_uptake(english, inputs.scores(spark, data_dir))


def bot_account_registry(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Update the registry of likely-bot accounts kept at ``path`` (a new one when not given) and return it."""
    tweets = inputs.english_fields(spark, data_dir, REGISTRY_FIELDS)
    return stores.update_bot_registry(spark, path or fresh_dir(spark, "bot-accounts"), tweets, inputs.scores(spark, data_dir))


# ------------------------------------------------------------------ approximate


def approx_daily_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of distinct active and bot accounts per day."""
    return approx.approx_daily_distinct_accounts(inputs.clean(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of the median and 90th percentile score per day."""
    return approx.approx_score_quantiles(inputs.clean(spark, data_dir))


def approx_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that wrote at least one percent of the English tweets."""
    return approx.approx_top_accounts(inputs.scored(spark, data_dir))
