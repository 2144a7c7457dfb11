"""Reference SQL for the jobs in ``jobs``, written for DuckDB over the raw tables.

Each constant is a complete query over views named after the raw tables
(id_lines, status_lookups, score_lookups, export_lines). The tests run them
in DuckDB and compare with the Spark jobs row by row. They restate the rules
independently (RE2 regular expressions, window functions instead of
aggregates), so agreement is evidence that both follow the rules.
"""

from __future__ import annotations

# Characters trimmed from ID lines: space, tab, CR, LF.
_WS = "' ' || chr(9) || chr(13) || chr(10)"

_TWEET_IDS = f"""
tweet_ids AS (
  SELECT trim(value, {_WS}) AS tweet_id, source_file, line_no,
         CAST(try_strptime(regexp_extract(source_file, 'ids-([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '%Y-%m-%d') AS DATE) AS file_day
  FROM id_lines
  WHERE regexp_full_match(trim(value, {_WS}), '[1-9][0-9]{{18}}')
)"""

_REJECTED = f"""
rejected AS (
  SELECT source_file, line_no, value,
         CASE WHEN trim(value, {_WS}) = '' THEN 'empty'
              WHEN NOT regexp_full_match(trim(value, {_WS}), '[0-9]+') THEN 'not_digits'
              ELSE 'bad_number' END AS reason
  FROM id_lines
  WHERE NOT regexp_full_match(trim(value, {_WS}), '[1-9][0-9]{{18}}')
)"""

_LOOKUP_SUMMARY = """
ranked_lookups AS (
  SELECT *,
         row_number() OVER (PARTITION BY tweet_id
                            ORDER BY coalesce(http_status = 200 AND payload IS NOT NULL, false) DESC,
                                     requested_at DESC) AS rn_final,
         row_number() OVER (PARTITION BY tweet_id ORDER BY requested_at DESC) AS rn_last,
         count(*) OVER (PARTITION BY tweet_id) AS attempts
  FROM status_lookups
),
lookup_summary AS (
  SELECT f.tweet_id,
         CASE WHEN f.http_status = 200 AND f.payload IS NOT NULL THEN 'found'
              WHEN f.http_status = 404 THEN 'gone'
              WHEN f.http_status = 403 THEN 'forbidden'
              ELSE 'pending' END AS outcome,
         f.http_status, timezone('UTC', f.requested_at) AS requested_at, f.payload,
         CAST(f.attempts AS BIGINT) AS attempts, l.http_status AS last_status
  FROM ranked_lookups f JOIN ranked_lookups l ON l.tweet_id = f.tweet_id AND l.rn_last = 1
  WHERE f.rn_final = 1
),
final_lookups AS (
  SELECT tweet_id, outcome, http_status, requested_at, payload, attempts FROM lookup_summary
)"""

# Dump objects: the outer object with nested retweeted_status and user blanked.
_OBJ = r"\{(?:[^{}]|\{[^{}]*\})*\}"
_END = r"(?:, [A-Za-z_][A-Za-z0-9_]*=|\}$)"


def _entry(obj: str, key: str) -> str:
    return (
        f"CASE WHEN regexp_matches({obj}, '(?:^\\{{|, ){key}=') "
        f"THEN regexp_extract({obj}, '(?s)(?:^\\{{|, ){key}=(.*?){_END}', 1) END"
    )


def _calendar(cal: str) -> str:
    def field(name: str) -> str:
        return f"regexp_extract({cal}, '[\\[,]{name}=([0-9]+)', 1)"

    month = f"CASE WHEN {field('MONTH')} <> '' THEN CAST(CAST({field('MONTH')} AS INTEGER) + 1 AS VARCHAR) END"
    stamp = (
        f"try_strptime(lpad({field('YEAR')}, 4, '0') || '-' || lpad({month}, 2, '0') || '-' || "
        f"lpad({field('DAY_OF_MONTH')}, 2, '0') || ' ' || lpad({field('HOUR_OF_DAY')}, 2, '0') || ':' || "
        f"lpad({field('MINUTE')}, 2, '0') || ':' || lpad({field('SECOND')}, 2, '0'), '%Y-%m-%d %H:%M:%S')"
    )
    return f"CASE WHEN regexp_extract({cal}, 'ZoneInfo\\[id=\"([^\"]*)\"', 1) = 'Etc/UTC' THEN {stamp} END"


def _twitter_time(expr: str) -> str:
    return f"timezone('UTC', try_strptime({expr}, '%a %b %d %H:%M:%S %z %Y'))"


_PARSED = f"""
found AS (
  SELECT tweet_id, payload,
         CASE WHEN starts_with(payload, '{{"') THEN 'json' ELSE 'dump' END AS payload_form
  FROM final_lookups WHERE outcome = 'found'
),
found_dump AS (
  SELECT tweet_id, payload,
         regexp_replace(regexp_replace(payload, '(^\\{{|, )retweeted_status={_OBJ}', '\\1retweeted_status=#'),
                        '(^\\{{|, )user={_OBJ}', '\\1user=#') AS o,
         CASE WHEN regexp_matches(regexp_replace(payload, '(^\\{{|, )retweeted_status={_OBJ}', '\\1retweeted_status=#'),
                                  '(?:^\\{{|, )user=({_OBJ})')
              THEN regexp_extract(regexp_replace(payload, '(^\\{{|, )retweeted_status={_OBJ}', '\\1retweeted_status=#'),
                                  '(?:^\\{{|, )user=({_OBJ})', 1) END AS u
  FROM found WHERE payload_form = 'dump'
),
parsed_full AS (
  SELECT tweet_id, 'json' AS payload_form,
         json_extract_string(payload, '$.lang') AS lang,
         coalesce(json_extract_string(payload, '$.full_text'), json_extract_string(payload, '$.text')) AS text,
         json_extract_string(payload, '$.source') AS source,
         json_extract_string(payload, '$.user.screen_name') AS screen_name,
         TRY_CAST(json_extract(payload, '$.user.id') AS BIGINT) AS user_id,
         {_twitter_time("json_extract_string(payload, '$.created_at')")} AS created_at,
         {_twitter_time("json_extract_string(payload, '$.user.created_at')")} AS user_created_at,
         TRY_CAST(json_extract(payload, '$.user.followers_count') AS BIGINT) AS followers_count,
         TRY_CAST(json_extract(payload, '$.user.friends_count') AS BIGINT) AS friends_count,
         TRY_CAST(json_extract(payload, '$.user.statuses_count') AS BIGINT) AS statuses_count,
         TRY_CAST(json_extract(payload, '$.user.verified') AS BOOLEAN) AS verified
  FROM found WHERE payload_form = 'json'
  UNION ALL
  SELECT tweet_id, 'dump', {_entry('o', 'lang')}, {_entry('o', 'text')}, NULL,
         {_entry('u', 'screen_name')}, TRY_CAST({_entry('u', 'id')} AS BIGINT),
         {_calendar(_entry('o', 'created_at'))}, {_calendar(_entry('u', 'created_at'))},
         NULL, NULL, NULL, NULL
  FROM found_dump
),
parsed AS (
  SELECT *, coalesce(starts_with(text, 'RT'), false) AS is_retweet FROM parsed_full
),
english AS (
  SELECT tweet_id, screen_name, user_id, text, created_at, is_retweet FROM parsed WHERE lang = 'en'
)"""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _key(expr: str) -> str:
    return f"translate({expr}, '{_UPPER}', '{_LOWER}')"


_SCORE_RE = (
    r'(?:^\{|,)\s*"?english"?\s*[:=]\s*'
    r"([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\s*(?:,|\})"
)

_SCORES = f"""
score_rows AS (
  SELECT {_key('screen_name')} AS name_key, requested_at, http_status,
         CASE WHEN http_status = 200 AND regexp_matches(scores, '{_SCORE_RE}')
              THEN TRY_CAST(regexp_extract(scores, '{_SCORE_RE}', 1) AS DOUBLE) END AS english_score
  FROM score_lookups
),
account_scores AS (
  SELECT name_key, max(english_score) AS english_score,
         CAST(count(*) AS BIGINT) AS requests, CAST(count(english_score) AS BIGINT) AS scored_requests
  FROM score_rows GROUP BY name_key
)"""

_SCORED = """
scored AS (
  SELECT t.tweet_id, t.source_file, t.line_no, e.screen_name, e.is_retweet,
         date_trunc('second', e.created_at) AS posted_at, s.english_score AS bot_score
  FROM tweet_ids t
  JOIN english e ON e.tweet_id = t.tweet_id
  LEFT JOIN account_scores s ON s.name_key = translate(e.screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
),
clean AS (
  SELECT tweet_id, source_file, line_no, screen_name, is_retweet, CAST(posted_at AS DATE) AS date, bot_score
  FROM scored
  WHERE screen_name IS NOT NULL AND bot_score IS NOT NULL AND NOT isnan(bot_score)
    AND posted_at IS NOT NULL AND CAST(posted_at AS DATE) >= DATE '2020-01-01'
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


def _pct(part: str, whole: str) -> str:
    return f"round_even(CAST({part} AS DOUBLE) / nullif({whole}, 0) * 100, 2)"


_CHAIN = _with(_TWEET_IDS, _LOOKUP_SUMMARY, _PARSED, _SCORES, _SCORED)

TWEET_IDS_SQL = _with(_TWEET_IDS) + " SELECT * FROM tweet_ids"

REJECTED_ID_LINES_SQL = _with(_REJECTED) + " SELECT * FROM rejected"

TWEET_ID_TIMES_SQL = (
    _with(_TWEET_IDS)
    + """ SELECT tweet_id, epoch_ms(CAST((CAST(tweet_id AS UBIGINT) >> 22) + 1288834974657 AS BIGINT)) AS id_time,
       CAST(epoch_ms(CAST((CAST(tweet_id AS UBIGINT) >> 22) + 1288834974657 AS BIGINT)) AS DATE) AS posted_day
  FROM (SELECT DISTINCT tweet_id FROM tweet_ids)"""
)

SAMPLE_TWEET_IDS_SQL = (
    _with(_TWEET_IDS)
    + """ SELECT tweet_id, source_file, line_no FROM tweet_ids
  WHERE CAST(('0x' || substr(md5('42:' || tweet_id), 1, 8)) AS UBIGINT) < 0.1 * 4294967296"""
)

REPEATED_IDS_SQL = (
    _with(_TWEET_IDS)
    + """ SELECT tweet_id, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       min(source_file) AS first_file
  FROM tweet_ids GROUP BY tweet_id HAVING count(*) >= 2"""
)

_POSTED_DAY = "CAST(epoch_ms(CAST((CAST(tweet_id AS UBIGINT) >> 22) + 1288834974657 AS BIGINT)) AS DATE)"

LATE_ID_LINES_SQL = (
    _with(_TWEET_IDS)
    + f""" SELECT source_file, line_no, tweet_id, {_POSTED_DAY} AS posted_day, file_day,
       CAST(file_day - {_POSTED_DAY} AS INTEGER) AS days_late
  FROM tweet_ids WHERE file_day > {_POSTED_DAY}"""
)

ID_FILE_QUALITY_SQL = (
    _with(_TWEET_IDS, _REJECTED)
    + f""" , files AS (SELECT DISTINCT source_file FROM id_lines)
  SELECT f.source_file,
         CAST(try_strptime(regexp_extract(f.source_file, 'ids-([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '%Y-%m-%d') AS DATE) AS file_day,
         (SELECT CAST(count(*) AS BIGINT) FROM id_lines l WHERE l.source_file = f.source_file) AS lines,
         (SELECT CAST(count(*) AS BIGINT) FROM tweet_ids t WHERE t.source_file = f.source_file) AS valid_lines,
         (SELECT CAST(count(*) AS BIGINT) FROM rejected r WHERE r.source_file = f.source_file) AS rejected_lines,
         (SELECT CAST(count(DISTINCT tweet_id) AS BIGINT) FROM tweet_ids t WHERE t.source_file = f.source_file) AS distinct_ids,
         (SELECT CAST(count(*) - count(DISTINCT tweet_id) AS BIGINT) FROM tweet_ids t WHERE t.source_file = f.source_file) AS repeated_lines,
         (SELECT CAST(count(*) AS BIGINT) FROM tweet_ids t WHERE t.source_file = f.source_file AND {_POSTED_DAY} < t.file_day) AS late_lines
  FROM files f"""
)

FINAL_LOOKUPS_SQL = _with(_LOOKUP_SUMMARY) + " SELECT * FROM final_lookups"

HYDRATED_IDS_SQL = (
    _with(_TWEET_IDS, _LOOKUP_SUMMARY)
    + """ SELECT t.tweet_id, t.source_file, t.line_no, f.outcome, f.http_status
  FROM tweet_ids t LEFT JOIN final_lookups f ON f.tweet_id = t.tweet_id"""
)

PARSED_STATUSES_SQL = (
    _with(_LOOKUP_SUMMARY, _PARSED)
    + """ SELECT tweet_id, payload_form, lang, text, source, screen_name, user_id, created_at,
       user_created_at, is_retweet FROM parsed"""
)

ENGLISH_STATUSES_SQL = _with(_LOOKUP_SUMMARY, _PARSED) + " SELECT * FROM english"

ACCOUNT_SCORES_SQL = _with(_SCORES) + " SELECT * FROM account_scores"

ACCOUNT_SCORE_SPREAD_SQL = (
    _with(_SCORES)
    + """ SELECT name_key, CAST(count(*) AS BIGINT) AS scores, min(english_score) AS min_score,
       max(english_score) AS max_score, max(english_score) - min(english_score) AS spread,
       min(english_score) < 0.43 AND max(english_score) >= 0.43 AS straddles
  FROM score_rows WHERE english_score IS NOT NULL GROUP BY name_key HAVING count(*) >= 2"""
)

PENDING_STATUS_LOOKUPS_SQL = (
    _with(_TWEET_IDS, _LOOKUP_SUMMARY)
    + """ SELECT t.tweet_id, CAST(coalesce(s.attempts, 0) AS BIGINT) AS attempts, s.last_status
  FROM (SELECT DISTINCT tweet_id FROM tweet_ids) t LEFT JOIN lookup_summary s ON s.tweet_id = t.tweet_id
  WHERE s.outcome IS NULL OR s.outcome = 'pending'"""
)

LOOKUP_OUTCOMES_DAILY_SQL = (
    _with(_TWEET_IDS, _LOOKUP_SUMMARY)
    + f""" , j AS (
    SELECT {_POSTED_DAY.replace('tweet_id', 't.tweet_id')} AS posted_day, f.outcome
    FROM (SELECT DISTINCT tweet_id FROM tweet_ids) t LEFT JOIN final_lookups f ON f.tweet_id = t.tweet_id)
  SELECT posted_day, CAST(count(*) AS BIGINT) AS ids,
         CAST(count(*) FILTER (WHERE outcome = 'found') AS BIGINT) AS found,
         CAST(count(*) FILTER (WHERE outcome = 'gone') AS BIGINT) AS gone,
         CAST(count(*) FILTER (WHERE outcome = 'forbidden') AS BIGINT) AS forbidden,
         CAST(count(*) FILTER (WHERE outcome = 'pending') AS BIGINT) AS pending,
         CAST(count(*) FILTER (WHERE outcome IS NULL) AS BIGINT) AS never,
         {_pct("count(*) FILTER (WHERE outcome = 'gone')", "count(*) - count(*) FILTER (WHERE outcome IS NULL)")} AS percent_gone
  FROM j GROUP BY posted_day"""
)

LOOKUP_REQUESTS_DAILY_SQL = """
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS request_day, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE http_status = 200) AS BIGINT) AS found,
       CAST(count(*) FILTER (WHERE http_status = 404) AS BIGINT) AS gone,
       CAST(count(*) FILTER (WHERE http_status = 403) AS BIGINT) AS forbidden,
       CAST(count(*) FILTER (WHERE http_status = 429) AS BIGINT) AS rate_limited,
       CAST(count(*) FILTER (WHERE http_status = 503) AS BIGINT) AS over_capacity,
       CAST(count(*) FILTER (WHERE http_status IS NULL) AS BIGINT) AS no_response
FROM status_lookups GROUP BY 1"""

SCORED_TWEETS_SQL = _CHAIN + " SELECT * FROM scored"

CLEAN_TWEETS_SQL = _CHAIN + " SELECT * FROM clean"

UNSCORED_SHARE_DAILY_SQL = (
    _CHAIN
    + f""" , u AS (
    SELECT CAST(posted_at AS DATE) AS date, CAST(count(*) AS BIGINT) AS rows,
           CAST(count(*) FILTER (WHERE screen_name IS NULL) AS BIGINT) AS no_name,
           CAST(count(*) FILTER (WHERE screen_name IS NOT NULL AND bot_score IS NULL) AS BIGINT) AS no_score
    FROM scored WHERE posted_at IS NOT NULL GROUP BY 1)
  SELECT date, rows, no_name, no_score, rows - no_name - no_score AS usable,
         {_pct("rows - no_name - no_score", "rows")} AS percent_usable FROM u"""
)

_DAILY = """
daily AS (
  SELECT date, CAST(count(*) AS BIGINT) AS tweets,
         CAST(count(*) FILTER (WHERE bot_score >= 0.43) AS BIGINT) AS bot_tweets,
         CAST(count(*) FILTER (WHERE bot_score >= 0.43 AND is_retweet) AS BIGINT) AS bot_retweets
  FROM clean GROUP BY date
)"""

_CHAIN_DAILY = _with(_TWEET_IDS, _LOOKUP_SUMMARY, _PARSED, _SCORES, _SCORED, _DAILY)

DAILY_TWEET_COUNT_SQL = _CHAIN_DAILY + " SELECT date, tweets FROM daily ORDER BY date"

DAILY_BOT_COUNT_SQL = _CHAIN_DAILY + " SELECT date, bot_tweets FROM daily ORDER BY date"

DAILY_BOT_PERCENT_SQL = (
    _CHAIN_DAILY + f" SELECT date, {_pct('bot_tweets', 'tweets')} AS percent_bots FROM daily ORDER BY date"
)

DAILY_BOT_RETWEET_COUNT_SQL = (
    _CHAIN_DAILY + " SELECT date, bot_tweets, bot_retweets FROM daily WHERE bot_tweets > 0 ORDER BY date"
)

DAILY_BOT_RETWEET_PERCENT_SQL = (
    _CHAIN_DAILY
    + f" SELECT date, {_pct('bot_retweets', 'bot_tweets')} AS bot_retweet_pcnt FROM daily WHERE bot_tweets > 0 ORDER BY date"
)

DAILY_BOT_REPORT_SQL = (
    _CHAIN_DAILY
    + f""" SELECT date, {_pct('bot_tweets', 'tweets')} AS percent_bots,
       {_pct('bot_retweets', 'bot_tweets')} AS bot_retweet_pcnt FROM daily ORDER BY date"""
)

DASHBOARD_SERIES_SQL = (
    _CHAIN_DAILY
    + f""" SELECT date, {_pct('bot_tweets', 'tweets')} AS percent_bots,
       {_pct('bot_retweets', 'bot_tweets')} AS bot_retweet_pcnt FROM daily
  WHERE date BETWEEN DATE '2020-04-01' AND DATE '2020-04-30' ORDER BY date"""
)

WEEKLY_BOT_REPORT_SQL = (
    _CHAIN_DAILY
    + f""" , w AS (SELECT CAST(date_trunc('week', date) AS DATE) AS week_start,
                  CAST(sum(tweets) AS BIGINT) AS tweets, CAST(sum(bot_tweets) AS BIGINT) AS bot_tweets,
                  CAST(sum(bot_retweets) AS BIGINT) AS bot_retweets FROM daily GROUP BY 1)
  SELECT week_start, tweets, bot_tweets, bot_retweets, {_pct('bot_tweets', 'tweets')} AS percent_bots,
         {_pct('bot_retweets', 'bot_tweets')} AS bot_retweet_pcnt FROM w ORDER BY week_start"""
)

BOT_REPORT_ROLLUP_SQL = (
    _CHAIN_DAILY
    + f""" , levels AS (
    SELECT 'day' AS level, date AS period_start, tweets, bot_tweets, bot_retweets FROM daily
    UNION ALL
    SELECT 'month', CAST(date_trunc('month', date) AS DATE), CAST(sum(tweets) AS BIGINT),
           CAST(sum(bot_tweets) AS BIGINT), CAST(sum(bot_retweets) AS BIGINT) FROM daily GROUP BY 2
    UNION ALL
    SELECT 'all', NULL, CAST(sum(tweets) AS BIGINT), CAST(sum(bot_tweets) AS BIGINT),
           CAST(sum(bot_retweets) AS BIGINT) FROM daily HAVING count(*) > 0)
  SELECT level, period_start, tweets, bot_tweets, bot_retweets, {_pct('bot_tweets', 'tweets')} AS percent_bots,
         {_pct('bot_retweets', 'bot_tweets')} AS bot_retweet_pcnt FROM levels"""
)

ROLLING_BOT_SHARE_7D_SQL = (
    _CHAIN_DAILY
    + f""" , r AS (SELECT d.date, CAST(sum(p.tweets) AS BIGINT) AS tweets_7d, CAST(sum(p.bot_tweets) AS BIGINT) AS bot_tweets_7d
             FROM daily d JOIN daily p ON p.date BETWEEN d.date - 6 AND d.date GROUP BY d.date)
  SELECT date, tweets_7d, bot_tweets_7d, {_pct('bot_tweets_7d', 'tweets_7d')} AS percent_bots_7d FROM r"""
)

DAILY_BOT_SHARE_CHANGE_SQL = (
    _CHAIN_DAILY
    + f""" , rep AS (SELECT date, {_pct('bot_tweets', 'tweets')} AS percent_bots FROM daily)
  SELECT date, percent_bots, lag(date) OVER (ORDER BY date) AS previous_date,
         round_even(percent_bots - lag(percent_bots) OVER (ORDER BY date), 2) AS change FROM rep"""
)

BOT_THRESHOLD_SWEEP_SQL = (
    _CHAIN
    + f""" , th AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.43, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS threshold),
  s AS (SELECT threshold, (SELECT CAST(count(*) AS BIGINT) FROM clean) AS tweets,
               (SELECT CAST(count(*) AS BIGINT) FROM clean WHERE bot_score >= threshold) AS bot_tweets,
               (SELECT CAST(count(*) AS BIGINT) FROM clean WHERE bot_score >= threshold AND is_retweet) AS bot_retweets
        FROM th)
  SELECT threshold, tweets, bot_tweets, bot_retweets, {_pct('bot_tweets', 'tweets')} AS percent_bots FROM s"""
)

BOT_VS_HUMAN_RETWEET_SHARE_SQL = (
    _CHAIN
    + f""" SELECT date,
       {_pct('count(*) FILTER (WHERE bot_score >= 0.43 AND is_retweet)', 'count(*) FILTER (WHERE bot_score >= 0.43)')} AS bot_retweet_pcnt,
       {_pct('count(*) FILTER (WHERE bot_score < 0.43 AND is_retweet)', 'count(*) FILTER (WHERE bot_score < 0.43)')} AS human_retweet_pcnt
  FROM clean GROUP BY date ORDER BY date"""
)

BOT_SHARE_BY_RETWEET_FLAG_SQL = (
    _CHAIN
    + f""" SELECT is_retweet, CAST(count(*) AS BIGINT) AS tweets,
       CAST(count(*) FILTER (WHERE bot_score >= 0.43) AS BIGINT) AS bot_tweets,
       {_pct('count(*) FILTER (WHERE bot_score >= 0.43)', 'count(*)')} AS percent_bots
  FROM clean GROUP BY is_retweet"""
)

SAMPLED_DAILY_BOT_REPORT_SQL = (
    _CHAIN
    + f""" , sampled AS (SELECT * FROM clean
    WHERE CAST(('0x' || substr(md5('42:' || tweet_id), 1, 8)) AS UBIGINT) < 0.1 * 4294967296),
  d AS (SELECT date, count(*) AS n, count(*) FILTER (WHERE bot_score >= 0.43) AS b,
               count(*) FILTER (WHERE bot_score >= 0.43 AND is_retweet) AS r FROM sampled GROUP BY date)
  SELECT date, {_pct('b', 'n')} AS percent_bots, {_pct('r', 'b')} AS bot_retweet_pcnt FROM d ORDER BY date"""
)

REPORT_FROM_LOOKUPS_SQL = DAILY_BOT_REPORT_SQL

INGEST_SCORED_TWEETS_SQL = (
    _CHAIN
    + """ SELECT tweet_id, screen_name, CASE WHEN is_retweet THEN 'RT' ELSE '' END AS retweet,
       posted_at AS date, CAST(bot_score AS FLOAT) AS score FROM scored"""
)

RESUME_INGEST_AFTER_STOP_SQL = (
    _CHAIN
    + """ SELECT source_file, line_no, tweet_id, screen_name, CASE WHEN is_retweet THEN 'RT' ELSE '' END AS retweet,
       posted_at AS date, CAST(bot_score AS FLOAT) AS score FROM scored"""
)

# ------------------------------------------------------------------ old store export

_EXPORT_CHECKED = r"""
export_split AS (
  SELECT source_file, line_no, line, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM export_lines WHERE line_no > 1
),
export_typed AS (
  SELECT source_file, line_no, line, len(f) AS n,
         CASE WHEN f[1] IN ('', '\N') THEN NULL ELSE f[1] END AS tweet_id,
         CASE WHEN f[2] IN ('', '\N') THEN NULL ELSE f[2] END AS screen_name,
         CASE WHEN f[3] IN ('', '\N') THEN NULL ELSE f[3] END AS retweet,
         CASE WHEN f[4] IN ('', '\N') THEN NULL ELSE f[4] END AS date_text,
         CASE WHEN f[5] IN ('', '\N') THEN NULL ELSE f[5] END AS score_text
  FROM export_split
),
export_parsed AS (
  SELECT *,
         CAST(coalesce(try_strptime(date_text, '%Y-%m-%d %H:%M:%S'), try_strptime(date_text, '%Y-%m-%d')) AS DATE) AS day,
         CASE WHEN regexp_full_match(score_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(score_text AS DOUBLE) END AS score
  FROM export_typed
),
export_checked AS (
  SELECT *,
         CASE WHEN n <> 5 THEN 'field_count'
              WHEN screen_name IS NULL THEN 'no_name'
              WHEN date_text IS NULL THEN 'no_date'
              WHEN day IS NULL THEN 'bad_date'
              WHEN day < DATE '2020-01-01' THEN 'before_2020'
              WHEN score_text IS NULL OR lower(score_text) = 'nan' THEN 'no_score'
              WHEN score IS NULL OR isnan(score) THEN 'bad_score' END AS reason
  FROM export_parsed
),
clean_export AS (
  SELECT source_file, line_no, tweet_id, screen_name, retweet IS NOT NULL AS is_retweet,
         CAST(day + INTERVAL 1 MONTH AS DATE) AS date, score AS bot_score
  FROM export_checked WHERE reason IS NULL
)"""

CLEAN_EXPORT_SQL = _with(_EXPORT_CHECKED) + " SELECT * FROM clean_export"

EXPORT_REJECTIONS_SQL = (
    _with(_EXPORT_CHECKED) + " SELECT source_file, line_no, line, reason FROM export_checked WHERE reason IS NOT NULL"
)

REPORT_FROM_EXPORT_SQL = (
    _with(_EXPORT_CHECKED)
    + f""" , d AS (SELECT date, count(*) AS n, count(*) FILTER (WHERE bot_score >= 0.43) AS b,
                  count(*) FILTER (WHERE bot_score >= 0.43 AND is_retweet) AS r FROM clean_export GROUP BY date)
  SELECT date, {_pct('b', 'n')} AS percent_bots, {_pct('r', 'b')} AS bot_retweet_pcnt FROM d ORDER BY date"""
)

_STORE_PICK = """
store_pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id
                                 ORDER BY bot_score DESC NULLS LAST, date DESC NULLS LAST, screen_name ASC NULLS LAST) AS rk
    FROM clean_export WHERE tweet_id IS NOT NULL) WHERE rk = 1
),
run AS (
  SELECT tweet_id, any_value(CAST(posted_at AS DATE)) AS run_date, any_value(screen_name) AS run_name,
         any_value(bot_score) AS run_score
  FROM scored GROUP BY tweet_id
)"""

_EXPORT_AND_CHAIN = _with(_TWEET_IDS, _LOOKUP_SUMMARY, _PARSED, _SCORES, _SCORED, _EXPORT_CHECKED, _STORE_PICK)

EXPORT_RECONCILIATION_SQL = (
    _EXPORT_AND_CHAIN
    + """ SELECT s.tweet_id, s.date AS store_date, s.screen_name AS store_name, s.bot_score AS store_score,
       r.tweet_id IS NOT NULL AS in_run, r.run_date, r.run_name, r.run_score,
       s.date = r.run_date AS date_match, s.screen_name = r.run_name AS name_match,
       s.bot_score - r.run_score AS score_diff
  FROM store_pick s LEFT JOIN run r ON r.tweet_id = s.tweet_id
  UNION ALL
  SELECT NULL, date, screen_name, bot_score, false, NULL, NULL, NULL, NULL, NULL, NULL
  FROM clean_export WHERE tweet_id IS NULL"""
)

UPSERT_SCORED_TWEETS_SQL = (
    _EXPORT_AND_CHAIN
    + """ , upd AS (
    SELECT tweet_id, any_value(screen_name) AS screen_name, any_value(is_retweet) AS is_retweet,
           any_value(CAST(posted_at AS DATE)) AS date, any_value(bot_score) AS bot_score
    FROM scored WHERE screen_name IS NOT NULL AND bot_score IS NOT NULL AND posted_at IS NOT NULL
    GROUP BY tweet_id)
  SELECT tweet_id, screen_name, is_retweet, date, bot_score, 'run' AS origin FROM upd
  UNION ALL
  SELECT tweet_id, screen_name, is_retweet, date, bot_score, 'store' FROM store_pick
  WHERE tweet_id NOT IN (SELECT tweet_id FROM upd)
  UNION ALL
  SELECT tweet_id, screen_name, is_retweet, date, bot_score, 'store' FROM clean_export WHERE tweet_id IS NULL"""
)

# ------------------------------------------------------------------ accounts

_NAME_KEY = "translate(screen_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

ACCOUNT_ACTIVITY_SQL = (
    _CHAIN
    + f""" SELECT {_NAME_KEY} AS name_key, CAST(count(DISTINCT tweet_id) AS BIGINT) AS tweets,
       CAST(count(DISTINCT tweet_id) FILTER (WHERE is_retweet) AS BIGINT) AS retweets,
       CAST(count(DISTINCT CAST(posted_at AS DATE)) AS BIGINT) AS active_days,
       min(posted_at) AS first_posted, max(posted_at) AS last_posted, max(bot_score) AS bot_score,
       max(bot_score) >= 0.43 AS is_bot
  FROM scored WHERE screen_name IS NOT NULL GROUP BY 1"""
)

TOP_BOT_ACCOUNTS_SQL = (
    _CHAIN
    + f""" , per AS (SELECT {_NAME_KEY} AS name_key, CAST(count(*) AS BIGINT) AS tweets,
                    CAST(count(*) FILTER (WHERE is_retweet) AS BIGINT) AS retweets,
                    CAST(count(DISTINCT date) AS BIGINT) AS active_days, max(bot_score) AS bot_score
             FROM clean WHERE bot_score >= 0.43 GROUP BY 1)
  SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY tweets DESC, name_key) AS INTEGER) AS rank,
                        name_key, tweets, retweets, active_days, bot_score FROM per) WHERE rank <= 20"""
)

DAILY_DISTINCT_BOT_ACCOUNTS_SQL = (
    _CHAIN
    + f""" , d AS (SELECT date, count(DISTINCT {_NAME_KEY}) AS accounts,
                  count(DISTINCT {_NAME_KEY}) FILTER (WHERE bot_score >= 0.43) AS bot_accounts FROM clean GROUP BY date)
  SELECT date, CAST(accounts AS BIGINT) AS accounts, CAST(bot_accounts AS BIGINT) AS bot_accounts,
         {_pct('bot_accounts', 'accounts')} AS percent_bot_accounts FROM d"""
)

NEW_BOT_ACCOUNTS_DAILY_SQL = (
    _CHAIN
    + f""" , per AS (SELECT date, {_NAME_KEY} AS name_key, max(bot_score >= 0.43) AS bot FROM clean GROUP BY 1, 2),
  firsts AS (SELECT name_key, min(date) AS date, max(bot) AS bot FROM per GROUP BY 1),
  n AS (SELECT date, count(*) AS new_accounts, count(*) FILTER (WHERE bot) AS new_bot_accounts FROM firsts GROUP BY 1),
  a AS (SELECT date, count(*) AS accounts FROM per GROUP BY 1),
  j AS (SELECT a.date, a.accounts, coalesce(n.new_accounts, 0) AS new_accounts,
               coalesce(n.new_bot_accounts, 0) AS new_bot_accounts FROM a LEFT JOIN n USING (date))
  SELECT date, CAST(accounts AS BIGINT) AS accounts, CAST(new_accounts AS BIGINT) AS new_accounts,
         CAST(new_bot_accounts AS BIGINT) AS new_bot_accounts,
         CAST(sum(new_accounts) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total_accounts,
         CAST(sum(new_bot_accounts) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total_bot_accounts,
         {_pct('new_bot_accounts', 'new_accounts')} AS percent_bots_among_new FROM j"""
)

HOT_ACCOUNT_SHARE_SQL = (
    _CHAIN
    + f""" , per AS (SELECT date, {_NAME_KEY} AS name_key, count(*) AS n FROM clean GROUP BY 1, 2),
  r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY n DESC, name_key) AS rk FROM per),
  d AS (SELECT date, sum(n) AS tweets, max(name_key) FILTER (WHERE rk = 1) AS top_account,
               sum(n) FILTER (WHERE rk = 1) AS top1, sum(n) FILTER (WHERE rk <= 10) AS top10 FROM r GROUP BY date)
  SELECT date, CAST(tweets AS BIGINT) AS tweets, top_account, {_pct('top1', 'tweets')} AS top_share,
         {_pct('top10', 'tweets')} AS top10_share FROM d"""
)

ACCOUNT_BURSTS_SQL = (
    _CHAIN
    + f""" , t AS (SELECT DISTINCT {_NAME_KEY} AS name_key, tweet_id, posted_at FROM scored
             WHERE screen_name IS NOT NULL AND posted_at IS NOT NULL),
  g AS (SELECT *, CASE WHEN lag(posted_at) OVER w IS NULL
                         OR epoch(posted_at) - epoch(lag(posted_at) OVER w) > 60 THEN 1 ELSE 0 END AS s
        FROM t WINDOW w AS (PARTITION BY name_key ORDER BY posted_at, tweet_id)),
  b AS (SELECT *, sum(s) OVER (PARTITION BY name_key ORDER BY posted_at, tweet_id ROWS UNBOUNDED PRECEDING) AS burst FROM g),
  bursts AS (SELECT name_key, min(posted_at) AS burst_start, max(posted_at) AS burst_end, CAST(count(*) AS BIGINT) AS tweets
             FROM b GROUP BY name_key, burst HAVING count(*) >= 5)
  SELECT b.name_key, burst_start, burst_end, tweets, s.english_score AS bot_score
  FROM bursts b LEFT JOIN account_scores s ON s.name_key = b.name_key"""
)

_PARSED_CHAIN = _with(_LOOKUP_SUMMARY, _PARSED, _SCORES)

ACCOUNT_PROFILES_LATEST_SQL = (
    _PARSED_CHAIN
    + """ SELECT user_id, screen_name, followers_count, friends_count, statuses_count, verified, created_at AS last_tweet_at
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, CAST(tweet_id AS HUGEINT) DESC) AS rk
        FROM parsed WHERE payload_form = 'json' AND user_id IS NOT NULL AND created_at IS NOT NULL) WHERE rk = 1"""
)

SCREEN_NAME_HISTORY_SQL = (
    _PARSED_CHAIN
    + """ , rows AS (SELECT * FROM parsed WHERE user_id IS NOT NULL AND screen_name IS NOT NULL AND created_at IS NOT NULL),
  pairs AS (SELECT user_id, screen_name, CAST(count(DISTINCT tweet_id) AS BIGINT) AS tweets,
                   min(created_at) AS first_seen, max(created_at) AS last_seen FROM rows GROUP BY 1, 2)
  SELECT p.*, (SELECT CAST(count(DISTINCT r.screen_name) AS BIGINT) FROM rows r WHERE r.user_id = p.user_id) AS names_used
  FROM pairs p"""
)

BOT_SHARE_BY_ACCOUNT_AGE_SQL = (
    _PARSED_CHAIN
    + f""" , acc AS (SELECT {_NAME_KEY} AS name_key, min(user_created_at) AS created FROM parsed
             WHERE lang = 'en' AND user_created_at IS NOT NULL GROUP BY 1),
  j AS (SELECT CAST(year(a.created) AS INTEGER) AS created_year, s.english_score FROM acc a
        JOIN account_scores s ON s.name_key = a.name_key WHERE s.english_score IS NOT NULL)
  SELECT created_year, CAST(count(*) AS BIGINT) AS accounts,
         CAST(count(*) FILTER (WHERE english_score >= 0.43) AS BIGINT) AS bot_accounts,
         {_pct('count(*) FILTER (WHERE english_score >= 0.43)', 'count(*)')} AS percent_bot_accounts
  FROM j GROUP BY 1"""
)

SCORE_HISTOGRAM_SQL = (
    _with(_SCORES)
    + """ , b AS (SELECT CAST(least(floor(english_score * 20), 19) AS INTEGER) AS bin FROM account_scores
           WHERE english_score IS NOT NULL AND english_score BETWEEN 0 AND 1)
  SELECT CAST(i AS INTEGER) AS bin, i / 20.0 AS lower, (i + 1) / 20.0 AS upper,
         (SELECT CAST(count(*) AS BIGINT) FROM b WHERE b.bin = i) AS accounts
  FROM range(20) t(i) ORDER BY 1"""
)

HOURLY_ACTIVITY_BY_CLASS_SQL = (
    _CHAIN
    + f""" , per AS (SELECT CASE WHEN bot_score >= 0.43 THEN 'bot' ELSE 'human' END AS class,
                    CAST(hour(posted_at) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS tweets
             FROM scored WHERE bot_score IS NOT NULL AND posted_at IS NOT NULL GROUP BY 1, 2)
  SELECT class, hour, tweets, {_pct('tweets', 'sum(tweets) OVER (PARTITION BY class)')} AS percent_of_class FROM per"""
)

LANGUAGE_MIX_DAILY_SQL = (
    _PARSED_CHAIN
    + f""" , per AS (SELECT CAST(created_at AS DATE) AS date, lang, CAST(count(*) AS BIGINT) AS tweets FROM parsed
             WHERE created_at IS NOT NULL AND lang IS NOT NULL GROUP BY 1, 2)
  SELECT date, lang, tweets, {_pct('tweets', 'sum(tweets) OVER (PARTITION BY date)')} AS percent FROM per"""
)

BOT_SHARE_BY_SOURCE_CLIENT_SQL = (
    _PARSED_CHAIN
    + f""" , j AS (SELECT p.tweet_id, p.source, s.english_score FROM parsed p
             LEFT JOIN account_scores s ON s.name_key = {_NAME_KEY.replace('screen_name', 'p.screen_name')}
             WHERE p.lang = 'en' AND p.source IS NOT NULL)
  SELECT source, CAST(count(DISTINCT tweet_id) AS BIGINT) AS tweets,
         CAST(count(DISTINCT tweet_id) FILTER (WHERE english_score IS NOT NULL) AS BIGINT) AS scored,
         CAST(count(DISTINCT tweet_id) FILTER (WHERE english_score >= 0.43) AS BIGINT) AS bot_tweets,
         {_pct('count(DISTINCT tweet_id) FILTER (WHERE english_score >= 0.43)', 'count(DISTINCT tweet_id) FILTER (WHERE english_score IS NOT NULL)')} AS percent_bots
  FROM j GROUP BY source"""
)

_ENGLISH_SCORED = f"""
english_scored AS (
  SELECT DISTINCT ON (e.tweet_id) e.tweet_id, e.text, s.name_key, s.english_score
  FROM english e JOIN account_scores s ON s.name_key = {_NAME_KEY.replace('screen_name', 'e.screen_name')}
  WHERE s.english_score IS NOT NULL
)"""

TOP_HASHTAGS_BY_CLASS_SQL = (
    _with(_LOOKUP_SUMMARY, _PARSED, _SCORES, _ENGLISH_SCORED)
    + """ , tags AS (SELECT CASE WHEN english_score >= 0.43 THEN 'bot' ELSE 'human' END AS class, tweet_id,
                     unnest(list_distinct(list_transform(regexp_extract_all(text, '#([A-Za-z0-9_]+)', 1), lambda x: lower(x)))) AS hashtag
              FROM english_scored),
  per AS (SELECT class, hashtag, CAST(count(*) AS BIGINT) AS tweets FROM tags GROUP BY 1, 2)
  SELECT class, rank, hashtag, tweets FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY class ORDER BY tweets DESC, hashtag) AS INTEGER) AS rank FROM per)
  WHERE rank <= 10"""
)

TOP_RETWEETED_SOURCES_BY_BOTS_SQL = (
    _with(_LOOKUP_SUMMARY, _PARSED, _SCORES, _ENGLISH_SCORED)
    + """ , src AS (SELECT tweet_id, name_key, lower(regexp_extract(text, '^RT @([A-Za-z0-9_]{1,15}):', 1)) AS source_key
             FROM english_scored WHERE english_score >= 0.43 AND regexp_matches(text, '^RT @([A-Za-z0-9_]{1,15}):')),
  per AS (SELECT source_key, CAST(count(*) AS BIGINT) AS retweets, CAST(count(DISTINCT name_key) AS BIGINT) AS bot_accounts
          FROM src GROUP BY 1)
  SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY retweets DESC, source_key) AS INTEGER) AS rank,
                        source_key, retweets, bot_accounts FROM per) WHERE rank <= 20"""
)

PENDING_SCORE_LOOKUPS_SQL = (
    _CHAIN
    + f""" , u AS (SELECT {_NAME_KEY} AS name_key, CAST(count(*) AS BIGINT) AS tweets FROM scored
           WHERE screen_name IS NOT NULL AND bot_score IS NULL GROUP BY 1)
  SELECT u.name_key, u.tweets, (SELECT CAST(count(*) AS BIGINT) FROM score_rows r WHERE r.name_key = u.name_key) AS requests
  FROM u"""
)

COORDINATED_RETWEET_CLUSTERS_SQL = (
    _with(_LOOKUP_SUMMARY, _PARSED)
    + f""" , e AS (SELECT DISTINCT {_NAME_KEY} AS name_key,
                  lower(regexp_extract(text, '^RT @([A-Za-z0-9_]{{1,15}}):', 1)) || '|' ||
                  CAST(CAST(floor(epoch(created_at) / 60) AS BIGINT) AS VARCHAR) AS grp
           FROM english WHERE screen_name IS NOT NULL AND created_at IS NOT NULL
             AND regexp_matches(text, '^RT @([A-Za-z0-9_]{{1,15}}):')),
  g AS (SELECT grp FROM e GROUP BY grp HAVING count(*) >= 2),
  pairs AS (SELECT a.name_key AS a, b.name_key AS b FROM e a JOIN e b ON a.grp = b.grp WHERE a.grp IN (SELECT grp FROM g)),
  cc AS (SELECT a AS node, min(b) AS label FROM pairs GROUP BY a)
  SELECT node AS name_key, label AS cluster, CAST(count(*) OVER (PARTITION BY label) AS BIGINT) AS cluster_size
  FROM (SELECT node, min(label) AS label FROM (
          WITH RECURSIVE reach(node, other) AS (
            SELECT a, b FROM pairs
            UNION
            SELECT r.node, p.b FROM reach r JOIN pairs p ON p.a = r.other)
          SELECT node, other AS label FROM reach) GROUP BY node)"""
)

# ------------------------------------------------------------------ streams (final state equals the batch result)

STREAM_INGEST_ID_FILES_SQL = TWEET_IDS_SQL

STREAM_SCORE_UPSERTS_SQL = ACCOUNT_SCORES_SQL

STREAM_DAILY_BOT_REPORT_SQL = DAILY_BOT_REPORT_SQL

STREAM_LOOKUP_MONITOR_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTE, timezone('UTC', requested_at)) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, timezone('UTC', requested_at)) + INTERVAL 10 MINUTE AS window_end,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE http_status = 200) AS BIGINT) AS found,
       CAST(count(*) FILTER (WHERE http_status = 404) AS BIGINT) AS gone,
       CAST(count(*) FILTER (WHERE http_status = 403) AS BIGINT) AS forbidden,
       CAST(count(*) FILTER (WHERE http_status = 429) AS BIGINT) AS rate_limited,
       CAST(count(*) FILTER (WHERE http_status = 503) AS BIGINT) AS over_capacity,
       CAST(count(*) FILTER (WHERE http_status IS NULL) AS BIGINT) AS no_response
FROM status_lookups GROUP BY 1, 2"""

# Each tweet's earliest found answer stands in for its final one.
_FIRST_FOUND = """
final_lookups AS (
  SELECT tweet_id, 'found' AS outcome, payload, timezone('UTC', requested_at) AS requested_at
  FROM status_lookups WHERE http_status = 200 AND payload IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY requested_at) = 1
)"""

STREAM_HOURLY_BOT_SHARE_WATERMARKED_SQL = (
    _with(_FIRST_FOUND, _PARSED, _SCORES)
    + f""", counted AS (
  SELECT date_trunc('hour', e.created_at) AS hour_start, s.english_score >= 0.43 AS bot,
         f.requested_at >= date_trunc('hour', e.created_at) + INTERVAL 1 HOUR + INTERVAL 120 DAY AS late
  FROM english e JOIN final_lookups f ON f.tweet_id = e.tweet_id
  JOIN account_scores s ON s.name_key = {_key('e.screen_name')}
  WHERE e.created_at IS NOT NULL AND s.english_score IS NOT NULL
), hours AS (
  SELECT hour_start, count(*) FILTER (NOT late) AS tweets, count(*) FILTER (NOT late AND bot) AS bot_tweets,
         count(*) FILTER (late) AS late_tweets
  FROM counted GROUP BY hour_start
)
SELECT hour_start, tweets, bot_tweets,
       round_even(CAST(bot_tweets AS DOUBLE) / nullif(tweets, 0) * 100, 2) AS percent_bots,
       late_tweets,
       hour_start + INTERVAL 1 HOUR + INTERVAL 120 DAY <= (SELECT max(timezone('UTC', requested_at)) FROM status_lookups) AS closed
FROM hours ORDER BY hour_start"""
)

# ------------------------------------------------------------------ registry, samples, scores by time, hashtags

BOT_ACCOUNT_REGISTRY_SQL = (
    _with(_LOOKUP_SUMMARY, _PARSED, _SCORES)
    + f""" , t AS (SELECT tweet_id, screen_name, user_id, created_at, user_created_at, is_retweet, {_NAME_KEY} AS name_key
             FROM parsed WHERE lang = 'en' AND user_id IS NOT NULL),
  scored_users AS (SELECT t.user_id, max(s.english_score) AS bot_score
                   FROM t JOIN account_scores s ON s.name_key = t.name_key GROUP BY 1),
  latest AS (SELECT user_id, screen_name FROM (
      SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, tweet_id DESC) AS rk
      FROM t WHERE screen_name IS NOT NULL) WHERE rk = 1),
  activity AS (SELECT user_id, min(user_created_at) AS account_created_at, CAST(count(*) AS BIGINT) AS tweets,
                      CAST(count(*) FILTER (WHERE is_retweet) AS BIGINT) AS retweets,
                      min(created_at) AS first_seen, max(created_at) AS last_seen
               FROM t GROUP BY 1)
  SELECT a.user_id, l.screen_name,
         coalesce((SELECT list(DISTINCT o.screen_name ORDER BY o.screen_name) FROM t o
                   WHERE o.user_id = a.user_id AND o.screen_name <> l.screen_name), []) AS other_names,
         u.bot_score, a.account_created_at, a.tweets, a.retweets, a.first_seen, a.last_seen
  FROM activity a JOIN scored_users u USING (user_id) JOIN latest l USING (user_id)
  WHERE u.bot_score >= 0.43"""
)

SCORES_AT_LOOKUP_SQL = (
    _with(_LOOKUP_SUMMARY, _PARSED, _SCORES)
    + f""" , t AS (SELECT e.tweet_id, {_NAME_KEY} AS name_key, f.requested_at AS looked_up_at
             FROM english e JOIN final_lookups f USING (tweet_id) WHERE e.screen_name IS NOT NULL),
  s AS (SELECT name_key, timezone('UTC', requested_at) AS scored_at, english_score FROM score_rows WHERE english_score IS NOT NULL)
  SELECT tweet_id, name_key, looked_up_at, english_score AS bot_score, scored_at FROM (
    SELECT t.*, s.english_score, s.scored_at,
           row_number() OVER (PARTITION BY t.tweet_id
             ORDER BY abs(epoch_us(s.scored_at) - epoch_us(t.looked_up_at)), s.scored_at, s.english_score DESC) AS rk
    FROM t LEFT JOIN s USING (name_key)) WHERE rk = 1"""
)

_DAY = "CAST(epoch_ms(CAST((CAST(tweet_id AS UBIGINT) >> 22) + 1288834974657 AS BIGINT)) AS DATE)"

NEXT_LOOKUP_BATCH_SQL = (
    _with(_TWEET_IDS, _LOOKUP_SUMMARY)
    + f""" , listed AS (SELECT tweet_id, {_DAY} AS posted_day, outcome
                  FROM (SELECT DISTINCT tweet_id FROM tweet_ids) LEFT JOIN final_lookups USING (tweet_id)),
  done AS (SELECT posted_day, count(*) FILTER (WHERE outcome = 'found') AS found FROM listed GROUP BY 1),
  levels AS (SELECT tweet_id, posted_day, found + row_number() OVER (PARTITION BY posted_day ORDER BY md5('42:' || tweet_id)) AS level
             FROM listed JOIN done USING (posted_day) WHERE outcome IS NULL OR outcome = 'pending')
  SELECT CAST(row_number() OVER (ORDER BY level, posted_day) AS BIGINT) AS batch_no, tweet_id, posted_day, CAST(level AS BIGINT) AS level
  FROM levels QUALIFY batch_no <= 900"""
)


def _wilson(part: str, whole: str, sign: str) -> str:
    """One end of the 95% Wilson score interval of a share, in percent."""
    p, n = f"({part} / CAST({whole} AS DOUBLE))", f"nullif({whole}, 0)"
    z = "1.96"
    root = f"{z} * sqrt({p} * (1 - {p}) / {n} + {z} * {z} / (4.0 * {n} * {n}))"
    return f"round_even(({p} + {z} * {z} / (2.0 * {n}) {sign} {root}) / (1 + {z} * {z} / {n}) * 100, 2)"


FIXED_SAMPLE_DAILY_REPORT_SQL = (
    _CHAIN
    + f""" , drawn AS (SELECT tweet_id, {_DAY} AS posted_day FROM (SELECT DISTINCT tweet_id FROM tweet_ids)
                QUALIFY row_number() OVER (PARTITION BY posted_day ORDER BY md5('42:' || tweet_id)) <= 100),
  c AS (SELECT tweet_id, any_value(bot_score) >= 0.43 AS bot, any_value(is_retweet) AS rt FROM clean GROUP BY 1),
  d AS (SELECT posted_day, count(*) AS sampled, count(c.tweet_id) AS n, count(*) FILTER (WHERE bot) AS b, count(*) FILTER (WHERE bot AND rt) AS r
        FROM drawn LEFT JOIN c USING (tweet_id) GROUP BY 1)
  SELECT posted_day, CAST(sampled AS BIGINT) AS sampled, CAST(n AS BIGINT) AS tweets,
         {_pct('b', 'n')} AS percent_bots, {_wilson('b', 'n', '-')} AS bots_low, {_wilson('b', 'n', '+')} AS bots_high,
         {_pct('r', 'b')} AS bot_retweet_pcnt, {_wilson('r', 'b', '-')} AS retweets_low, {_wilson('r', 'b', '+')} AS retweets_high
  FROM d"""
)

HASHTAG_UPTAKE_SQL = (
    _with(_LOOKUP_SUMMARY, _PARSED, _SCORES, _ENGLISH_SCORED)
    + """ , tags AS (
    SELECT es.english_score >= 0.43 AS bot, e.created_at,
           unnest(list_distinct(list_transform(regexp_extract_all(es.text, '#([A-Za-z0-9_]+)', 1), lambda x: lower(x)))) AS hashtag
    FROM english_scored es JOIN english e USING (tweet_id) WHERE e.created_at IS NOT NULL),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY hashtag, bot ORDER BY created_at) AS rk, count(*) OVER (PARTITION BY hashtag, bot) AS n FROM tags),
  per AS (SELECT hashtag, bot, count(*) AS n, min(created_at) AS first_at, min(created_at) FILTER (WHERE 2 * rk >= n) AS half_at FROM ranked GROUP BY 1, 2)
  SELECT hashtag, CAST(coalesce(max(n) FILTER (WHERE bot), 0) AS BIGINT) AS bot_tweets, CAST(coalesce(max(n) FILTER (WHERE NOT bot), 0) AS BIGINT) AS human_tweets,
         max(first_at) FILTER (WHERE bot) AS bot_first_at, max(first_at) FILTER (WHERE NOT bot) AS human_first_at,
         max(half_at) FILTER (WHERE bot) AS bot_half_at, max(half_at) FILTER (WHERE NOT bot) AS human_half_at,
         (epoch_us(max(half_at) FILTER (WHERE NOT bot)) - epoch_us(max(half_at) FILTER (WHERE bot))) / 3.6e9 AS lead_hours
  FROM per GROUP BY hashtag"""
)

MENDED_STORE_SQL = (
    _with(_LOOKUP_SUMMARY, _PARSED, _SCORES, _EXPORT_CHECKED)
    + f""" , l AS (SELECT trim(f[1], {_WS}) AS tweet_id, t.screen_name, t.retweet IS NOT NULL AS is_retweet,
                   CASE WHEN NOT isnan(score) THEN score END AS bot_score, {_key('t.screen_name')} AS name_key
            FROM export_split s JOIN export_parsed t USING (source_file, line_no, line)
            WHERE regexp_full_match(trim(f[1], {_WS}), '[1-9][0-9]{{18}}')),
  kept AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY tweet_id
             ORDER BY bot_score DESC NULLS LAST, screen_name NULLS LAST, is_retweet DESC) = 1),
  again AS (SELECT tweet_id, screen_name, is_retweet, {_NAME_KEY} AS name_key FROM parsed WHERE screen_name IS NOT NULL)
  SELECT k.tweet_id, CASE WHEN a.tweet_id IS NULL THEN k.screen_name ELSE a.screen_name END AS screen_name,
         CASE WHEN a.tweet_id IS NULL THEN k.is_retweet ELSE a.is_retweet END AS is_retweet,
         CAST(epoch_ms(CAST((CAST(k.tweet_id AS UBIGINT) >> 22) + 1288834974657 AS BIGINT)) AS DATE) AS date,
         CASE WHEN a.tweet_id IS NULL THEN k.bot_score
              ELSE coalesce(s.english_score, (SELECT max(bot_score) FROM l WHERE l.tweet_id = k.tweet_id AND l.name_key = a.name_key)) END AS bot_score,
         CASE WHEN a.tweet_id IS NULL THEN 'store' ELSE 'lookup' END AS origin
  FROM kept k LEFT JOIN again a USING (tweet_id) LEFT JOIN account_scores s ON s.name_key = a.name_key"""
)
