"""Hand-worked cases for the column functions: payloads, calendars, scores, IDs, rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from botlens.functions import common, ids, payloads
from botlens.operators import lookups

# Payloads below are made up for the test, in the two layouts the lookups use.
JSON_TWEET = (
    '{"id_str": "1234000000000000001", "lang": "en", "full_text": "RT @src: hello", '
    '"created_at": "Tue Mar 31 07:08:09 +0000 2020", "source": "QueueBird", '
    '"user": {"id": 7, "screen_name": "user_7", "created_at": "Mon Jan 02 03:04:05 +0200 2012"}}'
)
CAL = (
    'java.util.GregorianCalendar[time=?,zone=sun.util.calendar.ZoneInfo[id="{zone}",offset=0],'
    "YEAR={y},MONTH={m},WEEK_OF_YEAR=?,WEEK_OF_MONTH=?,DAY_OF_MONTH={d},HOUR=7,HOUR_OF_DAY=7,"
    "MINUTE=8,SECOND=9,MILLISECOND=0,ZONE_OFFSET=?,DST_OFFSET=?]"
)
DUMP_TWEET = (
    "{retweeted_status={text=inner text, user={screen_name=inner_name}}, text=RT @src: hello, world, "
    "created_at=" + CAL.format(zone="Etc/UTC", y=2020, m=2, d=31) + ", "
    "user={id=7, screen_name=user_7, created_at=" + CAL.format(zone="Etc/UTC", y=2012, m=0, d=2) + "}, lang=en}"
)


def _parse(spark, payloads_):
    rows = [(f"{i}", "found", p) for i, p in enumerate(payloads_)]
    finals = spark.createDataFrame(rows, "tweet_id string, outcome string, payload string")
    return {r.tweet_id: r for r in lookups.parse_statuses(finals).collect()}


def test_json_and_dump_parse_to_the_same_fields(spark):
    got = _parse(spark, [JSON_TWEET, DUMP_TWEET])
    j, d = got["0"], got["1"]
    assert (j.payload_form, d.payload_form) == ("json", "dump")
    for r in (j, d):
        assert r.screen_name == "user_7"
        assert r.user_id == 7
        assert r.lang == "en"
        assert r.is_retweet is True
        assert r.created_at == dt.datetime(2020, 3, 31, 7, 8, 9)
    assert j.text == "RT @src: hello"
    assert d.text == "RT @src: hello, world"  # ', ' not followed by key= stays in the text
    assert j.user_created_at == dt.datetime(2012, 1, 2, 1, 4, 5)  # +0200 converted to UTC
    assert d.user_created_at == dt.datetime(2012, 1, 2, 7, 8, 9)
    assert j.source == "QueueBird" and d.source is None


@pytest.mark.parametrize(
    "zone,year,month,day,expected",
    [
        ("Etc/UTC", 2020, 0, 31, dt.datetime(2020, 1, 31, 7, 8, 9)),
        ("Etc/UTC", 2020, 3, 31, None),  # 31 April does not exist
        ("Etc/UTC", 2020, 1, 29, dt.datetime(2020, 2, 29, 7, 8, 9)),
        ("America/New_York", 2020, 2, 3, None),
    ],
)
def test_calendar_time(spark, zone, year, month, day, expected):
    cal = CAL.format(zone=zone, y=year, m=month, d=day)
    got = spark.range(1).select(payloads.calendar_time(F.lit(cal)).alias("t")).first().t
    assert got == expected


# Made-up retweeted texts with braces of their own, and an object three levels deep.
@pytest.mark.parametrize(
    "inner",
    [
        "{text=smile :}, lang=fr, created_at=never, user={screen_name=inner_name}}",
        "{user={screen_name=inner_name, name=a }b{}, lang=fr, text=open { brace}",
        "{text=}}, lang=fr}",
        "{text=a, lang=fr, quoted_status={lang=de, user={screen_name=deep, place={id=3, box={id=4}}}, text=b :}}, id=9}",
    ],
)
@pytest.mark.parametrize("turn", range(5))
def test_braces_in_a_retweeted_text_stay_inside_it(spark, inner, turn):
    entries = [
        f"retweeted_status={inner}",
        "text=RT @src: {hello} :}",
        "created_at=" + CAL.format(zone="Etc/UTC", y=2020, m=2, d=31),
        "user={id=7, name=me :}, screen_name=user_7}",
        "lang=en",
    ]
    r = _parse(spark, ["{" + ", ".join(entries[turn:] + entries[:turn]) + "}"])["0"]
    assert (r.screen_name, r.user_id, r.lang, r.is_retweet) == ("user_7", 7, "en", True)
    assert r.text == "RT @src: {hello} :}"
    assert r.created_at == dt.datetime(2020, 3, 31, 7, 8, 9)


def test_calendar_with_corrupt_month_gives_null(spark):
    # Made-up corrupt calendars: an empty month and one too long for an int.
    cals = [CAL.format(zone="Etc/UTC", y=2020, m=m, d=3) for m in ("", "99999999999")]
    got = [r.t for r in spark.createDataFrame([(c,) for c in cals], "c string").select(
        payloads.calendar_time(F.col("c")).alias("t")).collect()]
    assert got == [None, None]


def test_dump_entry_absent_and_empty(spark):
    row = spark.range(1).select(
        payloads.dump_entry(F.lit("{text=, lang=en}"), "text").alias("empty"),
        payloads.dump_entry(F.lit("{lang=en}"), "text").alias("absent"),
        payloads.dump_entry(F.lit("{context=x, text=a, lang=en}"), "text").alias("exact_key"),
    ).first()
    assert (row.empty, row.absent, row.exact_key) == ("", None, "a")


@pytest.mark.parametrize(
    "obj",
    [
        "{text=, lang=en}",
        "{lang=en}",
        "{context=x, text=a, lang=en}",
        "{text=a, b, c, lang=en}",
        "{lang=en, text=never closed",
        "{text=first, text=second}",
        "{text=multi\nline, id=1}",
        "{user=#, text=x=y}",
        "",
        None,
    ],
)
def test_marked_entry_matches_dump_entry(spark, obj):
    row = spark.range(1).select(
        payloads.dump_entry(F.lit(obj).cast("string"), "text").alias("two_pass"),
        payloads.unmark(payloads.marked_entry(F.lit(obj).cast("string"), "text")).alias("one_pass"),
    ).first()
    assert row.one_pass == row.two_pass


def test_user_object_of_blanked_retweet(spark):
    dump = "{retweeted_status={text=t, user={screen_name=src}}, user={id=7, screen_name=me}, text=RT x}"
    row = spark.range(1).select(
        payloads.user_object(payloads.blank_retweet(F.lit(dump))).alias("user"),
        payloads.user_object(F.lit("{text=no user}")).alias("none"),
        payloads.dump_user(F.lit("{text=no user}")).alias("null_user"),
    ).first()
    assert (row.user, row.none, row.null_user) == ("{id=7, screen_name=me}", "", None)


@pytest.mark.parametrize(
    "text,expected",
    [("RT @a: x", True), ("RTX launch", True), ("rt hello", False), ("#RT tag", False), (None, False)],
)
def test_retweet_prefix_rule(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(payloads.starts_retweet(F.col("t")).alias("r")).first()
    assert row.r is expected


@pytest.mark.parametrize(
    "scores,expected",
    [
        ('{"english": 0.43, "universal": 0.1}', 0.43),
        ("{universal=0.1, english=0.9}", 0.9),
        ("{english=9.5E-4}", 0.00095),
        ('{"universal": 0.2, "english": 9.5e-04}', 0.00095),
        ("{universal=0.1}", None),
        (None, None),
    ],
)
def test_english_score(spark, scores, expected):
    row = spark.createDataFrame([(scores,)], "s string").select(payloads.english_score("s").alias("v")).first()
    assert row.v == (pytest.approx(expected) if expected is not None else None)


def test_name_key_folds_ascii_only(spark):
    row = spark.range(1).select(common.name_key(F.lit("ÉvaBot_X")).alias("k")).first()
    assert row.k == "Évabot_x"


@pytest.mark.parametrize("part,whole,expected", [(1, 8, 12.5), (1, 3, 33.33), (2, 3, 66.67), (0, 0, None), (5, 5, 100.0)])
def test_percent_rounding(spark, part, whole, expected):
    row = spark.range(1).select(common.percent(F.lit(part), F.lit(whole)).alias("p")).first()
    assert row.p == expected


def test_round2_ties_to_even_on_the_double(spark):
    # Ties are judged on x * 100 as a double, as pandas rounds: 2.675 * 100 is exactly 267.5.
    rows = spark.createDataFrame([(0.125,), (0.375,), (2.675,), (1.005,)], "x double")
    got = [r.r for r in rows.select(common.round2(F.col("x")).alias("r")).collect()]
    assert got == [round(float(__import__("numpy").rint(x * 100)) / 100, 2) for x in (0.125, 0.375, 2.675, 1.005)]
    assert got[:3] == [0.12, 0.38, 2.68]


def test_id_time_reads_unsigned_ids(spark):
    df = spark.createDataFrame([("1234629559710646272",), ("9999999999999999999",)], "id string")
    got = [r.t for r in df.select(ids.id_time("id").alias("t")).collect()]
    ms = (1234629559710646272 >> 22) + 1288834974657
    assert got[0] == dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    ms_big = (9999999999999999999 >> 22) + 1288834974657
    assert got[1] == dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms_big)


def test_sample_hash_matches_md5(spark):
    import hashlib

    tid = "1234629559710646272"
    want = int(hashlib.md5(f"42:{tid}".encode()).hexdigest()[:8], 16)
    got = spark.range(1).select(ids.sample_hash(F.lit(tid), 42).alias("h")).first().h
    assert got == want


@pytest.mark.parametrize(
    "value,reason",
    [
        ("1234629559710646272", None),
        (" 1234629559710646272\r", None),
        ("", "empty"),
        (" \t\r", "empty"),
        ("tweet_id", "not_digits"),
        ("1.2415E+18", "not_digits"),
        ("1234629559710646", "bad_number"),
        ("0234629559710646272", "bad_number"),
    ],
)
def test_id_line_reasons(spark, value, reason):
    row = spark.createDataFrame([(value,)], "v string").select(ids.reject_reason(ids.trimmed_line("v")).alias("r")).first()
    assert row.r == reason
