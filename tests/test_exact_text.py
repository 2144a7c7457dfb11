"""Text is taken and given exactly: line ends inside IDs, carriage returns, quotes and spaces."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from botlens.functions.ids import is_valid_id, reject_reason
from botlens.operators import export
from botlens.operators.lookups import parse_payloads
from botlens.schemas import STORE
from botlens.sources import tsv

# Invented for the tests.
ID = "1234567890123456789"


@pytest.mark.parametrize("end", ["\x85", "\u2028", "\u2029"])
def test_an_id_followed_by_a_line_end_is_no_id(spark, end):
    row = spark.createDataFrame([(ID + end,)], "v string").select(is_valid_id(F.col("v")), reject_reason(F.col("v"))).first()
    assert tuple(row) == (False, "not_digits")


def test_only_one_carriage_return_is_removed(spark):
    line = f"{ID}\tbob\tRT\t2020-04-05 01:02:03\t0.5"
    rows = [("f", 2, line + "\r"), ("f", 3, line + "\r\r")]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    assert [r.line_no for r in export.clean_export(lines, 1).collect()] == [2]


def test_exported_fields_and_line_ends(spark, tmp_path):
    row = (ID, ' "bob" ', "", dt.datetime(2020, 4, 5, 1, 2, 3), 0.25)
    store = spark.createDataFrame([row], STORE)
    tsv.write_tsv(store.coalesce(1), str(tmp_path / "out"))
    file = next((tmp_path / "out").glob("*.csv"))
    want = f'tweet_id\tscreen_name\tretweet\tdate\tbot_score\n{ID}\t "bob" \t\t2020-04-05 01:02:03\t0.25\n'
    assert file.read_bytes().decode() == want


def test_a_broken_off_dump_with_many_entries_is_read_quickly(spark):
    """Made up for the test: a text that repeats what looks like entries, in a dump that ends inside a nested object."""
    entries = "".join(f", name=n{n}, text=t{n}" for n in range(100))
    broken = f"{{lang=en, text=hello, user={{id=7, screen_name=ann{entries}, place={{name=x"
    whole = f"{{lang=en, text=hello, user={{id=7, screen_name=ann{entries}, place={{name=x}}}}}}"
    rows = spark.createDataFrame([("1", broken), ("2", whole)] * 50, "tweet_id string, payload string")
    start = time.monotonic()
    got = {r.tweet_id: r for r in parse_payloads(rows).collect()}
    assert time.monotonic() - start < 20
    assert (got["2"].lang, got["2"].text, got["2"].user_id, got["2"].screen_name) == ("en", "hello", 7, "ann")
    assert (got["1"].lang, got["1"].text) == ("en", "hello")


def test_outer_values_win_over_deeply_nested_ones(spark):
    inner = "{text=in}"
    for depth in range(10):
        inner = f"{{a={depth}, text=in{depth}, o={inner}}}"
    dump = f"{{retweeted_status={inner}, user={{entities={inner}, id=5, screen_name=ann}}, text=out, lang=en}}"
    (row,) = parse_payloads(spark.createDataFrame([("1", dump)], "tweet_id string, payload string")).collect()
    assert (row.text, row.lang, row.user_id, row.screen_name) == ("out", "en", 5, "ann")
