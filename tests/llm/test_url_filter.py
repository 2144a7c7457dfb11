"""Hosts, paths and rules on odd addresses, and ranks against plain power iteration."""

from __future__ import annotations

import pytest

from botlens.llm import url_filter as uf

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Made up for the test.
URLS = {
    "http://A.Example.NET/en/x?q=/de/": ("a.example.net", "/en/x", "example.net/en/", "allow"),
    "http://a.example.net/EN/": ("a.example.net", "/EN/", "net/", "block"),
    "http://net": ("net", "", None, "allow"),
    "https://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
    "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
    "x://b.org/fr/#a": ("b.org", "/fr/", "org/fr/", "allow"),
    "http://c.org?u=http://d.net/": ("c.org", "", None, "allow"),
    "no address": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_hosts_paths_and_rules(spark):
    rows = [(n, url, None) for n, url in enumerate(URLS)]
    got = uf.judge(spark.createDataFrame(rows, "page_id bigint, url string, html string"), RULES).collect()
    assert {r.page_id: tuple(r)[1:4] for r in got} == {n: want[:3] for n, want in enumerate(URLS.values())}
    assert all(r.verdict == URLS[rows[r.page_id][1]][3] for r in got if r.rule)


def test_distrust_reaches_those_who_link_to_blocked_hosts(spark):
    html = '<a href="http://bad.net/x">x</a>'
    pages = [(1, "http://bad.net/", ""), (2, "http://friend.com/", html * 9), (3, "http://other.com/", "<a href='/x'>"), *[(n, f"http://c{n}.com/", "") for n in range(4, 40)]]
    got = uf.judge(spark.createDataFrame(pages, "page_id bigint, url string, html string"), RULES).collect()
    assert {r.host: r.verdict for r in got if r.page_id < 4} == {"bad.net": "block", "friend.com": "block", "other.com": "allow"}


# The second graph has only links both ways, on which ranks swing between rounds, and a host twelve links from the seed.
@pytest.mark.parametrize(
    "edges",
    [
        [("a", "b", 2), ("b", "c", 1), ("b", "a", 3), ("c", "a", 1), ("a", "d", 1)],
        [edge for f, t in zip("abcdefghijkl", "bcdefghijklm") for edge in ((f, t, 1), (t, f, 1))],
    ],
)
def test_ranks_equal_settled_power_iteration(spark, edges):
    got = {(r.kind, r.host): r["rank"] for r in uf.ranks(spark.createDataFrame(edges, "from string, to string, n bigint"), spark.createDataFrame([("trust", "a", 1.0), ("distrust", "d", 1.0)], "kind string, host string, weight double")).collect()}
    for kind, seed, ways in (("trust", "a", edges), ("distrust", "d", [(t, f, n) for f, t, n in edges])):
        rank = {seed: 1.0}
        for _ in range(300):
            after = {seed: 1 - uf.DAMPING}
            for f, t, n in ways:
                after[t] = after.get(t, 0) + uf.DAMPING * rank.get(f, 0) * n / sum(m for g, _, m in ways if g == f)
            rank = after
        for host, value in rank.items():
            assert got.get((kind, host), 0) == pytest.approx(value, abs=1e-5)


def test_empty_table(spark):
    assert uf.judge(spark.createDataFrame([], "page_id bigint, url string, html string"), RULES).count() == 0
