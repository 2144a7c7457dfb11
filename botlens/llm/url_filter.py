"""URL filter: rules first, link-graph reputation for everything else.

A rule names a host and a path prefix and holds for the host and all its
subdomains; the longest rule that fits decides. Pages without a rule get the
verdict of their host, from two runs of personalised PageRank over host edges.
Trust starts at hosts with allowed pages and follows links; distrust starts at
hosts with blocked pages and follows links backwards, to those who link there.
Edges are the absolute links of the pages, and a link both ways between a host
and the site it is a subdomain of. Ranks are held against what an average page
of the host would get, so large hosts have no advantage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botlens.session import materialize

LINK = r"(?i)href\s{0,9}=\s{0,9}[\"']?[a-z][a-z0-9+.-]{0,20}://([^/?#\"'\s>]+)"
#: Share of a rank that follows links; the rest returns to the seeds.
DAMPING = 0.85
#: Ranks are settled when what is left to change in all of them together is no more than this.
TOLERANCE = 1e-6
#: Rounds that run as one job, before the ranks are stored and their change is measured.
ROUNDS_A_JOB = 4


def _lower(column: Column) -> Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def located(pages: DataFrame) -> DataFrame:
    """(page_id, html, host, path): host in lower case after the first "://", and the path up to a query or fragment."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return pages.select(
        "page_id",
        "html",
        _lower(F.regexp_extract(rest, r"^([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )


def longest_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """The rule that fits (host, path) best, and its verdict; both null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name in sorted(rules, key=len):
        host, slash, path = name.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, rules[name]).otherwise(verdict)
    return rule, verdict


def host_edges(pages: DataFrame) -> DataFrame:
    """(from, to, share): edges between different hosts, with the share of a host's links that each has."""
    links = pages.select(F.col("host").alias("from"), F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("to"))
    links = links.withColumn("to", _lower("to")).groupBy("from", "to").agg(F.count(F.lit(1)).alias("n"))
    site = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    up = pages.select("host").distinct().select(F.col("host").alias("from"), site.alias("to"), F.lit(1).cast("bigint").alias("n")).where("to != ''")
    both = links.unionByName(up).unionByName(up.select(F.col("to").alias("from"), F.col("from").alias("to"), "n"))
    edges = both.where(F.col("from") != F.col("to")).groupBy("from", "to").agg(F.sum("n").alias("n"))
    return edges


def ranks(edges: DataFrame, seeds: DataFrame, decided: Callable[[DataFrame, float], bool] = lambda ranks, left: False) -> DataFrame:
    """(kind, host, rank): personalised PageRank of each kind of ``seeds`` (kind, host, weight).

    Kind "trust" follows the edges and "distrust" goes against them. Ranks that
    reach a host without further edges end there. Rounds go on until the ranks
    settle; each takes at least 1 - DAMPING off what is left to change. They end
    earlier when ``decided`` says of the ranks, and of the most that is left to
    change in them, that it can no longer matter.
    """
    ways = edges.select(F.lit("trust").alias("kind"), F.col("from").alias("host"), F.col("to").alias("next"), "n").unionByName(
        edges.select(F.lit("distrust").alias("kind"), F.col("to").alias("host"), F.col("from").alias("next"), "n")
    )
    total = ways.groupBy("kind", "host").agg(F.sum("n").alias("_n"))
    ways = materialize(ways.join(total, ["kind", "host"]).select("kind", "host", "next", (F.col("n") / F.col("_n")).alias("share")), "host-edges")
    start = seeds.select("kind", "host", F.col("weight").alias("rank"))
    back = start.select("kind", "host", ((1 - DAMPING) * F.col("rank")).alias("rank"))
    kept = DAMPING**ROUNDS_A_JOB

    def combined(one: DataFrame, factor: float, other: DataFrame, other_factor: float) -> DataFrame:
        parts = one.withColumn("rank", factor * F.col("rank")).unionByName(other.withColumn("rank", other_factor * F.col("rank")))
        return parts.groupBy("kind", "host").agg(F.sum("rank").alias("rank"))

    current, left = start, None
    while left is None or left > TOLERANCE and not decided(current, left):
        before = current
        for _ in range(ROUNDS_A_JOB):
            moved = current.join(ways, ["kind", "host"]).select("kind", F.col("next").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank"))
            current = moved.unionByName(back).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if left is None:
            # What changes slowest is how much rank a closed group of hosts holds. It nears its end by the factor ``kept``
            # in every job, so one step takes it there (power extrapolation); the next rounds settle the rest.
            current = combined(current, 1 / (1 - kept), before, -kept / (1 - kept))
        current = materialize(current, "host-ranks")
        change = combined(current, 1.0, before, -1.0).agg(F.coalesce(F.sum(F.abs("rank")), F.lit(0.0))).first()[0]
        left = change / (1 - kept) if left is None else change * kept / (1 - kept)
    return current


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    A host is blocked when its distrust is above both its trust and what its
    number of pages alone would bring. Hosts that no seed reaches are allowed,
    and so are pages without a host.
    """
    rule, verdict = longest_rule(rules)
    found = located(pages).withColumn("rule", rule).withColumn("ruled", verdict)
    slim = materialize(found.select("page_id", "host", "path", "rule", "ruled"), "pages-ruled")
    hosts = slim.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("ruled") == "allow", 1)).alias("trust"),
        F.count(F.when(F.col("ruled") == "block", 1)).alias("distrust"),
    )
    hosts = materialize(hosts.where("host != ''"), "hosts")
    pages_, trust, distrust = hosts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("pages", "trust", "distrust")]).first()
    seeds = hosts.select(F.lit("trust").alias("kind"), "host", (F.col("trust") / max(1, trust)).alias("weight")).unionByName(
        hosts.select(F.lit("distrust").alias("kind"), "host", (F.col("distrust") / max(1, distrust)).alias("weight"))
    )
    usual = F.col("pages") / max(1, pages_)

    def compared(current: DataFrame) -> DataFrame:
        """(host, lead): by how much a host's distrust is above both its trust and the usual rank."""
        both = current.groupBy("host").agg(*[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(f"_{kind}") for kind in ("trust", "distrust")])
        return hosts.join(both, "host").select("host", (F.col("_distrust") - F.greatest("_trust", usual)).alias("lead"))

    def decided(current: DataFrame, left: float) -> bool:
        return compared(current).where(F.abs("lead") <= left).isEmpty()

    blocked = compared(ranks(host_edges(found.where("host != ''")), seeds.where("weight > 0"), decided)).where("lead > 0").select("host", F.lit("block").alias("_blocked"))
    return slim.join(blocked, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("ruled", "_blocked", F.lit("allow")).alias("verdict"))
