"""Coordinated retweeting: accounts linked by retweeting one source in the same minute.

The links form a bipartite graph between accounts and (source, minute)
groups. Each group is first turned into a star around its smallest member
(k - 1 edges for k accounts, never k * k pairs), which keeps the components.
Components of that account graph are found by alternating the large-star and
small-star steps of Kiveris et al. ("Connected Components in MapReduce and
Beyond", SoCC 2014): each step is one aggregation and one join, the number of
rounds grows with the logarithm of the component size, and at the end every
component is a star around its smallest account. A hot group or hub account is
an ordinary aggregation key (partial aggregation, then adaptive skew handling
in the join). Lineage is cut after every round by writing the edges as a table
in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botlens.functions.common import name_key
from botlens.operators.accounts import retweet_sources
from botlens.session import materialize


def retweet_groups(english: DataFrame) -> DataFrame:
    """Distinct (account, group) edges for groups with two or more accounts."""
    rows = retweet_sources(
        english.where(F.col("screen_name").isNotNull() & F.col("created_at").isNotNull())
    ).select(
        name_key("screen_name").alias("name_key"),
        F.concat_ws("|", F.col("source_key"), F.floor(F.unix_seconds("created_at") / F.lit(60)).cast("string")).alias(
            "group"
        ),
    )
    edges = rows.distinct()
    sizes = edges.groupBy("group").agg(F.count(F.lit(1)).alias("_members"))
    return edges.join(sizes.where(F.col("_members") >= 2).select("group"), "group")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = _both_ways(edges)
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = _both_ways(edges).where(F.col("v") < F.col("u"))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    neighbours = down.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    itself = smallest.select("u", F.col("m").alias("v"))
    return neighbours.unionByName(itself)


def _normalised(edges: DataFrame) -> DataFrame:
    """Undirected edges as (larger, smaller) pairs, without self-loops or repeats."""
    return (
        edges.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def _unsettled(edges: DataFrame) -> int:
    """How many nodes still break the star shape (0 once every component is a star).

    With edges stored as (larger, smaller), components are stars around their
    smallest node exactly when no node is both a leaf and a centre and no leaf
    has two edges.
    """
    roles = edges.select(F.col("u").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))
    )
    per_node = roles.groupBy("node").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
    bad = per_node.where((F.col("leaf") > 1) | ((F.col("leaf") > 0) & (F.col("centre") > 0)))
    return bad.count()


def connected_components(edges: DataFrame, node: str = "name_key", group: str = "group") -> DataFrame:
    """(node, label): the smallest node of each node's component in a node-group bipartite graph.

    Each round is a large-star and a small-star step, checkpointed once; the
    loop ends when the edges form stars around each component's smallest node,
    tested with one aggregation.
    """
    pairs = materialize(edges.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct(), "cc-pairs")
    centre = pairs.groupBy("g").agg(F.min("n").alias("c"))
    current = materialize(_normalised(pairs.join(centre, "g").select(F.col("n").alias("u"), F.col("c").alias("v"))), "cc-edges")
    while _unsettled(current) > 0:
        current = materialize(_normalised(_small_star(_normalised(_large_star(current)))), "cc-edges")
    members = pairs.select(F.col("n").alias("u")).distinct()
    label = current.groupBy("u").agg(F.min("v").alias("_m"))
    return members.join(label, "u", "left").select(
        F.col("u").alias(node), F.coalesce(F.col("_m"), F.col("u")).alias("label")
    )


def coordinated_retweet_clusters(english: DataFrame) -> DataFrame:
    """One row per linked account: its cluster (smallest member) and cluster size."""
    labels = connected_components(retweet_groups(english))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return labels.join(sizes, "label").select("name_key", F.col("label").alias("cluster"), "cluster_size")
