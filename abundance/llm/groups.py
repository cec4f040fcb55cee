"""Groups of rows that are linked, directly or through others."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from abundance.llm.tables import stored


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` for each node with a link that isn't its group's smallest.

    ``links`` has the columns ``a`` and ``b``.  A group is named by its smallest
    node.  Each round points all neighbours of a node at the smallest of them,
    first the larger ones, then the smaller ones, until nothing changes.  The
    number of links never grows, and no step gathers a node's neighbours in one
    row.
    """
    edges, before = stored(_distinct_pairs(links), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("group"))
        before = now
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = _distinct_pairs(
            both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(edges.join(lowest, "a").select("a", F.col("low").alias("b"))))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(_distinct_pairs(smaller.union(lowest.select("a", F.col("low").alias("b")))), "links")


def shared_keys(entries: DataFrame) -> DataFrame:
    """The distinct rows (``at``, ``node``) of keys that bring different nodes together.

    Of keys at which the same nodes meet, one stays: the others would only compare
    the same pairs again.
    """
    met = entries.groupBy("at").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    shared = stored(entries.join(met.select("at"), "at", "left_semi").distinct(), "keys")
    meetings = shared.groupBy("at").agg(F.count("*").alias("nodes"), F.bit_xor(F.xxhash64("node")).alias("which"))
    first = meetings.groupBy("nodes", "which").agg(F.min("at").alias("at"))
    return shared.join(first.select("at"), "at", "left_semi")


def groups_by_keys(members: DataFrame, rank: list[str], possible: Column,
                   verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Connected groups (see ``connected_groups``) of nodes that share a key and pass a check.

    ``members`` has ``at``, ``node`` and facts about the node.  ``possible`` is a
    quick condition on the facts of ``a`` and ``b``; ``verify`` keeps the pairs
    (a, b) that are linked indeed.

    Comparing all nodes of a key takes the square of their number.  So each node
    is first compared with one node of the key only, the lowest by ``rank``, which
    joins most of a large group.  Then nodes are compared pair by pair where a key
    still has more than one group.  No link between two groups is missed.
    """
    facts = [c for c in members.columns if c != "at"]
    pivots = members.groupBy("at").agg(F.min(F.struct(*rank, *[c for c in facts if c not in rank])).alias("pivot"))
    a, b = members.alias("a"), pivots.select("at", *[F.col(f"pivot.{c}").alias(c) for c in facts]).alias("b")
    met = (F.col("a.at") == F.col("b.at")) & possible
    nodes = [F.col("a.node").alias("a"), F.col("b.node").alias("b")]
    links = stored(verify(a.join(b, met & (F.col("a.node") != F.col("b.node"))).select(*nodes).distinct()), "links")
    found = connected_groups(links)

    named = members.join(found, "node", "left").withColumn("group", F.coalesce("group", "node"))
    divided = named.groupBy("at").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    rest = stored(named.join(divided.select("at"), "at"), "members")
    a, b = rest.alias("a"), rest.alias("b")
    apart = (F.col("a.node") < F.col("b.node")) & (F.col("a.group") != F.col("b.group"))
    more = stored(verify(a.join(b, met & apart).select(*nodes).distinct()), "links")
    return found if more.isEmpty() else connected_groups(links.union(more))
