"""Connected groups of a link table, computed by joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formlake.llm.shared import small_side, staged


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node of its group.

    ``links`` has two columns of node ids.  Nodes that are the smallest of
    their group, or have no link, are not listed.  Each round first hangs every
    node's larger neighbours below its smallest one and then does the same for
    the smaller neighbours, so paths shrink by half and each link is stored
    once; a round that changes nothing ends the search.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = staged(links.filter(a != b).select(F.greatest(a, b).alias("node"),
                                               F.least(a, b).alias("component")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return edges
        state = now
        both = edges.union(edges.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("_least"))
        upper = (both.join(least, "node").filter("component > node")
                 .select(F.col("component").alias("node"), F.least("_least", "node").alias("component"))
                 .distinct())
        least = upper.groupBy("node").agg(F.min("component").alias("_least"))
        lower = upper.join(least, "node").select(
            F.when(F.col("component") == F.col("_least"), F.col("node"))
            .otherwise(F.col("component")).alias("node"), F.col("_least").alias("component"))
        edges = staged(lower.distinct(), "links")


def in_several(rows: DataFrame, key: str, value: str) -> DataFrame:
    """The rows whose ``key`` comes with more than one ``value``."""
    together = Window.partitionBy(key)
    return (rows.withColumns({"_low": F.min(value).over(together), "_high": F.max(value).over(together)})
            .filter("_low < _high").drop("_low", "_high"))


def grow_links(links: DataFrame, buckets: Callable[[DataFrame], DataFrame],
               fits: Callable[[Column, Column], Column],
               verify: Callable[[DataFrame], DataFrame], leader_rounds: int = 2,
               signatures: DataFrame | None = None,
               alike: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Links that connect the same groups as all similar pairs within buckets do.

    ``buckets`` adds to ``groups`` (``node``, ``component``) what it needs and
    returns rows ``token``, ``node``, ``facts``, ``component``; nodes under one
    token may be similar.  ``fits`` compares the facts of two nodes and may only
    refuse pairs that cannot be similar; ``verify`` keeps the similar ones of
    pairs ``a``, ``b``.  Facts too large to repeat under every token can be given
    once per node, as ``signatures`` (``node``, ``signature``); ``alike`` compares
    them as ``fits`` does the others.

    Nodes under one token are first compared with a common leader, the one with
    the smallest ``facts.lead``: the likely origin of the others.  Those found
    similar are connected, so only pairs from components that are still apart
    have to be compared in the end; no pair inside a component is made.
    """
    apart = None
    for turn in range(leader_rounds + 1):
        groups = connected_groups(links)
        # Components only grow, so tokens whose nodes have come together stay out.
        rows = buckets(groups) if apart is None else (
            apart.drop("component").join(small_side(groups, 64), "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
        apart = staged(in_several(rows, "token", "component"), "apart")
        if turn < leader_rounds:
            place = F.struct("facts.lead", F.xxhash64("component", F.lit(turn)), "node", "facts", "component")
            pairs = (apart.withColumn("_o", F.min(place).over(Window.partitionBy("token")))
                     .filter("component != _o.component"))
        else:
            if signatures is not None:
                apart = apart.join(signatures, "node")
            other = apart.select("token", F.struct(*[c for c in apart.columns if c != "token"]).alias("_o"))
            pairs = apart.join(other, "token").filter("component < _o.component")
        pairs = pairs.filter(fits(F.col("facts"), F.col("_o.facts")))
        if signatures is not None:
            if turn < leader_rounds:
                leaders = signatures.select(F.col("node").alias("_leader"), F.struct("node", "signature").alias("_o"))
                pairs = (pairs.select("node", F.col("_o.node").alias("_leader")).distinct()
                         .join(signatures, "node").join(leaders, "_leader"))
            pairs = pairs.filter(alike(F.col("signature"), F.col("_o.signature")))
        pairs = pairs.select(F.least("node", "_o.node").alias("a"), F.greatest("node", "_o.node").alias("b"))
        links = links.union(verify(pairs.distinct()))
    return links
