"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (a, b: bigint); the component is one of its nodes.

    Each round gives every node the neighbour, or itself, that comes first in a random order, and
    merges nodes with that choice. The number of nodes that still have links falls by a constant
    factor a round on average, whatever the shape of the graph. The random order is the node's id
    with some bits flipped, so the choice is a plain minimum that is combined before the shuffle.
    """
    edges = stored(links.where("a <> b").distinct(), "links")
    choices, order = [], random.Random(0)
    while not edges.isEmpty():
        flip = F.lit(order.getrandbits(63))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.least(F.min(F.col("b").bitwiseXOR(flip)), F.col("a").bitwiseXOR(flip)).bitwiseXOR(flip)
        choice = stored(both.groupBy("a").agg(first.alias("chosen")), "link-choices")
        choices.append(choice)
        to = lambda end: choice.select(F.col("a").alias(end), F.col("chosen").alias(f"new_{end}"))
        merged = edges.join(to("a"), "a").join(to("b"), "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        edges = stored(merged.where("a <> b").distinct(), "links")
    if not choices:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    nodes = choices[0].select(F.col("a").alias("node"), F.col("chosen").alias("component"))
    for choice in choices[1:]:
        step = choice.select(F.col("a").alias("component"), "chosen")
        nodes = nodes.join(step, "component", "left").select("node", F.coalesce("chosen", "component").alias("component"))
    return nodes
