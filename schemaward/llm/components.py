"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemaward.llm.groups import join_groups
from schemaward.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each linked ``node`` reaches.

    ``links`` has columns ``a`` and ``b``; nodes without a link are not returned.  Every
    round first ties the larger neighbours of each node to the smallest neighbour, then
    the smaller ones, until nothing changes.  That takes a number of rounds of the order
    of the logarithm of the graph's size, long chains included.  A node with very many
    neighbours does not bring them together in one task."""
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = _state(edges)
    while True:
        edges = materialize(_tie_smaller(_tie_larger(edges, 2 * state[0]), 2 * state[0]))
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )


def _tie_larger(edges: DataFrame, total: int) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    hubs = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("hub"), F.count(F.lit(1)).alias("group_size"))
    return join_groups(both.where("b > a"), hubs, "a", total).select(F.col("b").alias("a"), F.col("hub").alias("b"))


def _tie_smaller(edges: DataFrame, total: int) -> DataFrame:
    hubs = edges.groupBy("a").agg(F.min("b").alias("hub"), F.count(F.lit(1)).alias("group_size"))
    tied = join_groups(edges, hubs, "a", total).select(F.explode(F.array("a", "b")).alias("a"), F.col("hub").alias("b"))
    return tied.where("a <> b").distinct()


def _state(edges: DataFrame) -> tuple:
    """Number and order-free checksum of the edges."""
    mixed = F.xxhash64("a", "b")
    row = edges.agg(F.count("*"), F.sum(F.shiftright(mixed, 20)), F.bit_xor(mixed)).first()
    return tuple(row)
