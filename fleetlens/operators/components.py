"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """Smallest reachable node of every node that has an edge: (node, component).

    `edges` has columns a and b of long. Each pass hangs the larger neighbours of a node on its smallest
    neighbour, then does the same with the smaller ones, until every node hangs on the smallest of its
    component. Passes grow with the logarithm of a component's width; no task holds a component, as
    only minima are gathered per node.
    """
    pairs = scratch.table(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), f"{name}-0")
    state, turn = None, 0
    while True:
        ways = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = ways.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        hung = (hung.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .unionAll(least.select("a", F.col("m").alias("b"))).distinct())
        turn += 1
        after = scratch.table(hung, f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")
        pairs, before, state = after, state, _digest(after)
        if state == before or not state[0]:
            roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def _digest(pairs: DataFrame) -> tuple:
    """Changes whenever the set of pairs does."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
