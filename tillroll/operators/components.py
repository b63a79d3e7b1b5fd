"""Groups of records that belong together, found from what they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.storage import written_once


def links_by_shared_values(values: DataFrame, node: str, value: str) -> DataFrame:
    """Link every node to the least node with the same value: columns ``a`` and ``b``, a > b.

    A value that a million nodes share makes a million links, not one per pair."""
    held = written_once(values.select(F.col(node).alias("a"), F.col(value).alias("value")).distinct(), "shared_values")
    least = written_once(held.groupBy("value").agg(F.min("a").alias("b")), "shared_values")
    return held.join(least, "value").where("a > b").select("a", "b").distinct()


def _tied_to_least(links: DataFrame) -> DataFrame:
    """Tie each node ``a``, and all that it is linked to, to the least of them."""
    least = written_once(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "components")
    moved = links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, least): for every node that isn't the least of its component, the node that is.

    ``links`` has long columns ``a`` and ``b`` in any order.  Each round ties every node's smaller
    neighbours together, then all its neighbours, always to the least of them.  The distance to the
    least node shrinks by about half per round, so a long chain takes few rounds.  Once a round
    changes nothing, every node is tied to its component's least alone.
    """
    greater_first = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = written_once(greater_first.distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("least"))
        before = state
        smaller = written_once(_tied_to_least(links), "components")
        both = smaller.unionAll(smaller.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = written_once(_tied_to_least(both), "components")
