"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import written_once


def _towards_least(links: DataFrame) -> DataFrame:
    """Tie each node's neighbours, and the node, to the least of them all."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node that it reaches) for every node that isn't
    its component's least; ``links`` has long columns ``a`` and ``b`` in any order.

    Every round ties neighbourhoods to their least node, first among smaller neighbours,
    then among all.  Rounds are written out, and the links are the same twice in a row once
    every node is tied to its component's least alone."""
    links = written_once(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        smaller = _towards_least(links)
        both = smaller.unionAll(smaller.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = written_once(_towards_least(both), "components")
