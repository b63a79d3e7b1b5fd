"""Walking parent pointers to the top of each chain by pointer jumping."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.storage import work_area


def chain_tops(edges: DataFrame, node: str, parent: str) -> DataFrame:
    """For every node: the top of its parent chain and the number of steps to it.

    A chain ends at a node whose parent is null or is not itself a node.
    Each round every unfinished node jumps to its pointer's pointer, so the
    distance covered doubles per round and a chain of depth d finishes in
    about log2(d) rounds, each a join of the node table with itself.  Nodes
    on or leading into a loop never finish and get null top and depth.  The
    state is checkpointed every round to keep the plan short.
    Returns (node, top, depth).
    """
    spark = edges.sparkSession
    work_area(spark)
    nodes = edges.select(F.col(node).alias("_n"), F.col(parent).alias("_p")).dropDuplicates(["_n"])
    known = nodes.select(F.col("_n").alias("_p"), F.lit(True).alias("_known"))
    start = nodes.join(known, "_p", "left")
    ends = F.col("_p").isNull() | F.col("_known").isNull()
    state = start.select(
        "_n",
        F.when(ends, F.col("_n")).otherwise(F.col("_p")).alias("_ptr"),
        F.when(ends, F.lit(0)).otherwise(F.lit(1)).alias("_dist"),
        ends.alias("_done"),
    ).checkpoint()
    remaining = state.filter(~F.col("_done")).count()
    limit = math.ceil(math.log2(max(2, state.count()))) + 2
    rounds = 0
    while remaining and rounds < limit:
        hop = state.select(
            F.col("_n").alias("_ptr"),
            F.col("_ptr").alias("_next"),
            F.col("_dist").alias("_more"),
            F.col("_done").alias("_next_done"),
        )
        todo = state.filter(~F.col("_done")).join(hop, "_ptr").select(
            "_n",
            F.col("_next").alias("_ptr"),
            (F.col("_dist") + F.col("_more")).alias("_dist"),
            F.col("_next_done").alias("_done"),
        )
        state = state.filter(F.col("_done")).unionByName(todo).checkpoint()
        rounds += 1
        left = state.filter(~F.col("_done")).count()
        if left == remaining:
            break
        remaining = left
    return state.select(
        F.col("_n").alias(node),
        F.when(F.col("_done"), F.col("_ptr")).alias("top"),
        F.when(F.col("_done"), F.col("_dist")).alias("depth"),
    )
