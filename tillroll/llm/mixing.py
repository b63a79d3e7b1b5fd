"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the wanted words in proportion to its weight, but at most
``most_epochs`` times what it holds.  What a full source can't take is dealt out again among the
others by weight, until none is above its cap.  A source's documents then repeat whole, and a
seeded draw gives part of them one repetition more.  The draw puts documents into cells.  The cells
in order are taken until the source's target is reached, and the documents of the last one repeat
in part, so that a source meets its target however unequal its documents are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import written_once

SPACE = r"\x20\x09-\x0D"
CELLS = 4096


def word_count(text: str) -> Column:
    """The number of words between blanks, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def water_level(sources: DataFrame, wanted: float, most_epochs: float) -> float:
    """The words per unit of weight at which the sources, each capped at ``most_epochs`` times its
    size, hold ``wanted`` words; infinite if they can't.

    ``sources`` has ``size`` (long) and ``weight`` (decimal, so that sums don't depend on the order
    of rows).  Each step clamps the sources that the last level filled, in one aggregate."""
    level, clamped = 0.0, -1
    while True:
        above = F.col("size") * F.lit(float(most_epochs)) <= F.col("weight").cast("double") * F.lit(level)
        row = sources.agg(
            F.count_if(above).alias("clamped"),
            F.coalesce(F.sum(F.when(above, F.col("size"))), F.lit(0)).alias("held"),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0)).cast("double").alias("weight"),
        ).first()
        if row["clamped"] == clamped:
            return level
        if row["weight"] == 0:
            return float("inf")
        clamped, level = row["clamped"], (wanted - row["held"] * most_epochs) / row["weight"]


def mix(
    documents: DataFrame, weights: DataFrame, epochs: float = 1.0, most_epochs: float = 4.0, seed: int = 0
) -> DataFrame:
    """``documents`` with ``size`` (words of the text), ``source_size``, ``target`` (the words that its
    source gives to the mix) and ``taken`` (those that this document gives, repeats counted).

    ``weights`` has one row per ``source`` with its ``weight``; a null source is one of its own, and
    one without a weight gives nothing.  The mix has ``epochs`` times the words of all documents, or
    less if every weighted source is at its cap.  Documents without words give none.  The same rows,
    weights and seed always give the same mix; repeated rows are treated alike.  Columns of
    ``documents`` that are named like a new one are replaced.
    """
    added = ("size", "source_size", "target", "taken")
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(CELLS))
    sized = documents.withColumns({"__size": word_count("text"), "__cell": draw})
    cells = written_once(
        sized.groupBy("source", F.col("__cell").alias("cell")).agg(F.sum("__size").alias("size")), "mixing"
    )
    weighed = weights.select(F.col("source").alias("__source"), F.col("weight").cast("decimal(20,6)").alias("weight"))
    held = cells.groupBy("source").agg(F.sum("size").alias("size"))
    sources = written_once(
        held.join(weighed, F.col("source").eqNullSafe(F.col("__source")), "left")
        .select("source", "size", F.coalesce("weight", F.lit(0).cast("decimal(20,6)")).alias("weight")),
        "mixing",
    )
    total = sources.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    level = water_level(sources.where("weight > 0 AND size > 0"), epochs * total, most_epochs)
    cap = F.col("size") * F.lit(float(most_epochs))
    target = F.when(F.col("weight") > 0, F.least(cap, F.col("weight").cast("double") * F.lit(level))).otherwise(0.0)
    whole = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("size"))), F.lit(0))
    targets = sources.withColumn("target", target).select(
        F.col("source").alias("__source"), F.col("size").alias("source_size"), "target", whole.alias("whole"),
        (F.col("target") - whole * F.col("size")).alias("rest"),
    )
    # the one cell per source in which the words above whole repetitions run out
    before = F.sum("size").over(Window.partitionBy("source").orderBy("cell")) - F.col("size")
    last = (
        cells.withColumn("before", before)
        .join(targets, F.col("source").eqNullSafe(F.col("__source")))
        .where("before < rest AND rest <= before + size")
        .select(F.col("source").alias("__last_source"), F.col("cell").alias("last_cell"),
                ((F.col("rest") - F.col("before")) / F.col("size")).alias("part"))
    )
    plan = written_once(
        targets.join(last, F.col("__source").eqNullSafe(F.col("__last_source")), "left").drop("__last_source", "rest"),
        "mixing",
    ).select(*[F.col(c).alias(c if c.startswith("__") else f"__{c}") for c in
               ("__source", "source_size", "target", "whole", "last_cell", "part")])
    share = (
        F.when(F.col("__cell") < F.col("__last_cell"), 1.0)
        .when(F.col("__cell") == F.col("__last_cell"), F.col("__part"))
        .otherwise(0.0)
    )
    taken = F.col("__whole") * F.col("__size") + F.round(share * F.col("__size")).cast("long")
    kept = [c for c in documents.columns if c not in added]
    return sized.join(plan, F.col("source").eqNullSafe(F.col("__source"))).select(
        *kept, F.col("__size").alias("size"), F.col("__source_size").alias("source_size"),
        F.col("__target").alias("target"), taken.alias("taken"),
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The mixed texts themselves: a row per repetition of what :func:`mix` returned, numbered by
    ``copy`` from 1.  A repetition in part has the first words of the text, with the blanks before them."""
    copies = F.when(F.col("taken") > 0, F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size"))))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    words = F.split("text", f"(?<=[^{SPACE}])(?=[{SPACE}])")
    first = F.array_join(F.slice(words, F.lit(1), F.greatest(left, F.lit(0)).cast("int")), "")
    return mixed.withColumn("copy", F.explode(copies)).withColumn(
        "text", F.when(left >= F.col("size"), F.col("text")).otherwise(first)
    )
