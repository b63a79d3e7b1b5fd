"""From raw documents to packed training sequences, one stage after another.

Every stage takes (spark, docs, root), where ``root`` is the folder of Parquet tables,
and returns what the next one works on.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, line_dedup, near_dedup, packing, quality
from tillroll.llm.storage import written_once
from tillroll.llm.tokens import default_tokenizer

LEAST_QUALITY = 0.5


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely bad than good."""
    model = quality.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return quality.score(docs, model, "__quality").where(F.col("__quality") >= LEAST_QUALITY).drop("__quality")


def unique_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that recur across documents; ``n_chars`` follows the text."""
    cleaned = line_dedup.drop_recurring_lines(docs)
    n_chars = F.when(F.col("dropped_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    copies = near_dedup.near_duplicates(docs, size=5, percent=80).where("doc_id <> component_id")
    return docs.join(copies.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return decontamination.without_overlaps(docs, benchmark).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the remaining texts into sequences of 2048 token ids."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality", good_quality),
    ("line_dedup", unique_lines),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written_once(stage(spark, docs, root), f"pipeline_{name}")
    return STAGES[-1][1](spark, docs, root)
