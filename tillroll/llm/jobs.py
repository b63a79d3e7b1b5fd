"""The corpus jobs over a folder of Parquet tables: each reads its table, runs one
operator with production parameters and returns the full result."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontamination, exact_search, lexical_search, line_dedup, mixing, near_dedup, packing, quality, secrets, token_files,
    toxicity, url_filter, vector_codes,
)
from tillroll.llm.storage import written_once
from tillroll.llm.tokens import default_tokenizer
from tillroll.operators.ranking import consecutive_ids
from tillroll.sources.storage import new_run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to seekable binary files, read the files back and
    return each document's place in them with a checksum of its ids."""
    folder = new_run_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, root, "documents"), folder, default_tokenizer(), end_id=0)
    return token_files.read_token_files(spark, folder)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 ids and return each piece's
    place with a checksum of its ids."""
    pieces = packing.pack(_table(spark, root, "documents"), default_tokenizer(), end_id=1, length=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


URL_RULES = [
    url_filter.UrlRule("org", "/", "allow"),
    url_filter.UrlRule("example.org", "/es/", "block"),
    url_filter.UrlRule("example.org", "/en/1", "block"),
    url_filter.UrlRule("com", "/fr/", "allow"),
    url_filter.UrlRule("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    judged = url_filter.judge(_table(spark, root, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "blocked_chance")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Find secrets in every document: counts of the three base kinds, a digest of their
    places, and all places in readable form."""
    found = secrets.scan(_table(spark, root, "documents"))
    kinds = F.array(*[F.lit(rule.kind) for rule in secrets.RULES])

    def written(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ","
        )

    def count(kind):
        number = secrets.BASE_KINDS.index(kind)
        return F.size(F.filter("secrets", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in secrets.BASE_KINDS],
        F.sha2(written(F.filter("secrets", lambda s: s["kind"] < len(secrets.BASE_KINDS))).cast("binary"), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def _remainder(modulus: int):
    """Which of ``modulus`` equal parts a document falls into, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the labels is held out of the training."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    labels = _table(spark, root, "labels").select("doc_id", "toxic").where(_remainder(5) != 0)
    scored = toxicity.evidence_of(documents, toxicity.train(documents, labels))
    return scored.select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality; a quarter of the labels is held out of the training."""
    documents = _table(spark, root, "documents").select("doc_id", "text", "n_chars")
    labels = _table(spark, root, "labels").select("doc_id", "quality").where(_remainder(4) != 2)
    scored = quality.score(documents, quality.train(documents, labels))
    return scored.select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Every place where a document repeats a benchmark item."""
    return decontamination.find_overlaps(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def lines_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that recur across documents."""
    return line_dedup.drop_recurring_lines(_table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding, exactly."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = _table(spark, root, "embeddings").where(finite).select("vec_id", scaled.alias("vector"))
    return exact_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near-duplicates and whether it is the one to keep."""
    found = near_dedup.near_duplicates(_table(spark, root, "documents"), size=4, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, weighted by how rare the terms are."""
    return lexical_search.ranked(_table(spark, root, "documents"), _table(spark, root, "benchmark"), 20)


def coded_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as 16 bytes, with what the codes lose per vector and per label."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = _table(spark, root, "embeddings").where(finite).select("vec_id", "label", scaled.alias("vector"))
    coded, books = vector_codes.encode(vectors, parts=16, entries=64, rounds=2)
    coded = written_once(coded, "coded_embeddings")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """One and a half epochs over all documents, their sources weighted 3, 1 and 2 in turn and none
    repeated more than twice."""
    documents = _table(spark, root, "documents").select("doc_id", "source", "text")
    sources = documents.select(F.isnull("source").alias("last"), "source").distinct()
    placed = consecutive_ids(sources, ["last", "source"], "place", start=0)
    weights = placed.select("source", F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("place") % 3 + 1).cast("int")).alias("weight"))
    mixed = mixing.mix(documents, weights, epochs=1.5, most_epochs=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
