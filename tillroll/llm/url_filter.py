"""URL filtering: curated host and path rules first, a classifier for everything else.

The classifier is a logistic regression on hashed character trigrams of host and
path.  It learns from a small table of labelled URLs, in a few passes of stochastic
gradient descent written as a fold over that table, and scores a URL by adding up
the weights of its trigrams.  All of it is Spark SQL expressions: no URL leaves
the executors' JVM.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 2048
EPOCHS = 4
STEP = 0.15

# What pages to block and to allow are about: a starting point for when no labelled table of
# one's own is passed.  Each topic stands in every form, so that only the topics tell them apart.
BLOCKED_TOPICS = (
    "adult", "backlinks", "betting", "bingo", "casino", "clickbait", "counterfeit", "cracks", "diet-pills", "escorts",
    "gambling", "jackpot", "keygen", "lottery", "malware", "payday-loans", "phishing", "pills", "poker", "popup-ads", "porn",
    "replica-watches", "slots", "spam", "steroids", "sweepstakes", "viagra", "warez", "webcams", "xxx",
)
ALLOWED_TOPICS = (
    "archive", "astronomy", "bakery", "botany", "chess", "council", "cycling", "encyclopedia", "gardening", "geology",
    "hiking", "history", "hospital", "library", "museum", "nature", "newspaper", "orchestra", "physics", "poetry", "railway",
    "recipes", "research", "school", "software", "statistics", "theatre", "translation", "university", "weather",
)
URL_FORMS = (
    "http://{}.example/en/12", "https://www.free-{}.example/links", "http://online-{}.example/order/now",
    "http://m.best-{}.example/de/7", "http://blog.{}-store.example/articles/3", "http://www.pages.example/{}/5",
    "http://files.example/en/{}-2021",
)


@dataclass(frozen=True)
class UrlRule:
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z as a-z; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _trigrams(host: Column, path: Column) -> Column:
    """The distinct buckets (from 1) of the trigrams of a URL's host and of its path."""

    def hashed(text: Column, part: str) -> Column:
        found = F.regexp_extract_all(F.concat(F.lit("^"), text, F.lit("$")), F.lit(r"(?s)(?=(...))"), F.lit(1))
        return F.transform(found, lambda g: (F.pmod(F.xxhash64(F.lit(part), g), F.lit(BUCKETS)) + 1).cast("int"))

    return F.array_distinct(F.concat(hashed(host, "host"), hashed(path, "path")))


def _chance(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


def starter_urls(spark: SparkSession) -> DataFrame:
    """A labelled URL for each topic and form, under a domain that is reserved for examples."""
    topics = [(t, 1) for t in BLOCKED_TOPICS] + [(t, 0) for t in ALLOWED_TOPICS]
    rows = [(form.format(topic), blocked) for topic, blocked in topics for form in URL_FORMS]
    return spark.createDataFrame(rows, "url string, blocked int")


def train(labelled: DataFrame) -> DataFrame:
    """One row with the ``weights`` learnt from ``labelled`` (url, blocked 0 or 1).

    The table has to be small, some thousand rows at most: its rows are folded one
    after another.  Rows with a null in either column are left out; without any row
    left every weight is 0."""
    url = F.col("url")
    rows = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select(
        F.xxhash64("url").alias("order"), F.col("blocked").cast("double").alias("y"),
        _trigrams(url_host(url), url_path(url)).alias("buckets"),
    )
    numbers = F.sequence(F.lit(1), F.lit(BUCKETS))
    dense = F.transform(numbers, lambda i: F.array_contains("buckets", i).cast("double"))
    samples = rows.select(F.struct("order", "y", "buckets", dense.alias("x")).alias("s")).agg(
        F.array_sort(F.collect_list("s")).alias("samples")
    )

    def learn(weights: Column, s: Column) -> Column:
        error = s["y"] - _chance(_total(weights, s["buckets"]))
        return F.zip_with(weights, s["x"], lambda w, x: w + x * error * STEP)

    return samples.select(
        F.aggregate(
            F.flatten(F.array_repeat("samples", EPOCHS)), F.transform(numbers, lambda i: F.lit(0.0)), learn
        ).alias("weights")
    )


def _total(weights: Column, buckets: Column) -> Column:
    return F.aggregate(buckets, F.lit(0.0), lambda total, b: total + F.element_at(weights, b))


def judge(pages: DataFrame, rules: list[UrlRule], labelled: DataFrame | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``blocked_chance`` and ``verdict`` to pages with a url.

    The longest rule that fits decides; ``rule`` names it.  Where none fits, the
    classifier decides, blocking from a chance of 0.5 on.  A null url, or one
    without ``://``, has an empty host and path and is judged on those.  Columns of
    ``pages`` with one of these names are replaced."""
    weights = train(labelled if labelled is not None else starter_urls(pages.sparkSession))
    url = F.col("url")
    placed = pages.withColumns(
        {"host": F.coalesce(url_host(url), F.lit("")), "path": F.coalesce(url_path(url), F.lit(""))}
    )
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith(
            "path", F.lit(r.path)
        )
        rule = F.when(fits, r.name).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    weights = weights.withColumnRenamed("weights", "__weights")
    return (
        placed.crossJoin(F.broadcast(weights))  # one row of 2048 numbers
        .withColumn("blocked_chance", _chance(_total(F.col("__weights"), _trigrams(F.col("host"), F.col("path")))))
        .drop("__weights")
        .withColumn("rule", rule)
        .withColumn(
            "verdict", F.coalesce(verdict, F.when(F.col("blocked_chance") >= 0.5, "block").otherwise("allow"))
        )
    )
