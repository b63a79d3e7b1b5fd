"""Document quality from a factorisation machine.

A document's features are its hashed words, statistics of its structure (each in
one of 16 bins) and its length as the metadata gives it.  The machine adds a
weight per feature and, for every pair of features, the product of two short
vectors.  The pairs are never formed: half the difference between the squared sum
and the sum of squares gives their total in time linear in the features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import U64, slices, words_of

WORD_BUCKETS = 1 << 15
BINS = 16
FACTORS = 8

_CLASSES = np.zeros((5, 256), dtype=np.int64)
_CLASSES[0, 0x41:0x5B] = 1  # upper case
_CLASSES[1, 0x30:0x3A] = 1  # digits
_CLASSES[2, [*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = 1  # signs
_CLASSES[3, [ord(c) for c in ".,;:'\"()-"]] = 1  # signs of ordinary prose
_CLASSES[4, 0x0A] = 1  # line breaks
STATISTICS = len(_CLASSES) + 4
FEATURES = WORD_BUCKETS + STATISTICS * BINS


@dataclass
class Features:
    """Sparse rows: ``index`` and ``value`` of row i lie at ``bounds[i]:bounds[i + 1]``."""

    index: np.ndarray
    value: np.ndarray
    bounds: np.ndarray


def features_of(texts: pa.Array, n_chars: np.ndarray) -> Features:
    rows = len(texts)
    words = words_of(texts)
    owners = np.repeat(np.arange(rows), words.counts)
    pairs = np.unique(owners * WORD_BUCKETS + (words.hashes % U64(WORD_BUCKETS)).astype(np.int64))
    word_rows, word_index = np.divmod(pairs, WORD_BUCKETS)
    distinct = np.bincount(word_rows, minlength=rows)

    ends = np.append(words.text_starts[1:], len(words.data))
    sizes = np.maximum(ends - words.text_starts, 1)
    sums = np.zeros(len(words.data) + 1, dtype=np.int64)
    shares = []
    for kind in _CLASSES:
        np.cumsum(kind[words.data], out=sums[1:])
        shares.append((sums[ends] - sums[words.text_starts]) / sizes)
    counts = np.maximum(words.counts, 1)
    statistics = np.stack(
        [
            *(BINS * np.sqrt(share) for share in shares),
            BINS * distinct / counts,
            np.log2(1 + words.counts),
            np.bincount(owners, words.ends - words.starts, rows) / counts,
            np.log2(1 + np.maximum(n_chars, 0)),
        ],
        axis=1,
    )
    bins = np.clip(statistics, 0, BINS - 1).astype(np.int64)
    index = np.concatenate([word_index, (WORD_BUCKETS + np.arange(STATISTICS) * BINS + bins).ravel()])
    value = np.concatenate([1 / np.sqrt(distinct[word_rows]), np.full(rows * STATISTICS, 1 / np.sqrt(STATISTICS))])
    row = np.concatenate([word_rows, np.repeat(np.arange(rows), STATISTICS)])
    order = np.argsort(row, kind="stable")
    return Features(index[order], value[order], np.searchsorted(row[order], np.arange(rows + 1)))


@dataclass
class FactorisationMachine:
    base: float
    weights: np.ndarray
    factors: np.ndarray

    def chance(self, x: Features) -> np.ndarray:
        if len(x.bounds) == 1:
            return np.zeros(0)
        starts = x.bounds[:-1]
        linear = np.add.reduceat(self.weights[x.index] * x.value, starts)
        scaled = self.factors[x.index] * x.value[:, None]
        pairs = np.add.reduceat(scaled, starts) ** 2 - np.add.reduceat(scaled**2, starts)
        return 1 / (1 + np.exp(-(self.base + linear + 0.5 * pairs.sum(axis=1))))


def fit(x: Features, y: np.ndarray, steps: int = 1000, rate: float = 0.1, batch: int = 64) -> FactorisationMachine:
    """Minimise the log loss by AdaGrad over batches in a fixed random order.

    With labels of one kind only, the chance is that kind's smoothed share."""
    random = np.random.RandomState(7)
    share = (y.sum() + 1) / (len(y) + 2)
    model = FactorisationMachine(
        float(np.log(share / (1 - share))), np.zeros(FEATURES), random.normal(0, 0.05, (FEATURES, FACTORS))
    )
    if len(set(y.tolist())) < 2:
        model.factors[:] = 0
        return model
    past_weights, past_factors = np.full(FEATURES, 1e-2), np.full((FEATURES, FACTORS), 1e-2)
    sizes = np.diff(x.bounds)
    for _ in range(-(-steps * batch // len(y))):
        order = random.permutation(len(y))
        for first in range(0, len(order), batch):
            rows = order[first : first + batch]
            own = sizes[rows]
            bounds = np.concatenate([[0], np.cumsum(own)])
            at = np.arange(bounds[-1]) + np.repeat(x.bounds[rows] - bounds[:-1], own)
            part = Features(x.index[at], x.value[at], bounds)
            error = np.repeat(model.chance(part) - y[rows], own) * part.value
            scaled = model.factors[part.index] * part.value[:, None]
            others = np.repeat(np.add.reduceat(scaled, bounds[:-1]), own, axis=0) - scaled
            used, place = np.unique(part.index, return_inverse=True)
            slope = np.bincount(place, error) / len(rows) + 1e-5 * model.weights[used]
            slopes = np.stack([np.bincount(place, error * others[:, k]) for k in range(FACTORS)], axis=1) / len(rows)
            slopes += 1e-4 * model.factors[used]
            past_weights[used] += slope**2
            past_factors[used] += slopes**2
            model.weights[used] -= rate * slope / np.sqrt(past_weights[used])
            model.factors[used] -= rate * slopes / np.sqrt(past_factors[used])
    return model


def _ready(documents: DataFrame) -> list[Column]:
    return [F.coalesce(F.col("text"), F.lit("")).alias("text"), F.coalesce(F.col("n_chars"), F.lit(0)).cast("long").alias("n_chars")]


def train(documents: DataFrame, labelled: DataFrame, sample_rows: int = 4000) -> FactorisationMachine:
    """Fit on the texts of at most ``sample_rows`` rows of ``labelled`` (doc_id, quality 0 or 1),
    picked by a hash of doc_id; rows with a null are left out."""
    sample = (
        labelled.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    rows = documents.join(F.broadcast(sample), "doc_id").select("doc_id", "quality", *_ready(documents))
    rows = rows.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    texts = rows.column("text").combine_chunks() if len(rows) else pa.array([], pa.string())
    n_chars = rows.column("n_chars").to_numpy()
    parts = [features_of(texts[a:b], n_chars[a:b]) for a, b in slices(texts)] or [features_of(texts, n_chars)]
    sizes = np.concatenate([np.diff(x.bounds) for x in parts])
    x = Features(*(np.concatenate([getattr(p, c) for p in parts]) for c in ("index", "value")), np.append(0, np.cumsum(sizes)))
    return fit(x, rows.column("quality").to_numpy().astype(float))


def score(documents: DataFrame, model: FactorisationMachine, name: str = "score") -> DataFrame:
    """Add a column ``name`` with each text's chance of good quality.

    A null text counts as empty and is scored by its structure alone; null
    ``n_chars`` counts as 0.  A column that has the name already is replaced."""
    shipped = documents.sparkSession.sparkContext.broadcast(model)  # of a fixed size
    kept = documents.drop(name)
    source = kept.withColumns({"__text": _ready(kept)[0], "__n_chars": _ready(kept)[1]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_chars = batch.column("__text"), batch.column("__n_chars").to_numpy()
            found = [shipped.value.chance(features_of(texts[a:b], n_chars[a:b])) for a, b in slices(texts)]
            chance = pa.array(np.concatenate(found) if found else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], chance], [*batch.schema.names[:-2], name])

    schema = kept.schema.add(name, "double")
    return source.mapInArrow(add, schema)
