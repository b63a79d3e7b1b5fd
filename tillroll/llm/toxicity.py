"""Toxicity from two class-conditional Kneser-Ney language models over bytes.

One model is trained on toxic documents, one on ordinary ones.  Both predict a
byte from the four before it, by absolute discounting over 5-, 4- and 3-byte
expressions of their own class.  Below that they back off to 2 bytes and 1 byte of
all documents, so an expression too rare in either class costs both alike.  Only
5-byte expressions count by how often they occur; a shorter one counts by how many
different bytes come before it, so a text copied many times weighs no more there.

A word counts as evidence where the toxic model finds it at least ``DECISIVE``
nats likelier than the ordinary one does; the score is a document's evidence per
byte.  Spark counts every expression exactly.  The models grow with the variety of
the labelled texts, not with their length, and every executor gets them whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import U64, lower_bytes, slices, words_of

SHARED_ORDERS = (1, 2)
CLASS_ORDERS = (3, 4, 5)
DISCOUNT = 0.75
DECISIVE = 3.0


def _expressions(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Each byte with up to four before it in its text, the newest in the lowest place."""
    data = lower_bytes(data).astype(U64)
    found = data.copy()
    for back in range(1, CLASS_ORDERS[-1]):
        found[back:] |= data[:-back] << U64(8 * back)
    for i in range(CLASS_ORDERS[-1] - 1):
        first = text_starts[text_starts + i < len(data)] + i
        found[first] &= U64((1 << (8 * (i + 1))) - 1)
    return found


def _of_order(found: np.ndarray, order: int) -> np.ndarray:
    return found & U64((1 << (8 * order)) - 1)


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct expressions one byte longer than the longest shared ones."""
    order = SHARED_ORDERS[-1] + 1
    met = np.zeros(1 << (8 * order), dtype=bool)  # a place for each there can be
    for batch in batches:
        for first, last in slices(batch.column(0)):
            words = words_of(batch.column(0)[first:last])
            met[_of_order(_expressions(words.data, words.text_starts), order).astype(np.int64)] = True
    yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(met))], ["expression"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each class's longest expressions and how often they occur, slice by slice."""
    for batch in batches:
        classes = batch.column(1).to_numpy(zero_copy_only=False)
        for kind in np.unique(classes):
            texts = batch.column(0).filter(pa.array(classes == kind))
            for first, last in slices(texts):
                words = words_of(texts[first:last])
                found, seen = np.unique(_expressions(words.data, words.text_starts), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), kind, np.int32)), pa.array(found.astype(np.int64)), pa.array(seen)],
                    ["toxic", "expression", "seen"],
                )


@dataclass
class Shares:
    """A share per expression, in the order of ``keys``; ``other`` is that of all the rest."""

    keys: np.ndarray
    values: np.ndarray
    other: float

    def of(self, wanted: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(wanted), self.other, np.float32)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.values[at], np.float32(self.other))


def _shares(keys: np.ndarray, seen: np.ndarray) -> tuple[Shares, Shares]:
    """Absolute discounting: the share each expression keeps after its context, and the
    share each context gives to the shorter expression (all of it if never met)."""
    contexts, context, kinds = np.unique(keys >> U64(8), return_inverse=True, return_counts=True)
    totals = np.bincount(context, seen, len(contexts))
    kept = ((seen - DISCOUNT) / totals[context]).astype(np.float32)
    return Shares(keys, kept, 0.0), Shares(contexts, (DISCOUNT * kinds / totals).astype(np.float32), 1.0)


def _by_order(orders: tuple[int, ...], keys: np.ndarray, seen: np.ndarray) -> list[tuple[Shares, Shares]]:
    """The shares of each order, from the counts of the longest.  Each shorter expression
    counts once for every different byte before it."""
    at = np.argsort(keys)
    keys, seen = keys[at].astype(U64), seen[at]
    found = [_shares(keys, seen)]
    for order in orders[-2::-1]:
        keys, seen = np.unique(_of_order(keys, order), return_counts=True)
        found.append(_shares(keys, seen))
    return found[::-1]


@dataclass
class ToxicityModel:
    """``shared`` and, per class, ``own`` shares by order; ``slope`` and ``offset`` turn
    evidence into a chance.  ``shipped`` is the copy that the executors have."""

    shared: list[tuple[Shares, Shares]]
    own: list[list[tuple[Shares, Shares]]]
    slope: float = 1.0
    offset: float = 0.0
    shipped: Broadcast | None = None

    def _nats(self, found: np.ndarray) -> np.ndarray:
        """How much likelier the toxic model finds the last byte of each expression."""

        def likelihood(shares: list[tuple[Shares, Shares]], orders: tuple[int, ...], p: np.ndarray) -> np.ndarray:
            for order, (kept, given) in zip(orders, shares):
                keys = _of_order(found, order)
                p = kept.of(keys) + given.of(keys >> U64(8)) * p
            return p

        base = likelihood(self.shared, SHARED_ORDERS, np.full(len(found), 1 / 256, np.float32))
        ordinary, toxic = (likelihood(own, CLASS_ORDERS, base) for own in self.own)
        return np.log(toxic / ordinary)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Decisive nats per 1000 bytes of each text; 0 for one without words."""
        words = words_of(texts)
        if not len(words.starts):
            return np.zeros(len(texts))
        found = pa.array(_expressions(words.data, words.text_starts)).dictionary_encode()
        sums = np.zeros(len(words.data) + 1)
        np.cumsum(self._nats(found.dictionary.to_numpy())[found.indices.to_numpy()], dtype=np.float64, out=sums[1:])
        nats = sums[words.ends] - sums[words.starts]
        owners = np.repeat(np.arange(len(texts)), words.counts)
        total = np.bincount(owners, np.where(nats >= DECISIVE, nats, 0.0), len(texts))
        sizes = np.diff(np.append(words.text_starts, len(words.data)))
        return 1000 * total / np.maximum(sizes, 1)

    def chance(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(evidence) + self.offset, -500, 500)))


def picked_labels(labelled: DataFrame, class_rows: int, calibration_rows: int) -> tuple[DataFrame, DataFrame]:
    """The labels to train and to calibrate with, few enough to be sent to every executor."""
    labels = labelled.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    training = F.pmod(F.xxhash64("doc_id"), F.lit(5)) > 0
    by_hash = [F.xxhash64("doc_id", F.lit(1)), F.col("doc_id")]
    ordinary, toxic = (labels.where(training & (F.col("toxic") == c)).orderBy(*by_hash).limit(class_rows) for c in (0, 1))
    rest = labels.where(~training).orderBy(*by_hash).limit(calibration_rows)
    return F.broadcast(ordinary.unionAll(toxic)), F.broadcast(rest)


def train(
    documents: DataFrame, labelled: DataFrame, class_rows: int = 50_000, calibration_rows: int = 10_000
) -> ToxicityModel:
    """Learn from ``labelled`` (doc_id, toxic 0 or 1) and the texts of ``documents``.

    The shared counts come from all documents.  Four fifths of the labelled ones, but at
    most ``class_rows`` of each class, train the class models; of the rest at most
    ``calibration_rows`` turn evidence into a chance.  Both are picked by a hash of the id,
    and so few ids go to every executor that no text has to move to its label.  Rows without a label or text are left out; a class without rows
    leaves both models alike."""
    texts = documents.select("doc_id", "text").where("text IS NOT NULL")
    known, rest = picked_labels(labelled, class_rows, calibration_rows)
    longer = texts.select("text").mapInArrow(_distinct, "expression long").distinct()
    ending = F.col("expression").bitwiseAND(F.lit((1 << (8 * SHARED_ORDERS[-1])) - 1)).alias("ending")
    shared = longer.groupBy(ending).count().toArrow()
    known = texts.join(known, "doc_id").select("text", "toxic")
    counts = known.mapInArrow(_count, "toxic int, expression long, seen long")
    counts = counts.groupBy("toxic", "expression").agg(F.sum("seen")).toArrow()
    toxic, expression, seen = (counts.column(i).to_numpy() for i in range(3))
    both = len(np.unique(toxic)) == 2
    model = ToxicityModel(
        _by_order(SHARED_ORDERS, *(x.to_numpy() for x in shared.columns)),
        [_by_order(CLASS_ORDERS, expression[toxic == c], seen[toxic == c]) if both else [] for c in (0, 1)],
    )
    rows = evidence_of(texts.join(rest, "doc_id").select("doc_id", "text", "toxic"), model, "toxic int").toArrow()
    x, y = np.log1p(rows.column("evidence").to_numpy()), rows.column("toxic").to_numpy()
    model.slope, model.offset = _logistic(x, y)
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a slightly regularised logistic regression, by damped Newton steps."""
    columns, weights = np.stack([x, np.ones(len(x))], axis=1), np.array([1.0, -2.0])
    for _ in range(100 if len(set(y.tolist())) > 1 else 0):
        p = 1 / (1 + np.exp(-columns @ weights))
        slope = columns.T @ (y - p) - 0.1 * weights
        step = np.linalg.solve((columns.T * (p * (1 - p))) @ columns + 0.1 * np.eye(2), slope)
        weights = weights + step / max(1, np.abs(step).max())  # short steps can't overshoot
    return float(weights[0]), float(weights[1])


def evidence_of(documents: DataFrame, model: ToxicityModel, kept: str = "") -> DataFrame:
    """Per row its ``doc_id``, further columns that ``kept`` declares, ``evidence`` and ``score``."""
    if model.shipped is None:  # sent once
        model.shipped = documents.sparkSession.sparkContext.broadcast(replace(model))
    shipped, scale = model.shipped, ToxicityModel([], [], model.slope, model.offset)
    extra = [x.split()[0] for x in kept.split(", ") if x]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        for batch in batches:
            texts = batch.column("text")
            found = [known.evidence(texts[a:b]) for a, b in slices(texts)]
            evidence = np.concatenate(found) if found else np.zeros(0)
            columns = [batch.column(c) for c in ("doc_id", *extra)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(evidence), pa.array(scale.chance(evidence))], ["doc_id", *extra, "evidence", "score"]
            )

    schema = ", ".join(x for x in ("doc_id long", kept, "evidence double", "score double") if x)
    return documents.select("doc_id", "text", *extra).mapInArrow(score, schema)
