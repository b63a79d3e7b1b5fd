"""Exact ranked search for words, with per-term geometric blocks.

The index holds the terms that the questions use.  It is cut by documents into shards, so a term
that every document has is spread over all of them.  In a shard, the documents of a term's posting
list are clustered by similarity, and each cluster is a block with a summary: the greatest
value that any of its documents has in each term that some question uses together with the list's.
A question's product with a summary is at least the score of every document in the block.  A search goes through a question's terms from the
weightiest on, skips the blocks whose bound stays below the kth score so far, scores the documents
of the others in full, and stops when the terms left can't reach that score together.

A term is a run of letters, digits and non-ASCII characters; only A-Z are lower-cased.  Scores are
integers, so they are the same however the documents are dealt out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import written_once
from tillroll.llm.words import slices, words_of

TERM_BREAKS = np.zeros(256, dtype=bool)
TERM_BREAKS[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
MOST_TERMS = 8192
SHARD_CELLS = 1 << 23
SLICE_BYTES = 2 << 20
BLOCK = 128
SKETCH = 32
# A term's value in a document is below 10^6; a summary has it in this many times fewer steps.
STEP = 4096
INDEX = (
    "doc_ids binary, bounds binary, terms binary, parts binary, "
    "lists binary, list_blocks binary, block_docs binary, docs binary, summaries binary"
)
FOUND = "item int, doc_id long, score long"


@dataclass
class Questions:
    """Items with their terms: ``vocabulary`` has the sorted hashes of all of them, and item ``i``
    uses the terms ``terms[i]`` (numbers in it) ``repeats[i]`` times."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[str | None]) -> Questions:
        words = words_of(pa.array(texts, pa.string()), breaks=TERM_BREAKS)
        vocabulary, places = np.unique(words.hashes, return_inverse=True)
        own = [np.unique(places[a:b], return_counts=True) for a, b in zip(words.bounds, words.bounds[1:])]
        return cls(vocabulary, [t for t, _ in own], [n for _, n in own])

    def partners(self) -> list[np.ndarray]:
        """Per term, the terms of all items that use it; items that share terms share the arrays."""
        using: list[list[int]] = [[] for _ in self.vocabulary]
        for i, terms in enumerate(self.terms):
            for term in terms:
                using[term].append(i)
        known: dict[tuple[int, ...], np.ndarray] = {}
        for items in map(tuple, using):
            if items not in known:
                known[items] = self.terms[items[0]] if len(items) == 1 else np.unique(np.concatenate([self.terms[i] for i in items]))
        return [known[tuple(items)] for items in using]


@dataclass
class Collection:
    """Statistics of all documents: how many have a term, how many terms they have together, and in
    how many each term of the questions occurs."""

    documents: int
    length: int
    frequencies: np.ndarray

    def weights(self) -> np.ndarray:
        n = self.documents
        return np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in self.frequencies], np.int64)

    def parts(self, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term adds per unit of weight to documents of so many terms that have it so many times."""
        norms = 75 + 25 * lengths * self.documents // max(self.length, 1)
        return 1_000_000_000 * times // (1000 * times + 12 * norms)


def _counted(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of terms, and the known terms in it: text, term, and how many times."""
    lengths, cells, times = [], [], []
    for first, last in slices(texts, SLICE_BYTES):
        words = words_of(texts[first:last], breaks=TERM_BREAKS)
        lengths.append(words.counts)
        places = np.searchsorted(vocabulary, words.hashes)
        places[places == len(vocabulary)] = 0
        owners = np.repeat(np.arange(first, last), words.counts)
        known = vocabulary[places] == words.hashes if len(vocabulary) else np.zeros(len(places), dtype=bool)
        cell, n = np.unique(owners[known] * len(vocabulary) + places[known], return_counts=True)
        cells.append(cell)
        times.append(n)
    cells = np.concatenate(cells or [np.zeros(0, np.int64)])
    width = max(len(vocabulary), 1)
    return (
        np.concatenate(lengths or [np.zeros(0, np.int64)]), cells // width, cells % width,
        np.concatenate(times or [np.zeros(0, np.int64)]),
    )


def collection_of(documents: DataFrame, vocabulary: np.ndarray) -> Collection:
    """The statistics over every whole text: one small row per task and term, summed by Spark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(vocabulary) + 2, dtype=np.int64)
        for batch in batches:
            lengths, _, terms, _ = _counted(batch.column(0), vocabulary)
            found[:-2] += np.bincount(terms, minlength=len(vocabulary))
            found[-2:] += [np.count_nonzero(lengths), lengths.sum()]
        places = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(found[places])], ["place", "value"])

    rows = documents.select("text").mapInArrow(count, "place long, value long")
    found = np.zeros(len(vocabulary) + 2, dtype=np.int64)
    for place, value in rows.groupBy("place").agg(F.sum("value")).collect():
        found[place] = value
    return Collection(int(found[-2]), int(found[-1]), found[:-2])


def clusters(points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``points`` in an order that keeps similar ones together, and where each cluster starts.

    Every row joins the one of evenly spread pivots that it has the greatest product with."""
    n = -(-len(points) // most)
    if n < 2:
        return np.arange(len(points)), np.zeros(1, dtype=np.int64)
    pivots = points[np.linspace(0, len(points) - 1, n).astype(np.int64)]
    nearest = (points @ pivots.T).argmax(axis=1)
    order = np.argsort(nearest, kind="stable")
    return order, np.flatnonzero(np.diff(nearest[order], prepend=-1))


def _shard(
    doc_ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, parts: np.ndarray, partners: list[np.ndarray]
) -> pa.RecordBatch:
    """The index of some documents: their terms with values, and the blocks of every term's list."""
    width = len(partners)
    bounds = np.searchsorted(docs, np.arange(len(doc_ids) + 1))
    steps = np.zeros((len(doc_ids), width), dtype=np.uint8)
    steps[docs, terms] = -(-parts // STEP)
    spread = np.random.RandomState(7).standard_normal((width, SKETCH)).astype(np.float32)
    sketches = steps.astype(np.float32) @ spread
    sketches /= np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)
    by_term = np.argsort(terms, kind="stable")
    lists, firsts = np.unique(terms[by_term], return_index=True)
    postings = docs[by_term]
    list_blocks, block_docs, summaries = [0], [0], []
    for term, first, last in zip(lists, firsts, np.append(firsts, len(terms))[1:]):
        own = postings[first:last]
        order, starts = clusters(sketches[own], BLOCK)
        postings[first:last] = own[order]
        summaries.append(np.maximum.reduceat(steps[own[order][:, None], partners[term]], starts, axis=0).ravel())
        block_docs.extend(first + np.append(starts, len(own))[1:])
        list_blocks.append(len(block_docs) - 1)
    summaries = np.concatenate([np.zeros(0, np.uint8), *summaries])
    columns = (
        doc_ids, bounds.astype(np.int32), terms.astype(np.int32), parts.astype(np.int32), lists.astype(np.int32),
        np.array(list_blocks, np.int32), np.array(block_docs, np.int32), postings.astype(np.int32), summaries,
    )
    return pa.RecordBatch.from_arrays(
        [pa.array([c.tobytes()], pa.binary()) for c in columns], [c.split()[0] for c in INDEX.split(", ")]
    )


def build_index(documents: DataFrame, questions: Questions, collection: Collection) -> DataFrame:
    """Write the shards of an index for ``questions``, a row each.

    A shard has as many documents as keep its table of documents and terms within a fixed size."""
    most = max(SHARD_CELLS // max(len(questions.vocabulary), 1), 1)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partners, waiting, held = questions.partners(), [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            lengths, docs, terms, times = _counted(batch.column(1), questions.vocabulary)
            parts = collection.parts(times, lengths[docs])
            for first in range(0, len(ids), most):
                last = min(first + most, len(ids))
                if held + last - first > most:
                    yield _joined(waiting, partners)
                    waiting, held = [], 0
                a, b = np.searchsorted(docs, [first, last])
                waiting.append((ids[first:last], docs[a:b] - first + held, terms[a:b], parts[a:b]))
                held += last - first
        if held:
            yield _joined(waiting, partners)

    known = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return written_once(known.mapInArrow(build, INDEX), "lexical_index")


def _joined(waiting: list[tuple], partners: list[np.ndarray]) -> pa.RecordBatch:
    return _shard(*[np.concatenate(column) for column in zip(*waiting)], partners)


class Shard:
    """A stored shard, ready for questions."""

    def __init__(self, batch: pa.RecordBatch, row: int, partners: list[np.ndarray]):
        width = len(partners)
        kinds = (np.int64, *[np.int32] * 7, np.uint8)
        stored = [np.frombuffer(c[row].as_py(), kind) for c, kind in zip(batch.columns, kinds)]
        self.ids, bounds, terms, parts, lists, self.list_blocks, self.block_docs, self.docs, self.summaries = stored
        self.values = np.zeros((len(self.ids), width), dtype=np.int32)
        self.values[np.repeat(np.arange(len(self.ids)), np.diff(bounds)), terms] = parts
        self.greatest = self.values.max(axis=0, initial=0).astype(np.int64)
        self.partners = partners
        sizes = np.diff(self.list_blocks) * [len(partners[t]) for t in lists]
        self.list_summaries = np.append(0, np.cumsum(sizes)).astype(np.int64)
        self.list_of = np.full(width, -1)
        self.list_of[lists] = np.arange(len(lists))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, ids: np.ndarray, scores: np.ndarray) -> tuple:
        """The ``k`` best of this shard's documents and the given ones, ties to smaller ids."""
        reach = weights * self.greatest[terms]
        order = np.argsort(-reach, kind="stable")
        left = reach[order][::-1].cumsum()[::-1]
        seen = np.zeros(len(self.ids), dtype=bool)
        for term, rest in zip(terms[order], left):
            needed = scores[-1] if len(scores) == k else 1
            if rest < max(needed, 1):
                break
            own = self.list_of[term]
            first, last = self.list_blocks[own : own + 2]
            summaries = self.summaries[self.list_summaries[own] : self.list_summaries[own + 1]].reshape(last - first, -1)
            asked = np.searchsorted(self.partners[term], terms)
            bounds = summaries[:, asked].astype(np.int64) @ weights * STEP
            open_blocks = first + np.flatnonzero(bounds >= needed)
            if not len(open_blocks):
                continue
            docs = np.concatenate([self.docs[self.block_docs[b] : self.block_docs[b + 1]] for b in open_blocks])
            docs = docs[~seen[docs]]
            seen[docs] = True
            found = self.values[docs[:, None], terms].astype(np.int64) @ weights
            good = found >= max(needed, 1)
            ids, scores = np.concatenate([ids, self.ids[docs[good]]]), np.concatenate([scores, found[good]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores


def _search(questions: Questions, weights: np.ndarray, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, dtype=np.int64)
        best, partners = [(none, none)] * len(questions.terms), questions.partners()
        for batch in batches:
            for row in range(len(batch)):
                shard = Shard(batch, row, partners)
                for i, (terms, repeats) in enumerate(zip(questions.terms, questions.repeats)):
                    best[i] = shard.search(terms, repeats * weights[terms], k, *best[i])
        items = np.repeat(np.arange(len(best), dtype=np.int32), [len(ids) for ids, _ in best])
        ids, scores = (np.concatenate([none, *column]) for column in zip((none, none), *best))
        yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    return search


def _question_blocks(items: DataFrame) -> Iterator[tuple[list, Questions]]:
    """The items in blocks of about ``MOST_TERMS`` terms; a longer one has a block to itself."""
    ids, texts, held = [], [], 0
    for item_id, text in items.toLocalIterator():
        size = len(Questions.of([text]).vocabulary)
        if ids and held + size > MOST_TERMS:
            yield ids, Questions.of(texts)
            ids, texts, held = [], [], 0
        ids.append(item_id)
        texts.append(text)
        held += size
    if ids:
        yield ids, Questions.of(texts)


def ranked(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that fit each item best: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``,
    ties to the smaller doc_id.

    ``documents`` and ``items`` have ``doc_id`` or ``item_id`` and ``text``; other columns are ignored.
    A document's score sums over the item's terms, repeats included, the term's weight times what
    the document has of it.  Documents with a score of 0 aren't listed, so null and empty texts never
    are, and items without a known term have no rows.  Documents without an id count in the
    statistics only, and repeated ones are listed each.  An item that is repeated with the same
    text is asked once.  Each block of items reads the documents anew.
    """
    spark = documents.sparkSession
    asked = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct().orderBy("item_id", "text")
    results = [spark.createDataFrame([], f"item_id long, {FOUND}")]
    for ids, questions in _question_blocks(asked):
        collection = collection_of(documents, questions.vocabulary)
        index = build_index(documents, questions, collection)
        found = index.mapInArrow(_search(questions, collection.weights(), k), FOUND)
        names = spark.createDataFrame([(i, item_id) for i, item_id in enumerate(ids)], "item int, item_id long")
        results.append(found.join(F.broadcast(names), "item").select("item_id", "item", "doc_id", "score"))
    order = Window.partitionBy("item_id", "item").orderBy(F.desc("score"), "doc_id")
    best = reduce(DataFrame.unionByName, results).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")
