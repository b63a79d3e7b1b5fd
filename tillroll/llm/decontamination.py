"""Benchmark decontamination by spaced seeds.

A seed is a fixed mask over neighbouring words: it hashes the words at its marked
places and ignores the others, so a passage is still found where single words were
replaced.  Documents whose seed hashes occur in the benchmark are compared with
that benchmark item word by word around the hit.  An overlap counts from ``LEAST``
words on in which most words agree, or if it has four fifths of the item's words.
Items of fewer than ``LONG`` words have seeds of their own, which miss no such copy.

The benchmark is read in blocks of a bounded size; each block's seeds go to every
executor, and the documents pass by without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import U64, slices, windows, words_of

# Masks of 12 words with 8 marked places each.
MASKS = ("111010110101", "110110010111", "101101110011")
SEEDS = tuple(tuple(i for i, mark in enumerate(mask) if mark == "1") for mask in MASKS)
SPAN = len(MASKS[0])
LEAST = 13
SHORTEST = 5
LONG = 18
MISMATCH = 2
BLOCK_BYTES = 16 << 20
OVERLAPS = "doc_id long, item_id long, first_word long, last_word long, equal_words long"


def _short_seeds(size: int) -> list[tuple[int, ...]]:
    """Marked places for an item of ``size`` words.  With a fifth of the words replaced, two of
    the blocks it is cut into are still whole, and every two blocks make a seed."""
    blocks = np.array_split(np.arange(size), size // 5 + 2)
    return [tuple(np.concatenate(pair).tolist()) for pair in combinations(blocks, 2)]


@dataclass
class Benchmark:
    """A block's words and sorted seeds."""

    item_ids: list
    hashes: np.ndarray
    bounds: np.ndarray
    seeds: list[tuple[tuple[int, ...], int, np.ndarray, np.ndarray]]


def _benchmark(items: pa.Table) -> Benchmark:
    texts = items.column("text").combine_chunks() if len(items) else pa.array([], pa.string())
    words = words_of(texts, split_at_signs=True)
    counts = words.counts
    seeds = []
    shapes = [(seed, n, None) for n, seed in enumerate(SEEDS)]
    for size in range(SHORTEST, LONG):
        if (counts == size).any():
            shapes += [(seed, 100 * size + n, size) for n, seed in enumerate(_short_seeds(size))]
    for shape, number, size in shapes:
        if size is None:
            places = [np.arange(words.bounds[i], words.bounds[i + 1] - shape[-1]) for i in np.flatnonzero(counts >= SPAN)]
        else:
            places = [words.bounds[:-1][counts == size] + shape[0]]
            shape = tuple(place - shape[0] for place in shape)
        places = np.concatenate(places) if places else np.zeros(0, np.int64)
        keys = windows(words.hashes, shape, number)[places] if len(places) else np.zeros(0, U64)
        order = np.argsort(keys, kind="stable")
        seeds.append((shape, number, keys[order], places[order]))
    return Benchmark(items.column("item_id").to_pylist(), words.hashes, words.bounds, seeds)


def _best_run(equal: np.ndarray) -> tuple[int, int, int]:
    """The stretch with the most equal words after MISMATCH off for each unequal one: start, end, equal."""
    sums = np.concatenate([[0], np.cumsum(np.where(equal, 1, -MISMATCH))])
    lowest = np.minimum.accumulate(sums)
    end = int(np.argmax(sums - lowest))
    start = int(np.flatnonzero(sums[: end + 1] == lowest[end])[-1])
    return start, end, int(equal[start:end].sum())


def _overlaps(known: Benchmark, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
    """Text, item, first and last word in the text and equal words of each overlap."""
    words = words_of(texts, split_at_signs=True)
    hits = []
    for shape, number, keys, places in known.seeds:
        if not len(keys):
            continue
        marks = np.zeros(1 << 20, dtype=bool)
        marks[(keys >> U64(44)).astype(np.int64)] = True
        found = windows(words.hashes, shape, number)
        at = np.flatnonzero(marks[(found >> U64(44)).astype(np.int64)])
        first, last = np.searchsorted(keys, found[at]), np.searchsorted(keys, found[at], side="right")
        times = last - first
        at, first, own = np.repeat(at, times), np.repeat(first, times), times[times > 0]
        rank = np.arange(len(at)) - np.repeat(np.cumsum(own) - own, own)
        hits.append(np.stack([at, places[first + rank]], axis=1))
    hits = np.concatenate(hits) if hits else np.zeros((0, 2), np.int64)
    text = np.searchsorted(words.bounds, hits[:, 0], side="right") - 1
    item = np.searchsorted(known.bounds, hits[:, 1], side="right") - 1
    for t, i, shift in np.unique(np.stack([text, item, hits[:, 0] - hits[:, 1]], axis=1), axis=0).tolist():
        first = max(known.bounds[i], words.bounds[t] - shift)
        last = min(known.bounds[i + 1], words.bounds[t + 1] - shift)
        equal = known.hashes[first:last] == words.hashes[first + shift : last + shift]
        start, end, same = _best_run(equal)
        size = known.bounds[i + 1] - known.bounds[i]
        if end - start < min(LEAST, size) and 5 * equal.sum() >= 4 * size:
            places = np.flatnonzero(equal)
            start, end, same = int(places[0]), int(places[-1]) + 1, len(places)
        if end - start >= min(LEAST, size) or 5 * same >= 4 * size:
            begin = int(first + shift + start - words.bounds[t])
            yield t, i, begin, begin + end - start - 1, same


def find_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per benchmark item (item_id, text) and place where a document repeats it:
    the document's first and last word there and how many words are equal.

    Case and punctuation don't count.  An overlap has 13 words or more, with at most
    about one in three replaced, or four fifths of the item's words in their places.  An
    item with fewer than 5 words is left out, as are null texts.  Repeated rows repeat their overlaps."""
    spark = documents.sparkSession
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    texts = documents.where("text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        shipped = spark.sparkContext.broadcast(_benchmark(block.toArrow()))  # about BLOCK_BYTES of text
        here = texts.mapInArrow(_search(shipped), OVERLAPS)
        found = here if found is None else found.unionAll(here)
    return found


def _search(shipped):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in OVERLAPS.split(", ")]
        for batch in batches:
            ids, rows = batch.column(0), []
            for a, b in slices(batch.column(1)):
                for t, i, *rest in _overlaps(shipped.value, batch.column(1)[a:b]):
                    rows.append((ids[a + t].as_py(), shipped.value.item_ids[i], *rest))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], names)

    return search


def without_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark item; those without a doc_id stay."""
    return documents.join(find_overlaps(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
