"""Product codes for vectors, with codebooks learnt exactly from all of them.

A vector of integers is cut into equal parts, and every part is replaced by the number of the
nearest entry in that part's codebook.  Learning reassigns all parts again and again, so the parts
are laid out for it once: each chunk of vectors keeps the parts of one position sorted along a
Hilbert curve, in flat blocks of neighbours, and every block stores the box around its parts and
their sum.  In each round the distances from a box to the entries rule out most of the codebook for
the whole block.  Where one entry is left, the stored sum stands for the block; otherwise small
integer kernels compare its parts with the entries on its shortlist.  Results are exact integers,
so they don't depend on how the vectors are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tillroll.llm.storage import written_once

BLOCK = 32
CHUNK_VALUES = 1 << 21
# Squared distances of parts, and their sums over a vector, stay within 64 bits.
LARGEST = 1 << 26


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Row numbers of ``points`` (integers, a row each) in the order of a Hilbert curve.

    The coordinates are scaled to as many bits as fit 62 together, 8 at most each; of more than 62
    dimensions the first 62 count."""
    points = points[:, :62]
    n, width = points.shape
    bits = min(8, 62 // width)
    low, high = points.min(axis=0), points.max(axis=0)
    axes = ((points - low) * ((1 << bits) - 1) // np.maximum(high - low, 1)).T.copy()
    for bit in range(bits - 1, 0, -1):
        mask, below = 1 << bit, (1 << bit) - 1
        for i in range(width):
            swapped = np.where(axes[i] & mask, 0, (axes[0] ^ axes[i]) & below)
            axes[0] ^= np.where(axes[i] & mask, below, swapped)
            axes[i] ^= swapped
    for i in range(1, width):
        axes[i] ^= axes[i - 1]
    flips = np.zeros(n, dtype=np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    place = np.zeros(n, dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | ((axis ^ flips) >> bit & 1)
    return np.argsort(place, kind="stable")


class Blocks:
    """The parts of one position in a chunk: sorted, in blocks with their boxes and sums."""

    def __init__(self, points: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray):
        self.points, self.order, self.low, self.high, self.sums = points, order, low, high, sums
        self.starts = np.arange(0, len(points), BLOCK)
        self.counts = np.diff(np.append(self.starts, len(points)))

    @classmethod
    def of(cls, points: np.ndarray) -> Blocks:
        order = hilbert_order(points)
        points, starts = points[order], np.arange(0, len(points), BLOCK)
        return cls(
            points, order, np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts),
            np.add.reduceat(points, starts),
        )

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """Which entries (columns) can be the nearest to a part of each block (rows)."""
        below = self.low[:, None, :] - entries
        above = entries - self.high[:, None, :]
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        return least <= most.min(axis=1)[:, None]

    def nearest(self, entries: np.ndarray, lists: np.ndarray, blocks: np.ndarray) -> Iterator[tuple]:
        """For ``blocks`` (numbers): the rows of their parts in ``points``, each one's nearest entry,
        ties to the lower number, and its squared distance."""
        sizes = lists[blocks].sum(axis=1)
        # shortlists come first in each row, in ascending order of entries
        listed = np.argsort(~lists[blocks], axis=1, kind="stable")
        longest = 1
        while len(blocks) and longest < 2 * len(entries):
            among = np.flatnonzero((sizes <= longest) & (sizes > longest // 2))
            if len(among):
                few = listed[among, : min(longest, len(entries))]
                rows = self.starts[blocks[among]][:, None] + np.arange(BLOCK)
                real = rows < len(self.points)
                parts = self.points[np.where(real, rows, 0)]
                distances = np.zeros((*rows.shape, few.shape[1]), dtype=np.int64)
                for i in range(entries.shape[1]):
                    distances += (parts[:, :, i, None] - entries[few, i][:, None, :]) ** 2
                best = distances.argmin(axis=2)
                found = np.take_along_axis(few, best, axis=1)
                away = np.take_along_axis(distances, best[:, :, None], axis=2)[:, :, 0]
                yield rows[real], found[real], away[real]
            longest *= 2

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """Per entry, the number of parts nearest to it and their sum, a row each."""
        found = np.zeros((len(entries), 1 + entries.shape[1]), dtype=np.int64)
        lists = self.shortlists(entries)
        alone = lists.sum(axis=1) == 1
        np.add.at(found, lists[alone].argmax(axis=1), np.column_stack([self.counts[alone], self.sums[alone]]))
        for rows, nearest, _ in self.nearest(entries, lists, np.flatnonzero(~alone)):
            order = np.argsort(nearest, kind="stable")
            own, first = np.unique(nearest[order], return_index=True)
            parts = np.column_stack([np.ones(len(rows), dtype=np.int64), self.points[rows]])
            found[own] += np.add.reduceat(parts[order], first)
        return found

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every part and its squared distance, in the chunk's own order."""
        codes, errors = np.zeros(len(self.points), np.uint8), np.zeros(len(self.points), np.int64)
        for rows, nearest, away in self.nearest(entries, self.shortlists(entries), np.arange(len(self.starts))):
            codes[self.order[rows]], errors[self.order[rows]] = nearest, away
        return codes, errors


COLUMNS = ("points", "order", "low", "high", "sums")
STORED = (np.int32, np.int32, np.int32, np.int32, np.int64)


def _laid_out(parts: int, width: int):
    """Chunks of vectors: their other columns as they are, and one row of blocks per part."""
    most = max(CHUNK_VALUES // width, BLOCK)

    def chunk(rows: list[pa.StructArray], vectors: list[np.ndarray]) -> pa.RecordBatch:
        rows, vectors = pa.concat_arrays(rows), np.concatenate(vectors)
        laid = [Blocks.of(vectors[:, i : i + width // parts]) for i in range(0, width, width // parts)]
        stored = [
            pa.array([[getattr(b, name).astype(kind).tobytes() for b in laid]], pa.list_(pa.binary()))
            for name, kind in zip(COLUMNS, STORED)
        ]
        whole = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
        return pa.RecordBatch.from_arrays([whole, *stored], ["rows", *COLUMNS])

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, vectors, held = [], [], 0
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            padded = np.zeros((len(batch), width), dtype=np.int64)
            padded[:, : values.shape[1]] = values
            for first in range(0, len(batch), most):
                rows.append(batch.column(0)[first : first + most])
                vectors.append(padded[first : first + most])
                held += len(vectors[-1])
                if held >= most:
                    yield chunk(rows, vectors)
                    rows, vectors, held = [], [], 0
        if held:
            yield chunk(rows, vectors)

    return lay_out


def _read(batch: pa.RecordBatch, row: int, width: int) -> Iterator[Blocks]:
    """The stored blocks of every part."""
    stored = [batch.column(name)[row].as_py() for name in COLUMNS]
    for values in zip(*stored):
        points, order, *boxes = [np.frombuffer(v, kind).astype(np.int64) for v, kind in zip(values, STORED)]
        yield Blocks(points.reshape(-1, width), order, *[b.reshape(-1, width) for b in boxes])


def _totals(books: np.ndarray):
    """Counts and sums over a task's chunks, as (place, value) rows."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
        for batch in batches:
            for row in range(len(batch)):
                for i, blocks in enumerate(_read(batch, row, books.shape[2])):
                    found[i] += blocks.totals(books[i])
        places = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(found.ravel()[places])], ["place", "value"])

    return totals


def _codes(books: np.ndarray):
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                found = [blocks.codes(book) for blocks, book in zip(_read(batch, row, books.shape[2]), books)]
                code = np.column_stack([c for c, _ in found])
                flat = pa.FixedSizeBinaryArray.from_buffers(pa.binary(len(books)), len(code), [None, pa.py_buffer(code.tobytes())])
                rows = batch.column("rows")[row].values
                yield pa.RecordBatch.from_arrays(
                    [rows, flat.cast(pa.binary()), pa.array(sum(e for _, e in found))], ["row", "code", "error"]
                )

    return codes


def encode(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code`` (binary, a byte per part: the number of the nearest entry) and ``error``
    (squared distance between the vector and its entries) instead of ``vector``, and the codebooks as
    integers by part, entry and position.

    ``vectors`` has ``vec_id`` and ``vector`` (array of long).  The codebooks start as the parts of the
    ``entries`` (256 at most) vectors of the smallest ids, or of all if there are fewer.  Each round
    replaces an entry by the mean of the parts nearest to it, rounded down; an entry without any
    stays.  Lengths that ``parts`` doesn't divide are filled up with zeros.  No part is taken by rows
    without an id or a vector, vectors with a null or a value beyond 2^26 either way, and those of
    another length than the first id's.  Repeated rows count each; other columns stay, but for ones
    named ``code`` or ``error``.
    """
    small = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    known = vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & small)
    first = known.select("vec_id", F.col("vector").cast("array<long>")).orderBy("vec_id", "vector").limit(entries).collect()
    length = len(first[0]["vector"]) if first else parts
    width = -(-length // parts) * parts
    start = [r["vector"] + [0] * (width - length) for r in first if len(r["vector"]) == length]
    books = np.array(start, dtype=np.int64).reshape(len(start), parts, width // parts).transpose(1, 0, 2).copy()

    kept = [c for c in vectors.columns if c not in ("vector", "code", "error")]
    rows = known.where(F.size("vector") == length).select(
        F.struct(*kept).alias("row"), F.col("vector").cast("array<long>").alias("vector")
    )
    layout = StructType([StructField("rows", ArrayType(rows.schema["row"].dataType))])
    for name in COLUMNS:
        layout.add(name, ArrayType(BinaryType()))
    chunks = written_once(rows.mapInArrow(_laid_out(parts, width), layout), "vector_blocks")

    for _ in range(rounds if start else 0):
        found = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
        sums = chunks.drop("rows").mapInArrow(_totals(books), "place long, value long").groupBy("place").agg(F.sum("value"))
        # one number per value of the codebooks
        for place, value in sums.collect():
            found.flat[place] = value
        counts = found[:, :, :1]
        books = np.where(counts > 0, found[:, :, 1:] // np.maximum(counts, 1), books)

    result = StructType([rows.schema["row"], StructField("code", BinaryType()), StructField("error", LongType())])
    return chunks.mapInArrow(_codes(books), result).select("row.*", "code", "error"), books
