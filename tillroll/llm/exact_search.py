"""Exact nearest neighbours by inner product with vector-approximation files.

Vectors are stored in chunks, each with its approximation in columns of its own: every
dimension is cut into equal cells, and a vector is known by the lower edges of its cells.
Cells bound every score from below and above.  A first scan reads the cells alone and finds
for each query a score that k vectors are sure to reach.  The second scan reads exact vectors
only where the upper bound reaches that score, in the order of the bounds, until no other can
be among the k best.  Queries are packed in blocks, and each block meets each chunk in one
step of a bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import written_once

CELLS = 64
CHUNK_ROWS = 4096
BLOCK_ROWS = 1024
CHUNK = "ids binary, width int, low binary, cell binary, cells binary, vectors binary"
BLOCK = "query_ids binary, length int, queries binary, limits binary"
FOUND = "query_id long, vec_id long, score long"


def _grouped(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """Up to ``most`` vectors of one length at a time: the length, the other columns and the vectors."""
    waiting: dict[int, list[tuple]] = {}

    def joined(width: int) -> tuple[int, list[np.ndarray], np.ndarray]:
        *columns, vectors = (np.concatenate(x) for x in zip(*waiting.pop(width)))
        return width, columns, vectors

    for batch in batches:
        *columns, values = batch.columns
        bounds, flat = values.offsets.to_numpy(), values.values.to_numpy()
        widths = np.diff(bounds)
        for width in np.unique(widths).tolist():
            rows = np.flatnonzero(widths == width)
            for first in range(0, len(rows), most):
                part = rows[first : first + most]
                vectors = flat[bounds[:-1][part][:, None] + np.arange(width)]
                waiting.setdefault(width, []).append((*[c.to_numpy()[part] for c in columns], vectors))
                if sum(len(x[-1]) for x in waiting[width]) >= most:
                    yield joined(width)
    for width in list(waiting):
        yield joined(width)


class Approximation:
    """The cells of a chunk's vectors: each value lies between ``edges`` and ``edges + cell - 1``."""

    def __init__(self, low: np.ndarray, cell: np.ndarray, cells: np.ndarray):
        self.low, self.cell, self.cells = low, cell, cells

    @classmethod
    def of(cls, vectors: np.ndarray) -> Approximation:
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        cell = np.maximum(-(-(high - low + 1) // CELLS), 1)
        return cls(low, cell, ((vectors - low) // cell).astype(np.uint8))

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """At most and at least the score of every query (rows) with every vector (columns)."""
        edges = (self.low + self.cells * self.cell).astype(np.float64)
        asked, room = queries.astype(np.float64), (self.cell - 1).astype(np.float64)
        rounding = 1e-12 * (np.abs(asked) @ (np.abs(edges).max(axis=0, initial=0) + room))
        scores = asked @ edges.T
        return (
            scores + (np.minimum(asked, 0) @ room - rounding)[:, None],
            scores + (np.maximum(asked, 0) @ room + rounding)[:, None],
        )


def _stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for width, (ids,), vectors in _grouped(batches, CHUNK_ROWS):
        known = Approximation.of(vectors)
        columns = [pa.array([x.tobytes()], pa.binary()) for x in (ids, known.low, known.cell, known.cells, vectors)]
        columns.insert(1, pa.array([width], pa.int32()))
        yield pa.RecordBatch.from_arrays(columns, ["ids", "width", "low", "cell", "cells", "vectors"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for width, (ids, limits), vectors in _grouped(batches, BLOCK_ROWS):
        columns = [pa.array([x.tobytes()], pa.binary()) for x in (ids, vectors, limits.astype(np.float64))]
        columns.insert(1, pa.array([width], pa.int32()))
        yield pa.RecordBatch.from_arrays(columns, ["query_ids", "length", "queries", "limits"])


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each chunk with each block of queries: ids, approximation, stored vectors if read, and the queries."""
    for batch in batches:
        for row in batch.to_pylist():
            width = row["width"]
            low, cell = (np.frombuffer(row[c], np.int64) for c in ("low", "cell"))
            cells = np.frombuffer(row["cells"], np.uint8).reshape(-1, width)
            vectors = np.frombuffer(row.get("vectors", b""), np.int64).reshape(-1, width)
            yield (
                np.frombuffer(row["ids"], np.int64), Approximation(low, cell, cells), vectors,
                np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["queries"], np.int64).reshape(-1, width),
                np.frombuffer(row["limits"], np.float64),
            )


def _reached(k: int):
    """Per query and chunk, a score that k of the chunk's other vectors are sure to reach."""

    def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, known, _, query_ids, queries, _ in _met(batches):
            least, _ = known.bounds(queries)
            least[query_ids[:, None] == ids] = -np.inf
            if len(ids) >= k:
                sure = np.partition(least, -k, axis=1)[:, -k]
                yield pa.RecordBatch.from_arrays([pa.array(query_ids), pa.array(sure)], ["query_id", "sure"])

    return reached


def best_of(
    ids: np.ndarray, vectors: np.ndarray, most: np.ndarray, query: np.ndarray, own_id: int, limit: float, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of the k best others that may reach ``limit``, ties to smaller ids.

    ``most`` bounds every score from above; vectors are read in its order."""
    near = np.flatnonzero((most >= limit) & (ids != own_id))
    near = near[np.argsort(-most[near], kind="stable")]
    scores, read = np.zeros(0, dtype=np.int64), 0
    while read < len(near) and (read < k or most[near[read]] >= np.partition(scores, -k)[-k]):
        more = near[read : read + max(k, read)]
        scores = np.concatenate([scores, vectors[more] @ query])
        read += len(more)
    best = np.lexsort((ids[near[:read]], -scores))[:k]
    return ids[near[best]], scores[best]


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, known, vectors, query_ids, queries, limits in _met(batches):
            _, most = known.bounds(queries)
            found = [best_of(ids, vectors, m, q, i, limit, k) for m, q, i, limit in zip(most, queries, query_ids, limits)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(query_ids, [len(x) for x, _ in found])),
                    pa.array(np.concatenate([x for x, _ in found])),
                    pa.array(np.concatenate([x for _, x in found])),
                ],
                ["query_id", "vec_id", "score"],
            )

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Per query the ``k`` highest integer inner products with the vectors of other ids:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller vec_id.

    Both tables have ``vec_id`` and ``vector`` (array of long).  Only vectors of the same
    length are compared.  Rows with a null id, no vector, an empty one or a null in it take
    no part.  Repeated rows are candidates each, but an id is asked once, with the least of
    its vectors if they differ; other columns are ignored."""
    known = "vec_id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL)"
    rows = vectors.where(known).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    asked = queries.where(known).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    asked = written_once(asked.groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    blocks_wanted = -(-asked.count() // BLOCK_ROWS)
    chunks = written_once(rows.mapInArrow(_stored, CHUNK), "approximation_files")

    def meeting(stored: DataFrame, limited: DataFrame) -> DataFrame:
        """Every block of queries has to see every chunk; the rows that meet here are whole blocks."""
        dealt = limited.select("vec_id", "limit", "vector").repartition(max(blocks_wanted, 1))
        blocks = written_once(dealt.mapInArrow(_blocks, BLOCK), "query_blocks")
        return stored.crossJoin(blocks).where("width = length")

    anything = F.lit(float("-inf"))
    sure = meeting(chunks.drop("vectors"), asked.withColumn("limit", anything)).mapInArrow(_reached(k), "query_id long, sure double")
    limits = sure.groupBy(F.col("query_id").alias("vec_id")).agg(F.max("sure").alias("limit"))
    limited = asked.join(limits, "vec_id", "left").withColumn("limit", F.coalesce("limit", anything))
    found = meeting(chunks, limited).mapInArrow(_search(k), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
