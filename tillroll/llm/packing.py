"""Documents packed into training sequences: concatenate everything, then cut.

The first pass encodes every text, writes the ids and counts them per partition.
Prefix sums over the partitions' totals give each document its place in the one
long stream of all ids, and the second pass cuts that stream every ``length``
ids.  A window that crosses from one document or partition to the next is held
together by its ``sequence_id`` alone: each row says where its piece lies in the
window.  Only the last sequence can need padding.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import written_once
from tillroll.llm.tokens import encoder_for

ENCODED = "doc_id long, part int, before long, tokens long, ids binary"
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _encode(tokenizer: str, end_id: int):
    end = struct.pack("<I", end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, total = encoder_for(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = batch.slice(first, 500)
                ids = [encoder.encode(x.as_py()) + end for x in rows.column(1)]
                counts = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                before = total + np.cumsum(counts) - counts
                total += int(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.array(np.full(len(ids), part, dtype=np.int32)),
                        pa.array(before),
                        pa.array(counts),
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "part", "before", "tokens", "ids"],
                )
        encoder.clear()  # the process may do other work next

    return encode


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, at, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                ids = ids.as_py()
                total, start = len(ids) // 4, 0
                while start < total:
                    sequence, offset = divmod(at + start, length)
                    size = min(length - offset, total - start)
                    rows.append((doc_id, start, size, ids[4 * start : 4 * (start + size)], total, sequence, offset))
                    start += size
            if rows:
                types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
                names = [x.split()[0] for x in PIECES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    return cut


def pack(documents: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Cut all texts, each with ``end_id`` after it, into sequences of ``length`` ids.

    Returns one row per piece of a document: ``doc_id``, ``start`` (ids of the
    document before the piece), ``length``, ``ids`` (unsigned 32-bit little-endian
    integers), ``doc_tokens`` (all ids of the document), ``sequence_id`` and
    ``offset`` (the piece's place in its sequence).  Sequences are numbered from 0
    without gaps.  A null or empty text is its end id alone; repeated rows are
    packed each; an empty table gives no rows."""
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    encoded = written_once(texts.mapInArrow(_encode(tokenizer, end_id), ENCODED), "packing")
    totals = encoded.groupBy("part").agg(F.max(F.col("before") + F.col("tokens")).alias("total"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("part", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("first"))
    # one row per partition of the input, so small enough for every executor
    placed = encoded.join(F.broadcast(firsts), "part").select(
        "doc_id", (F.col("first") + F.col("before")).alias("at"), "ids"
    )
    return placed.mapInArrow(_cut(length), PIECES)
