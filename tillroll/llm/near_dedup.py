"""Near-duplicate documents by fast similarity sketches, banding and exact comparison.

Documents are sets of word shingles.  Equal sets are one class from the start.  A
sketch of each class is cut into bands, and classes that agree in a whole band share
a bucket: with 36 bands of 5 coordinates, two sets of similarity 0.8 miss each other
once in about 1.6 million pairs.  Inside a bucket all sets are compared exactly.  A
bucket of more than ``BLOCK`` sets is split, and every two of its blocks meet in a
task of their own; a task returns which sets hang together, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.sketches import band_keys, similarity_sketches
from tillroll.llm.storage import written_once
from tillroll.llm.words import U64, mix, shingles_of, slices, words_of

BANDS = 36
ROWS = 5
BLOCK = 256
COLUMNS = 8192
SKETCHED = "doc_id long, n_shingles long, low long, high long, bands array<bigint>"


def _sketch(size: int):
    """Per text its number of shingles, a 128-bit digest of their set and its band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                found, owners = shingles_of(words_of(batch.column(1)[a:b]), size)
                counts = np.bincount(owners, minlength=b - a)
                digests = []
                for seed in (1, 2):
                    sums = np.zeros(len(found) + 1, dtype=U64)
                    np.cumsum(mix(found + U64(seed)), out=sums[1:])
                    ends = np.cumsum(counts)
                    digests.append((sums[ends] - sums[ends - counts]).view(np.int64))
                bands = band_keys(similarity_sketches(found, owners, b - a, BANDS * ROWS), ROWS).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[a:b],
                        pa.array(counts),
                        *map(pa.array, digests),
                        pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel()),
                    ],
                    ["doc_id", "n_shingles", "low", "high", "bands"],
                )

    return sketch


def _tied(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that hold together all sets which exact comparisons connect."""
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(count), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    column = np.cumsum(new) - 1
    if count == 2:
        common = len(values) - column[-1] - 1
        return [(ids[0], ids[1])] if 100 * common >= percent * (sizes.sum() - common) else []
    common = np.zeros((count, count), dtype=np.float32)
    shared = np.bincount(column)[column] > 1
    column, owners = np.unique(column[shared], return_inverse=True)[1], owners[shared]
    for first in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        held = np.zeros((count, COLUMNS), dtype=np.float32)
        held[owners[a:b], column[a:b] - first] = 1
        common += held @ held.T
    common = np.rint(common).astype(np.int64)
    near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    links, todo = [], np.ones(count, dtype=bool)
    for i in range(count):
        if todo[i]:
            todo[i] = False
            waiting = [i]
            while waiting:
                met = np.flatnonzero(near[waiting.pop()] & todo)
                todo[met] = False
                waiting.extend(met.tolist())
                links.extend((ids[i], ids[j]) for j in met)
    return links


def _compare(size: int, percent: int):
    """Compare the sets of each group; a group's rows (its number, doc_id, text) follow one another."""

    def links_of(rows: pa.Table) -> pa.RecordBatch | None:
        groups, ids = rows.column(0).to_numpy(), rows.column(1).to_numpy()
        texts, found = rows.column(2).combine_chunks(), []
        bounds = np.flatnonzero(np.diff(groups)) + 1
        sets: list[np.ndarray] = []
        for a, b in slices(texts):
            hashes, owners = shingles_of(words_of(texts[a:b]), size)
            sets.extend(np.split(hashes, np.searchsorted(owners, np.arange(1, b - a))))
        for first, last in zip([0, *bounds.tolist()], [*bounds.tolist(), len(ids)]):
            own, places = np.unique(ids[first:last], return_index=True)
            if len(own) > 1:
                found.extend(_tied(own, [sets[first + i] for i in places], percent))
        if found:
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])
        return None

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            changes = np.flatnonzero(np.diff(batch.column(0).to_numpy())) + 1
            starts_new = waiting and waiting[-1].column(0)[-1] != batch.column(0)[0]
            cut = int(changes[-1]) if len(changes) else 0
            if cut or starts_new:
                if links := links_of(pa.Table.from_batches([*waiting, batch.slice(0, cut)])):
                    yield links
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting and (links := links_of(pa.Table.from_batches(waiting))):
            yield links

    return compare


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``, the least doc_id that links reach.

    Two documents are linked if their sets of ``size``-word shingles have at least
    ``percent`` hundredths of their union in common; a text with fewer words is one
    shingle.  Null and empty texts have none and are linked with nothing.  Repeated rows
    come back each; rows without a doc_id are in no component."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = written_once(texts.mapInArrow(_sketch(size), SKETCHED), "sketches")
    known = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = known.groupBy("low", "high").agg(F.min("doc_id").alias("class_id"))
    first = known.join(classes.select("class_id"), F.col("doc_id") == F.col("class_id"), "left_semi")
    placed = first.select("doc_id", F.explode("bands").alias("band")).distinct()
    shared = placed.groupBy("band").agg(F.count("*").alias("sets")).where("sets > 1")
    blocks = F.ceil(F.col("sets") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    split = placed.join(shared, "band").select("doc_id", "band", blocks.alias("blocks"), block.alias("block"))
    # a block meets every other one, and itself where it is the only one
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: (i != F.col("block")) | (F.col("blocks") == 1))
    met = split.withColumn("other", F.explode(others)).select(
        "doc_id", F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("meeting")
    )
    compared = (
        met.join(texts, "doc_id")
        .select("meeting", "doc_id", "text")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(_compare(size, percent), "a long, b long")
    )
    tied = components(compared)
    whole = classes.join(tied, F.col("class_id") == F.col("node"), "left").select(
        "low", "high", F.coalesce("component", "class_id").alias("component_id")
    )
    return sketched.join(whole, ["low", "high"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
