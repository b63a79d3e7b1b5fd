"""Token ids in binary files from which single documents can be read.

A file is in the seekable zstandard format: an independent frame per document
with its ids as unsigned 32-bit little-endian integers, a skippable frame with
the documents' ids, and a trailing seek table with every frame's compressed
size, size and checksum (the low 32 bits of its content's XXH64).  Any
zstandard tool decompresses the whole file; :class:`TokenFile` finds a document
through the trailing table and decompresses its frame only.

Texts are dealt out by ranges of doc_id, so files and the documents in them are
in ascending doc_id order, and Spark's file writer commits each task's files, so
a lost executor leaves no partial file behind.  Rows without a doc_id come first.
A null text counts as empty; repeated rows are all written.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.tokens import encoder_for

SEEK_TABLE = 0x184D2A5E
SEEK_TABLE_END = 0x8F92EAB1
DOCUMENT_IDS = 0x184D2A5D
HAS_CHECKSUMS = 0x80
NO_ID = -(1 << 63)  # stands for a null doc_id
FOOTER = struct.Struct("<IBI")


class ChecksumError(ValueError):
    """A frame's content differs from what was written."""


class FileBuilder:
    """Collects frames of documents and closes them into the bytes of one file."""

    def __init__(self, level: int = 3):
        self.compressor = zstandard.ZstdCompressor(level=level, write_content_size=True)
        self.frames: list[bytes] = []
        self.table: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []
        self.size = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.frames.append(frame)
        self.table.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.size += len(frame)

    def close(self) -> bytes:
        names = np.array(self.doc_ids, dtype="<i8").tobytes()
        names = struct.pack("<II", DOCUMENT_IDS, len(names)) + names
        entries = np.array([*self.table, (len(names), 0, 0)], dtype="<u4")
        table = entries.tobytes() + FOOTER.pack(len(entries), HAS_CHECKSUMS, SEEK_TABLE_END)
        return b"".join([*self.frames, names, struct.pack("<II", SEEK_TABLE, len(table)), table])


class TokenFile:
    """Reads documents from a file's bytes (or a memory map of them) by their place in it."""

    def __init__(self, content: bytes | memoryview):
        self.content = memoryview(content)
        frames, _, end = FOOTER.unpack(self.content[-FOOTER.size :])
        if end != SEEK_TABLE_END:
            raise ValueError("not a file with a trailing seek table")
        at = len(self.content) - FOOTER.size - 12 * frames
        self.table = np.frombuffer(self.content[at : at + 12 * frames], "<u4").reshape(frames, 3)
        self.ends = np.cumsum(self.table[:, 0], dtype=np.int64)
        names = self.content[self.ends[-1] - self.table[-1, 0] + 8 : self.ends[-1]]
        self.doc_ids = np.frombuffer(names, "<i8")
        self.decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.doc_ids)

    @property
    def total_ids(self) -> int:
        return int(self.table[:, 1].sum(dtype=np.int64)) // 4

    def read(self, place: int) -> bytes:
        """The ids of the document at ``place``, checked against the frame's checksum."""
        size, length, checksum = self.table[place].tolist()
        frame = self.content[self.ends[place] - size : self.ends[place]]
        ids = self.decompressor.decompress(frame, max_output_size=length)
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
            raise ChecksumError(f"document {self.doc_ids[place]}")
        return ids

    def find(self, doc_id: int) -> list[bytes]:
        """The ids of every document with this doc_id."""
        first, last = np.searchsorted(self.doc_ids, [doc_id, doc_id + 1])
        return [self.read(i) for i in range(first, last)]


def _write_files(tokenizer: str, end_id: int, file_bytes: int):
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer)
        file = FileBuilder()

        def closed() -> pa.RecordBatch:
            # the file's last byte is left to the writer, which ends each row with it
            return pa.RecordBatch.from_arrays([pa.array([file.close()[:-1]], pa.binary())], ["content"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                file.add(doc_id, encoder.encode(text.as_py()) + end)
                if file.size >= file_bytes:
                    yield closed()
                    file = FileBuilder()
        if file.frames:
            yield closed()
        encoder.clear()  # the process may do other work next

    return write


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0, file_bytes: int = 16 << 20
) -> None:
    """Write the ids of every text, each with ``end_id`` after it, to new files in ``folder``."""
    (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_write_files(tokenizer, end_id, file_bytes), "content binary")
        .select(F.col("content").cast("string").alias("value"))
        .write.option("maxRecordsPerFile", 1)
        .option("compression", "none")
        .option("encoding", "ISO-8859-1")
        .option("lineSep", chr(SEEK_TABLE_END >> 24))
        .text(folder)
    )


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """A row per file: the writing task's number, the file's number within it, its content."""
    number = r"part-(\d+)-.*?(?:-c(\d+))?\.txt$"
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "part-*")
        .load(folder)
        .select(
            F.regexp_extract("path", number, 1).cast("long").alias("task"),
            F.regexp_extract("path", number, 2).cast("long").alias("file"),
            "content",
        )
    )


def _read_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals = [TokenFile(x.as_buffer()).total_ids for x in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(totals, pa.int64())], ["task", "file", "ids"]
        )


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for task, number, content in zip(*(batch.column(i) for i in range(3))):
            file = TokenFile(content.as_buffer())
            lengths = file.table[:-1, 1].astype(np.int64) // 4
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([task.as_py()] * len(file), pa.int64()),
                    pa.array([number.as_py()] * len(file), pa.int64()),
                    pa.array(file.doc_ids, mask=file.doc_ids == NO_ID),
                    pa.array(np.cumsum(lengths) - lengths),
                    pa.array(lengths),
                    pa.array([zlib.crc32(file.read(i)) for i in range(len(file))], pa.int64()),
                ],
                ["task", "file", "doc_id", "before", "n_tokens", "ids_crc32"],
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files in ``folder``: ``doc_id``, ``start`` (how many ids the
    documents before it have), ``n_tokens`` and ``ids_crc32``.

    The first pass reads the seek tables alone, whose sizes give each file's start."""
    files = _files(spark, folder)
    order = Window.orderBy("task", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.mapInArrow(_read_totals, "task long, file long, ids long").select(
        "task", "file", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("first")
    )
    documents = files.mapInArrow(
        _read_documents, "task long, file long, doc_id long, before long, n_tokens long, ids_crc32 long"
    )
    return documents.join(starts, ["task", "file"]).select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
