"""Token ids of a corpus in compressed binary files, in order of document id.

A file holds segments of a few million ids. In a segment, blocks of 1024 ids are stored in
patched frame-of-reference form: the block's minimum is subtracted, the differences are
packed at the width that covers all but about 2% of them, and the high parts of the rest
stand in an exception list. Each segment has the start of every block, so one document is
read by unpacking only its blocks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.byte_pairs import encoder
from quarry.llm.shared_files import new_file, read_range
from quarry.llm.text_columns import text_slices

BLOCK = 1024
COVERED = 0.98
HEADER = struct.Struct("<4sIQQQ")
MAGIC = b"PFR1"
SEGMENTS = ("file string, part int, offset long, bytes long, start long, n_ids long")
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def with_end(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each document's, and the new offsets."""
    return np.insert(ids, ends[1:], end_id).astype("<u4"), ends + np.arange(len(ends))


def pack_words(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``BLOCK`` integers packed at ``width`` bits each into 64-bit words."""
    lanes = values.reshape(len(values), -1, 64)
    words = np.zeros((*lanes.shape[:2], width), np.uint64)
    for lane in range(64 if width else 0):
        word, shift = divmod(lane * width, 64)
        value = lanes[:, :, lane]
        words[:, :, word] |= value << np.uint64(shift)
        if shift + width > 64:
            words[:, :, word + 1] |= value >> np.uint64(64 - shift)
    return words.reshape(len(values), -1)


def unpack_words(words: np.ndarray, width: int, rows: int) -> np.ndarray:
    """The inverse of ``pack_words``."""
    lanes = words.reshape(rows, -1, width) if width else None
    values = np.zeros((rows, BLOCK // 64, 64), np.uint64)
    mask = np.uint64((1 << width) - 1)
    for lane in range(64 if width else 0):
        word, shift = divmod(lane * width, 64)
        value = lanes[:, :, word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | lanes[:, :, word + 1] << np.uint64(64 - shift)
        values[:, :, lane] = value & mask
    return values.reshape(rows, BLOCK)


def pack_segment(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
    """Documents (id, end offset) and their token ids as one segment."""
    count = -(-len(ids) // BLOCK)
    blocks = np.full(count * BLOCK, ids[-1] if len(ids) else 0, np.uint64)
    blocks[:len(ids)] = ids
    blocks = blocks.reshape(count, BLOCK)
    lows = blocks.min(1) if count else np.zeros(0, np.uint64)
    blocks -= lows[:, None]
    covered = np.partition(blocks, int(BLOCK * COVERED), axis=1)[:, int(BLOCK * COVERED)]
    widths = np.frexp(covered.astype(np.float64))[1].astype(np.int64)
    over = blocks >> widths[:, None].astype(np.uint64)
    row, column = np.nonzero(over)
    highs = over[row, column].astype("<u4")
    blocks &= (np.uint64(1) << widths.astype(np.uint64))[:, None] - np.uint64(1)
    # A block of width w takes 16 w words, so the widths give every block's start.
    starts = np.concatenate([[0], np.cumsum(widths * (BLOCK // 64))]).astype("<u8")
    packed = np.zeros(int(starts[-1]), "<u8")
    for width in np.unique(widths[widths > 0]).tolist():
        at = np.flatnonzero(widths == width)
        packed[starts[at].astype(np.int64)[:, None] + np.arange(width * (BLOCK // 64))] = pack_words(
            blocks[at], width)
    patches = np.searchsorted(row, np.arange(count + 1)).astype("<u8")
    return b"".join([
        HEADER.pack(MAGIC, BLOCK, len(doc_ids), len(ids), len(highs)),
        doc_ids.astype("<i8").tobytes(), ends.astype("<u8").tobytes(), lows.astype("<u4").tobytes(),
        widths.astype("u1").tobytes(), starts.tobytes(), patches.tobytes(), packed.tobytes(),
        column.astype("<u2").tobytes(), highs.tobytes()])


def unpack_segment(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, offsets and token ids of a segment."""
    magic, block, n_docs, n_ids, n_patches = HEADER.unpack_from(raw)
    if magic != MAGIC or block != BLOCK:
        raise ValueError("not a segment of packed token ids")
    place = HEADER.size

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal place
        out = np.frombuffer(raw, kind, count, place)
        place += out.nbytes
        return out

    count = -(-n_ids // BLOCK)
    doc_ids, ends = take("<i8", n_docs), take("<u8", n_docs + 1)
    lows, widths, starts = take("<u4", count), take("u1", count), take("<u8", count + 1)
    patches = take("<u8", count + 1)
    packed = take("<u8", int(starts[-1]))
    columns, highs = take("<u2", n_patches), take("<u4", n_patches)
    blocks = np.zeros((count, BLOCK), np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        at = np.flatnonzero(widths == width)
        words = packed[starts[at].astype(np.int64)[:, None] + np.arange(width * (BLOCK // 64))]
        blocks[at] = unpack_words(words, width, len(at))
    rows = np.repeat(np.arange(count), np.diff(patches.astype(np.int64)))
    blocks[rows, columns] |= highs.astype(np.uint64) << widths[rows].astype(np.uint64)
    ids = (blocks + lows[:, None].astype(np.uint64)).reshape(-1)[:n_ids].astype("<u4")
    return doc_ids, ends.astype(np.int64), ids


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 1) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write their ids below ``folder`` in order of doc_id.

    A null text counts as empty; every document ends with ``end_id``. Other columns are
    ignored. Rows without an id are refused. Returns the table of segments, which names
    only files of tasks that succeeded: file, part (the files' order), offset, bytes,
    start (ids before it in its file) and n_ids.
    """
    data_folder = f"{folder}/ids"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        out, before, offset = None, 0, 0
        for rows, data, offsets in text_slices(batches):
            if out is None:
                out, uri = new_file(data_folder, f"part-{part:06d}", ".pfr")
            keys = rows.column(0)
            if keys.null_count:
                raise ValueError("token files need a doc_id in every row")
            ids, ends = with_end(*encoder(vocabulary).encode(data, offsets), end_id)
            raw = pack_segment(keys.to_numpy(), ends, ids)
            out.write(raw)
            yield pa.RecordBatch.from_pydict(
                {"file": [uri], "part": pa.array([part], pa.int32()), "offset": [offset],
                 "bytes": [len(raw)], "start": [before], "n_ids": [len(ids)]})
            before, offset = before + len(ids), offset + len(raw)
        if out is not None:
            out.close()

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(write, SEGMENTS).write.parquet(f"{folder}/segments")
    return docs.sparkSession.read.schema(SEGMENTS).parquet(f"{folder}/segments")


def read_token_files(segments: DataFrame) -> DataFrame:
    """Read files back: per document its id, the ids before it in the corpus, its number of
    ids and their CRC-32 as little-endian unsigned 32-bit integers."""
    # One row per file, so no more than the write had tasks.
    totals = segments.groupBy("part", "file").agg(
        F.sum("n_ids").alias("n_ids"), F.count("*").alias("n")).orderBy("part").collect()
    first, before = {}, 0
    for row in totals:
        first[row["file"]] = before
        before += row["n_ids"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, ends, ids = unpack_segment(read_range(row["file"], row["offset"], row["bytes"]))
                view = memoryview(ids.tobytes())
                bounds = (ends * 4).tolist()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": doc_ids, "start": first[row["file"]] + row["start"] + ends[:-1],
                    "n_tokens": np.diff(ends),
                    "ids_crc32": pa.array([zlib.crc32(view[a:b]) for a, b in zip(bounds, bounds[1:])],
                                          pa.int64())})

    count = sum(row["n"] for row in totals)
    return segments.repartition(max(1, min(count, 10_000))).mapInArrow(read, DOCUMENTS)
