"""Best-two-fit packing of tokenised documents into sequences of a fixed length.

A sequence is filled greedily with the longest documents that still fit; then its smallest
document gives way to two unpacked ones if those fill the widened gap more tightly. Only
lengths matter for this, so the plan is made on the number of documents of each length (at
most as many numbers as a sequence has places, however large the corpus) and each filling
is repeated as often as the counts allow. Tasks then look up the place of every document
from its rank among those of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.byte_pairs import encoder
from quarry.llm.text_columns import text_slices
from quarry.llm.token_files import with_end

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
PACKED = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "sequence_id long, offset long")


def _fill(left: np.ndarray, capacity: int) -> list[int]:
    """One sequence's lengths, taken from the numbers of unpacked documents of each length."""
    free = left.copy()
    below = np.maximum.accumulate(np.where(free > 0, np.arange(len(free)), 0))
    taken, room = [], capacity
    while room and (size := int(below[room])):
        while room >= size and free[size]:
            taken.append(size)
            free[size] -= 1
            room -= size
        if not free[size]:
            below = np.maximum.accumulate(np.where(free > 0, np.arange(len(free)), 0))
    if room and len(taken) > 1:
        smallest = taken[-1]
        gap = room + smallest
        first = np.flatnonzero(free[:gap + 1])
        second = below[gap - first]
        # The same length twice needs two documents of it.
        second = np.where((second == first) & (free[first] < 2), below[np.maximum(first - 1, 0)], second)
        both = np.where(second > 0, first + second, 0)
        if len(both) and both.max() > smallest:
            best = int(both.argmax())
            taken[-1:] = [int(first[best]), int(second[best])]
    return taken


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where documents go: rows of (length, first rank, documents, first sequence, offset).

    The documents of one row have consecutive ranks among those of their length and lie at
    the same offset of consecutive sequences.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    used = np.zeros(capacity + 1, np.int64)
    sequence, runs = 0, []
    while left.any():
        lengths = _fill(left, capacity)
        need = Counter(lengths)
        times = min(int(left[size]) // n for size, n in need.items())
        offset = 0
        for size in lengths:
            runs.append((size, int(used[size]), times, sequence, offset))
            used[size] += times
            left[size] -= times
            offset += size
        sequence += times
    return np.array(runs, np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's ids with the end id, cut into pieces of ``capacity`` where longer.

    ``nth`` counts the pieces of the same length before this one in its task, ``part``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for rows, data, offsets in text_slices(batches):
            ids, ends = with_end(*encoder(vocabulary).encode(data, offsets), end_id)
            totals = np.diff(ends)
            pieces = -(-totals // capacity)
            row = np.repeat(np.arange(len(totals)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(totals[row] - start, capacity)
            order = np.argsort(length, kind="stable")
            grouped = length[order]
            nth = np.empty(len(row), np.int64)
            nth[order] = np.arange(len(row)) - np.searchsorted(grouped, grouped) + seen[grouped]
            seen += np.bincount(length, minlength=capacity + 1)
            view = memoryview(ids.tobytes())
            begin = ((ends[row] + start) * 4).tolist()
            stop = ((ends[row] + start + length) * 4).tolist()
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column(0).take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                "start": start, "length": length,
                "ids_crc32": pa.array([zlib.crc32(view[a:b]) for a, b in zip(begin, stop)], pa.int64()),
                "part": pa.array(np.full(len(row), part), pa.int32()), "nth": nth})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, folder: str, vocabulary: str, capacity: int = 4096,
                   end_id: int = 1) -> DataFrame:
    """Place every document (doc_id, text) in a sequence of at most ``capacity`` ids.

    A null text counts as empty, so it is one piece that holds the end id. Documents longer
    than a sequence are cut, others never. Repeated rows are packed as often as they occur;
    other columns are ignored; an empty table gives an empty result. ``folder`` is a new
    shared folder for the table of pieces. Returns doc_id, piece, start, length, ids_crc32
    of the piece's ids, sequence_id and the offset in that sequence.
    """
    spark = docs.sparkSession
    token_pieces(docs, vocabulary, capacity, end_id).write.parquet(f"{folder}/pieces")
    pieces = spark.read.schema(PIECES).parquet(f"{folder}/pieces")
    by_task = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # One row per length, so never more than a sequence has places.
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = plan_sequences(counts, capacity)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    # Runs of a length follow one another, so length and rank in one number find a run.
    firsts = runs[:, 0] * (1 << 48) + runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            run = runs[np.searchsorted(firsts, batch.column("length").to_numpy() * (1 << 48) + rank, "right") - 1]
            columns = {n: batch.column(n) for n in ("doc_id", "piece", "start", "length", "ids_crc32")}
            yield pa.RecordBatch.from_pydict(
                columns | {"sequence_id": run[:, 3] + rank - run[:, 1], "offset": run[:, 4]})

    ranked = pieces.join(before, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(place, PACKED)
