"""Exact removal of long passages that occur more than once in a corpus.

The index holds suffixes in sorted order, as a suffix array does, but not one for every
byte. In each stretch of ``LENGTH`` bytes, the short gram with the smallest hash is its
anchor; neighbouring stretches mostly share one, so about one suffix in 85 is kept: that of
a run of stretches with the same anchor. Runs are sorted by the hash of their anchor and of
their text. Equal long passages have equal anchors at equal places, so their runs meet.

Within a task, each slice of text gets a sorted array, which is scanned against and merged
with the array of equal size before it, as in a logarithmic family of indexes. A run that
has met its copy is settled there, so the arrays that tasks exchange hold each text of a
run once per task, however many copies there are. Runs whose anchor recurs in different
text are at the border of a repeat; their stretches are compared one by one. One task does
that for all runs of an anchor, unless the anchor is in more than ``GROUP_RUNS`` of them:
then the stretches are counted by their hashes, so no task needs the whole group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_columns import binary_array, repeat_ranges, text_slices, utf8_column

LENGTH = 200
GRAM = 32
# A stretch around an anchor holds at least this many bytes on one side of it.
SIDE = (LENGTH - GRAM) // 2
SLICE = 2 << 20
PLACE = np.uint64((1 << 24) - 1)
RUNS = "anchor long, content long, copies int, doc_id long, first int, last int, before int, after int"
MATCHES = "anchor long, wide boolean, doc_id long, first int, last int, border int"
SPANS = "doc_id long, first int, last int"
MERGED_AT_MOST = 1 << 21
HASHED_AT_ONCE = 1 << 24
GROUP_RUNS = 50_000


class RollingHash:
    """64-bit hashes of any stretches of a byte array, from running sums."""

    def __init__(self, seed: int):
        random = np.random.default_rng(seed)
        self.values = random.integers(1, 2**63, 256, np.uint64)
        self.base = int(random.integers(1, 2**62)) * 2 + 1
        self.inverse = pow(self.base, -1, 2**64)
        self.up = self.down = np.ones(0, np.uint64)

    def read(self, data: np.ndarray) -> None:
        if len(self.up) <= len(data):
            size = max(len(data) + 1, SLICE + 1)
            powers = [np.full(size, b, np.uint64) for b in (self.base, self.inverse)]
            for power in powers:
                power[0] = 1
                np.multiply.accumulate(power, out=power)
            self.up, self.down = powers
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.down[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        value = (self.sums[ends] - self.sums[starts]) * self.up[starts]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ value >> np.uint64(32)


_HASHES: list[RollingHash] = []


def hashes() -> list[RollingHash]:
    """The worker's two independent hashes: for anchors and for contents."""
    if not _HASHES:
        _HASHES.extend([RollingHash(11), RollingHash(12)])
    return _HASHES


def bounded_parts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int, int, int]]:
    """The slice itself, or a very long text in parts that overlap by what a stretch can see.

    Yields bytes, offsets, the part's place in the text, and the stretch starts (from, to)
    that are its own.
    """
    if len(data) <= 2 * SLICE or len(offsets) > 2:
        yield data, offsets, 0, 0, len(data)
        return
    for begin in range(0, len(data) - LENGTH + 1, SLICE):
        origin = max(0, begin - LENGTH)
        part = data[origin:begin + SLICE + 2 * LENGTH]
        yield part, np.array([0, len(part)]), origin, begin - origin, begin - origin + SLICE


def window_runs(data: np.ndarray, offsets: np.ndarray, low: int, high: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring stretches with one anchor: text row, first and last start, hashes.

    ``before`` and ``after`` are short hashes of the ``SIDE`` bytes on each side of the anchor.
    """
    width = LENGTH - GRAM + 1
    starts = repeat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - LENGTH + 1, 0))
    starts = starts[(starts >= low) & (starts < high)]
    if not len(starts):
        return dict.fromkeys(("row", "first", "last", "anchor", "content", "before", "after"), np.zeros(0, np.int64))
    by_anchor, by_content = hashes()
    by_anchor.read(data)
    by_content.read(data)
    grams = by_anchor.of(slice(0, len(data) - GRAM + 1), slice(GRAM, len(data) + 1))
    ranked = grams & ~PLACE | np.arange(len(grams), dtype=np.uint64)
    # The minimum of any ``width`` neighbours joins a block's end with the next one's start.
    blocks = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(ranked)] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    anchor = (np.minimum(behind[starts], ahead[starts + width - 1]) & PLACE).astype(np.int64)
    heads = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (np.diff(starts) != 1)))
    first, last = starts[heads], starts[np.append(heads[1:], len(starts)) - 1]
    row = np.searchsorted(offsets, first, "right") - 1
    at = anchor[heads]
    content = by_content.of(first, last + LENGTH) + (at - first).astype(np.uint64)
    # A side that the text does not have gets the run's own hash, which no other run shares.
    before = np.where(at - SIDE >= offsets[row], by_content.of(np.maximum(at - SIDE, 0), at), content)
    ends = at + GRAM + SIDE
    after = np.where(ends <= offsets[row + 1], by_content.of(at + GRAM, np.minimum(ends, len(data))), content)
    return {"row": row, "first": first - offsets[row], "last": last - offsets[row],
            "anchor": grams[at].view(np.int64), "content": content.view(np.int64),
            "before": before.astype(np.uint32).view(np.int32), "after": after.astype(np.uint32).view(np.int32)}


def merge_scan(arrays: list[dict[str, np.ndarray]]) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Merge sorted arrays; returns the merged one and the runs that turned out as copies.

    Of equal runs the merged array keeps one, with their number.
    """
    all_runs = {k: np.concatenate([a[k] for a in arrays]) for k in arrays[0]}
    order = np.lexsort((all_runs["content"], all_runs["anchor"]))
    all_runs = {k: v[order] for k, v in all_runs.items()}
    fresh = np.append(True, (np.diff(all_runs["anchor"]) != 0) | (np.diff(all_runs["content"]) != 0))[:len(order)]
    heads = np.flatnonzero(fresh)
    merged = {k: v[heads] for k, v in all_runs.items()}
    if len(heads):
        merged["copies"] = np.add.reduceat(all_runs["copies"], heads)
    return merged, {k: v[~fresh] for k, v in all_runs.items()}


def _index_runs(docs: DataFrame) -> DataFrame:
    """Runs of all texts, each task's in merged order; settled copies have no anchor."""

    def batch(runs: dict[str, np.ndarray], settled: bool) -> pa.RecordBatch:
        anchor = pa.array(runs["anchor"], pa.int64(), mask=np.full(len(runs["anchor"]), settled))
        return pa.RecordBatch.from_arrays(
            [anchor, pa.array(runs["content"]), pa.array(runs["copies"], pa.int32()), pa.array(runs["doc_id"]),
             pa.array(runs["first"], pa.int32()), pa.array(runs["last"], pa.int32()),
             pa.array(runs["before"], pa.int32()), pa.array(runs["after"], pa.int32())],
            ["anchor", "content", "copies", "doc_id", "first", "last", "before", "after"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels: list[dict[str, np.ndarray]] = []
        for rows, data, offsets in text_slices(batches, max_bytes=SLICE):
            for part, bounds, begin, low, high in bounded_parts(data, offsets):
                runs = window_runs(part, bounds, low, high)
                runs["doc_id"] = rows.column(0).to_numpy()[runs.pop("row")]
                runs["first"] += begin
                runs["last"] += begin
                runs["copies"] = np.ones(len(runs["first"]), np.int64)
                merged, copies = merge_scan([runs])
                yield batch(copies, True)
                while levels and len(levels[-1]["first"]) <= 2 * len(merged["first"]):
                    merged, copies = merge_scan([levels.pop(), merged])
                    yield batch(copies, True)
                if len(merged["first"]) > MERGED_AT_MOST:
                    yield batch(merged, False)
                else:
                    levels.append(merged)
        if levels:
            merged, copies = merge_scan(levels)
            yield batch(copies, True)
            yield batch(merged, False)
        _HASHES.clear()  # the worker lives on, and other tasks need the memory

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH)).mapInArrow(index, RUNS)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables that never split the rows of one anchor."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor = batch.column(0).to_numpy()
        whole = int(np.searchsorted(anchor, anchor[-1]))
        if held and (whole or held[-1].column(0)[-1].as_py() != anchor[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, whole)])
            held = []
        elif whole:
            yield pa.Table.from_batches([batch.slice(0, whole)])
        held.append(batch.slice(whole))
    if held:
        yield pa.Table.from_batches(held)


def _scan_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs sorted by anchor and content, those that are copies or at a border.

    ``border`` is 0 for a run with copies, 1 for one that may share a stretch with runs of
    other content, and 2 for a run with copies that these must be compared with. Of a
    ``wide`` anchor other tasks have runs too, so each content may be at a border.
    """
    for runs in whole_groups(batches):
        yield from _judge(runs)


def _judge(runs: pa.Table) -> Iterator[pa.RecordBatch]:
    anchor, content, copies = (runs.column(n).to_numpy() for n in ("anchor", "content", "copies"))
    new_anchor = np.append(True, anchor[1:] != anchor[:-1])
    new_content = new_anchor | np.append(True, content[1:] != content[:-1])
    heads = np.flatnonzero(new_content)
    total = np.add.reduceat(copies, heads)[np.cumsum(new_content) - 1]
    contents = np.add.reduceat(new_content.astype(np.int64), np.flatnonzero(new_anchor))[np.cumsum(new_anchor) - 1]
    # Stretches can only be equal where the bytes on one side of the anchor are.
    near = np.zeros(len(anchor), bool)
    several = np.flatnonzero((contents > 1) & new_content)
    for side in ("before", "after"):
        value = runs.column(side).to_numpy()[several]
        order = np.lexsort((value, anchor[several]))
        same = (np.diff(value[order]) == 0) & (np.diff(anchor[several][order]) == 0)
        near[several[order[1:][same]]] = near[several[order[:-1][same]]] = True
    near |= new_content & runs.column("wide").to_numpy()
    for chosen, border in ((total > 1, 0), (near & (total == 1), 1), (near & (total > 1), 2)):
        rows = runs.filter(pa.array(chosen)).select(["anchor", "wide", "doc_id", "first", "last"]).combine_chunks()
        for batch in rows.append_column("border", pa.array(np.full(rows.num_rows, border), pa.int32())).to_batches():
            yield batch


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each border run, from its first stretch to the end of its last."""
    for rows, data, offsets in text_slices(batches):
        lists = rows.column(2)
        row = np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy())
        anchor, first, last, border = lists.flatten().flatten()
        begin = offsets[row] + first.to_numpy()
        sizes = last.to_numpy().astype(np.int64) - first.to_numpy() + LENGTH
        context = binary_array(data[repeat_ranges(begin, sizes)], np.concatenate([[0], np.cumsum(sizes)]))
        yield pa.RecordBatch.from_arrays(
            [anchor, rows.column(0).take(pa.array(row)), first, pa.array(border.to_numpy() == 1),
             context.cast(pa.binary())], ["anchor", "doc_id", "first", "open", "context"])


def stretch_hashes(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The text row, the start in it and the hash of every stretch, some thousand texts at a time."""
    content = hashes()[1]
    for low in range(0, len(offsets) - 1, 10_000):
        bounds = offsets[low:low + 10_001]
        content.read(data[bounds[0]:bounds[-1]])
        count = np.diff(bounds) - LENGTH + 1
        at = repeat_ranges(bounds[:-1] - bounds[0], count)
        owner = np.repeat(np.arange(low, low + len(count)), count)
        yield owner, at + bounds[0] - offsets[owner], content.of(at, at + LENGTH)


def _list_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and place of every stretch of the border runs."""
    for runs in _surroundings(batches):
        doc_id, first, is_open = (runs.column(n).to_numpy(zero_copy_only=False) for n in ("doc_id", "first", "open"))
        for owner, start, value in stretch_hashes(*utf8_column(runs.column("context"))):
            yield pa.RecordBatch.from_arrays(
                [pa.array(value.view(np.int64)), pa.array(doc_id[owner]),
                 pa.array(first[owner] + start, pa.int32()), pa.array(is_open[owner])],
                ["value", "doc_id", "first", "open"])
    _HASHES.clear()


def _compare_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of open border runs that another run with the same anchor also has."""
    for runs in whole_groups(batches):
        data, offsets = utf8_column(runs.column("context").combine_chunks())
        doc_id, first, is_open = (runs.column(n).to_numpy() for n in ("doc_id", "first", "open"))
        # Equal stretches have equal hashes, so large groups are compared a part of all hashes at a time.
        parts = -(-len(data) // HASHED_AT_ONCE)
        for part in range(parts):
            owners, starts, values = [], [], []
            for owner, start, value in stretch_hashes(data, offsets):
                mine = np.flatnonzero(value % np.uint64(parts) == part)
                owners.append(owner[mine])
                starts.append(start[mine])
                values.append(value[mine])
            owner, start, value = (np.concatenate(x) for x in (owners, starts, values))
            order = np.argsort(value)
            same = value[order[1:]] == value[order[:-1]]
            found = order[np.append(same, False) | np.append(False, same)]
            found = np.sort(found[is_open[owner[found]]])
            place = first[owner[found]] + start[found]
            heads = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(owner[found]) != 0))[:len(found)])
            tails = np.append(heads[1:], len(found))[:len(heads)] - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id[owner[found[heads]]]), pa.array(place[heads], pa.int32()),
                 pa.array(place[tails], pa.int32())], ["doc_id", "first", "last"])
    _HASHES.clear()


def _recurring_stretches(texts: DataFrame, folder: str) -> DataFrame:
    """Stretches of open border runs that occur more than once in the runs of ``texts``."""
    spark = texts.sparkSession
    listed, counted = "value long, doc_id long, first int, open boolean", "value long, count long"
    texts.mapInArrow(_list_stretches, listed).write.parquet(f"{folder}/stretches")
    stretches = spark.read.schema(listed).parquet(f"{folder}/stretches")
    stretches.groupBy("value").count().filter("count > 1").write.parquet(f"{folder}/recurring")
    recurring = spark.read.schema(counted).parquet(f"{folder}/recurring")
    # The few very common ones are sent to all tasks, as a join by value would give each to one task.
    common = F.broadcast(recurring.filter(F.col("count") > GROUP_RUNS))
    is_open = stretches.filter("open")
    found = is_open.join(common, "value", "left_semi").union(
        is_open.join(common, "value", "left_anti").join(recurring, "value", "left_semi"))
    return found.select("doc_id", "first", F.col("first").alias("last"))


def index_batch(docs: DataFrame, folder: str) -> DataFrame:
    """Write the sorted runs of ``docs`` (doc_id, text) to ``folder``; returns those that stay in the index."""
    _index_runs(docs).write.parquet(f"{folder}/runs")
    return docs.sparkSession.read.schema(RUNS).parquet(f"{folder}/runs").filter(F.col("anchor").isNotNull())


def scan_batch(runs: DataFrame, texts: DataFrame, folder: str) -> None:
    """Compare all ``runs`` of equal anchors and write what recurs to ``folder``.

    ``texts`` (doc_id, text) has the documents of the runs and may have others.
    """
    spark = runs.sparkSession
    runs.groupBy("anchor").count().filter(F.col("count") > GROUP_RUNS).select(
        "anchor", F.lit(True).alias("wide")).write.parquet(f"{folder}/wide")
    wide = spark.read.schema("anchor long, wide boolean").parquet(f"{folder}/wide")
    (runs.join(F.broadcast(wide), "anchor", "left").withColumn("wide", F.col("wide").isNotNull())
     .repartition("anchor", F.when(F.col("wide"), F.col("content"))).sortWithinPartitions("anchor", "content")
     .mapInArrow(_scan_runs, MATCHES).write.parquet(f"{folder}/matches"))
    matches = spark.read.schema(MATCHES).parquet(f"{folder}/matches")
    texts = texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def with_borders(chosen: Column) -> DataFrame:
        borders = matches.filter((F.col("border") > 0) & chosen).groupBy("doc_id").agg(
            F.collect_list(F.struct("anchor", "first", "last", "border")).alias("runs"))
        return texts.join(borders, "doc_id").select("doc_id", "text", "runs")

    at_border = (with_borders(~F.col("wide"))
                 .mapInArrow(_surroundings, "anchor long, doc_id long, first int, open boolean, context binary")
                 .repartition("anchor").sortWithinPartitions("anchor")
                 .mapInArrow(_compare_surroundings, SPANS))
    if not wide.isEmpty():
        at_border = at_border.union(_recurring_stretches(with_borders(F.col("wide")), folder))
    at_border.write.parquet(f"{folder}/borders")


def found_spans(spark: SparkSession, folders: list[str]) -> DataFrame:
    """What the batches in ``folders`` found: doc_id and spans (first, last), lists of starts
    of stretches of ``LENGTH`` bytes that also start somewhere else."""

    def stored(schema: str, name: str) -> DataFrame:
        return spark.read.schema(schema).parquet(*(f"{folder}/{name}" for folder in folders))

    settled = stored(RUNS, "runs").filter(F.col("anchor").isNull()).select("doc_id", "first", "last")
    whole = stored(MATCHES, "matches").filter(F.col("border") == 0).select("doc_id", "first", "last")
    return settled.union(whole).union(stored(SPANS, "borders")).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "last")).alias("spans"))


def repeated_spans(docs: DataFrame, folder: str) -> DataFrame:
    """Where texts of ``docs`` (doc_id, text) repeat, as ``found_spans`` returns it."""
    scan_batch(index_batch(docs, folder), docs, folder)
    return found_spans(docs.sparkSession, [folder])


def covered_bytes(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the maximal runs of bytes covered by stretches that start in the spans."""
    order = np.argsort(first, kind="stable")
    begin, end = first[order], np.maximum.accumulate(last[order] + LENGTH)
    heads = np.flatnonzero(np.append(True, begin[1:] > end[:-1])) if len(begin) else np.zeros(0, np.int64)
    return begin[heads], end[np.append(heads[1:], len(begin)) - 1] if len(begin) else end


def cut_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Take the bytes of the stretches that start in ``spans`` (doc_id, spans) out of ``docs``.

    Ids must be unique; rows without an id stay whole. A null text is empty. Returns all
    columns of ``docs`` but text, and kept (the remaining text, without characters that a
    cut splits), n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256 (of all
    remaining bytes), which replace columns of the same names.
    """
    made = {"kept": "string", "n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string"}
    others = [c for c in docs.columns if c not in ("text", "spans", "span_doc_id", *made)]
    docs = docs.select("text", *others)
    spans = spans.select(F.col("doc_id").alias("span_doc_id"), "spans")
    joined = docs.join(spans, docs["doc_id"].cast("long") == spans["span_doc_id"], "left").select(
        "text", "spans", *others)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            lists = rows.column(1)
            kept, digests, removed, runs = [], [], [], []
            for i, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
                text = data[a:b]
                if lists[i].is_valid:
                    first, last = (x.to_numpy().astype(np.int64) for x in lists[i].values.flatten())
                    begin, end = covered_bytes(first, last)
                    edges = np.zeros(len(text) + 1, np.int8)
                    edges[begin] += 1
                    edges[end] -= 1
                    text = text[np.cumsum(edges[:-1], dtype=np.int8) == 0]
                    runs.append(len(begin))
                else:
                    runs.append(0)
                removed.append(b - a - len(text))
                raw = text.tobytes()
                digests.append(hashlib.sha256(raw).hexdigest())
                kept.append(raw.decode("utf-8", "ignore"))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[2:], pa.array(kept, pa.string()), pa.array(np.diff(offsets)),
                 pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                 pa.array(digests, pa.string())],
                [*others, *made])

    schema = docs.select(*others).schema
    for name, kind in made.items():
        schema = schema.add(name, kind)
    return joined.mapInArrow(cut, schema)


def remove_repeats(docs: DataFrame, folder: str) -> DataFrame:
    """Take all bytes out of ``docs`` that lie in a passage of ``LENGTH`` bytes found elsewhere.

    Every occurrence goes, the first one too; passages never cross documents and may
    overlap. ``folder`` is a new shared folder. Returns what ``cut_spans`` does. To compare
    new documents with earlier ones without reading those again, use ``RepeatIndex``.
    """
    return cut_spans(docs, repeated_spans(docs, folder))
