"""Near-duplicate documents by SimHash fingerprints, matched through a covering code.

The anchors are the words of a covering code of 64 bits: 21 blocks of three equal bits and
one single bit, so every fingerprint has an anchor within 21 bits (one per block). Two
fingerprints that differ in at most t bits have a midpoint within ceil(t / 2) of both, so
both lie within the covering radius plus ceil(t / 2) of that midpoint's anchor, block by
block. Each distinct fingerprint is copied to all such anchors (about 18 for t = 2) and
compared only with the others there; no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.text_columns import text_slices

SEED = 42
FIRST_BITS = np.uint64(sum(1 << 3 * block for block in range(21)))
LONE_BIT = np.uint64(1 << 63)
# Groups up to this size are compared pair by pair, larger ones through shared midpoints.
DIRECT = 256
KEYS_AT_ONCE = 1 << 22


def fingerprint(text: bytes, words: int) -> int:
    """The 64-bit SimHash of a text's word shingles (repeats count; no word: zero)."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    shingles = (map(b" ".join, zip(*(tokens[i:] for i in range(words))))
                if len(tokens) >= words else [b" ".join(tokens)])
    count = max(1, len(tokens) - words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, -(-count // 65_536)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            0, dtype=np.uint32)
    return int.from_bytes(np.packbits(ones * 2 > count, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches):
            raw, bounds = data.tobytes(), offsets.tolist()
            values = [fingerprint(raw[a:b], words) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": rows.column(0), "fingerprint": np.array(values, np.uint64).view(np.int64)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        compute, "doc_id long, fingerprint long")


def anchors(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Every (row, anchor) such that a fingerprint within half of ``distance`` may be nearest to it."""
    a, b, c = (prints >> np.uint64(shift) & FIRST_BITS for shift in range(3))
    nearest = a & b | b & c | a & c | prints & LONE_BIT
    mixed = (a ^ b | b ^ c)
    # Turning a block's majority takes one bit if its bits are mixed, else two.
    turns = [np.uint64(1 << 3 * block) for block in range(21)]
    costs = [np.where(mixed & bit, 1, 2) for bit in turns] + [np.ones(len(prints), np.int64)]
    turns.append(LONE_BIT)
    rows, found = [np.arange(len(prints))], [nearest]
    budget = -(-distance // 2)
    for count in range(1, budget + 1):
        for chosen in combinations(range(22), count):
            near = np.flatnonzero(sum(costs[i] for i in chosen) <= budget)
            rows.append(near)
            found.append(nearest[near] ^ np.bitwise_or.reduce([turns[i] for i in chosen]))
    return np.concatenate(rows), np.concatenate(found)


def _pairs_by_shift(anchor: np.ndarray, prints: np.ndarray, distance: int):
    """Close pairs within each anchor, comparing every row with the next, the next but one, ..."""
    step, at = 1, np.arange(len(anchor))
    while True:
        at = at[at + step < len(anchor)]
        at = at[anchor[at] == anchor[at + step]]
        if not len(at):
            return
        close = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
        yield prints[close], prints[close + step]
        step += 1


def _pairs_by_midpoint(prints: np.ndarray, distance: int):
    """Links that connect all fingerprints of one large group that differ in few bits.

    Fingerprints that share a midpoint are linked to the first of them, so the links grow
    with the group's size and not with its square. Only for distances up to two.
    """
    flips = np.concatenate([[np.uint64(0)], np.uint64(1) << np.arange(64, dtype=np.uint64)])
    parts = -(-len(prints) * len(flips) // KEYS_AT_ONCE)
    for part in range(parts):
        keys, owners = [], []
        for flip in flips:
            key = prints ^ flip
            here = np.flatnonzero((key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts) == part)
            keys.append(key[here])
            owners.append(here)
        key, owner = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(key, kind="stable")
        key, owner = key[order], owner[order]
        head = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        first = np.repeat(owner[head], np.diff(np.append(head, len(key))))
        a, b = prints[first], prints[owner]
        close = (a != b) & (np.bitwise_count(a ^ b) <= distance)
        yield a[close], b[close]


def close_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits of each other."""
    if not 0 <= distance <= 2:
        raise ValueError("the comparison within anchors covers distances up to two bits")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            rows, found = anchors(prints, distance)
            yield pa.RecordBatch.from_pydict(
                {"anchor": found.view(np.int64), "fingerprint": prints[rows].view(np.int64)})

    def links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            anchor = batch.column(0).to_numpy()
            prints = batch.column(1).to_numpy().view(np.uint64)
            if not len(anchor):
                continue
            # The last anchor's rows may go on in the next batch.
            whole = int(np.searchsorted(anchor, anchor[-1]))
            if whole or (held and held[-1][0][-1] != anchor[0]):
                yield from within([*held, (anchor[:whole], prints[:whole])])
                held = []
            held.append((anchor[whole:], prints[whole:]))
        if held:
            yield from within(held)

    def within(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        anchor, prints = (np.concatenate(x) for x in zip(*parts))
        heads = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else np.zeros(0, int)
        sizes = np.diff(np.append(heads, len(anchor)))
        small = np.repeat(sizes <= DIRECT, sizes)
        for a, b in _pairs_by_shift(anchor[small], prints[small], distance):
            if len(a):
                yield links(a, b)
        for head, size in zip(heads[sizes > DIRECT].tolist(), sizes[sizes > DIRECT].tolist()):
            for a, b in _pairs_by_midpoint(prints[head:head + size], distance):
                if len(a):
                    yield links(a, b)

    copies = distinct.select("fingerprint").mapInArrow(spread, "anchor long, fingerprint long")
    return (copies.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, folder: str, words: int = 3, distance: int = 2) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose fingerprints are linked, directly or in a chain.

    A-Z count as lower case; words are runs without ASCII white space; shorter texts are
    one shingle. Texts without a word, null ones included, have fingerprint zero, which is
    linked like any other. Repeated rows stay; other columns are ignored. ``folder`` is a
    new shared folder. Returns doc_id, fingerprint (16 hex digits) and component_id, the
    smallest doc_id of the group.
    """
    spark = docs.sparkSession
    fingerprints(docs, words).write.parquet(f"{folder}/fingerprints")
    prints = spark.read.schema("doc_id long, fingerprint long").parquet(f"{folder}/fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(close_fingerprints(distinct, distance), f"{folder}/links")
    grouped = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
