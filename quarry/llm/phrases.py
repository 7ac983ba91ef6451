"""Phrases of two to four words that stand together more often than their parts suggest.

Every word of a text begins a suffix, of which the first four words matter. Suffixes are
dealt to tasks by range of their leading words, so a task holds neighbours in sorted order.
There a multikey three-way quicksort moves pointers to them: each partition is split into
those whose next word is smaller than, equal to or greater than a pivot's, and the size of an
equal partition is the count of the phrase read so far. Partitions below the least count are
abandoned, as no phrase in them can reach it. Only phrases that lead up to the bounds of a
range have suffixes in other tasks as well; their counts are added up.

Equal suffixes of a slice of text travel as one with a count, so neither copies nor very
frequent words gather in one task. The bounds come from a sample and only affect balance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.text_columns import binary_array, text_slices

LONGEST = 4
# Language and words of a suffix; an empty word stands after the last one of a piece.
DEPTH = LONGEST + 1
PART_BYTES = 8 << 20
SLICE = 4 << 20
# Above this many parts (500 GB of text) parts grow instead, so that bounds stay small.
MOST_PARTS = 1 << 16
# The bounds come from about one suffix in 64 of so much text, some 80,000.
SAMPLED_BYTES = 32 << 20
SUFFIXES = "part int, words binary, sizes binary, codes binary, copies binary"
COUNTS = "lang string, phrase string, n_words int, count long"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", 10, 11, 12, 13]] = True
_WORD = ~_BREAK
_WORD[[9, 32]] = False


def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The distinct suffixes of each slice of text: words, their numbers by depth, and copies."""
    for batch, data, offsets in text_slices(batches, max_bytes=SLICE):
        data = _LOWER[data]
        word = _WORD[data]
        begins = offsets[:-1][offsets[:-1] < offsets[1:]]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        first[begins] = word[begins]
        last[begins[1:] - 1] = word[begins[1:] - 1]
        starts = np.flatnonzero(first)
        if not len(starts):
            continue
        bounds = np.stack([starts, np.flatnonzero(last) + 1], 1).ravel()
        found = binary_array(data, bounds).take(pa.array(np.arange(0, len(bounds) - 1, 2))).dictionary_encode()
        langs = batch.column(batch.schema.get_field_index("lang")).cast(pa.large_binary()).dictionary_encode()
        words = pa.concat_arrays([pa.array([b""], pa.large_binary()), langs.dictionary, found.dictionary])
        code = found.indices.to_numpy() + 1 + len(langs.dictionary)
        doc = np.repeat(np.arange(batch.num_rows), np.diff(np.searchsorted(starts, offsets)))
        place = np.cumsum(_BREAK[data], dtype=np.int32)[starts]
        piece = np.cumsum(np.append(False, (np.diff(place) > 0) | (np.diff(doc) > 0)))
        keys = np.zeros((DEPTH, len(code)), np.int32)
        keys[0] = langs.indices.to_numpy()[doc] + 1
        keys[1] = code
        for ahead in range(1, LONGEST):
            keys[1 + ahead, :-ahead] = np.where(piece[ahead:] == piece[:-ahead], code[ahead:], 0)
        # Sorting by a hash brings equal suffixes together; all their words are compared.
        hashed = np.zeros(len(code), np.uint64)
        for key in keys:
            hashed = (hashed ^ key.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            hashed ^= hashed >> np.uint64(29)
        keys = keys[:, np.argsort(hashed)]
        heads = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0)))
        yield words, np.ascontiguousarray(keys[:, heads]), np.diff(np.append(heads, len(code)))


def part_of(words: pa.Array, keys: np.ndarray, bounds: list[tuple[bytes, ...]]) -> np.ndarray:
    """For each suffix, how many of the sorted ``bounds`` are not greater."""
    parts = np.zeros(keys.shape[1], np.int64)
    if not bounds:
        return parts
    limits = pa.array([w for bound in bounds for w in bound], pa.large_binary())
    coded = pa.concat_arrays([words, limits]).dictionary_encode()
    rank = np.empty(len(coded.dictionary), np.int64)
    rank[pc.sort_indices(coded.dictionary).to_numpy()] = np.arange(len(rank))
    rank = rank[coded.indices.to_numpy()]
    limit = rank[len(words):].reshape(-1, DEPTH)
    # Bounds alike in all words so far have one number; a suffix goes on while it equals some.
    alike = np.zeros(len(limit), np.int64)
    left, number = np.arange(keys.shape[1]), np.zeros(keys.shape[1], np.int64)
    for depth in range(DEPTH):
        seen = alike * len(rank) + limit[:, depth]
        wanted = number * len(rank) + rank[keys[depth, left]]
        low, high = np.searchsorted(seen, wanted), np.searchsorted(seen, wanted, "right")
        equal = high > low
        parts[left] = np.where(equal, high, low)
        alike = np.cumsum(np.append(False, np.diff(seen) > 0))
        left, number = left[equal], alike[low[equal]]
    return parts


def frequent_partitions(keys: np.ndarray, copies: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Multikey three-way quicksort of pointers to suffixes, all open partitions at a time.

    Yields the depth, one suffix and the size of equal partitions of ``least`` or more, where
    depth d means equal in the keys 0 to d. Smaller partitions are abandoned unsorted.
    """
    pointers, size = np.arange(keys.shape[1]), keys.shape[1]
    sizes, depths = np.array([size]), np.array([0])
    flat = keys.ravel()
    while len(pointers):
        begins = np.cumsum(sizes) - sizes
        partition = np.repeat(np.arange(len(sizes)), sizes)
        key = flat[depths[partition] * size + pointers]
        pivot = key[begins + sizes // 2][partition]
        side = partition * 3 + (key >= pivot) + (key > pivot)
        # Stable places: those before in the same third, after all thirds before it.
        members = np.bincount(side, minlength=3 * len(sizes))
        order = np.argsort(side, kind="stable")
        pointers = pointers[order]
        weight = np.add.reduceat(copies[pointers], (np.cumsum(members) - members)[members > 0])
        third = np.flatnonzero(members)
        depth, equal = depths[third // 3], third % 3 == 1
        begins = (np.cumsum(members) - members)[third]
        word = flat[depth * size + pointers[begins]]
        kept = (weight >= least) & ((depth == 0) | ~equal | (word != 0))
        for level in np.unique(depth[kept & equal]):
            chosen = kept & equal & (depth == level)
            yield int(level), pointers[begins[chosen]], weight[chosen]
        depth = depth + equal
        kept &= depth < DEPTH
        pointers = pointers[np.repeat(kept, members[third])]
        sizes, depths = members[third][kept], depth[kept]


def _deal(bounds: list[tuple[bytes, ...]]):
    """The task that packs suffixes by part: the words used, and each suffix as their numbers."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, keys, copies in suffixes(batches):
            part = part_of(words, keys, bounds)
            order = np.argsort(part, kind="stable")
            keys, copies, part = keys[:, order], copies[order], part[order]
            heads = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            for a, b in zip(heads, np.append(heads[1:], len(part))):
                used, codes = np.unique(keys[:, a:b], return_inverse=True)
                chosen = words.take(pa.array(used))
                sizes = pc.binary_length(chosen).to_numpy().astype(np.uint32)
                kind = np.uint16 if len(used) <= 1 << 16 else np.uint32
                row = [int(part[a]), chosen.buffers()[2].to_pybytes()[:int(sizes.sum())], sizes.tobytes(),
                       codes.astype(kind).tobytes(), copies[a:b].astype(np.uint32).tobytes()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[0]], pa.int32()), *(pa.array([x], pa.binary()) for x in row[1:])],
                    ["part", "words", "sizes", "codes", "copies"])

    return deal


def _gather(batches: Iterator[pa.RecordBatch]) -> tuple[list[int], pa.Array, np.ndarray, np.ndarray]:
    """The suffixes of one part with common numbers for their words."""
    lists, keys, copies, parts, total = [], [], [], [], 0
    for batch in batches:
        for part, words, sizes, codes, count in zip(*(column.to_pylist() for column in batch.columns)):
            sizes = np.frombuffer(sizes, np.uint32)
            count = np.frombuffer(count, np.uint32)
            kind = np.uint16 if len(sizes) <= 1 << 16 else np.uint32
            lists.append(binary_array(np.frombuffer(words, np.uint8), np.append(0, np.cumsum(sizes, dtype=np.int64))))
            keys.append(np.frombuffer(codes, kind).reshape(DEPTH, -1).astype(np.int32) + total)
            copies.append(count.astype(np.int64))
            parts.append(part)
            total += len(sizes)
    if not lists:
        return [], pa.array([], pa.large_binary()), np.zeros((DEPTH, 0), np.int32), np.zeros(0, np.int64)
    coded = pa.concat_arrays([pa.array([b""], pa.large_binary()), *lists]).dictionary_encode()
    number = coded.indices.to_numpy()[1:]
    for i, key in enumerate(keys):
        keys[i] = number[key]
    return parts, coded.dictionary, np.concatenate(keys, 1), np.concatenate(copies)


def _count(bounds: list[tuple[bytes, ...]], least: int):
    """The task that sorts one part and returns its frequent phrases."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, words, keys, copies = _gather(batches)
        if not parts:
            return
        found: dict[tuple[int, ...], int] = {}
        for depth, pointers, sizes in frequent_partitions(keys, copies, least):
            found.update(zip(map(tuple, keys[:depth + 1, pointers].T.tolist()), sizes.tolist()))
        # Phrases that a bound begins with may go on in other parts: each adds what it has.
        for bound in bounds[max(parts[0] - 1, 0):parts[0] + 1]:
            equal = np.arange(keys.shape[1])
            for depth, word in enumerate(bound):
                number = pc.index(words, pa.scalar(word, pa.large_binary())).as_py()
                equal = equal[keys[depth, equal] == number]
                if not len(equal) or (depth and not word):
                    break
                found[tuple(keys[:depth + 1, equal[0]].tolist())] = int(copies[equal].sum())
        used = sorted({number for phrase in found for number in phrase})
        texts = dict(zip(used, words.take(pa.array(used, pa.int32())).cast(pa.large_string()).to_pylist()))
        for first in range(0, len(found), 50_000):
            some = list(found.items())[first:first + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([texts[k[0]] for k, _ in some], pa.string()),
                 pa.array([" ".join(texts[w] for w in k[1:]) for k, _ in some], pa.string()),
                 pa.array([len(k) - 1 for k, _ in some], pa.int32()), pa.array([n for _, n in some], pa.int64())],
                ["lang", "phrase", "n_words", "count"])
        # Workers are reused; what this task no longer needs goes back to the system.
        del words, keys, copies
        pa.default_memory_pool().release_unused()

    return count


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Some suffixes of each slice of text, as lists of words."""
    pick = np.random.default_rng(7)
    for words, keys, _ in suffixes(batches):
        chosen = pick.integers(0, keys.shape[1], max(1, keys.shape[1] // 64))
        lists = words.take(pa.array(keys[:, chosen].T.ravel())).cast(pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array(np.arange(len(chosen) + 1) * DEPTH, pa.int32()), lists)], ["suffix"])


def count_phrases(docs: DataFrame, folder: str, least: int = 30, part_bytes: int = PART_BYTES) -> DataFrame:
    """``(lang, phrase, n_words, count)`` of all phrases of up to four words met ``least`` times.

    ``docs`` has lang and text. The empty phrase counts all words of a language. ``folder``
    is a new shared folder for the counts.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, min(MOST_PARTS, math.ceil(total / part_bytes)))
    bounds = []
    if parts > 1:
        some = texts.sample(min(1.0, SAMPLED_BYTES / total), 7).mapInArrow(_sample, "suffix array<binary>")
        drawn = sorted(tuple(map(bytes, r[0])) for r in some.collect())
        bounds = sorted({drawn[len(drawn) * i // parts] for i in range(1, parts)}) if drawn else []
    dealt = texts.mapInArrow(_deal(bounds), SUFFIXES).repartitionById(len(bounds) + 1, "part")
    counts = dealt.mapInArrow(_count(bounds, least), COUNTS).groupBy("lang", "phrase", "n_words").agg(
        F.sum("count").alias("count")).filter(F.col("count") >= least)
    counts.write.parquet(f"{folder}/counts")
    return spark.read.schema(COUNTS).parquet(f"{folder}/counts")


def mine_collocations(docs: DataFrame, folder: str, least: int = 30, best: int = 2000, covered: int = 80,
                      part_bytes: int = PART_BYTES) -> DataFrame:
    """The phrases of each language whose words stand together most strongly.

    Texts (column text; null: no words) are read with A-Z in lower case, in pieces that end at
    ``. , ; : ! ?`` and line breaks, as words between spaces and tabs. A null lang is ``und``.
    A phrase of two to four words met ``least`` times or more (a) is cut in two at each place;
    its score is the lowest of floor(2000000 a / (l + r)), with l and r the counts of its
    parts. Phrases within a longer one that is met at least ``covered`` percent as often are
    left out. Returns the ``best`` phrases by score, then count, then bytes of the text: lang,
    rank, phrase, a, l, r, n (all words of the language) and score. Repeated rows count
    again; other columns are ignored. No frequent phrase gives no rows.
    """
    counts = count_phrases(docs, folder, least, part_bytes)
    phrases = counts.filter("n_words > 1")
    head = F.expr("substring_index(phrase, ' ', k)")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")).select(
        "*", head.alias("head"), F.substring("phrase", F.length(head) + 2, F.length("phrase")).alias("tail"))
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name)), ["lang", part])
    exact = F.expr("(cast(count as decimal(20, 0)) * 2000000) div (l + r)")
    scored = cuts.groupBy("lang", "phrase", F.col("count").alias("a")).agg(
        F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut"))
    words = F.split("phrase", " ")
    inner = (phrases.filter("n_words > 2")
             .select("lang", "count", "n_words", words.alias("words"), F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)).alias("size"))
             .select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1)).alias("start"))
             .groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("size")), " ").alias("phrase"))
             .agg(F.max("count").alias("longer")))
    left = scored.join(inner, ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), F.asc("phrase"))
    ranked = left.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    totals = counts.filter("n_words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
