"""Phrase counts and scores against a plain computation on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm.phrases import frequent_partitions, mine_collocations
from quarry.session import job_folder


def expected(rows: list[tuple], least: int, best: int) -> list[tuple]:
    counts: Counter = Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for i in range(len(words)):
                for size in range(min(4, len(words) - i) + 1):
                    counts["und" if lang is None else lang, tuple(words[i:i + size])] += 1
    found: dict[str, list] = {}
    frequent = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    for (lang, words), a in frequent.items():
        score, _, l, r = min((2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k,
                              counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words)))
        if not any(g == lang and len(longer) > len(words) and 100 * f >= 80 * a
                   and any(longer[i:i + len(words)] == words for i in range(len(longer)))
                   for (g, longer), f in frequent.items()):
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return [(lang, i, phrase.decode(), -a, l, r, counts[lang, ()], -score) for lang, all_of in found.items()
            for i, (score, a, phrase, l, r) in enumerate(sorted(all_of)[:best], 1)]


@pytest.mark.parametrize("part_bytes", [1 << 20, 1500, 200])
def test_collocations_equal_plain_computation(spark, part_bytes):
    pick = random.Random(4)
    words = ["a", "B", "of", "the", "é", "ß\u00a0x", "\u2028", "\x00", "zum", "𝕏", "a-b", "the"]
    rows = [(pick.choice(["en", "de", None, "", "a"]), "".join(
        pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(pick.randrange(60))))
        for _ in range(120)]
    rows += [("en", None), ("en", ""), ("und", "of the of"), ("en", "zum " * 3000), ("en", "the a b of"), *[("de", "b of the a")] * 40]
    docs = spark.createDataFrame([(lang, text, i, "x") for i, (lang, text) in enumerate(rows)],
                                 "lang string, text string, count int, part string").repartition(3)
    found = mine_collocations(docs, job_folder(spark, "test-phrases"), 4, 50, part_bytes=part_bytes).collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows, 4, 50)) and len(found) > 50


def test_no_texts_and_no_frequent_phrases(spark):
    docs = spark.createDataFrame([("en", "one two"), ("en", None)], "lang string, text string")
    assert mine_collocations(docs, job_folder(spark, "test-phrases")).count() == 0
    assert mine_collocations(docs.limit(0), job_folder(spark, "test-phrases")).count() == 0


def test_quicksort_finds_every_large_partition():
    pick = np.random.default_rng(2)
    keys = pick.zipf(1.5, (5, 4000)).clip(0, 40).astype(np.int32)
    copies = pick.integers(1, 4, 4000)
    found = {tuple(keys[:depth + 1, p]): int(n) for depth, pointers, sizes in frequent_partitions(keys, copies, 25)
             for p, n in zip(pointers, sizes)}
    counts: Counter = Counter()
    for column, n in zip(keys.T, copies):
        for depth in range(5):
            counts[tuple(column[:depth + 1])] += int(n)
    assert found == {k: n for k, n in counts.items() if n >= 25}
