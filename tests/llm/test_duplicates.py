"""Near-duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from quarry.llm import repeated_spans
from quarry.llm.components import connected_components
from quarry.llm.repeat_index import RepeatIndex
from quarry.llm.repeated_spans import LENGTH, remove_repeats
from quarry.llm.simhash import _pairs_by_midpoint, near_duplicates
from quarry.session import job_folder


def words(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeé", k=pick.randint(2, 7))) for _ in range(count))


def brute_fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = [b" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_near_duplicates_equal_brute_force(spark):
    base = words(1, 400)
    texts = [None, "", " \n", "one", "One", "two words", base, base.upper(), base + " end", base, words(2, 3000)]
    texts += [base.replace(" ", f" x{i} ", 1) for i in range(30)] + [words(i, 40) for i in range(3, 30)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    rows = {r["doc_id"]: r for r in near_duplicates(docs, job_folder(spark, "test-near")).collect()}
    prints = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: int(r["fingerprint"], 16) for i, r in rows.items()} == prints
    assert {i: r["component_id"] for i, r in rows.items()} == brute_groups(prints)
    assert near_duplicates(docs.limit(0), job_folder(spark, "test-near")).count() == 0


def test_large_groups_link_the_same_fingerprints():
    pick = np.random.default_rng(3)
    prints = np.unique(pick.integers(0, 2**12, 600).astype(np.uint64))
    links = {(int(a), int(b)) for x, y in _pairs_by_midpoint(prints, 2) for a, b in zip(x, y)}
    group = {int(p): int(p) for p in prints}
    for _ in range(len(group)):
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    assert group == brute_groups({int(p): int(p) for p in prints})


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (5, 5)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(links, job_folder(spark, "test-links")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {90: 80}


def brute_removal(texts: dict[int, str | None]) -> dict[int, tuple]:
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(t[s:s + LENGTH] for t in data.values() for s in range(len(t) - LENGTH + 1))
    out = {}
    for i, text in data.items():
        gone = bytearray(len(text))
        for s in range(len(text) - LENGTH + 1):
            if seen[text[s:s + LENGTH]] > 1:
                gone[s:s + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        out[i] = (len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest())
    return out


def removal_cases() -> dict[int, str | None]:
    passage = words(50, 80)
    texts = [None, "", "short", passage, passage, words(51, 60) + passage + words(52, 60), passage[:201],
             passage[3:LENGTH + 2] + "!", "ab" * 400, "z" * (LENGTH + 1), "z" * 50, words(53, 2500),
             words(54, 90) + passage[:150] + words(55, 90), passage[100:330] + passage[80:310]]
    return dict(enumerate(texts))


def check_removal(spark, texts: dict[int, str | None]) -> None:
    rows = [(i, t, 0) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first int").repartition(4)
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"])
             for r in remove_repeats(docs, job_folder(spark, "test-repeats")).collect()}
    assert found == brute_removal(texts)


def test_repeats_equal_brute_force(spark):
    check_removal(spark, removal_cases())
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(empty, job_folder(spark, "test-repeats")).count() == 0


def test_runs_of_a_common_passage_are_dealt_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "GROUP_RUNS", 6, raising=False)
    passage = words(70, 60)
    shared = [words(100 + i, 45) + passage + words(200 + i // 2, 45) for i in range(24)]
    texts = dict(enumerate([*removal_cases().values(), *shared, shared[0]]))
    check_removal(spark, texts)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        folder = job_folder(spark, "test-repeats")
        repeated_spans.repeated_spans(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), folder)
        matches = spark.read.parquet(f"{folder}/matches").withColumn("task", F.input_file_name())
        tasks = matches.groupBy("anchor").agg(F.count("*").alias("n"), F.count_distinct("task").alias("tasks"))
        largest = tasks.orderBy(F.desc("n")).first()
    finally:
        spark.conf.set(merging, before)
    assert largest["n"] > 6 and largest["tasks"] > 1


def check_batches(spark, texts: dict[int, str | None], parts: int) -> list[dict]:
    """Add the texts in ``parts`` batches and compare with brute force over those so far."""
    folder = job_folder(spark, "test-index")
    for part in range(parts):
        so_far = {i: t for i, t in texts.items() if i % parts <= part}
        corpus = spark.createDataFrame(list(so_far.items()), "doc_id long, text string").repartition(3)
        RepeatIndex(spark, folder).add(corpus.filter(F.col("doc_id") % parts == part), corpus)
        found = RepeatIndex(spark, folder).remove_repeats(corpus).collect()
        assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"])
                for r in found} == brute_removal(so_far)
    return RepeatIndex(spark, folder).levels()


def test_batches_find_what_one_run_finds(spark):
    passage = words(80, 70)
    shared = [words(300 + i, 60) + passage[i:] + words(400 + i // 3, 60) for i in range(20)]
    texts = dict(enumerate([*removal_cases().values(), *shared, shared[0]]))
    levels = check_batches(spark, texts, 5)
    sizes = [level["runs"] for level in levels]
    assert len(levels) < 5 and all(a > 2 * b for a, b in zip(sizes, sizes[1:]))


def test_batches_compare_a_common_passage_stretch_by_stretch(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "GROUP_RUNS", 6)
    passage = words(90, 60)
    check_batches(spark, {i: words(500 + i, 45) + passage + words(600 + i // 2, 45) for i in range(24)}, 2)


def test_an_empty_batch_changes_nothing(spark):
    index = RepeatIndex(spark, job_folder(spark, "test-index"))
    docs = spark.createDataFrame([(1, words(7, 80)), (2, words(7, 80)), (None, words(7, 80))], "doc_id long, text string")
    index.add(docs.limit(0))
    index.add(docs, docs)
    index.add(docs.limit(0), docs)
    removed = {r["doc_id"]: r["n_removed"] for r in index.remove_repeats(docs).collect()}
    assert removed == {1: len(words(7, 80).encode()), 2: len(words(7, 80).encode()), None: 0}


def test_long_texts_are_indexed_in_parts():
    text = np.frombuffer((words(60, 900) + words(61, 50) * 2).encode(), np.uint8)
    offsets = np.array([0, len(text)])
    whole = repeated_spans.window_runs(text, offsets, 0, len(text))
    covered = np.concatenate([np.arange(a, b + 1) for a, b in zip(whole["first"], whole["last"])])
    size, repeated_spans.SLICE = repeated_spans.SLICE, 700
    try:
        parts = [(begin, repeated_spans.window_runs(part, bounds, low, high)) for part, bounds, begin, low, high
                 in repeated_spans.bounded_parts(text, offsets)]
    finally:
        repeated_spans.SLICE = size
    starts = [np.arange(a, b + 1) + begin for begin, r in parts for a, b in zip(r["first"], r["last"])]
    assert len(parts) > 3 and np.array_equal(np.sort(np.concatenate(starts)), covered)
