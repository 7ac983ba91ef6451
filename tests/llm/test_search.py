"""Nearest neighbours, the capture index and the corpus pipeline."""

from __future__ import annotations

import hashlib
import os

import numpy as np

from quarry.llm.captures import archive_pages, find_capture, url_key, write_archives, write_index
from quarry.llm.neighbours import nearest_neighbours, search_shard
from quarry.session import job_folder


def test_neighbours_leave_out_unusable_vectors(spark):
    good = [(i, [float(i % 7), 1.0, float(i)]) for i in range(1, 40)]
    bad = [(100, None), (101, []), (102, [0.0] * 3), (103, [1.0, None, 1.0]), (104, [1.0, float("nan"), 1.0]),
           (105, [float("inf"), 1.0, 1.0]), (None, [1.0] * 3), (0, [1.0, 1.0, 1.0])] + [(i, [0.5] * 3) for i in range(200, 260)]
    table = spark.createDataFrame([(i, v, 1) for i, v in good + bad], "vec_id long, embedding array<double>, size int")
    rows = nearest_neighbours(table, table.filter("vec_id % 20 = 0"), k=5).collect()
    usable = {i: np.array(v) for i, v in good + bad[7:]}
    for query in (i for i in usable if i % 20 == 0):
        order = sorted((i for i in usable if i != query), key=lambda i: (-float(usable[i] @ usable[query]), i))[:5]
        found = sorted((r for r in rows if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["vec_id"] for r in found] == order and [r["rank"] for r in found] == [1, 2, 3, 4, 5]
    assert {r["query_id"] for r in rows} == {i for i in usable if i % 20 == 0}
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_recall_on_clustered_vectors():
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(30, 32))
    vectors = centres[pick.integers(0, 30, 6000)] + 0.4 * pick.normal(size=(6000, 32))
    query, row, _ = search_shard(vectors, np.arange(6000), vectors[:100], np.arange(100), 20)
    exact = vectors[:100] @ vectors.T
    exact[np.arange(100), np.arange(100)] = -np.inf
    best = np.argsort(-exact, axis=1)[:, :20]
    hits = sum(len(set(best[q]) & set(row[query == q])) for q in range(100))
    assert hits / 2000 >= 0.9


def test_shards_find_what_all_rows_hold(spark):
    # Tight clusters of different lengths, random directions, a second size and repeated rows.
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(12, 16)) * pick.uniform(0.5, 3, (12, 1))
    vectors = np.concatenate([centres[pick.integers(0, 12, 2400)] + 0.05 * pick.normal(size=(2400, 16)), pick.normal(size=(600, 16))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3000 + i, [1.0, float(i)]) for i in range(40)]
    table = spark.createDataFrame(rows + rows[:30], "vec_id long, embedding array<double>").repartition(5)
    found = nearest_neighbours(table, table.filter("vec_id % 20 = 0"), k=5, shard_size=200).collect()
    hits = 0
    for query in range(0, 3000, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        mine = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [rank for rank, _ in mine] == [1, 2, 3, 4, 5]
        hits += len(set(np.argsort(-scores)[:5].tolist()) & {vec_id for _, vec_id in mine})
    assert hits / 750 >= 0.95
    assert {r["vec_id"] for r in found if r["query_id"] == 3020} == {3035, 3036, 3037, 3038, 3039}


def test_archives_give_back_every_page(spark):
    long_text = "é" * 600
    pages = [(1, "https://www.B.example.com:80/x?q=1#top", long_text), (2, "http://a.example.com", long_text),
             (3, None, None), (4, "", "short"), (5, "http://a.example.com", "short"), (6, "http://[bad", long_text + "!"),
             (7, "x\r\ny: z", "\r\n\r\n")]
    table = spark.createDataFrame([(*p, "f") for p in pages], "page_id long, url string, html string, file string")
    rows = {r["page_id"]: r for r in archive_pages(table, job_folder(spark, "test-captures")).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        wanted = ("revisit", 2) if page_id == 1 else ("response", None)
        assert rows[page_id][1:5] == (len(payload), hashlib.sha1(payload).hexdigest(), *wanted)
    assert archive_pages(table.limit(0), job_folder(spark, "test-captures")).count() == 0


def test_index_finds_only_captured_pages(spark):
    table = spark.range(2000).selectExpr("id AS page_id", "concat('http://h', id % 3, '.example/', id) AS url", "'x' AS html")
    folder = job_folder(spark, "test-captures")
    top = write_index(write_archives(table, folder), folder)
    assert url_key("http://h1.example/7") == "example,h1)/7"
    assert all(find_capture(top, url_key(f"http://h{i % 3}.example/{i}"), i) for i in range(0, 2000, 111))
    assert find_capture(top, "example,h1)/7", 8) is None and find_capture(top, "", 0) is None


def test_pipeline_keeps_the_columns_of_documents(spark, small_dir):
    import corpus_pipeline as pipeline

    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    odd = spark.createDataFrame([(9001, None, None, None, None), (9002, "", "en", "s", 0)], docs.schema)
    docs, folder = docs.union(odd).selectExpr("*", "doc_id AS kept", "source AS spans"), job_folder(spark, "test-pipeline")
    for number, (_, stage) in enumerate(pipeline.STAGES):
        result = stage(spark, docs, small_dir)
        if number < len(pipeline.STAGES) - 1:
            assert result.schema.names == docs.schema.names
        result.write.parquet(f"{folder}/{number}")
        before, docs = docs.count(), spark.read.parquet(f"{folder}/{number}")
        assert 0 < docs.count() and (number == 4 or docs.count() <= before)


def test_pipeline_keeps_texts_if_no_language_is_known(spark, small_dir):
    import corpus_pipeline as pipeline

    texts = ["some words", "", "дом", "12 + 3 — …", None, "x", "日本"]
    docs = spark.createDataFrame([(i, t, None, "s", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    assert {r["doc_id"] for r in pipeline.known_language(spark, docs, small_dir).collect()} == {0, 2, 5, 6}


def test_pipeline_cuts_repeats_between_whole_characters(spark, small_dir):
    import corpus_pipeline as pipeline

    shared = "é" * 150
    texts = {1: "own \ufffd sign", 2: f"one \ufffd{shared} end", 3: f"two è{shared}!"}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    rows = {r["doc_id"]: r for r in pipeline.no_repeated_passages(spark, docs, small_dir).collect()}
    assert {i: r["text"] for i, r in rows.items()} == {1: texts[1], 2: "one \ufffd end", 3: "two è!"}
    assert all(r["n_chars"] == len(r["text"]) and r["lang"] == "en" for r in rows.values())


def test_pipeline_keeps_one_whole_copy_of_a_repeated_row(spark, small_dir):
    import corpus_pipeline as pipeline

    text = " ".join(f"word{i}" for i in range(80))
    rows = [(1, text, "en", "s", len(text)), (1, text, "en", "s", len(text)), (2, "quite another text", "en", "s", 18)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    stored = job_folder(spark, "test-pipeline")
    pipeline.one_of_each_group(spark, docs, small_dir).write.parquet(stored)
    left = pipeline.no_repeated_passages(spark, spark.read.parquet(stored), small_dir).collect()
    assert sorted((r["doc_id"], r["text"]) for r in left) == [(1, text), (2, "quite another text")]
