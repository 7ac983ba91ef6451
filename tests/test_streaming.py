"""Streaming jobs: equal to the batch jobs, across batches and across restarts."""

from __future__ import annotations

import os
import tempfile

import pytest

from table_checks import assert_matches_sql, assert_same_rows
from quarry.plans import edge_text, graph, ngrams
from quarry.session import job_folder
from quarry.streaming import jobs
from quarry.streaming.sinks import KeyedTable

CASES = [
    ("ngram_counts", jobs.streaming_bigram_top_ratio, ngrams.TOP_BIGRAM_RATIOS_SQL),
    ("graph_edges", jobs.streaming_degree_upsert, graph.DEGREE_TABLE_SQL),
    ("edge_lines", jobs.streaming_edge_ingest, edge_text.PARSED_EDGES_SQL),
    ("purchases", jobs.streaming_purchase_cleaning, jobs.CLEANED_PURCHASE_STREAM_SQL),
    ("titles", jobs.streaming_title_catalog, jobs.TITLE_CATALOG_SQL),
]


@pytest.mark.parametrize("table,job,sql", CASES, ids=[c[1].__name__ for c in CASES])
def test_stream_equals_batch(spark, small_dir, table, job, sql):
    result = job(spark, small_dir, job_folder(spark, f"test_{job.__name__}"))
    assert_matches_sql(result, small_dir, sql)


def _split_table(spark, src_dir: str, table: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files in a scratch folder; return the file paths."""
    scratch = tempfile.mkdtemp(prefix="quarry-split-")
    df = spark.read.parquet(f"{src_dir}/{table}.parquet")
    df.repartition(parts).write.parquet(f"{scratch}/all")
    return [os.path.join(scratch, "all", f) for f in sorted(os.listdir(f"{scratch}/all"))
            if f.endswith(".parquet")]


@pytest.mark.parametrize("table,job,sql", CASES, ids=[c[1].__name__ for c in CASES])
def test_stream_restarts_without_double_counting(spark, odd_dir, table, job, sql):
    files = _split_table(spark, odd_dir, table, 3)
    base = tempfile.mkdtemp(prefix="quarry-stream-base-")
    target = os.path.join(base, f"{table}.parquet")
    os.makedirs(target)
    work = job_folder(spark, f"test_restart_{job.__name__}")
    os.link(files[0], os.path.join(target, "part-a.parquet"))
    job(spark, base, work).collect()
    for i, f in enumerate(files[1:]):
        os.link(f, os.path.join(target, f"part-{'bc'[i]}.parquet"))
    first = [tuple(r) for r in job(spark, base, work).collect()]
    again = [tuple(r) for r in job(spark, base, work).collect()]
    assert_same_rows(again, first)
    assert_matches_sql(job(spark, base, work), odd_dir, sql)


def test_upsert_leaves_other_parts_alone(spark):
    table = KeyedTable(spark, job_folder(spark, "test_keyed"), "id", parts=16)

    def merge(previous, batch):
        return batch if previous is None else previous.join(batch, "id", "left_anti").unionByName(batch)

    apply = table.upsert(merge)
    apply(spark.range(100).selectExpr("id", "0 AS value"), 0)
    before = table.places()
    change = spark.createDataFrame([(7, 1)], "id long, value int")
    apply(change, 1)
    apply(change, 1)  # a replayed batch
    after = table.places()
    assert sum(before[part] != after[part] for part in before) == 1
    assert sorted(map(tuple, table.read().collect())) == [(i, int(i == 7)) for i in range(100)]
