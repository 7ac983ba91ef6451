"""Components, triangles, companions, next words and column types."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from table_checks import assert_matches_sql
from quarry import session
from quarry.operators import cleaning, links
from quarry.plans import graph as graph_jobs
from quarry.plans import links as link_jobs
from quarry.plans import ngrams as ngram_jobs
from quarry.session import job_folder


def _islands(edges, linking):
    """Smallest id and size of every node's island, by repeated merging."""
    island = {n: {n} for e in edges for n in e}
    for a, b in linking:
        if island[a] is not island[b]:
            island[a] |= island[b]
            for n in island[b]:
                island[n] = island[a]
    return sorted((n, min(s), len(s)) for n, s in island.items())


def test_components_match_merging_on_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    edges = chain + [(7, 7), (900, 3), (900, 5), (5, 900), (42, 160)] + [(1000, i) for i in range(1001, 1030)]
    df = spark.createDataFrame(edges, "src long, dst long")
    for linking in (edges, chain, []):
        chosen = spark.createDataFrame(linking, "src long, dst long")
        got = links.components(df, chosen, job_folder(spark, "test_components")).collect()
        assert sorted(map(tuple, got)) == _islands(edges, linking)


def test_graph_components_match_merging(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        rows = spark.read.parquet(f"{base}/graph_edges.parquet").collect()
        expect = _islands([(r.src, r.dst) for r in rows],
                          [(r.src, r.dst) for r in rows if r.weight is not None and r.weight >= 5])
        assert sorted(map(tuple, link_jobs.graph_components(spark, base).collect())) == expect


def test_jobs_match_sql(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        assert_matches_sql(link_jobs.triangle_counts(spark, base), base, link_jobs.TRIANGLE_COUNTS_SQL)
        assert_matches_sql(link_jobs.products_bought_together(spark, base), base,
                           link_jobs.PRODUCTS_BOUGHT_TOGETHER_SQL)
        assert_matches_sql(ngram_jobs.next_word_probabilities(spark, base), base,
                           ngram_jobs.NEXT_WORD_PROBABILITIES_SQL)


def test_column_types(spark):
    df = spark.createDataFrame(
        [("1", "1.5", " ", "4+"), (" 2\n", "1e3", None, "3"), ("-3", "7", "", "3"), ("1", "5", "\t", None)],
        "whole string, real string, empty string, mixed string")
    got = {r.column_name: tuple(r)[1:] for r in cleaning.infer_column_types(df, df.columns).collect()}
    assert got == {"whole": ("integer", 0, 4, 0, 0, 3), "real": ("double", 0, 2, 2, 0, 4),
                   "empty": ("string", 4, 0, 0, 0, 3), "mixed": ("string", 1, 2, 0, 1, 2)}


@pytest.mark.parametrize("job", [link_jobs.graph_components, link_jobs.triangle_counts, graph_jobs.intended_degree_leaders])
def test_parts_grow_in_number_with_the_edges(spark, tmp_path, monkeypatch, job):
    # A task's memory stays bounded only if larger tables are shuffled to more parts.
    spark.range(400).selectExpr("id % 90 AS src", "id * 7 % 101 AS dst", "int(9) AS weight").write.parquet(f"{tmp_path}/graph_edges.parquet")
    parts, seen = "spark.sql.shuffle.partitions", []
    monkeypatch.setattr(session, "PART_ROWS", 20)
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: seen.append(spark.conf.get(parts)) or write(self, *a, **k))
    before = spark.conf.get(parts)
    assert job(spark, str(tmp_path)).count() > 0
    assert set(seen) == {"40"} and spark.conf.get(parts) == before
