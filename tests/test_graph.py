"""Graph degree jobs and PageRank: small worked cases and DuckDB comparisons."""

from __future__ import annotations

import pytest

from table_checks import assert_matches_sql, assert_same_rows
from quarry.operators import graph as g
from quarry.plans import graph as plans
from quarry.session import job_folder

# A tiny graph with a repeated row, a reciprocal pair, a self-loop, an all-negative
# source, degree ties, a source-only node (0), a sink (4) and an unused id (3).
TINY = [(0, 1, 5), (0, 1, 5), (0, 2, 7), (1, 2, -3), (2, 1, 4), (2, 2, 1), (2, 4, 9)]


@pytest.fixture(scope="module")
def tiny(spark):
    return spark.createDataFrame(TINY, "src long, dst long, weight int")


def test_distinct_edges_tiny(tiny):
    assert g.distinct_edges(tiny).count() == 6


def test_heaviest_out_edge_tiny(tiny, spark):
    rows = g.heaviest_out_edge(tiny).collect()
    assert sorted(map(tuple, rows)) == [(0, 7), (1, 0), (2, 9)]
    nulls = spark.createDataFrame([(5, 6, None), (5, 7, -2)], "src long, dst long, weight int")
    assert [tuple(r) for r in g.heaviest_out_edge(nulls).collect()] == [(5, 0)]
    assert [tuple(r) for r in g.heaviest_out_edge(nulls, floor=None).collect()] == [(5, -2)]


def test_degree_table_tiny(tiny):
    rows = sorted(map(tuple, g.degree_table(tiny).collect()))
    assert rows == [(0, 0, 3, 3), (1, 3, 1, 4), (2, 3, 3, 6), (4, 1, 0, 1)]


def test_degree_laws(tiny):
    deg = g.degree_table(tiny)
    sums = deg.groupBy().sum("in_degree", "out_degree").first()
    assert sums[0] == sums[1] == len(TINY)


def test_degree_leaders_tiny(tiny):
    rows = sorted(map(tuple, g.degree_leaders(g.degree_table(tiny)).collect()), key=lambda r: r[2])
    assert rows == [(1, 3, "i"), (0, 3, "o"), (2, 6, "t")]


def test_degree_difference_tiny(tiny):
    rows = sorted(map(tuple, g.degree_difference(tiny).collect()))
    assert rows == [(0, 3), (1, -2), (2, 0), (4, -1)]
    hist = sorted(map(tuple, g.degree_difference_histogram(g.degree_difference(tiny)).collect()))
    assert hist == [(-2, 1), (-1, 1), (0, 1), (3, 1)]
    assert sum(d * n for d, n in hist) == 0


def test_edge_contributions_law(tiny):
    contrib = g.edge_contributions(tiny)
    assert contrib.count() == len(TINY)
    n = 4
    for row in contrib.groupBy("src").sum("contribution").collect():
        assert abs(row[1] - 0.85 / n) < 1e-12


def _power_iteration(edges, rounds, damping=0.85):
    """Plain PageRank on Python lists: the same rules, dangling score dropped."""
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    out = {}
    for a, _ in edges:
        out[a] = out.get(a, 0) + 1
    score = {v: 1.0 / len(nodes) for v in nodes}
    for _ in range(rounds):
        nxt = {v: (1 - damping) / len(nodes) for v in nodes}
        for a, b in edges:
            nxt[b] += damping * score[a] / out[a]
        score = nxt
    return score


CASES = [
    (plans.distinct_edges, plans.DISTINCT_EDGES_SQL),
    (plans.filter_edges, plans.FILTERED_EDGES_SQL),
    (plans.in_degree, plans.IN_DEGREE_SQL),
    (plans.out_degree, plans.OUT_DEGREE_SQL),
    (plans.degree_table, plans.DEGREE_TABLE_SQL),
    (plans.degree_difference, plans.DEGREE_DIFFERENCE_SQL),
    (plans.degree_difference_histogram, plans.DEGREE_DIFFERENCE_HISTOGRAM_SQL),
    (plans.nodes_from_edges, plans.NODES_FROM_EDGES_SQL),
    (plans.force_graph_nodes, plans.NODE_SIZES_SQL),
    (plans.heaviest_out_edge, plans.HEAVIEST_OUT_EDGE_SQL),
    (plans.edge_contributions, plans.EDGE_CONTRIBUTIONS_SQL),
    (plans.degree_leaders, plans.DEGREE_LEADERS_SQL),
    (plans.intended_degree_leaders, plans.CLEAN_DEGREE_LEADERS_SQL),
    (plans.pagerank_scores, plans.PAGERANK_SCORES_SQL),
    (plans.pagerank_uniform_dangling, plans.PAGERANK_UNIFORM_DANGLING_SQL),
    (plans.pagerank_top_nodes, plans.PAGERANK_TOP_NODES_SQL),
    (plans.pagerank_from_packed, plans.PAGERANK_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_graph_jobs_match_sql(spark, small_dir, odd_dir, job, sql):
    for base in (small_dir, odd_dir):
        assert_matches_sql(job(spark, base), base, sql)


def test_heaviest_out_edge_text_output(spark, small_dir):
    out = job_folder(spark, "test_heaviest_tsv")
    table = plans.heaviest_out_edge(spark, small_dir, out)
    lines = [r.value for r in spark.read.text(f"{out}/tsv").collect()]
    parsed = [tuple(int(x) for x in line.split("\t")) for line in lines]
    assert_same_rows(parsed, [tuple(r) for r in table.collect()])


def test_pagerank_follows_a_changed_table(spark, tmp_path):
    from quarry.plans.graph import pagerank_scores

    base = str(tmp_path)
    edges = "src long, dst long, weight int"
    spark.createDataFrame([(1, 2, 1), (2, 3, 1)], edges).write.parquet(f"{base}/graph_edges.parquet")
    before = {r["node"] for r in pagerank_scores(spark, base).collect()}
    spark.createDataFrame([(7, 8, 1)], edges).write.mode("append").parquet(f"{base}/graph_edges.parquet")
    after = {r["node"] for r in pagerank_scores(spark, base).collect()}
    assert (before, after) == ({1, 2, 3}, {1, 2, 3, 7, 8})
