"""Physical plan shape: pushed filters, pruned scans, no pairwise joins or per-row Python."""

from __future__ import annotations

import contextlib
import io

import pytest
from quarry.plans import catalog, cleaning, graph, ngrams, ranking, series


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


JOBS = [graph.in_degree, graph.degree_table, graph.degree_difference, graph.distinct_edges,
        graph.edge_contributions, ngrams.supported_bigram_rows, ngrams.bigram_ratio_all,
        ngrams.bigram_yearly_ratio, ngrams.bigram_ratio_change, catalog.latest_title_snapshot,
        catalog.drop_reciprocal_edges, catalog.title_rating_buckets,
        cleaning.purchase_amount_by_segment, ranking.apparatus_rank, ranking.apparatus_medal_table,
        ranking.meet_leaderboard, series.city_growth_rates]

BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_pairwise_join_or_row_python(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for node in BANNED:
        assert node not in text, f"{job.__name__} plans a {node}"


def test_support_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(ngrams.supported_bigram_rows(spark, small_dir))
    assert "PushedFilters: [IsNotNull(occurrences), IsNotNull(books), " \
           "GreaterThanOrEqual(occurrences,300), GreaterThanOrEqual(books,12)]" in text


def test_in_degree_reads_only_the_target_column(spark, small_dir):
    text = plan_text(graph.in_degree(spark, small_dir))
    assert "ReadSchema: struct<dst:bigint>" in text


def test_degree_aggregates_are_partial_before_the_shuffle(spark, small_dir):
    text = plan_text(graph.degree_table(spark, small_dir))
    assert "partial_sum" in text or "partial_count" in text


def test_scaled_titles_read_only_their_columns(spark, small_dir):
    from quarry.plans.catalog import scale_linear

    plan = scale_linear(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "budget" not in plan.split("Relation")[0] and "genre_ids" not in plan.split("Relation")[0]
