"""Bigram support filter, ratio of sums and the top-15 listing."""

from __future__ import annotations

import pytest

from table_checks import assert_matches_sql, duckdb_rows
from quarry.operators.ngrams import bigram_ratios, top_k_by_ratio
from quarry.plans import ngrams as plans
from quarry.session import job_folder


def test_ratio_is_of_sums_and_case_sensitive(spark):
    rows = [("of the", 2000, 300, 12), ("of the", 2001, 900, 100), ("Of the", 2000, 600, 12),
            ("of the ", 2000, 299, 50), ("x y", None, 400, 20), ("z w", 2000, None, 20)]
    df = spark.createDataFrame(rows, "bigram string, year int, occurrences int, books int")
    got = {r.bigram: (r.occurrences, r.books, r.ratio) for r in bigram_ratios(df).collect()}
    assert got == {"of the": (1200, 112, 1200 / 112), "Of the": (600, 12, 50.0),
                   "x y": (400, 20, 20.0)}


def test_top_k_ties_by_code_point(spark):
    df = spark.createDataFrame([("b", 2.0), ("a", 2.0), ("B", 2.0), ("c", 3.0)],
                               "bigram string, ratio double")
    assert [(r.bigram, r.position) for r in top_k_by_ratio(df, k=3).collect()] == [
        ("c", 1), ("B", 2), ("a", 3)]


CASES = [
    (plans.supported_bigram_rows, plans.SUPPORTED_BIGRAM_ROWS_SQL),
    (plans.bigram_ratio_all, plans.BIGRAM_RATIOS_SQL),
    (plans.bigram_yearly_ratio, plans.YEARLY_BIGRAM_RATIOS_SQL),
    (plans.bigram_ratio_change, plans.BIGRAM_RATIO_CHANGE_SQL),
    (plans.bigram_top_ratio, plans.TOP_BIGRAM_RATIOS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ngram_jobs_match_sql(spark, small_dir, odd_dir, job, sql):
    for base in (small_dir, odd_dir):
        assert_matches_sql(job(spark, base), base, sql)


def test_top_listing_written_in_order(spark, small_dir):
    out = job_folder(spark, "test_bigram_tsv")
    plans.bigram_top_ratio(spark, small_dir, out)
    listing = plans.top_ratio_listing(spark, out)
    expected = [(r[0], r[1]) for r in duckdb_rows(small_dir, plans.TOP_BIGRAM_RATIOS_SQL)]
    assert [b for b, _ in listing] == [b for b, _ in expected]
    for (_, a), (_, b) in zip(listing, expected):
        assert abs(a - b) <= 1e-12 * abs(b)


def test_ratio_change_first_and_last_year(spark):
    from quarry.operators.ngrams import ratio_change

    yearly = spark.createDataFrame(
        [("a b", 2001, 4.0), ("a b", 1999, 1.0), ("a b", 2000, 9.0), ("c d", 2005, 2.5)],
        "bigram string, year int, ratio double")
    got = {r.bigram: (r.years, r.first_year, r.last_year, r.first_ratio, r.last_ratio, r.change)
           for r in ratio_change(yearly).collect()}
    assert got == {"a b": (3, 1999, 2001, 1.0, 4.0, 3.0), "c d": (1, 2005, 2005, 2.5, 2.5, 0.0)}
