"""Catalog, similar-title graph, cleaning, tallies, series and ranking jobs against DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import assert_matches_sql, assert_same_rows
from quarry.operators import cleaning as cl
from quarry.operators import related as rel
from quarry.operators import series as se
from quarry.operators import tallies as tl
from quarry.operators.ordering import global_position
from quarry.operators.ranking import rank_within
from quarry.plans import catalog, cleaning, ranking, series, tallies
from quarry.session import job_folder

CASES = [
    (catalog.latest_title_snapshot, catalog.LATEST_TITLES_SQL),
    (catalog.filter_catalog, catalog.CATALOG_SQL),
    (catalog.top_titles, catalog.TOP_TITLES_SQL),
    (catalog.label_binary_class, catalog.RATING_CLASS_SQL),
    (catalog.column_extent, catalog.RATING_EXTENTS_SQL),
    (catalog.scale_linear, catalog.SCALED_RATING_SQL),
    (catalog.scale_sqrt, catalog.SQRT_SCALED_WINS_SQL),
    (catalog.scale_log, catalog.LOG_SCALED_WINS_SQL),
    (catalog.derive_measures, catalog.DERIVED_MEASURES_SQL),
    (catalog.rating_scatter_points, catalog.SCATTER_POINTS_SQL),
    (catalog.flatten_result_pages, catalog.FLAT_RESULTS_SQL),
    (catalog.first_similar_per_title, catalog.FIRST_SIMILAR_SQL),
    (catalog.drop_reciprocal_edges, catalog.SIMILAR_EDGES_SQL),
    (catalog.related_title_graph, catalog.RELATED_TITLE_GRAPH_SQL),
    (catalog.related_title_nodes, catalog.RELATED_TITLE_NODES_SQL),
    (cleaning.recode_binary, cleaning.RECODED_GENDER_SQL),
    (cleaning.fill_nulls, cleaning.FILLED_CATEGORIES_SQL),
    (cleaning.replace_value, cleaning.REPLACED_AGE_SQL),
    (cleaning.add_threshold_flag, cleaning.PURCHASE_FLAG_SQL),
    (cleaning.coerce_numeric, cleaning.PURCHASE_VALUE_SQL),
    (cleaning.clean_purchases, cleaning.CLEAN_PURCHASES_SQL),
    (cleaning.purchase_facet_counts, cleaning.PRODUCT_COUNTS_SQL),
    (tallies.unpivot_measures, tallies.UNPIVOTED_TALLIES_SQL),
    (tallies.encode_ordinal, tallies.SPELL_CODES_SQL),
    (tallies.slice_by_category, tallies.CHOSEN_HOUSES_SQL),
    (tallies.bucket_thresholds, tallies.HOUSE_THRESHOLDS_SQL),
    (tallies.quantile_buckets, tallies.CELL_BUCKETS_SQL),
    (tallies.spell_heatmap_cells, tallies.HEATMAP_CELLS_SQL),
    (series.city_growth_rates, series.GROWTH_RATES_SQL),
    (series.final_level, series.FINAL_LEVEL_SQL),
    (ranking.apparatus_rank, ranking.APPARATUS_RANK_SQL),
    (ranking.overall_rank, ranking.OVERALL_RANK_SQL),
    (ranking.flag_above_mean, ranking.ABOVE_MEAN_SQL),
    (ranking.apparatus_medal_table, ranking.MEDAL_TABLE_SQL),
    (ranking.meet_leaderboard, ranking.MEET_LEADERBOARD_SQL),
    (cleaning.purchase_amount_by_segment, cleaning.PURCHASE_SEGMENTS_SQL),
    (catalog.title_rating_buckets, catalog.TITLE_RATING_BUCKETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, small_dir, odd_dir, job, sql):
    for base in (small_dir, odd_dir):
        assert_matches_sql(job(spark, base), base, sql)


def test_threshold_flag_examples(spark):
    df = spark.createDataFrame([("1000",), ("1001",), ("x",), (None,), ("1000.5",), ("1e3",),
                                (" 1200 ",), ("1,234",), ("",), ("-5",), ("5\r",)], "p string")
    got = [r.f for r in cl.add_threshold_flag(df, "p", 1000, "f").collect()]
    assert got == [0, 1, None, None, 1, 0, 1, None, None, 0, 0]


def test_flag_placed_after_purchase(spark, small_dir):
    cols = cleaning.clean_purchases(spark, small_dir).columns
    assert cols[cols.index("purchase") + 1] == "purchase_over_1000"


def test_anchor_thresholds_example(spark):
    df = spark.createDataFrame([("h", 105), ("h", 3)], "house string, casts int")
    rows = tl.bucket_thresholds(df, "house").orderBy("k").collect()
    expect = [0, 1.7778, 3.5556, 5.3333, 7.1111, 18.7778, 40.3333, 61.8889, 83.4444]
    assert [round(r.threshold, 4) for r in rows] == expect
    assert [r.label for r in rows] == [0, 2, 4, 5, 7, 19, 40, 62, 83]
    buckets = dict((r.casts, r.bucket) for r in tl.quantile_buckets(df, "house").collect())
    assert buckets == {105: 8, 3: 1}


def test_growth_rates_example(spark):
    # One city: base 2,600,000 with five yearly changes, the last two negative.
    df = spark.createDataFrame(
        [(1, 2_600_000, {"year_2013": 6211, "year_2014": 1962, "year_2015": -1318,
                         "year_2016": -4663, "year_2017": -3742})],
        "city_id long, population_2012 long, growth map<string,long>")
    rows = se.growth_rates(df, "city_id", "population_2012", "growth").orderBy("year").collect()
    assert [r.year for r in rows] == [2013, 2014, 2015, 2016, 2017]
    level = 2_600_000
    for r in rows:
        assert r.level_before == level
        assert abs(r.pct - r.delta / level * 100) < 1e-12
        level += r.delta
    final = se.final_level(df, "population_2012", "growth").first().final_level
    assert final == level


def test_collect_series_keeps_nulls_in_year_order(spark):
    df = spark.createDataFrame([(1, {"year_2015": 3, "year_2013": None, "year_2014": -2}), (2, {})],
                               "city_id long, growth map<string,long>")
    rows = {r.city_id: (r.years, r.deltas) for r in se.collect_series(df, "city_id", "growth").collect()}
    assert rows == {1: ([2013, 2014, 2015], [None, -2, 3]), 2: ([], [])}


def test_drop_reciprocal_is_idempotent(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (3, 3), (4, 1), (5, 6), (6, 5), (5, 6)],
                                  "src long, dst long")
    once = rel.drop_reciprocal_edges(edges)
    assert sorted(map(tuple, once.collect())) == [(1, 2), (4, 1), (5, 6)]
    twice = rel.drop_reciprocal_edges(once)
    assert_same_rows([tuple(r) for r in twice.collect()], [tuple(r) for r in once.collect()])


def test_data_quantile_thresholds_rank_bounds(spark, small_dir):
    df = tallies.data_quantile_thresholds(spark, small_dir)
    cells = tallies._named_cells(spark, small_dir).where("casts IS NOT NULL").collect()
    by_house: dict[str, list[int]] = {}
    for c in cells:
        by_house.setdefault(c.house, []).append(c.casts)
    got: dict[str, list[tuple[int, float]]] = {}
    for r in df.collect():
        got.setdefault(r.house, []).append((r.k, r.threshold))
    assert got.keys() == by_house.keys()
    for house, values in by_house.items():
        ths = [t for _, t in sorted(got[house])]
        assert len(ths) == 8 and ths == sorted(ths)
        n = len(values)
        for k, t in enumerate(ths, start=1):
            assert sum(v < t for v in values) / n <= k / 9 + 0.01
            assert sum(v <= t for v in values) / n >= k / 9 - 0.01


def test_related_graph_writes_csv(spark, small_dir):
    out = job_folder(spark, "test_related")
    edges = catalog.related_title_graph(spark, small_dir, out)
    header = spark.read.text(f"{out}/edges.csv").first()
    if edges.count():
        assert header.value == "Source,Target"
    lines = spark.read.text(f"{out}/sources/titles.csv").count()
    assert lines >= spark.read.parquet(f"{out}/sources/table").count()


def test_cell_transform_error_policies(spark):
    df = spark.createDataFrame([(" 12 ",), ("abc",), (None,), ("7",)], "v string")

    def doubled(c):
        return (F.trim(c).try_cast("int") * 2).cast("string")

    kept = [r.v for r in cl.cell_transform(df, "v", doubled, "keep-original").collect()]
    blank = [r.v for r in cl.cell_transform(df, "v", doubled, "set-to-blank").collect()]
    assert kept == ["24", "abc", None, "14"]
    assert blank == ["24", None, None, "14"]
    with pytest.raises(ValueError):
        cl.cell_transform(df, "v", doubled, "store-error")


def test_ranks_of_one_large_group_with_ties(spark):
    # One group has almost all rows, on twenty scores; another has missing and odd scores.
    rows = spark.range(30_000).selectExpr("'big' AS g", "id", "double(id * 7919 % 20) AS score")
    rows = rows.unionByName(spark.sql("SELECT string(null) AS g, id, IF(id = 0, NULL, double(id % 2)) AS score FROM range(5)"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = rank_within(rows, ["g"], "score").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {(r.score, r["rank"]) for r in ranked if r.g} == {(float(s), 1 + (19 - s) * 1500) for s in range(20)}
    assert sorted((r.id, r["rank"]) for r in ranked if not r.g) == [(0, None), (1, 1), (2, 3), (3, 1), (4, 3)]


def test_positions_in_groups_broadcast_nothing_that_grows(spark):
    rows = spark.range(3000).selectExpr("IF(id = 0, NULL, id % 1000) AS g", "id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        placed = global_position(rows, [F.desc("id")], group="g")
        assert "Broadcast" not in placed._jdf.queryExecution().executedPlan().toString()
        found = {(r.g, r.id): r.position for r in placed.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(found) == 3000 and found[None, 0] == 1
    assert all(p == 3 - i // 1000 for (g, i), p in found.items() if g is not None)
