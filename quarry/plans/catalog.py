"""Title catalog jobs over ``titles`` and ``similar_pages``, and chart-ready title measures."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import catalog as cat
from quarry.operators import related as rel
from quarry.operators import scales
from quarry.plans.common import output_folder, save_table
from quarry.sources.tables import read_table
from quarry.sources.text import write_csv

TOP_K = 300
NEIGHBOURS = 5

LATEST_TITLES_SQL = """
SELECT id, title, original_language, release_date, genre_ids, adult, popularity, vote_count,
       imdb_rating, wins_noms, budget, is_good_rating, CAST(fetched_at AS TIMESTAMP) AS fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM titles)
WHERE rn = 1
"""

CATALOG_SQL = f"""
SELECT id, title, release_date, popularity FROM ({LATEST_TITLES_SQL})
WHERE year(release_date) >= 2000 AND list_contains(genre_ids, 35) AND adult IS NOT TRUE
"""

TOP_TITLES_SQL = f"""
SELECT id, title, popularity,
       CAST(row_number() OVER (ORDER BY popularity DESC, id) AS INTEGER) AS position
FROM ({CATALOG_SQL}) ORDER BY popularity DESC, id LIMIT 300
"""

RATING_CLASS_SQL = f"""
SELECT id, CASE WHEN is_good_rating = '0' THEN 'bad rating' ELSE 'good rating' END AS rating_class
FROM ({LATEST_TITLES_SQL})
"""

RATING_EXTENTS_SQL = f"""
SELECT CASE WHEN is_good_rating = '0' THEN 'bad rating' ELSE 'good rating' END AS rating_class,
       min(imdb_rating) AS rating_min, max(imdb_rating) AS rating_max,
       min(wins_noms) AS wins_min, max(wins_noms) AS wins_max,
       min(budget) AS budget_min, max(budget) AS budget_max,
       min(vote_count) AS votes_min, max(vote_count) AS votes_max
FROM ({LATEST_TITLES_SQL}) GROUP BY 1
"""

SCALED_RATING_SQL = f"""
WITH t AS ({LATEST_TITLES_SQL}),
     e AS (SELECT min(imdb_rating) AS lo, max(imdb_rating) AS hi FROM t)
SELECT id, imdb_rating,
       CASE WHEN imdb_rating IS NULL THEN NULL WHEN e.hi = e.lo THEN 0.0
            ELSE 0.0 + (imdb_rating - e.lo) / (e.hi - e.lo) * (1.0 - 0.0) END AS scaled
FROM t CROSS JOIN e
"""

SQRT_SCALED_WINS_SQL = f"""
WITH t AS ({LATEST_TITLES_SQL}),
     s AS (SELECT id, wins_noms, sign(wins_noms) * sqrt(abs(wins_noms)) AS s FROM t),
     e AS (SELECT min(s) AS lo, max(s) AS hi FROM s)
SELECT id, wins_noms,
       CASE WHEN s IS NULL THEN NULL WHEN e.hi = e.lo THEN 0.0
            ELSE 0.0 + (s - e.lo) / (e.hi - e.lo) * (1.0 - 0.0) END AS scaled
FROM s CROSS JOIN e
"""

LOG_SCALED_WINS_SQL = f"""
WITH t AS ({LATEST_TITLES_SQL}),
     e AS (SELECT log10(greatest(max(wins_noms), 0.001)) AS hi, log10(0.001) AS lo FROM t)
SELECT id, wins_noms,
       CASE WHEN wins_noms IS NULL THEN NULL WHEN e.hi <= e.lo THEN 0.0
            ELSE least(greatest(0.0 + (log10(greatest(wins_noms, 0.001)) - e.lo) / (e.hi - e.lo)
                                * (1.0 - 0.0), 0.0), 1.0) END AS scaled
FROM t CROSS JOIN e
"""

DERIVED_MEASURES_SQL = f"""
SELECT id, budget / 1e6 AS budget_millions, vote_count / 1e4 AS votes_10k,
       imdb_rating * vote_count AS rating_votes, imdb_rating * imdb_rating AS rating_squared
FROM ({LATEST_TITLES_SQL})
"""

SCATTER_POINTS_SQL = f"""
WITH t AS (SELECT id, is_good_rating, imdb_rating AS r, CAST(wins_noms AS DOUBLE) AS w,
                  imdb_rating * wins_noms AS p
           FROM ({LATEST_TITLES_SQL}) WHERE imdb_rating IS NOT NULL AND wins_noms IS NOT NULL),
     e AS (SELECT min(r) AS rlo, max(r) AS rhi, min(w) AS wlo, max(w) AS whi,
                  min(sign(w) * sqrt(abs(w))) AS slo, max(sign(w) * sqrt(abs(w))) AS shi,
                  log10(greatest(max(w), 0.001)) AS lhi, min(p) AS plo, max(p) AS phi FROM t)
SELECT id,
       CASE WHEN is_good_rating = '0' THEN 'bad rating' ELSE 'good rating' END AS rating_class,
       CASE WHEN rhi = rlo THEN 0.0 ELSE 0.0 + (r - rlo) / (rhi - rlo) * 1.0 END AS x,
       CASE WHEN whi = wlo THEN 0.0 ELSE 0.0 + (w - wlo) / (whi - wlo) * 1.0 END AS y,
       CASE WHEN shi = slo THEN 0.0
            ELSE 0.0 + (sign(w) * sqrt(abs(w)) - slo) / (shi - slo) * 1.0 END AS y_sqrt,
       CASE WHEN lhi <= log10(0.001) THEN 0.0
            ELSE least(greatest(0.0 + (log10(greatest(w, 0.001)) - log10(0.001))
                                / (lhi - log10(0.001)) * 1.0, 0.0), 1.0) END AS y_log,
       CASE WHEN phi = plo THEN 10.0 ELSE 10.0 + (p - plo) / (phi - plo) * 20.0 END AS size
FROM t CROSS JOIN e
"""

FLAT_RESULTS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_id, page ORDER BY fetched_at DESC) AS rn
                 FROM similar_pages) WHERE rn = 1)
SELECT source_id, page, CAST(r.pos AS INTEGER) AS position, r.item.id AS id,
       r.item.original_title AS original_title
FROM latest, LATERAL (SELECT unnest(generate_series(1, len(results))) AS pos,
                             unnest(results) AS item) r
"""

FIRST_SIMILAR_SQL = f"""
SELECT source_id, rank, target FROM (
  SELECT source_id, CAST(row_number() OVER (PARTITION BY source_id ORDER BY page, position) AS INTEGER) AS rank,
         id AS target
  FROM ({FLAT_RESULTS_SQL}) WHERE id IS NOT NULL)
WHERE rank <= 5
"""


def _drop_reciprocal_sql(pairs_sql: str) -> str:
    return f"""
WITH p AS (SELECT DISTINCT src, dst FROM ({pairs_sql}) WHERE src <> dst)
SELECT src, dst FROM p
WHERE src < dst OR NOT EXISTS (SELECT 1 FROM p q WHERE q.src = p.dst AND q.dst = p.src)
"""


SIMILAR_EDGES_SQL = _drop_reciprocal_sql(
    f"SELECT source_id AS src, target AS dst FROM ({FIRST_SIMILAR_SQL})")

RELATED_TITLE_GRAPH_SQL = _drop_reciprocal_sql(
    f"SELECT source_id AS src, target AS dst FROM ({FIRST_SIMILAR_SQL}) "
    f"WHERE source_id IN (SELECT id FROM ({TOP_TITLES_SQL}))")

WINS_BIN_WIDTH = 25

TITLE_RATING_BUCKETS_SQL = f"""
SELECT CASE WHEN is_good_rating = '0' THEN 'bad rating' ELSE 'good rating' END AS rating_class,
       CAST(floor(imdb_rating) AS INTEGER) AS rating_bin,
       CAST(floor(wins_noms / 25) * 25 AS INTEGER) AS wins_bin,
       count(*) AS titles,
       avg(popularity) AS mean_popularity
FROM ({LATEST_TITLES_SQL})
WHERE imdb_rating IS NOT NULL AND wins_noms IS NOT NULL
GROUP BY 1, 2, 3
"""


def latest_title_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per title id: its most recent fetch."""
    return cat.latest_snapshot(read_table(spark, base_dir, "titles"))


def filter_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current titles from 2000 on, tagged comedy (genre 35), not adult."""
    kept = cat.filter_catalog(latest_title_snapshot(spark, base_dir), 2000, 35)
    return kept.select("id", "title", "release_date", "popularity")


def top_titles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 300 most popular catalog titles; id and title also written as headerless CSV."""
    out = output_folder(spark, "top_titles", out_dir)
    top = cat.top_popular(filter_catalog(spark, base_dir), TOP_K).select(
        "id", "title", "popularity", "position")
    stored = save_table(spark, top, f"{out}/table")
    write_csv(stored.orderBy("position").select("id", "title"), f"{out}/titles.csv",
              header=False, single_file=True)
    return stored


def label_binary_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating class per current title: flag text exactly '0' is a bad rating."""
    return cat.label_binary_class(latest_title_snapshot(spark, base_dir)).select("id", "rating_class")


def column_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min and max of rating, wins, budget and votes per rating class."""
    classed = cat.label_binary_class(latest_title_snapshot(spark, base_dir))
    return scales.column_extent(
        classed, ["imdb_rating", "wins_noms", "budget", "vote_count"], ["rating_class"],
        {"imdb_rating": "rating", "wins_noms": "wins", "vote_count": "votes"})


def scale_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating mapped linearly from its observed extent onto [0, 1]."""
    t = latest_title_snapshot(spark, base_dir).select("id", "imdb_rating")
    return scales.scale_linear(t, "imdb_rating", "scaled", 0.0, 1.0)


def scale_sqrt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wins and nominations mapped onto [0, 1] in square-root space."""
    t = latest_title_snapshot(spark, base_dir).select("id", "wins_noms")
    return scales.scale_sqrt(t, "wins_noms", "scaled")


def scale_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wins and nominations mapped onto [0, 1] in log space over [0.001, max], clamped."""
    t = latest_title_snapshot(spark, base_dir).select("id", "wins_noms")
    return scales.scale_log(t, "wins_noms", "scaled", 0.001)


def derive_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Budget in millions, votes in ten-thousands, rating times votes, rating squared."""
    t = latest_title_snapshot(spark, base_dir)
    r = F.col("imdb_rating")
    return t.select(
        "id",
        (F.col("budget") / F.lit(1e6)).alias("budget_millions"),
        (F.col("vote_count") / F.lit(1e4)).alias("votes_10k"),
        (r * F.col("vote_count")).alias("rating_votes"),
        (r * r).alias("rating_squared"))


def rating_scatter_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart points: rating class, rating and wins scaled (linear, sqrt, log), and size.

    All extents come from one aggregate over the kept titles.
    """
    t = cat.label_binary_class(latest_title_snapshot(spark, base_dir)).where(
        F.col("imdb_rating").isNotNull() & F.col("wins_noms").isNotNull())
    r = F.col("imdb_rating")
    w = F.col("wins_noms").cast("double")
    s = scales.signed_sqrt(w)
    p = r * F.col("wins_noms")
    ext = t.agg(F.min(r), F.max(r), F.min(w), F.max(w), F.min(s), F.max(s), F.min(p), F.max(p)).first()
    rlo, rhi, wlo, whi, slo, shi, plo, phi = ext
    lo_log = math.log10(0.001)
    hi_log = math.log10(max(whi, 0.001)) if whi is not None else None
    return t.select(
        "id", "rating_class",
        scales.linear(r, rlo, rhi).alias("x"),
        scales.linear(w, wlo, whi).alias("y"),
        scales.linear(s, slo, shi).alias("y_sqrt"),
        scales.clamped_log(w, lo_log, hi_log, 0.001).alias("y_log"),
        scales.linear(p, plo, phi, 10.0, 30.0).alias("size"))


def flatten_result_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per stored similar-title result with its source, page and position."""
    return rel.flatten_result_pages(read_table(spark, base_dir, "similar_pages"))


def first_similar_per_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each source title's first five similar titles in ranked order."""
    return rel.first_results(flatten_result_pages(spark, base_dir), NEIGHBOURS)


def drop_reciprocal_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Similar-title edges without self-loops and with one edge per reciprocal pair."""
    return rel.drop_reciprocal_edges(first_similar_per_title(spark, base_dir), "source_id", "target")


def related_title_graph(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Similar-title graph of the 300 most popular recent comedies, written as CSV.

    Writes the sources as headerless ``id,title`` CSV and the edges with header
    ``Source,Target``; sources without stored pages contribute no edges.
    """
    out = output_folder(spark, "related_title_graph", out_dir)
    sources = top_titles(spark, base_dir, f"{out}/sources")
    pages = rel.restrict_sources(read_table(spark, base_dir, "similar_pages"), sources)
    neighbours = rel.first_results(rel.flatten_result_pages(pages), NEIGHBOURS)
    edges = save_table(spark, rel.drop_reciprocal_edges(neighbours, "source_id", "target"),
                       f"{out}/edges_table")
    write_csv(edges.select(F.col("src").alias("Source"), F.col("dst").alias("Target")),
              f"{out}/edges.csv", header=True)
    return edges


RELATED_TITLE_NODES_SQL = f"""
SELECT node, count(*) AS link_ends, 3.0 * sqrt(count(*)) AS radius
FROM (SELECT src AS node FROM ({RELATED_TITLE_GRAPH_SQL}) UNION ALL SELECT dst FROM ({RELATED_TITLE_GRAPH_SQL}))
GROUP BY node
"""


def related_title_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodes of the related-title graph with their link ends and radius 3 * sqrt(ends),
    the node list a force-directed drawing of that graph needs."""
    from quarry.operators.graph import node_sizes

    return node_sizes(related_title_graph(spark, base_dir), 3.0)


def title_rating_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current titles per rating class, whole-point rating bin and wins-and-nominations bin.

    The cells of a binned version of the rating / wins scatter chart: ``rating_bin`` is the
    rating rounded down to a whole point, ``wins_bin`` the lower bound of a 25-wide bin of
    wins plus nominations. Titles without a rating or a wins count have no cell. One
    partial aggregate, so no title row crosses the shuffle.
    """
    t = cat.label_binary_class(latest_title_snapshot(spark, base_dir)).where(
        F.col("imdb_rating").isNotNull() & F.col("wins_noms").isNotNull())
    width = F.lit(WINS_BIN_WIDTH)
    return t.groupBy(
        "rating_class",
        F.floor("imdb_rating").cast("int").alias("rating_bin"),
        (F.floor(F.col("wins_noms") / width) * width).cast("int").alias("wins_bin"),
    ).agg(F.count(F.lit(1)).alias("titles"), F.avg("popularity").alias("mean_popularity"))
