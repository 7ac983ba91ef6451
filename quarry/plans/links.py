"""Jobs on how things hang together: graph islands, triangles, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import links
from quarry.operators.graph import filter_edges
from quarry.plans.common import save_table
from quarry.session import job_folder, parts_for
from quarry.sources.tables import read_table

MIN_LINK_WEIGHT = 5
COMPANIONS = 5

TRIANGLE_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM graph_edges WHERE src <> dst),
     s AS (SELECT a AS x, b AS y FROM e UNION ALL SELECT b, a FROM e),
     k AS (SELECT x AS node, count(*) AS neighbours FROM s GROUP BY x),
     t AS (SELECT p.x AS node, count(*) AS triangles
           FROM s p JOIN s q ON p.x = q.x AND p.y < q.y JOIN e ON e.a = p.y AND e.b = q.y GROUP BY p.x),
     n AS (SELECT src AS node FROM graph_edges UNION SELECT dst FROM graph_edges)
SELECT node, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours >= 2 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2.0) END AS clustering
FROM n LEFT JOIN k USING (node) LEFT JOIN t USING (node)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT user_id, product_id FROM purchases),
     b AS (SELECT product_id, count(*) AS buyers FROM h GROUP BY product_id),
     p AS (SELECT x.product_id, y.product_id AS companion_id, count(*) AS shared_buyers
           FROM h x JOIN h y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY product_id
                                        ORDER BY shared_buyers DESC, companion_id) AS rank FROM p)
SELECT product_id, CAST(rank AS INTEGER) AS rank, companion_id, shared_buyers, shared_buyers / buyers AS share
FROM r JOIN b USING (product_id) WHERE rank <= 5
"""


def graph_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The islands formed by links of weight 5 or more: every node's island and its size."""
    edges = read_table(spark, base_dir, "graph_edges")
    out = job_folder(spark, "graph_components")
    with parts_for(spark, 2 * edges.count()):
        return save_table(spark, links.components(edges, filter_edges(edges, MIN_LINK_WEIGHT), out), f"{out}/table")


def triangle_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How tightly each node's neighbours are linked: its triangles and clustering coefficient."""
    edges = read_table(spark, base_dir, "graph_edges").select("src", "dst")
    with parts_for(spark, 2 * edges.count()):
        return save_table(spark, links.triangle_counts(edges), f"{job_folder(spark, 'triangle_counts')}/table")


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every product, the five others that most of its buyers also bought."""
    found = links.companions(read_table(spark, base_dir, "purchases"), "user_id", "product_id", COMPANIONS)
    return found.select(F.col("item").alias("product_id"), "rank", F.col("companion").alias("companion_id"),
                        F.col("shared").alias("shared_buyers"), "share")
