"""Similar-title graph from stored result pages.

Pages ``(source_id, page, results: array<struct<id, original_title>>, fetched_at)`` are
flattened with ``posexplode`` (no shuffle), ranked per source with a window that Spark
plans as a per-partition group limit before the shuffle, and reciprocal pairs are removed
with an anti join on the swapped pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import latest_per_key


def flatten_result_pages(pages: DataFrame) -> DataFrame:
    """One row per result ``(source_id, page, position, id, original_title)``.

    Only the latest fetch of each (source, page) is used; positions are 1-based places in
    the results array, and repeated ids within a page stay separate rows.
    """
    return _results(pages, [])


def flatten_counted_pages(pages: DataFrame) -> DataFrame:
    """The rows of ``flatten_result_pages`` with each page's ``total_results``."""
    return _results(pages, ["total_results"])


def _results(pages: DataFrame, others: list[str]) -> DataFrame:
    latest = latest_per_key(pages.select("source_id", "page", *others, "results", "fetched_at"),
                            ["source_id", "page"], "fetched_at")
    return latest.select(
        "source_id", "page", *others,
        F.posexplode("results").alias("pos", "item"),
    ).select("source_id", "page", *others, (F.col("pos") + 1).cast("int").alias("position"),
             F.col("item.id").alias("id"), F.col("item.original_title").alias("original_title"))


def first_results(flat: DataFrame, n: int = 5) -> DataFrame:
    """``(source_id, rank, target)``: each source's first ``min(n, available)`` non-null
    result ids in page, then position order."""
    w = Window.partitionBy("source_id").orderBy("page", "position")
    return (flat.where(F.col("id").isNotNull())
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("source_id", "rank", F.col("id").alias("target")))


def drop_reciprocal_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct directed pairs without self-loops; of a reciprocal pair only the edge with
    the smaller source stays, and one-way edges keep their direction."""
    pairs = (edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
             .where(F.col("src") != F.col("dst")).distinct())
    forward = pairs.where(F.col("src") < F.col("dst"))
    backward = pairs.where(F.col("src") > F.col("dst"))
    reversed_forward = forward.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return forward.unionByName(backward.join(reversed_forward, ["src", "dst"], "left_anti"))


def restrict_sources(edges: DataFrame, sources: DataFrame, src: str = "source_id",
                     key: str = "id") -> DataFrame:
    """Edges whose source is in ``sources`` (a semi join; the source list is small and
    bounded by the caller's k, so it is broadcast)."""
    return edges.join(F.broadcast(sources.select(F.col(key).alias(src))), src, "left_semi")
