"""Degree statistics of a directed multigraph held as an edge DataFrame ``(src, dst[, weight])``.

Every edge row counts: repeated rows and self-loops contribute each time and weights are
ignored unless stated. Degrees come from one aggregate over the two endpoints of each
row (a generator, not a join), so each job is a single shuffle with map-side partial
aggregation; that keeps a hot node (one source holds about a tenth of all edges) to one
pre-aggregated row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_edges(edges: DataFrame) -> DataFrame:
    """One row per distinct ``(src, dst, weight)``; null weights compare equal."""
    return edges.select("src", "dst", "weight").distinct()


def filter_edges(edges: DataFrame, min_weight: int = 5) -> DataFrame:
    """Rows with ``weight >= min_weight``, repeats kept; null weights drop out."""
    return edges.where(F.col("weight") >= F.lit(min_weight))


def _endpoints(edges: DataFrame) -> DataFrame:
    """Two rows per edge: ``(node, out, in)`` = ``(src, 1, 0)`` and ``(dst, 0, 1)``."""
    return edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("node"), F.lit(1).alias("out_end"), F.lit(0).alias("in_end")),
        F.struct(F.col("dst").alias("node"), F.lit(0).alias("out_end"), F.lit(1).alias("in_end")),
    )))


def in_degree(edges: DataFrame) -> DataFrame:
    """``(node, in_degree)`` for every node that is some row's target."""
    return edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degree(edges: DataFrame) -> DataFrame:
    """``(node, out_degree)`` for every node that is some row's source."""
    return edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))


def degree_table(edges: DataFrame) -> DataFrame:
    """``(node, in_degree, out_degree, total)`` for every node on an edge; absent sides are 0.

    Written as one aggregate over exploded endpoints instead of a full outer join of the
    in- and out-degree tables: one shuffle instead of three, and the node id is never
    lost to a missing side.
    """
    return (_endpoints(edges).groupBy("node")
            .agg(F.sum("in_end").cast("long").alias("in_degree"),
                 F.sum("out_end").cast("long").alias("out_degree"))
            .withColumn("total", F.col("in_degree") + F.col("out_degree")))


def degree_difference(edges: DataFrame) -> DataFrame:
    """``(node, diff)`` = out-degree minus in-degree; a self-loop nets 0, zeros are kept."""
    return (edges.select(F.inline(F.array(
                F.struct(F.col("src").alias("node"), F.lit(1).alias("step")),
                F.struct(F.col("dst").alias("node"), F.lit(-1).alias("step")))))
            .groupBy("node").agg(F.sum("step").cast("long").alias("diff")))


def degree_difference_histogram(differences: DataFrame) -> DataFrame:
    """``(diff, nodes)``: how many nodes have each degree difference."""
    return differences.groupBy("diff").agg(F.count(F.lit(1)).alias("nodes"))


def degree_leaders(degrees: DataFrame) -> DataFrame:
    """Three rows ``(v, d, c)``: the node with the highest in- (``i``), out- (``o``) and
    total (``t``) degree, lowest id winning a tie.

    One global aggregate: the minimum of ``(-degree, node)`` is the leader, so no sort of
    the node table is needed.
    """
    def leader(col: str):
        return F.min(F.struct((-F.col(col)).alias("neg"), F.col("node").alias("node")))

    best = degrees.agg(leader("in_degree").alias("i"), leader("out_degree").alias("o"),
                       leader("total").alias("t"))
    return best.select(F.inline(F.array(*[
        F.struct(F.col(f"{c}.node").alias("v"), (-F.col(f"{c}.neg")).alias("d"),
                 F.lit(c).alias("c"))
        for c in ("i", "o", "t")
    ]))).where(F.col("v").isNotNull())


def heaviest_out_edge(edges: DataFrame, floor: int | None = 0) -> DataFrame:
    """``(src, max_weight)``: the largest non-null weight per source, never below ``floor``.

    With ``floor=None`` the true maximum (possibly negative or null) is returned.
    """
    top = F.max("weight")
    if floor is not None:
        top = F.greatest(top, F.lit(floor))
    return edges.groupBy("src").agg(top.cast("int").alias("max_weight"))


def nodes_from_edges(edges: DataFrame) -> DataFrame:
    """Distinct ids found as a source or a target."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def node_sizes(edges: DataFrame, factor: float = 3.0) -> DataFrame:
    """``(node, link_ends, radius)``: endpoint count per node and ``factor * sqrt(ends)``."""
    return (edges.select(F.explode(F.array("src", "dst")).alias("node"))
            .groupBy("node").agg(F.count(F.lit(1)).alias("link_ends"))
            .withColumn("radius", F.lit(float(factor)) * F.sqrt("link_ends")))


def node_count(edges: DataFrame) -> int:
    """Number of distinct ids on any edge (a scalar action)."""
    return int(nodes_from_edges(edges).count())


def edge_contributions(edges: DataFrame, damping: float = 0.85,
                       nodes: int | None = None) -> DataFrame:
    """First PageRank round: ``damping * (1/N) / out(src)`` for every edge row.

    Out-degree is joined back on ``src``; AQE picks a broadcast when the degree table is
    measured small and splits the hot source's partition otherwise.
    """
    n = nodes if nodes is not None else node_count(edges)
    start = 1.0 / n if n else 0.0
    out = out_degree(edges)
    return (edges.select("src", "dst")
            .join(out.withColumnRenamed("node", "src"), "src")
            .select("src", "dst",
                    (F.lit(damping * start) / F.col("out_degree")).alias("contribution")))
