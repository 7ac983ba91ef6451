"""Graph jobs over ``graph_edges (src, dst, weight)``: degrees, leaders, PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as g
from quarry.operators import pagerank as pr
from quarry.plans.common import output_folder, save_table
from quarry.session import job_folder, parts_for
from quarry.sources.tables import read_table
from quarry.sources.text import write_tsv

DAMPING = 0.85
ROUNDS = 10
TOP_ROUNDS = (10, 25, 50)


def _edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "graph_edges")


# ---------------------------------------------------------------- plain aggregates

DISTINCT_EDGES_SQL = "SELECT DISTINCT src, dst, weight FROM graph_edges"

FILTERED_EDGES_SQL = "SELECT src, dst, weight FROM graph_edges WHERE weight >= 5"

IN_DEGREE_SQL = "SELECT dst AS node, count(*) AS in_degree FROM graph_edges GROUP BY dst"

OUT_DEGREE_SQL = "SELECT src AS node, count(*) AS out_degree FROM graph_edges GROUP BY src"

DEGREE_TABLE_SQL = """
WITH i AS (SELECT dst AS node, count(*) AS in_degree FROM graph_edges GROUP BY dst),
     o AS (SELECT src AS node, count(*) AS out_degree FROM graph_edges GROUP BY src)
SELECT coalesce(i.node, o.node) AS node,
       CAST(coalesce(in_degree, 0) AS BIGINT) AS in_degree,
       CAST(coalesce(out_degree, 0) AS BIGINT) AS out_degree,
       CAST(coalesce(in_degree, 0) + coalesce(out_degree, 0) AS BIGINT) AS total
FROM i FULL OUTER JOIN o ON i.node = o.node
"""

DEGREE_DIFFERENCE_SQL = """
SELECT node, CAST(sum(step) AS BIGINT) AS diff
FROM (SELECT src AS node, 1 AS step FROM graph_edges
      UNION ALL SELECT dst AS node, -1 AS step FROM graph_edges)
GROUP BY node
"""

DEGREE_DIFFERENCE_HISTOGRAM_SQL = f"""
SELECT diff, count(*) AS nodes FROM ({DEGREE_DIFFERENCE_SQL}) GROUP BY diff
"""

NODES_FROM_EDGES_SQL = "SELECT src AS node FROM graph_edges UNION SELECT dst FROM graph_edges"

NODE_SIZES_SQL = """
SELECT node, count(*) AS link_ends, 3.0 * sqrt(count(*)) AS radius
FROM (SELECT src AS node FROM graph_edges UNION ALL SELECT dst FROM graph_edges)
GROUP BY node
"""

HEAVIEST_OUT_EDGE_SQL = """
SELECT src, CAST(greatest(coalesce(max(weight), 0), 0) AS INTEGER) AS max_weight
FROM graph_edges GROUP BY src
"""

EDGE_CONTRIBUTIONS_SQL = """
WITH n AS (SELECT count(*) AS n FROM (SELECT src FROM graph_edges UNION SELECT dst FROM graph_edges)),
     o AS (SELECT src, count(*) AS out_degree FROM graph_edges GROUP BY src)
SELECT e.src, e.dst, (0.85 * (1.0 / n.n)) / o.out_degree AS contribution
FROM graph_edges e JOIN o ON e.src = o.src CROSS JOIN n
"""


def _leaders_sql(edges_sql: str) -> str:
    return f"""
WITH e AS ({edges_sql}),
     i AS (SELECT dst AS node, count(*) AS d FROM e GROUP BY dst),
     o AS (SELECT src AS node, count(*) AS d FROM e GROUP BY src),
     deg AS (SELECT coalesce(i.node, o.node) AS node, coalesce(i.d, 0) AS in_d,
                    coalesce(o.d, 0) AS out_d, coalesce(i.d, 0) + coalesce(o.d, 0) AS tot
             FROM i FULL OUTER JOIN o ON i.node = o.node)
SELECT * FROM (SELECT node AS v, CAST(in_d AS BIGINT) AS d, 'i' AS c FROM deg
               ORDER BY in_d DESC, node LIMIT 1)
UNION ALL
SELECT * FROM (SELECT node AS v, CAST(out_d AS BIGINT) AS d, 'o' AS c FROM deg
               ORDER BY out_d DESC, node LIMIT 1)
UNION ALL
SELECT * FROM (SELECT node AS v, CAST(tot AS BIGINT) AS d, 't' AS c FROM deg
               ORDER BY tot DESC, node LIMIT 1)
"""


DEGREE_LEADERS_SQL = _leaders_sql("SELECT src, dst, weight FROM graph_edges")

CLEAN_DEGREE_LEADERS_SQL = _leaders_sql(
    "SELECT DISTINCT src, dst, weight FROM graph_edges WHERE weight >= 5")


def distinct_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edge rows with repeats of the same (src, dst, weight) removed."""
    return g.distinct_edges(_edges(spark, base_dir))


def filter_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edge rows of weight at least 5, repeats kept."""
    return g.filter_edges(_edges(spark, base_dir), 5)


def in_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edge rows entering each node."""
    return g.in_degree(_edges(spark, base_dir))


def out_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edge rows leaving each node."""
    return g.out_degree(_edges(spark, base_dir))


def degree_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-, out- and total degree of every node."""
    return g.degree_table(_edges(spark, base_dir))


def degree_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-degree minus in-degree of every node."""
    return g.degree_difference(_edges(spark, base_dir))


def nodes_from_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct node ids on any edge."""
    return g.nodes_from_edges(_edges(spark, base_dir))


def force_graph_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Node list for a force-directed drawing: link ends and radius 3 * sqrt(ends)."""
    return g.node_sizes(_edges(spark, base_dir), 3.0)


def degree_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest in-, out- and total-degree nodes over every edge row as given."""
    return g.degree_leaders(g.degree_table(_edges(spark, base_dir)))


def intended_degree_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Degree leaders after removing repeated rows and keeping weight >= 5."""
    edges = _edges(spark, base_dir)
    leaders = g.degree_leaders(g.degree_table(g.filter_edges(g.distinct_edges(edges), 5)))
    with parts_for(spark, 2 * edges.count()):
        return save_table(spark, leaders, f"{job_folder(spark, 'intended_degree_leaders')}/table")


def edge_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-round PageRank contribution of every edge row from uniform scores."""
    return g.edge_contributions(_edges(spark, base_dir), DAMPING)


def heaviest_out_edge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Largest weight per source (never below 0), also written as headerless TSV."""
    out = output_folder(spark, "heaviest_out_edge", out_dir)
    stored = save_table(spark, g.heaviest_out_edge(_edges(spark, base_dir), 0), f"{out}/table")
    write_tsv(stored.select("src", "max_weight"), f"{out}/tsv")
    return stored


def degree_difference_histogram(spark: SparkSession, base_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Nodes per degree difference, in two stages: a per-node table, then its histogram.

    Stage one writes the per-node difference table; stage two reads it, counts nodes per
    difference and writes the histogram as headerless TSV in numeric order.
    """
    out = output_folder(spark, "degree_difference_histogram", out_dir)
    diffs = save_table(spark, g.degree_difference(_edges(spark, base_dir)), f"{out}/node_diff")
    hist = save_table(spark, g.degree_difference_histogram(diffs), f"{out}/histogram")
    write_tsv(hist.orderBy("diff"), f"{out}/tsv")
    return hist


# ---------------------------------------------------------------- PageRank


def _pagerank_sql(rounds: int, dangling: str = "drop", final: str | None = None) -> str:
    parts = [
        "nodes AS (SELECT DISTINCT node FROM (SELECT src AS node FROM graph_edges "
        "UNION ALL SELECT dst FROM graph_edges))",
        "n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM nodes)",
        "links AS (SELECT src, dst, count(*) AS mult FROM graph_edges GROUP BY src, dst)",
        "outd AS (SELECT src, sum(mult) AS out_rows FROM links GROUP BY src)",
        "shares AS (SELECT l.src, l.dst, CAST(l.mult AS DOUBLE) / o.out_rows AS share "
        "FROM links l JOIN outd o ON l.src = o.src)",
        "r0 AS (SELECT node, 1.0 / n AS score FROM nodes CROSS JOIN n)",
    ]
    for k in range(1, rounds + 1):
        lost = ""
        if dangling == "uniform":
            lost = (f" + 0.85 * coalesce((SELECT sum(p.score) FROM r{k - 1} p "
                    f"WHERE p.node NOT IN (SELECT src FROM outd)), 0) / n.n")
        parts.append(
            f"r{k} AS (SELECT nodes.node, (1.0 - 0.85) / n.n{lost} + 0.85 * coalesce(i.inflow, 0) AS score "
            f"FROM nodes CROSS JOIN n LEFT JOIN (SELECT s.dst AS node, sum(p.score * s.share) AS inflow "
            f"FROM shares s JOIN r{k - 1} p ON p.node = s.src GROUP BY s.dst) i ON i.node = nodes.node)")
    body = "WITH " + ",\n".join(parts)
    return body + "\n" + (final or f"SELECT node, score FROM r{rounds}")


PAGERANK_SCORES_SQL = _pagerank_sql(ROUNDS)

PAGERANK_UNIFORM_DANGLING_SQL = _pagerank_sql(ROUNDS, "uniform")

PAGERANK_TOP_NODES_SQL = _pagerank_sql(50, final="\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT CAST({k} AS INTEGER) AS rounds, "
    f"CAST(row_number() OVER (ORDER BY score DESC, node) AS INTEGER) AS rank, node, score "
    f"FROM r{k} ORDER BY score DESC, node LIMIT 10)" for k in TOP_ROUNDS))


def pagerank_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    run_id: str | None = None) -> DataFrame:
    """PageRank after 10 rounds, damping 0.85, dangling score dropped; final scores saved.

    Every call ranks the edges as they are now. To resume a stopped run over the same
    edges, give both calls the same ``run_id``.
    """
    state = job_folder(spark, "pagerank", run_id)
    scores = pr.pagerank(spark, _edges(spark, base_dir), state, DAMPING, ROUNDS, "drop")
    out = output_folder(spark, "pagerank_scores", out_dir)
    return save_table(spark, scores, f"{out}/scores")


def pagerank_uniform_dangling(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """PageRank after 10 rounds with dangling score spread evenly, so totals stay 1.

    ``run_id`` resumes a stopped run, as in ``pagerank_scores``.
    """
    state = job_folder(spark, "pagerank-uniform", run_id)
    return pr.pagerank(spark, _edges(spark, base_dir), state, DAMPING, ROUNDS, "uniform")


def pagerank_top_nodes(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       run_id: str | None = None) -> DataFrame:
    """Top ten nodes after 10, 25 and 50 rounds of one run; one TSV listing per count.

    ``run_id`` resumes a stopped run, as in ``pagerank_scores``.
    """
    state = job_folder(spark, "pagerank", run_id)
    pr.pagerank(spark, _edges(spark, base_dir), state, DAMPING, max(TOP_ROUNDS), "drop")
    out = output_folder(spark, "pagerank_top_nodes", out_dir)
    tops = None
    for k in TOP_ROUNDS:
        top = pr.top_nodes(pr.scores_after(spark, state, k), 10)
        top = top.select(F.lit(k).cast("int").alias("rounds"), "rank", "node", "score")
        tops = top if tops is None else tops.unionByName(top)
    stored = save_table(spark, tops, f"{out}/table")
    for k in TOP_ROUNDS:
        write_tsv(stored.where(F.col("rounds") == k).orderBy("rank").select("node", "score"),
                  f"{out}/top_{k}.tsv", single_file=True)
    return stored


# ---------------------------------------------------------------- packed binary index


def packed_degree_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Out-degree index written as 16-byte little-endian ``(node, degree)`` records and
    read back; every reading task takes whole records only."""
    from quarry.sources.packed import read_packed, write_packed

    out = output_folder(spark, "packed_degree_roundtrip", out_dir)
    write_packed(g.out_degree(_edges(spark, base_dir)), f"{out}/records", "<qq")
    return read_packed(spark, f"{out}/records", ["node", "out_degree"], "<qq")


def pagerank_from_packed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """PageRank (10 rounds, damping 0.85, dangling dropped) ranked from packed binary files.

    The edge list is exported as 16-byte little-endian ``(src, dst)`` records and the
    out-degree index as 16-byte ``(node, out_degree)`` records, both of 64-bit integers;
    the ranking then reads both files back, dividing each source's score by its stored
    degree. The scores equal ``pagerank_scores`` on the same edges.
    """
    from quarry.sources.packed import read_packed, write_packed

    out = output_folder(spark, "pagerank_from_packed", out_dir)
    edges = _edges(spark, base_dir).select("src", "dst")
    write_packed(edges, f"{out}/edges", "<qq")
    write_packed(g.out_degree(edges), f"{out}/degrees", "<qq")
    packed_edges = read_packed(spark, f"{out}/edges", ["src", "dst"], "<qq")
    degrees = read_packed(spark, f"{out}/degrees", ["node", "out_degree"], "<qq")
    scores = pr.pagerank(spark, packed_edges, f"{out}/state", DAMPING, ROUNDS, "drop",
                         out_degrees=degrees)
    return scores.select(F.col("node").cast("long").alias("node"), "score")
