"""Structure of an undirected graph and of shared membership: components, triangles, companions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _read_pairs(spark, path: str) -> DataFrame:
    return spark.read.schema("node long, low long").parquet(path)


def components(edges: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """``(node, component, size)`` for every id in ``edges``, joined along ``links``.

    ``component`` is the smallest node id reachable over ``links`` in either direction. Each
    round attaches neighbours to the smallest node known beside them, first the larger
    neighbours, then the smaller ones, until nothing changes; long chains shrink
    geometrically. Rounds are written to ``folder``, which cuts the plan.
    """
    spark = edges.sparkSession
    pairs = links.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("low")).distinct()
    seen, turn = None, 0
    while True:
        pairs.write.parquet(f"{folder}/round_{turn}")
        pairs = _read_pairs(spark, f"{folder}/round_{turn}")
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen, turn = state, turn + 1
        ends = pairs.select(F.inline(F.array(
            F.struct(F.col("node"), F.col("low").alias("other")),
            F.struct(F.col("low").alias("node"), F.col("node").alias("other")))))
        lowest = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        upward = (ends.where(F.col("other") > F.col("node")).join(lowest, "node")
                  .select(F.col("other").alias("node"), "low").distinct())
        nearest = upward.groupBy("node").agg(F.min("low").alias("least"))
        downward = (upward.join(nearest, "node").where(F.col("low") > F.col("least"))
                    .select(F.col("low").alias("node"), F.col("least").alias("low")))
        pairs = downward.unionByName(nearest.withColumnRenamed("least", "low")).distinct()
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    placed = nodes.join(pairs, "node", "left").select("node", F.coalesce("low", "node").alias("component"))
    sizes = placed.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return placed.join(sizes, "component").select("node", "component", "size")


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``(node, neighbours, triangles, clustering)`` of the simple undirected graph.

    Every link is kept once, from its end with fewer neighbours to the other, so even a hub
    lists at most ``sqrt(2 * links)`` nodes. A triangle is then found once: where the lists
    of a link's two ends meet.
    """
    pair = (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    degrees = pair.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(
        F.count(F.lit(1)).alias("neighbours"))
    ranked = (pair.join(degrees.toDF("a", "a_degree"), "a").join(degrees.toDF("b", "b_degree"), "b"))
    a_first = F.struct("a_degree", "a") < F.struct("b_degree", "b")
    links = ranked.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("low"),
                          F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("high"))
    lists = links.groupBy("low").agg(F.collect_list("high").alias("above"))
    corners = (links.join(lists, "low")
               .join(lists.toDF("high", "above_high"), "high")
               .select("low", "high", F.array_intersect("above", "above_high").alias("third"))
               .where(F.size("third") > 0))
    found = corners.select(F.explode(F.concat(
        F.array(F.struct(F.col("low").alias("node"), F.size("third").cast("long").alias("n")),
                F.struct(F.col("high").alias("node"), F.size("third").cast("long").alias("n"))),
        F.transform("third", lambda node: F.struct(node.alias("node"), F.lit(1).cast("long").alias("n"))),
    )).alias("corner")).groupBy("corner.node").agg(F.sum("corner.n").alias("triangles"))
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    k = F.col("neighbours")
    return (nodes.join(degrees, "node", "left").join(found, "node", "left").fillna(0, ["neighbours", "triangles"])
            .select("node", "neighbours", "triangles",
                    F.when(k >= 2, F.col("triangles") / (k * (k - 1) / 2)).alias("clustering")))


def companions(members: DataFrame, group: str, item: str, top: int = 5) -> DataFrame:
    """``(item, rank, companion, shared, share)``: the items most often in the same groups.

    ``shared`` counts the groups holding both items and ``share`` divides it by the groups
    holding ``item``; ties go to the smaller companion. A pair is formed once per group, in
    one order, and counted before it is shuffled.
    """
    held = members.select(F.col(group).alias("group"), F.col(item).alias("item")).distinct()
    holders = held.groupBy("item").agg(F.count(F.lit(1)).alias("holders"))
    together = (held.join(held.toDF("group", "companion"), "group")
                .where(F.col("item") < F.col("companion"))
                .groupBy("item", "companion").agg(F.count(F.lit(1)).alias("shared")))
    both_ways = together.select(F.inline(F.array(
        F.struct("item", "companion", "shared"),
        F.struct(F.col("companion").alias("item"), F.col("item").alias("companion"), "shared"))))
    order = Window.partitionBy("item").orderBy(F.desc("shared"), "companion")
    return (both_ways.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(holders, "item")
            .select("item", "rank", "companion", "shared", (F.col("shared") / F.col("holders")).alias("share")))
