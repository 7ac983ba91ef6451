"""Connected components of a graph given by its links, for graphs of any size.

Alternates the "large star" and "small star" steps of Kiveris et al. (2014): every node
points its neighbours to the smallest node it knows, until all nodes point to the smallest
of their component. Rounds grow with the logarithm of the longest chain. Each round is
written to the shared folder, which cuts the plan and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node (``root``) reachable from every linked ``node``, roots excepted.

    ``links`` has two columns of longs. Self-links and repeated links are harmless; no
    links give an empty result.
    """
    spark = links.sparkSession
    left, right = links.columns
    pointers = links.filter(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("root")).distinct()
    before, turn = None, 0
    while True:
        path = f"{folder}/round-{turn}"
        pointers.write.parquet(path)
        pointers = spark.read.schema("node long, root long").parquet(path)
        state = tuple(pointers.agg(
            F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return pointers
        before, turn = state, turn + 1
        both = pointers.union(pointers.select("root", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        large = (both.join(lowest, "node").filter(F.col("other") > F.col("node"))
                 .select(F.col("other").alias("node"), F.col("low").alias("root")).distinct())
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        moved = (large.join(lowest, "node").filter(F.col("root") != F.col("low"))
                 .select(F.col("root").alias("node"), F.col("low").alias("root")))
        pointers = moved.union(lowest).distinct()
