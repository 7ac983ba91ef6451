"""Entropy decision trees and bootstrap forests, grown level by level on Spark.

Large nodes are split by aggregates and joins over distributed tables; the driver only learns
the size of a level's largest node, which decides if another level is needed. Nodes whose rows
fit a task are split there (``quarry.operators.subtrees``).

* Candidate splits are every distinct value of a feature. A numeric value v sends rows
  with ``x <= v`` left, a text value v sends rows equal to v left; the rest go right.
* Rows are counted once per (node, feature, value) and the counts are stored in value order,
  range-partitioned. Left-side counts are running sums inside a part plus the totals of the
  parts before it, so no feature's values have to fit one task, whatever their number.
* A forest grows all its trees in the same jobs, with ``tree`` in every key and the
  bootstrap draw counts as row weights.
* Node ids are paths: the root is ``0``, and a node's left and right children append ``0``
  and ``1``. They stay unique at any depth.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import h, u
from quarry.functions.stats import binary_entropy, split_gain
from quarry.operators.ordering import global_position
from quarry.operators.subtrees import grow_below
from quarry.operators.value_counts import COUNTS_SCHEMA, TESTS_SCHEMA, best_test_of_part, count_values
from quarry.session import job_folder

GAIN_DECIMALS = 12
MIN_GAIN = 1e-8
ROOT = "0"
# Chance that a Poisson variable of mean 1 is at most 0, 1, 2, ...; hashes go no finer.
POISSON_SHARES = [sum(1 / math.factorial(i) for i in range(k + 1)) / math.e for k in range(16)]


# ------------------------------------------------------------------ small building blocks


def label_entropy(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., rows, entropy)``: base-2 entropy of zero versus non-zero labels."""
    return (df.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col(label) != 0).alias("_pos"))
            .withColumn("entropy", binary_entropy(F.col("_pos"), F.col("rows")))
            .drop("_pos"))


def partition_rows(df: DataFrame, col: str, value, numeric: bool, out: str = "side") -> DataFrame:
    """``side`` = 'left' when ``col <= value`` (numeric) or ``col == value`` (text)."""
    test = F.col(col) <= F.lit(value) if numeric else F.col(col) == F.lit(value)
    return df.withColumn(out, F.when(test, F.lit("left")).otherwise(F.lit("right")))


def majority_label(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., ones, zeros, majority)`` with a tie going to 1."""
    return (df.groupBy(*by)
            .agg(F.count_if(F.col(label) == 1).alias("ones"),
                 F.count_if(F.col(label) == 0).alias("zeros"))
            .withColumn("majority", (F.col("ones") >= F.col("zeros")).cast("int")))


def threshold_gains(df: DataFrame, features: Sequence[str], label: str,
                    threshold: float = 0.0) -> DataFrame:
    """``(feature, gain)`` of splitting each numeric feature at ``x <= threshold``.

    One aggregate pass computes the left-side counts of every feature at once.
    """
    y = F.col(label) != 0
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(y).alias("pos")]
    for f in features:
        left = F.col(f) <= F.lit(float(threshold))
        aggs += [F.count_if(left).alias(f"nl_{f}"), F.count_if(left & y).alias(f"pl_{f}")]
    counts = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("feature"),
                              split_gain(F.col("n"), F.col("pos"), F.col(f"nl_{f}"),
                                         F.col(f"pl_{f}")).alias("gain"))
                     for f in features])
    return counts.select(F.inline(rows))


# ------------------------------------------------------------------ split search


def feature_cells(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                  keep: Sequence[str]) -> DataFrame:
    """One row per input row and feature: ``(keep..., feature, num_value, cat_value)``."""
    parts = ([F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("num_value"),
                       F.lit(None).cast("string").alias("cat_value")) for f in numeric]
             + [F.struct(F.lit(f).alias("feature"), F.lit(None).cast("double").alias("num_value"),
                         F.col(f).cast("string").alias("cat_value")) for f in categorical])
    return df.select(*keep, F.inline(F.array(*parts)))


def store_value_counts(cells: DataFrame, path: str, groups: Sequence[str] = ()) -> DataFrame:
    """Count ``cells`` per group, feature and value, and store the counts in value order.

    ``cells`` holds ``(groups..., feature, num_value, cat_value, w, y)`` with ``w`` the row
    weight and ``y`` 1 for a non-zero label. Returns the stored
    ``(groups..., feature, num_value, cat_value, n, pos, part)``, where ``part`` numbers the
    ranges the sorted values were cut into.
    """
    values = [*groups, "feature", "num_value", "cat_value"]
    counts = cells.groupBy(*values).agg(F.sum("w").alias("n"), F.sum(F.col("w") * F.col("y")).alias("pos"))
    counts.repartitionByRange(*values).withColumn("part", F.spark_partition_id()).write.parquet(path)
    return cells.sparkSession.read.schema(counts.withColumn("part", F.lit(0)).schema).parquet(path)


def candidate_gains(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Gain of every candidate split per group and feature, from stored value counts.

    Returns ``(groups..., feature, num_value, cat_value, gain)`` with the weighted rows and
    positives of the node (``n_all``, ``pos_all``) and of its left side (``n_left``,
    ``pos_left``). Nulls are never a candidate and always go right.
    """
    keys = ", ".join([*groups, "feature"])
    return counts.sparkSession.sql(f"""
        WITH parts AS (
          SELECT {keys}, part, sum(n) AS n, sum(pos) AS pos, sum(if(num_value IS NULL, 0, n)) AS number_n,
                 sum(if(num_value IS NULL, 0, pos)) AS number_pos
          FROM {{counts}} GROUP BY {keys}, part),
        offsets AS (
          SELECT {keys}, part, sum(n) OVER whole AS n_all, sum(pos) OVER whole AS pos_all,
                 (sum(number_n) OVER upto) - number_n AS n_before, (sum(number_pos) OVER upto) - number_pos AS pos_before
          FROM parts WINDOW whole AS (PARTITION BY {keys}), upto AS (PARTITION BY {keys} ORDER BY part)),
        running AS (
          SELECT {keys}, part, num_value, cat_value, n, pos, sum(n) OVER upto AS n_upto, sum(pos) OVER upto AS pos_upto
          FROM {{counts}} WHERE num_value IS NOT NULL OR cat_value IS NOT NULL
          WINDOW upto AS (PARTITION BY {keys}, part ORDER BY num_value ROWS UNBOUNDED PRECEDING))
        SELECT {keys}, num_value, cat_value, n_all, pos_all, if(num_value IS NULL, n, n_upto + n_before) AS n_left,
               if(num_value IS NULL, pos, pos_upto + pos_before) AS pos_left
        FROM running JOIN offsets USING ({keys}, part)""", counts=counts).withColumn(
            "gain", split_gain(F.col("n_all"), F.col("pos_all"), F.col("n_left"), F.col("pos_left")))


def _best_by(df: DataFrame, keys: Sequence[str], order: list[Column], fields: list[str]) -> DataFrame:
    """Per key, the row minimising the struct of ``order`` (carrying ``fields``)."""
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(f).alias(f) for f in fields])
    return df.groupBy(*keys).agg(F.min(packed).alias("_best")).select(
        *keys, *[F.col(f"_best.{f}").alias(f) for f in fields])


SPLIT_FIELDS = ["num_value", "cat_value", "gain", "n_left", "pos_left"]


def best_split_values(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Best candidate per group and feature from stored value counts: highest gain (rounded
    to 12 decimals), ties to the smallest value."""
    return _best_by(candidate_gains(counts, groups), [*groups, "feature"],
                    [-F.round("gain", GAIN_DECIMALS), F.col("num_value"), F.col("cat_value")],
                    SPLIT_FIELDS)


def best_split(per_feature: DataFrame, groups: Sequence[str] = (),
               min_gain: float = MIN_GAIN) -> DataFrame:
    """The best feature per group (ties to the alphabetically first), kept only when its
    gain exceeds ``min_gain``."""
    best = _best_by(per_feature, list(groups), [-F.round("gain", GAIN_DECIMALS), F.col("feature")],
                    ["feature", *SPLIT_FIELDS])
    return best.where(F.col("gain") > F.lit(min_gain))


# ------------------------------------------------------------------ sampling


def bootstrap_weights(spark: SparkSession, df: DataFrame, row_id: str = "row_id",
                      trees: int = 10, seed: int = 0, exact: bool = True) -> DataFrame:
    """``(tree, row_id, weight)``: how often each row is drawn in each tree's sample.

    With ``exact=False`` each row draws its own weight from a Poisson distribution of mean 1,
    by the hash of seed, tree and row id. That needs neither numbers for the rows nor a
    shuffle, and a tree's weights sum to n only on average.

    By default, rows are indexed 0..n-1 by ascending id (a distributed numbering); tree t draws
    ``h('seed:t:j') mod n`` for j = 0..n-1. Only rows drawn at least once appear, and each
    tree's weights sum to n.
    """
    if not exact:
        every = df.select(F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), F.col(row_id).alias("row_id"))
        chance = F.array(u(F.lit(seed), F.col("tree"), F.col("row_id")))
        weight = F.get(F.transform(chance, lambda x: sum((x >= limit).cast("int") for limit in POISSON_SHARES)), F.lit(0))
        return every.withColumn("weight", weight).where("weight > 0")
    index = global_position(df.select(row_id), [F.asc(row_id)], "_idx").select(
        row_id, (F.col("_idx") - 1).alias("_idx"))
    n = int(index.count())
    if n == 0:
        return spark.createDataFrame([], "tree int, row_id long, weight int")
    draws = spark.range(0, n * trees).select(
        (F.col("id") / F.lit(n)).cast("long").cast("int").alias("tree"),
        (F.col("id") % F.lit(n)).alias("_j"))
    picks = (draws.select("tree", (h(F.lit(seed), F.col("tree"), F.col("_j")) % F.lit(n)).alias("_idx"))
             .groupBy("tree", "_idx").agg(F.count(F.lit(1)).cast("int").alias("weight")))
    return picks.join(index, "_idx").select("tree", F.col(row_id).alias("row_id"), "weight")


def out_of_bag_pairs(df: DataFrame, weights: DataFrame, row_id: str = "row_id",
                     trees: int = 10) -> DataFrame:
    """``(tree, row_id)`` for every row a tree's sample never drew (membership by id)."""
    every = df.select(F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"),
                      F.col(row_id).alias("row_id"))
    return every.join(weights.select("tree", "row_id"), ["tree", "row_id"], "left_anti")


def feature_subset(tree: Column, node: Column, features: Sequence[str], seed: int = 0) -> Column:
    """A tree node's seeded feature subset, of size 1..d, as an array of names.

    ``size = 1 + h('seed:tree:node:size') mod d``; the features with the smallest
    ``h('seed:tree:node:NAME')`` (ties by name) are chosen.
    """
    size = F.lit(1) + h(F.lit(seed), tree, node, F.lit("size")) % F.lit(len(features))
    ranked = F.array_sort(F.array(*[
        F.struct(h(F.lit(seed), tree, node, F.lit(f)).alias("order"), F.lit(f).alias("feature"))
        for f in features]))
    return F.slice(ranked, F.lit(1), size.cast("int")).getField("feature")


def sample_features(nodes: DataFrame, features: Sequence[str], seed: int = 0) -> DataFrame:
    """``(tree, node, feature)``: one row per feature in each node's seeded subset."""
    return nodes.select("tree", "node", F.explode(
        feature_subset(F.col("tree"), F.col("node"), features, seed)).alias("feature"))


# ------------------------------------------------------------------ growing


NODE_SCHEMA = ("tree int, node string, depth int, rows long, positives long, label int, "
               "is_leaf boolean, feature string, num_value double, cat_value string, gain double, "
               "left string, right string")
ARROW_TYPES = [pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.string(), pa.float64(),
               pa.string(), pa.float64(), pa.string(), pa.string()]
# A numeric feature's values are cut into this many ranges, so that no task sorts all of them.
VALUE_PARTS = 32
# A node of at most this many draws is split further inside one task.
TASK_ROWS = 1_000_000


def _spread(df: DataFrame, row_id: str) -> DataFrame:
    """``df`` dealt by row id to enough tasks for all cores: few megabytes of rows can be minutes of work."""
    spark = df.sparkSession
    parts = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(parts, row_id)


def _value_bounds(df: DataFrame, numeric: Sequence[str]) -> list[np.ndarray]:
    """Per numeric feature, the values at which it is cut into parts of about equal numbers of rows."""
    shares = [i / VALUE_PARTS for i in range(1, VALUE_PARTS)]
    found = df.agg(F.lit(0), *(F.percentile_approx(F.col(f).cast("double"), shares, 1000) for f in numeric)).first()
    return [np.unique(np.array(bounds or [], float)) for bounds in found[1:]]


# The counts that a larger child takes from its parent; those of its sibling are then taken off.
INHERITED_COUNTS = """
SELECT c.tree, large AS node, c.feature, part, numbers, texts, n, pos, n_sum, pos_sum
FROM {counts} c JOIN {children} s ON c.tree = s.tree AND c.node = s.node
WHERE array_contains(inherited, c.feature)"""

# Draws and positives of each part of a feature's values and of the parts before it.
PART_OFFSETS = """
SELECT t.tree, t.node, feature, part, rows, positives, n_upto - n_part AS n_before, pos_upto - pos_part AS pos_before
FROM (SELECT *, sum(n_part) OVER upto AS n_upto, sum(pos_part) OVER upto AS pos_upto
      FROM (SELECT tree, node, feature, part, sum(n_sum) AS n_part, sum(pos_sum) AS pos_part
            FROM {counts} GROUP BY tree, node, feature, part)
      WINDOW upto AS (PARTITION BY tree, node, feature ORDER BY part)) t
JOIN {nodes} n ON t.tree = n.tree AND t.node = n.node"""

LEVEL_NODES = """
SELECT *, if(is_leaf, NULL, concat(node, '0')) AS left, if(is_leaf, NULL, concat(node, '1')) AS right
FROM (SELECT n.tree, n.node, rows, positives, int(positives * 2 >= rows) AS label, feature IS NULL AS is_leaf,
             feature, num_value, cat_value, gain, n_left, pos_left
      FROM {nodes} n LEFT JOIN {best} b ON n.tree = b.tree AND n.node = b.node AND %s)"""

CHILD_NODES = """
SELECT * FROM (
  SELECT tree, inline(array(
    named_struct('node', left, 'rows', n_left, 'positives', pos_left),
    named_struct('node', right, 'rows', rows - n_left, 'positives', positives - pos_left)))
  FROM {splits})
WHERE rows > %d"""

# Each split with the features that its open children consider, and those whose value
# counts the larger child takes from the parent.
CHILDREN = """
SELECT *, array_intersect(if(left_is_small, right_features, left_features), parent_features) AS inherited,
       if(left_is_small, right, left) AS large
FROM (SELECT *, n_left * 2 <= rows AS left_is_small FROM {splits})"""

NEXT_ROWS = """
SELECT tree, child AS node, w, y, {cells}, if(is_small, features, array_except(features, parent_features)) AS counted,
       if(goes_left, right, left) AS sibling, if(is_small, inherited, array()) AS subtracted, fits_task
FROM (SELECT *, if(goes_left, left, right) AS child, if(goes_left, left_features, right_features) AS features,
             goes_left = left_is_small AS is_small, if(goes_left, n_left, rows - n_left) <= {task_rows} AS fits_task
      FROM (SELECT m.tree, w, y, {cells}, left, right, rows, n_left, left_is_small, parent_features, left_features, right_features, inherited,
                   coalesce(CASE feature {tests} END, false) AS goes_left
            FROM {{members}} m JOIN {{children}} s ON m.tree = s.tree AND m.node = s.node))
WHERE fits_task OR size(features) > 0 OR (is_small AND size(inherited) > 0)"""


def fit_trees(spark: SparkSession, df: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
              label: str, work_dir: str, weights: DataFrame | None = None, row_id: str = "row_id",
              feature_seed: int | None = None, min_rows: int = 0, min_gain: float = MIN_GAIN,
              max_depth: int | None = None, task_rows: int = TASK_ROWS) -> DataFrame:
    """Grow one tree per ``tree`` in ``weights`` (or a single tree 0 on all rows).

    A node becomes a leaf when it is pure, has ``<= min_rows`` rows, lies at ``max_depth``
    (no limit by default), or no split gains more than ``min_gain``; a leaf takes the
    majority label, a tie giving 1. With ``feature_seed`` each node considers a seeded
    random feature subset. Weights are draw counts, whole numbers of at least 1.

    The roots, and all nodes of more than ``task_rows`` draws, are split level by level by the
    same aggregates and joins, however large they are. Rows of smaller nodes are grouped by node,
    and a task splits such a node down to its leaves by the same rules. Of two siblings only the smaller one's rows are counted: the other's value counts are
    those of the parent less these, unless the parent did not consider the feature. Each
    level is four tables below ``work_dir``: value counts by task, the same merged, nodes and the rows that go on.
    Returns the node table (``NODE_SCHEMA``).
    """
    features = [*numeric, *categorical]
    keys = ["tree", "node"]

    def subset(node: Column) -> Column:
        if feature_seed is None:
            return F.array(*[F.lit(f) for f in features])
        return feature_subset(F.col("tree"), node, features, feature_seed)

    def is_open(rows: str, positives: str) -> str:
        """SQL: whether a node of the current depth may be split."""
        return (f"{positives} > 0 AND {positives} < {rows} AND {rows} > {min_rows} "
                f"AND {max_depth is None or depth < max_depth}")

    def stored(table: DataFrame, path: str) -> DataFrame:
        table.write.parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    bounds = [*_value_bounds(df, numeric), *(None for _ in categorical)]
    cells = [f"cell_{i}" for i in range(len(features))]
    kinds = ["double"] * len(numeric) + ["string"] * len(categorical)
    tests = " ".join(f"WHEN '{f}' THEN {cell} {'<= num_value' if kind == 'double' else '= cat_value'}"
                     for f, cell, kind in zip(features, cells, kinds))
    next_rows = NEXT_ROWS.format(cells=", ".join(cells), tests=tests, task_rows=task_rows)

    def value_tests(members: DataFrame, nodes: DataFrame, inherited: DataFrame | None) -> DataFrame:
        """The value counts of a level's open nodes, each part with its best test."""
        own = members.where("size(counted) > 0 OR size(subtracted) > 0").select(
            *keys, "w", "y", *cells, "counted", "sibling", "subtracted").mapInArrow(
                lambda batches: count_values(batches, features, bounds, VALUE_PARTS), COUNTS_SCHEMA)
        counts = stored(own, f"{work_dir}/parts_{depth}")
        if inherited is not None:
            counts = counts.unionByName(inherited)
        ranges = [*keys, "feature", "part"]
        placed = counts.join(spark.sql(PART_OFFSETS, counts=counts, nodes=nodes), ranges)
        return placed.groupBy(*ranges).applyInArrow(lambda key, found: best_test_of_part(key, found, GAIN_DECIMALS), TESTS_SCHEMA)

    data = _spread(df, row_id).select(
        F.col(row_id).alias("row_id"), (F.col(label) != 0).cast("int").alias("y"),
        *(F.col(f).cast(kind).alias(cell) for f, cell, kind in zip(features, cells, kinds)))
    if weights is None:
        drawn = data.withColumns({"tree": F.lit(0), "w": F.lit(1).cast("long")})
        trees = spark.range(1).select(F.lit(0).alias("tree"))
    else:
        draws = weights.select(F.col("tree").cast("int").alias("tree"), "row_id", F.col("weight").cast("long").alias("w"))
        drawn = data.join(_spread(draws, "row_id"), "row_id")
        trees = draws.select("tree").distinct()
    none = F.array().cast("array<string>")
    # A root's features are drawn once per tree, not once per row.
    roots = trees.withColumn("counted", subset(F.lit(ROOT)))
    members = stored(drawn.join(F.broadcast(roots), "tree").select(
        "tree", F.lit(ROOT).alias("node"), "w", "y", *cells, "counted", F.lit("").alias("sibling"), none.alias("subtracted")),
        f"{work_dir}/rows_0")
    nodes = members.groupBy(*keys).agg(F.sum("w").alias("rows"), F.sum(F.col("w") * F.col("y")).alias("positives"))
    depth, inherited = 0, None
    while True:
        counts = stored(value_tests(members, nodes, inherited), f"{work_dir}/counts_{depth}")
        best = best_split(counts, keys, min_gain)
        level = spark.sql(LEVEL_NODES % is_open("rows", "positives"), nodes=nodes, best=best)
        splits = stored(level, f"{work_dir}/nodes/depth={depth}").where("NOT is_leaf")
        largest = splits.agg(F.max(F.expr("greatest(n_left, rows - n_left)"))).first()[0]
        if largest is None:
            break
        depth += 1
        nodes = spark.sql(CHILD_NODES % task_rows, splits=splits)
        sides = {"left": f"n_left > {task_rows} AND " + is_open("n_left", "pos_left"),
                 "right": f"rows - n_left > {task_rows} AND " + is_open("(rows - n_left)", "(positives - pos_left)")}
        children = spark.sql(CHILDREN, splits=splits.select(
            "*", subset(F.col("node")).alias("parent_features"),
            *(F.when(F.expr(test), subset(F.col(side))).otherwise(none).alias(f"{side}_features") for side, test in sides.items())))
        members = stored(spark.sql(next_rows, members=members, children=children), f"{work_dir}/rows_{depth}")
        if largest <= task_rows:
            break
        inherited = spark.sql(INHERITED_COUNTS, counts=counts, children=children)
    fields = [part.split()[0] for part in NODE_SCHEMA.split(", ")]
    found = spark.read.parquet(f"{work_dir}/nodes").select(fields)
    if not depth:
        return found
    small = spark.read.schema(members.schema).parquet(*(f"{work_dir}/rows_{d}" for d in range(1, depth + 1))).where("fits_task")
    texts = set(categorical)

    def finish(key: tuple, rows: pa.Table) -> pa.Table:
        columns = {f: rows[f"cell_{i}"] for i, f in enumerate(features)}
        grown = grow_below(key[0].as_py(), key[1].as_py(), columns, rows["w"].to_numpy(), rows["y"].to_numpy(), texts,
                           feature_seed, min_rows, min_gain, max_depth, GAIN_DECIMALS)
        return pa.table(dict(zip(fields, map(pa.array, zip(*grown), ARROW_TYPES))))

    # A fixed number of parts: a few megabytes of rows are minutes of work, too much to merge by size.
    below = (small.select("tree", "node", "w", "y", *cells)
             .repartition(4 * spark.sparkContext.defaultParallelism, "tree", "node")
             .groupBy("tree", "node").applyInArrow(finish, NODE_SCHEMA))
    return found.unionByName(stored(below, f"{work_dir}/subtrees"))


# ------------------------------------------------------------------ predicting


# Levels that a row walks down between two joins.
WALKED_LEVELS = 8


def _subtrees(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(turn, tree, top, cell, number, text, label, left, exit)``: the nodes down to
    ``WALKED_LEVELS`` below each top, as arrays with one entry per node, the top first.

    Tops are the nodes at every eighth level, and ``turn`` counts these levels. ``cell`` is the
    place of the node's feature in ``features``, ``left`` the entry of the left child, which the
    right one follows, and ``exit`` the name of a last node that is the top of another subtree.
    """
    depth = F.length("node") - 1
    turns = F.array_distinct(F.transform(F.array(depth, F.greatest(depth - 1, F.lit(0))),
                                         lambda d: F.floor(d / WALKED_LEVELS).cast("int")))
    placed = nodes.withColumn("turn", F.explode(turns)).withColumn("start", F.col("turn") * WALKED_LEVELS)
    # A node's place is 1 for the top, and 2p and 2p + 1 for the children of place p.
    place = F.conv(F.concat(F.lit("1"), F.substring("node", F.col("start") + 2, F.lit(WALKED_LEVELS))), 2, 10).cast("int")
    inner = ~F.col("is_leaf")
    grouped = placed.groupBy("turn", "tree", F.substring("node", F.lit(1), F.col("start") + 1).alias("top")).agg(
        F.sort_array(F.collect_list(F.struct(
            place.alias("place"), (F.array_position(F.array(*map(F.lit, features)), F.col("feature")) - 1).cast("int").alias("cell"),
            F.col("num_value").alias("number"), F.col("cat_value").alias("text"), F.when(~inner, F.col("label")).alias("label"),
            F.when(inner & (depth == F.col("start") + WALKED_LEVELS), F.col("node")).alias("exit")))).alias("nodes"))
    return grouped.select("turn", "tree", "top", *(f"nodes.{name}" for name in ("cell", "number", "text", "label", "exit")), F.transform(
        "nodes.place", lambda p: (F.array_position(F.col("nodes.place"), p * 2) - 1).cast("int")).alias("left"))


def predict(df: DataFrame, nodes: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
            pairs: DataFrame | None = None, row_id: str = "row_id") -> DataFrame:
    """``(tree, row_id, prediction)``: walk each row down its tree from the root.

    ``pairs`` (``tree, row_id``) restricts which trees score which rows; by default every
    tree in ``nodes`` scores every row. Rows are joined with a subtree of eight levels at a
    time and walk it by themselves; Spark broadcasts the stored subtrees when they are small.
    """
    spark = df.sparkSession
    cells = [F.struct(F.col(f).cast("double").alias("num_value"), F.lit(None).cast("string").alias("cat_value")) for f in numeric]
    cells += [F.struct(F.lit(None).cast("double").alias("num_value"), F.col(f).cast("string").alias("cat_value")) for f in categorical]
    rows = _spread(df, row_id).select(F.col(row_id).alias("row_id"), F.array(*cells).alias("cells"))
    if pairs is None:
        trees = [r[0] for r in nodes.where(F.col("node") == ROOT).select("tree").collect()]
        walking = rows.withColumn("tree", F.explode(F.array(*[F.lit(t) for t in trees]).cast("array<int>")))
    else:
        walking = rows.join(_spread(pairs.select("tree", "row_id"), "row_id"), "row_id")
    folder = job_folder(spark, "tree_walk")
    subtrees = _subtrees(nodes, [*numeric, *categorical])
    subtrees.write.partitionBy("turn").parquet(f"{folder}/subtrees")

    def step(at: Column, _: Column) -> Column:
        value = F.get("cells", F.get("cell", at))
        passes = F.coalesce(value["num_value"] <= F.get("number", at), value["cat_value"] == F.get("text", at), F.lit(False))
        return F.when(F.get("label", at).isNotNull(), at).otherwise(F.get("left", at) + F.when(passes, 0).otherwise(1))

    last = F.aggregate(F.sequence(F.lit(1), F.lit(WALKED_LEVELS)), F.lit(0), step)
    reached = F.get(F.transform(F.array(last), lambda at: F.struct(
        F.get("label", at).alias("label"), F.get("exit", at).alias("exit"))), F.lit(0))
    walking = walking.select("tree", "row_id", "cells", F.lit(ROOT).alias("top"), F.lit(None).cast("int").alias("prediction"))
    deepest = nodes.agg(F.max(F.length("node"))).first()[0] or 0
    for turn in range(-(-max(deepest - 1, 1) // WALKED_LEVELS) if deepest else 0):
        # Rows that have arrived have no top and so meet no further subtree.
        below = spark.read.schema(subtrees.drop("turn").schema).parquet(f"{folder}/subtrees/turn={turn}")
        walking = walking.join(below if turn else F.broadcast(below), ["tree", "top"], "left").withColumn(
            "reached", F.when(F.col("left").isNotNull(), reached)).select(
                "tree", "row_id", "cells", F.col("reached.exit").alias("top"),
                F.coalesce("prediction", "reached.label").alias("prediction"))
        if turn % 4 == 3:
            walking.write.parquet(f"{folder}/turn_{turn}")
            walking = spark.read.schema(walking.schema).parquet(f"{folder}/turn_{turn}")
    return walking.select("tree", "row_id", "prediction")


def out_of_bag_vote(df: DataFrame, votes: DataFrame, row_id: str = "row_id") -> DataFrame:
    """``(row_id, vote)``: majority of the trees that scored the row, a tie giving 0 and
    no tree giving -1."""
    tally = votes.groupBy("row_id").agg(F.count_if(F.col("prediction") == 1).alias("_ones"),
                                        F.count_if(F.col("prediction") == 0).alias("_zeros"))
    return (df.select(F.col(row_id).alias("row_id")).join(tally, "row_id", "left")
            .select("row_id", F.when(F.col("_ones").isNull(), F.lit(-1))
                    .when(F.col("_ones") > F.col("_zeros"), F.lit(1)).otherwise(F.lit(0))
                    .cast("int").alias("vote")))


def accuracy(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., rows, accuracy, error)``; a null or -1 prediction counts as wrong."""
    right = F.coalesce(F.col(prediction) == F.col(label), F.lit(False)).cast("double")
    return (df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.avg(right).alias("accuracy"))
            .withColumn("error", F.lit(1.0) - F.col("accuracy")))
