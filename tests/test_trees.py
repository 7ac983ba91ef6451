"""Entropy, split search, bootstrap sampling, trees and the out-of-bag forest."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from quarry.operators import trees as tr
from quarry.session import job_folder, path_exists

# Six rows with a numeric, a text and a numeric column; labels 0 0 1 0 1 1.
SIX = [(0, 7.0, "oak", -1.5, 0), (1, 6.0, "elm", 0.5, 0), (2, 9.0, "oak", 4.0, 1),
        (3, 8.0, "ash", 4.0, 0), (4, 9.0, "elm", 6.5, 1), (5, 6.5, "elm", 9.0, 1)]
SIX_SCHEMA = "row_id long, c0 double, c1 string, c2 double, label int"


@pytest.fixture(scope="module")
def six(spark):
    return spark.createDataFrame(SIX, SIX_SCHEMA)


def test_entropy_example(spark):
    df = spark.createDataFrame([(0,)] * 3 + [(1,)] * 6, "label int")
    assert abs(tr.label_entropy(df, "label").first().entropy - 0.918296) < 1e-6
    pure = spark.createDataFrame([(1,)] * 4, "label int")
    assert tr.label_entropy(pure, "label").first().entropy == 0.0


def test_gain_example(spark):
    df = spark.createDataFrame([(0, 0.0), (0, 0.0), (0, 1.0), (1, 1.0), (1, 1.0), (1, 1.0)],
                               "label int, x double")
    gain = tr.threshold_gains(df, ["x"], "label", 0.0).first().gain
    assert abs(gain - 0.459148) < 1e-6


def test_partition_examples(six):
    left = [r.label for r in tr.partition_rows(six, "c0", 7.0, True).where("side = 'left'").collect()]
    assert sorted(left) == [0, 0, 1]
    left = [r.label for r in tr.partition_rows(six, "c1", "oak", False).where("side = 'left'").collect()]
    assert sorted(left) == [0, 1]


def test_best_split_values_example(spark, six):
    df = six.withColumn("w", six.row_id * 0 + 1).withColumn("y", six.label)
    cells = tr.feature_cells(df, ["c0", "c2"], ["c1"], ["w", "y"])
    # Half of the labels are 1. The best tests part a pure side of two rows, or one row.
    even = 1.0
    gains = {"c0": even - 4 / 6 * _entropy(1, 4), "c1": even - 5 / 6 * _entropy(3, 5), "c2": even - 4 / 6 * _entropy(1, 4)}
    for parts in ("1", "2", "16"):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            counts = tr.store_value_counts(cells, job_folder(spark, "test_counts"))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        got = {r.feature: (r.num_value, r.cat_value, round(r.gain, 9)) for r in tr.best_split_values(counts).collect()}
        assert got == {"c0": (8.0, None, round(gains["c0"], 9)), "c1": (None, "ash", round(gains["c1"], 9)),
                       "c2": (0.5, None, round(gains["c2"], 9))}
    best = tr.best_split(tr.best_split_values(counts)).collect()
    assert [(r.feature, r.num_value) for r in best] == [("c0", 8.0)]


def test_poisson_weights_have_mean_one_and_repeat(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "row_id")
    weights = tr.bootstrap_weights(spark, rows, "row_id", 2, 7, exact=False)
    again = tr.bootstrap_weights(spark, rows.repartition(7), "row_id", 2, 7, exact=False)
    assert weights.exceptAll(again).count() == again.exceptAll(weights).count() == 0
    for row in weights.groupBy("tree").agg(F.sum("weight").alias("sum"), F.count("*").alias("drawn")).collect():
        assert abs(row["sum"] / 20_000 - 1) < 0.03 and abs(row.drawn / 20_000 - (1 - 1 / math.e)) < 0.015
    assert "Exchange" not in weights._jdf.queryExecution().executedPlan().toString()


def test_sample_features_sizes(spark):
    nodes = spark.range(20).selectExpr("cast(id % 5 as int) AS tree", "cast(id AS int) AS node")
    feats = [f"f{i}" for i in range(7)]
    got = tr.sample_features(nodes, feats, 3).groupBy("tree", "node").count().collect()
    assert len(got) == 20 and all(1 <= r["count"] <= 7 for r in got)


def _entropy(positives, rows):
    if positives in (0, rows):
        return 0.0
    share = positives / rows
    return -share * math.log2(share) - (1 - share) * math.log2(1 - share)


def _brute_force_tree(rows, features, numeric, depth=0, max_depth=10_000):
    """Brute-force grower on Python lists: same gain, tie and stopping rules."""
    n = len(rows)
    pos = sum(1 for r in rows if r["label"] != 0)

    label = int(2 * pos >= n)
    if pos in (0, n) or depth >= max_depth:
        return ("leaf", label)
    best = None
    for f in sorted(features):
        for v in sorted({r[f] for r in rows} - {None}):
            left = [r for r in rows if _passes(r[f], v, f in numeric)]
            pl = sum(1 for r in left if r["label"] != 0)
            gain = (_entropy(pos, n) - len(left) / n * _entropy(pl, len(left))
                    - (n - len(left)) / n * _entropy(pos - pl, n - len(left)))
            key = (-round(gain, 12), f, v)
            if best is None or key < best[0]:
                best = (key, f, v, gain)
    if best is None or best[3] <= 1e-8:
        return ("leaf", label)
    _, f, v, _ = best
    left = [r for r in rows if _passes(r[f], v, f in numeric)]
    right = [r for r in rows if not _passes(r[f], v, f in numeric)]
    return (f, v, _brute_force_tree(left, features, numeric, depth + 1, max_depth),
            _brute_force_tree(right, features, numeric, depth + 1, max_depth))


def _passes(x, value, is_number):
    return x is not None and (x <= value if is_number else x == value)


def _as_nested(nodes, tree=0, node=tr.ROOT):
    row = nodes[(tree, node)]
    if row.is_leaf:
        return ("leaf", row.label)
    value = row.num_value if row.cat_value is None else row.cat_value
    return (row.feature, value, _as_nested(nodes, tree, row.left), _as_nested(nodes, tree, row.right))


def _walk(tree, row, numeric):
    """Label of one row from a nested brute-force tree; nulls go right."""
    while tree[0] != "leaf":
        f, v, left, right = tree
        tree = left if _passes(row[f], v, f in numeric) else right
    return tree[1]


def test_walk_of_a_tree_deeper_than_sixty_four_levels(spark):
    # Each level takes one value off to the left; row i reaches the leaf at depth i + 1.
    last = 75
    nodes = []
    for depth in range(last + 1):
        node = "0" + "1" * depth
        nodes.append((0, node, depth == last, last % 2, None if depth == last else "x", float(depth)))
        if depth < last:
            nodes.append((0, node + "0", True, depth % 2, None, None))
    table = spark.createDataFrame(nodes, "tree int, node string, is_leaf boolean, label int, feature string, num_value double")
    rows = spark.range(last + 1).selectExpr("id AS row_id", "double(id) AS x")
    found = tr.predict(rows, table.withColumn("cat_value", F.lit(None).cast("string")), ["x"], []).collect()
    assert {r.row_id: r.prediction for r in found} == {i: i % 2 for i in range(last + 1)}


def test_tree_on_missing_values_and_not_a_number(spark):
    # Not-a-number is the largest number; a missing value fails every test.
    nan = float("inf")
    rows = [(i, [None, nan, 1.0, 2.0, -0.0][i % 5], [None, "a", "b"][i % 3], int(i % 5 in (0, 2) or i % 7 == 0)) for i in range(60)]
    df = spark.createDataFrame(rows, "row_id long, x double, c string, label int")
    stored = df.selectExpr("row_id", "if(x = double('inf'), double('nan'), x) AS x", "c", "label")
    fitted = tr.fit_trees(spark, stored, ["x"], ["c"], "label", job_folder(spark, "test_odd_values"))
    tree = _brute_force_tree([r.asDict() for r in df.collect()], ["x", "c"], {"x"})
    found = {(r.tree, r.node): r for r in fitted.selectExpr("*").replace(float("nan"), nan, ["num_value"]).collect()}
    assert _as_nested(found) == tree and any(r.num_value == nan for r in found.values())
    got = {r.row_id: r.prediction for r in tr.predict(stored, fitted, ["x"], ["c"]).collect()}
    assert got == {r.row_id: _walk(tree, r.asDict(), {"x"}) for r in df.collect()}


def test_counts_of_a_large_node_take_no_row_per_value(spark):
    # A thousand distinct values of two features are counted in arrays, one per range of values.
    df = spark.range(1000).selectExpr("id AS row_id", "double(id) AS x", "string(id % 300) AS c", "int(id > 700) AS label")
    out = job_folder(spark, "test_counts_in_arrays")
    nodes = tr.fit_trees(spark, df, ["x"], ["c"], "label", out)
    counts = spark.read.parquet(f"{out}/counts_0")
    assert counts.count() <= 2 * tr.VALUE_PARTS
    assert counts.agg(F.sum(F.size("n"))).first()[0] == 1300 and counts.agg(F.sum("n_sum")).first()[0] == 2000
    assert [(r.feature, r.num_value) for r in nodes.where("node = '0'").collect()] == [("x", 700.0)]


def test_small_nodes_split_alike_in_one_task_and_level_by_level(spark):
    features = [[None, float("nan"), 1.0, 2.5, -0.0], [3.0, 0.0, None], [None, "é", "b", "a"]]
    rows = [(i, *(f[i * (k + 3) // 2 % len(f)] for k, f in enumerate(features)), int(i * i % 11 < 5)) for i in range(120)]
    df = spark.createDataFrame(rows, "row_id long, x double, y double, c string, label int")
    weights = tr.bootstrap_weights(spark, df, "row_id", 2, 3)
    found = []
    for limit in (0, tr.TASK_ROWS):
        out = job_folder(spark, "test_task_rows")
        nodes = tr.fit_trees(spark, df, ["x", "y"], ["c"], "label", out, weights=weights, feature_seed=1, min_rows=3,
                             max_depth=4, task_rows=limit)
        found.append(sorted(repr(r.asDict() | {"gain": r.gain and round(r.gain, 12)}) for r in nodes.collect()))
        # In one task, deeper levels need no tables, and so no jobs, of their own.
        assert path_exists(spark, f"{out}/rows_2") == (limit == 0)
    assert found[0] == found[1] and len(found[0]) > 10


def test_few_rows_are_drawn_and_labelled_by_many_tasks(spark):
    # Growing and walking trees takes long for its few bytes, so one part of input must not stay one task.
    df = spark.range(200).selectExpr("id AS row_id", "double(id % 9) AS x", "string(id % 4) AS c", "int(id % 5 = 0) AS label").coalesce(1)
    out = job_folder(spark, "test_many_tasks")
    nodes = tr.fit_trees(spark, df, ["x"], ["c"], "label", out, weights=tr.bootstrap_weights(spark, df, "row_id", 2, 3), feature_seed=1)
    cores = spark.sparkContext.defaultParallelism
    assert len(spark.read.parquet(f"{out}/rows_0").inputFiles()) > cores
    labelled = tr.predict(df, nodes, ["x"], ["c"], df.selectExpr("0 AS tree", "row_id"))
    assert labelled.select(F.spark_partition_id()).distinct().count() > cores


def test_full_tree_fits_training_rows(spark):
    # Separable rows: a full tree must reproduce every training label.
    rows = [(i, float(i % 7), "a" if i % 3 else "b", int((i % 7) > 3 or i % 3 == 0)) for i in range(60)]
    df = spark.createDataFrame(rows, "row_id long, x double, c string, label int")
    nodes = tr.fit_trees(spark, df, ["x"], ["c"], "label", job_folder(spark, "test_tree_full"))
    pred = tr.predict(df, nodes, ["x"], ["c"]).join(df, "row_id")
    assert pred.where("prediction <> label").count() == 0


def test_out_of_bag_vote_rules(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "row_id long")
    votes = spark.createDataFrame([(0, 1, 1), (1, 1, 0), (0, 2, 1), (1, 2, 1), (0, 3, 0)],
                                  "tree int, row_id long, prediction int")
    got = dict(map(tuple, tr.out_of_bag_vote(df, votes).collect()))
    assert got == {1: 0, 2: 1, 3: 0, 4: -1}
