"""Seeded split, standardisation, folds and MLlib classifiers."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import assert_matches_sql, data_root
from quarry.plans import models as plans


@pytest.fixture(scope="module")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


CASES = [
    (plans.train_test_split, plans.SPLIT_SQL),
    (plans.standardize, plans.STANDARDIZED_SQL),
    (plans.assign_folds, plans.FOLDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_inputs_match_sql(spark, small_dir, odd_dir, job, sql):
    for base in (small_dir, odd_dir):
        assert_matches_sql(job(spark, base), base, sql)


def test_standardized_training_rows(spark, small_dir):
    split = {r.row_id: r.is_test for r in plans.train_test_split(spark, small_dir).collect()}
    z = plans.standardize(spark, small_dir).collect()
    train = np.array([[r[f"z_{i}"] for i in range(10)] for r in z if not split[r.row_id]])
    assert np.allclose(train.mean(axis=0), 0.0, atol=1e-9)
    assert np.allclose(train.var(axis=0), 1.0, atol=1e-9)


def test_fold_sizes_balanced_per_label(spark, small_dir):
    folds = {r.row_id: r.fold for r in plans.assign_folds(spark, small_dir).collect()}
    labels = {r.row_id: r.label for r in plans._samples(spark, small_dir).collect()}
    for lab in set(labels.values()):
        sizes = np.bincount([folds[i] for i in folds if labels[i] == lab], minlength=10)
        assert sizes.max() - sizes.min() <= 1


def _lstsq(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    a = np.column_stack([x, np.ones(len(x))])
    return np.linalg.lstsq(a, y, rcond=None)[0]


def test_linear_regression_classifier_matches_numpy(spark, small_dir):
    got = plans.linear_regression_classifier(spark, small_dir).first()
    split = {r.row_id: r.is_test for r in plans.train_test_split(spark, small_dir).collect()}
    rows = plans._samples(spark, small_dir).collect()
    x = np.array([[r[f"num_{i}"] for i in range(10)] for r in rows])
    y = np.array([r.label for r in rows], dtype=float)
    test = np.array([split[r.row_id] for r in rows])
    coef = _lstsq(x[~test], y[~test])
    pred = np.round(np.column_stack([x, np.ones(len(x))]) @ coef)
    assert abs(got.train_accuracy - np.mean(pred[~test] == y[~test])) < 1e-9
    assert abs(got.test_accuracy - np.mean(pred[test] == y[test])) < 1e-9


def test_fold_rmse_matches_numpy(spark, small_dir):
    from quarry.functions.hashing import md5_prefix_py

    got = {r.fold: (r.rows, r.rmse) for r in plans.fold_rmse(spark, small_dir).collect()}
    rows = plans._samples(spark, small_dir).collect()
    fold = np.array([md5_prefix_py(f"fold:{r.row_id}") % 3 for r in rows])
    x = np.array([[r[f"num_{i}"] for i in range(5)] for r in rows])
    y = np.array([r.num_5 for r in rows])
    for f in range(3):
        coef = _lstsq(x[fold != f], y[fold != f])
        e = np.column_stack([x[fold == f], np.ones((fold == f).sum())]) @ coef - y[fold == f]
        assert got[f][0] == (fold == f).sum()
        assert abs(got[f][1] - np.sqrt(np.mean(e * e))) <= 1e-6 * got[f][1]


def _test_majority(spark, base):
    split = {r.row_id: r.is_test for r in plans.train_test_split(spark, base).collect()}
    labels = [r.label for r in plans._samples(spark, base).collect() if split[r.row_id]]
    share = np.mean(labels)
    return max(share, 1 - share)


def test_classifiers_beat_majority(spark, mid_dir):
    majority = _test_majority(spark, mid_dir)
    forest = plans.random_forest_classifier(spark, mid_dir).first()
    assert forest.test_accuracy > majority
    assert forest.train_accuracy >= forest.test_accuracy - 0.02
    mlp = plans.mlp_classifier(spark, mid_dir).first()
    assert 0 <= mlp.train_accuracy <= 1 and mlp.test_accuracy > majority


def test_rbf_beats_linear_on_ring(spark, mid_dir):
    linear = plans.linear_svm(spark, mid_dir).first()
    rbf = plans.rbf_svm(spark, mid_dir).first()
    for r in (linear, rbf):
        assert 0 <= r.train_accuracy <= 1 and 0 <= r.test_accuracy <= 1
    assert rbf.test_accuracy > linear.test_accuracy


def test_cross_validation_report_shape(spark, small_dir):
    rows = plans.cross_validation_report(spark, small_dir).collect()
    assert len(rows) == 6
    for r in rows:
        assert 0 <= r.mean_train_accuracy <= 1 and 0 <= r.mean_validation_accuracy <= 1
        assert r.mean_fit_seconds > 0


def test_constant_and_null_features_keep_their_rows(spark):
    from quarry.operators import models as md

    rows = spark.createDataFrame([(1, 2.0, 5.0), (2, None, 5.0), (3, 4.0, 5.0)], "row_id long, a double, b double")
    scaled = md.standardize(rows, ["a", "b"]).fillna(0.0, ["z_0", "z_1"])
    assembled = md.assemble(scaled, ["z_0", "z_1"]).orderBy("row_id").collect()
    assert [list(r["features"]) for r in assembled] == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]


def test_candidates_scored_together_equal_single_fits(spark, small_dir):
    from quarry.operators import models as md

    rows = md.assign_folds(plans._samples(spark, small_dir).withColumn("label", F.col("label").cast("double")),
                           "label", 3, 7)
    rows = md.assemble(rows, plans.NUMERIC[:4]).select("features", "label", "fold").cache()
    builders = [lambda n: md.forest_classifier(3, 2, 5), lambda n: md.forest_classifier(5, 4, 5),
                lambda n: md.svm_estimator(0.1, n, max_iter=5)]
    found = md.cross_validate(rows, builders)
    for build, scores in zip(builders, found):
        own, held_out = [], []
        for fold in range(3):
            others, rest = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
            model = build(others.count()).fit(others)
            own.append(md.accuracy_of(model.transform(others)))
            held_out.append(md.accuracy_of(model.transform(rest)))
        assert scores["train"] == pytest.approx(np.mean(own), abs=1e-12)
        assert scores["held_out"] == pytest.approx(np.mean(held_out), abs=1e-12)
        assert scores["seconds"] > 0
    rows.unpersist()


def test_forests_of_several_depths_share_one_exact_fit(spark, mid_dir, monkeypatch):
    from quarry.operators import models as md

    rows = plans._samples(spark, mid_dir).withColumn("label", F.col("label").cast("double"))
    rows = md.assemble(md.assign_folds(rows, "label", 2, 7), plans.NUMERIC).select("features", "label", "fold").cache()
    expected = []
    for depth in (1, 3, 7):
        for fold in range(2):
            model = md.forest_classifier(6, depth, 5).fit(rows.where(F.col("fold") != fold))
            expected.append([md.accuracy_of(model.transform(rows.where(F.col("fold") == side))) for side in (1 - fold, fold)])
    fits, timed_fit = [], md.timed_fit
    monkeypatch.setattr(md, "timed_fit", lambda *given: fits.append(given) or timed_fit(*given))
    found = md.cross_validate(rows, [lambda n, d=d: md.forest_classifier(6, d, 5) for d in (1, 3, 7)])
    for i, scores in enumerate(found):
        own, held_out = np.mean(expected[2 * i:2 * i + 2], axis=0)
        assert (scores["train"], scores["held_out"]) == pytest.approx((own, held_out), abs=1e-12)
    assert len(fits) == 2
    rows.unpersist()


def test_machines_fitted_together_are_as_good_as_single_fits(spark):
    from quarry.operators import models as md

    # Points and labels made up for this test: a noisy line between the classes.
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 2))
    y = (x @ [2.0, -1.0] + 0.3 + rng.normal(scale=0.5, size=400) > 0).astype(float)
    rows = spark.createDataFrame([(*map(float, a), float(b), i % 2) for i, (a, b) in enumerate(zip(x, y))],
                                 "a double, b double, label double, fold int").coalesce(1)
    rows = md.assemble(rows, ["a", "b"]).cache()
    scores = md.cross_validate(rows, [md.SvmCandidate(0.1, "features")])[0]
    models = [md.svm_estimator(0.1, 200).fit(rows.where(F.col("fold") != fold)) for fold in range(2)]
    for name, shift in (("train", 1), ("held_out", 0)):
        single = [md.accuracy_of(m.transform(rows.where(F.col("fold") == (f + shift) % 2))) for f, m in enumerate(models)]
        assert scores[name] == pytest.approx(np.mean(single), abs=0.015)
    assert scores["seconds"] > 0
    rows.unpersist()


def test_forest_grid_chooses_the_best_mean(spark, small_dir, monkeypatch):
    seen = []
    whole = plans.md.cross_validate
    monkeypatch.setattr(plans, "FOREST_GRID", [(2, 2), (2, 6), (4, 2)])

    def recorded(train, candidates, **options):
        seen.extend(whole(train, candidates, **options))
        return seen

    monkeypatch.setattr(plans.md, "cross_validate", recorded)
    best = plans.grid_search_forest(spark, small_dir).first()
    means = {(t, d): s["held_out"] for (t, d), s in zip(plans.FOREST_GRID, seen, strict=True)}
    assert (best.trees, best.max_depth) == min(means, key=lambda c: (-means[c], c))
    assert best.cv_accuracy == max(means.values())


def test_equal_candidates_go_to_the_simpler_one(spark, small_dir, monkeypatch):
    sizes = []

    def scores(best: set[int]):
        def score(train, candidates):
            sizes.append((len(candidates), train.select("fold").distinct().count()))
            return [{"train": 1.0, "held_out": 0.9 if i in best else 0.5, "seconds": 1.0}
                    for i in range(len(candidates))]
        return score

    ties = {plans.FOREST_GRID.index(c) for c in ((30, 8), (30, 6), (50, 2))}
    monkeypatch.setattr(plans.md, "cross_validate", scores(ties))
    assert tuple(plans.grid_search_forest(spark, small_dir).first()) == (30, 6, 0.9)
    ties = {plans.SVM_GRID.index(c) for c in (("rbf", 0.01), ("linear", 0.01), ("linear", 0.1))}
    monkeypatch.setattr(plans.md, "cross_validate", scores(ties))
    assert tuple(plans.grid_search_svm(spark, small_dir).first()) == ("linear", 0.01, 0.9)
    assert sizes == [(25, 10), (6, 10)]


def test_comparison_keeps_the_three_accuracies_apart(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(plans, "FOREST_GRID", [(3, 2), (5, 4)])
    monkeypatch.setattr(plans, "SVM_GRID", [("linear", 0.01), ("rbf", 0.01)])
    monkeypatch.setattr(plans, "FOREST_TREES", 5)
    report = plans.model_comparison_report(spark, small_dir, str(tmp_path))
    rows = {r.model: r for r in report.collect()}
    assert set(rows) == {"linear_regression", "mlp", "random_forest", "svm", "tuned_forest", "tuned_svm"}
    assert {m for m, r in rows.items() if r.cv_accuracy is not None} == {"tuned_forest", "tuned_svm"}
    single = plans.linear_regression_classifier(spark, small_dir).first()
    assert tuple(rows["linear_regression"])[1:3] == tuple(single)
    forest = plans.grid_search_forest(spark, small_dir).first()
    assert rows["tuned_forest"].cv_accuracy == pytest.approx(forest.cv_accuracy, abs=1e-12)
    with plans._prepared(spark, small_dir, str(tmp_path / "again")) as df:
        refit = plans._fit_forest(df, forest.trees, forest.max_depth)
    assert tuple(rows["tuned_forest"])[1:3] == pytest.approx(refit, abs=1e-12)
    assert spark.read.parquet(f"{tmp_path}/report").count() == 6
