"""Classifier training, tuning and comparison jobs over ``samples`` on MLlib.

Rows are split 70/30 by a seeded hash of ``row_id`` (seed 100); folds are stratified by
label from the same hash; standardised features ``z_0..z_9`` use training-row statistics
for every row. Prepared rows are written once and cached, so each of the many fits reads
the same stored features.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import h
from quarry.operators import models as md
from quarry.plans.common import output_folder, save_table
from quarry.sources.tables import read_table

NUMERIC = [f"num_{i}" for i in range(10)]
CATEGORICAL = [f"cat_{i}" for i in range(5)]
STANDARD = [f"z_{i}" for i in range(10)]
SPLIT_SEED = 100
TEST_SHARE = 0.3
FOLDS = 10
FOREST_GRID = [(t, d) for t in (10, 30, 50, 70, 100) for d in (2, 4, 6, 8, 10)]
SVM_GRID = [(k, c) for c in (0.001, 0.01, 0.1) for k in ("linear", "rbf")]
SVM_C = 1.0
RFF_COMPONENTS = 300
FOREST_TREES = 100
FOREST_DEPTH = 10
IMPORTANCE_TREES = 30

SPLIT_SQL = """
SELECT row_id,
       CAST(('0x' || substr(md5('100:' || row_id), 1, 13)) AS BIGINT) / 4503599627370496.0 < 0.3 AS is_test
FROM samples
"""

STANDARDIZED_SQL = f"""
WITH s AS (SELECT *, CAST(('0x' || substr(md5('100:' || row_id), 1, 13)) AS BIGINT)
                     / 4503599627370496.0 < 0.3 AS is_test FROM samples),
     st AS (SELECT {", ".join(f"avg(num_{i}) AS m{i}, stddev_pop(num_{i}) AS s{i}" for i in range(10))}
            FROM s WHERE NOT is_test)
SELECT row_id, {", ".join(f"CASE WHEN s{i} = 0 THEN NULL ELSE (num_{i} - m{i}) / s{i} END AS z_{i}" for i in range(10))}
FROM s CROSS JOIN st
"""

FOLDS_SQL = """
SELECT row_id, CAST((row_number() OVER (PARTITION BY label ORDER BY
         CAST(('0x' || substr(md5('100:' || row_id), 1, 13)) AS BIGINT), row_id) - 1) % 10 AS INTEGER) AS fold
FROM samples
"""


def _samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "samples")


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 70/30 split flag per row, independent of partitioning."""
    return md.train_test_split(_samples(spark, base_dir), TEST_SHARE, SPLIT_SEED).select(
        "row_id", "is_test")


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric features standardised with training-row mean and population deviation."""
    split = md.train_test_split(_samples(spark, base_dir), TEST_SHARE, SPLIT_SEED)
    return md.standardize(split, NUMERIC, ~F.col("is_test"), STANDARD).select("row_id", *STANDARD)


def assign_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten label-stratified folds from the seeded hash."""
    return md.assign_folds(_samples(spark, base_dir), "label", FOLDS, SPLIT_SEED).select("row_id", "fold")


@contextmanager
def _prepared(spark: SparkSession, base_dir: str, out: str) -> Iterator[DataFrame]:
    """Split flag, fold, raw and standardised features, written once and cached while in use."""
    samples = _samples(spark, base_dir).select("row_id", *NUMERIC, "label")
    split = md.train_test_split(samples, TEST_SHARE, SPLIT_SEED)
    folds = md.assign_folds(split, "label", FOLDS, SPLIT_SEED)
    # A constant feature has no standardised value; 0, the mean, keeps its rows.
    scaled = md.standardize(folds, NUMERIC, ~F.col("is_test"), STANDARD).fillna(0.0, STANDARD)
    raw = md.assemble(scaled, NUMERIC, "raw_features")
    z = md.assemble(raw, STANDARD, "z_features")
    stored = save_table(spark, z.withColumn("label", F.col("label").cast("double")), f"{out}/prepared")
    stored.cache()
    try:
        yield stored
    finally:
        stored.unpersist()


def _with_rff(df: DataFrame) -> DataFrame:
    """Add random Fourier features of the standardised columns (kernel width from the
    training rows)."""
    gamma = md.rbf_gamma(df.where(~F.col("is_test")), STANDARD)
    w, b = md.random_fourier_map(len(STANDARD), gamma, RFF_COMPONENTS, SPLIT_SEED)
    return md.apply_feature_map(df, STANDARD, w, b, "rff_features")


def _train_test_accuracy(model, df: DataFrame, features: str, rounded: bool = False):
    pred = (md.rounded_predictions(model, df.withColumn("features", F.col(features))) if rounded
            else model.transform(df.withColumn("features", F.col(features))))
    train = md.accuracy_of(pred.where(~F.col("is_test")))
    test = md.accuracy_of(pred.where(F.col("is_test")))
    return train, test


def _accuracy_row(spark: SparkSession, train: float, test: float) -> DataFrame:
    return spark.createDataFrame([(float(train), float(test))],
                                 "train_accuracy double, test_accuracy double")


def _fit_linear_regression(df: DataFrame):
    model = md.least_squares_classifier(df.where(~F.col("is_test")).withColumn("features", F.col("raw_features")))
    return _train_test_accuracy(model, df, "raw_features", rounded=True)


def _fit_mlp(df: DataFrame):
    train = df.where(~F.col("is_test")).withColumn("features", F.col("raw_features"))
    model = md.mlp_classifier(train, len(NUMERIC), 100, SPLIT_SEED)
    return _train_test_accuracy(model, df, "raw_features")


def _fit_forest(df: DataFrame, trees: int, depth: int):
    train = df.where(~F.col("is_test")).withColumn("features", F.col("raw_features"))
    model = md.forest_classifier(trees, depth, SPLIT_SEED).fit(train)
    return _train_test_accuracy(model, df, "raw_features")


def _fit_svm(df: DataFrame, features: str, c: float):
    train = df.where(~F.col("is_test")).withColumn("features", F.col(features))
    model = md.svm_estimator(c, train.count()).fit(train)
    return _train_test_accuracy(model, df, features)


def linear_regression_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least squares on the 0/1 label, predictions rounded; train and test accuracy."""
    with _prepared(spark, base_dir, output_folder(spark, "linear_regression_classifier")) as df:
        return _accuracy_row(spark, *_fit_linear_regression(df))


def mlp_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hidden-layer (100 units) network on raw features; train and test accuracy."""
    with _prepared(spark, base_dir, output_folder(spark, "mlp_classifier")) as df:
        return _accuracy_row(spark, *_fit_mlp(df))


def random_forest_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """MLlib random forest on raw features; train and test accuracy."""
    with _prepared(spark, base_dir, output_folder(spark, "random_forest_classifier")) as df:
        return _accuracy_row(spark, *_fit_forest(df, FOREST_TREES, FOREST_DEPTH))


def linear_svm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear support vector classifier (C = 1) on standardised features."""
    with _prepared(spark, base_dir, output_folder(spark, "linear_svm")) as df:
        return _accuracy_row(spark, *_fit_svm(df, "z_features", SVM_C))


def rbf_svm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian-kernel SVM (C = 1), the kernel approximated by random Fourier features."""
    with _prepared(spark, base_dir, output_folder(spark, "rbf_svm")) as df:
        return _accuracy_row(spark, *_fit_svm(_with_rff(df), "rff_features", SVM_C))


def _forest_cv(df: DataFrame) -> list[tuple[int, int, float]]:
    """Mean ten-fold accuracy of every forest candidate on the training rows."""
    def candidate(trees: int, depth: int):
        return lambda rows: md.forest_classifier(trees, depth, SPLIT_SEED).setFeaturesCol("raw_features")

    scores = md.cross_validate(df.where(~F.col("is_test")), [candidate(t, d) for t, d in FOREST_GRID])
    return [(t, d, score["held_out"]) for (t, d), score in zip(FOREST_GRID, scores)]


def _best(candidates: list[tuple], score_at: int):
    """First candidate with the highest score (candidates are in tie-break order)."""
    best = None
    for cand in candidates:
        if best is None or cand[score_at] > best[score_at]:
            best = cand
    return best


def grid_search_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best (trees, depth) of the 25-candidate grid by ten-fold CV accuracy."""
    with _prepared(spark, base_dir, output_folder(spark, "grid_search_forest")) as df:
        t, d, score = _best(_forest_cv(df), 2)
    return spark.createDataFrame([(t, d, score)], "trees int, max_depth int, cv_accuracy double")


def _svm_cv(df: DataFrame) -> list[tuple[str, float, float, float, float]]:
    """Per SVM candidate: mean train accuracy, validation accuracy and fit seconds."""
    scores = md.cross_validate(df.where(~F.col("is_test")), [
        md.SvmCandidate(c, "rff_features" if kernel == "rbf" else "z_features") for kernel, c in SVM_GRID])
    return [(kernel, c, score["train"], score["held_out"], score["seconds"])
            for (kernel, c), score in zip(SVM_GRID, scores)]


def cross_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean train and validation accuracy and fit time of the six SVM candidates."""
    with _prepared(spark, base_dir, output_folder(spark, "cross_validation_report")) as df:
        rows = _svm_cv(_with_rff(df))
    return spark.createDataFrame(rows, "kernel string, c double, mean_train_accuracy double, "
                                 "mean_validation_accuracy double, mean_fit_seconds double")


def grid_search_svm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best SVM kernel and C by ten-fold CV accuracy (ties: smaller C, then linear)."""
    with _prepared(spark, base_dir, output_folder(spark, "grid_search_svm")) as df:
        kernel, c, _, score, _ = _best(_svm_cv(_with_rff(df)), 3)
    return spark.createDataFrame([(kernel, c, score)], "kernel string, c double, cv_accuracy double")


def model_comparison_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Four classifier families plus the two tuned models on one split.

    Training, hold-out (test) and cross-validation accuracy are separate columns; tuned
    models are refit on all training rows and scored on the test rows. The report is
    written as a table.
    """
    out = output_folder(spark, "model_comparison_report", out_dir)
    with _prepared(spark, base_dir, out) as prepared:
        df = _with_rff(prepared)
        t, d, forest_score = _best(_forest_cv(df), 2)
        kernel, c, _, svm_score, _ = _best(_svm_cv(df), 3)
        rows = [("linear_regression", *_fit_linear_regression(df), None),
                ("mlp", *_fit_mlp(df), None),
                ("random_forest", *_fit_forest(df, FOREST_TREES, FOREST_DEPTH), None),
                ("svm", *_fit_svm(df, "rff_features", SVM_C), None),
                ("tuned_forest", *_fit_forest(df, t, d), forest_score),
                ("tuned_svm", *_fit_svm(df, "rff_features" if kernel == "rbf" else "z_features", c), svm_score)]
    report = spark.createDataFrame(rows, "model string, train_accuracy double, test_accuracy double, "
                                   "cv_accuracy double")
    return save_table(spark, report, f"{out}/report")


def fold_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out RMSE of least squares (num_5 on num_0..num_4) for each of three hash folds."""
    fold = (h(F.lit("fold"), F.col("row_id")) % 3).cast("int")
    rows = md.held_out_errors(_samples(spark, base_dir).withColumn("fold", fold), NUMERIC[:5], "num_5", "fold")
    return spark.createDataFrame(rows, "fold int, rows long, rmse double")


def fit_stored_forest(samples: DataFrame, path: str) -> None:
    """Train the forest of ``random_forest_classifier`` on the training rows and save it."""
    split = md.train_test_split(samples.select("row_id", *NUMERIC, F.col("label").cast("double")), TEST_SHARE, SPLIT_SEED)
    train = md.assemble(split.where(~F.col("is_test")), NUMERIC)
    md.forest_classifier(FOREST_TREES, FOREST_DEPTH, SPLIT_SEED).fit(train).write().save(path)


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy that a forest loses on test rows when one feature's values are shuffled."""
    samples = _samples(spark, base_dir).select("row_id", *NUMERIC, *CATEGORICAL, F.col("label").cast("double"))
    split = md.train_test_split(samples, TEST_SHARE, SPLIT_SEED)
    ready = md.index_categories(split, CATEGORICAL, ~F.col("is_test"))
    features = [*NUMERIC, *(f"{c}_code" for c in CATEGORICAL)]
    stored = save_table(spark, md.assemble(ready, features).select("row_id", "is_test", "features", "label"),
                        f"{output_folder(spark, 'feature_importance')}/prepared")
    model = md.forest_classifier(IMPORTANCE_TREES, FOREST_DEPTH, SPLIT_SEED).fit(stored.where(~F.col("is_test")))
    scores = md.shuffled_accuracies(model, stored.where("is_test"), len(features), SPLIT_SEED)
    baseline = scores.pop(-1)
    names = [*NUMERIC, *CATEGORICAL]
    losses = sorted((shuffled - baseline, names[i], shuffled) for i, shuffled in scores.items())
    return spark.createDataFrame(
        [(name, baseline, shuffled, -loss, place) for place, (loss, name, shuffled) in enumerate(losses, 1)],
        "feature string, baseline double, shuffled double, importance double, position int")
