"""Model training, selection and evaluation on MLlib.

Splits and folds come from a seeded hash of the row id, so they do not depend on how the
rows are partitioned. Standardisation statistics are computed on training rows only and
then applied to every row. Fits are distributed MLlib jobs; the driver only loops over
candidates and folds and keeps the scores.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (LinearSVC, MultilayerPerceptronClassifier,
                                       RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from quarry.functions.hashing import h, u
from quarry.operators import hinge
from quarry.operators.forest_depths import depth_accuracies
from quarry.operators.ordering import global_position
from quarry.session import job_folder


def train_test_split(df: DataFrame, test: float = 0.3, seed: int = 100, row_id: str = "row_id",
                     out: str = "is_test") -> DataFrame:
    """``is_test`` = ``u('seed:row_id') < test``: about, not exactly, that share of rows."""
    return df.withColumn(out, u(F.lit(seed), F.col(row_id)) < F.lit(float(test)))


def standardize(df: DataFrame, cols: Sequence[str], fit_on: Column | None = None,
                names: Sequence[str] | None = None) -> DataFrame:
    """Add standardised columns (``z_0, z_1, ...`` unless ``names`` are given): zero mean and
    unit population variance on the ``fit_on`` rows (all rows when None), applied to every
    row. A zero deviation gives null."""
    base = df.where(fit_on) if fit_on is not None else df
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    stats = base.agg(*aggs).first()
    names = list(names) if names is not None else [f"z_{i}" for i in range(len(cols))]
    out = {}
    for name, c in zip(names, cols):
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or not sd:
            out[name] = F.lit(None).cast("double")
        else:
            out[name] = (F.col(c) - F.lit(float(mean))) / F.lit(float(sd))
    return df.withColumns(out)


def assign_folds(df: DataFrame, label: str, k: int = 10, seed: int = 100,
                 row_id: str = "row_id", out: str = "fold") -> DataFrame:
    """Stratified folds: within each label, rows ordered by ``h('seed:row_id')`` then id,
    and the row at 0-based position p gets ``p mod k``; per label, fold sizes differ by
    at most one. The numbering is distributed (no single-task window)."""
    keyed = df.withColumn("_h", h(F.lit(seed), F.col(row_id)))
    ranked = global_position(keyed, [F.asc("_h"), F.asc(row_id)], "_p", group=label)
    return ranked.withColumn(out, ((F.col("_p") - 1) % F.lit(k)).cast("int")).drop("_h", "_p")


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Feature vector column from numeric columns; a null counts as 0, so no row is lost."""
    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols]
    return df.withColumn(out, array_to_vector(F.array(*values)))


def index_categories(df: DataFrame, cols: Sequence[str], fit_on: Column) -> DataFrame:
    """Add ``<col>_code``: a text's place by frequency among the ``fit_on`` rows; unseen and null texts come last."""
    from pyspark.ml.feature import StringIndexer

    codes = [f"{c}_code" for c in cols]
    return StringIndexer(inputCols=list(cols), outputCols=codes, handleInvalid="keep").fit(df.where(fit_on)).transform(df)


def shuffled_accuracies(model, rows: DataFrame, size: int, seed: int = 100, row_id: str = "row_id",
                        label: str = "label") -> dict[int, float]:
    """Accuracy of ``model`` on ``rows`` with each of ``size`` features shuffled in turn; -1: with none.

    The rows are put in a random order, and a feature's values move along it by a random
    distance, so each row gets the value of a random other one.
    """
    ordered = global_position(rows.select(row_id, label, vector_to_array("features").alias("x")).withColumn(
        "_h", h(F.lit(seed + 1), F.col(row_id))), [F.asc("_h"), F.asc(row_id)], "at")
    count = ordered.count()
    rng = np.random.default_rng(seed)
    moves = F.array(*(F.lit(int(rng.integers(1, max(count, 2)))) for _ in range(size)))
    moved = (ordered.select("at", F.posexplode("x").alias("feature", "value"))
             .select(((F.col("at") - 1 + F.get(moves, F.col("feature"))) % count + 1).alias("at"), "feature", "value")
             .groupBy("at").agg(F.map_from_entries(F.collect_list(F.struct("feature", "value"))).alias("other")))
    cases = ordered.join(moved, "at").select(
        label, "x", "other", F.explode(F.sequence(F.lit(-1), F.lit(size - 1))).alias("shuffled"))
    changed = F.transform("x", lambda v, i: F.when(i == F.col("shuffled"), F.col("other")[i]).otherwise(v))
    scored = model.transform(cases.select("shuffled", label, array_to_vector(changed).alias("features")))
    right = F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("accuracy")
    return {r["shuffled"]: r["accuracy"] for r in scored.groupBy("shuffled").agg(right).collect()}


def accuracy_of(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    """Share of rows whose prediction equals the label (a scalar)."""
    value = predictions.agg(F.avg((F.col(prediction) == F.col(label).cast("double")).cast("double"))).first()[0]
    return float(value) if value is not None else float("nan")


def least_squares_classifier(train: DataFrame, label: str = "label"):
    """Ordinary least squares with intercept on the 0/1 label; exact normal-equation solve."""
    return LinearRegression(featuresCol="features", labelCol=label, solver="normal",
                            regParam=0.0, elasticNetParam=0.0, standardization=False).fit(train)


def rounded_predictions(model, df: DataFrame) -> DataFrame:
    """Fitted values rounded half to even, not clipped (so -1 or 2 can occur)."""
    return model.transform(df).withColumn("prediction", F.bround("prediction", 0))


def mlp_classifier(train: DataFrame, inputs: int, hidden: int = 100, seed: int = 100,
                   max_iter: int = 200, label: str = "label"):
    """Feed-forward network with one hidden layer, fed the raw features.

    The network's first step is a fixed affine rescaling of each input by the training
    mean and deviation. An affine map folds exactly into the hidden layer's weights, so
    the model is still one hidden layer on the raw features; it only starts the solver
    where sigmoid units are not saturated by inputs in the thousands.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StandardScaler

    scaler = StandardScaler(inputCol="features", outputCol="_scaled", withMean=True, withStd=True)
    net = MultilayerPerceptronClassifier(featuresCol="_scaled", labelCol=label,
                                         layers=[inputs, hidden, 2], seed=seed, maxIter=max_iter)
    return Pipeline(stages=[scaler, net]).fit(train)


def forest_classifier(trees: int = 100, depth: int = 10, seed: int = 100, label: str = "label"):
    """MLlib random forest estimator (depth is capped at 30 by the library)."""
    return RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees,
                                  maxDepth=min(depth, 30), seed=seed)


def svm_estimator(c: float, n_train: int, label: str = "label", max_iter: int = 200) -> LinearSVC:
    """Hinge loss summed with weight C plus half the squared norm, as MLlib's mean-loss
    objective: ``regParam = 1 / (C * n)``."""
    return LinearSVC(featuresCol="features", labelCol=label, regParam=1.0 / (c * n_train),
                     standardization=False, maxIter=max_iter)


@dataclass(frozen=True)
class SvmCandidate:
    """A linear machine on the vectors in ``features``, for ``cross_validate`` to fit together with others."""

    c: float
    features: str


def rbf_gamma(df: DataFrame, cols: Sequence[str]) -> float:
    """``1 / (d * variance of all values)``: the usual scale-free kernel width."""
    values = df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("v"))
    var = values.agg(F.var_pop("v")).first()[0] or 1.0
    return 1.0 / (len(cols) * var)


def random_fourier_map(dims: int, gamma: float, components: int = 300, seed: int = 100):
    """Random features whose inner products approximate ``exp(-gamma |a - b|^2)``
    (Rahimi and Recht, 2007): ``sqrt(2/D) cos(W x + b)``, W ~ N(0, 2 gamma), b ~ U(0, 2 pi)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(components, dims))
    b = rng.uniform(0.0, 2.0 * np.pi, size=components)
    return w, b


def apply_feature_map(df: DataFrame, cols: Sequence[str], w: np.ndarray, b: np.ndarray,
                      out: str = "features") -> DataFrame:
    """Add the random-feature vector, computed per Arrow batch with one matrix product."""
    scale = float(np.sqrt(2.0 / len(b)))
    wt = w.T.copy()

    def project(*columns: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float) for c in columns])
        z = scale * np.cos(x @ wt + b)
        return pd.Series(list(z))

    mapped = F.pandas_udf(project, ArrayType(DoubleType()))(*[F.col(c) for c in cols])
    return df.dropna(subset=list(cols)).withColumn(out, array_to_vector(mapped))


def timed_fit(estimator, train: DataFrame):
    """Fit and return ``(model, wall-clock seconds)``."""
    start = time.perf_counter()
    model = estimator.fit(train)
    return model, time.perf_counter() - start


def cross_validate(train: DataFrame, candidates: Sequence[Callable[[int], Estimator] | SvmCandidate], fold: str = "fold",
                   label: str = "label", parallelism: int = 8) -> list[dict[str, float]]:
    """Per candidate the mean accuracy on the rows it was fitted on (``train``), on the fold it
    was not fitted on (``held_out``) and the mean ``seconds`` of a fit, over all folds.

    A candidate builds an estimator for a given number of rows. The fits are independent jobs,
    a few at a time; all models of a fold are then scored in one read of the rows. Forests that
    differ only in depth share the fit of the deepest, which holds the others, and its time.
    An ``SvmCandidate`` is fitted on all folds at once, with all others on the same features.
    """
    sizes = {r[fold]: r["count"] for r in train.groupBy(fold).count().collect()}
    total = sum(sizes.values())
    scores = [[] for _ in candidates]
    machines: dict[str, list[int]] = {}
    for i, candidate in enumerate(candidates):
        if isinstance(candidate, SvmCandidate):
            machines.setdefault(candidate.features, []).append(i)
    for features, places in machines.items():
        found = hinge.fit_all(train, features, [candidates[i].c for i in places], sizes, fold, label)
        for i, of_folds in zip(places, found):
            scores[i] = of_folds
    others = {i: build for i, build in enumerate(candidates) if not isinstance(build, SvmCandidate)}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fits = {}
        for number, size in sorted(sizes.items()):
            groups = _same_but_depth({i: build(total - size) for i, build in others.items()})
            fits[number] = [(group, pool.submit(timed_fit, group[max(group, key=lambda i: _depth(group[i]))],
                                                train.where(F.col(fold) != number))) for group in groups]
        for number in list(fits):
            done = [(group, *fit.result()) for group, fit in fits.pop(number)]
            single = [(*group, model, seconds) for group, model, seconds in done if len(group) == 1]
            held_out = F.col(fold) == number
            if single:
                places, models, times = zip(*single)
                for i, seconds, (own, other) in zip(places, times, _fold_accuracies(models, train, held_out, label)):
                    scores[i].append((own, other, seconds))
            for group, model, seconds in done:
                if len(group) > 1:
                    found = depth_accuracies(model, [_depth(e) for e in group.values()], train, held_out, label,
                                             job_folder(train.sparkSession, "forest_depths"))
                    for i, (own, other) in zip(group, found):
                        scores[i].append((own, other, seconds))
    return [dict(zip(("train", "held_out", "seconds"), np.mean(found, axis=0).tolist())) for found in scores]


def _depth(estimator: Estimator) -> int:
    return estimator.getOrDefault("maxDepth") if isinstance(estimator, RandomForestClassifier) else 0


def _same_but_depth(estimators: dict[int, Estimator]) -> list[dict[int, Estimator]]:
    """The estimators by their places, forests with equal settings but for the depth together."""
    groups: dict[object, dict[int, Estimator]] = {}
    for i, estimator in estimators.items():
        key = i
        if isinstance(estimator, RandomForestClassifier):
            key = tuple(sorted((p.name, str(v)) for p, v in estimator.extractParamMap().items() if p.name != "maxDepth"))
        groups.setdefault(key, {})[i] = estimator
    return list(groups.values())


def _fold_accuracies(models: Sequence[Model], rows: DataFrame, held_out: Column,
                     label: str) -> list[tuple[float, float]]:
    """Each model's accuracy on the rows outside and inside the fold, from one aggregate."""
    scored = rows.withColumn("held_out", held_out)
    averages = []
    for i, model in enumerate(models):
        for name in ("rawPredictionCol", "probabilityCol"):
            if model.hasParam(name):
                model.set(model.getParam(name), "")
        scored = model.setPredictionCol(f"prediction_{i}").transform(scored)
        right = (F.col(f"prediction_{i}") == F.col(label)).cast("double")
        averages += [F.avg(F.when(~F.col("held_out"), right)), F.avg(F.when(F.col("held_out"), right))]
    found = scored.agg(*averages).first()
    return list(zip(found[::2], found[1::2]))


def rmse(predictions: DataFrame, label: str, prediction: str = "prediction") -> float:
    """Root-mean-square error of the predictions (a scalar)."""
    e = F.col(label) - F.col(prediction)
    return float(predictions.agg(F.sqrt(F.avg(e * e))).first()[0])


def held_out_errors(df: DataFrame, features: Sequence[str], target: str, fold: str) -> list[tuple[int, int, float]]:
    """``(fold, rows, rmse)``: error on each fold of least squares with intercept on the others.

    One read of the rows gives the sums of products per fold. The other folds' sums are the
    equations of a fit, and the fold's own sums its squared error, so no fit reads the rows
    again. Values are taken from about their mean, which keeps the sums precise.
    """
    names = [*features, target]
    rows = df.dropna(subset=names)
    start = rows.select(*names).limit(1000).agg(*(F.avg(c) for c in names)).first()
    columns = [F.lit(1.0), *(F.col(c) - F.lit(m or 0.0) for c, m in zip(names, start))]
    size = len(columns)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    found = rows.groupBy(fold).agg(*(F.sum(columns[i] * columns[j]) for i, j in pairs)).collect()
    sums = {}
    for row in found:
        matrix = np.zeros((size, size))
        for (i, j), value in zip(pairs, row[1:]):
            matrix[i, j] = matrix[j, i] = value
        sums[row[0]] = matrix
    errors = []
    for number, own in sorted(sums.items()):
        others = sum((m for other, m in sums.items() if other != number), np.zeros((size, size)))
        weights = np.append(np.linalg.lstsq(others[:-1, :-1], others[:-1, -1], rcond=None)[0], -1.0)
        errors.append((int(number), int(own[0, 0]), float(np.sqrt(max(weights @ own @ weights, 0.0) / own[0, 0]))))
    return errors
