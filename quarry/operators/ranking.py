"""Competition ranks, above-mean flags and regression error measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import total_before


def rank_within(df: DataFrame, group: Sequence[str], score: str, out: str = "rank",
                rank_on=None) -> DataFrame:
    """Descending competition rank per group: 1 + the number of strictly higher scores.

    Ties share a rank and leave a gap; a null score gets a null rank and does not count.
    ``rank_on`` may give the Column to compare (for example a rounded score).

    Rows are first counted per group and score, and ranks are running sums of these counts
    over ranges of scores, so the size of a group and the number of its ties do not matter.
    """
    keyed = df.withColumns({"_key": rank_on if rank_on is not None else F.col(score), "_in": F.struct(*group)})
    counts = keyed.where(F.col("_key").isNotNull()).groupBy(F.col("_in").alias("_of"), F.col("_key").alias("_score")).agg(
        F.count(F.lit(1)).alias("_rows"))
    higher = total_before(counts, [F.desc("_score")], "_rows", "_of", "_higher")
    return keyed.join(higher, F.col("_in").eqNullSafe(F.col("_of")) & (F.col("_key") == F.col("_score")), "left").select(
        *df.columns, (F.col("_higher") + 1).cast("int").alias(out))


def summed_score(df: DataFrame, keys: Sequence[str], score: str, out: str) -> DataFrame:
    """Sum of non-null scores per key; null when the key has no non-null score."""
    return df.groupBy(*keys).agg(F.sum(score).alias(out))


def flag_above_mean(df: DataFrame, col: str, out: str = "above") -> DataFrame:
    """True when ``col`` is strictly above the mean of its non-null values, null when null."""
    mean = df.agg(F.avg(col)).first()[0]
    if mean is None:
        return df.withColumn(out, F.lit(None).cast("boolean"))
    return df.withColumn(out, F.col(col) > F.lit(float(mean)))


def regression_metrics(df: DataFrame, label: str, prediction: str,
                       by: Sequence[str] = ()) -> DataFrame:
    """Per group: rows, MAE, RMSE, relative absolute error, relative squared error and R².

    ``rae = sum|e| / sum|y - ybar|`` and ``rse = sum e^2 / sum (y - ybar)^2`` with ybar the
    group mean of the label; ``r2 = 1 - rse``. A zero denominator gives null. Two passes:
    group means (one row per group) are joined back, then one aggregate.
    Without groups the overall mean is a scalar literal.
    """
    by = list(by)
    rows = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    if by:
        joined = rows.join(rows.groupBy(*by).agg(F.avg(label).alias("_ybar")), by)
    else:
        joined = rows.withColumn("_ybar", F.lit(rows.agg(F.avg(label)).first()[0]).cast("double"))
    e = F.col(label) - F.col(prediction)
    dev = F.col(label) - F.col("_ybar")
    stats = joined.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.try_divide(F.sum(F.abs(e)), F.sum(F.abs(dev))).alias("rae"),
        F.try_divide(F.sum(e * e), F.sum(dev * dev)).alias("rse"))
    return stats.withColumn("r2", F.lit(1.0) - F.col("rse"))
