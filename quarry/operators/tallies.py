"""Wide tally tables to heatmap cells: unpivot, ordinal codes, colour-bucket thresholds.

Thresholds per group are computed by one aggregate into a row per group holding an array
of eight bounds; cells find their bucket by counting bounds at or below the value with a
higher-order function, after a join on the group key (few groups, so AQE broadcasts it).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import trim_space

# The ten known spell types, in alphabetical order; a type's code is its place here.
SPELL_TYPES = ["Beacon", "Binding", "Blight", "Glamour", "Kindle", "Mending", "Shroud",
               "Tether", "Unmaking", "Ward Circle"]

BUCKETS = 9


def unpivot_measures(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
                     position: str = "book", value: str = "casts") -> DataFrame:
    """One row per input row and measure column: ``(ids..., position 1.., value)``.

    Null cells are kept as null values.
    """
    pairs = [F.struct(F.lit(i + 1).alias(position), F.col(m).alias(value))
             for i, m in enumerate(measures)]
    return df.select(*ids, F.inline(F.array(*pairs)))


def encode_ordinal(df: DataFrame, col: str, levels: Sequence[str], out: str = "code") -> DataFrame:
    """Code = place of ``col`` in ``levels`` by exact match; anything else is null."""
    mapping = F.create_map(*[x for i, lv in enumerate(levels) for x in (F.lit(lv), F.lit(i))])
    return df.withColumn(out, F.try_element_at(mapping, F.col(col)).cast("int"))


def slice_by_category(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` equals one of ``values`` exactly."""
    return df.where(F.col(col).isin(list(values)))


def named_groups(df: DataFrame, col: str) -> DataFrame:
    """Rows whose group value is neither null nor blank."""
    return df.where(F.col(col).isNotNull() & (trim_space(F.col(col)) != F.lit("")))


def anchor_thresholds(top: Column, buckets: int = BUCKETS) -> list[Column]:
    """Lower bounds k = 0..buckets-1 interpolated over the sorted anchors [0, 8, top].

    Bound k is the value at ``h = 2 * k / buckets`` along the anchors (k = 0 gives 0).
    """
    anchors = F.array_sort(F.array(F.lit(0.0), F.lit(8.0), top.cast("double")))
    out = [F.lit(0.0)]
    for k in range(1, buckets):
        h = 2 * (k / buckets)
        i = math.floor(h)
        frac = h - i
        a = F.element_at(anchors, i + 1)
        if i + 1 >= 3:
            out.append(a)
            continue
        b = F.element_at(anchors, i + 2)
        out.append(a + F.lit(frac) * (b - a))
    return out


def bucket_thresholds(cells: DataFrame, group: str, value: str = "casts",
                      buckets: int = BUCKETS) -> DataFrame:
    """``(group, k, threshold, label)``: nine bounds per group, label = floor(t + 0.5)."""
    tops = cells.groupBy(group).agg(F.max(value).alias("_top"))
    bounds = anchor_thresholds(F.col("_top"), buckets)
    rows = F.array(*[F.struct(F.lit(k).alias("k"), t.alias("threshold"))
                     for k, t in enumerate(bounds)])
    return (tops.select(group, F.inline(rows))
            .withColumn("label", F.floor(F.col("threshold") + F.lit(0.5)).cast("long")))


def threshold_arrays(cells: DataFrame, group: str, value: str = "casts",
                     buckets: int = BUCKETS) -> DataFrame:
    """``(group, bounds)`` with the bounds k = 1..buckets-1 as one array per group."""
    tops = cells.groupBy(group).agg(F.max(value).alias("_top"))
    bounds = anchor_thresholds(F.col("_top"), buckets)[1:]
    return tops.select(group, F.array(*bounds).alias("bounds"))


def bucket_of(value: Column, bounds: Column) -> Column:
    """How many bounds are at or below the value (a value on a bound goes up); null stays null."""
    return F.when(value.isNotNull(), F.size(F.filter(bounds, lambda t: t <= value)).cast("int"))


def quantile_buckets(cells: DataFrame, group: str, value: str = "casts") -> DataFrame:
    """Add ``bucket`` 0..8 to each cell from its group's anchor thresholds."""
    arrays = threshold_arrays(cells, group, value)
    return (cells.join(arrays, group)
            .withColumn("bucket", bucket_of(F.col(value), F.col("bounds"))).drop("bounds"))


def heatmap_cells(cells: DataFrame, group: str, kind: str, position: str = "book",
                  value: str = "casts") -> DataFrame:
    """Summed cells per (group, kind, position) with a composite key and colour bucket."""
    summed = (cells.groupBy(group, kind, position)
              .agg(F.sum(value).cast("long").alias(value))
              .withColumn("cell_key", F.concat(F.lit("book_"), F.col(position).cast("string"),
                                               F.lit(":"), F.col(kind))))
    return quantile_buckets(summed, group, value).select(
        group, kind, position, "cell_key", value, "bucket")


def data_quantile_thresholds(cells: DataFrame, group: str, value: str = "casts",
                             buckets: int = BUCKETS, accuracy: int = 10000) -> DataFrame:
    """``(group, k, threshold)`` for k = 1..buckets-1: approximate k/buckets quantiles of
    the non-null values themselves (rank error about 1/accuracy), non-decreasing in k."""
    probs = [k / buckets for k in range(1, buckets)]
    q = (cells.where(F.col(value).isNotNull()).groupBy(group)
         .agg(F.percentile_approx(F.col(value).cast("double"), probs, accuracy).alias("_q")))
    return q.select(group, F.posexplode("_q").alias("pos", "threshold")).select(
        group, (F.col("pos") + 1).cast("int").alias("k"), "threshold")
