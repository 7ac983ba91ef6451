"""Chart scales and extents: linear, square-root and log mappings of a measure.

Each scale takes its domain from the data with one global aggregate that returns a single
row of scalars to the driver; the mapping itself is a per-row Column expression, so the
rows are never shuffled or joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_extent(df: DataFrame, cols: list[str], by: list[str] | None = None,
                  names: dict[str, str] | None = None) -> DataFrame:
    """Minimum and maximum of each column (nulls ignored), overall or per group.

    Output columns are ``<name>_min`` and ``<name>_max``, ``name`` defaulting to the column.
    """
    names = names or {}
    aggs = []
    for c in cols:
        n = names.get(c, c)
        aggs += [F.min(c).alias(f"{n}_min"), F.max(c).alias(f"{n}_max")]
    return df.groupBy(*(by or [])).agg(*aggs)


def extent(df: DataFrame, expr: Column) -> tuple:
    """``(min, max)`` of an expression over all rows, nulls ignored (scalars on the driver)."""
    row = df.agg(F.min(expr).alias("lo"), F.max(expr).alias("hi")).first()
    return row["lo"], row["hi"]


def linear(x: Column, lo, hi, r0: float = 0.0, r1: float = 1.0) -> Column:
    """``r0 + (x - lo) / (hi - lo) * (r1 - r0)``, unclamped; a constant domain maps to r0."""
    if lo is None or hi is None or hi == lo:
        return F.when(x.isNotNull(), F.lit(float(r0)))
    return F.lit(float(r0)) + (x - F.lit(float(lo))) / F.lit(float(hi - lo)) * F.lit(float(r1 - r0))


def signed_sqrt(x: Column) -> Column:
    """``sign(x) * sqrt(|x|)``, so zero and negative values stay valid."""
    return F.signum(x) * F.sqrt(F.abs(x))


def scale_linear(df: DataFrame, col: str, out: str = "scaled", r0: float = 0.0,
                 r1: float = 1.0) -> DataFrame:
    """Map ``col`` linearly from its observed [min, max] onto [r0, r1] (reversed allowed)."""
    lo, hi = extent(df, F.col(col))
    return df.withColumn(out, linear(F.col(col).cast("double"), lo, hi, r0, r1))


def scale_sqrt(df: DataFrame, col: str, out: str = "scaled", r0: float = 0.0,
               r1: float = 1.0) -> DataFrame:
    """Linear scale in square-root space over the observed extent of ``signed_sqrt(col)``."""
    s = signed_sqrt(F.col(col).cast("double"))
    lo, hi = extent(df, s)
    return df.withColumn(out, linear(s, lo, hi, r0, r1))


def log_floor(x: Column, floor: float) -> Column:
    """``log10(max(x, floor))`` with nulls kept null."""
    return F.when(x.isNotNull(), F.log10(F.greatest(x.cast("double"), F.lit(float(floor)))))


def scale_log(df: DataFrame, col: str, out: str = "scaled", floor: float = 0.001,
              r0: float = 0.0, r1: float = 1.0) -> DataFrame:
    """Log-space scale over [floor, max], clamped to the range, so zero lands on the floor."""
    import math

    top = df.agg(F.max(col)).first()[0]
    lo = math.log10(floor)
    hi = math.log10(max(float(top), floor)) if top is not None else None
    return df.withColumn(out, clamped_log(F.col(col), lo, hi, floor, r0, r1))


def clamped_log(x: Column, lo: float, hi, floor: float, r0: float = 0.0, r1: float = 1.0) -> Column:
    """Log-space linear mapping clamped to [min(r0, r1), max(r0, r1)]."""
    if hi is None or hi <= lo:
        return F.when(x.isNotNull(), F.lit(float(r0)))
    mapped = linear(log_floor(x, floor), lo, hi, r0, r1)
    # greatest/least skip nulls, so the clamp is applied to non-null values only.
    clamped = F.least(F.greatest(mapped, F.lit(float(min(r0, r1)))), F.lit(float(max(r0, r1))))
    return F.when(x.isNotNull(), clamped)
