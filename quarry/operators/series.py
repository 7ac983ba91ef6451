"""Yearly series held inside a record: ``(key, base, deltas: map<'year_YYYY', delta>)``.

All of an entity's years sit in one row, so running levels, growth rates and series
arrays are computed with higher-order functions on that row: no shuffle, no window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _year_entries(deltas: Column, keep_null: bool) -> Column:
    """Sorted array of ``struct(year, delta)`` from the map keys ``year_YYYY``."""
    entries = F.transform(F.map_entries(deltas), lambda e: F.struct(
        F.regexp_extract(e["key"], r"(\d+)$", 1).cast("int").alias("year"),
        e["value"].cast("long").alias("delta")))
    if not keep_null:
        entries = F.filter(entries, lambda e: e["delta"].isNotNull())
    return F.array_sort(entries)


def growth_rates(df: DataFrame, key: str, base: str, deltas: str) -> DataFrame:
    """``(key, year, delta, level_before, pct)`` per entity and year with a non-null delta.

    ``level_before`` is the base plus the deltas of earlier years; ``pct`` is the delta as
    a percentage of it (null for a null base or a zero level).
    """
    entries = _year_entries(F.col(deltas), keep_null=False)
    staged = df.select(key, F.col(base).cast("long").alias("_base"), entries.alias("_e"))
    running = F.transform(F.col("_e"), lambda e, i: F.struct(
        e["year"].alias("year"), e["delta"].alias("delta"),
        (F.col("_base") + F.aggregate(F.slice(F.col("_e"), 1, i), F.lit(0).cast("long"),
                                      lambda acc, x: acc + x["delta"])).alias("level_before")))
    return (staged.select(key, F.inline(running))
            .withColumn("pct", F.try_divide(F.col("delta").cast("double"),
                                            F.col("level_before").cast("double")) * F.lit(100.0)))


def final_level(df: DataFrame, base: str, deltas: str, out: str = "final_level") -> DataFrame:
    """Base plus every non-null delta in the map (an empty map leaves the base)."""
    total = F.aggregate(F.map_values(F.col(deltas)), F.lit(0).cast("long"),
                        lambda acc, x: acc + F.coalesce(x.cast("long"), F.lit(0).cast("long")))
    return df.withColumn(out, F.col(base).cast("long") + total)


def collect_series(df: DataFrame, key: str, deltas: str) -> DataFrame:
    """``(key, years, deltas)``: parallel arrays in year order, null deltas kept."""
    entries = _year_entries(F.col(deltas), keep_null=True)
    return df.select(key, entries.alias("_e")).select(
        key,
        F.transform("_e", lambda e: e["year"]).alias("years"),
        F.transform("_e", lambda e: e["delta"]).alias("deltas"))
