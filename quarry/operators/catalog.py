"""Title catalog: current snapshot, catalog filter, popularity top-k, rating classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import latest_per_key, top_k


def latest_snapshot(fetches: DataFrame, key: str = "id", order_col: str = "fetched_at") -> DataFrame:
    """One current row per title: its most recent fetch, all columns as fetched.

    Input order does not matter; a late-arriving older fetch never wins.
    """
    return latest_per_key(fetches, [key], order_col)


def filter_catalog(titles: DataFrame, min_year: int = 2000, genre: int = 35,
                   exclude_adult: bool = True) -> DataFrame:
    """Titles released in ``min_year`` or later, tagged ``genre``, and not adult.

    A null release date or genre list drops the title; a null adult flag keeps it.
    """
    keep = (F.year("release_date") >= F.lit(min_year)) & F.array_contains("genre_ids", F.lit(genre))
    if exclude_adult:
        keep = keep & ~F.coalesce(F.col("adult"), F.lit(False))
    return titles.where(keep)


def top_popular(titles: DataFrame, k: int = 300) -> DataFrame:
    """The k most popular titles, id ascending on equal popularity, with a position."""
    return top_k(titles, [F.desc("popularity"), F.asc("id")], k)


def label_binary_class(df: DataFrame, col: str = "is_good_rating", zero_value: str = "0",
                       zero_name: str = "bad rating", other_name: str = "good rating",
                       out: str = "rating_class") -> DataFrame:
    """Two classes: the text exactly ``zero_value`` is one, anything else (null too) the other."""
    return df.withColumn(out, F.when(F.col(col) == F.lit(zero_value), F.lit(zero_name))
                         .otherwise(F.lit(other_name)))
