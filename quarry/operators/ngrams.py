"""Occurrences-per-book statistics of bigram count rows ``(bigram, year, occurrences, books)``.

The support filter runs per row and before grouping, so it reaches the Parquet scan as
pushed filters; the ratio is a ratio of exact sums (not a mean of per-row ratios), and the
grouping is by the exact bigram text: case, spacing and Unicode form all matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import global_position


def filter_min_support(df: DataFrame, min_occurrences: int = 300, min_books: int = 12) -> DataFrame:
    """Rows meeting both inclusive minimums; a null in either column drops the row."""
    return df.where((F.col("occurrences") >= F.lit(min_occurrences))
                    & (F.col("books") >= F.lit(min_books)))


def ratio_of_sums(df: DataFrame, key: str | Sequence[str], num: str, den: str,
                  num_name: str | None = None, den_name: str | None = None) -> DataFrame:
    """``(key..., sum(num), sum(den), ratio)`` with the ratio of the sums as a double.

    ``key`` is one column or several. Sums are exact 64-bit integers; a zero denominator
    gives a null ratio.
    """
    num_name = num_name or num
    den_name = den_name or den
    keys = [key] if isinstance(key, str) else list(key)
    return (df.groupBy(*keys)
            .agg(F.sum(num).cast("long").alias(num_name), F.sum(den).cast("long").alias(den_name))
            .withColumn("ratio", F.try_divide(F.col(num_name).cast("double"),
                                              F.col(den_name).cast("double"))))


def bigram_ratios(df: DataFrame, min_occurrences: int = 300, min_books: int = 12) -> DataFrame:
    """``(bigram, occurrences, books, ratio)`` over rows passing the support filter."""
    return ratio_of_sums(filter_min_support(df, min_occurrences, min_books),
                         "bigram", "occurrences", "books")


def yearly_bigram_ratios(df: DataFrame, min_occurrences: int = 300, min_books: int = 12) -> DataFrame:
    """``(bigram, year, occurrences, books, ratio)`` per bigram and year over supported rows.

    A row with a null year passes the support filter but has no year to count under, so
    it drops out here. The aggregate is partial per task, so a bigram holding a large share
    of all rows still reaches the shuffle as one row per task and year.
    """
    supported = filter_min_support(df, min_occurrences, min_books).where(F.col("year").isNotNull())
    return ratio_of_sums(supported, ["bigram", "year"], "occurrences", "books")


def ratio_change(yearly: DataFrame, key: str = "bigram") -> DataFrame:
    """Per key, the ratio in its first and last year and the change between them.

    ``yearly`` holds ``(key, year, ..., ratio)`` with one row per key and year. One
    aggregate with ``min_by`` / ``max_by``: partial per task, no window and no sort.
    Keys seen in a single year have equal first and last years and a change of 0.
    """
    return (yearly.groupBy(key)
            .agg(F.count(F.lit(1)).alias("years"),
                 F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 F.min_by("ratio", "year").alias("first_ratio"),
                 F.max_by("ratio", "year").alias("last_ratio"))
            .withColumn("change", F.col("last_ratio") - F.col("first_ratio")))


def top_k_by_ratio(ratios: DataFrame, key: str = "bigram", k: int = 15) -> DataFrame:
    """``(key, ratio, position)``: the k highest ratios, ties by key in code-point order.

    ``orderBy(...).limit(k)`` is planned as a distributed top-k (each task keeps k rows);
    positions are numbered on those k rows only.
    """
    order = [F.desc("ratio"), F.asc(key)]
    top = ratios.orderBy(*order).limit(k)
    return top.select(key, "ratio",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"))


def next_word_probabilities(counts: DataFrame) -> DataFrame:
    """``(word, next_word, occurrences, probability, position)`` from bigram counts.

    Uses rows with a positive count whose bigram is two non-empty words around one space.
    Positions come from a distributed numbering, so a very common word's followers are not
    sorted in one task.
    """
    words = F.split("bigram", " ", -1)
    pairs = (counts.where((F.col("occurrences") > 0) & F.col("bigram").rlike("^[^ ]+ [^ ]+\\z"))
             .groupBy(words[0].alias("word"), words[1].alias("next_word"))
             .agg(F.sum("occurrences").alias("occurrences")))
    placed = global_position(pairs, [F.desc("occurrences"), F.asc("next_word")], group="word")
    totals = placed.groupBy("word").agg(F.sum("occurrences").alias("total"))
    return placed.join(totals, "word").select(
        "word", "next_word", "occurrences", (F.col("occurrences") / F.col("total")).alias("probability"),
        F.col("position").cast("int").alias("position"))
