"""Bigram jobs over ``ngram_counts``: support filter, occurrences per book, top 15."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ngrams as ng
from quarry.operators.ngrams import (bigram_ratios, filter_min_support, ratio_change,
                                     top_k_by_ratio, yearly_bigram_ratios)
from quarry.plans.common import output_folder, save_table
from quarry.sources.tables import read_table
from quarry.sources.text import write_tsv

MIN_OCCURRENCES = 300
MIN_BOOKS = 12
TOP_K = 15

SUPPORTED_BIGRAM_ROWS_SQL = """
SELECT bigram, year, occurrences, books
FROM ngram_counts
WHERE occurrences >= 300 AND books >= 12
"""

BIGRAM_RATIOS_SQL = """
SELECT bigram,
       CAST(sum(occurrences) AS BIGINT) AS occurrences,
       CAST(sum(books) AS BIGINT) AS books,
       CAST(sum(occurrences) AS DOUBLE) / CAST(sum(books) AS DOUBLE) AS ratio
FROM ngram_counts
WHERE occurrences >= 300 AND books >= 12
GROUP BY bigram
"""

YEARLY_BIGRAM_RATIOS_SQL = """
SELECT bigram, year,
       CAST(sum(occurrences) AS BIGINT) AS occurrences,
       CAST(sum(books) AS BIGINT) AS books,
       CAST(sum(occurrences) AS DOUBLE) / CAST(sum(books) AS DOUBLE) AS ratio
FROM ngram_counts
WHERE occurrences >= 300 AND books >= 12 AND year IS NOT NULL
GROUP BY bigram, year
"""

BIGRAM_RATIO_CHANGE_SQL = f"""
WITH y AS ({YEARLY_BIGRAM_RATIOS_SQL})
SELECT bigram, count(*) AS years, min(year) AS first_year, max(year) AS last_year,
       arg_min(ratio, year) AS first_ratio, arg_max(ratio, year) AS last_ratio,
       arg_max(ratio, year) - arg_min(ratio, year) AS change
FROM y GROUP BY bigram
"""

TOP_BIGRAM_RATIOS_SQL = """
WITH r AS (
  SELECT bigram, CAST(sum(occurrences) AS DOUBLE) / CAST(sum(books) AS DOUBLE) AS ratio
  FROM ngram_counts
  WHERE occurrences >= 300 AND books >= 12
  GROUP BY bigram
)
SELECT bigram, ratio,
       CAST(row_number() OVER (ORDER BY ratio DESC, bigram ASC) AS INTEGER) AS position
FROM r
ORDER BY ratio DESC, bigram ASC
LIMIT 15
"""


def supported_bigram_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count rows meeting the inclusive minimums (occurrences >= 300, books >= 12)."""
    return filter_min_support(read_table(spark, base_dir, "ngram_counts"),
                              MIN_OCCURRENCES, MIN_BOOKS)


def bigram_yearly_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences per book per bigram and year over well-supported rows.

    Shows how a phrase's ratio moves from year to year; summed over years it gives the
    all-years ratio of ``bigram_ratio_all``.
    """
    return yearly_bigram_ratios(read_table(spark, base_dir, "ngram_counts"), MIN_OCCURRENCES, MIN_BOOKS)


def bigram_ratio_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each bigram's occurrences per book moved from its first to its last supported year.

    Built on ``bigram_yearly_ratio``: per bigram, the number of supported years, the first
    and last of them, the ratio in each and the change (last minus first), for finding
    phrases that rose or fell in use.
    """
    return ratio_change(bigram_yearly_ratio(spark, base_dir))


def bigram_ratio_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences per book for every bigram with at least one well-supported row."""
    return bigram_ratios(read_table(spark, base_dir, "ngram_counts"), MIN_OCCURRENCES, MIN_BOOKS)


def bigram_top_ratio(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 15 bigrams with the highest occurrences per book, also written as TSV.

    The listing (bigram, ratio in position order, no header) goes to ``<out>/top.tsv``.
    """
    out = output_folder(spark, "bigram_top_ratio", out_dir)
    top = top_k_by_ratio(bigram_ratio_all(spark, base_dir), "bigram", TOP_K)
    stored = save_table(spark, top, f"{out}/table")
    write_tsv(stored.orderBy("position").select("bigram", "ratio"), f"{out}/top.tsv",
              single_file=True)
    return stored


def top_ratio_listing(spark: SparkSession, out_dir: str) -> list[tuple[str, float]]:
    """Read back a written top listing as ``(bigram, ratio)`` pairs in file order."""
    lines = spark.read.text(f"{out_dir}/top.tsv").select(F.split("value", "\t").alias("f"))
    return [(r.f[0], float(r.f[1])) for r in lines.collect()]


NEXT_WORD_PROBABILITIES_SQL = """
WITH p AS (SELECT split_part(bigram, ' ', 1) AS word, split_part(bigram, ' ', 2) AS next_word,
                  CAST(sum(occurrences) AS BIGINT) AS occurrences
           FROM ngram_counts
           WHERE occurrences > 0 AND len(string_split(bigram, ' ')) = 2
             AND bigram NOT LIKE ' %' AND bigram NOT LIKE '% '
           GROUP BY ALL)
SELECT word, next_word, occurrences, occurrences / sum(occurrences) OVER (PARTITION BY word) AS probability,
       CAST(row_number() OVER (PARTITION BY word ORDER BY occurrences DESC, next_word) AS INTEGER) AS position
FROM p
"""


def next_word_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each word follows another, as a text-completion table."""
    return ng.next_word_probabilities(read_table(spark, base_dir, "ngram_counts"))
