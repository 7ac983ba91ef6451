"""Spell tally heatmap jobs over ``spell_counts (row_id, spell_type, house, book_1..book_7)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import tallies as tl
from quarry.plans.common import output_folder, save_table
from quarry.sources.tables import read_table
from quarry.sources.text import write_tsv

BOOKS = [f"book_{k}" for k in range(1, 8)]
CHOSEN_HOUSES = ["Emberfall", "Larkspire"]

_CELLS = " UNION ALL ".join(
    f"SELECT row_id, spell_type, house, {k} AS book, book_{k} AS casts FROM spell_counts"
    for k in range(1, 8))

UNPIVOTED_TALLIES_SQL = f"SELECT row_id, spell_type, house, CAST(book AS INTEGER) AS book, casts FROM ({_CELLS})"

SPELL_CODES_SQL = f"""
SELECT row_id, spell_type,
       CAST(list_position({tl.SPELL_TYPES!r}, spell_type) - 1 AS INTEGER) AS code
FROM spell_counts
""".replace('"', "'")

CHOSEN_HOUSES_SQL = """
SELECT row_id, spell_type, house, book_1, book_2, book_3, book_4, book_5, book_6, book_7
FROM spell_counts WHERE house IN ('Emberfall', 'Larkspire')
"""

_NAMED = "house IS NOT NULL AND regexp_replace(house, '^\\s+|\\s+$', '', 'g') <> ''"


def _thresholds_sql(top_sql: str) -> str:
    """Nine anchor-interpolated bounds per house from a query of (house, top)."""
    rows = []
    for k in range(9):
        if k == 0:
            expr = "0.0"
        else:
            h = 2 * (k / 9)
            i = int(h // 1)
            frac = h - i
            expr = f"a[{i + 1}] + {frac!r} * (a[{i + 2}] - a[{i + 1}])"
        rows.append(f"SELECT house, {k} AS k, {expr} AS threshold FROM anchors")
    return f"""
WITH tops AS ({top_sql}),
     anchors AS (SELECT house, list_sort([0.0, 8.0, CAST(top AS DOUBLE)]) AS a FROM tops)
{" UNION ALL ".join(rows)}
"""


HOUSE_THRESHOLDS_SQL = f"""
SELECT house, CAST(k AS INTEGER) AS k, threshold, CAST(floor(threshold + 0.5) AS BIGINT) AS label
FROM ({_thresholds_sql(f"SELECT house, max(casts) AS top FROM ({_CELLS}) WHERE {_NAMED} GROUP BY house")})
"""

CELL_BUCKETS_SQL = f"""
WITH cells AS (SELECT * FROM ({_CELLS}) WHERE {_NAMED}),
     th AS ({_thresholds_sql("SELECT house, max(casts) AS top FROM cells GROUP BY house")})
SELECT c.row_id, CAST(c.book AS INTEGER) AS book, c.casts,
       CASE WHEN c.casts IS NULL THEN NULL
            ELSE CAST((SELECT count(*) FROM th WHERE th.house = c.house AND th.k >= 1
                       AND th.threshold <= c.casts) AS INTEGER) END AS bucket
FROM cells c
"""

HEATMAP_CELLS_SQL = f"""
WITH cells AS (SELECT house, spell_type, book, CAST(sum(casts) AS BIGINT) AS casts
               FROM ({_CELLS}) WHERE {_NAMED} GROUP BY house, spell_type, book),
     th AS ({_thresholds_sql("SELECT house, max(casts) AS top FROM cells GROUP BY house")})
SELECT c.house, c.spell_type, CAST(c.book AS INTEGER) AS book,
       'book_' || CAST(c.book AS VARCHAR) || ':' || c.spell_type AS cell_key, c.casts,
       CASE WHEN c.casts IS NULL THEN NULL
            ELSE CAST((SELECT count(*) FROM th WHERE th.house = c.house AND th.k >= 1
                       AND th.threshold <= c.casts) AS INTEGER) END AS bucket
FROM cells c
"""


def _tallies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "spell_counts")


def _named_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return tl.unpivot_measures(tl.named_groups(_tallies(spark, base_dir), "house"),
                               ["row_id", "spell_type", "house"], BOOKS)


def unpivot_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven rows per tally row, one per book, null cells kept."""
    return tl.unpivot_measures(_tallies(spark, base_dir), ["row_id", "spell_type", "house"], BOOKS)


def encode_ordinal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spell type coded by its place in the alphabetical list of known types."""
    return tl.encode_ordinal(_tallies(spark, base_dir), "spell_type", tl.SPELL_TYPES).select(
        "row_id", "spell_type", "code")


def slice_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tally rows of the chosen houses only."""
    return tl.slice_by_category(_tallies(spark, base_dir), "house", CHOSEN_HOUSES)


def bucket_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine colour-bucket lower bounds per house from the anchors 0, 8 and the largest cell."""
    return tl.bucket_thresholds(_named_cells(spark, base_dir), "house")


def quantile_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Colour bucket 0..8 of every tally cell from its house's thresholds."""
    return tl.quantile_buckets(_named_cells(spark, base_dir), "house").select(
        "row_id", "book", "casts", "bucket")


def spell_heatmap_cells(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Heatmap cells per house, spell type and book, with the threshold legend written beside."""
    out = output_folder(spark, "spell_heatmap_cells", out_dir)
    summed_cells = tl.heatmap_cells(_named_cells(spark, base_dir), "house", "spell_type")
    stored = save_table(spark, summed_cells, f"{out}/cells")
    legend = tl.bucket_thresholds(stored.select("house", "casts"), "house")
    write_tsv(legend.orderBy("house", "k"), f"{out}/legend.tsv")
    return stored


def data_quantile_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate ninths quantiles of each house's tally values."""
    return tl.data_quantile_thresholds(_named_cells(spark, base_dir), "house")
