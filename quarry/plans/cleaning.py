"""Purchase table cleaning jobs over ``purchases``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cleaning as cl
from quarry.operators.ordering import global_position
from quarry.plans.common import output_folder, save_table
from quarry.sources.tables import read_table

# DuckDB spelling of the lenient number reading: trimmed text that is a decimal number.
_DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_TRIMMED = r"regexp_replace(purchase, '^\s+|\s+$', '', 'g')"
_PURCHASE_VALUE = (f"CASE WHEN regexp_full_match({_TRIMMED}, '{_DECIMAL_RE}') "
                   f"THEN CAST({_TRIMMED} AS DOUBLE) END")


def _int_or_zero(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN 0 "
            f"WHEN regexp_full_match(trim({col}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({col}) AS INTEGER) END")


RECODED_GENDER_SQL = """
SELECT row_id, CAST(CASE WHEN gender = 'M' THEN 0 ELSE 1 END AS INTEGER) AS gender_code FROM purchases
"""

FILLED_CATEGORIES_SQL = f"""
SELECT row_id, {_int_or_zero('product_category_2')} AS product_category_2,
       {_int_or_zero('product_category_3')} AS product_category_3
FROM purchases
"""

REPLACED_AGE_SQL = """
SELECT row_id, CASE WHEN age = '55+' THEN '56-100' ELSE age END AS age FROM purchases
"""

PURCHASE_FLAG_SQL = f"""
SELECT row_id, purchase, CAST({_PURCHASE_VALUE} > 1000 AS INTEGER) AS flag FROM purchases
"""

PURCHASE_VALUE_SQL = f"SELECT row_id, {_PURCHASE_VALUE} AS value FROM purchases"

CLEAN_PURCHASES_SQL = f"""
SELECT row_id, user_id, product_id,
       CAST(CASE WHEN gender = 'M' THEN 0 ELSE 1 END AS INTEGER) AS gender,
       CASE WHEN age = '55+' THEN '56-100' ELSE age END AS age,
       occupation, city_category, stay_years, marital_status, product_category_1,
       {_int_or_zero('product_category_2')} AS product_category_2,
       {_int_or_zero('product_category_3')} AS product_category_3,
       purchase, CAST({_PURCHASE_VALUE} > 1000 AS INTEGER) AS purchase_over_1000
FROM purchases
"""

PRODUCT_COUNTS_SQL = """
SELECT product_id, count(*) AS purchases,
       CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) AS INTEGER) AS position
FROM purchases GROUP BY product_id
"""

PURCHASE_SEGMENTS_SQL = f"""
SELECT CAST(CASE WHEN gender = 'M' THEN 0 ELSE 1 END AS INTEGER) AS gender,
       CASE WHEN age = '55+' THEN '56-100' ELSE age END AS age,
       city_category,
       count(*) AS purchases,
       count({_PURCHASE_VALUE}) AS priced,
       sum({_PURCHASE_VALUE}) AS total_amount,
       avg({_PURCHASE_VALUE}) AS mean_amount
FROM purchases
GROUP BY 1, 2, 3
"""


def _purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "purchases")


def recode_binary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gender as 0 for exactly 'M' and 1 for anything else."""
    return cl.recode_binary(_purchases(spark, base_dir), "gender", "M", "gender_code").select(
        "row_id", "gender_code")


def fill_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product categories 2 and 3 as integers, missing ones as 0."""
    return cl.fill_nulls(_purchases(spark, base_dir),
                         ["product_category_2", "product_category_3"], 0).select(
        "row_id", "product_category_2", "product_category_3")


def replace_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age band '55+' renamed '56-100' by whole-cell match."""
    return cl.replace_value(_purchases(spark, base_dir), "age", "55+", "56-100").select("row_id", "age")


def add_threshold_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag purchases above 1000; unreadable amounts get a null flag."""
    return cl.add_threshold_flag(_purchases(spark, base_dir), "purchase", 1000, "flag").select(
        "row_id", "purchase", "flag")


def coerce_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase amount text read leniently as a number."""
    return cl.coerce_numeric(_purchases(spark, base_dir), "purchase", "value").select("row_id", "value")


def clean_purchases(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The four-step cleaning recipe applied in order; the cleaned table is written."""
    out = output_folder(spark, "clean_purchases", out_dir)
    return save_table(spark, cl.clean_purchases(_purchases(spark, base_dir)), f"{out}/cleaned")


def purchase_facet_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per product, most frequent first, numbered without a single-task window."""
    counts = cl.facet_counts(_purchases(spark, base_dir), "product_id", "purchases")
    ranked = global_position(counts, [F.desc("purchases"), F.asc("product_id")])
    return ranked.select("product_id", "purchases", F.col("position").cast("int"))


def purchase_amount_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and mean cleaned purchase amount per gender code, age band and city category.

    Rows go through the cleaning recipe first (so gender is its 0/1 code and the top age
    band reads '56-100'); the amount is the leniently read purchase text. ``purchases``
    counts every row of the segment and ``priced`` the rows with a readable amount, which
    are the rows the total and mean cover. Negative amounts are kept as written.
    """
    cleaned = cl.coerce_numeric(cl.clean_purchases(_purchases(spark, base_dir)), "purchase", "amount")
    return cleaned.groupBy("gender", "age", "city_category").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count("amount").alias("priced"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("mean_amount"))


PURCHASE_TEXT_COLUMNS = ["product_id", "gender", "age", "occupation", "city_category", "stay_years",
                         "marital_status", "product_category_1", "product_category_2",
                         "product_category_3", "purchase"]


def infer_purchase_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which type each text column of the raw purchase export really holds."""
    return cl.infer_column_types(read_table(spark, base_dir, "purchases"), PURCHASE_TEXT_COLUMNS)
