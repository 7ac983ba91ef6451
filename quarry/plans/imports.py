"""Exports of stored tables as text files, and their import back into typed tables.

Each job writes its table in the form in which such data is exchanged, then loads it from
those files alone, so it shows that nothing is lost on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructType

from quarry.operators.cleaning import type_columns
from quarry.operators.related import flatten_counted_pages
from quarry.plans.catalog import LATEST_TITLES_SQL, latest_title_snapshot
from quarry.plans.cleaning import PURCHASE_TEXT_COLUMNS
from quarry.plans.common import output_folder, save_table
from quarry.sources.result_pages import read_result_pages
from quarry.sources.tables import read_table
from quarry.sources.text import (object_text, read_csv, read_nested_records, read_tsv, write_csv,
                                 write_tsv)

EDGE_FILE = "src long NOT NULL, dst long NOT NULL, weight int"
NGRAM_FILE = "bigram string, year int, occurrences int, books int"
TITLE_FILE = "id long, title string"
TRAINING_FILE = ", ".join([
    "row_id long", *(f"num_{i} double" for i in range(10)), *(f"cat_{i} string" for i in range(5)), "label int"])
CITY_RECORD = (StructType().add("city_id", LongType()).add("city", StringType())
               .add("population_2012", LongType()).add("growth", MapType(StringType(), LongType())))

EDGE_FILE_SQL = "SELECT src, dst, weight FROM graph_edges"

NGRAM_FILE_SQL = r"""
SELECT bigram, year, occurrences, books FROM ngram_counts
WHERE NOT regexp_matches(bigram, '[\t\r\n]')
"""

TITLE_FILE_SQL = f"SELECT id, title FROM ({LATEST_TITLES_SQL})"

TRAINING_FILE_SQL = f"""
SELECT row_id, {", ".join(f"num_{i}" for i in range(10))}, {", ".join(f"cat_{i}" for i in range(5))}, label
FROM samples
"""

CITY_RECORDS_SQL = """
SELECT city_id, city, population_2012, e.key AS period, e.value AS delta
FROM (SELECT *, unnest(CASE WHEN cardinality(growth) > 0 THEN map_entries(growth) ELSE [NULL] END) AS e
      FROM city_growth)
"""

_NUMBER = "[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?"

TYPED_PURCHASES_SQL = f"""
WITH cells AS ({" UNION ALL ".join(f"SELECT row_id, '{c}' AS column_name, {c} AS v FROM purchases" for c in PURCHASE_TEXT_COLUMNS)}),
     trimmed AS (SELECT *, nullif(trim(v, E' \\t\\r\\n'), '') AS t FROM cells),
     types AS (SELECT column_name,
                      CASE WHEN count(t) = 0 OR bool_or(NOT regexp_full_match(t, '{_NUMBER}')) THEN 'string'
                           WHEN bool_or(NOT regexp_full_match(t, '[+-]?[0-9]+') OR (t IS NOT NULL AND try_cast(t AS BIGINT) IS NULL)) THEN 'double'
                           ELSE 'integer' END AS inferred_type
               FROM trimmed GROUP BY column_name)
SELECT row_id, column_name, inferred_type,
       CASE inferred_type WHEN 'integer' THEN try_cast(t AS BIGINT) END AS whole_value,
       CASE inferred_type WHEN 'double' THEN try_cast(t AS DOUBLE) END AS double_value,
       CASE inferred_type WHEN 'string' THEN v END AS text_value
FROM trimmed JOIN types USING (column_name)
"""


def _in_files(df: DataFrame) -> DataFrame:
    """The rows dealt evenly to as many files as the session has shuffle partitions."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def import_edge_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Edges exported as tab-separated files and loaded strictly: a malformed line stops the job."""
    out = output_folder(spark, "import_edge_files", out_dir)
    write_tsv(_in_files(read_table(spark, base_dir, "graph_edges").select("src", "dst", "weight")), f"{out}/edges")
    return read_tsv(spark, f"{out}/edges", EDGE_FILE)


def import_ngram_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bigram counts exported as tab-separated files and loaded leniently.

    Bigrams that are null or hold a tab or line break do not fit the format; their rows go
    to the table ``rejected`` in the output folder.
    """
    out = output_folder(spark, "import_ngram_files", out_dir)
    rows = read_table(spark, base_dir, "ngram_counts").select("bigram", "year", "occurrences", "books")
    fits = F.coalesce(~F.col("bigram").rlike(r"[\t\r\n]"), F.lit(False))
    rows.where(~fits).write.parquet(f"{out}/rejected")
    write_tsv(_in_files(rows.where(fits)), f"{out}/counts")
    return read_tsv(spark, f"{out}/counts", NGRAM_FILE, strict=False)


def import_title_list(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current titles exported as a comma-separated list and loaded with every title intact."""
    out = output_folder(spark, "import_title_list", out_dir)
    write_csv(_in_files(latest_title_snapshot(spark, base_dir).select("id", "title")), f"{out}/titles")
    return read_csv(spark, f"{out}/titles", TITLE_FILE)


def import_training_file(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training rows exported with a header line and loaded with the declared number columns."""
    out = output_folder(spark, "import_training_file", out_dir)
    names = [field.split()[0] for field in TRAINING_FILE.split(", ")]
    rows = read_table(spark, base_dir, "samples").select(*(F.col(n).cast("string").alias(n) for n in names))
    write_csv(_in_files(rows), f"{out}/samples", header=True)
    return read_csv(spark, f"{out}/samples", TRAINING_FILE, header=True)


def import_city_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cities exported as object literals, one a line, and loaded as one row per yearly change."""
    out = output_folder(spark, "import_city_records", out_dir)

    def or_null(value: Column) -> Column:
        return F.coalesce(value.cast("string"), F.lit("null"))

    def member(entry: Column) -> Column:
        key = F.when(entry["key"].rlike(r"^[A-Za-z_]\w*\z"), entry["key"]).otherwise(object_text(entry["key"]))
        return F.concat(key, F.lit(":"), or_null(entry["value"]))

    growth = F.concat(F.lit("{"), F.array_join(F.transform(F.map_entries("growth"), member), ", "), F.lit("}"))
    record = F.concat(
        F.lit("{city_id: "), or_null(F.col("city_id")), F.lit(", city: "), or_null(object_text(F.col("city"))),
        F.lit(", population_2012: "), or_null(F.col("population_2012")), F.lit(", growth: "), or_null(growth),
        F.lit("},"))
    _in_files(read_table(spark, base_dir, "city_growth")).select(record.alias("value")).write.text(f"{out}/cities")
    cities = read_nested_records(spark, f"{out}/cities", CITY_RECORD, strict=True)
    return cities.select("city_id", "city", "population_2012", F.explode_outer("growth").alias("period", "delta"))


def import_inferred_purchases(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The purchase export written as comma-separated files and loaded without a given schema.

    The types are found from the cells of all files together. The typed table is kept as
    ``purchases`` in the output folder; the result lists its cells, each in the field of its
    column's type.
    """
    out = output_folder(spark, "import_inferred_purchases", out_dir)
    exported = read_table(spark, base_dir, "purchases")
    write_csv(_in_files(exported.select(*(F.col(c).cast("string").alias(c) for c in exported.columns))), f"{out}/files", header=True)
    texts = read_csv(spark, f"{out}/files", header=True)
    typed, types = type_columns(texts, PURCHASE_TEXT_COLUMNS)
    typed = save_table(spark, typed.withColumns({c: F.col(c).cast("long") for c in ("row_id", "user_id")}), f"{out}/purchases")

    def cell(column: str) -> Column:
        fields = {"integer": ("whole_value", "long"), "double": ("double_value", "double"), "string": ("text_value", "string")}
        return F.struct(F.lit(column).alias("column_name"), F.lit(types[column]).alias("inferred_type"), *(
            (F.col(column) if types[column] == kind else F.lit(None)).cast(type_name).alias(name)
            for kind, (name, type_name) in fields.items()))

    return typed.select("row_id", F.inline(F.array(*map(cell, PURCHASE_TEXT_COLUMNS))))


def load_result_pages(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """One row per similar title from stored JSON result pages; of repeated fetches the latest counts."""
    return flatten_counted_pages(read_result_pages(spark, path, quarantine)).select(
        "source_id", "page", "total_results", "position", "id", "original_title")
