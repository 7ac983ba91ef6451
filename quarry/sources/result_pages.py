"""Result pages as JSON text: one document a line, as a crawler stores them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE = ("source_id long, page int, total_results int, results array<struct<id: long, original_title: string>>, "
        "fetched_at timestamp, broken string")
# The default format of JSON text keeps milliseconds only.
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def page_document(*columns: str) -> Column:
    """The given columns of a row as one JSON document."""
    return F.to_json(F.struct(*columns), _TIMES)


def read_result_pages(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """``(source_id, page, total_results, results, fetched_at)`` of every readable document.

    Documents that are not valid JSON, do not fit the page format or have no list of results,
    such as error replies, are written to the new table ``quarantine`` with their raw text
    (column value) and do not stop the load. Blank lines are skipped.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken"} | _TIMES
    lines = spark.read.text(path).where(F.trim("value") != "")
    pages = lines.select("value", F.from_json("value", PAGE, options).alias("p"))
    usable = F.coalesce(F.col("p.broken").isNull() & F.col("p.results").isNotNull(), F.lit(False))
    pages.where(~usable).select("value").write.parquet(quarantine)
    return pages.where(usable).select("p.*").drop("broken")
