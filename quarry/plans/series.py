"""City population series jobs over ``city_growth (city_id, city, population_2012, growth)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import series as se
from quarry.sources.tables import read_table

_ENTRIES = """
SELECT city_id, population_2012, CAST(regexp_extract(e.key, '(\\d+)$', 1) AS INTEGER) AS year,
       CAST(e.value AS BIGINT) AS delta
FROM city_growth, LATERAL (SELECT unnest(map_entries(growth)) AS e)
"""

GROWTH_RATES_SQL = f"""
WITH e AS ({_ENTRIES}),
     k AS (SELECT * FROM e WHERE delta IS NOT NULL),
     r AS (SELECT city_id, year, delta,
                  CAST(population_2012 + coalesce(sum(delta) OVER (PARTITION BY city_id ORDER BY year
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS level_before
           FROM k)
SELECT city_id, year, delta, level_before,
       CASE WHEN level_before = 0 THEN NULL
            ELSE CAST(delta AS DOUBLE) / CAST(level_before AS DOUBLE) * 100.0 END AS pct
FROM r
"""

FINAL_LEVEL_SQL = """
SELECT city_id, city,
       CAST(population_2012 + coalesce(list_sum(list_transform(map_values(growth), lambda x: coalesce(x, 0))), 0)
            AS BIGINT) AS final_population
FROM city_growth
"""


def _cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "city_growth")


def city_growth_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city and year: the change, the level before it and the change in percent."""
    return se.growth_rates(_cities(spark, base_dir), "city_id", "population_2012", "growth")


def final_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city's population after all recorded changes."""
    return se.final_level(_cities(spark, base_dir), "population_2012", "growth",
                          "final_population").select("city_id", "city", "final_population")


def collect_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city, parallel arrays of years and changes in year order."""
    return se.collect_series(_cities(spark, base_dir), "city_id", "growth")
