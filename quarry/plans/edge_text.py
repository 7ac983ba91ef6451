"""Raw edge text jobs over ``edge_lines (source_file, line_no, line)``."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.common import output_folder, save_table
from quarry.session import write_marker
from quarry.sources import edge_text as et
from quarry.sources.tables import read_table

PARSED_EDGES_SQL = r"""
WITH l AS (SELECT source_file, line_no, regexp_replace(line, '\r$', '') AS t FROM edge_lines),
     f AS (SELECT source_file, line_no, string_split(t, chr(9)) AS p FROM l
           WHERE NOT regexp_full_match(t, '\s*'))
SELECT source_file, line_no, TRY_CAST(p[1] AS INTEGER) AS src, TRY_CAST(p[2] AS INTEGER) AS dst,
       TRY_CAST(p[3] AS INTEGER) AS weight
FROM f
WHERE len(p) = 3
  AND regexp_full_match(p[1], '-?[0-9]+') AND regexp_full_match(p[2], '-?[0-9]+')
  AND regexp_full_match(p[3], '-?[0-9]+')
  AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL
  AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
"""


def parse_edge_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed edges from raw text lines, blank lines skipped, malformed lines quarantined.

    Writes ``edges`` (the good lines), ``quarantine`` (file, line number, raw line and
    reason) and a ``blank_lines`` count; returns the stored edges.
    """
    out = output_folder(spark, "parse_edge_lines", out_dir)
    classified = et.classify_edge_lines(read_table(spark, base_dir, "edge_lines")).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        edges = save_table(spark, et.good_edges(classified), f"{out}/edges")
        et.quarantined_lines(classified).write.parquet(f"{out}/quarantine")
        blanks = classified.where(F.col("status") == et.STATUS_BLANK).count()
        write_marker(spark, f"{out}/blank_lines", str(blanks))
    finally:
        classified.unpersist()
    return edges
