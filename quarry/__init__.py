"""quarry: batch and streaming analytics jobs written on Spark's DataFrame API.

The package is a set of plain functions that take and return DataFrames:

* ``quarry.sources``   - readers and writers (Parquet tables, tab-separated and CSV text,
  raw edge text, fixed-width binary records).
* ``quarry.functions`` - Column-level helpers (portable hashing, lenient number parsing,
  entropy).
* ``quarry.operators`` - the analytics themselves: graph degrees and PageRank, n-gram
  ratios, title catalog and related-title graph, table cleaning, chart preparation,
  entropy trees and forests, and MLlib model selection.
* ``quarry.plans``     - ready-made jobs of ``(spark, base_dir)`` that read the named
  tables under ``base_dir`` and return the result DataFrame, plus DuckDB SQL that states
  the same result where SQL can.
* ``quarry.streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
