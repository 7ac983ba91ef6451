"""Reading the Parquet tables the jobs run on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "graph_edges", "edge_lines", "ngram_counts", "titles", "similar_pages", "purchases",
    "spell_counts", "city_growth", "gym_scores", "samples",
)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` below ``base_dir`` (one Parquet file or folder per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name``; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` as a streaming source: files arriving later are picked up as new batches.

    A table stored as a folder is watched as a folder; a table stored as one file is
    watched through its parent folder with a file-name filter. The schema is taken from
    the stored rows, as file streams need a declared schema.
    """
    from quarry.session import is_directory

    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))
