"""Helpers shared by the ready-made jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import job_folder


def output_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Where a job writes its outputs: ``out_dir`` when given, else a fresh folder."""
    return out_dir.rstrip("/") if out_dir else job_folder(spark, job)


def save_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back.

    Later text outputs and the caller read the stored rows, so the plan that produced them
    runs once, and the lineage is cut at a file every executor can read.
    """
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
