"""Distributed row numbering, latest-row selection and top-k helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_folder, job_folder


def latest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col`` (all columns kept).

    Partial aggregation runs before the shuffle, and each column has its own ``max_by``, so
    columns that the caller does not use are neither read nor shuffled. Rows equal in key
    and ``order_col`` must be copies.
    """
    others = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(*[F.max_by(c, order_col).alias(c) for c in others])
            .select(*df.columns))


def top_k(df: DataFrame, order: list[Column], k: int, position: str = "position") -> DataFrame:
    """The first k rows in ``order`` with a 1-based position column.

    ``orderBy().limit()`` runs as a distributed top-k; the numbering window only sees k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_position(df: DataFrame, order: list[Column], position: str = "position",
                    group: str | None = None) -> DataFrame:
    """Number every row 1.. in ``order`` (within ``group`` when given) without one task.

    The rows are range-partitioned and sorted by the order; each row takes its partition
    id and its offset inside the partition; the counts per partition give each partition's
    starting number. The sorted rows are checkpointed first, so both passes see the same
    partitions. Without a group the counts have one row per partition and are broadcast.
    With a group they grow with the number of groups, so they are stored first and Spark
    chooses the join by their size. Rows with a null group form a group of their own.
    """
    spark = df.sparkSession
    checkpoint_folder(spark)
    full_order = ([F.col(group)] if group else []) + order
    ranked = (df.orderBy(*full_order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id()))
    ranked = ranked.checkpoint(eager=True)
    keys = [F.col("_pid").alias("_part")] + ([F.col(group).alias("_group")] if group else [])
    counts = ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"),
                                       F.min("_seq").alias("_first"))
    w = (Window.partitionBy("_group") if group else Window.partitionBy(F.lit(0))).orderBy("_part")
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_rows").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))).drop("_rows")
    if group:
        path = f"{job_folder(spark, 'positions')}/offsets"
        offsets.write.parquet(path)
        offsets = spark.read.schema(offsets.schema).parquet(path)
        joined = ranked.join(offsets, (F.col("_pid") == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")))
    else:
        joined = ranked.join(F.broadcast(offsets), F.col("_pid") == F.col("_part"))
    return (joined.withColumn(position, (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("long"))
            .select(*df.columns, position))


def total_before(df: DataFrame, order: list[Column], value: str, group: str, out: str) -> DataFrame:
    """Sum of ``value`` over the rows before each one in its ``group``, without one task per group.

    The rows are range-partitioned and sorted, so a large group lies in several tasks: running
    sums are taken inside each, and the totals of the group's earlier partitions are added.
    """
    spark = df.sparkSession
    checkpoint_folder(spark)
    placed = df.orderBy(group, *order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_seq", F.monotonically_increasing_id()).checkpoint(eager=True)
    inside = Window.partitionBy("_pid", group).orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(F.col("_pid").alias("_part"), F.col(group).alias("_group")).agg(F.sum(value).alias("_sum"))
    parts = parts.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    return (placed.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(parts, (F.col("_pid") == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")))
            .withColumn(out, F.col("_inside") + F.col("_before")).select(*df.columns, out))
