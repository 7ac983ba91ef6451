"""Incremental versions of the batch jobs, as restartable Structured Streaming queries.

Each job reads its table as a file stream, keeps the stream checkpoint under its work
folder, and processes whatever is available, then stops (``availableNow``); started
again with the same work folder it continues after the last committed batch, so no row
is counted twice or lost. Files added to the input between runs become new batches.
The result after any run equals the batch job over every row seen so far.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import models as md
from quarry.operators.catalog import latest_snapshot
from quarry.plans.catalog import LATEST_TITLES_SQL
from quarry.plans.cleaning import CLEAN_PURCHASES_SQL
from quarry.operators.cleaning import clean_purchases
from quarry.operators.ngrams import filter_min_support, top_k_by_ratio
from quarry.plans.models import NUMERIC, SPLIT_SEED, TEST_SHARE, fit_stored_forest
from quarry.session import job_folder, path_exists, read_marker, write_marker
from quarry.sources import edge_text as et
from quarry.sources.tables import read_table, read_table_stream
from quarry.streaming.sinks import KeyedTable, VersionedTable, run_to_end

CLEANED_PURCHASE_STREAM_SQL = (
    "SELECT row_id, gender, age, product_category_2, product_category_3, purchase_over_1000 "
    f"FROM ({CLEAN_PURCHASES_SQL})")

TITLE_CATALOG_SQL = f"SELECT id, title, popularity, vote_count, fetched_at FROM ({LATEST_TITLES_SQL})"


def _work(spark: SparkSession, job: str, work_dir: str | None) -> str:
    """The given work folder, with which a rerun resumes, or a new one."""
    return work_dir.rstrip("/") if work_dir else job_folder(spark, job)


def streaming_bigram_top_ratio(spark: SparkSession, base_dir: str,
                               work_dir: str | None = None) -> DataFrame:
    """Top-15 occurrences-per-book list kept current as count files arrive.

    Per-bigram running sums live in the stream's state store; after each batch the top
    15 of the updated sums are written as a new version of the listing.
    """
    work = _work(spark, "streaming_bigram_top_ratio", work_dir)
    rows = read_table_stream(spark, base_dir, "ngram_counts")
    sums = (filter_min_support(rows).groupBy("bigram")
            .agg(F.sum("occurrences").cast("long").alias("occurrences"),
                 F.sum("books").cast("long").alias("books")))
    listing = VersionedTable(spark, f"{work}/top")

    def publish(batch: DataFrame, batch_id: int) -> None:
        ratios = batch.withColumn("ratio", F.try_divide(F.col("occurrences").cast("double"),
                                                        F.col("books").cast("double")))
        listing.write(top_k_by_ratio(ratios, "bigram", 15), batch_id)

    run_to_end(sums.writeStream.outputMode("complete").foreachBatch(publish), f"{work}/checkpoint")
    top = listing.read()
    if top is None:
        return spark.createDataFrame([], "bigram string, ratio double, position int")
    return top


def streaming_degree_upsert(spark: SparkSession, base_dir: str,
                            work_dir: str | None = None) -> DataFrame:
    """Per-node degree table upserted from each batch of arriving edges.

    The stream's aggregation state holds the running in- and out-degree per node; in
    update mode each batch carries the new totals of the nodes it touched, which replace
    those nodes' rows in the table.
    """
    work = _work(spark, "streaming_degree_upsert", work_dir)
    edges = read_table_stream(spark, base_dir, "graph_edges")
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("node"), F.lit(0).alias("in_end"), F.lit(1).alias("out_end")),
        F.struct(F.col("dst").alias("node"), F.lit(1).alias("in_end"), F.lit(0).alias("out_end")))))
    totals = ends.groupBy("node").agg(F.sum("in_end").cast("long").alias("in_degree"),
                                      F.sum("out_end").cast("long").alias("out_degree"))
    table = KeyedTable(spark, f"{work}/degrees", "node")

    def merge(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
        updated = batch.withColumn("total", F.col("in_degree") + F.col("out_degree"))
        if previous is None:
            return updated
        return previous.join(updated.select("node"), "node", "left_anti").unionByName(updated)

    run_to_end(totals.writeStream.outputMode("update").foreachBatch(table.upsert(merge)),
               f"{work}/checkpoint")
    result = table.read()
    if result is None:
        return spark.createDataFrame([], "node long, in_degree long, out_degree long, total long")
    return result.select("node", "in_degree", "out_degree", "total")


def streaming_edge_ingest(spark: SparkSession, base_dir: str,
                          work_dir: str | None = None) -> DataFrame:
    """Raw edge text parsed as it arrives: good edges appended, bad lines quarantined.

    Each batch writes its edges and quarantined lines under its own batch id, so a
    replayed batch replaces its own output instead of adding to it.
    """
    work = _work(spark, "streaming_edge_ingest", work_dir)
    lines = read_table_stream(spark, base_dir, "edge_lines")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        classified = et.classify_edge_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            et.good_edges(classified).write.mode("overwrite").parquet(
                f"{work}/edges/batch_id={batch_id}")
            et.quarantined_lines(classified).write.mode("overwrite").parquet(
                f"{work}/quarantine/batch_id={batch_id}")
        finally:
            classified.unpersist()

    run_to_end(lines.writeStream.foreachBatch(ingest), f"{work}/checkpoint")
    if not path_exists(spark, f"{work}/edges"):
        return spark.createDataFrame(
            [], "source_file string, line_no long, src int, dst int, weight int")
    return spark.read.parquet(f"{work}/edges").select("source_file", "line_no", "src", "dst", "weight")


def streaming_purchase_cleaning(spark: SparkSession, base_dir: str,
                                work_dir: str | None = None) -> DataFrame:
    """Purchase rows cleaned as they arrive and appended to the cleaned table.

    The file sink records each batch's files in its own log, so readers see every
    committed row exactly once even after a restart.
    """
    work = _work(spark, "streaming_purchase_cleaning", work_dir)
    cleaned = clean_purchases(read_table_stream(spark, base_dir, "purchases")).select(
        "row_id", "gender", "age", "product_category_2", "product_category_3", "purchase_over_1000")
    run_to_end(cleaned.writeStream.format("parquet").option("path", f"{work}/cleaned"),
               f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/cleaned")


def streaming_title_catalog(spark: SparkSession, base_dir: str,
                            work_dir: str | None = None) -> DataFrame:
    """Title fetches merged into a catalog keyed by id, the newest fetch winning.

    A late-arriving older fetch never replaces a newer row, whatever the batch order.
    """
    work = _work(spark, "streaming_title_catalog", work_dir)
    fetches = read_table_stream(spark, base_dir, "titles")
    table = KeyedTable(spark, f"{work}/catalog", "id")

    def merge(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
        rows = batch if previous is None else previous.unionByName(batch)
        return latest_snapshot(rows)

    run_to_end(fetches.writeStream.foreachBatch(table.upsert(merge)), f"{work}/checkpoint")
    result = table.read()
    if result is None:
        return spark.createDataFrame(
            [], "id long, title string, popularity double, vote_count int, fetched_at timestamp")
    return result.select("id", "title", "popularity", "vote_count", "fetched_at")


def streaming_forest_scoring(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Test rows labelled as they arrive by a random forest that was trained and saved once.

    A marker names the saved model, so a restart scores with the same one; the file sink's
    log makes every row appear exactly once.
    """
    work = _work(spark, "streaming_forest_scoring", work_dir)
    saved = read_marker(spark, f"{work}/model")
    if saved is None:
        saved = f"{work}/models/{uuid.uuid4().hex}"
        fit_stored_forest(read_table(spark, base_dir, "samples"), saved)
        write_marker(spark, f"{work}/model", saved)
    rows = md.train_test_split(read_table_stream(spark, base_dir, "samples"), TEST_SHARE, SPLIT_SEED)
    scored = RandomForestClassificationModel.load(saved).transform(md.assemble(rows.where("is_test"), NUMERIC)).select(
        "row_id", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"))
    run_to_end(scored.writeStream.format("parquet").option("path", f"{work}/scored"), f"{work}/checkpoint")
    return spark.read.schema(scored.schema).parquet(f"{work}/scored")
