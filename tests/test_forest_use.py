"""Saved forests on streams, and the worth of single features."""

from __future__ import annotations

from quarry.plans import models
from quarry.session import job_folder
from quarry.streaming.jobs import streaming_forest_scoring


def test_stream_scores_each_test_row_once(spark, small_dir):
    work = job_folder(spark, "test_forest_scoring")
    rows = streaming_forest_scoring(spark, small_dir, work).collect()
    again = streaming_forest_scoring(spark, small_dir, work).collect()
    assert sorted(rows) == sorted(again)
    split = models.train_test_split(spark, small_dir).where("is_test").collect()
    assert sorted(r["row_id"] for r in rows) == sorted(r["row_id"] for r in split)
    ones = sum(r["label"] for r in rows)
    assert sum(r["label"] == r["prediction"] for r in rows) > max(ones, len(rows) - ones)


def test_importance_finds_the_features_that_matter(spark):
    base = job_folder(spark, "test_importance")
    spark.range(2000).selectExpr(
        "id AS row_id", *(f"rand({i}) AS num_{i}" for i in range(9)), "1.5D AS num_9",
        *(f"cast(id % {i + 2} AS string) AS cat_{i}" for i in range(5))).selectExpr(
        "*", "cast(num_3 > 0.5 AS int) AS label").write.parquet(f"{base}/samples.parquet")
    rows = models.feature_importance(spark, base).collect()
    assert [r["position"] for r in rows] == list(range(1, 16))
    assert rows[0]["feature"] == "num_3" and rows[0]["importance"] > 0.3
    assert len({r["baseline"] for r in rows}) == 1 and rows[0]["baseline"] > 0.9
    assert next(r["importance"] for r in rows if r["feature"] == "num_9") == 0
