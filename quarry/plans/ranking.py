"""Gymnastics results jobs over ``gym_scores``: apparatus and all-around ranks, above-mean flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ranking as rk
from quarry.sources.tables import read_table

RESULT_KEY = ["meet_id", "athlete_id", "apparatus"]

# The six apparatus of men's artistic gymnastics, in competition order.
APPARATUS = ["floor", "pommel_horse", "rings", "vault", "parallel_bars", "high_bar"]

_DEDUPED = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY meet_id, athlete_id, apparatus) AS rn
               FROM gym_scores) WHERE rn = 1
"""

APPARATUS_RANK_SQL = f"""
SELECT meet_id, apparatus, athlete_id, total_score,
       CASE WHEN total_score IS NULL THEN NULL
            ELSE CAST(rank() OVER (PARTITION BY meet_id, apparatus ORDER BY total_score DESC NULLS LAST)
                      AS INTEGER) END AS rank
FROM ({_DEDUPED})
"""

OVERALL_RANK_SQL = f"""
WITH s AS (SELECT meet_id, athlete_id, sum(total_score) AS all_around FROM ({_DEDUPED})
           GROUP BY meet_id, athlete_id)
SELECT meet_id, athlete_id, all_around,
       CASE WHEN all_around IS NULL THEN NULL
            ELSE CAST(rank() OVER (PARTITION BY meet_id ORDER BY round(all_around, 3) DESC NULLS LAST)
                      AS INTEGER) END AS rank
FROM s
"""

ABOVE_MEAN_SQL = f"""
WITH d AS ({_DEDUPED})
SELECT meet_id, athlete_id, apparatus, total_score,
       total_score > (SELECT avg(total_score) FROM d) AS above
FROM d
"""

MEDAL_TABLE_SQL = f"""
WITH r AS (
  SELECT nationality,
         CASE WHEN total_score IS NULL THEN NULL
              ELSE rank() OVER (PARTITION BY meet_id, apparatus ORDER BY total_score DESC NULLS LAST)
         END AS rank
  FROM ({_DEDUPED}))
SELECT nationality,
       count(*) FILTER (WHERE rank = 1) AS gold,
       count(*) FILTER (WHERE rank = 2) AS silver,
       count(*) FILTER (WHERE rank = 3) AS bronze,
       count(*) AS medals
FROM r
WHERE rank <= 3
GROUP BY nationality
"""

MEET_LEADERBOARD_SQL = f"""
WITH s AS (
  SELECT meet_id, athlete_id, sum(total_score) AS all_around,
         {", ".join(f"sum(total_score) FILTER (WHERE apparatus = '{a}') AS {a}" for a in APPARATUS)}
  FROM ({_DEDUPED}) GROUP BY meet_id, athlete_id),
r AS (
  SELECT *, CASE WHEN all_around IS NULL THEN NULL
                 ELSE CAST(rank() OVER (PARTITION BY meet_id ORDER BY round(all_around, 3) DESC NULLS LAST)
                           AS INTEGER) END AS rank
  FROM s)
SELECT meet_id, rank, athlete_id, all_around, {", ".join(APPARATUS)} FROM r WHERE rank <= 3
"""


def _results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apparatus results with repeated (meet, athlete, apparatus) rows collapsed."""
    return read_table(spark, base_dir, "gym_scores").dropDuplicates(RESULT_KEY)


def apparatus_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank within each meet's apparatus by total score, ties sharing a rank."""
    ranked = rk.rank_within(_results(spark, base_dir), ["meet_id", "apparatus"], "total_score")
    return ranked.select("meet_id", "apparatus", "athlete_id", "total_score", "rank")


def overall_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank within a meet by the sum of apparatus totals, compared at 3 decimals."""
    sums = rk.summed_score(_results(spark, base_dir), ["meet_id", "athlete_id"], "total_score",
                           "all_around")
    return rk.rank_within(sums, ["meet_id"], "all_around",
                          rank_on=F.round("all_around", 3)).select(
        "meet_id", "athlete_id", "all_around", "rank")


def flag_above_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each apparatus result is strictly above the overall mean total."""
    return rk.flag_above_mean(_results(spark, base_dir), "total_score").select(
        "meet_id", "athlete_id", "apparatus", "total_score", "above")


def apparatus_medal_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold, silver and bronze apparatus places per nationality over all meets.

    A place is the competition rank within a meet's apparatus, so tied athletes share a
    medal and the next place is skipped (two golds leave no silver). Nationalities with no
    medal are left out. Ranks come from a window per (meet, apparatus), about two dozen
    rows each; the count per nationality is a partial aggregate.
    """
    results = _results(spark, base_dir)
    ranked = rk.rank_within(results, ["meet_id", "apparatus"], "total_score")
    medals = ranked.where(F.col("rank") <= 3)
    return medals.groupBy("nationality").agg(
        F.count_if(F.col("rank") == 1).alias("gold"),
        F.count_if(F.col("rank") == 2).alias("silver"),
        F.count_if(F.col("rank") == 3).alias("bronze"),
        F.count(F.lit(1)).alias("medals"))


def meet_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per meet, the all-around top three with each athlete's apparatus totals side by side.

    One aggregate per (meet, athlete) gives the all-around sum and one column per
    apparatus (null where the athlete has no result there); the rank is the all-around
    competition rank compared at 3 decimals, so ties share a place and a tie for third
    lists every tied athlete.
    """
    score = F.col("total_score")
    sums = _results(spark, base_dir).groupBy("meet_id", "athlete_id").agg(
        F.sum(score).alias("all_around"),
        *[F.sum(F.when(F.col("apparatus") == F.lit(a), score)).alias(a) for a in APPARATUS])
    ranked = rk.rank_within(sums, ["meet_id"], "all_around", rank_on=F.round("all_around", 3))
    return ranked.where(F.col("rank") <= 3).select(
        "meet_id", "rank", "athlete_id", "all_around", *APPARATUS)
