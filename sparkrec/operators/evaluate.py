"""Rating error and ranking quality of scored test rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import top_k_per_group

K, THRESHOLD = 10, 3.5


def rating_error(scored: DataFrame) -> DataFrame:
    """One row: n_pairs, RMSE and MAE of prediction against rating."""
    e = F.col("prediction") - F.col("rating")
    return scored.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
    )


def precision_recall_at_k(scored: DataFrame, k: int = K, threshold: float = THRESHOLD) -> DataFrame:
    """Macro-averaged precision@k and recall@k over users, with the user count.

    Relevant counts are a plain aggregate; hits come from a per-user top-k that
    is cut to k rows per task before the shuffle, so a user with a huge share
    of the rows is never sorted whole.
    """
    spark = scored.sparkSession
    relevant = scored.groupBy("user_id").agg(F.count_if(F.col("rating") >= threshold).alias("relevant"))
    if k <= 0:
        n = relevant.count()
        return spark.createDataFrame([(0.0, 0.0, n)], "precision_at_k double, recall_at_k double, n_users bigint")
    top = top_k_per_group(scored, ["user_id"], [F.desc("prediction"), F.asc("movie_id"), F.desc("rating")], k)
    hits = top.groupBy("user_id").agg(F.count_if(F.col("rating") >= threshold).alias("hits"))
    per_user = relevant.join(hits, "user_id", "left").select(
        F.coalesce("hits", F.lit(0)).alias("hits"), "relevant"
    )
    prec = F.col("hits") / F.lit(float(k))
    rec = F.when(F.col("relevant") > 0, F.col("hits") / F.col("relevant")).otherwise(F.lit(0.0))
    out = per_user.agg(
        F.coalesce(F.avg(prec), F.lit(0.0)).alias("precision_at_k"),
        F.coalesce(F.avg(rec), F.lit(0.0)).alias("recall_at_k"),
        F.count(F.lit(1)).alias("n_users"),
    )
    return out


def rating_error_sql(scored_sql: str) -> str:
    return f"""
WITH s AS ({scored_sql})
SELECT count(*) AS n_pairs, sqrt(avg((prediction - rating) * (prediction - rating))) AS rmse,
       avg(abs(prediction - rating)) AS mae FROM s
"""


def precision_recall_sql(scored_sql: str, k: int = K, threshold: float = THRESHOLD) -> str:
    return f"""
WITH s AS ({scored_sql}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id, rating DESC) AS pos FROM s),
u AS (SELECT user_id, count(*) FILTER (WHERE rating >= {threshold}) AS relevant,
             count(*) FILTER (WHERE rating >= {threshold} AND pos <= {k}) AS hits FROM r GROUP BY user_id)
SELECT coalesce(avg(hits / {float(k)}), 0.0) AS precision_at_k,
       coalesce(avg(CASE WHEN relevant > 0 THEN hits / relevant::DOUBLE ELSE 0.0 END), 0.0) AS recall_at_k,
       count(*) AS n_users FROM u
"""


def _bias_scored_sql() -> str:
    from .factors import SCORE_PAIRS_SQL

    return SCORE_PAIRS_SQL


RATING_ERROR_SQL = rating_error_sql(_bias_scored_sql())
PRECISION_RECALL_SQL = precision_recall_sql(_bias_scored_sql())
