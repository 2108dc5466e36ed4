"""The rating log: validation, quarantine and the valid-ratings table.

A row is valid when user, film, rating and event time are present and the
rating is a number from 0.5 to 5.0 inclusive (NaN is invalid).  Invalid rows
are never dropped silently: each gets the first reason that applies and goes
to the quarantine, so valid plus quarantined rows always equal the input.
Repeats and re-ratings stay; de-duplication is a separate, explicit step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATING_MIN, RATING_MAX = 0.5, 5.0
REASONS = ["null_user", "null_movie", "null_rating", "null_ts", "rating_nan", "rating_out_of_range", "valid"]
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_seconds_to_ntz(col: str | Column) -> Column:
    """Epoch seconds as a UTC wall-clock ``timestamp_ntz``, whatever the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("SECOND", c, F.expr(EPOCH_NTZ))


def validation_reason(rating_min: float = RATING_MIN, rating_max: float = RATING_MAX) -> Column:
    r = F.col("rating")
    return (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("movie_id").isNull(), "null_movie")
        .when(r.isNull(), "null_rating")
        .when(F.col("ts").isNull(), "null_ts")
        .when(F.isnan(r), "rating_nan")
        .when((r < rating_min) | (r > rating_max), "rating_out_of_range")
        .otherwise("valid")
    )


def with_reason(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", validation_reason())


def valid_ratings(raw: DataFrame) -> DataFrame:
    """Valid rows as (user_id, movie_id, rating, rated_at, ingested_at)."""
    return with_reason(raw).filter(F.col("reason") == "valid").select(
        "user_id", "movie_id", "rating", epoch_seconds_to_ntz("ts").alias("rated_at"), "ingested_at"
    )


def quarantined_ratings(raw: DataFrame) -> DataFrame:
    """Invalid rows exactly as delivered, with their reason."""
    return with_reason(raw).filter(F.col("reason") != "valid")


def validation_report(raw: DataFrame) -> DataFrame:
    """(reason, n_rows) for every reason that occurs; n_rows sums to the input rows."""
    return with_reason(raw).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


def write_rating_tables(raw: DataFrame, ratings_path: str, quarantine_path: str) -> None:
    """Write the valid ratings and the quarantine as Parquet tables."""
    valid_ratings(raw).write.mode("overwrite").parquet(ratings_path)
    quarantined_ratings(raw).write.mode("overwrite").parquet(quarantine_path)


# Valid rows of the rating log in SQL (DuckDB dialect), shared by the SQL statements of the rating jobs.
VALID_RATINGS_SQL = """
SELECT user_id, movie_id, rating, make_timestamp(ts * 1000000) AS rated_at, ingested_at
FROM rating_log
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
  AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0
"""

LOAD_RATING_LOG_SQL = VALID_RATINGS_SQL

RATING_VALIDATION_REPORT_SQL = """
SELECT reason, count(*) AS n_rows FROM (
  SELECT CASE WHEN user_id IS NULL THEN 'null_user'
              WHEN movie_id IS NULL THEN 'null_movie'
              WHEN rating IS NULL THEN 'null_rating'
              WHEN ts IS NULL THEN 'null_ts'
              WHEN isnan(rating) THEN 'rating_nan'
              WHEN rating < 0.5 OR rating > 5.0 THEN 'rating_out_of_range'
              ELSE 'valid' END AS reason
  FROM rating_log) GROUP BY reason
"""
