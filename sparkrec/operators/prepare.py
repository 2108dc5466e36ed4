"""Training-data preparation: activity filters, enrichment and sparsity.

The user filter runs once and then the film filter runs once on its result,
so a user may end below the user threshold; this is the intended rule, not a
fixed point.  Both filters are an aggregate with map-side combine followed by
a semi-join, which AQE splits when one user or film holds a large share of
the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.ratings import VALID_RATINGS_SQL

MIN_USER_RATINGS = 20
MIN_MOVIE_RATINGS = 10


def keep_frequent(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in at least ``min_rows`` rows."""
    frequent = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_rows).select(key)
    return df.join(frequent, key, "left_semi")


def filter_active_users(ratings: DataFrame, min_ratings: int = MIN_USER_RATINGS) -> DataFrame:
    return keep_frequent(ratings, "user_id", min_ratings)


def filter_supported_movies(ratings: DataFrame, min_ratings: int = MIN_MOVIE_RATINGS) -> DataFrame:
    return keep_frequent(ratings, "movie_id", min_ratings)


def prepare_ratings(
    valid: DataFrame, min_user: int = MIN_USER_RATINGS, min_movie: int = MIN_MOVIE_RATINGS
) -> DataFrame:
    """Active users, then supported films, each filter applied exactly once."""
    base = valid.select("user_id", "movie_id", "rating", "rated_at")
    kept = filter_supported_movies(filter_active_users(base, min_user), min_movie)
    return kept.select("user_id", "movie_id", "rating", "rated_at")


def sparsity(ratings: DataFrame) -> DataFrame:
    """One row: exact distinct users and films, rows, cells, sparsity and density."""
    agg = ratings.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count(F.lit(1)).alias("n_ratings"),
    )
    cells = (F.col("n_users") * F.col("n_movies")).alias("total_cells")
    return agg.select("n_users", "n_movies", "n_ratings", cells).select(
        "n_users", "n_movies", "n_ratings", "total_cells",
        (F.lit(1.0) - F.try_divide(F.col("n_ratings").cast("double"), F.col("total_cells").cast("double"))).alias("sparsity"),
        (F.lit(100.0) * F.try_divide(F.col("n_ratings").cast("double"), F.col("total_cells").cast("double"))).alias("density_pct"),
    )


def preparation_report(valid: DataFrame, prepared: DataFrame) -> DataFrame:
    """One row: input rows, kept rows, kept share and the sparsity of the kept rows."""
    n_in = valid.agg(F.count(F.lit(1)).alias("n_input"))
    kept = sparsity(prepared)
    row_in = n_in.first()
    total = row_in["n_input"] if row_in else 0
    return kept.select(
        F.lit(total).cast("long").alias("n_input"),
        F.col("n_ratings").alias("n_kept"),
        F.try_divide(F.col("n_ratings").cast("double"), F.lit(total).cast("double")).alias("retained_share"),
        "n_users", "n_movies", "total_cells", "sparsity", "density_pct",
    )


def enrich_with_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join adding title and genres; films missing from the list give nulls."""
    return ratings.join(movies.select("movie_id", "title", "genres"), "movie_id", "left")


# Prepared ratings in SQL: users with >= 20 rows, then films with >= 10 rows of that result.
PREPARED_RATINGS_SQL = """
WITH valid AS ({valid}),
users AS (SELECT * FROM valid WHERE user_id IN (SELECT user_id FROM valid GROUP BY user_id HAVING count(*) >= 20))
SELECT user_id, movie_id, rating, rated_at FROM users
WHERE movie_id IN (SELECT movie_id FROM users GROUP BY movie_id HAVING count(*) >= 10)
"""

ENRICHED_RATINGS_SQL = """
WITH valid AS ({valid})
SELECT v.user_id, v.movie_id, v.rating, v.rated_at, m.title, m.genres
FROM valid v LEFT JOIN movies m ON v.movie_id = m.movie_id
"""

RATING_SPARSITY_SQL = """
WITH valid AS ({valid}),
c AS (SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, count(*) AS n_ratings FROM valid)
SELECT n_users, n_movies, n_ratings, n_users * n_movies AS total_cells,
       CASE WHEN n_users * n_movies > 0 THEN 1 - n_ratings / (n_users * n_movies)::DOUBLE END AS sparsity,
       CASE WHEN n_users * n_movies > 0 THEN 100 * n_ratings / (n_users * n_movies)::DOUBLE END AS density_pct
FROM c
"""

PREPARED_RATINGS_SQL = PREPARED_RATINGS_SQL.format(valid=VALID_RATINGS_SQL)
ENRICHED_RATINGS_SQL = ENRICHED_RATINGS_SQL.format(valid=VALID_RATINGS_SQL)
RATING_SPARSITY_SQL = RATING_SPARSITY_SQL.format(valid=VALID_RATINGS_SQL)
