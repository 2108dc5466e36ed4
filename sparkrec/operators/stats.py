"""Dataset profiling: summaries, distributions, histograms and null profiles.

All of these are partial-plus-final aggregates.  Histograms first reduce the
data to one count per entity, then take the few global scalars (min, max,
mean, median) as one bounded row and bin the counts with them, so no step
gathers the entities in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.ratings import VALID_RATINGS_SQL
from .common import top_k_per_group


def rating_summary(valid: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row: rows, distinct users and films, rating range and date range.

    With ``approximate`` the distinct counts are HyperLogLog++ estimates,
    which merge identically however the rows are partitioned.
    """
    if approximate:
        users = F.approx_count_distinct("user_id", rsd).cast("long")
        films = F.approx_count_distinct("movie_id", rsd).cast("long")
    else:
        users, films = F.count_distinct("user_id"), F.count_distinct("movie_id")
    return valid.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        users.alias("n_users"),
        films.alias("n_movies"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.to_date(F.min("rated_at")).alias("first_date"),
        F.to_date(F.max("rated_at")).alias("last_date"),
    )


def rating_distribution(valid: DataFrame) -> DataFrame:
    return valid.groupBy("rating").agg(F.count(F.lit(1)).alias("n_ratings"))


def monthly_volume(valid: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date("rated_at"), "month").alias("month")
    return valid.groupBy(month).agg(F.count(F.lit(1)).alias("n_ratings"))


def most_active_user(valid: DataFrame) -> DataFrame:
    counts = valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return counts.orderBy(F.desc("n_ratings"), F.asc("user_id")).limit(1)


def _equal_width_bins(spark: SparkSession, values: DataFrame, col: str, n_bins: int, count_name: str) -> DataFrame:
    """Equal-width histogram of ``col`` with every bin 1..n present.

    Width w = (max - min) / n; a value lands in floor((v - min) / w) + 1, the
    maximum in bin n, and everything in bin 1 when all values are equal.
    """
    lo_hi = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    spine = spark.range(1, n_bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo_hi is None or lo_hi["lo"] is None:
        return spine.select("bin", F.lit(None).cast("double").alias("bin_lo"), F.lit(None).cast("double").alias("bin_hi"),
                            F.lit(0).cast("long").alias(count_name))
    lo, hi = float(lo_hi["lo"]), float(lo_hi["hi"])
    width = (hi - lo) / n_bins
    v = F.col(col).cast("double")
    if width == 0:
        bin_expr = F.lit(1)
    else:
        bin_expr = F.least(F.floor((v - F.lit(lo)) / F.lit(width)) + 1, F.lit(n_bins))
    counts = values.groupBy(bin_expr.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    edges = spine.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1).cast("double") * F.lit(width)).alias("bin_lo"),
    ).withColumn("bin_hi", F.col("bin_lo") + F.lit(width))
    return edges.join(counts, "bin", "left").select(
        "bin", "bin_lo", "bin_hi", F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name)
    )


def activity_histogram(valid: DataFrame, key: str, count_name: str, n_bins: int = 100) -> DataFrame:
    """Histogram of rows per ``key`` with the mean and exact median count on every row."""
    spark = valid.sparkSession
    counts = valid.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    central = counts.agg(F.avg("c").alias("mean_count"), F.median("c").alias("median_count")).first()
    hist = _equal_width_bins(spark, counts, "c", n_bins, count_name)
    return hist.select(
        "bin", "bin_lo", "bin_hi", count_name,
        F.lit(central["mean_count"]).cast("double").alias("mean_count"),
        F.lit(central["median_count"]).cast("double").alias("median_count"),
    ).orderBy("bin")


def approx_activity_quantiles(valid: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of rows per user and per film, with exact entity counts."""
    parts = []
    for entity, key in (("user", "user_id"), ("movie", "movie_id")):
        counts = valid.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
        agg = counts.agg(
            F.percentile_approx("c", list(quantiles), accuracy).alias("v"), F.count(F.lit(1)).alias("n")
        )
        parts.append(
            agg.select(
                F.lit(entity).alias("entity"),
                F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("v").alias("value"))).alias("z"),
                F.col("n").alias("n_entities"),
            ).select("entity", F.col("z.q").alias("q"), F.col("z.value").cast("long").alias("value"), "n_entities")
        )
    return parts[0].unionByName(parts[1])


def genre_counts(movies: DataFrame, n: int = 18) -> DataFrame:
    """The ``n`` most frequent '|'-separated genres of the film list."""
    pieces = movies.select(F.explode(F.array_distinct(F.split("genres", r"\|"))).alias("genre"))
    counts = pieces.groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"))
    return _rank_top(counts, n)


def _rank_top(counts: DataFrame, n: int) -> DataFrame:
    top = counts.orderBy(F.desc("n_movies"), F.asc("genre")).limit(n).withColumn("_g", F.lit(0))
    ranked = top_k_per_group(top, ["_g"], [F.desc("n_movies"), F.asc("genre")], n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "genre", "n_movies")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, nulls, rows, columns) for every column with a true null.

    One aggregate per table counts rows and nulls of all columns together.
    """
    out = None
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n__{i}") for i, c in enumerate(cols)],
        )
        stacked = agg.select(
            F.lit(name).alias("table_name"),
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n__{i}").alias("n_nulls")) for i, c in enumerate(cols)
            ])).alias("s"),
            F.col("__rows").alias("n_rows"),
        ).select(
            "table_name", F.col("s.column_name").alias("column_name"), F.col("s.n_nulls").cast("long").alias("n_nulls"),
            "n_rows", F.lit(len(cols)).cast("int").alias("n_columns"),
        ).filter(F.col("n_nulls") > 0)
        out = stacked if out is None else out.unionByName(stacked)
    return out


# SQL statements of the profiling jobs; {valid} is the valid-ratings statement.
RATING_SUMMARY_SQL = """
WITH valid AS ({valid})
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       min(rating) AS min_rating, max(rating) AS max_rating,
       CAST(min(rated_at) AS DATE) AS first_date, CAST(max(rated_at) AS DATE) AS last_date
FROM valid
"""

RATING_DISTRIBUTION_SQL = "WITH valid AS ({valid}) SELECT rating, count(*) AS n_ratings FROM valid GROUP BY rating"

MONTHLY_VOLUME_SQL = """
WITH valid AS ({valid})
SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month, count(*) AS n_ratings FROM valid GROUP BY 1
"""

MOST_ACTIVE_USER_SQL = """
WITH valid AS ({valid})
SELECT user_id, count(*) AS n_ratings FROM valid GROUP BY user_id ORDER BY n_ratings DESC, user_id LIMIT 1
"""

ACTIVITY_HISTOGRAM_SQL = """
WITH valid AS ({valid}),
c AS (SELECT {key}, count(*) AS c FROM valid GROUP BY {key}),
s AS (SELECT min(c) AS lo, max(c) AS hi, (max(c) - min(c)) / 100.0 AS w, avg(c) AS mean_count,
             median(c) AS median_count FROM c),
b AS (SELECT CASE WHEN s.w = 0 THEN 1 ELSE least(CAST(floor((c.c - s.lo) / s.w) AS BIGINT) + 1, 100) END AS bin
      FROM c, s),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 101))
SELECT bins.bin, s.lo + (bins.bin - 1) * s.w AS bin_lo, s.lo + (bins.bin - 1) * s.w + s.w AS bin_hi,
       (SELECT count(*) FROM b WHERE b.bin = bins.bin) AS {count_name},
       CAST(s.mean_count AS DOUBLE) AS mean_count, CAST(s.median_count AS DOUBLE) AS median_count
FROM bins, s ORDER BY bins.bin
"""

MOVIE_GENRE_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies),
c AS (SELECT genre, count(*) AS n_movies FROM p GROUP BY genre)
SELECT CAST(row_number() OVER (ORDER BY n_movies DESC, genre) AS INTEGER) AS rank, genre, n_movies
FROM c ORDER BY n_movies DESC, genre LIMIT 18
"""

EXPORT_NULL_PROFILE_SQL = """
WITH m AS (SELECT 'film_meta' AS table_name, count(*) AS n_rows, 11 AS n_columns,
  [count(*) - count(id), count(*) - count(imdb_id), count(*) - count(title), count(*) - count(overview),
   count(*) - count(genres), count(*) - count(original_language), count(*) - count(release_date),
   count(*) - count(runtime), count(*) - count(popularity), count(*) - count(vote_average),
   count(*) - count(vote_count)] AS nulls,
  ['id', 'imdb_id', 'title', 'overview', 'genres', 'original_language', 'release_date', 'runtime',
   'popularity', 'vote_average', 'vote_count'] AS cols FROM film_meta
UNION ALL SELECT 'film_credits', count(*), 3, [count(*) - count(id), count(*) - count("cast"), count(*) - count(crew)],
  ['id', 'cast', 'crew'] FROM film_credits
UNION ALL SELECT 'film_keywords', count(*), 2, [count(*) - count(id), count(*) - count(keywords)],
  ['id', 'keywords'] FROM film_keywords),
u AS (SELECT table_name, n_rows, n_columns, unnest(cols) AS column_name, unnest(nulls) AS n_nulls FROM m)
SELECT table_name, column_name, n_nulls, n_rows, CAST(n_columns AS INTEGER) AS n_columns FROM u WHERE n_nulls > 0
"""

RATING_SUMMARY_SQL = RATING_SUMMARY_SQL.format(valid=VALID_RATINGS_SQL)
RATING_DISTRIBUTION_SQL = RATING_DISTRIBUTION_SQL.format(valid=VALID_RATINGS_SQL)
MONTHLY_VOLUME_SQL = MONTHLY_VOLUME_SQL.format(valid=VALID_RATINGS_SQL)
MOST_ACTIVE_USER_SQL = MOST_ACTIVE_USER_SQL.format(valid=VALID_RATINGS_SQL)
USER_ACTIVITY_HISTOGRAM_SQL = ACTIVITY_HISTOGRAM_SQL.format(valid=VALID_RATINGS_SQL, key="user_id", count_name="n_users")
MOVIE_ACTIVITY_HISTOGRAM_SQL = ACTIVITY_HISTOGRAM_SQL.format(valid=VALID_RATINGS_SQL, key="movie_id", count_name="n_movies")
