"""Named jobs over a folder of input tables, each ``(spark, data_dir) -> DataFrame``.

Each function reads the tables it needs from ``data_dir`` and returns the
lazily planned result; callers decide whether to show, count or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators import content, evaluate, factors, links, prepare, profiles, split, stats, title_recs
from ..operators.common import stored
from ..sources import ratings as rsrc
from ..session import scratch_path
from ..sources.tables import table_path
from ..streaming import jobs as stream_jobs
from .dataset import Dataset


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """The job's output folder: ``out_dir`` or a fresh folder under the checkpoint root."""
    return (out_dir or scratch_path(spark, job)).rstrip("/")


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- rating log
def load_rating_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the valid ratings and the quarantine (with reasons); returns the ratings table."""
    ds = Dataset(spark, data_dir)
    out = _out(spark, out_dir, "ratings")
    rsrc.write_rating_tables(ds.rating_log, f"{out}/ratings", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/ratings")


def quarantined_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rsrc.quarantined_ratings(Dataset(spark, data_dir).rating_log)


def rating_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rsrc.validation_report(Dataset(spark, data_dir).rating_log)


def load_movie_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the film list with its genres split on '|'."""
    movies = Dataset(spark, data_dir).movies
    table = movies.select("movie_id", "title", "genres", F.split("genres", r"\|", -1).alias("genres_list"))
    return _written(spark, table, f"{_out(spark, out_dir, 'movies')}/movies")


def load_movie_links(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the id bridge; null catalog ids stay null."""
    bridge = Dataset(spark, data_dir).links.select("movie_id", "imdb_id", "tmdb_id")
    return _written(spark, bridge, f"{_out(spark, out_dir, 'links')}/links")


def repair_movie_links(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the id bridge checked and repaired by the IMDb numbers of both film lists."""
    ds = Dataset(spark, data_dir)
    return _written(spark, links.repair_links(ds.links, ds.catalog_full, ds.raw_meta), f"{_out(spark, out_dir, 'repaired-links')}/links")


def prepare_training_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the prepared ratings and their report (kept share and sparsity)."""
    ds = Dataset(spark, data_dir)
    out = _out(spark, out_dir, "prepared")
    table = _written(spark, ds.prepared, f"{out}/prepared")
    prepare.preparation_report(ds.valid, table).write.mode("overwrite").parquet(f"{out}/report")
    return table


def preparation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return prepare.preparation_report(ds.valid, ds.prepared)


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    out = prepare.enrich_with_movies(ds.valid, ds.movies)
    return out.select("user_id", "movie_id", "rating", "rated_at", "title", "genres")


# ---------------------------------------------------------------- statistics
def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_summary(Dataset(spark, data_dir).valid)


def approx_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_summary(Dataset(spark, data_dir).valid, approximate=True)


def rating_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.sparsity(Dataset(spark, data_dir).valid)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_distribution(Dataset(spark, data_dir).valid)


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.activity_histogram(Dataset(spark, data_dir).valid, "user_id", "n_users")


def movie_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.activity_histogram(Dataset(spark, data_dir).valid, "movie_id", "n_movies")


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_activity_quantiles(Dataset(spark, data_dir).valid)


def movie_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.genre_counts(Dataset(spark, data_dir).movies)


def monthly_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.monthly_volume(Dataset(spark, data_dir).valid)


def most_active_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.most_active_user(Dataset(spark, data_dir).valid)


# ---------------------------------------------------------------- catalog
def export_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return stats.null_profile({n: ds.table(n) for n in ("film_meta", "film_credits", "film_keywords")})


def build_film_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the catalog and the cleaning report (dropped rows per export and reason)."""
    ds = Dataset(spark, data_dir)
    out = _out(spark, out_dir, "catalog")
    table = _written(spark, ds.catalog, f"{out}/catalog")
    cat.cleaning_report(ds.raw_meta, ds.raw_credits, ds.raw_keywords, ds.catalog_build).write.mode("overwrite").parquet(
        f"{out}/cleaning_report"
    )
    return table


def catalog_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return cat.cleaning_report(ds.raw_meta, ds.raw_credits, ds.raw_keywords, ds.catalog_build)


def decode_nested_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return cat.decode_cells(ds.raw_credits, ds.raw_keywords)


def item_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).documents


def title_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).title_index


def catalog_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.catalog_genre_counts(Dataset(spark, data_dir).catalog_build.meta)


def overview_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.overview_length_histogram(Dataset(spark, data_dir).catalog)


def releases_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.releases_per_decade(Dataset(spark, data_dir).catalog)


def quality_popularity_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.quality_popularity_points(Dataset(spark, data_dir).catalog)


def trending_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.trending(Dataset(spark, data_dir).catalog)


def approx_trending_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.trending(Dataset(spark, data_dir).catalog, approximate=True)


# ---------------------------------------------------------------- content index
def build_content_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes vocabulary, weights and title index; returns the weights (content_id, term, weight)."""
    ds = Dataset(spark, data_dir)
    out = _out(spark, out_dir, "content-index")
    ds.content_index.write(out)
    ds.title_index.write.mode("overwrite").parquet(f"{out}/titles")
    return spark.read.parquet(f"{out}/weights")


def content_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).content_index.vocab


def index_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).content_index.statistics()


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of request resolution (exact normalised title)."""
    return Dataset(spark, data_dir).resolved_requests


def content_neighbours(spark: SparkSession, data_dir: str, k: int = content.TOP_K) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return content.neighbours(ds.content_index, ds.seeds, k)


def approx_content_neighbours(spark: SparkSession, data_dir: str, k: int = content.TOP_K) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return content.approximate_neighbours(ds.content_index, ds.seeds, k)


def match_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    pairs = content.neighbours(ds.content_index, ds.seeds)
    return content.explanations(pairs, ds.documents)


def fuzzy_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).fuzzy_matches


def recommend_by_title(spark: SparkSession, data_dir: str, k: int = content.TOP_K, out_dir: str | None = None) -> DataFrame:
    """Writes one answer list per request (exact, fuzzy or trending)."""
    return _written(spark, _recommend_by_title(spark, data_dir, k), f"{_out(spark, out_dir, 'title-answers')}/answers")


def _recommend_by_title(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    ds = Dataset(spark, data_dir)
    choices = ds.title_choices
    seeds = choices.filter(F.col("seed_id").isNotNull()).select("seed_id").distinct()
    lists = stored(content.neighbours(ds.content_index, seeds, k), "neighbours")
    explained = content.explanations(lists, ds.documents)
    return title_recs.recommend_by_title(choices, lists, explained, ds.catalog, cat.trending(ds.catalog))


def content_to_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return title_recs.content_to_movie_ids(ds.catalog, ds.links)


# ---------------------------------------------------------------- taste profiles
def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).user_history


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).profile_history


def taste_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.taste_summary(Dataset(spark, data_dir).history_rows, "user_id")


def profile_taste_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return profiles.taste_summary(profiles.with_films(ds.profile_history, ds.catalog), "profile_id")


def genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.genre_affinity(Dataset(spark, data_dir).history_rows)


def decade_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.decade_affinity(Dataset(spark, data_dir).history_rows)


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.top_directors(Dataset(spark, data_dir).history_rows)


def top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.top_actors(Dataset(spark, data_dir).history_rows)


def history_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.rating_histogram(Dataset(spark, data_dir).history_rows)


def history_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.history_listing(Dataset(spark, data_dir).history_rows)


def user_taste_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the summary of every known user and the six breakdown tables; returns the summary."""
    ds = Dataset(spark, data_dir)
    rows = ds.history_rows
    summary = profiles.user_report(ds.valid, profiles.taste_summary(rows, "user_id"))
    out_dir = _out(spark, out_dir, "taste-report")
    if out_dir:
        side = {
            "genre_affinity": profiles.genre_affinity(rows),
            "decade_affinity": profiles.decade_affinity(rows),
            "top_directors": profiles.top_directors(rows),
            "top_actors": profiles.top_actors(rows),
            "history_rating_histogram": profiles.rating_histogram(rows),
            "history_listing": profiles.history_listing(rows),
        }
        for name, df in side.items():
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        summary.write.mode("overwrite").parquet(f"{out_dir}/summary")
        return spark.read.parquet(f"{out_dir}/summary")
    return summary


# ---------------------------------------------------------------- splits and models
def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.random_split(Dataset(spark, data_dir).prepared)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.temporal_split(Dataset(spark, data_dir).prepared)


def _temporal_parts(spark: SparkSession, data_dir: str):
    parts = stored(split.temporal_split(Dataset(spark, data_dir).prepared), "split")
    train = parts.filter(F.col("part") == "train").drop("part")
    test = parts.filter(F.col("part") == "test").drop("part")
    return train, test


def bias_only_model(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _temporal_parts(spark, data_dir)
    model = factors.fit_biases(train)
    return model.bias_rows(train.count())


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _temporal_parts(spark, data_dir)
    scored = factors.predict(test, factors.fit_biases(train))
    return scored.select("user_id", "movie_id", "rating", "prediction")


def rating_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.rating_error(score_pairs(spark, data_dir))


def precision_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.precision_recall_at_k(score_pairs(spark, data_dir))


# ---------------------------------------------------------------- streaming
# With an ``out_dir`` a stream keeps its progress and its table there: the next run reads only
# what has arrived since, also after a stop. Without one it reads its whole log into a new folder.
def _target(spark: SparkSession, out_dir: str | None, name: str) -> stream_jobs.StreamTarget:
    return stream_jobs.StreamTarget(_out(spark, out_dir, name))


def stream_rating_upserts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return stream_jobs.rating_upserts(spark, table_path(data_dir, "rating_log"), _target(spark, out_dir, "rating-upserts"))


def stream_monthly_volume(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return stream_jobs.monthly_volume(spark, table_path(data_dir, "rating_log"), _target(spark, out_dir, "monthly-volume"))


def stream_movie_popularity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return stream_jobs.movie_popularity(spark, table_path(data_dir, "rating_log"), _target(spark, out_dir, "movie-popularity"))


def stream_resolve_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    titles = Dataset(spark, data_dir).title_index
    return stream_jobs.resolve_requests(spark, table_path(data_dir, "rec_requests"), titles, _target(spark, out_dir, "resolve-requests"))
