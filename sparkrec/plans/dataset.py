"""Lazily derived frames over one folder of input tables.

A ``Dataset`` names each derived table once (valid ratings, prepared
ratings, catalog, title index, ...) so every job composes the same plans
instead of re-stating them.  Nothing is computed until a job acts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import title_key
from ..operators import catalog as cat
from ..session import ship_package
from ..operators.common import stored
from ..operators import content, fuzzy, prepare, profiles, title_recs
from ..sources import ratings as rsrc
from ..sources.tables import read_table, table_path
from .shared import input_state, shared


class Dataset:
    def __init__(self, spark: SparkSession, root: str, min_rating: float = profiles.MIN_RATING, stop_words: list[str] | None = None):
        """``min_rating`` is the least rating of a liked film, ``stop_words`` the list of the content index (None: the default one)."""
        self.spark = spark
        self.root = root
        self.min_rating, self.stop_words = min_rating, stop_words
        ship_package(spark)

    def table(self, name: str, with_order: bool = False) -> DataFrame:
        return read_table(self.spark, self.root, name, with_order=with_order)

    # rating side
    @cached_property
    def rating_log(self) -> DataFrame:
        return self.table("rating_log")

    @cached_property
    def valid(self) -> DataFrame:
        return rsrc.valid_ratings(self.rating_log)

    @cached_property
    def prepared(self) -> DataFrame:
        return prepare.prepare_ratings(self.valid)

    @cached_property
    def movies(self) -> DataFrame:
        return self.table("movies")

    @cached_property
    def links(self) -> DataFrame:
        return self.table("movie_links")

    # catalog side
    @cached_property
    def raw_meta(self) -> DataFrame:
        return self.table("film_meta", with_order=True)

    @cached_property
    def raw_credits(self) -> DataFrame:
        return self.table("film_credits", with_order=True)

    @cached_property
    def raw_keywords(self) -> DataFrame:
        return self.table("film_keywords", with_order=True)

    @cached_property
    def catalog_state(self) -> tuple:
        """Changes whenever one of the catalog exports does."""
        return self.root, *(input_state(self.spark, table_path(self.root, name)) for name in ("film_meta", "film_credits", "film_keywords"))

    @cached_property
    def catalog_build(self) -> cat.CatalogBuild:
        """The fused catalog, stored: all catalog jobs over the same exports read it."""

        def build() -> cat.CatalogBuild:
            made = cat.build_catalog(self.raw_meta, self.raw_credits, self.raw_keywords)
            made.fused = stored(made.fused, "catalog")
            return made

        return shared(self.spark, ("catalog", self.catalog_state), build)

    @cached_property
    def catalog_full(self) -> DataFrame:
        return self.catalog_build.full

    @cached_property
    def catalog(self) -> DataFrame:
        return self.catalog_build.catalog

    @cached_property
    def documents(self) -> DataFrame:
        return self.catalog_build.documents

    @cached_property
    def title_index(self) -> DataFrame:
        return cat.title_index(self.catalog_full)

    # requests and profiles
    @cached_property
    def requests(self) -> DataFrame:
        return self.table("rec_requests")

    @cached_property
    def distinct_requests(self) -> DataFrame:
        """One row per request_id (retries are exact copies) with its title key."""
        return self.requests.dropDuplicates(["request_id"]).withColumn(
            "title_key", title_key(F.col("movie_title"))
        )

    @cached_property
    def profiles(self) -> DataFrame:
        return self.table("taste_profiles")

    @cached_property
    def labels(self) -> DataFrame:
        return self.table("overview_labels")

    # content index and title resolution
    @cached_property
    def content_index(self) -> content.ContentIndex:
        words = None if self.stop_words is None else tuple(self.stop_words)
        return shared(self.spark, ("content index", self.catalog_state, words), lambda: content.fit_content_index(self.documents, self.stop_words))

    @cached_property
    def resolved_requests(self) -> DataFrame:
        return title_recs.resolve_requests(self.distinct_requests, self.title_index)

    @cached_property
    def seeds(self) -> DataFrame:
        """Distinct catalog films matched exactly by some request."""
        return self.resolved_requests.filter(F.col("matched")).select(F.col("content_id").alias("seed_id")).distinct()

    @cached_property
    def fuzzy_matches(self) -> DataFrame:
        """Close titles of unmatched requests, stored: several jobs read them."""
        return stored(fuzzy.close_matches(title_recs.unmatched_queries(self.resolved_requests), self.title_index), "close-titles")

    @cached_property
    def title_choices(self) -> DataFrame:
        """Match type and seed per request, stored: answers read it twice."""
        return stored(title_recs.choose_seeds(self.resolved_requests, self.fuzzy_matches), "title-choices")

    # taste profiles
    @cached_property
    def user_history(self) -> DataFrame:
        return profiles.user_history(self.valid, self.links, self.catalog, self.min_rating)

    @cached_property
    def history_rows(self) -> DataFrame:
        """User history joined to the catalog, stored for the breakdowns and dealt out by user."""
        return profiles.dealt_by(stored(profiles.with_films(self.user_history, self.catalog), "histories"), "user_id")

    @cached_property
    def profile_history(self) -> DataFrame:
        return profiles.profile_history(self.profiles, self.catalog)
