"""Title requests: exact resolution, fuzzy fallback and the title recommender.

Every request gets one schema: ``match_type`` is 'exact' (normalised title in
the index), 'fuzzy' (best close title) or 'trending' (no usable title).  The
per-seed neighbour lists are computed once per distinct seed and joined to
the requests, so a title asked for by a tenth of all requests costs one
neighbour search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import joined_tokens
from .common import broadcast_if_small, literal_rows


def resolve_requests(distinct_requests: DataFrame, titles: DataFrame) -> DataFrame:
    """(request_id, user_id, requested_at, title_key, content_id, matched) by exact key."""
    out = distinct_requests.join(titles, "title_key", "left")
    return out.select(
        "request_id", "user_id", "requested_at", "title_key", "content_id",
        F.col("content_id").isNotNull().alias("matched"),
    )


def unmatched_queries(resolved: DataFrame) -> DataFrame:
    """Distinct non-empty title keys that have no exact match."""
    return resolved.filter(~F.col("matched") & F.col("title_key").isNotNull() & (F.col("title_key") != "")).select(
        F.col("title_key").alias("query_key")
    ).distinct()


def choose_seeds(resolved: DataFrame, fuzzy: DataFrame) -> DataFrame:
    """(request_id, match_type, seed_id) for every distinct request."""
    best = fuzzy.filter(F.col("rank") == 1).select(F.col("query_key").alias("title_key"), F.col("content_id").alias("fuzzy_id"))
    joined = resolved.join(best, "title_key", "left")
    return joined.select(
        "request_id",
        F.when(F.col("matched"), "exact").when(F.col("fuzzy_id").isNotNull(), "fuzzy").otherwise("trending").alias("match_type"),
        F.coalesce("content_id", "fuzzy_id").alias("seed_id"),
    )


def recommend_by_title(
    choices: DataFrame, neighbours: DataFrame, explained: DataFrame, catalog: DataFrame, trending: DataFrame
) -> DataFrame:
    """One answer list per request: the seed's neighbours, or trending films without a seed."""
    details = catalog.select(
        "content_id", "title", "year", joined_tokens(F.col("genres")).alias("genres"),
        F.round("vote_average", 2).alias("vote_average"), F.round("popularity", 2).alias("popularity"),
    )
    lists = neighbours.join(explained, ["seed_id", "content_id"], "left").select(
        "seed_id", "rank", "content_id", F.round("score", 4).alias("score"), "matched_on"
    )
    seeded = choices.filter(F.col("seed_id").isNotNull()).join(broadcast_if_small(lists), "seed_id")
    seeded = seeded.join(details, "content_id", "left")

    cols = ["rank", "content_id", "score"]
    rows = [r.asDict() for r in trending.select(*cols).orderBy("rank").collect()]
    no_seed = choices.filter(F.col("seed_id").isNull())
    if rows:
        fallback = no_seed.select("request_id", "match_type", "seed_id", F.explode(literal_rows(rows, cols)).alias("t")).select(
            "request_id", "match_type", "seed_id", F.col("t.rank").cast("int").alias("rank"),
            F.col("t.content_id").cast("long").alias("content_id"), F.col("t.score").cast("double").alias("score"),
            F.lit(None).cast("string").alias("matched_on"),
        ).join(details, "content_id", "left")
    else:
        fallback = None
    out_cols = [
        "request_id", F.col("rank").cast("int").alias("rank"), "match_type", F.col("seed_id").cast("long").alias("seed_id"),
        "content_id", "title", "year", "score", "genres", "vote_average", "popularity", "matched_on",
    ]
    result = seeded.select(*out_cols)
    if fallback is not None:
        result = result.unionByName(fallback.select(*out_cols))
    return result


def content_to_movie_ids(catalog: DataFrame, links: DataFrame) -> DataFrame:
    """(content_id, movie_id, n_links): the smallest linking movie_id per catalog film."""
    linked = links.filter(F.col("tmdb_id").isNotNull()).groupBy(F.col("tmdb_id").alias("content_id")).agg(
        F.min("movie_id").alias("movie_id"), F.count(F.lit(1)).alias("n_links")
    )
    out = catalog.select("content_id").join(linked, "content_id", "left")
    return out.select("content_id", "movie_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
