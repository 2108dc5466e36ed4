"""The film catalog: cleaning, de-duplication, typing and fusion of the three
text exports, plus the item documents, title index and catalog reports.

"First row" always means first in file order (file name, then row position
inside the file).  The position is read from Parquet's row-index metadata at
the scan, so de-duplication is a ``min_by`` aggregate with map-side combine
instead of a single-task numbering, and a hot id costs one partial per task.
Literal cells are decoded after de-duplication, so each kept cell is parsed
once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.literals import decode_entries, first_director, names_of
from ..functions.numbers import integer_part, number_or_zero, release_year
from ..functions.text import joined_tokens, name_token, strip_ws, title_key, word_count
from .common import python_parallelism, top_k_per_group

TOP_CAST = 3


CATALOG_COLUMNS = [
    "content_id", "title", "overview", "year", "vote_average", "vote_count", "popularity",
    "genres", "keywords", "cast_top", "director",
]


def _first_per(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """The first row (file order) per ``key`` with ``cols`` and its order.

    The result is spread over a fixed multiple of the cores, because the
    literal decoding that follows is CPU-bound Python and byte-sized AQE
    partitions would pack it into a few tasks.
    """
    payload = F.struct(*cols, "src_file", "src_row")
    first = df.groupBy(key).agg(F.min_by(payload, F.struct("src_file", "src_row")).alias("_f"))
    return first.select(key, "_f.*").repartition(python_parallelism(df), key)


def counting_meta(raw_meta: DataFrame) -> DataFrame:
    """film_meta rows that count: numeric id and a non-null title."""
    return raw_meta.withColumn("content_id", integer_part(F.col("id"))).filter(
        F.col("content_id").isNotNull() & F.col("title").isNotNull()
    )


def clean_meta(raw_meta: DataFrame) -> DataFrame:
    """First counting row per content_id, typed, with decoded genre names."""
    first = _first_per(
        counting_meta(raw_meta), "content_id",
        ["title", "overview", "genres", "release_date", "vote_average", "vote_count", "popularity"],
    )
    return first.select(
        "content_id", "title",
        F.coalesce("overview", F.lit("")).alias("overview"),
        release_year(F.col("release_date")).alias("year"),
        number_or_zero(F.col("vote_average")).alias("vote_average"),
        F.coalesce(number_or_zero(F.col("vote_count")).try_cast("long"), F.lit(0)).alias("vote_count"),
        number_or_zero(F.col("popularity")).alias("popularity"),
        names_of(decode_entries(F.col("genres"))["entries"]).alias("genres"),
        F.struct("src_file", "src_row").alias("meta_order"),
    )


def clean_credits(raw_credits: DataFrame) -> DataFrame:
    """First row per numeric id: the first three cast names and the director."""
    keyed = raw_credits.withColumn("content_id", integer_part(F.col("id"))).filter(F.col("content_id").isNotNull())
    first = _first_per(keyed, "content_id", ["cast", "crew"])
    return first.select(
        "content_id",
        F.slice(names_of(decode_entries(F.col("cast"))["entries"]), 1, TOP_CAST).alias("cast_top"),
        first_director(decode_entries(F.col("crew"))["entries"]).alias("director"),
    )


def clean_keywords(raw_keywords: DataFrame) -> DataFrame:
    """First row per numeric id with its keyword names."""
    keyed = raw_keywords.withColumn("content_id", integer_part(F.col("id"))).filter(F.col("content_id").isNotNull())
    first = _first_per(keyed, "content_id", ["keywords"])
    return first.select("content_id", names_of(decode_entries(F.col("keywords"))["entries"]).alias("keywords"))


def item_document() -> F.Column:
    """Title, overview, genre, keyword, cast and director tokens and year, space-joined and stripped."""
    parts = [
        F.lower("title"),
        F.lower("overview"),
        joined_tokens(F.col("genres")),
        joined_tokens(F.col("keywords")),
        joined_tokens(F.col("cast_top")),
        name_token(F.col("director")),
        F.when(F.col("year") > 0, F.col("year").cast("string")).otherwise(F.lit("")),
    ]
    return strip_ws(F.concat_ws(" ", *parts))


def fuse(meta: DataFrame, credits: DataFrame, keywords: DataFrame) -> DataFrame:
    """Metadata left-joined to credits and keywords, with the item document; blank documents kept."""
    empty = F.array().cast("array<string>")
    joined = meta.join(credits, "content_id", "left").join(keywords, "content_id", "left")
    return joined.select(
        "content_id", "title", "overview", "year", "vote_average", "vote_count", "popularity", "genres",
        F.coalesce("keywords", empty).alias("keywords"),
        F.coalesce("cast_top", empty).alias("cast_top"),
        F.coalesce("director", F.lit("")).alias("director"),
        "meta_order",
    ).withColumn("document", item_document())


@dataclass
class CatalogBuild:
    """The catalog and its intermediate frames."""

    meta: DataFrame
    credits: DataFrame
    keywords: DataFrame
    fused: DataFrame

    @property
    def full(self) -> DataFrame:
        """Catalog rows (non-blank documents) with document and file order."""
        return self.fused.filter(F.col("document") != "")

    @property
    def catalog(self) -> DataFrame:
        return self.full.select(*CATALOG_COLUMNS)

    @property
    def documents(self) -> DataFrame:
        return self.full.select("content_id", "document")


def build_catalog(raw_meta: DataFrame, raw_credits: DataFrame, raw_keywords: DataFrame) -> CatalogBuild:
    meta, credits, keywords = clean_meta(raw_meta), clean_credits(raw_credits), clean_keywords(raw_keywords)
    return CatalogBuild(meta, credits, keywords, fuse(meta, credits, keywords))


def title_index(full_catalog: DataFrame) -> DataFrame:
    """(title_key, content_id): per normalised title, the film first in file order."""
    keyed = full_catalog.select(title_key(F.col("title")).alias("title_key"), "content_id", "meta_order")
    return keyed.groupBy("title_key").agg(F.min_by("content_id", "meta_order").alias("content_id"))


def cleaning_report(raw_meta: DataFrame, raw_credits: DataFrame, raw_keywords: DataFrame, build: CatalogBuild) -> DataFrame:
    """Rows dropped per export and reason, zero counts included; sums equal input rows."""
    m = raw_meta.withColumn("content_id", integer_part(F.col("id"))).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("content_id").isNull()).alias("bad_id"),
        F.count_if(F.col("content_id").isNotNull() & F.col("title").isNull()).alias("null_title"),
        F.count_distinct(F.when(F.col("title").isNotNull(), F.col("content_id"))).alias("ids"),
    )
    docs = build.fused.agg(F.count_if(F.col("document") == "").alias("blank"), F.count(F.lit(1)).alias("firsts"))
    mr, dr = m.first(), docs.first()
    counting = mr["rows"] - mr["bad_id"] - mr["null_title"]
    rows = [
        ("film_meta", "bad_id", mr["bad_id"]),
        ("film_meta", "null_title", mr["null_title"]),
        ("film_meta", "repeated_id", counting - mr["ids"]),
        ("film_meta", "blank_document", dr["blank"]),
        ("film_meta", "kept", dr["firsts"] - dr["blank"]),
    ]
    for name, raw in (("film_credits", raw_credits), ("film_keywords", raw_keywords)):
        r = raw.withColumn("content_id", integer_part(F.col("id"))).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("content_id").isNull()).alias("bad_id"),
            F.count_distinct("content_id").alias("ids"),
        ).first()
        rows += [
            (name, "bad_id", r["bad_id"]),
            (name, "repeated_id", r["rows"] - r["bad_id"] - r["ids"]),
            (name, "kept", r["ids"]),
        ]
    spark = raw_meta.sparkSession
    return spark.createDataFrame(rows, "table_name string, reason string, n_rows bigint")


def decode_cells(raw_credits: DataFrame, raw_keywords: DataFrame) -> DataFrame:
    """Every literal cell of credits (cast, crew) and keywords as typed entries with an ok flag.

    ``row_no`` is the 0-based position in file order: the row index inside a
    file plus the row count of the files before it (a per-file count, bounded
    by the number of files).
    """
    out = None
    for name, raw, cols in (("film_credits", raw_credits, ["cast", "crew"]), ("film_keywords", raw_keywords, ["keywords"])):
        offsets = _file_offsets(raw)
        based = raw.join(F.broadcast(offsets), "src_file").withColumn("row_no", F.col("_offset") + F.col("src_row"))
        for c in cols:
            d = decode_entries(F.col(f"`{c}`"))
            part = based.select(
                F.lit(name).alias("table_name"), "row_no", F.lit(c).alias("column_name"), "id",
                d["entries"].alias("entries"), d["ok"].alias("ok"),
            )
            out = part if out is None else out.unionByName(part)
    return out


def _file_offsets(raw: DataFrame) -> DataFrame:
    counts = raw.groupBy("src_file").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, acc = [], 0
    for row in sorted(counts, key=lambda r: r["src_file"]):
        offsets.append((row["src_file"], acc))
        acc += row["_n"]
    spark = raw.sparkSession
    return spark.createDataFrame(offsets, "src_file string, _offset bigint")


def catalog_genre_counts(meta: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` most frequent genre names of cleaned metadata, original spelling."""
    counts = meta.select(F.explode("genres").alias("genre")).groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"))
    top = counts.orderBy(F.desc("n_movies"), F.asc("genre")).limit(n).withColumn("_g", F.lit(0))
    ranked = top_k_per_group(top, ["_g"], [F.desc("n_movies"), F.asc("genre")], n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "genre", "n_movies")


def overview_length_histogram(catalog: DataFrame, n_bins: int = 50) -> DataFrame:
    """Word-count histogram over non-empty overviews with the mean over all films."""
    from .stats import _equal_width_bins

    words = catalog.select(word_count(F.col("overview")).alias("words"))
    mean = words.agg(F.avg("words").alias("m")).first()["m"]
    hist = _equal_width_bins(catalog.sparkSession, words.filter(F.col("words") > 0), "words", n_bins, "n_films")
    return hist.select("bin", "bin_lo", "bin_hi", "n_films", F.lit(mean).cast("double").alias("mean_words")).orderBy("bin")


def releases_per_decade(catalog: DataFrame, first: int = 1920, last: int = 2020) -> DataFrame:
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return (
        catalog.filter(F.col("year") > 0)
        .select(decade.alias("decade"))
        .filter(F.col("decade").between(first, last))
        .groupBy("decade").agg(F.count(F.lit(1)).alias("n_films"))
    )


def quality_popularity_points(catalog: DataFrame, max_popularity: float = 100, min_votes: int = 50) -> DataFrame:
    return catalog.filter((F.col("popularity") < max_popularity) & (F.col("vote_count") > min_votes)).select(
        "content_id", "vote_average", "popularity"
    )


def trending(catalog: DataFrame, n: int = 10, quantile: float = 0.70, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Top ``n`` films by the vote-weighted rating v/(v+m)*R + m/(v+m)*C.

    C is the mean vote average of all films and m the interpolated quantile of
    vote counts (exact, or a bounded-error approximation).
    """
    q = F.percentile_approx("vote_count", quantile, accuracy) if approximate else F.percentile("vote_count", quantile)
    scal = catalog.agg(F.avg("vote_average").alias("C"), q.alias("m")).first()
    if scal is None or scal["m"] is None:
        return _empty_trending(catalog)
    c_mean, m = float(scal["C"]), float(scal["m"])
    v, r = F.col("vote_count").cast("double"), F.col("vote_average")
    score = F.try_divide(v, v + F.lit(m)) * r + F.try_divide(F.lit(m), v + F.lit(m)) * F.lit(c_mean)
    scored = catalog.filter(v >= F.lit(m)).withColumn("score", F.when(v + F.lit(m) != 0, score))
    order = [F.desc_nulls_last("score"), F.asc("content_id")]
    top = scored.orderBy(*order).limit(n).withColumn("_g", F.lit(0))
    ranked = top_k_per_group(top, ["_g"], order, n)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "content_id", "title", "year",
        joined_tokens(F.col("genres")).alias("genres"), "vote_average", "popularity", "score",
    )


def _empty_trending(catalog: DataFrame) -> DataFrame:
    return catalog.filter(F.lit(False)).select(
        F.lit(None).cast("int").alias("rank"), "content_id", "title", "year",
        F.lit(None).cast("string").alias("genres"), "vote_average", "popularity", F.lit(None).cast("double").alias("score"),
    )
