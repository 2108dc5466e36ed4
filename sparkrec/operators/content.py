"""TF-IDF content index and exact content neighbours.

Terms: the lower-cased document's runs of two or more letters, digits or
underscores, stop words removed, then bigrams of consecutive remaining
tokens.  The vocabulary keeps terms found in at least ``min_df`` documents,
then the ``max_features`` with the highest total count (ties by term).
Weights are ``count * (ln((1 + N) / (1 + df)) + 1)``, L2-normalised per
document, with N counting every document, termless ones included.

Neighbour search never stores the N x N similarity matrix: seeds are looked up
in inverted indexes that skip blocks of films which cannot reach their lists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import WORD_TOKEN, ws_tokens
from .common import broadcast_if_small, stored
from .term_search import best_by_terms, film_vectors

MAX_FEATURES = 20000
MIN_DF = 2
TOP_K = 10
NO_SHARED_TOKENS = "general thematic similarity"
LEAST_SCORE = 0.1  # approximate search finds every film that scores this much
SCORE_DIGITS = 9  # sums are rounded this far before ranking so ties do not depend on addition order


def default_stop_words() -> list[str]:
    """Spark's built-in English stop-word list (a parameter of every index job)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def document_terms(documents: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """(content_id, term, count): unigram and bigram counts per document."""
    stops = default_stop_words() if stop_words is None else list(stop_words)
    toks = F.regexp_extract_all(F.lower("document"), F.lit(f"({WORD_TOKEN})"), 1)
    kept = F.filter(toks, lambda t: ~t.isin(stops)) if stops else toks
    df = documents.select("content_id", kept.alias("toks"))
    n = F.size("toks")
    bigrams = F.when(
        n > 1,
        F.zip_with(F.slice("toks", 1, n - 1), F.slice("toks", 2, n - 1), lambda a, b: F.concat(a, F.lit(" "), b)),
    ).otherwise(F.array().cast("array<string>"))
    terms = df.select("content_id", F.explode(F.concat("toks", bigrams)).alias("term"))
    return terms.groupBy("content_id", "term").agg(F.count(F.lit(1)).alias("count"))


def vocabulary(counts: DataFrame, n_documents: int, min_df: int = MIN_DF, max_features: int | None = MAX_FEATURES) -> DataFrame:
    """(term, term_id, df, cf, idf) of the kept terms; term_id is the 0-based code-point rank."""
    stats = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("cf"))
    kept = stats.filter(F.col("df") >= min_df)
    if max_features is not None:
        kept = kept.orderBy(F.desc("cf"), F.asc("term")).limit(max_features)
        ids = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("term")) - 1
        kept = kept.withColumn("term_id", ids.cast("int"))
    else:
        from .ranking import dense_index

        kept = dense_index(kept, "term", "term_id").withColumn("term_id", F.col("term_id").cast("int"))
    idf = F.log((F.lit(1.0) + F.lit(float(n_documents))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return kept.select("term", "term_id", F.col("df").cast("long"), F.col("cf").cast("long"), idf.alias("idf"))


def tfidf_weights(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """(content_id, term, weight) for kept terms; each document's weights have unit norm.

    The vocabulary is capped at ``max_features`` rows, so its broadcast is bounded.
    """
    v = broadcast_if_small(vocab.select("term", "idf"))
    raw = counts.join(v, "term").select("content_id", "term", (F.col("count") * F.col("idf")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("content_id")))
    return raw.select("content_id", "term", (F.col("w") / norm).alias("weight"))


@dataclass
class ContentIndex:
    """A fitted content index: documents, vocabulary and weights."""

    documents: DataFrame
    vocab: DataFrame
    weights: DataFrame
    n_documents: int

    def statistics(self) -> DataFrame:
        spark = self.documents.sparkSession
        n_terms = self.vocab.count()
        n_nonzero = self.weights.count()
        cells = self.n_documents * n_terms
        density = (n_nonzero / cells) if cells else None
        return spark.createDataFrame(
            [(self.n_documents, n_terms, n_nonzero, density)],
            "n_documents bigint, n_terms bigint, n_nonzero bigint, density double",
        )

    def write(self, path: str) -> None:
        """Persist documents, vocabulary and weights as Parquet tables under ``path``."""
        self.documents.write.mode("overwrite").parquet(f"{path}/documents")
        self.vocab.write.mode("overwrite").parquet(f"{path}/vocab")
        self.weights.write.mode("overwrite").parquet(f"{path}/weights")

    @classmethod
    def read(cls, spark, path: str) -> "ContentIndex":
        """Reload an index written by ``write``."""
        docs = spark.read.parquet(f"{path}/documents")
        return cls(docs, spark.read.parquet(f"{path}/vocab"), spark.read.parquet(f"{path}/weights"), docs.count())


def fit_content_index(
    documents: DataFrame, stop_words: list[str] | None = None, min_df: int = MIN_DF, max_features: int | None = MAX_FEATURES
) -> ContentIndex:
    counts = stored(document_terms(documents, stop_words), "term-counts")
    n_docs = documents.count()
    vocab = stored(vocabulary(counts, n_docs, min_df, max_features), "vocabulary")
    return ContentIndex(documents, vocab, stored(tfidf_weights(counts, vocab), "tfidf"), n_docs)


def neighbours(index: ContentIndex, seeds: DataFrame, k: int = TOP_K) -> DataFrame:
    """(seed_id, rank, content_id, score): the k most similar other films per seed.

    Films sharing no term score 0 and fill short lists in content_id order.
    """
    return _nearest(index, seeds, k)


def _nearest(index: ContentIndex, seeds: DataFrame, k: int, least_score: float | None = None) -> DataFrame:
    films = stored(film_vectors(index), "film-vectors")
    asked = films.join(seeds.select(F.col("seed_id").cast("long").alias("id")).distinct(), "id", "left_semi").withColumn("barred", F.array("id"))
    best = best_by_terms(asked, films, k, SCORE_DIGITS, least_score)
    return best.select(F.col("id").alias("seed_id"), F.col("rank").cast("int").alias("rank"), F.col("other").alias("content_id"), "score")


def explanations(pairs: DataFrame, documents: DataFrame, top_terms: int = 6) -> DataFrame:
    """(seed_id, content_id, matched_on): longest shared white-space tokens of both documents."""
    seed_doc = documents.select(F.col("content_id").alias("seed_id"), ws_tokens(F.col("document")).alias("a"))
    cand_doc = documents.select("content_id", ws_tokens(F.col("document")).alias("b"))
    joined = pairs.select("seed_id", "content_id").join(seed_doc, "seed_id", "left").join(cand_doc, "content_id", "left")
    shared = F.filter(F.array_intersect(F.coalesce("a", F.array()), F.coalesce("b", F.array())), lambda t: F.length(t) > 2)
    ordered = F.array_sort(
        shared,
        lambda l, r: F.when(F.length(l) > F.length(r), -1).when(F.length(l) < F.length(r), 1)
        .when(l < r, -1).when(l > r, 1).otherwise(0),
    )
    text = F.array_join(F.slice(ordered, 1, top_terms), ", ")
    return joined.select(
        "seed_id", "content_id", F.when(F.size(shared) > 0, text).otherwise(F.lit(NO_SHARED_TOKENS)).alias("matched_on")
    )


def approximate_neighbours(index: ContentIndex, seeds: DataFrame, k: int = TOP_K, least_score: float = LEAST_SCORE) -> DataFrame:
    """Neighbours that are complete for every film scoring ``least_score`` or more.

    Terms of a seed are probed from the heaviest down until the norm of the
    rest falls below ``least_score``.  Films have unit norm, so one that shares
    only the rest scores less than that.  Every candidate is scored with the
    exact cosine over all shared terms.
    """
    return _nearest(index, seeds, k, least_score)
