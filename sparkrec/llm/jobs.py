"""The corpus operators applied to a folder of tables.

Every job takes ``(spark, data_dir)``, reads its whole table and returns one
DataFrame; the operators' modules describe the methods and the odd cases.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.exact_dedup import exact_duplicates
from sparkrec.llm.fill_middle import fill_in_middle, original_text, pieces_of
from sparkrec.llm.lexical_search import search
from sparkrec.llm.license_scan import scan_licenses
from sparkrec.llm.line_dedup import remove_shared_passages
from sparkrec.llm.minmax_dedup import similar_documents
from sparkrec.llm.packing import pack_documents
from sparkrec.llm.quality import grades, train_quality
from sparkrec.llm.sentence_pieces import decode_ids, encode_texts
from sparkrec.llm.sharding import assign_shards
from sparkrec.llm.simhash_dedup import near_duplicates
from sparkrec.llm.topk_search import exact_top_k
from sparkrec.llm.toxicity import toxicity, train_toxicity
from sparkrec.llm.training_sample import held_out

SHARDS = 40
NEIGHBOURS = 5
FOUND_DOCUMENTS = 20
QUERY_STEP = 50


PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 1024
TOXIC_FROM = 0.5
GOOD_GRADE, GOOD_FROM = 1, 0.5


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest inner products of every 50th vector id against all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_top_k(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0), NEIGHBOURS)


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays and the size of its group."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def shard_by_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of the same source mixture, row counts at most one apart."""
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def piece_ids_and_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text decoded from them, as digests."""
    model = tokenizer_path(PIECE_MODEL)
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def pack_by_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, similar documents side by side."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER), SEQUENCE_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near-duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def score_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of every document to be toxic, learned outside a held-out fifth of the labels."""
    docs = read_table(spark, data_dir, "documents")
    scores = docs.select("doc_id", toxicity(docs, train_toxicity(docs, read_table(spark, data_dir, "labels"))).alias("score"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def grade_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents")
    grade = grades(docs, train_quality(docs, read_table(spark, data_dir, "labels"), "quality"), GOOD_GRADE)
    return docs.select("doc_id", grade.alias("grade")).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "grade.*").withColumn("kept", (F.col("tail_probability") >= GOOD_FROM))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the multi-line passages that earlier documents hold."""
    return remove_shared_passages(read_table(spark, data_dir, "documents")).select("doc_id", "removed_lines", "text")


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document, with the best covered share of a template as score."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    starts, named = F.col("mentions.first_word"), F.array_distinct("mentions.label")
    covered = F.filter("spans", lambda span: span["named"])
    score = F.greatest(F.coalesce(F.array_max("spans.covered"), F.lit(0.0)), F.when(F.size("mentions") > 0, 1.0).otherwise(0.0))
    return found.select(
        "doc_id", "n_words", F.size("mentions").cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(named), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, F.transform(covered, lambda span: span["label"]))), ",").alias("labels"), score.alias("score"))


def search_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that answer each benchmark item best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), FOUND_DOCUMENTS)


def make_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents and the texts rebuilt from them, as digests."""
    examples = fill_in_middle(read_table(spark, data_dir, "documents"))
    pieces = pieces_of(F.col("output"), F.col("form"))
    return examples.select("doc_id", "n", "form", F.length(pieces["prefix"]).cast("bigint").alias("prefix_chars"), F.length(pieces["middle"]).cast("bigint").alias("middle_chars"),
                           F.sha2("output", 256).alias("output_sha256"), F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of documents that share four fifths of their word pairs."""
    return similar_documents(read_table(spark, data_dir, "documents"))
