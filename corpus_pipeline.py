"""Cleans a document table and packs it into training sequences, stage by stage.

Each stage takes the documents that its predecessor kept, and every stage but
the last returns them with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm import jobs
from sparkrec.llm.line_dedup import remove_shared_passages
from sparkrec.llm.packing import pack_documents
from sparkrec.llm.quality import grades, train_quality
from sparkrec.llm.simhash_dedup import drop_near_duplicates
from sparkrec.llm.toxicity import toxicity, train_toxicity
from sparkrec.operators.common import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likely to be of good quality."""
    model = train_quality(docs, jobs.read_table(spark, data_dir, "labels"), "quality")
    return docs.filter(grades(docs, model, jobs.GOOD_GRADE)["tail_probability"] >= jobs.GOOD_FROM)


def keep_harmless(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not likely to be toxic."""
    model = train_toxicity(docs, jobs.read_table(spark, data_dir, "labels"))
    return docs.filter(toxicity(docs, model) < jobs.TOXIC_FROM)


def remove_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each without the passages that earlier ones hold; ``n_chars`` follows the text."""
    cleaned = remove_shared_passages(docs, counted=None)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in sequences of 1024, similar documents side by side."""
    return pack_documents(docs, jobs.tokenizer_path(jobs.BYTE_TOKENIZER), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_harmless),
    ("line dedup", remove_passages),
    ("near-duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written as Parquet and read again."""
    docs = jobs.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
