"""Streaming jobs: rating upserts, request resolution, monthly volume, film popularity.

Each job reads its log as a file stream, keeps its aggregate in the state
store (no watermark: late rows are never dropped, they update their key),
and writes an exactly-once change log per micro-batch.  The final tables do
not depend on batch boundaries, arrival order or restarts because every
aggregate is order-insensitive (max of a struct, counts and sums) and every
batch write is idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import ratings as rsrc
from ..sources.tables import SCHEMAS
from .changelog import ChangeLog, run_to_end, stream_source, use_rocksdb_state


@dataclass
class StreamTarget:
    """Folders of one streaming job: its checkpoint, its change log and its quarantine."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def _valid_stream(raw: DataFrame) -> DataFrame:
    return rsrc.with_reason(raw)


def _rating_job(spark: SparkSession, source_path: str, target: StreamTarget, keys: list[str], aggregate, max_files: int | None):
    use_rocksdb_state(spark)
    raw = stream_source(spark, source_path, SCHEMAS["rating_log"], max_files)
    tagged = _valid_stream(raw)
    valid = tagged.filter(F.col("reason") == "valid").withColumn("rated_at", rsrc.epoch_seconds_to_ntz("ts"))
    log = ChangeLog(target.table, keys)

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)

    agg = aggregate(valid)
    run_to_end(agg.writeStream.outputMode("update").foreachBatch(sink), target.checkpoint)
    return log


def quarantine_stream(spark: SparkSession, source_path: str, target: StreamTarget, max_files: int | None = None) -> None:
    """Invalid rating rows with their reason, one idempotent folder per batch."""
    raw = stream_source(spark, source_path, SCHEMAS["rating_log"], max_files)
    bad = _valid_stream(raw).filter(F.col("reason") != "valid")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target.quarantine}/batch={batch_id}")

    run_to_end(bad.writeStream.outputMode("append").foreachBatch(sink), f"{target.checkpoint}-quarantine")


def rating_upserts(spark: SparkSession, source_path: str, target: StreamTarget, max_files: int | None = None) -> DataFrame:
    """Current rating per (user, film): latest ts, then latest ingestion, then highest rating."""

    def aggregate(valid: DataFrame) -> DataFrame:
        return valid.groupBy("user_id", "movie_id").agg(
            F.max(F.struct("ts", "ingested_at", "rating")).alias("best"), F.count(F.lit(1)).alias("n_events")
        )

    log = _rating_job(spark, source_path, target, ["user_id", "movie_id"], aggregate, max_files)
    quarantine_stream(spark, source_path, target, max_files)
    cur = log.current(spark)
    return cur.select(
        "user_id", "movie_id", F.col("best.rating").alias("rating"),
        rsrc.epoch_seconds_to_ntz("best.ts").alias("rated_at"), "n_events",
    )


def monthly_volume(spark: SparkSession, source_path: str, target: StreamTarget, max_files: int | None = None) -> DataFrame:
    def aggregate(valid: DataFrame) -> DataFrame:
        month = F.trunc(F.to_date("rated_at"), "month").alias("month")
        return valid.groupBy(month).agg(F.count(F.lit(1)).alias("n_ratings"))

    log = _rating_job(spark, source_path, target, ["month"], aggregate, max_files)
    return log.current(spark).select("month", "n_ratings")


def movie_popularity(spark: SparkSession, source_path: str, target: StreamTarget, max_files: int | None = None) -> DataFrame:
    def aggregate(valid: DataFrame) -> DataFrame:
        return valid.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating"))

    log = _rating_job(spark, source_path, target, ["movie_id"], aggregate, max_files)
    cur = log.current(spark)
    return cur.select("movie_id", "n_ratings", (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating"))


def resolve_requests(
    spark: SparkSession, source_path: str, titles: DataFrame, target: StreamTarget, max_files: int | None = None
) -> DataFrame:
    """Each distinct request once, with its exact normalised title match.

    Retries are dropped by the streaming de-duplication state; the title index
    is a static table joined to every micro-batch.
    """
    from ..functions.text import title_key

    use_rocksdb_state(spark)
    raw = stream_source(spark, source_path, SCHEMAS["rec_requests"], max_files)
    firsts = raw.dropDuplicates(["request_id"]).withColumn("title_key", title_key(F.col("movie_title")))
    resolved = firsts.join(titles, "title_key", "left").select(
        "request_id", "user_id", "requested_at", "title_key", "content_id",
        F.col("content_id").isNotNull().alias("matched"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target.table}/changes/batch={batch_id}")

    run_to_end(resolved.writeStream.outputMode("append").foreachBatch(sink), target.checkpoint)
    return spark.read.parquet(f"{target.table}/changes").drop("batch")


def _stream_sql():
    from ..sources.ratings import VALID_RATINGS_SQL

    upserts = f"""
WITH v AS (SELECT user_id, movie_id, rating, ts, ingested_at FROM rating_log
           WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
             AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, ingested_at DESC, rating DESC) AS pos,
             count(*) OVER (PARTITION BY user_id, movie_id) AS n_events FROM v)
SELECT user_id, movie_id, rating, make_timestamp(ts * 1000000) AS rated_at, n_events FROM r WHERE pos = 1
"""
    popularity = f"""
WITH valid AS ({VALID_RATINGS_SQL})
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM valid GROUP BY movie_id
"""
    return upserts, popularity


RATING_UPSERTS_SQL, MOVIE_POPULARITY_SQL = _stream_sql()
