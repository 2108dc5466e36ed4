"""An exactly-once keyed table fed by a streaming aggregation.

A stateful aggregation in update mode emits, per micro-batch, the current
value of every key that changed.  ``ChangeLog`` writes each batch to its own
``batch=<id>`` folder with overwrite, so a batch replayed after a failure
replaces itself instead of duplicating rows; Spark's checkpoint (offsets and
state) guarantees the replay has the same content.  The current table is the
row of each key from its latest batch, which makes every batch a merge by key
without rewriting the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import ship_package


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a table given as a folder of Parquet files or a single file."""
    ship_package(spark)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return reader.option("pathGlobFilter", p.getName()).parquet(str(p.getParent()))
    return reader.parquet(path)


class ChangeLog:
    """Per-batch changes of a keyed table under ``path``."""

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/changes/batch={batch_id}")

    def current(self, spark: SparkSession) -> DataFrame:
        """Latest row per key across all batches."""
        changes = spark.read.parquet(f"{self.path}/changes")
        values = F.struct(*[c for c in changes.columns if c not in (*self.keys, "batch")])
        return changes.groupBy(*self.keys).agg(F.max_by(values, "batch").alias("_latest")).select(*self.keys, "_latest.*")


def run_to_end(query_builder, checkpoint: str) -> StreamingQuery:
    """Start a stream that processes everything available, then stops."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed), not on the JVM heap."""
    key = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
