"""A table kept current by a stream: each micro-batch writes the rows it changed.

A batch goes to its own `batch=<id>` folder with overwrite, so a batch replayed after a
failure rewrites the same folder. The current table is, per key, the row of the latest
batch that changed it. Compaction keeps reads bounded while a stream runs for months: it
writes the current table as a snapshot tagged with the last batch it covers, and readers
combine the newest snapshot with the batches after it only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _updates_path(table_root: str) -> str:
    return f"{table_root.rstrip('/')}/updates"


def _snapshots_path(table_root: str) -> str:
    return f"{table_root.rstrip('/')}/snapshots"


def start_updates(
    changed: DataFrame, table_root: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start writing a streaming aggregate's changed rows. With `available_now` the query
    processes what has arrived and stops; otherwise it runs every `processing_time`."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{_updates_path(table_root)}/batch={batch_id}")

    writer = changed.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def _latest_snapshot(spark: SparkSession, table_root: str) -> int | None:
    try:
        row = spark.read.parquet(_snapshots_path(table_root)).agg(F.max("upto")).first()
    except AnalysisException:
        return None
    return None if row is None else row[0]


def latest_rows(spark: SparkSession, table_root: str, keys: Sequence[str], upto: int | None = None) -> DataFrame:
    """Per key (NULL one value), the row of the latest batch (up to `upto` when given),
    starting from the newest snapshot."""
    updates = spark.read.parquet(_updates_path(table_root))
    if upto is not None:
        updates = updates.where(F.col("batch") <= upto)
    base = _latest_snapshot(spark, table_root)
    if base is not None:
        snapshot = spark.read.parquet(_snapshots_path(table_root)).where(F.col("upto") == base)
        updates = updates.where(F.col("batch") > base).unionByName(
            snapshot.withColumnRenamed("upto", "batch").select(*updates.columns)
        )
    values = [c for c in updates.columns if c not in (*keys, "batch")]
    latest = F.max_by(F.struct(*values), F.col("batch")).alias("_latest")
    return updates.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def compact(spark: SparkSession, table_root: str, keys: Sequence[str]) -> int | None:
    """Write the current table as a snapshot covering every batch so far and return that
    batch number (None before the first batch). Run it between triggers; later batches
    stay readable after the snapshot."""
    row = spark.read.parquet(_updates_path(table_root)).agg(F.max("batch")).first()
    upto = None if row is None else row[0]
    if upto is not None:
        latest_rows(spark, table_root, keys, upto).write.mode("overwrite").parquet(f"{_snapshots_path(table_root)}/upto={upto}")
    return upto
