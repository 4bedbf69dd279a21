"""Training shards that all carry the corpus mixture.

Rows of every source are put into a seeded random order and given their fractional
rank in it, (rank - offset) / rows of the source, with an offset between 0 and 1 drawn
for each source. Sorting all rows by that fraction interleaves the sources in
proportion, so every contiguous cut of the order holds each source at its share of the
corpus. The offsets spread sources of one or a few rows evenly over the order. The
order is cut into shards whose row counts differ by at most one.

Both ranks are computed without ever sorting a source, or the corpus, in one task:
rows fall into buckets of the ordering key, are numbered within their bucket, and
are shifted by the row counts of the earlier buckets. The buckets follow the
session's shuffle partitions (eight for each), so they grow with the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.llm.tables import shuffle_partitions, table
from lendlake.session import stored_copy

BUCKETS_PER_PARTITION = 8
# Bytes a stored row takes beside its text.
ROW_OVERHEAD = 8


def interleaved_shards(
    docs: DataFrame, shards: int, seed: int = 42, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """Shard and slot of every row of `docs`.

    Returns id_col, `size` (UTF-8 bytes of the text plus 8), `text_crc32`, `source`,
    `shard` in [0, shards) and `slot`, gapless from 0 within the shard. A NULL text
    counts as empty, NULL sources form one source, repeated rows are placed one by
    one, and other columns are ignored. An empty table gives no rows.
    """
    buckets = BUCKETS_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored_copy(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.col(source_col).alias("source"),
        ).withColumn("shuffled", F.xxhash64(F.lit(seed), "id", "text_crc32", "size")),
        "shard-rows",
    )
    top_bits = F.shiftright("shuffled", 32) + F.lit(1 << 31)
    rows = rows.withColumn("bucket", F.shiftright(top_bits * buckets, 32))

    in_source = Window.partitionBy("source").orderBy("bucket")
    offsets = (
        rows.groupBy("source", "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.col("source").alias("o_source"),
            F.col("bucket").alias("o_bucket"),
            (F.sum("n").over(in_source) - F.col("n")).alias("before"),
            F.sum("n").over(Window.partitionBy("source")).alias("source_rows"),
        )
    )
    in_bucket = Window.partitionBy("source", "bucket").orderBy("shuffled", "id", "text_crc32", "size")
    # Between 0 and 1, from 32 bits of the hash.
    offset = (F.xxhash64(F.lit(seed), "source").bitwiseAND(0xFFFFFFFF) + 1) / F.lit(float(1 << 32))
    fraction = (F.col("before") + F.col("in_bucket") - offset) / F.col("source_rows")
    ranked = stored_copy(
        rows.withColumn("in_bucket", F.row_number().over(in_bucket))
        .join(offsets, F.col("source").eqNullSafe(F.col("o_source")) & (F.col("bucket") == F.col("o_bucket")))
        .select("id", "size", "text_crc32", "source", "shuffled", fraction.alias("fraction"))
        .withColumn("bucket", F.floor(F.col("fraction") * buckets)),
        "shard-ranks",
    )

    # One row for each bucket at most, which bounds both the single-task window and the broadcast.
    in_order = Window.orderBy("bucket")
    totals = ranked.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).select(
        "bucket",
        (F.sum("n").over(in_order) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy(F.lit(0))).alias("total"),
    )
    position = F.col("before") + F.row_number().over(
        Window.partitionBy("bucket").orderBy("fraction", "source", "shuffled", "id", "text_crc32", "size")
    ) - 1
    placed = ranked.join(F.broadcast(totals), "bucket").withColumn("position", position)
    shard = F.expr(f"position * {shards} div total")
    return placed.withColumn("shard", shard).select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        "source",
        F.col("shard").cast("int").alias("shard"),
        (F.col("position") - F.expr(f"(shard * total + {shards - 1}) div {shards}")).cast("long").alias("slot"),
    )


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by at most one."""
    placed = interleaved_shards(table(spark, sf_dir, "documents"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
