"""Session settings and the shared work folder.

Jobs that materialise intermediate or demonstration tables write them under the
shared folder the cluster names in `spark.checkpoint.dir`, which every executor
can reach. Only a local session without that setting gets a private temporary
folder; a cluster session without it is an error rather than a silent write to
one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins from
# runtime sizes (broadcasting a side only when its measured size is under the
# threshold) and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def sizing_conf(input_bytes: int, cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition settings for a run over about `input_bytes` of Parquet on
    `cores` executor cores: scan splits and shuffle targets of `partition_bytes`
    (which fit executor memory with room to spare), and initial shuffle
    partitions of one per `partition_bytes` of input, at least two and at most
    eight waves of tasks. Shuffles carry far less than the input after pruning
    and map-side aggregation, adaptive execution merges partitions that come out
    small, and the cap keeps the map-output bookkeeping (maps times reducers)
    within what the driver handles."""
    partitions = min(max(cores * 2, -(-input_bytes // partition_bytes)), cores * 8)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes * 4),
    }


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; set a private one only for a
    local session that has none."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendlake-"))
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job under the shared folder."""
    return f"{shared_folder(spark)}/lendlake/{name}-{uuid.uuid4().hex[:12]}"


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """`df` written once as Parquet under a new work folder and read back.

    This cuts the lineage like `checkpoint()`, but computes `df` only once (a
    reliable checkpoint of an uncached frame computes it a second time to write
    it), and a lost executor then re-reads files instead of recomputing.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_buckets(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """`df` written once like `stored_copy`, with its rows dealt into buckets by `key`.

    Joins on `key` then read the buckets as they are and move the other side only, which
    pays for wide rows that are joined to narrow ones. Rows keep their place while they are
    written: every task writes a file for each bucket."""
    spark, path = df.sparkSession, work_folder(df.sparkSession, name)
    table = "lendlake_" + uuid.uuid4().hex
    df.write.bucketBy(buckets, key).option("path", path).option("compression", "zstd").saveAsTable(table, format="parquet")
    stored = spark.table(table)
    # The frame knows its files by now. They lie outside the warehouse, so they stay.
    spark.sql(f"DROP TABLE {table}")
    return stored
