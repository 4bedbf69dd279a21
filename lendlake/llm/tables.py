"""Reading the corpus tables and small column helpers the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    """How many tasks a shuffle is set to use, the measure of the cluster's parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hex16(value: Column) -> Column:
    """A long as 16 lowercase hex digits of its unsigned value."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def unused(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name
