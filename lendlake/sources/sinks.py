"""Parquet and catalog sinks of the lake layers.

Every write replaces the whole table. Partitioned writes use static overwrite
mode explicitly: dynamic mode would keep earlier ingest dates next to the new
one and features aggregated over the layer would count them twice.

Row counts come from an `Observation` collected during the write itself, so a
table is never scanned again just to be counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.schemas import DATE_COLUMNS

DEFAULT_FILES_PER_DATE = 4


def stamp_ingest_date(df: DataFrame, date: dt.date) -> DataFrame:
    """Append the run's ingest date as constant int columns year, month, day."""
    return df.withColumns(
        {
            "year": F.lit(date.year).cast("int"),
            "month": F.lit(date.month).cast("int"),
            "day": F.lit(date.day).cast("int"),
        }
    )


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation


def partitioned_parquet_sink(df: DataFrame, path: str, files: int | None = DEFAULT_FILES_PER_DATE) -> int:
    """Replace the table at `path` with `df`, laid out in year/month/day
    directories with at most `files` files per date. Returns the rows written.

    With a number, the frame is spread over that many partitions round-robin:
    the date columns are constant within a run, so repartitioning by them would
    put every row in one task. With `files=None` the frame is written as it is
    partitioned, one file per task, which is what large tables want: the number
    of files then follows the data size instead of a fixed count.
    """
    spark = df.sparkSession
    observed, observation = _observed(df if files is None else df.repartition(files))
    with _conf(spark, "spark.sql.sources.partitionOverwriteMode", "static"):
        observed.write.mode("overwrite").partitionBy(*DATE_COLUMNS).parquet(path)
    return int(observation.get["rows"])


def parquet_sink(df: DataFrame, path: str) -> int:
    """Replace the unpartitioned Parquet table at `path`. Returns the rows written."""
    observed, observation = _observed(df)
    observed.write.mode("overwrite").parquet(path)
    return int(observation.get["rows"])


def managed_table_sink(df: DataFrame, name: str, other_location: str | None = None) -> int:
    """Replace the unpartitioned Parquet catalog table `name`, so SQL users
    reach it by name. Returns the rows written.

    The table is a managed table in the session's warehouse. A warehouse folder
    left by an earlier process whose catalog did not survive blocks that, and this
    library deletes no data it did not write in the same run. It is an error, unless
    the caller names `other_location`, a new folder for an external table instead.
    """
    spark = df.sparkSession
    observed, observation = _observed(df)
    try:
        observed.write.mode("overwrite").format("parquet").saveAsTable(name)
        spark.catalog.refreshTable(name)
        return int(observation.get["rows"])
    except Exception as err:
        if "LOCATION_ALREADY_EXISTS" not in str(err):
            raise
        if other_location is None:
            raise FileExistsError(f"the warehouse holds a folder for {name} that no catalog knows; remove it or give other_location") from err
    rows = parquet_sink(df, other_location)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=other_location, source="parquet")
    spark.catalog.refreshTable(name)
    return rows


class _conf:
    """Set a session setting for the duration of a block, then restore it."""

    def __init__(self, spark: SparkSession, key: str, value: str):
        self.spark, self.key, self.value = spark, key, value

    def __enter__(self):
        self.old = self.spark.conf.get(self.key, None)
        self.spark.conf.set(self.key, self.value)

    def __exit__(self, *exc):
        if self.old is None:
            self.spark.conf.unset(self.key)
        else:
            self.spark.conf.set(self.key, self.old)
        return False
