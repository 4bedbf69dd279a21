"""Continuous landing of history files into bronze.

New CSV files in a landing folder are read as a file stream, stamped with the
ingest date and appended to the bronze table in year/month/day folders. The file
sink's commit log and the query checkpoint record which files and batches are
done, so after a stop the query resumes where it was: no file lands twice and
none is skipped. Readers of the bronze folder see only committed files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lendlake.functions.schemas import DATE_COLUMNS
from lendlake.sources.files import CSV_READ_OPTIONS
from lendlake.sources.sinks import stamp_ingest_date


def start_bronze_ingest(
    spark: SparkSession,
    landing: str,
    bronze_path: str,
    checkpoint: str,
    schema: T.StructType,
    ingest_date: dt.date,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start landing the CSV files that appear in `landing`. Their
    header must name the columns of `schema` in its order; another file stops the stream."""
    reader = spark.readStream.schema(schema).options(**CSV_READ_OPTIONS, multiLine=True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stamped = stamp_ingest_date(reader.csv(landing), ingest_date)
    writer = (
        stamped.writeStream.format("parquet")
        .partitionBy(*DATE_COLUMNS)
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
