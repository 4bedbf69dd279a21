"""Per-applicant payment features kept current while instalment rows arrive.

The running aggregate lives in Structured Streaming's state store (one state row per
applicant, checkpointed with the source offsets), and `streaming.updates` keeps the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendlake.functions.schemas import KEY
from lendlake.operators.features import payment_features
from lendlake.streaming.updates import compact, latest_rows, start_updates


def start_payment_features(
    payments: DataFrame, table_root: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start maintaining payment features from a streaming frame of instalment rows, once
    or continuously (see `start_updates`)."""
    return start_updates(payment_features(payments), table_root, checkpoint, available_now, processing_time)


def current_payment_features(spark: SparkSession, table_root: str) -> DataFrame:
    """The features as of the last completed batch, per applicant (NULL one group)."""
    return latest_rows(spark, table_root, [KEY])


def compact_payment_features(spark: SparkSession, table_root: str) -> int | None:
    """See `streaming.updates.compact`."""
    return compact(spark, table_root, [KEY])
