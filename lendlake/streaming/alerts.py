"""Alerts for instalments not fully paid 30 days after their due day, kept current while
payment rows arrive in any order.

The stream's state holds the different payment rows of each instalment, which are few, so
a repeated row counts once and the due day and amount may change with any row. Each batch
writes the instalments it changed with what is open on their alert day. A later row can
raise an alert, change it or take it back, so no row comes too late and state is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendlake.functions.schemas import KEY, LOAN_KEY
from lendlake.operators.lateness import NUMBER, VERSION
from lendlake.operators.repayment import DUE_DAY, LEAST_SHORTFALL, PAID_DAY, known
from lendlake.streaming.updates import compact, latest_rows, start_updates

INSTALMENT = (LOAN_KEY, VERSION, NUMBER)
GRACE_DAYS = 30


def open_amounts(payments: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Per instalment (NULL is a value, but not as a loan): `alert_day`, the given days
    after its first due day, and `amount_open`, its largest due amount minus what was paid
    up to then. Works on stored and on streaming rows alike."""
    amount = lambda c: F.coalesce(known(F.col(c)), F.lit(0.0))
    row = F.struct(known(F.col(DUE_DAY)).alias("due"), known(F.col(PAID_DAY)).alias("paid_on"), amount("AMT_INSTALMENT").alias("amount"),
                   amount("AMT_PAYMENT").alias("paid"), F.col(KEY).alias("payer"))
    # Sorted, so that sums do not depend on the order of arrival.
    rows = payments.where(F.col(LOAN_KEY).isNotNull()).groupBy(*INSTALMENT).agg(F.sort_array(F.collect_set(row)).alias("rows"))
    dated = rows.withColumn("alert_day", F.array_min("rows.due") + grace_days)
    in_time = F.filter("rows", lambda r: r["paid_on"] <= F.col("alert_day"))
    paid = F.aggregate(in_time, F.lit(0.0), lambda total, r: total + r["paid"])
    return dated.select(*INSTALMENT, "alert_day", (F.array_max("rows.amount") - paid).alias("amount_open"))


def start_payment_alerts(
    payments: DataFrame, table_root: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start maintaining the alerts from a streaming frame of instalment rows, once or
    continuously (see `start_updates`)."""
    return start_updates(open_amounts(payments), table_root, checkpoint, available_now, processing_time)


def current_alerts(spark: SparkSession, table_root: str, today: float | None = None) -> DataFrame:
    """The alerts as of the last completed batch whose day has come by `today`, or all.
    Instalments without a due day have none."""
    alerts = latest_rows(spark, table_root, INSTALMENT).where(F.col("alert_day").isNotNull() & (F.col("amount_open") >= LEAST_SHORTFALL))
    return alerts if today is None else alerts.where(F.col("alert_day") <= today)


def compact_alerts(spark: SparkSession, table_root: str) -> int | None:
    """See `streaming.updates.compact`."""
    return compact(spark, table_root, INSTALMENT)


# Expected-result SQL (DuckDB), used by the tests.
_AMOUNT = "CASE WHEN {0} IS NULL OR isnan({0}) THEN 0 ELSE {0} END"
_DAY = "CASE WHEN NOT isnan({0}) THEN {0} END"
LATE_PAYMENT_ALERTS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM installments_payments WHERE SK_ID_PREV IS NOT NULL), "
    f"i AS (SELECT *, min({_DAY.format('DAYS_INSTALMENT')}) OVER w + {GRACE_DAYS} AS alert_day, max({_AMOUNT.format('AMT_INSTALMENT')}) OVER w AS due FROM d "
    "WINDOW w AS (PARTITION BY SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER)) "
    "SELECT SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, any_value(alert_day) AS alert_day, "
    f"any_value(due) - coalesce(sum({_AMOUNT.format('AMT_PAYMENT')}) FILTER (WHERE {_DAY.format('DAYS_ENTRY_PAYMENT')} <= alert_day), 0) AS amount_open "
    f"FROM i WHERE alert_day IS NOT NULL GROUP BY SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER HAVING amount_open >= {LEAST_SHORTFALL}"
)
