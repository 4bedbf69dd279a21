"""Repayment behaviour: late instalments, arrears of loans and roll rates of credits.

Every payment table is aggregated per key before it is joined, so the bulk servicing
account collapses map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.schemas import BUREAU_KEY, KEY, LOAN_KEY, TARGET

# Shortfalls below this are rounding.
LEAST_SHORTFALL = 0.0005
DUE_DAY, PAID_DAY = "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT"


def known(value: Column) -> Column:
    """The number, or NULL for NaN."""
    return F.when(~F.isnan(value), value)


def payment_delays(payments: DataFrame, key: str = KEY) -> DataFrame:
    """Per applicant: paid instalment rows, those paid after their due day, and the
    summed days late of these. Rows without both days count nowhere."""
    days = known(F.col(PAID_DAY)) - known(F.col(DUE_DAY))
    late = F.when(days > 0, days)
    return payments.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(days).alias("n_paid"), F.count(late).alias("n_late"), F.sum(late).alias("days_late")
    )


def late_payment_rate_by_target(valid: DataFrame, payments: DataFrame) -> DataFrame:
    """Per default label: paid rows, late rows, their share, and the mean days late."""
    totals = (
        valid.select(KEY, TARGET)
        .join(payment_delays(payments).where("n_paid > 0"), KEY)
        .groupBy(TARGET)
        .agg(F.sum("n_paid").alias("n_paid"), F.sum("n_late").alias("n_late"), F.sum("days_late").alias("days_late"))
    )
    return totals.select(
        TARGET, "n_paid", "n_late", (F.col("n_late") / F.col("n_paid")).alias("late_rate"),
        F.try_divide("days_late", "n_late").alias("mean_days_late"),
    )


def loan_arrears(payments: DataFrame) -> DataFrame:
    """Per earlier loan: instalments, amounts due, paid and short, and how many
    instalments are short. Repeated rows count once; an instalment may be paid in
    several rows, and paying one too much never covers another."""
    amount = lambda name: F.coalesce(known(F.col(name)), F.lit(0.0))
    instalments = (
        payments.where(F.col(LOAN_KEY).isNotNull())
        .distinct()
        .groupBy(LOAN_KEY, "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER")
        .agg(F.max(amount("AMT_INSTALMENT")).alias("due"), F.sum(amount("AMT_PAYMENT")).alias("paid"))
    )
    gap = F.col("due") - F.col("paid")
    short = F.when(gap >= LEAST_SHORTFALL, gap).otherwise(0.0)
    return instalments.withColumn("short", short).groupBy(LOAN_KEY).agg(
        F.count(F.lit(1)).alias("n_instalments"),
        F.sum("due").alias("amount_due"),
        F.sum("paid").alias("amount_paid"),
        F.sum("short").alias("amount_short"),
        F.count_if(F.col("short") > 0).alias("n_short"),
    )


def bureau_status_transitions(balances: DataFrame) -> DataFrame:
    """How often credits move from one status to another within a month, and the share
    of each move among all from the same status. A credit's months meet in one row,
    which holds each distinct month and status once."""
    months = balances.groupBy(BUREAU_KEY).agg(
        F.collect_set(F.struct(F.col("MONTHS_BALANCE").alias("month"), F.col("STATUS").alias("status"))).alias("months")
    )
    moves = months.select("months", F.explode("months").alias("now")).select(
        F.col("now.status").alias("from_status"),
        F.explode(F.filter("months", lambda m: m["month"] == F.col("now.month") + 1)).alias("next"),
    )
    counts = moves.groupBy("from_status", F.col("next.status").alias("to_status")).agg(F.count(F.lit(1)).alias("n_transitions"))
    share = F.col("n_transitions") / F.sum("n_transitions").over(Window.partitionBy("from_status"))
    return counts.withColumn("share", share)


# Expected-result SQL (DuckDB), used by the tests; `valid` is `quality.VALID_CTE_SQL`.
LATE_PAYMENT_RATE_BY_TARGET_CTE_SQL = (
    "SELECT TARGET, count(*) AS n_paid, count(*) FILTER (WHERE paid > due) AS n_late, "
    "count(*) FILTER (WHERE paid > due) / count(*) AS late_rate, avg(paid - due) FILTER (WHERE paid > due) AS mean_days_late "
    "FROM (SELECT SK_ID_CURR, DAYS_INSTALMENT AS due, DAYS_ENTRY_PAYMENT AS paid FROM installments_payments) i "
    "JOIN valid USING (SK_ID_CURR) WHERE due IS NOT NULL AND paid IS NOT NULL AND NOT isnan(due) AND NOT isnan(paid) "
    "GROUP BY TARGET"
)
_AMOUNT = "CASE WHEN {0} IS NULL OR isnan({0}) THEN 0 ELSE {0} END"
LOAN_ARREARS_SQL = (
    f"WITH i AS (SELECT SK_ID_PREV, max({_AMOUNT.format('AMT_INSTALMENT')}) AS due, sum({_AMOUNT.format('AMT_PAYMENT')}) AS paid "
    "FROM (SELECT DISTINCT * FROM installments_payments WHERE SK_ID_PREV IS NOT NULL) "
    "GROUP BY SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER), "
    f"s AS (SELECT *, CASE WHEN due - paid >= {LEAST_SHORTFALL} THEN due - paid ELSE 0 END AS short FROM i) "
    "SELECT SK_ID_PREV, count(*) AS n_instalments, sum(due) AS amount_due, sum(paid) AS amount_paid, "
    "sum(short) AS amount_short, count(*) FILTER (WHERE short > 0) AS n_short FROM s GROUP BY SK_ID_PREV"
)
BUREAU_STATUS_TRANSITIONS_SQL = (
    "WITH b AS (SELECT DISTINCT * FROM bureau_balance), t AS (SELECT x.STATUS AS from_status, y.STATUS AS to_status, "
    "count(*) AS n_transitions FROM b x JOIN b y ON y.SK_ID_BUREAU = x.SK_ID_BUREAU AND y.MONTHS_BALANCE = x.MONTHS_BALANCE + 1 "
    "GROUP BY x.STATUS, y.STATUS) "
    "SELECT *, n_transitions / sum(n_transitions) OVER (PARTITION BY from_status) AS share FROM t"
)
