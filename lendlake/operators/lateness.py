"""How lateness lasts: the longest run of late instalments of a loan, and how long loans
go on before their first late one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.schemas import KEY, LOAN_KEY, TARGET
from lendlake.operators.repayment import DUE_DAY, PAID_DAY, known

VERSION, NUMBER = "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER"
# Days of a loan that are put in order together.
PERIOD_DAYS = 90


def is_late() -> Column:
    """Paid after the due day, or not paid at all."""
    paid = known(F.col(PAID_DAY))
    return paid.isNull() | (paid > F.col(DUE_DAY))


def dated_payments(payments: DataFrame) -> DataFrame:
    """Payment rows of a known loan with a known due day."""
    return payments.where(F.col(LOAN_KEY).isNotNull() & known(F.col(DUE_DAY)).isNotNull())


def longest_late_run(payments: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Per loan: its instalments, the late ones, the length of the longest unbroken run
    of late ones and that run's first due day (the earliest run's, if several are as
    long). Instalments follow each other by due day, then number, then version.

    Consecutive late instalments share the difference between their place in the loan and
    the number of late ones so far. Places are first counted within periods of a loan.
    Of each period only the runs at its two ends and its longest matter to the whole loan,
    so a loan with very many instalments is spread over its periods, and few rows of each
    meet in the end."""
    instalments = dated_payments(payments).groupBy(LOAN_KEY, VERSION, NUMBER).agg(
        F.min(DUE_DAY).alias("due"), F.max(is_late()).alias("late")
    ).withColumn("period", F.floor(F.col("due") / period_days))
    in_order = Window.partitionBy(LOAN_KEY, "period").orderBy("due", F.col(NUMBER).asc_nulls_last(), F.col(VERSION).asc_nulls_last())
    placed = instalments.withColumn("place", F.row_number().over(in_order)).withColumn(
        "run", F.col("place") - F.sum(F.col("late").cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = placed.groupBy(LOAN_KEY, "period", "run").agg(
        F.count_if("late").alias("length"), F.count(F.lit(1)).alias("n"), F.max("place").alias("last"),
        F.min(F.when(F.col("late"), F.col("due"))).alias("start"),
    )
    # Without late instalments a run has length 0. The first run of a period starts at
    # difference 0, the last one is the one with the highest difference.
    run = F.struct("run", "length", "start")
    periods = runs.groupBy(LOAN_KEY, "period").agg(
        F.sum("n").alias("n"), F.sum("length").alias("n_late"), F.min(run).alias("first"), F.max(run).alias("final"),
        F.max(F.struct("length", -F.col("run"), run.alias("run"))).getField("run").alias("longest"),
    )
    before = Window.partitionBy(LOAN_KEY).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    on_time_before = F.coalesce(F.sum(F.col("n") - F.col("n_late")).over(before), F.lit(0))
    kept = periods.withColumn("before", on_time_before).select(
        LOAN_KEY, "period", "before", F.explode(F.array_distinct(F.array("first", "final", "longest"))).alias("run"), "n", "n_late",
    )
    whole = kept.groupBy(LOAN_KEY, (F.col("before") + F.col("run.run")).alias("run")).agg(
        F.sum("run.length").alias("length"), F.min("run.start").alias("start")
    )
    totals = periods.groupBy(LOAN_KEY).agg(F.sum("n").alias("n_instalments"), F.sum("n_late").alias("n_late"))
    longest = whole.groupBy(LOAN_KEY).agg(F.max(F.struct("length", -F.col("run"), "start")).alias("best"))
    return totals.join(longest, LOAN_KEY).select(
        LOAN_KEY, "n_instalments", "n_late", F.col("best.length").alias("longest_run"), F.col("best.start").alias("run_start")
    )


def first_late_survival(valid: DataFrame, payments: DataFrame) -> DataFrame:
    """Per default label and day since a loan's first due day: loans still observed and
    not late before that day, those first late on it, and the share of loans expected to
    get past it without being late (Kaplan-Meier estimate). A loan that was never late
    leaves the count after its last due day instead of counting as good for ever."""
    due = F.col(DUE_DAY)
    loans = dated_payments(payments).where(F.col(KEY).isNotNull()).groupBy(KEY, LOAN_KEY).agg(
        F.min(due).alias("start"), F.min(F.when(is_late(), due)).alias("late"), F.max(due).alias("end")
    )
    # Counted per applicant and day before the labels are joined, so that an account with
    # very many loans comes down to few rows.
    counts = loans.groupBy(KEY, (F.coalesce("late", "end") - F.col("start")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count("late").alias("n_late")
    )
    days = counts.join(valid.select(KEY, TARGET), KEY).groupBy(TARGET, "day").agg(F.sum("n").alias("n"), F.sum("n_late").alias("n_late"))
    by_day = Window.partitionBy(TARGET).orderBy("day")
    at_risk = F.sum("n").over(Window.partitionBy(TARGET).orderBy(F.col("day").desc()))
    passed = days.withColumn("n_at_risk", at_risk).where("n_late > 0").withColumn(
        "survival", F.product(1 - F.col("n_late") / F.col("n_at_risk")).over(by_day)
    )
    return passed.select(TARGET, "day", "n_at_risk", "n_late", "survival")


# Expected-result SQL (DuckDB), used by the tests; `valid` is `quality.VALID_CTE_SQL`.
_LATE = "(DAYS_ENTRY_PAYMENT IS NULL OR isnan(DAYS_ENTRY_PAYMENT) OR DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT)"
_DATED = "SK_ID_PREV IS NOT NULL AND DAYS_INSTALMENT IS NOT NULL AND NOT isnan(DAYS_INSTALMENT)"
LONGEST_LATE_RUN_SQL = (
    f"WITH i AS (SELECT SK_ID_PREV, NUM_INSTALMENT_VERSION AS v, NUM_INSTALMENT_NUMBER AS k, min(DAYS_INSTALMENT) AS due, bool_or({_LATE}) AS late "
    f"FROM installments_payments WHERE {_DATED} GROUP BY ALL), "
    "o AS (SELECT *, row_number() OVER w - count(*) FILTER (WHERE late) OVER w AS run FROM i "
    "WINDOW w AS (PARTITION BY SK_ID_PREV ORDER BY due, k NULLS LAST, v NULLS LAST ROWS UNBOUNDED PRECEDING)), "
    "r AS (SELECT SK_ID_PREV, run, count(*) FILTER (WHERE late) AS length, min(due) FILTER (WHERE late) AS start FROM o GROUP BY ALL), "
    "b AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY SK_ID_PREV ORDER BY length DESC, run) = 1) "
    "SELECT SK_ID_PREV, n_instalments, n_late, length AS longest_run, start AS run_start FROM b JOIN "
    "(SELECT SK_ID_PREV, count(*) AS n_instalments, count(*) FILTER (WHERE late) AS n_late FROM i GROUP BY ALL) USING (SK_ID_PREV)"
)
FIRST_LATE_SURVIVAL_CTE_SQL = (
    f"loans AS (SELECT SK_ID_CURR, SK_ID_PREV, min(DAYS_INSTALMENT) AS start, max(DAYS_INSTALMENT) AS last, "
    f"min(DAYS_INSTALMENT) FILTER (WHERE {_LATE}) AS late FROM installments_payments WHERE {_DATED} GROUP BY ALL), "
    "t AS (SELECT TARGET, coalesce(late, last) - start AS day, late FROM loans JOIN valid USING (SK_ID_CURR)), "
    "e AS (SELECT TARGET, day, count(*) AS n_late FROM t WHERE late IS NOT NULL GROUP BY ALL), "
    "r AS (SELECT e.TARGET, e.day, count(*) AS n_at_risk, any_value(n_late) AS n_late FROM e JOIN t ON t.TARGET = e.TARGET AND t.day >= e.day "
    "GROUP BY ALL) "
    "SELECT TARGET, day, n_at_risk, n_late, product(1 - n_late / n_at_risk) OVER (PARTITION BY TARGET ORDER BY day) AS survival FROM r"
)
