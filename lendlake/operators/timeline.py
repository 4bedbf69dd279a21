"""External credits along an applicant's time line: the newest one known on a day, those
open on a day, and the most open at once.

Days are whole numbers within a span of years, so one applicant has a bounded number of
different ones. Rows are brought down to one per applicant and day before they are put
in order, which keeps an applicant with very many rows within what one task handles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.ordering import nulls_last_key, unpack_key
from lendlake.functions.schemas import BUREAU_KEY, KEY, LOAN_KEY
from lendlake.operators.repayment import known

DECISION, OPENED, ENDS = "DAYS_DECISION", "DAYS_CREDIT", "DAYS_CREDIT_ENDDATE"


def latest_before(asked: DataFrame, asked_day: str, events: DataFrame, event_day: str, key: str = KEY) -> DataFrame:
    """For each key and day in `asked`, the columns of the key's latest event on an
    earlier day, or NULLs. Of several events on that day the first counts when ordered by
    their other columns, ascending, NULLs last. Rows without a key or day say nothing."""
    others = [c for c in events.columns if c not in (key, event_day)]
    dated = events.where(F.col(key).isNotNull() & F.col(event_day).isNotNull())
    first = dated.groupBy(key, event_day).agg(F.min(nulls_last_key(others)).alias("_event"))
    found = first.select(key, F.col(event_day).alias("_day"), F.struct(event_day, "_event").alias("_found"))
    days = asked.where(F.col(key).isNotNull()).select(key, F.col(asked_day).alias("_day")).where("_day IS NOT NULL").distinct()
    both = found.withColumn("_asked", F.lit(False)).unionByName(days.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    earlier = Window.partitionBy(key).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    latest = both.withColumn("_latest", F.last("_found", ignorenulls=True).over(earlier)).where("_asked")
    columns = [F.col(f"_latest.{event_day}"), *unpack_key(F.col("_latest._event"), others)]
    return latest.select(key, F.col("_day").alias(asked_day), *columns)


def latest_credit_before_decision(previous: DataFrame, bureau: DataFrame) -> DataFrame:
    """Each earlier application with the applicant's newest credit from before the day
    of decision, and the days between the two. A credit opened on that very day was not
    known yet. An application without such a credit, or without a day, keeps NULLs."""
    loans = previous.select(LOAN_KEY, KEY, "NAME_CONTRACT_STATUS", DECISION).distinct()
    latest = latest_before(loans, DECISION, bureau, OPENED)
    return loans.join(latest, [KEY, DECISION], "left").select(
        LOAN_KEY, KEY, "NAME_CONTRACT_STATUS", DECISION, BUREAU_KEY, OPENED, "CREDIT_TYPE", "AMT_CREDIT_SUM",
        (F.col(DECISION) - F.col(OPENED)).alias("days_between"),
    )


def open_credits_at_decision(previous: DataFrame, bureau: DataFrame) -> DataFrame:
    """Each earlier application with each of the applicant's credits open on the day of
    decision. A credit is open from its first to its last day, both included; without an
    end it stays open, without a start it never is.

    A credit is not compared with applications but with the different days on which its
    applicant had a decision, and copied once for each day it covers. The join is then on
    equal days, so its work follows the size of the result."""
    loans = previous.select(LOAN_KEY, KEY, DECISION).distinct()
    days = loans.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.collect_set(DECISION).alias("_days"))
    covered = F.filter("_days", lambda day: (day >= F.col(OPENED)) & (F.col(ENDS).isNull() | (day <= F.col(ENDS))))
    credits = bureau.where(F.col(OPENED).isNotNull()).distinct().join(days, KEY)
    open_on = credits.select(KEY, BUREAU_KEY, OPENED, ENDS, "AMT_CREDIT_SUM", F.explode(covered).alias(DECISION))
    return loans.join(open_on, [KEY, DECISION]).select(LOAN_KEY, KEY, DECISION, BUREAU_KEY, OPENED, ENDS, "AMT_CREDIT_SUM")


def peak_open_credits(bureau: DataFrame) -> DataFrame:
    """Per applicant: the most credits open on one day, the earliest such day, and the
    amount of the credits open then (unknown ones count as 0). Each credit adds one on
    its first day and takes it away after its last; a running sum over the days follows.
    Applicants whose credits were never open have a peak of 0 and no day."""
    credits = bureau.where(F.col(KEY).isNotNull()).distinct().select(
        KEY, F.col(OPENED).cast("bigint").alias("first"), F.col(ENDS).cast("bigint").alias("last"),
        F.coalesce(known(F.col("AMT_CREDIT_SUM")), F.lit(0.0)).alias("amount"),
    )
    ever_open = F.col("first").isNotNull() & (F.col("last").isNull() | (F.col("last") >= F.col("first")))
    step = lambda day, change: F.struct(day.alias("day"), F.lit(change).cast("bigint").alias("change"))
    steps = F.when(ever_open, F.array(step(F.col("first"), 1), step(F.col("last") + 1, -1))).otherwise(
        F.array(step(F.lit(None).cast("bigint"), 0))
    )
    # An open end gives a step without a day, which must not count.
    dated = credits.select(KEY, F.explode(steps).alias("step")).where("step.day IS NOT NULL OR step.change = 0")
    changes = dated.groupBy(KEY, F.col("step.day").alias("day")).agg(F.sum("step.change").alias("change"))
    so_far = Window.partitionBy(KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.withColumn("open", F.sum("change").over(so_far))
    peaks = running.groupBy(KEY).agg(F.max(F.struct("open", (-F.col("day")).alias("earlier"))).alias("peak")).select(
        KEY, F.col("peak.open").alias("peak_open"), F.when(F.col("peak.open") > 0, -F.col("peak.earlier")).alias("first_day")
    )
    then_open = (F.col("first") <= F.col("first_day")) & (F.col("last").isNull() | (F.col("last") >= F.col("first_day")))
    amounts = credits.join(peaks, KEY).where(then_open).groupBy(KEY).agg(F.sum("amount").alias("amount_open"))
    return peaks.join(amounts, KEY, "left").select(KEY, "peak_open", F.col("first_day").cast("int").alias("first_day"), "amount_open")


# Expected-result SQL (DuckDB), used by the tests.
_BUREAU_ORDER = ", ".join(
    f"{c} ASC NULLS LAST" for c in ("SK_ID_BUREAU", "CREDIT_ACTIVE", "CREDIT_CURRENCY", "CREDIT_DAY_OVERDUE", "DAYS_CREDIT_ENDDATE",
                                    "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "CREDIT_TYPE")
)
LATEST_CREDIT_BEFORE_DECISION_SQL = (
    "WITH b AS (SELECT * FROM bureau WHERE DAYS_CREDIT IS NOT NULL "
    f"QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR, DAYS_CREDIT ORDER BY {_BUREAU_ORDER}) = 1) "
    "SELECT p.*, b.SK_ID_BUREAU, b.DAYS_CREDIT, b.CREDIT_TYPE, b.AMT_CREDIT_SUM, p.DAYS_DECISION - b.DAYS_CREDIT AS days_between "
    "FROM (SELECT DISTINCT SK_ID_PREV, SK_ID_CURR, NAME_CONTRACT_STATUS, DAYS_DECISION FROM previous_application) p "
    "ASOF LEFT JOIN b ON b.SK_ID_CURR = p.SK_ID_CURR AND p.DAYS_DECISION > b.DAYS_CREDIT"
)
_OPEN = "{0} >= DAYS_CREDIT AND ({0} <= DAYS_CREDIT_ENDDATE OR DAYS_CREDIT_ENDDATE IS NULL)"
OPEN_CREDITS_AT_DECISION_SQL = (
    "SELECT p.SK_ID_PREV, p.SK_ID_CURR, p.DAYS_DECISION, b.SK_ID_BUREAU, b.DAYS_CREDIT, b.DAYS_CREDIT_ENDDATE, b.AMT_CREDIT_SUM "
    "FROM (SELECT DISTINCT SK_ID_PREV, SK_ID_CURR, DAYS_DECISION FROM previous_application) p "
    f"JOIN (SELECT DISTINCT * FROM bureau) b ON b.SK_ID_CURR = p.SK_ID_CURR AND {_OPEN.format('p.DAYS_DECISION')}"
)
PEAK_OPEN_CREDITS_SQL = (
    "WITH b AS (SELECT DISTINCT * FROM bureau WHERE SK_ID_CURR IS NOT NULL), "
    "days AS (SELECT DISTINCT SK_ID_CURR, DAYS_CREDIT AS day FROM b WHERE DAYS_CREDIT IS NOT NULL), "
    "counted AS (SELECT d.SK_ID_CURR, d.day, count(*) AS n, "
    "sum(CASE WHEN AMT_CREDIT_SUM IS NULL OR isnan(AMT_CREDIT_SUM) THEN 0 ELSE AMT_CREDIT_SUM END) AS amount "
    f"FROM days d JOIN b ON b.SK_ID_CURR = d.SK_ID_CURR AND {_OPEN.format('d.day')} GROUP BY d.SK_ID_CURR, d.day), "
    "peaks AS (SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY n DESC, day) = 1) "
    "SELECT SK_ID_CURR, coalesce(n, 0) AS peak_open, day AS first_day, amount AS amount_open "
    "FROM (SELECT DISTINCT SK_ID_CURR FROM b) LEFT JOIN peaks USING (SK_ID_CURR)"
)
