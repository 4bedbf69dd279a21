"""How many different applicants pay, from small daily summaries.

A summary is a HyperLogLog sketch of the applicants who paid on one day. It takes at most
a few kilobytes however many pay, and the union of several days' sketches counts an
applicant once. So any range of days is answered without reading the payments again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.schemas import KEY
from lendlake.operators.repayment import PAID_DAY, known

# 2^12 registers: a standard error of about 1.6%, at most 4 KB a day.
SKETCH_SIZE = 12
WINDOWS = (1, 30, 365)


def daily_payers(payments: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """(day, payers): the sketch of the applicants with a payment on each day."""
    day = F.floor(known(F.col(PAID_DAY))).cast("int")
    paid = payments.where(F.col(KEY).isNotNull()).select(KEY, day.alias("day")).where("day IS NOT NULL")
    return paid.groupBy("day").agg(F.hll_sketch_agg(KEY, size).alias("payers"))


def payers_between(summaries: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """One row with `n_payers`, about how many different applicants paid from `first_day`
    to `last_day`, both included."""
    days = summaries.where(F.col("day").between(first_day, last_day))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("payers")), F.lit(0)).alias("n_payers"))


def rolling_payers(summaries: DataFrame, n_days: int) -> DataFrame:
    """(last_day, n_days, n_payers) for each day with a payer: about how many different
    applicants paid on the `n_days` days that end with it.

    The days are cut into blocks of `n_days`. A range then is the end of one block and the
    start of the next, and both are running unions within their block. So each day is
    merged a fixed number of times, however long the ranges are, and blocks are
    independent of each other."""
    block = F.floor(F.col("day") / n_days)
    up_to = Window.partitionBy("block").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    onwards = Window.partitionBy("block").orderBy(F.col("day").desc()).rangeBetween(Window.unboundedPreceding, 0)
    starts = summaries.withColumn("block", block).select("day", F.hll_union_agg("payers").over(up_to).alias("start"))
    # The first day of a range may have no payer, so it is added without a sketch.
    firsts = summaries.select((F.col("day") - n_days + 1).alias("day"), F.lit(None).cast("binary").alias("payers"), F.lit(True).alias("asked"))
    both = summaries.withColumn("asked", F.lit(False)).unionByName(firsts).withColumn("block", block)
    ends = both.select("day", "asked", F.hll_union_agg("payers").over(onwards).alias("end")).where("asked")
    ranges = starts.join(ends.select((F.col("day") + n_days - 1).alias("day"), "end"), "day")
    payers = F.hll_sketch_estimate(F.hll_union("start", "end", True))
    return ranges.select(F.col("day").alias("last_day"), F.lit(n_days).alias("n_days"), payers.alias("n_payers"))


def distinct_payers(summaries: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """`rolling_payers` for each length of range."""
    return reduce(DataFrame.unionByName, [rolling_payers(summaries, n) for n in windows])


# Exact counts (DuckDB), used by the tests to measure the error.
EXACT_PAYERS_QUERY = (
    "WITH p AS (SELECT DISTINCT SK_ID_CURR, CAST(floor(DAYS_ENTRY_PAYMENT) AS INTEGER) AS day FROM installments_payments "
    "WHERE SK_ID_CURR IS NOT NULL AND DAYS_ENTRY_PAYMENT IS NOT NULL AND NOT isnan(DAYS_ENTRY_PAYMENT)), "
    "d AS (SELECT DISTINCT day AS last_day FROM p), w(n_days) AS (VALUES (1), (30), (365)) "
    "SELECT last_day, n_days, count(DISTINCT SK_ID_CURR) AS n_payers FROM d, w, p "
    "WHERE p.day BETWEEN last_day - n_days + 1 AND last_day GROUP BY ALL"
)
