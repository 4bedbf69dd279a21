"""Ranks and quantiles of loan amounts within regions.

Regions are few and heavily skewed, so a plain `rank() OVER (PARTITION BY
region ORDER BY amount DESC)` sorts the largest region inside one task. The
exact rank here avoids that:

1. rows are counted per distinct (region, amount), a map-side combined
   aggregate, so a heavily repeated amount becomes one row;
2. a quantile sketch per region over its rows cuts the amounts into value buckets,
   whose number follows the session's shuffle partitions. The boundaries are
   computed once and stored, so every branch of the plan, and every recomputation
   after a lost executor, assigns the same buckets;
3. a window per (region, bucket) gives the count of larger amounts inside the
   bucket, and a window over the per-bucket totals (at most one row per bucket
   and region) gives the count in the region's higher buckets;
4. the rank, 1 plus the count of strictly larger amounts, is joined back to the
   rows on (region, amount) with NULL-safe keys.

All joins are plain: Spark broadcasts a stored table if it is small, and adaptive
execution splits the tasks of a region or amount with very many rows otherwise.

Ranks equal those of the plain window, ties sharing a rank and leaving gaps.
NaN counts above every number and all NaNs tie, as in Spark's ordering of
doubles.

The approximate rank is 1 plus the exact row count of the region's higher
buckets of a finer row-level sketch, off by at most the rows of the row's own
bucket; nothing is sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.schemas import CREDIT, KEY, RANK, REGION
from lendlake.session import stored_copy

# Buckets per region of the exact rank, for each shuffle partition.
BUCKETS_PER_PARTITION = 8
# Every this many boundaries one goes into the coarse index of `_bucket`.
COARSE_STEP = 32


def _at_or_below(bounds: Column, value: Column) -> Column:
    return F.size(F.filter(bounds, lambda b: b <= value))


def _bucket(value: Column, bounds: Column, coarse: Column) -> Column:
    """Bucket of a value: the number of (sorted) boundaries at or below it.

    Counted in two steps so that a row compares with about 2 * sqrt(n) of the
    n boundaries instead of all of them: `coarse` holds every `COARSE_STEP`-th
    boundary; the count of coarse boundaries at or below the value picks one
    slice of `COARSE_STEP` boundaries, which is counted in full. NaN, which the
    sketch never sees, gets a bucket above all others.
    """
    k = _at_or_below(coarse, value)
    fine = F.slice(bounds, (k - 1) * COARSE_STEP + 1, F.lit(COARSE_STEP))
    below = F.when(k == 0, F.lit(0)).otherwise((k - 1) * COARSE_STEP + _at_or_below(fine, value))
    return F.when(F.isnan(value), F.size(bounds) + 1).otherwise(below)


def _boundaries(df: DataFrame, group: str, value: str, buckets: int, accuracy: int) -> DataFrame:
    """Per group, the distinct values among `buckets + 1` approximate quantiles of its
    non-NaN values. A sketch's result depends on the order in which partial sketches
    merge, so it is computed once and stored."""
    fractions = [i / buckets for i in range(buckets + 1)]
    numbers = F.when(~F.isnan(value), F.col(value).cast("double"))
    bounds = F.coalesce(F.array_distinct(F.percentile_approx(numbers, fractions, accuracy)), F.array().cast("array<double>"))
    sketch = df.groupBy(F.col(group).alias("_g")).agg(bounds.alias("_bounds"))
    return stored_copy(sketch.withColumn("_coarse", F.filter("_bounds", lambda b, i: i % COARSE_STEP == 0)), "rank-boundaries")


def _with_bucket(df: DataFrame, group: str, value: str, bounds: DataFrame) -> DataFrame:
    """Each row with `_b`, its bucket among its group's boundaries."""
    joined = df.join(bounds, df[group].eqNullSafe(bounds["_g"]))
    return joined.withColumn("_b", _bucket(F.col(value), F.col("_bounds"), F.col("_coarse"))).drop("_g", "_bounds", "_coarse")


def _bucket_totals(binned: DataFrame, group: str, weight: Column) -> DataFrame:
    """Per (group, bucket): `_t`, the summed weight of the bucket, and
    `_above_b`, the summed weight of all higher buckets of the group."""
    totals = binned.groupBy(group, "_b").agg(F.sum(weight).alias("_t"))
    higher = Window.partitionBy(group).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn("_above_b", F.coalesce(F.sum("_t").over(higher), F.lit(0)))


def _with_higher(binned: DataFrame, totals: DataFrame, group: str) -> DataFrame:
    """`binned` with `_above_b`, the weight in the higher buckets of its group."""
    t = totals.select(F.col(group).alias("_g"), F.col("_b").alias("_tb"), "_above_b")
    return binned.join(t, binned[group].eqNullSafe(t["_g"]) & (binned["_b"] == t["_tb"])).drop("_g", "_tb")


def value_ranks(counts: DataFrame, group: str, value: str, n: str, out: str, bounds: DataFrame | None = None) -> DataFrame:
    """(group, value, out) of `counts`, which holds each value of a group once, with the
    number `n` of its rows: 1 plus the rows of the group with a strictly larger value.
    `bounds` cuts the values into buckets, by default into about equally many each."""
    if bounds is None:
        bounds = _boundaries(counts, group, value, *_exact_buckets(counts))
    binned = _with_bucket(counts, group, value, bounds)
    larger_in_bucket = Window.partitionBy(group, "_b").orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    binned = binned.withColumn("_above_in", F.coalesce(F.sum(n).over(larger_in_bucket), F.lit(0)))
    above = F.col("_above_b") + F.col("_above_in")
    return _with_higher(binned, _bucket_totals(binned, group, F.col(n)), group).select(group, value, (F.lit(1) + above).alias(out))


def _exact_buckets(df: DataFrame) -> tuple[int, int]:
    """Buckets per group of an exact rank, and the accuracy of their sketch."""
    buckets = BUCKETS_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return buckets, 4 * buckets


def rank_desc_within(df: DataFrame, group: str, value: str, out: str, buckets: int | None = None) -> DataFrame:
    """Adds `out`: 1 plus the number of rows of the same `group` (NULL one group)
    with a strictly larger `value`, so ties share a rank and leave gaps."""
    buckets, accuracy = (buckets, 4 * buckets) if buckets else _exact_buckets(df)
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    ranks = value_ranks(counts, group, value, "_n", out, _boundaries(df, group, value, buckets, accuracy))
    ranked = ranks.select(F.col(group).alias("_rg"), F.col(value).alias("_rv"), F.col(out).cast("int").alias(out))
    return df.join(ranked, df[group].eqNullSafe(ranked["_rg"]) & df[value].eqNullSafe(ranked["_rv"])).drop("_rg", "_rv")


def numbered(df: DataFrame, out: str, *order: Column) -> DataFrame:
    """Adds `out`: 1, 2, 3 ... over all rows in the given order, which should tell any two
    rows apart. Rows are dealt into ranges of the order, one per task, and stored so that
    the ranges stay; each is numbered on its own, after the rows of the ranges before it."""
    ranges = stored_copy(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "numbered-ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    placed = ranges.withColumn(out, within).join(offsets, "_range")
    return placed.withColumn(out, (F.col("_before") + F.col(out)).cast("int")).drop("_range", "_before")


def approx_rank_desc_within(df: DataFrame, group: str, value: str, out: str, relative_error: float = 0.01) -> DataFrame:
    """Adds `out`, an approximation of `rank_desc_within` that is at least 1,
    equal for equal values, never larger for a larger value, and off by at most
    `floor(relative_error * n)` for a group of n rows.

    Boundaries sit at `4 / relative_error` evenly spaced quantiles of a sketch
    with rank error `relative_error / 400`, so a bucket holds at most about
    0.26% of its group. A group smaller than the sketch's exact range gets every
    one of its values as a boundary and is ranked exactly. Nothing is sorted:
    the work is two aggregates and two joins.
    """
    buckets = math.ceil(4 / relative_error)
    accuracy = math.ceil(400 / relative_error)
    binned = _with_bucket(df, group, value, _boundaries(df, group, value, buckets, accuracy))
    ranked = _with_higher(binned, _bucket_totals(binned, group, F.lit(1)), group)
    return ranked.withColumn(out, (F.lit(1) + F.col("_above_b")).cast("int")).drop("_b", "_above_b")


def rank_credit_in_region(valid: DataFrame) -> DataFrame:
    """Exact regional rank of each valid applicant's loan amount, largest first."""
    narrow = valid.select(KEY, REGION, CREDIT)
    return rank_desc_within(narrow, REGION, CREDIT, RANK)


def approx_rank_credit_in_region(valid: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate regional rank, within 1% of the region's size by default."""
    narrow = valid.select(KEY, REGION, CREDIT)
    return approx_rank_desc_within(narrow, REGION, CREDIT, RANK, relative_error)


def approx_credit_quantiles_by_region(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per region: exact count of non-NULL, non-NaN amounts and their approximate
    median and 90th percentile (rank error at most `n / accuracy`)."""
    amounts = valid.where(F.col(CREDIT).isNotNull() & ~F.isnan(CREDIT))
    q = F.percentile_approx(CREDIT, [0.5, 0.9], accuracy)
    return (
        amounts.groupBy(REGION)
        .agg(F.count(F.lit(1)).alias("n_applicants"), q.alias("_q"))
        .select(REGION, "n_applicants", F.col("_q")[0].alias("credit_p50"), F.col("_q")[1].alias("credit_p90"))
    )


# Expected-result SQL (DuckDB); the CTE `valid` is `quality.VALID_CTE_SQL`.
RANK_CTE_SQL = (
    "ranked AS (SELECT SK_ID_CURR, REGION_POPULATION_RELATIVE, AMT_CREDIT, "
    "CAST(rank() OVER (PARTITION BY REGION_POPULATION_RELATIVE ORDER BY AMT_CREDIT DESC) AS INTEGER) "
    "AS rank_credit_region FROM valid)"
)
