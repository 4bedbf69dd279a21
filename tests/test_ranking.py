"""Regional ranks and quantiles against brute-force versions."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from lendlake.operators import quality, ranking
from lendlake.sources.files import read_source_table


@pytest.fixture(scope="module")
def skewed(spark):
    """One region with most rows and heavy ties, small regions, a NULL region,
    NaN amounts and a single-row region; all values are made up for the test."""
    rnd = random.Random(5)
    rows = []
    key = 0
    for _ in range(30_000):
        key += 1
        rows.append((key, 0.5, float(rnd.choice([100, 200, 200, 300, 5000]) + rnd.randrange(0, 400) * (rnd.random() < 0.5))))
    for region, n in ((0.25, 150), (0.125, 7), (None, 60), (0.75, 1), (0.0625, 650)):
        for _ in range(n):
            key += 1
            rows.append((key, region, float(rnd.randrange(1, 50))))
    for region in (0.5, None, 0.125):
        for _ in range(3):
            key += 1
            rows.append((key, region, float("nan")))
    return spark.createDataFrame(rows, "SK_ID_CURR bigint, REGION_POPULATION_RELATIVE double, AMT_CREDIT double")


def test_ranks_without_broadcasts(spark, skewed):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = ranking.rank_desc_within(skewed, "REGION_POPULATION_RELATIVE", "AMT_CREDIT", "rk", buckets=16)
        assert {r.SK_ID_CURR: r.rk for r in got.collect()} == window_ranks(skewed)
        approx = ranking.approx_rank_desc_within(skewed, "REGION_POPULATION_RELATIVE", "AMT_CREDIT", "rank_credit_region")
        _check_approx(approx.collect(), window_ranks(skewed))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_large_region_spreads_over_buckets(skewed):
    counts = skewed.groupBy("REGION_POPULATION_RELATIVE", "AMT_CREDIT").agg(F.count(F.lit(1)).alias("_n"))
    bounds = ranking._boundaries(counts, "REGION_POPULATION_RELATIVE", "AMT_CREDIT", 16, 64)
    binned = ranking._with_bucket(counts, "REGION_POPULATION_RELATIVE", "AMT_CREDIT", bounds)
    sizes = [r["count"] for r in binned.where("REGION_POPULATION_RELATIVE = 0.5").groupBy("_b").count().collect()]
    assert len(sizes) >= 12 and max(sizes) <= 3 * sum(sizes) / 16


def window_ranks(df):
    w = Window.partitionBy("REGION_POPULATION_RELATIVE").orderBy(F.col("AMT_CREDIT").desc())
    return {r.SK_ID_CURR: r.rk for r in df.select("SK_ID_CURR", F.rank().over(w).alias("rk")).collect()}


@pytest.mark.parametrize("buckets", [None, 1, 7, 1_024])
def test_bucketed_rank_equals_window_rank(skewed, buckets):
    got = ranking.rank_desc_within(skewed, "REGION_POPULATION_RELATIVE", "AMT_CREDIT", "rk", buckets=buckets)
    assert got.count() == skewed.count()
    assert {r.SK_ID_CURR: r.rk for r in got.collect()} == window_ranks(skewed)


def test_rank_on_real_applicants(spark):
    valid = quality.validated_applications(read_source_table(spark, data_dir("sf0.1"), "application_train"))
    got = {r.SK_ID_CURR: r.rank_credit_region for r in ranking.rank_credit_in_region(valid).collect()}
    assert got == window_ranks(valid)


def _check_approx(rows, exact):
    by_region = defaultdict(list)
    for r in rows:
        by_region[r.REGION_POPULATION_RELATIVE].append(r)
    for region, members in by_region.items():
        allowed = math.floor(0.01 * len(members))
        value_of = {}
        for r in members:
            assert r.rank_credit_region >= 1
            assert abs(r.rank_credit_region - exact[r.SK_ID_CURR]) <= allowed, (region, r, exact[r.SK_ID_CURR], allowed)
            amount = "nan" if math.isnan(r.AMT_CREDIT) else r.AMT_CREDIT
            assert value_of.setdefault(amount, r.rank_credit_region) == r.rank_credit_region
        numbers = sorted((r.AMT_CREDIT, r.rank_credit_region) for r in members if not math.isnan(r.AMT_CREDIT))
        assert all(a[1] >= b[1] for a, b in zip(numbers, numbers[1:]))


def test_approx_rank_within_one_percent(skewed):
    got = ranking.approx_rank_desc_within(skewed, "REGION_POPULATION_RELATIVE", "AMT_CREDIT", "rank_credit_region")
    assert got.count() == skewed.count()
    _check_approx(got.collect(), window_ranks(skewed))


def test_approx_rank_on_real_applicants(spark):
    valid = quality.validated_applications(read_source_table(spark, data_dir("sf0.1"), "application_train"))
    got = ranking.approx_rank_credit_in_region(valid)
    _check_approx(got.collect(), window_ranks(valid))


def test_approx_quantiles_positions(spark, skewed):
    got = {r.REGION_POPULATION_RELATIVE: r for r in ranking.approx_credit_quantiles_by_region(skewed).collect()}
    values = defaultdict(list)
    for r in skewed.collect():
        if not math.isnan(r.AMT_CREDIT):
            values[r.REGION_POPULATION_RELATIVE].append(r.AMT_CREDIT)
    assert set(got) == set(values)
    for region, amounts in values.items():
        amounts.sort()
        n = len(amounts)
        assert got[region].n_applicants == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, got[region].credit_p50), (0.9, got[region].credit_p90)):
            target = math.ceil(q * n)
            lo, hi = amounts[max(0, target - 1 - slack)], amounts[min(n - 1, target - 1 + slack)]
            assert lo <= value <= hi

