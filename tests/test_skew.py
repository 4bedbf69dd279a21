"""Hot keys: the balanced join gives the rows of a plain left join, over many tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, plan_text, same_rows
from lendlake.operators import history, quality, skew
from lendlake.sources.files import read_source_table


@pytest.mark.parametrize("hot_rows", [1_000, 1])
def test_salted_detail_join_equals_plain_join(spark, hot_rows):
    root = data_dir("sf0.01")
    valid = quality.validated_applications(read_source_table(spark, root, "application_train"))
    payments = read_source_table(spark, root, "installments_payments")
    salted = history.detail_view(valid, payments, hot_rows=hot_rows)
    right = payments.withColumnRenamed("SK_ID_CURR", "_k")
    plain = valid.join(right, F.col("SK_ID_CURR") == F.col("_k"), "left").drop("_k")
    assert salted.columns == plain.columns
    assert same_rows([tuple(r) for r in salted.collect()], [tuple(r) for r in plain.collect()])


@pytest.fixture
def shuffled_joins(spark):
    """Joins shuffle and keep their partitions, as they do when both sides are
    large; on the small test tables Spark would broadcast and merge them."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_key_rows_spread_over_tasks(spark, shuffled_joins):
    root = data_dir("sf0.01")
    valid = quality.validated_applications(read_source_table(spark, root, "application_train"))
    payments = read_source_table(spark, root, "installments_payments")
    bulk = payments.groupBy("SK_ID_CURR").count().orderBy(F.desc("count")).first()
    view = history.detail_view(valid.where(F.col("SK_ID_CURR") == bulk.SK_ID_CURR), payments, hot_rows=50)
    per_task = view.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in per_task) == bulk["count"]
    assert max(r["count"] for r in per_task) < bulk["count"] / 4


def test_salts_follow_the_size_of_the_key(spark):
    rows = spark.range(1_000).selectExpr("CASE WHEN id < 700 THEN 1 WHEN id < 900 THEN 2 WHEN id < 990 THEN id END AS k", "id")
    assert {r.k: r._salts for r in skew.key_salts(rows, "k", 100).collect()} == {1: 7, 2: 2}


def test_detail_view_reads_the_history_twice_at_most(spark):
    root = data_dir("sf0.01")
    valid = quality.validated_applications(read_source_table(spark, root, "application_train"))
    view = history.detail_view(valid, read_source_table(spark, root, "installments_payments"), hot_rows=1_000)
    # The hot keys are found by one scan of the key column; the view itself scans once.
    assert plan_text(view).count("installments_payments.parquet") == 1
