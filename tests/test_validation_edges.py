"""Validation rules, the survivor choice and typed input on edge-case rows."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, plan_text, same_rows
from lendlake.functions.schemas import typed_columns
from lendlake.operators import quality
from lendlake.sources.files import csv_text_scan, read_source_table

APP_DDL = "SK_ID_CURR bigint, TARGET int, AMT_CREDIT double, AMT_INCOME_TOTAL double, NAME_CONTRACT_TYPE string"


def test_bad_row_does_not_hide_good_row_of_same_key(spark):
    rows = [(1, 0, -5.0, 100.0, "cash"), (1, 0, 400.0, 100.0, "cash")]
    valid = quality.validated_applications(spark.createDataFrame(rows, APP_DDL))
    assert [r.AMT_CREDIT for r in valid.collect()] == [400.0]


@pytest.mark.parametrize("partitions", [1, 2, 5])
def test_survivor_does_not_depend_on_partitioning(spark, partitions):
    rows = [(1, 0, 400.0, 100.0, "cash"), (1, 0, 300.0, 100.0, "cash"), (1, 0, 300.0, 100.0, None)]
    df = spark.createDataFrame(rows, APP_DDL).repartition(partitions)
    assert [tuple(r) for r in quality.validated_applications(df).collect()] == [(1, 0, 300.0, 100.0, "cash")]


def test_survivor_orders_nulls_last_and_strings_by_code_point(spark):
    rows = [(1, 0, 5.0, 1.0, None), (1, 0, 5.0, 1.0, "b"), (1, 0, 5.0, 1.0, "B "), (1, 0, 5.0, 1.0, "é")]
    got = quality.validated_applications(spark.createDataFrame(rows, APP_DDL)).first()
    assert got.NAME_CONTRACT_TYPE == "B "


def test_nan_amount_passes_and_null_fails(spark):
    rows = [(1, 0, float("nan"), 1.0, "a"), (2, 0, None, 1.0, "a"), (3, 0, 0.0, 1.0, "a"), (4, 1, 1.0, float("nan"), "a")]
    keys = sorted(r.SK_ID_CURR for r in quality.validated_applications(spark.createDataFrame(rows, APP_DDL)).collect())
    assert keys == [1, 4]


def test_rejects_and_survivors_give_back_the_input(spark):
    raw = read_source_table(spark, data_dir("odd"), "application_train")
    valid = quality.validated_applications(raw)
    rejects = quality.validation_rejects(raw)
    back = valid.unionByName(rejects.drop("reject_rule"))
    assert same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in raw.collect()])
    counts = {r.rule: r.rejected_rows for r in quality.validation_rule_counts(raw).collect()}
    per_rule = {r.reject_rule: r["count"] for r in rejects.groupBy("reject_rule").count().collect()}
    assert counts == {rule: per_rule.get(rule, 0) for rule in range(1, 6)}
    assert sum(counts.values()) + valid.count() == raw.count()


def test_rejects_keep_copies_of_the_survivor(spark):
    rows = [(1, 0, 5.0, 1.0, "a")] * 3 + [(2, 3, 5.0, 1.0, "a")]
    rejects = quality.validation_rejects(spark.createDataFrame(rows, APP_DDL))
    assert sorted((r.SK_ID_CURR, r.reject_rule) for r in rejects.collect()) == [(1, 2), (1, 2), (2, 4)]


def test_duplicate_applicants_count_versions(spark):
    nan = float("nan")
    rows = [(1, 0, nan, 1.0, None), (1, 0, nan, 1.0, None), (1, 0, 2.0, 1.0, None), (2, 0, 1.0, 1.0, "a"), (None, 0, 1.0, 1.0, "a"), (None, 0, 1.0, 1.0, "a")]
    got = {tuple(r) for r in quality.duplicate_applicants(spark.createDataFrame(rows, APP_DDL)).collect()}
    assert got == {(1, 3, 2)}


def test_typed_text_turns_malformed_values_into_null(spark, scratch_dir):
    # Made-up CSV text with malformed values for the test.
    path = os.path.join(scratch_dir, "typed.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("SK_ID_CURR,TARGET,AMT_CREDIT,AMT_INCOME_TOTAL,NAME_CONTRACT_TYPE\n")
        f.write("1,0,abc,10,cash\n2,0.5,10,10,cash\n3,1.0,NaN,10, cash \n4,1,12.5,10,\n")
    typed = typed_columns(csv_text_scan(spark, path))
    assert typed.schema.simpleString() == (
        "struct<SK_ID_CURR:bigint,TARGET:int,AMT_CREDIT:double,AMT_INCOME_TOTAL:double,NAME_CONTRACT_TYPE:string>"
    )
    rows = {r.SK_ID_CURR: r for r in typed.collect()}
    assert rows[1].AMT_CREDIT is None
    assert rows[2].TARGET is None
    assert rows[3].TARGET == 1 and math.isnan(rows[3].AMT_CREDIT) and rows[3].NAME_CONTRACT_TYPE == " cash "
    assert rows[4].NAME_CONTRACT_TYPE is None
    keys = sorted(r.SK_ID_CURR for r in quality.validated_applications(typed).collect())
    assert keys == [3, 4]


def test_row_rules_reach_the_parquet_scan(spark):
    raw = read_source_table(spark, data_dir("sf0.01"), "application_train")
    plan = plan_text(quality.validated_applications(raw))
    for pushed in ("IsNotNull(SK_ID_CURR)", "GreaterThan(AMT_CREDIT,0.0)", "In(TARGET, [0,1])", "GreaterThan(AMT_INCOME_TOTAL,0.0)"):
        assert pushed in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rule_counts_have_all_rules(spark):
    raw = read_source_table(spark, data_dir("sf0.01"), "application_train")
    got = quality.validation_rule_counts(raw).orderBy("rule").collect()
    assert [(r.rule, r.rule_name) for r in got] == [
        (1, "key_not_null"), (2, "unique_key"), (3, "credit_positive"), (4, "target_binary"), (5, "income_positive")
    ]
    assert all(r.rejected_rows >= 0 for r in got)
    assert quality.validation_rule_counts(raw.where(F.lit(False))).agg(F.sum("rejected_rows")).first()[0] == 0
