"""Refreshing only what changed, erasing across a stop, alerts from a stream, and reading
one export in parallel."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from functools import reduce

import pytest

from conftest import data_dir, same_rows
from lendlake.functions import schemas as S
from lendlake.operators import marts
from lendlake.plans import queries as Q
from lendlake.plans.silver import build_silver
from lendlake.sources import files
from lendlake.sources.sinks import parquet_sink, partitioned_parquet_sink, stamp_ingest_date
from lendlake.streaming.alerts import compact_alerts, current_alerts, open_amounts, start_payment_alerts
from test_storage_and_jobs import new_dir, rows

DAY = dt.date(2024, 1, 31)


def gold(spark, folder: str, name: str):
    return rows(spark.read.parquet(os.path.join(folder, name)))


def expected(tables: dict, name: str):
    return rows(getattr(marts, name)(build_silver(*[tables[t] for t in S.SILVER_INPUTS], DAY)))


def test_alerts_from_a_stream_equal_those_of_the_table(spark, scratch_dir):
    payments = Q._table(spark, data_dir("odd"), S.INSTALLMENTS)
    folder = new_dir(scratch_dir, "alerts")
    payments.repartition(4).write.parquet(f"{folder}/staged")
    os.makedirs(f"{folder}/landing")
    seen = []
    for name in sorted(n for n in os.listdir(f"{folder}/staged") if n.endswith(".parquet")):
        shutil.copy(f"{folder}/staged/{name}", f"{folder}/landing/{name}")
        stream = spark.readStream.schema(payments.schema).parquet(f"{folder}/landing")
        start_payment_alerts(stream, f"{folder}/table", f"{folder}/checkpoint").awaitTermination()
        seen.append(current_alerts(spark, f"{folder}/table").count())
        if len(seen) == 2:
            compact_alerts(spark, f"{folder}/table")
    want = open_amounts(payments).where("alert_day IS NOT NULL AND amount_open >= 0.0005")
    assert seen[0] > 0 and seen[-1] == want.count()
    assert sorted(map(str, rows(current_alerts(spark, f"{folder}/table")))) == sorted(map(str, rows(want)))
    assert current_alerts(spark, f"{folder}/table", today=-1_000).count() == want.where("alert_day <= -1000").count()


def test_payment_after_the_alert_day_does_not_count(spark):
    columns = "SK_ID_CURR long, SK_ID_PREV long, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER int, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double"
    made = [(1, 1, 1.0, 1, -50.0, -20.0, 10.0, 4.0), (1, 1, 1.0, 1, -50.0, -20.0, 10.0, 4.0), (1, 1, 1.0, 1, -40.0, -19.0, 10.0, 6.0), (1, 2, None, 1, None, -1.0, 5.0, None)]
    assert {tuple(r) for r in open_amounts(spark.createDataFrame(made, columns)).collect()} == {(1, 1.0, 1, -20.0, 6.0), (2, None, 1, None, 5.0)}


def test_one_export_is_read_by_several_tasks(spark, scratch_dir):
    payments = Q._table(spark, data_dir("sf0.01"), S.INSTALLMENTS)
    path = new_dir(scratch_dir, "csv") + "/payments"
    files.write_csv(payments, path, 1)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        assert files.csv_scan(spark, path, payments.schema).rdd.getNumPartitions() == 1
        split = files.csv_scan(spark, path, payments.schema, multi_line=False)
        assert split.rdd.getNumPartitions() > 3 and same_rows(rows(split), rows(payments))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_propensity_after_a_counted_write(spark, scratch_dir):
    """A write that counts its rows leaves a listener in the session that can't be sent to tasks."""
    parquet_sink(spark.range(5), new_dir(scratch_dir, "counted"))
    got = Q.first_credit_propensity(spark, data_dir("sf0.01")).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, len(got) + 1))
    assert got == sorted(got, key=lambda r: (-r.propensity, r.SK_ID_CURR))
