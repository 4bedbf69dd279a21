"""Late payments, arrears, roll rates and region totals on rows made up for the tests,
and which tables the reports read."""

from __future__ import annotations

import pytest

from conftest import data_dir, plan_text
from fixtures import golden_tables
from lendlake.operators import marts, quality, repayment, reports, scorecard
from lendlake.plans import queries as Q

NAN = float("nan")


def test_late_payments_per_label(spark):
    valid = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 1)], "SK_ID_CURR long, TARGET int")
    rows = [(1, -10.0, -7.0), (1, -10.0, -7.0), (1, -10.0, -12.0), (2, -5.0, -5.0), (2, None, -1.0), (2, -1.0, NAN), (3, -9.0, -9.0), (9, 0.0, 5.0), (None, 0.0, 1.0)]
    payments = spark.createDataFrame(rows, "SK_ID_CURR long, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double")
    got = {r.TARGET: tuple(r)[1:] for r in repayment.late_payment_rate_by_target(valid, payments).collect()}
    assert got == {0: (4, 2, 0.5, 3.0), 1: (1, 0, 0.0, None)}


def test_arrears_never_offset_each_other(spark):
    rows = [
        (7, 1.0, 1, 100.0, 40.0), (7, 1.0, 1, 100.0, 20.0), (7, 1.0, 1, 100.0, 20.0), (7, 1.0, 2, 50.0, 90.0), (7, None, 3, 10.0, None),
        (8, 1.0, 1, 5.0, 4.9999), (8, 1.0, 2, NAN, 3.0), (None, 1.0, 1, 9.0, 0.0),
    ]
    columns = "SK_ID_PREV long, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER int, AMT_INSTALMENT double, AMT_PAYMENT double"
    got = {r.SK_ID_PREV: tuple(r)[1:] for r in repayment.loan_arrears(spark.createDataFrame(rows, columns)).collect()}
    assert got[7] == (3, 160.0, 150.0, 50.0, 2)
    assert got[8] == pytest.approx((2, 5.0, 7.9999, 0.0, 0))


def test_roll_rates_count_neighbouring_months(spark):
    rows = [(1, -3, "0"), (1, -2, "1"), (1, -2, "1"), (1, -1, "C"), (2, -5, "0"), (2, -4, "0"), (2, -2, "0"), (3, 0, "0"), (3, -1, "0"), (3, -1, "X")]
    got = repayment.bureau_status_transitions(spark.createDataFrame(rows, "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string")).collect()
    assert {(r.from_status, r.to_status): (r.n_transitions, round(r.share, 3)) for r in got} == {
        ("0", "1"): (1, 0.333), ("0", "0"): (2, 0.667), ("1", "C"): (1, 1.0), ("X", "0"): (1, 1.0),
    }


def test_region_report_pools_rates(spark):
    valid = quality.validated_applications(golden_tables(spark)["application_train"])
    got = reports.credit_by_region_report(marts.dm_bi(valid)).orderBy("position").collect()
    assert [tuple(r) for r in got] == [(0.25, 3, 1300.0, 1, 1 / 3, 1), (0.5, 2, 1000.0, 1, 0.5, 2), (None, 1, 254.0, 0, 0.0, 3)]


def test_weights_of_an_attribute_without_information(spark):
    rows = [(t, "x", None) for t in (0, 1) for _ in range(10)]
    valid = spark.createDataFrame(rows, "TARGET int, a string, b string")
    got = scorecard.weight_of_evidence(valid, ("a", "b")).collect()
    assert {tuple(r) for r in got} == {("a", "x", 10, 10, 0.0, 0.0), ("b", None, 10, 10, 0.0, 0.0)}


@pytest.mark.parametrize(
    "name,tables",
    [
        ("portfolio_kpis", {"application_train"}), ("format_kpis", {"application_train"}), ("default_distribution", {"application_train"}),
        ("default_share", {"application_train"}), ("label_target", {"application_train"}), ("credit_by_contract", {"application_train"}),
        ("risk_profile", {"application_train", "bureau"}), ("risk_indicators_long", {"application_train", "bureau"}),
        ("prospect_profile", {"application_train", "bureau"}),
    ],
)
def test_reports_read_only_their_tables(spark, name, tables):
    plan = plan_text(getattr(Q, name)(spark, data_dir("sf0.001")))
    read = {t for t in ("application_train", "bureau", "installments_payments") if f"/{t}.parquet" in plan}
    assert read <= tables  # Spark may prune a table whose columns are not shown
    assert "rank-boundaries" not in plan
