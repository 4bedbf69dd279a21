"""Silver, marts, reports, pages and detail views on the hand-checkable portfolio."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from fixtures import golden_tables
from lendlake.operators import history, marts, paging, reports
from lendlake.plans.silver import build_silver

DATE = dt.date(2024, 3, 9)


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


@pytest.fixture(scope="module")
def silver(tables):
    return build_silver(tables["application_train"], tables["bureau"], tables["installments_payments"], DATE)


def test_silver_rows(silver):
    got = {
        r.SK_ID_CURR: (r.rank_credit_region, r.nb_credits_externes, r.total_days_credit, r.avg_payment, r.nb_paiements)
        for r in silver.collect()
    }
    assert got == {
        1: (1, 2, -40, 20.0, 3),
        2: (1, 1, None, None, None),
        3: (3, None, None, None, 1),
        4: (1, 0, -5, None, None),
        5: (2, None, None, 8.0, 0),
        6: (1, None, None, None, None),
    }
    assert {(r.year, r.month, r.day) for r in silver.collect()} == {(2024, 3, 9)}


def test_silver_column_order(silver, tables):
    app = tables["application_train"].columns
    assert silver.columns == [*app, "year", "month", "day", "rank_credit_region", "nb_credits_externes",
                              "total_days_credit", "avg_payment", "nb_paiements"]


def test_marketing_keeps_silver_rank(silver):
    got = {(r.SK_ID_CURR, r.rank_credit_region) for r in marts.dm_marketing(silver).collect()}
    assert got == {(3, 3), (5, 2), (6, 1)}


def test_risque_has_every_applicant(silver):
    assert marts.dm_risque(silver).count() == 6


def test_dm_bi(silver):
    got = {(r[0], r[1]): tuple(r[2:]) for r in marts.dm_bi(silver).collect()}
    assert got[(0.25, "cash")] == pytest.approx((3, 1300.0, 1300 / 3, 1, 1 / 3))
    assert got[(0.5, "cash")] == pytest.approx((1, 900.0, 900.0, 1, 1.0))
    assert got[(0.5, "revolving")] == pytest.approx((1, 100.0, 100.0, 0, 0.0))
    assert got[(None, "revolving")] == pytest.approx((1, 254.0, 254.0, 0, 0.0))
    assert len(got) == 4


def test_kpis_and_their_display(silver):
    kpis = reports.portfolio_kpis(marts.dm_risque(silver))
    assert tuple(kpis.first()) == pytest.approx((6, 2, 2554 / 6, 880 / 6))
    assert tuple(reports.format_kpis(kpis).first()) == ("6", "2", "425 €", "146 €")


def test_prospect_profile(silver):
    got = {tuple(r) for r in reports.prospect_profile(marts.dm_marketing(silver)).collect()}
    assert got == {("cash", "F", 1, 300.0, 150.0), ("revolving", "F", 1, 100.0, 50.0), ("revolving", None, 1, 254.0, 80.0)}


def test_default_distribution_share_and_labels(silver):
    dist = reports.default_distribution(marts.dm_risque(silver))
    assert {tuple(r) for r in dist.collect()} == {(0, 4), (1, 2)}
    shares = {r.TARGET: r.share for r in reports.default_share(dist).collect()}
    assert shares == pytest.approx({0: 2 / 3, 1: 1 / 3})
    assert {tuple(r) for r in reports.label_target(dist).collect()} == {("Pas de defaut", 4), ("Defaut", 2)}


def test_risk_profile_skips_applicants_without_history(silver):
    got = {r.TARGET: tuple(r[1:]) for r in reports.risk_profile(marts.dm_risque(silver)).collect()}
    assert got[0] == pytest.approx((288.5, 95.0, 2.0))
    assert got[1] == pytest.approx((700.0, 250.0, 0.5))
    long = {(r.TARGET, r.variable): r.value for r in reports.risk_indicators_long(reports.risk_profile(marts.dm_risque(silver))).collect()}
    assert long == pytest.approx({(0, "credit_moyen"): 288.5, (0, "revenu_moyen"): 95.0, (1, "credit_moyen"): 700.0, (1, "revenu_moyen"): 250.0})


def test_contract_reports_use_unweighted_regional_rates(silver):
    bi = marts.dm_bi(silver)
    ordered = [tuple(r) for r in reports.sort_by_exposure(reports.credit_by_contract(bi)).collect()]
    assert ordered == [
        ("cash", 4, 2200.0, pytest.approx(2 / 3), 1),
        ("revolving", 2, 354.0, 0.0, 2),
    ]
    rates = {r[0]: tuple(r[1:]) for r in reports.default_rate_by_contract(bi).collect()}
    assert rates["cash"] == (pytest.approx(2 / 3), 2, 4)
    assert rates["revolving"] == (0.0, 0, 2)


def test_pages_tile_the_mart(silver):
    risque = marts.dm_risque(silver)
    pages = [[r.SK_ID_CURR for r in paging.mart_page(risque, paging.RISQUE_ORDER, p, 4).collect()] for p in (1, 2, 3)]
    assert pages == [[1, 2, 3, 4], [5, 6], []]


def test_page_json_keeps_nulls_and_order(silver):
    risque = marts.dm_risque(silver)
    doc = json.loads(paging.page_json(paging.mart_page(risque, paging.RISQUE_ORDER, 1, 4), paging.RISQUE_ORDER, 1, 4).first().json)
    assert doc["page"] == 1 and doc["size"] == 4
    assert [row["SK_ID_CURR"] for row in doc["data"]] == [1, 2, 3, 4]
    assert list(doc["data"][1]) == list(risque.columns)
    assert doc["data"][1]["avg_payment"] is None
    empty = json.loads(paging.page_json(paging.mart_page(risque, paging.RISQUE_ORDER, 3, 4), paging.RISQUE_ORDER, 3, 4).first().json)
    assert empty["data"] == []


@pytest.mark.parametrize("page,size", [(0, 10), (1, 0), (-1, 5)])
def test_page_bounds_are_checked(silver, page, size):
    with pytest.raises(ValueError):
        paging.mart_page(marts.dm_risque(silver), paging.RISQUE_ORDER, page, size)


def test_detail_view_row_counts(tables, silver):
    from lendlake.operators.quality import validated_applications

    valid = validated_applications(tables["application_train"])
    counts = [
        history.applicant_bureau(valid, tables["bureau"]).count(),
        history.bureau_with_balances(tables["bureau"], tables["bureau_balance"]).count(),
        history.applicant_previous(valid, tables["previous_application"]).count(),
        history.applicant_installments(valid, tables["installments_payments"]).count(),
        history.applicant_cards(valid, tables["credit_card_balance"]).count(),
        history.applicant_pos_cash(valid, tables["pos_cash_balance"]).count(),
    ]
    assert counts == [7, 6, 7, 8, 7, 6]


def test_history_counts_and_orphans(tables):
    from lendlake.operators.quality import validated_applications

    valid = validated_applications(tables["application_train"])
    counts = {r.SK_ID_CURR: tuple(r[1:]) for r in history.applicant_history_counts(valid, tables).collect()}
    assert counts[1] == (2, 2, 2, 3, 0, 0)
    assert counts[2] == (1, 1, 0, 0, 2, 0)
    assert counts[6] == (0, 0, 0, 0, 0, 0)
    orphans = {r.table_name: (r.orphan_rows, r.total_rows) for r in history.orphan_history_rows(valid, tables).collect()}
    assert orphans == {
        "bureau": (1, 5),
        "previous_application": (0, 3),
        "installments_payments": (0, 5),
        "credit_card_balance": (0, 2),
        "pos_cash_balance": (1, 2),
        "bureau_balance": (1, 4),
    }


def test_page_json_is_valid_json_with_nan_and_null(spark):
    rows = spark.createDataFrame([(2, 1.5, 3), (1, float("nan"), None)], "SK_ID_CURR bigint, AMT_CREDIT double, n bigint")
    doc = json.loads(paging.page_json(paging.mart_page(rows, ["SK_ID_CURR"], 1, 10), ["SK_ID_CURR"], 1, 10).first().json)
    assert doc["data"] == [{"SK_ID_CURR": 1, "AMT_CREDIT": "NaN", "n": None}, {"SK_ID_CURR": 2, "AMT_CREDIT": 1.5, "n": 3}]
