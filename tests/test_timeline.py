"""Credits along an applicant's time line, runs of late instalments, survival and payers,
on rows made up for the tests."""

from __future__ import annotations

import random

import pytest

from conftest import data_dir, duck_for, plan_text, same_rows
from lendlake.operators import lateness, payers, timeline
from lendlake.plans import queries as Q

NAN = float("nan")
BUREAU = "SK_ID_CURR long, SK_ID_BUREAU long, DAYS_CREDIT int, DAYS_CREDIT_ENDDATE int, AMT_CREDIT_SUM double, CREDIT_TYPE string"
PREVIOUS = "SK_ID_PREV long, SK_ID_CURR long, NAME_CONTRACT_STATUS string, DAYS_DECISION int"
PAYMENTS = "SK_ID_CURR long, SK_ID_PREV long, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER int, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double"


@pytest.fixture(scope="module")
def bureau(spark):
    rows = [
        (1, 11, -100, -50, 10.0, "a"), (1, 12, -60, None, 20.0, "b"), (1, None, -60, -60, NAN, "c"), (1, 13, -50, -10, 5.0, "d"),
        (1, 13, -50, -10, 5.0, "d"), (2, 21, None, None, 1.0, "e"), (2, 22, -5, -9, 1.0, "f"), (None, 31, -100, None, 1.0, "g"), (4, 41, -7, None, None, None),
    ]
    return spark.createDataFrame(rows, BUREAU)


def test_newest_credit_known_on_the_day(spark, bureau):
    loans = [(1, 1, "Approved", -60), (2, 1, None, -59), (3, 1, "Refused", -100), (4, 1, "Approved", None), (5, 2, "Approved", 0), (6, 9, "x", -1), (2, 1, None, -59)]
    got = timeline.latest_credit_before_decision(spark.createDataFrame(loans, PREVIOUS), bureau).collect()
    # Of the two credits opened on day -60 the one with an id comes first.
    assert {r.SK_ID_PREV: (r.SK_ID_BUREAU, r.DAYS_CREDIT, r.days_between) for r in got} == {
        1: (11, -100, 40), 2: (12, -60, 1), 3: (None, None, None), 4: (None, None, None), 5: (22, -5, 5), 6: (None, None, None),
    }
    assert len(got) == 6


def test_open_credits_count_both_ends(spark, bureau):
    loans = [(1, 1, "x", -60), (2, 1, "x", -50), (3, 1, "x", -101), (4, 1, "x", None), (5, 2, "x", -5), (6, 1, "x", -50), (6, 1, "x", -50)]
    joined = timeline.open_credits_at_decision(spark.createDataFrame(loans, PREVIOUS), bureau)
    assert sorted((r.SK_ID_PREV, r.SK_ID_BUREAU or 0) for r in joined.collect()) == [
        (1, 0), (1, 11), (1, 12), (2, 11), (2, 12), (2, 13), (6, 11), (6, 12), (6, 13),
    ]
    plan = plan_text(joined)
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_most_credits_open_at_once(bureau):
    got = {r.SK_ID_CURR: tuple(r)[1:] for r in timeline.peak_open_credits(bureau).collect()}
    # On day -60 the credit with an unknown amount is open for one day; on day -50 one ends as another starts.
    assert got == {1: (3, -60, 30.0), 2: (0, None, None), 4: (1, -7, 0.0)}


def test_late_runs_do_not_depend_on_the_periods(spark):
    rng = random.Random(5)
    rows = [
        (1, loan, rng.choice([1.0, 2.0, None]), n, due := float(rng.randint(-300, -1)), rng.choice([due, due + 3, None, due - 1]))
        for loan in range(40) for n in range(rng.randint(1, 30))
    ]
    payments = spark.createDataFrame(rows + rows[:50] + [(1, None, 1.0, 1, -5.0, None), (1, 3, 1.0, 99, NAN, None)], PAYMENTS)
    want = {}
    for loan in range(40):
        best = run = late = 0
        start = first = None
        mine = sorted((r[4], r[3], r[2] is None, r[2] or 0, r[5] is None or r[5] > r[4]) for r in rows if r[1] == loan)
        for due, *_, is_late in mine:
            late += is_late
            run, start = (run + 1, start if run else due) if is_late else (0, None)
            if run > best:
                best, first = run, start
        want[loan] = (len(mine), late, best, first)
    for days in (1, 20, 90, 1000):
        got = lateness.longest_late_run(payments, days).collect()
        assert {r.SK_ID_PREV: tuple(r)[1:] for r in got} == want


def test_survival_counts_loans_that_were_never_late(spark):
    valid = spark.createDataFrame([(1, 0), (2, 1)], "SK_ID_CURR long, TARGET int")
    rows = [
        (1, 1, 1.0, 1, -100.0, -100.0), (1, 1, 1.0, 2, -70.0, -60.0),  # late after 30 days
        (1, 2, 1.0, 1, -50.0, -50.0), (1, 2, 1.0, 2, -20.0, -20.0),  # drops out after 30 days
        (1, 3, 1.0, 1, -50.0, None),  # late at once
        (1, 4, 1.0, 1, -90.0, -90.0), (1, 4, 1.0, 2, -30.0, NAN), (1, 4, 1.0, 2, -30.0, NAN),  # late after 60 days
        (2, 5, 1.0, 1, -9.0, -9.0), (3, 6, 1.0, 1, -9.0, None), (1, None, 1.0, 1, -9.0, None),
    ]
    got = lateness.first_late_survival(valid, spark.createDataFrame(rows, PAYMENTS)).orderBy("day").collect()
    assert [tuple(r)[:4] for r in got] == [(0, 0.0, 4, 1), (0, 30.0, 3, 1), (0, 60.0, 1, 1)]
    assert [r.survival for r in got] == pytest.approx([0.75, 0.5, 0.0])


def test_payers_of_any_range_from_daily_summaries(spark):
    root = data_dir("sf0.1")
    payments = Q._table(spark, root, "installments_payments")
    summaries = payers.daily_payers(payments).cache()
    exact = {(d, n): k for d, n, k in duck_for(root).sql(payers.EXACT_PAYERS_QUERY).fetchall()}
    got = {(r.last_day, r.n_days): r.n_payers for r in payers.distinct_payers(summaries).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - n) for k, n in exact.items()]
    assert all(e <= max(2, n / 10) for e, n in zip(errors, exact.values()))
    assert sum(e / n for e, n in zip(errors, exact.values())) / len(errors) <= 0.03
    assert summaries.selectExpr("max(length(payers))").first()[0] < 5_000
    last = max(d for d, n in exact)
    assert payers.payers_between(summaries, last - 364, last).first()[0] == got[last, 365]
    assert payers.payers_between(summaries, 5_000, 6_000).first()[0] == 0


@pytest.mark.parametrize("name", ["latest_credit_before_decision", "open_credits_at_decision", "peak_open_credits", "longest_late_run"])
def test_empty_tables(spark, name, tmp_path):
    for table in ("bureau", "previous_application", "installments_payments"):
        Q._table(spark, data_dir("odd"), table).limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert same_rows(getattr(Q, name)(spark, str(tmp_path)).collect(), [])
