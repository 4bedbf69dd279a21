"""Score bins against merging them one by one, scores, subtotals and groups of applicants,
on rows made up for the tests."""

from __future__ import annotations

import random

from conftest import data_dir
from lendlake.operators import bins, components, reports
from lendlake.plans import queries as Q


def merged(groups: list[tuple[int, int]], rising: bool) -> list[tuple[int, int]]:
    """(n_repaid, n_default) of the bins, merging any two neighbours that break the order."""
    out = [list(g) for g in groups]
    rate = lambda g: g[1] / (g[0] + g[1])
    i = 0
    while i + 1 < len(out):
        steady = rate(out[i + 1]) > rate(out[i]) if rising else rate(out[i + 1]) < rate(out[i])
        if steady:
            i += 1
            continue
        out[i] = [a + b for a, b in zip(out[i], out.pop(i + 1))]
        i = max(i - 1, 0)
    return [tuple(g) for g in out]


def test_bins_equal_merging_neighbours(spark):
    rng = random.Random(3)
    rows = [(i, int(rng.random() < 0.2 + 0.02 * (i % 9)), float(rng.randint(0, 40) + (i % 9)), float(-(i % 9)), None) for i in range(3_000)]
    valid = spark.createDataFrame(rows + [(9_999, 1, float("nan"), None, None)], "SK_ID_CURR long, TARGET int, a double, b double, c double")
    got = bins.monotone_score_bins(valid, ("a", "b", "c")).orderBy("attribute", "bin").collect()
    for column, name in ((2, "a"), (3, "b")):
        values = sorted((r[column], r[1]) for r in rows)
        groups: dict[int, list[int]] = {}
        for value, target in values:
            part = 20 * sum(v < value for v, _ in values) // len(values)
            groups.setdefault(part, [0, 0])[target] += 1
        mine = [(r.n_repaid, r.n_default) for r in got if r.attribute == name and r.bin]
        assert mine in [merged([tuple(g) for _, g in sorted(groups.items())], rising) for rising in (True, False)]
        assert len(mine) > 1
    assert [(r.bin, r.n_repaid + r.n_default) for r in got if r.attribute == "c"] == [(0, 3_001)]
    for name in "abc":
        assert sum(r.n_repaid + r.n_default for r in got if r.attribute == name) == 3_001


def test_applicants_with_the_same_attributes_score_alike(spark):
    valid = Q._valid(spark, data_dir("odd"))
    twins = valid.unionByName(valid.selectExpr("SK_ID_CURR + 1000000000 AS SK_ID_CURR", *[c for c in valid.columns if c != "SK_ID_CURR"]))
    scored = bins.credit_scorecard(twins, Q.scorecard.weight_of_evidence(twins), bins.monotone_score_bins(twins)).collect()
    by_id = {r.SK_ID_CURR: tuple(r)[1:] for r in scored}
    assert len(by_id) == twins.count() and all(by_id[k] == by_id[k + 1_000_000_000] for k in by_id if k < 1_000_000_000)


def test_cube_tells_null_from_subtotal(spark):
    rows = [(1, 0, 10.0, 0.1, "cash", None), (2, 1, 20.0, None, "cash", "F"), (3, 0, 5.0, 0.1, None, "F")]
    valid = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, AMT_CREDIT double, REGION_POPULATION_RELATIVE double, NAME_CONTRACT_TYPE string, CODE_GENDER string")
    got = {tuple(r)[:6]: tuple(r)[6:] for r in reports.portfolio_cube(valid).collect()}
    assert got[None, None, None, True, True, True] == (3, 35.0, 1, 1 / 3)
    assert got[None, None, None, False, True, True] == (1, 20.0, 1, 1.0)
    assert got[None, None, None, True, True, False] == (1, 10.0, 0, 0.0)


def test_groups_run_through_applicants_who_are_not_valid(spark):
    valid = spark.createDataFrame([(2, 1, 10.0), (3, 0, 5.0), (7, 0, 1.0)], "SK_ID_CURR long, TARGET int, AMT_CREDIT double")
    table = lambda rows, loan="SK_ID_PREV": spark.createDataFrame(rows, f"SK_ID_CURR long, {loan} long")
    tables = {name: table([(7, 70), (None, 20)]) for name in components.LOAN_COLUMNS}
    tables |= {"bureau": table([(1, 20), (2, 20), (7, None)], "SK_ID_BUREAU"), "previous_application": table([(3, 30)]), "installments_payments": table([(1, 30), (1, 30)])}
    got = components.connected_applicants(valid, tables).collect()
    assert {tuple(r) for r in got} == {(2, 2, 2, 15.0, 1), (3, 2, 2, 15.0, 1), (7, 7, 1, 1.0, 0)}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 600)] + [(1_000, i) for i in range(1_001, 1_500)] + [(5, 5), (None, 3)]
    got = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {i: 100 for i in range(100, 601)} | {i: 1_000 for i in range(1_000, 1_500)}
