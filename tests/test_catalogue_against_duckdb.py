"""Every catalogue query that has expected-result SQL gives the same rows as DuckDB
running that SQL over the same tables, on the regular tables and on the small
copy full of NULLs, repeats and repeated keys."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck_for
from lendlake.operators import features, quality
from lendlake.plans import queries as Q

ORDERED = {"marketing_page", "risque_page", "bi_page", "preview", "sort_by_exposure"}


def reference_sql() -> dict[str, str]:
    found = {}
    for module in (quality, features, Q):
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.endswith("_CTE_SQL"):
                name = attr[: -len("_SQL")].lower()
                if callable(getattr(Q, name, None)):
                    found[name] = getattr(module, attr)
    return found


CASES = sorted(reference_sql().items())


def test_most_queries_have_reference_sql():
    assert len(CASES) >= 45


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference(spark, folder, name, sql):
    root = data_dir(folder)
    con = duck_for(root)
    got = getattr(Q, name)(spark, root)
    assert_same_rows(got, con.sql(sql), ordered=name in ORDERED)
