"""Shared fixtures: one local Spark session, the test tables and a DuckDB
connection over the same tables for reference results."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "application_train",
    "bureau",
    "bureau_balance",
    "previous_application",
    "installments_payments",
    "credit_card_balance",
    "pos_cash_balance",
)


def plan_text(df) -> str:
    """The formatted physical plan of a DataFrame."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lendlake-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("lendlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="lendlake-scratch-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con

def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (1, str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9)
    return a == b


def same_rows(got: list[tuple], want: list[tuple], ordered: bool = False) -> bool:
    """Equal row lists (as multisets unless `ordered`), doubles equal to 1e-9 relative."""
    if len(got) != len(want):
        return False
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    return all(len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)) for g, w in zip(got, want))


def assert_same_rows(spark_df, duck_rel, ordered: bool = False) -> None:
    """Same column names and the same rows (as a multiset unless `ordered`)."""
    assert spark_df.columns == [d[0] for d in duck_rel.description]
    got = [tuple(r) for r in spark_df.collect()]
    want = [tuple(r) for r in duck_rel.fetchall()]
    assert same_rows(got, want, ordered), f"{len(got)} rows against {len(want)}; first differing: " + str(
        [(g, w) for g, w in zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)) if g != w][:2]
    )
