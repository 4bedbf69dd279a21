"""A small, hand-checkable loan portfolio. Every value is made up for the tests:
ties on credit, NULL against zero, orphans, and one row failing each rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GOLDEN_VIEWS = {
    "application_train": """
SELECT k AS SK_ID_CURR, t AS TARGET, CAST(c AS DOUBLE) AS AMT_CREDIT, CAST(i AS DOUBLE) AS AMT_INCOME_TOTAL,
       n AS NAME_CONTRACT_TYPE, g AS CODE_GENDER, CAST(r AS DOUBLE) AS REGION_POPULATION_RELATIVE
FROM (VALUES
  (1, 0, 500, 100, 'cash', 'F', 0.25),
  (1, 0, 500, 100, 'cash', 'F', 0.25),
  (2, 1, 500, 200, 'cash', 'M', 0.25),
  (3, 0, 300, 150, 'cash', 'F', 0.25),
  (4, 1, 900, 300, 'cash', 'M', 0.5),
  (5, 0, 100, 50, 'revolving', 'F', 0.5),
  (6, 0, 254, 80, 'revolving', NULL, NULL),
  (NULL, 0, 100, 100, 'cash', 'F', 0.25),
  (7, 0, 0, 100, 'cash', 'F', 0.25),
  (8, 2, 100, 100, 'cash', 'F', 0.25),
  (9, 0, 100, -1, 'cash', 'F', 0.25),
  (10, 0, NULL, 100, 'cash', 'F', 0.25)
) v(k, t, c, i, n, g, r)""",
    "bureau": """
SELECT * FROM (VALUES (1, 101, -10), (1, 102, -30), (2, 103, NULL), (4, NULL, -5), (99, 104, -7))
  v(SK_ID_CURR, SK_ID_BUREAU, DAYS_CREDIT)""",
    "bureau_balance": "SELECT * FROM (VALUES (101, 1), (101, 2), (103, 1), (999, 1)) v(SK_ID_BUREAU, bb_seq)",
    "previous_application": "SELECT * FROM (VALUES (1, 201), (1, 202), (3, 203)) v(SK_ID_CURR, SK_ID_PREV)",
    "installments_payments": """
SELECT * FROM (VALUES (1, 201, 10e0), (1, 201, 30e0), (1, 202, NULL), (3, 203, NULL), (5, NULL, 8e0))
  v(SK_ID_CURR, SK_ID_PREV, AMT_PAYMENT)""",
    "credit_card_balance": "SELECT * FROM (VALUES (2, 301), (2, 302)) v(SK_ID_CURR, cc_id)",
    "pos_cash_balance": "SELECT * FROM (VALUES (5, 401), (99, 402)) v(SK_ID_CURR, pos_id)",
}


def golden_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: spark.sql(sql) for name, sql in GOLDEN_VIEWS.items()}
