"""Per-applicant history features and their attachment to validated applicants.

Features are aggregated per applicant before any join, which keeps silver at one
row per applicant and lets Spark combine map-side: the bulk servicing account,
which holds a tenth of all instalment rows, is reduced to one partial row per
input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.schemas import BUREAU_KEY, KEY, LOAN_KEY


def bureau_features(bureau: DataFrame, key: str = KEY) -> DataFrame:
    """Per applicant id (NULL one group): `nb_credits_externes`, the bureau rows
    with an SK_ID_BUREAU, and `total_days_credit`, the sum of DAYS_CREDIT."""
    return bureau.groupBy(key).agg(
        F.count(BUREAU_KEY).alias("nb_credits_externes"),
        F.sum("DAYS_CREDIT").cast("bigint").alias("total_days_credit"),
    )


def payment_features(payments: DataFrame, key: str = KEY) -> DataFrame:
    """Per applicant id (NULL one group): `avg_payment`, the mean non-NULL
    AMT_PAYMENT, and `nb_paiements`, the payment rows with an SK_ID_PREV (rows,
    not distinct loans)."""
    return payments.groupBy(key).agg(
        F.avg("AMT_PAYMENT").alias("avg_payment"),
        F.count(LOAN_KEY).alias("nb_paiements"),
    )


def attach_bureau_features(apps: DataFrame, bureau: DataFrame, key: str = KEY) -> DataFrame:
    """Every applicant with its bureau features; NULL (not 0) without bureau rows."""
    return apps.join(bureau_features(bureau.where(F.col(key).isNotNull()), key), on=key, how="left")


def attach_payment_features(apps: DataFrame, payments: DataFrame, key: str = KEY) -> DataFrame:
    """Every applicant with its payment features; NULL (not 0) without payments."""
    return apps.join(payment_features(payments.where(F.col(key).isNotNull()), key), on=key, how="left")


# Expected-result SQL (DuckDB), used by the tests.
BUREAU_FEATURES_CTE_SQL = (
    "bf AS (SELECT SK_ID_CURR, count(SK_ID_BUREAU) AS nb_credits_externes, "
    "CAST(sum(DAYS_CREDIT) AS BIGINT) AS total_days_credit FROM bureau GROUP BY SK_ID_CURR)"
)
PAYMENT_FEATURES_CTE_SQL = (
    "pf AS (SELECT SK_ID_CURR, avg(AMT_PAYMENT) AS avg_payment, count(SK_ID_PREV) AS nb_paiements "
    "FROM installments_payments GROUP BY SK_ID_CURR)"
)
BUREAU_FEATURES_SQL = f"WITH {BUREAU_FEATURES_CTE_SQL} SELECT * FROM bf"
PAYMENT_FEATURES_SQL = f"WITH {PAYMENT_FEATURES_CTE_SQL} SELECT * FROM pf"
