"""The three published marts, cut from the refined applicant table (silver).

Marts never recompute silver's rank or fill its NULL features: a NULL bureau
count means "no bureau row at all" and is what selects the marketing prospects,
while a count of 0 (bureau rows without an id) is history and is excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.schemas import (
    CONTRACT,
    CREDIT,
    KEY,
    MARKETING_COLUMNS,
    REGION,
    RISQUE_COLUMNS,
    TARGET,
)


def without_credit_history(silver: DataFrame) -> DataFrame:
    """Silver applicants with no bureau row, all columns unchanged."""
    return silver.where(F.col("nb_credits_externes").isNull())


def project_columns(df: DataFrame, columns: Sequence[str] = RISQUE_COLUMNS) -> DataFrame:
    """Narrow to a fixed column list, in that order, keeping every row."""
    return df.select(*columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULL equals NULL, NaN equals NaN). When the
    input is already hash-partitioned on a subset of its columns, such as the
    applicant key after a join, Spark needs no further shuffle for this."""
    return df.distinct()


def dm_marketing(silver: DataFrame) -> DataFrame:
    """Prospects without credit history, with loan, income, contract, gender
    and silver's regional rank."""
    return distinct_rows(project_columns(without_credit_history(silver), MARKETING_COLUMNS))


def dm_risque(silver: DataFrame) -> DataFrame:
    """Label and risk features of every valid applicant."""
    return distinct_rows(project_columns(silver, RISQUE_COLUMNS))


def dm_bi(applicants: DataFrame) -> DataFrame:
    """Portfolio health per exact (region, contract type): applicants, exposure
    and default rate. Reads only application columns, so it takes silver or the
    validated applications alike."""
    return applicants.groupBy(REGION, CONTRACT).agg(
        F.count(KEY).alias("nb_clients"),
        F.sum(CREDIT).alias("total_credit"),
        F.avg(CREDIT).alias("avg_credit"),
        F.sum(TARGET).cast("bigint").alias("nb_defauts"),
        F.avg(TARGET).alias("taux_defaut"),
    )


# Expected-result SQL (DuckDB); the CTE `silver` is `plans.silver.SILVER_CTE_SQL`.
DM_MARKETING_CTE_SQL = (
    "dm_marketing AS (SELECT DISTINCT " + ", ".join(MARKETING_COLUMNS) + " FROM silver WHERE nb_credits_externes IS NULL)"
)
DM_RISQUE_CTE_SQL = "dm_risque AS (SELECT DISTINCT " + ", ".join(RISQUE_COLUMNS) + " FROM silver)"
DM_BI_CTE_SQL = (
    "dm_bi AS (SELECT REGION_POPULATION_RELATIVE, NAME_CONTRACT_TYPE, count(SK_ID_CURR) AS nb_clients, "
    "sum(AMT_CREDIT) AS total_credit, avg(AMT_CREDIT) AS avg_credit, CAST(sum(TARGET) AS BIGINT) AS nb_defauts, "
    "avg(TARGET) AS taux_defaut FROM valid GROUP BY REGION_POPULATION_RELATIVE, NAME_CONTRACT_TYPE)"
)
