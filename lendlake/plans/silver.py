"""The refined applicant table (silver): one ranked row per valid applicant with
its bureau and payment history features, stamped with the ingest date.

Plan shape: validation aggregates per applicant, so the validated rows come out
hash-partitioned on SK_ID_CURR; the two feature aggregates and the rank (built
on a three-column projection, see `operators.ranking`) are keyed the same way,
so the wide applicant rows are shuffled once and the three joins line up on
that partitioning. Features are aggregated before joining, which keeps silver
at applicant grain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.functions.schemas import (
    BUREAU_FEATURES,
    DATE_COLUMNS,
    KEY,
    PAYMENT_FEATURES,
    RANK,
    SILVER,
)
from lendlake.operators.features import BUREAU_FEATURES_CTE_SQL, PAYMENT_FEATURES_CTE_SQL, bureau_features, payment_features
from lendlake.operators.quality import VALID_CTE_SQL, validated_applications
from lendlake.operators.ranking import RANK_CTE_SQL, rank_credit_in_region
from lendlake.session import work_folder
from lendlake.sources.files import parquet_scan
from lendlake.sources.sinks import managed_table_sink, partitioned_parquet_sink, stamp_ingest_date

# Ingest date the query catalogue stamps on its tables, so that its results are
# reproducible; jobs take the run's date as an argument.
CATALOGUE_INGEST_DATE = dt.date(2024, 1, 15)
CATALOG_TABLE = f"default.{SILVER}"


def silver_columns(app_columns: list[str]) -> list[str]:
    return [*app_columns, *DATE_COLUMNS, RANK, *BUREAU_FEATURES, *PAYMENT_FEATURES]


def refine(valid: DataFrame, bureau: DataFrame, payments: DataFrame, ingest_date: dt.date) -> DataFrame:
    """Silver from validated applications and the raw bureau and payment rows."""
    ranks = rank_credit_in_region(valid).select(KEY, RANK)
    bf = bureau_features(bureau.where(F.col(KEY).isNotNull()))
    pf = payment_features(payments.where(F.col(KEY).isNotNull()))
    joined = valid.join(ranks, on=KEY, how="inner").join(bf, on=KEY, how="left").join(pf, on=KEY, how="left")
    return stamp_ingest_date(joined, ingest_date).select(*silver_columns(valid.columns))


def build_silver(applications: DataFrame, bureau: DataFrame, payments: DataFrame, ingest_date: dt.date) -> DataFrame:
    """Silver from raw applications: validation, rank and features."""
    apps = applications.drop(*[c for c in DATE_COLUMNS if c in applications.columns])
    return refine(validated_applications(apps), bureau, payments, ingest_date)


def store_silver(
    silver: DataFrame,
    path: str,
    table: str | None = CATALOG_TABLE,
    files: int | None = None,
) -> int:
    """Replace the date-partitioned silver table at `path` and, when `table` is
    given, the unpartitioned catalog copy. The catalog copy is filled from the
    written files rather than by recomputing silver. `files` caps the files per
    date; by default there is one per task of the final stage, so the count
    follows the data size. Where a leftover warehouse folder blocks the catalog
    copy, it goes to a new work folder. Returns the rows written."""
    rows = partitioned_parquet_sink(silver, path, files)
    if table:
        stored = read_silver(silver.sparkSession, path, silver.schema)
        managed_table_sink(stored, table, work_folder(silver.sparkSession, "catalog"))
    return rows


def read_silver(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored silver table in silver's column order; `schema` lets an
    empty table read back as zero rows."""
    data = [f for f in schema.fields if f.name not in DATE_COLUMNS]
    dates = [T.StructField(c, T.IntegerType()) for c in DATE_COLUMNS]
    return parquet_scan(spark, path, T.StructType(data + dates)).select(*schema.names)


def silver_cte_sql(ingest_date: dt.date = CATALOGUE_INGEST_DATE) -> str:
    """Expected-result SQL (DuckDB) of silver as CTEs `valid`, `ranked`, `bf`, `pf`, `silver`."""
    return (
        f"{VALID_CTE_SQL}, {RANK_CTE_SQL}, {BUREAU_FEATURES_CTE_SQL}, {PAYMENT_FEATURES_CTE_SQL}, "
        "silver AS (SELECT v.*, "
        f"CAST({ingest_date.year} AS INTEGER) AS year, CAST({ingest_date.month} AS INTEGER) AS month, "
        f"CAST({ingest_date.day} AS INTEGER) AS day, r.rank_credit_region, bf.nb_credits_externes, "
        "bf.total_days_credit, pf.avg_payment, pf.nb_paiements FROM valid v "
        "JOIN ranked r ON r.SK_ID_CURR = v.SK_ID_CURR "
        "LEFT JOIN bf ON bf.SK_ID_CURR = v.SK_ID_CURR LEFT JOIN pf ON pf.SK_ID_CURR = v.SK_ID_CURR)"
    )


SILVER_CTE_SQL = silver_cte_sql()
SILVER_CREDITS_SQL = f"WITH {SILVER_CTE_SQL} SELECT * FROM silver"
