"""Applicants against their history tables: detail views, per-applicant counts
and rows pointing at no known applicant or credit.

History tables are skewed: one bulk servicing account holds a tenth of all
instalment rows, and a key may hold far more. Detail views therefore go through
`skew.balanced_left_join`, which spreads a hot key's rows over tasks by its size.
Counts aggregate each history table per key before any join, which collapses
hot keys map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.schemas import (
    BUREAU,
    BUREAU_BALANCE,
    BUREAU_KEY,
    CARDS,
    DATE_COLUMNS,
    INSTALLMENTS,
    KEY,
    POS_CASH,
    PREVIOUS,
)
from lendlake.operators.skew import DEFAULT_HOT_ROWS, balanced_left_join

# Prefix for earlier-loan columns whose names clash with the applicant's.
PREVIOUS_PREFIX = "prev_"


def detail_view(
    apps: DataFrame,
    history: DataFrame,
    key: str = KEY,
    prefix: str | None = None,
    drop: Sequence[str] = DATE_COLUMNS,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Each applicant with each of its history rows, as a writable table: the
    history's ingest-date stamp is dropped, and its other columns whose names
    clash with the applicant's get `prefix`."""
    right = history.drop(*[c for c in drop if c in history.columns])
    clashes = [c for c in right.columns if c != key and c in apps.columns]
    if clashes and not prefix:
        raise ValueError(f"columns {clashes} exist on both sides; give a prefix for the history side")
    right = right.select(*[F.col(c).alias(f"{prefix}{c}") if c in clashes else F.col(c) for c in right.columns])
    return balanced_left_join(apps, right, key, hot_rows)


def applicant_bureau(apps: DataFrame, bureau: DataFrame) -> DataFrame:
    return detail_view(apps, bureau)


def applicant_previous(apps: DataFrame, previous: DataFrame) -> DataFrame:
    return detail_view(apps, previous, prefix=PREVIOUS_PREFIX)


def applicant_installments(apps: DataFrame, payments: DataFrame) -> DataFrame:
    return detail_view(apps, payments)


def applicant_cards(apps: DataFrame, cards: DataFrame) -> DataFrame:
    return detail_view(apps, cards)


def applicant_pos_cash(apps: DataFrame, pos: DataFrame) -> DataFrame:
    return detail_view(apps, pos)


def bureau_with_balances(bureau: DataFrame, balances: DataFrame) -> DataFrame:
    """Every bureau row with each of its monthly balance rows."""
    return detail_view(bureau, balances, key=BUREAU_KEY)


def _rows_per_key(table: DataFrame, key: str, name: str) -> DataFrame:
    return table.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def _orphans(table: DataFrame, key: str, known: DataFrame, name: str) -> DataFrame:
    per_key = _rows_per_key(table, key, "_n")
    flagged = per_key.join(known.select(key).withColumn("_known", F.lit(True)), on=key, how="left")
    return flagged.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).alias("orphan_rows"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("total_rows"),
    )


def orphan_history_rows(valid: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per history table: rows whose SK_ID_CURR is NULL or no valid applicant's,
    and for bureau_balance rows whose SK_ID_BUREAU is on no bureau row."""
    keys = valid.select(KEY)
    parts = [_orphans(tables[name], KEY, keys, name) for name in (BUREAU, PREVIOUS, INSTALLMENTS, CARDS, POS_CASH)]
    credits = tables[BUREAU].where(F.col(BUREAU_KEY).isNotNull()).select(BUREAU_KEY).distinct()
    parts.append(_orphans(tables[BUREAU_BALANCE], BUREAU_KEY, credits, BUREAU_BALANCE))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def applicant_history_counts(valid: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per valid applicant, its rows in each history table (0 when none);
    bureau balances count through its bureau rows, once per bureau row."""
    counts = {
        "n_bureau": _rows_per_key(tables[BUREAU], KEY, "n_bureau"),
        "n_previous": _rows_per_key(tables[PREVIOUS], KEY, "n_previous"),
        "n_installments": _rows_per_key(tables[INSTALLMENTS], KEY, "n_installments"),
        "n_card_months": _rows_per_key(tables[CARDS], KEY, "n_card_months"),
        "n_pos_months": _rows_per_key(tables[POS_CASH], KEY, "n_pos_months"),
    }
    months = _rows_per_key(tables[BUREAU_BALANCE], BUREAU_KEY, "_months")
    credits = tables[BUREAU].where(F.col(KEY).isNotNull()).select(KEY, BUREAU_KEY)
    counts["n_bureau_balance"] = (
        credits.join(months, on=BUREAU_KEY, how="inner").groupBy(KEY).agg(F.sum("_months").alias("n_bureau_balance"))
    )
    out = valid.select(KEY)
    order = ["n_bureau", "n_bureau_balance", "n_previous", "n_installments", "n_card_months", "n_pos_months"]
    for name in order:
        out = out.join(counts[name].where(F.col(KEY).isNotNull()), on=KEY, how="left")
    return out.select(KEY, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in order])


# Expected-result SQL (DuckDB); the CTE `valid` is `quality.VALID_CTE_SQL`.
def detail_sql(table: str, right_columns: Sequence[str], prefix_columns: Sequence[str] = ()) -> str:
    cols = ", ".join(f"h.{c} AS {PREVIOUS_PREFIX}{c}" if c in prefix_columns else f"h.{c}" for c in right_columns)
    return f"SELECT v.*, {cols} FROM valid v LEFT JOIN {table} h ON h.SK_ID_CURR = v.SK_ID_CURR"


ORPHAN_HISTORY_ROWS_SQL = " UNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, CAST(count(*) FILTER (WHERE SK_ID_CURR IS NULL OR SK_ID_CURR NOT IN "
        f"(SELECT SK_ID_CURR FROM valid)) AS BIGINT) AS orphan_rows, CAST(count(*) AS BIGINT) AS total_rows FROM {t}"
        for t in (BUREAU, PREVIOUS, INSTALLMENTS, CARDS, POS_CASH)
    ]
    + [
        "SELECT 'bureau_balance', CAST(count(*) FILTER (WHERE SK_ID_BUREAU IS NULL OR SK_ID_BUREAU NOT IN "
        "(SELECT SK_ID_BUREAU FROM bureau WHERE SK_ID_BUREAU IS NOT NULL)) AS BIGINT), CAST(count(*) AS BIGINT) "
        "FROM bureau_balance"
    ]
)
APPLICANT_HISTORY_COUNTS_SQL = (
    "SELECT v.SK_ID_CURR, "
    "(SELECT count(*) FROM bureau b WHERE b.SK_ID_CURR = v.SK_ID_CURR) AS n_bureau, "
    "(SELECT count(*) FROM bureau b JOIN bureau_balance bb ON bb.SK_ID_BUREAU = b.SK_ID_BUREAU "
    "WHERE b.SK_ID_CURR = v.SK_ID_CURR) AS n_bureau_balance, "
    "(SELECT count(*) FROM previous_application p WHERE p.SK_ID_CURR = v.SK_ID_CURR) AS n_previous, "
    "(SELECT count(*) FROM installments_payments i WHERE i.SK_ID_CURR = v.SK_ID_CURR) AS n_installments, "
    "(SELECT count(*) FROM credit_card_balance c WHERE c.SK_ID_CURR = v.SK_ID_CURR) AS n_card_months, "
    "(SELECT count(*) FROM pos_cash_balance p WHERE p.SK_ID_CURR = v.SK_ID_CURR) AS n_pos_months "
    "FROM valid v"
)
