"""Validation of raw applications: the five rules, the survivor choice, and the
bookkeeping of what each rule rejects.

Rules, in the order they are reported:
  1 key_not_null     SK_ID_CURR is present
  2 unique_key       one row per SK_ID_CURR survives
  3 credit_positive  AMT_CREDIT > 0
  4 target_binary    TARGET is 0 or 1
  5 income_positive  AMT_INCOME_TOTAL > 0
A NULL fails its comparison; NaN passes a `> 0` test because Spark (like DuckDB)
orders NaN above every number. Rules 1, 3, 4 and 5 are row filters and run
first, so they reach the Parquet scan as pushed filters and a key with one bad
and one good row keeps the good one; rule 2 then keeps, per key, the first row
when ordered by all other columns ascending with NULLs last.

The survivor is found with one `min(struct)` aggregate per key instead of a
window sort: the aggregate combines map-side, so a key holding a large share of
all rows never has to be sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.ordering import nulls_last_key, unpack_key
from lendlake.functions.schemas import APPLICATION_COLUMNS, CREDIT, INCOME, KEY, TARGET
from lendlake.session import stored_copy

RULE_NAMES = {
    1: "key_not_null",
    2: "unique_key",
    3: "credit_positive",
    4: "target_binary",
    5: "income_positive",
}


# The rule predicates are plain comparisons, which are NULL for a NULL value; a
# filter drops such rows, and plain comparisons are what the Parquet reader can
# push into the scan. Negations go through `_broken`, where NULL counts as broken.
def key_present(key: str = KEY) -> Column:
    return F.col(key).isNotNull()


def credit_positive(col: str = CREDIT) -> Column:
    return F.col(col) > 0


def target_binary(col: str = TARGET) -> Column:
    return F.col(col).isin(0, 1)


def income_positive(col: str = INCOME) -> Column:
    return F.col(col) > 0


def _broken(rule: Column) -> Column:
    return ~F.coalesce(rule, F.lit(False))


def require_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """Rule 1: drop rows whose applicant id is missing."""
    return df.where(key_present(key))


def require_positive_credit(df: DataFrame, col: str = CREDIT) -> DataFrame:
    """Rule 3: keep rows with a positive loan amount; NULL fails, NaN passes."""
    return df.where(credit_positive(col))


def require_binary_target(df: DataFrame, col: str = TARGET) -> DataFrame:
    """Rule 4: keep rows whose default label is 0 or 1; NULL and others fail."""
    return df.where(target_binary(col))


def require_positive_income(df: DataFrame, col: str = INCOME) -> DataFrame:
    """Rule 5: keep rows with a positive declared income; NULL fails, NaN passes."""
    return df.where(income_positive(col))


def first_broken_rule(key: str = KEY) -> Column:
    """Number of the first row rule (1, 3, 4, 5) that a row breaks, NULL if none."""
    return (
        F.when(_broken(key_present(key)), F.lit(1))
        .when(_broken(credit_positive()), F.lit(3))
        .when(_broken(target_binary()), F.lit(4))
        .when(_broken(income_positive()), F.lit(5))
    )


def passes_row_rules(df: DataFrame, key: str = KEY) -> DataFrame:
    """Rows that pass rules 1, 3, 4 and 5."""
    return df.where(key_present(key) & credit_positive() & target_binary() & income_positive())


def dedupe_by_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """Rule 2: one row per key, the first when ordered by the other columns in
    table order, ascending, NULLs last. Exact copies collapse to one row, and
    the survivor does not depend on row order or partitioning."""
    others = [c for c in df.columns if c != key]
    first = df.groupBy(key).agg(F.min(nulls_last_key(others)).alias("_first"))
    by_name = dict(zip(others, unpack_key(F.col("_first"), others)))
    return first.select(*[F.col(key) if c == key else by_name[c] for c in df.columns])


def validated_applications(raw: DataFrame, key: str = KEY) -> DataFrame:
    """The five rules: row filters first, then one survivor per applicant."""
    return dedupe_by_key(passes_row_rules(raw, key), key)


def validation_rejects(raw: DataFrame, key: str = KEY) -> DataFrame:
    """Every row the validation discards, tagged with `reject_rule`, the first
    rule it breaks. Rows passing the row rules but not chosen as their key's
    survivor, exact copies of the survivor included, carry rule 2, so these rows
    and `validated_applications` together give back the input as a multiset.

    Copies of the survivor are told apart by a per-row id, stored with the rows so that
    every use sees the same, and the survivor is the lowest id among them; excluding it is an anti join on (key, row id), which
    has no hot key however many copies a row has.
    """
    flagged = raw.withColumn("reject_rule", first_broken_rule(key))
    broken = flagged.where(F.col("reject_rule").isNotNull())
    passing = flagged.where(F.col("reject_rule").isNull()).drop("reject_rule")
    others = [c for c in raw.columns if c != key]
    passing = stored_copy(passing.withColumn("_row", F.monotonically_increasing_id()), "validation-rows")
    survivor = passing.groupBy(key).agg(
        F.min(F.struct(nulls_last_key(others).alias("k"), F.col("_row").alias("r"))).getField("r").alias("_row")
    )
    duplicates = (
        passing.join(survivor, on=[key, "_row"], how="left_anti")
        .drop("_row")
        .withColumn("reject_rule", F.lit(2))
    )
    return broken.unionByName(duplicates)


def validation_rule_counts(raw: DataFrame, key: str = KEY) -> DataFrame:
    """Rows each rule removes: (rule, rule_name, rejected_rows), five rows.

    Rule 2 removes the passing rows beyond one per distinct passing key, so one
    aggregate pass over the key and the rule flag gives all five counts.
    """
    rule = first_broken_rule(key)
    flagged = raw.select(F.col(key), rule.alias("_rule"))
    totals = flagged.agg(
        *[F.count_if(F.col("_rule") == n).alias(f"r{n}") for n in (1, 3, 4, 5)],
        F.count_if(F.col("_rule").isNull()).alias("passing"),
        F.count_distinct(F.when(F.col("_rule").isNull(), F.col(key))).alias("keys"),
    ).withColumn("r2", F.col("passing") - F.col("keys"))
    pairs = ", ".join(f"{n}, '{name}', r{n}" for n, name in RULE_NAMES.items())
    return totals.selectExpr(f"stack({len(RULE_NAMES)}, {pairs}) AS (rule, rule_name, rejected_rows)").select(
        F.col("rule").cast("int"), "rule_name", F.col("rejected_rows").cast("bigint")
    )


def duplicate_applicants(raw: DataFrame, key: str = KEY) -> DataFrame:
    """Keys on two or more raw rows: `n_rows` and `n_versions`, the number of
    distinct rows (NULL equals NULL, NaN equals NaN). Copies are first combined
    per distinct row, so a key with very many copies stays cheap."""
    versions = raw.where(F.col(key).isNotNull()).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_m"))
    return (
        versions.groupBy(key)
        .agg(F.sum("_m").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") >= 2)
    )


# Expected-result SQL (DuckDB) over the raw application table, used by the tests.
_OTHER_COLUMNS = [c for c in APPLICATION_COLUMNS if c != KEY]
_SURVIVOR_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in _OTHER_COLUMNS)
ROW_RULES_SQL = "SK_ID_CURR IS NOT NULL AND AMT_CREDIT > 0 AND TARGET IN (0, 1) AND AMT_INCOME_TOTAL > 0"
VALID_CTE_SQL = (
    "valid AS (SELECT * EXCLUDE (_rn) FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY {_SURVIVOR_ORDER}) AS _rn "
    f"FROM application_train WHERE {ROW_RULES_SQL}) WHERE _rn = 1)"
)
VALIDATED_APPLICATIONS_SQL = f"WITH {VALID_CTE_SQL} SELECT * FROM valid"
REQUIRE_KEY_SQL = "SELECT * FROM application_train WHERE SK_ID_CURR IS NOT NULL"
REQUIRE_POSITIVE_CREDIT_SQL = "SELECT * FROM application_train WHERE AMT_CREDIT > 0"
REQUIRE_BINARY_TARGET_SQL = "SELECT * FROM application_train WHERE TARGET IN (0, 1)"
REQUIRE_POSITIVE_INCOME_SQL = "SELECT * FROM application_train WHERE AMT_INCOME_TOTAL > 0"
DEDUPE_BY_KEY_SQL = (
    "SELECT * EXCLUDE (_rn) FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY {_SURVIVOR_ORDER}) AS _rn "
    "FROM application_train WHERE SK_ID_CURR IS NOT NULL) WHERE _rn = 1"
)
_FIRST_RULE_SQL = (
    "CASE WHEN SK_ID_CURR IS NULL THEN 1 "
    "WHEN NOT coalesce(AMT_CREDIT > 0, false) THEN 3 "
    "WHEN NOT coalesce(TARGET IN (0, 1), false) THEN 4 "
    "WHEN NOT coalesce(AMT_INCOME_TOTAL > 0, false) THEN 5 END"
)
VALIDATION_REJECTS_SQL = (
    f"WITH flagged AS (SELECT *, {_FIRST_RULE_SQL} AS reject_rule FROM application_train) "
    "SELECT * FROM flagged WHERE reject_rule IS NOT NULL "
    "UNION ALL "
    "SELECT * EXCLUDE (_rn), 2 AS reject_rule FROM ("
    f"SELECT * EXCLUDE (reject_rule), row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY {_SURVIVOR_ORDER}) AS _rn "
    "FROM flagged WHERE reject_rule IS NULL) WHERE _rn > 1"
)
VALIDATION_RULE_COUNTS_SQL = (
    f"WITH rejects AS ({VALIDATION_REJECTS_SQL}), "
    "rules(rule, rule_name) AS (VALUES (1, 'key_not_null'), (2, 'unique_key'), (3, 'credit_positive'), "
    "(4, 'target_binary'), (5, 'income_positive')) "
    "SELECT CAST(r.rule AS INTEGER) AS rule, r.rule_name, CAST(count(x.reject_rule) AS BIGINT) AS rejected_rows "
    "FROM rules r LEFT JOIN rejects x ON x.reject_rule = r.rule GROUP BY r.rule, r.rule_name"
)
DUPLICATE_APPLICANTS_SQL = (
    "SELECT SK_ID_CURR, CAST(sum(_m) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions "
    "FROM (SELECT *, count(*) AS _m FROM application_train WHERE SK_ID_CURR IS NOT NULL GROUP BY ALL) "
    "GROUP BY SK_ID_CURR HAVING sum(_m) >= 2"
)
