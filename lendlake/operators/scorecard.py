"""Inputs of a credit scorecard: weight of evidence of applicant attributes, and one
row of features per applicant from all history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.schemas import (
    BUREAU,
    BUREAU_BALANCE,
    BUREAU_KEY,
    CARDS,
    CREDIT,
    INCOME,
    INSTALLMENTS,
    KEY,
    POS_CASH,
    PREVIOUS,
    TARGET,
)
from lendlake.operators.repayment import known, payment_delays

ATTRIBUTES = (
    "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "OCCUPATION_TYPE",
    "ORGANIZATION_TYPE",
)
# Added to every count, so that a value seen with one label only has a finite weight.
SMOOTHING = 0.5


def weight_of_evidence(valid: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES) -> DataFrame:
    """Per attribute and exact value (NULL is one): applicants that repaid and
    defaulted, the log of the ratio of their shares, and the attribute's information
    value, the sum of all weights times the difference of the shares."""
    pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])).alias("pair")
    counts = valid.select(TARGET, pairs).groupBy("pair.attribute", "pair.value").agg(
        F.count_if(F.col(TARGET) == 0).alias("n_repaid"), F.count_if(F.col(TARGET) == 1).alias("n_default")
    )
    # One row for each attribute.
    totals = counts.groupBy("attribute").agg(F.sum("n_repaid").alias("repaid"), F.sum("n_default").alias("defaults"))
    share = lambda n, total: (F.col(n) + SMOOTHING) / (F.col(total) + SMOOTHING)
    weighed = counts.join(F.broadcast(totals), "attribute").select(
        "attribute", "value", "n_repaid", "n_default", share("n_repaid", "repaid").alias("r"), share("n_default", "defaults").alias("d")
    )
    weighed = weighed.withColumn("woe", F.log(F.col("r") / F.col("d")))
    information = weighed.groupBy("attribute").agg(F.sum((F.col("r") - F.col("d")) * F.col("woe")).alias("information_value"))
    return weighed.join(F.broadcast(information), "attribute").select(
        "attribute", "value", "n_repaid", "n_default", "woe", "information_value"
    )


def default_training_table(valid: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per valid applicant: label and features from all history tables, ready
    for a model. Unknown (NULL or NaN) history values are skipped; a feature without
    any value, or with a zero divisor, is NULL."""
    of_applicant = lambda name: tables[name].where(F.col(KEY).isNotNull())
    debt = of_applicant(BUREAU).where("CREDIT_ACTIVE = 'Active'").groupBy(KEY).agg(
        F.sum(known(F.col("AMT_CREDIT_SUM_DEBT"))).alias("active_debt")
    )
    months = tables[BUREAU_BALANCE].groupBy(BUREAU_KEY).agg(F.count_if(F.col("STATUS").isin(*"12345")).alias("months"))
    overdue = (
        of_applicant(BUREAU).select(KEY, BUREAU_KEY).distinct().join(months, BUREAU_KEY).groupBy(KEY)
        .agg(F.sum("months").alias("overdue_months"))
    )
    status = F.col("NAME_CONTRACT_STATUS")
    refused = of_applicant(PREVIOUS).groupBy(KEY).agg(F.try_divide(F.count_if(status == "Refused"), F.count(status)).alias("refused_share"))
    late = payment_delays(tables[INSTALLMENTS]).select(KEY, F.try_divide("n_late", "n_paid").alias("late_share"))
    paid = of_applicant(INSTALLMENTS).groupBy(KEY).agg(
        F.try_divide(F.sum(known(F.col("AMT_PAYMENT"))), F.sum(known(F.col("AMT_INSTALMENT")))).alias("paid_share")
    )
    limit = known(F.col("AMT_CREDIT_LIMIT_ACTUAL"))
    used = F.when(limit > 0, known(F.col("AMT_BALANCE")) / limit)
    cards = of_applicant(CARDS).groupBy(KEY).agg(F.max(used).alias("max_card_use"))
    pos = of_applicant(POS_CASH).groupBy(KEY).agg(F.max("SK_DPD").alias("max_pos_dpd"))
    out = valid.select(KEY, TARGET, F.try_divide(CREDIT, INCOME).alias("credit_to_income"))
    for part in (debt, overdue, refused, late, paid, cards, pos):
        out = out.join(part, KEY, "left")
    return out


# Expected-result SQL (DuckDB), used by the tests; `valid` is `quality.VALID_CTE_SQL`.
WEIGHT_OF_EVIDENCE_CTE_SQL = (
    "c AS (" + " UNION ALL ".join(
        f"SELECT '{a}' AS attribute, {a} AS value, count(*) FILTER (WHERE TARGET = 0) AS n_repaid, "
        f"count(*) FILTER (WHERE TARGET = 1) AS n_default FROM valid GROUP BY {a}" for a in ATTRIBUTES
    ) + "), w AS (SELECT *, (n_repaid + 0.5::DOUBLE) / (sum(n_repaid) OVER (PARTITION BY attribute) + 0.5::DOUBLE) AS r, "
    "(n_default + 0.5::DOUBLE) / (sum(n_default) OVER (PARTITION BY attribute) + 0.5::DOUBLE) AS d FROM c) "
    "SELECT attribute, value, n_repaid, n_default, ln(r / d) AS woe, "
    "sum((r - d) * ln(r / d)) OVER (PARTITION BY attribute) AS information_value FROM w"
)
_KNOWN = "CASE WHEN NOT isnan({0}) THEN {0} END"
DEFAULT_TRAINING_TABLE_CTE_SQL = (
    "SELECT v.SK_ID_CURR, v.TARGET, v.AMT_CREDIT / v.AMT_INCOME_TOTAL AS credit_to_income, "
    f"(SELECT sum({_KNOWN.format('AMT_CREDIT_SUM_DEBT')}) FROM bureau b WHERE b.SK_ID_CURR = v.SK_ID_CURR AND CREDIT_ACTIVE = 'Active') AS active_debt, "
    "(SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE STATUS IN ('1', '2', '3', '4', '5')) END FROM bureau_balance m "
    "JOIN (SELECT DISTINCT SK_ID_CURR, SK_ID_BUREAU FROM bureau) b USING (SK_ID_BUREAU) WHERE b.SK_ID_CURR = v.SK_ID_CURR) AS overdue_months, "
    "(SELECT count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') / nullif(count(NAME_CONTRACT_STATUS), 0) FROM previous_application p "
    "WHERE p.SK_ID_CURR = v.SK_ID_CURR) AS refused_share, "
    "(SELECT count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT) / nullif(count(*), 0) FROM installments_payments i "
    "WHERE i.SK_ID_CURR = v.SK_ID_CURR AND NOT isnan(DAYS_ENTRY_PAYMENT) AND NOT isnan(DAYS_INSTALMENT)) AS late_share, "
    f"(SELECT sum({_KNOWN.format('AMT_PAYMENT')}) / nullif(sum({_KNOWN.format('AMT_INSTALMENT')}), 0) FROM installments_payments i "
    "WHERE i.SK_ID_CURR = v.SK_ID_CURR) AS paid_share, "
    f"(SELECT max({_KNOWN.format('AMT_BALANCE')} / AMT_CREDIT_LIMIT_ACTUAL) FROM credit_card_balance c WHERE c.SK_ID_CURR = v.SK_ID_CURR "
    "AND AMT_CREDIT_LIMIT_ACTUAL > 0 AND NOT isnan(AMT_CREDIT_LIMIT_ACTUAL)) AS max_card_use, "
    "(SELECT max(SK_DPD) FROM pos_cash_balance p WHERE p.SK_ID_CURR = v.SK_ID_CURR) AS max_pos_dpd FROM valid v"
)
