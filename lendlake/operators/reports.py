"""Dashboard reports over the marts, and their display shaping.

Every report is a small aggregate of a mart, or of the applicants the mart lists
one by one, so that a report reads no table it shows nothing of; the ones that need a total over
all rows (shares, positions) apply a window to that aggregate, whose size is
the number of labels or contract types, never the number of applicants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.schemas import CONTRACT, CREDIT, GENDER, INCOME, REGION, TARGET

# Display texts of the default label on the dashboard.
TARGET_LABELS = {0: "Pas de defaut", 1: "Defaut"}
EURO_SUFFIX = " €"


def portfolio_kpis(applicants: DataFrame) -> DataFrame:
    """One row: applicants, defaults, mean loan and mean income. An empty mart
    gives total 0 and NULL for the rest."""
    return applicants.agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(TARGET).cast("bigint").alias("defauts"),
        F.avg(CREDIT).alias("avg_credit"),
        F.avg(INCOME).alias("avg_income"),
    )


def prospect_profile(prospects: DataFrame) -> DataFrame:
    """Prospects per exact (contract type, gender): count, mean loan, mean income."""
    return prospects.groupBy(CONTRACT, GENDER).agg(
        F.count(F.lit(1)).alias("nb_clients"),
        F.avg(CREDIT).alias("credit_moyen"),
        F.avg(INCOME).alias("revenu_moyen"),
    )


def default_distribution(applicants: DataFrame) -> DataFrame:
    """Applicants per default label."""
    return applicants.groupBy(TARGET).agg(F.count(F.lit(1)).alias("nb_clients"))


def risk_profile(applicants: DataFrame) -> DataFrame:
    """Per default label: mean loan, mean income and the mean bureau credit
    count over applicants that have bureau history (NULL counts are skipped)."""
    return applicants.groupBy(TARGET).agg(
        F.avg(CREDIT).alias("credit_moyen"),
        F.avg(INCOME).alias("revenu_moyen"),
        F.avg("nb_credits_externes").alias("nb_credits_ext"),
    )


def credit_by_contract(dm_bi: DataFrame) -> DataFrame:
    """Per contract type: applicants, exposure, and the unweighted mean of the
    regional default rates (each region weighs the same)."""
    return dm_bi.groupBy(CONTRACT).agg(
        F.sum("nb_clients").alias("nb_clients"),
        F.sum("total_credit").alias("total_credit"),
        F.avg("taux_defaut").alias("taux_defaut"),
    )


def default_rate_by_contract(dm_bi: DataFrame) -> DataFrame:
    """Per contract type: unweighted mean regional rate with the summed defaults
    and clients, from which the pooled rate follows."""
    return dm_bi.groupBy(CONTRACT).agg(
        F.avg("taux_defaut").alias("taux_defaut"),
        F.sum("nb_defauts").alias("nb_defauts"),
        F.sum("nb_clients").alias("nb_clients"),
    )


def credit_by_region_report(dm_bi: DataFrame) -> DataFrame:
    """Per exact region value: applicants, exposure and the pooled default rate, with
    `position`: 1 for the largest exposure (NaN above every number), ties by region,
    NULL last. The window sorts one row for each region."""
    report = dm_bi.groupBy(REGION).agg(
        F.sum("nb_clients").alias("nb_clients"), F.sum("total_credit").alias("total_credit"), F.sum("nb_defauts").alias("nb_defauts")
    )
    order = Window.orderBy(F.col("total_credit").desc(), F.col(REGION).asc_nulls_last())
    return report.withColumn("taux_defaut", F.col("nb_defauts") / F.col("nb_clients")).withColumn(
        "position", F.row_number().over(order).cast("int")
    )


def portfolio_cube(valid: DataFrame) -> DataFrame:
    """Applicants, exposure, defaults and the pooled default rate for every combination of
    region, contract type and gender, with all subtotals up to the grand total. The flags
    `all_*` tell a column that is summed over from a NULL in the data. Applicants are
    counted once at the finest level; the subtotals come from those few rows."""
    levels = {REGION: "all_regions", CONTRACT: "all_contracts", GENDER: "all_genders"}
    finest = valid.groupBy(*levels).agg(F.count(F.lit(1)).alias("n"), F.sum(CREDIT).alias("credit"), F.sum(TARGET).alias("defaults"))
    cube = finest.cube(*levels).agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in levels.items()],
        F.sum("n").alias("nb_clients"), F.sum("credit").alias("total_credit"), F.sum("defaults").cast("bigint").alias("nb_defauts"),
    )
    return cube.withColumn("taux_defaut", F.col("nb_defauts") / F.col("nb_clients"))


def sort_by_exposure(report: DataFrame) -> DataFrame:
    """The per-contract report with `position`: 1 for the largest total credit
    (NaN above every number), ties broken by contract type, NULL last."""
    order = Window.orderBy(F.col("total_credit").desc(), F.col(CONTRACT).asc_nulls_last())
    return report.withColumn("position", F.row_number().over(order).cast("int")).orderBy("position")


def default_share(distribution: DataFrame) -> DataFrame:
    """Each label's share of all applicants: the slices of the risk pie chart."""
    total = F.sum("nb_clients").over(Window.partitionBy())
    return distribution.withColumn("share", F.col("nb_clients") / total)


def risk_indicators_long(profile: DataFrame) -> DataFrame:
    """Mean loan and mean income as (TARGET, variable, value) rows."""
    return profile.select(
        TARGET,
        F.expr("stack(2, 'credit_moyen', credit_moyen, 'revenu_moyen', revenu_moyen) AS (variable, value)"),
    )


def target_label(target: Column) -> Column:
    """Display text of a default label; other values give NULL."""
    out = F.when(target == F.lit(0), F.lit(TARGET_LABELS[0]))
    return out.when(target == F.lit(1), F.lit(TARGET_LABELS[1]))


def label_target(distribution: DataFrame) -> DataFrame:
    """The default distribution with TARGET replaced by its display text."""
    return distribution.select(target_label(F.col(TARGET)).alias(TARGET), "nb_clients")


def whole_number_text(value: Column) -> Column:
    """A number truncated toward zero and written with comma thousands
    separators; NULL, NaN and values beyond 64 bits give NULL."""
    whole = F.when(~F.isnan(value.cast("double")), value.cast("double")).try_cast("bigint")
    return F.format_number(whole, 0)


def format_kpis(kpis: DataFrame) -> DataFrame:
    """Display strings of the headline figures; the two amounts in euros."""
    return kpis.select(
        whole_number_text(F.col("total")).alias("total"),
        whole_number_text(F.col("defauts")).alias("defauts"),
        F.concat(whole_number_text(F.col("avg_credit")), F.lit(EURO_SUFFIX)).alias("avg_credit"),
        F.concat(whole_number_text(F.col("avg_income")), F.lit(EURO_SUFFIX)).alias("avg_income"),
    )


# Expected-result SQL (DuckDB) over the marts as CTEs.
CREDIT_BY_REGION_REPORT_SQL = (
    "SELECT REGION_POPULATION_RELATIVE, CAST(sum(nb_clients) AS BIGINT) AS nb_clients, sum(total_credit) AS total_credit, "
    "CAST(sum(nb_defauts) AS BIGINT) AS nb_defauts, sum(nb_defauts) / sum(nb_clients) AS taux_defaut, "
    "CAST(row_number() OVER (ORDER BY sum(total_credit) DESC, REGION_POPULATION_RELATIVE ASC NULLS LAST) AS INTEGER) AS position "
    "FROM dm_bi GROUP BY REGION_POPULATION_RELATIVE"
)
PORTFOLIO_KPIS_SQL = (
    "SELECT count(*) AS total, CAST(sum(TARGET) AS BIGINT) AS defauts, avg(AMT_CREDIT) AS avg_credit, "
    "avg(AMT_INCOME_TOTAL) AS avg_income FROM dm_risque"
)
PROSPECT_PROFILE_SQL = (
    "SELECT NAME_CONTRACT_TYPE, CODE_GENDER, count(*) AS nb_clients, avg(AMT_CREDIT) AS credit_moyen, "
    "avg(AMT_INCOME_TOTAL) AS revenu_moyen FROM dm_marketing GROUP BY NAME_CONTRACT_TYPE, CODE_GENDER"
)
DEFAULT_DISTRIBUTION_SQL = "SELECT TARGET, count(*) AS nb_clients FROM dm_risque GROUP BY TARGET"
RISK_PROFILE_SQL = (
    "SELECT TARGET, avg(AMT_CREDIT) AS credit_moyen, avg(AMT_INCOME_TOTAL) AS revenu_moyen, "
    "avg(nb_credits_externes) AS nb_credits_ext FROM dm_risque GROUP BY TARGET"
)
CREDIT_BY_CONTRACT_SQL = (
    "SELECT NAME_CONTRACT_TYPE, CAST(sum(nb_clients) AS BIGINT) AS nb_clients, sum(total_credit) AS total_credit, "
    "avg(taux_defaut) AS taux_defaut FROM dm_bi GROUP BY NAME_CONTRACT_TYPE"
)
DEFAULT_RATE_BY_CONTRACT_SQL = (
    "SELECT NAME_CONTRACT_TYPE, avg(taux_defaut) AS taux_defaut, CAST(sum(nb_defauts) AS BIGINT) AS nb_defauts, "
    "CAST(sum(nb_clients) AS BIGINT) AS nb_clients FROM dm_bi GROUP BY NAME_CONTRACT_TYPE"
)
SORT_BY_EXPOSURE_SQL = (
    f"SELECT *, CAST(row_number() OVER (ORDER BY total_credit DESC, NAME_CONTRACT_TYPE ASC NULLS LAST) AS INTEGER) "
    f"AS position FROM ({CREDIT_BY_CONTRACT_SQL}) ORDER BY position"
)
DEFAULT_SHARE_SQL = (
    f"SELECT TARGET, nb_clients, nb_clients / sum(nb_clients) OVER () AS share FROM ({DEFAULT_DISTRIBUTION_SQL})"
)
RISK_INDICATORS_LONG_SQL = (
    f"SELECT TARGET, 'credit_moyen' AS variable, credit_moyen AS value FROM ({RISK_PROFILE_SQL}) "
    f"UNION ALL SELECT TARGET, 'revenu_moyen', revenu_moyen FROM ({RISK_PROFILE_SQL})"
)
LABEL_TARGET_SQL = (
    "SELECT CASE TARGET WHEN 0 THEN 'Pas de defaut' WHEN 1 THEN 'Defaut' END AS TARGET, nb_clients "
    f"FROM ({DEFAULT_DISTRIBUTION_SQL})"
)
_WHOLE = "format('{{:,}}', TRY_CAST(trunc({0}) AS BIGINT))"
FORMAT_KPIS_SQL = (
    f"SELECT {_WHOLE.format('total')} AS total, {_WHOLE.format('defauts')} AS defauts, "
    f"{_WHOLE.format('avg_credit')} || ' €' AS avg_credit, {_WHOLE.format('avg_income')} || ' €' AS avg_income "
    f"FROM ({PORTFOLIO_KPIS_SQL})"
)
# `valid` is `quality.VALID_CTE_SQL`.
PORTFOLIO_CUBE_CTE_SQL = (
    f"SELECT {REGION}, {CONTRACT}, {GENDER}, grouping({REGION}) = 1 AS all_regions, grouping({CONTRACT}) = 1 AS all_contracts, "
    f"grouping({GENDER}) = 1 AS all_genders, count(*) AS nb_clients, sum({CREDIT}) AS total_credit, "
    f"CAST(sum({TARGET}) AS BIGINT) AS nb_defauts, avg({TARGET}) AS taux_defaut FROM valid GROUP BY CUBE ({REGION}, {CONTRACT}, {GENDER})"
)
