"""The query catalogue: each function takes a session and the folder holding the
raw tables (`<folder>/<table>.parquet`) and returns the query's DataFrame.

Queries compose the operators. Those that store a table (silver, its catalog copy, the
quarantine, a gold copy, a model) or an interim result (rank boundaries, hot keys) run
jobs while they are built, and write under the session's shared folder (see
`lendlake.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions import schemas as S
from lendlake.operators import (
    audit, bins, components, features, history, lateness, marts, paging, payers, profile, propensity, quality, ranking, repayment, reports,
    scorecard, scoring, timeline,
)
from lendlake.plans import silver as silver_plan
from lendlake.session import stored_copy, work_folder
from lendlake.sources.files import parquet_scan, read_source_table, table_path
from lendlake.sources.sinks import managed_table_sink as write_managed_table
from lendlake.sources.sinks import parquet_sink as write_parquet
from lendlake.sources.sinks import stamp_ingest_date as stamp


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_source_table(spark, root, name)


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return quality.validated_applications(_table(spark, root, S.APPLICATIONS))


def silver_frame(spark: SparkSession, root: str) -> DataFrame:
    return silver_plan.refine(
        _valid(spark, root),
        _table(spark, root, S.BUREAU),
        _table(spark, root, S.INSTALLMENTS),
        silver_plan.CATALOGUE_INGEST_DATE,
    )


def _marketing_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver without payment features, which the marketing mart never reads."""
    valid = _valid(spark, root)
    ranks = ranking.rank_credit_in_region(valid).select(S.KEY, S.RANK)
    bf = features.bureau_features(_table(spark, root, S.BUREAU).where(F.col(S.KEY).isNotNull()))
    return valid.join(ranks, on=S.KEY).join(bf, on=S.KEY, how="left")


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: _table(spark, root, name) for name in S.SOURCE_TABLES}


# Validation
def require_key(spark, root):
    return quality.require_key(_table(spark, root, S.APPLICATIONS))


def require_positive_credit(spark, root):
    return quality.require_positive_credit(_table(spark, root, S.APPLICATIONS))


def require_binary_target(spark, root):
    return quality.require_binary_target(_table(spark, root, S.APPLICATIONS))


def require_positive_income(spark, root):
    return quality.require_positive_income(_table(spark, root, S.APPLICATIONS))


def dedupe_by_key(spark, root):
    return quality.dedupe_by_key(quality.require_key(_table(spark, root, S.APPLICATIONS)))


def validated_applications(spark, root):
    return _valid(spark, root)


def validation_rule_counts(spark, root):
    return quality.validation_rule_counts(_table(spark, root, S.APPLICATIONS))


def duplicate_applicants(spark, root):
    return quality.duplicate_applicants(_table(spark, root, S.APPLICATIONS))


# Features, rank and silver
def bureau_features(spark, root):
    return features.bureau_features(_table(spark, root, S.BUREAU))


def payment_features(spark, root):
    return features.payment_features(_table(spark, root, S.INSTALLMENTS))


def attach_bureau_features(spark, root):
    return features.attach_bureau_features(_valid(spark, root), _table(spark, root, S.BUREAU))


def attach_payment_features(spark, root):
    return features.attach_payment_features(_valid(spark, root), _table(spark, root, S.INSTALLMENTS))


def rank_credit_in_region(spark, root):
    return ranking.rank_credit_in_region(_valid(spark, root))


def approx_rank_credit_in_region(spark, root):
    return ranking.approx_rank_credit_in_region(_valid(spark, root))


def approx_credit_quantiles_by_region(spark, root):
    return ranking.approx_credit_quantiles_by_region(_valid(spark, root))


def silver_credits(spark, root):
    """Silver stored as a date-partitioned table and as the catalog table
    `default.silver_credits`, read back from the partitioned files."""
    silver = silver_frame(spark, root)
    path = table_path(work_folder(spark, "silver"), S.SILVER)
    silver_plan.store_silver(silver, path, silver_plan.CATALOG_TABLE)
    return silver_plan.read_silver(spark, path, silver.schema)


def managed_table_sink(spark, root):
    """Silver replaced as the catalog table `default.silver_credits`, read by name."""
    write_managed_table(silver_frame(spark, root), silver_plan.CATALOG_TABLE, work_folder(spark, "catalog"))
    return spark.table(silver_plan.CATALOG_TABLE)


def stamp_ingest_date(spark, root):
    return stamp(_table(spark, root, S.BUREAU), silver_plan.CATALOGUE_INGEST_DATE)


def without_credit_history(spark, root):
    return marts.without_credit_history(silver_frame(spark, root))


def project_columns(spark, root):
    return marts.project_columns(silver_frame(spark, root), S.RISQUE_COLUMNS)


def distinct_rows(spark, root):
    return marts.distinct_rows(_table(spark, root, S.INSTALLMENTS))


# Marts
def dm_marketing(spark, root):
    return marts.dm_marketing(_marketing_silver(spark, root))


def dm_risque(spark, root):
    return marts.dm_risque(silver_frame(spark, root))


def dm_bi(spark, root):
    return marts.dm_bi(_valid(spark, root))


def parquet_sink(spark, root):
    """The portfolio-health mart replaced as an unpartitioned Parquet table."""
    path = table_path(work_folder(spark, "gold"), S.DM_BI)
    write_parquet(dm_bi(spark, root), path)
    return parquet_scan(spark, path)


# Detail views and history counts
def applicant_bureau(spark, root):
    return history.applicant_bureau(_valid(spark, root), _table(spark, root, S.BUREAU))


def bureau_with_balances(spark, root):
    return history.bureau_with_balances(_table(spark, root, S.BUREAU), _table(spark, root, S.BUREAU_BALANCE))


def applicant_previous(spark, root):
    return history.applicant_previous(_valid(spark, root), _table(spark, root, S.PREVIOUS))


def applicant_installments(spark, root):
    return history.applicant_installments(_valid(spark, root), _table(spark, root, S.INSTALLMENTS))


def applicant_cards(spark, root):
    return history.applicant_cards(_valid(spark, root), _table(spark, root, S.CARDS))


def applicant_pos_cash(spark, root):
    return history.applicant_pos_cash(_valid(spark, root), _table(spark, root, S.POS_CASH))


def orphan_history_rows(spark, root):
    return history.orphan_history_rows(_valid(spark, root), _tables(spark, root))


def applicant_history_counts(spark, root):
    return history.applicant_history_counts(_valid(spark, root), _tables(spark, root))


# Reports
def portfolio_kpis(spark, root):
    return reports.portfolio_kpis(_valid(spark, root))


def format_kpis(spark, root):
    return reports.format_kpis(portfolio_kpis(spark, root))


def prospect_profile(spark, root):
    return reports.prospect_profile(marts.without_credit_history(attach_bureau_features(spark, root)))


def default_distribution(spark, root):
    return reports.default_distribution(_valid(spark, root))


def default_share(spark, root):
    return reports.default_share(default_distribution(spark, root))


def label_target(spark, root):
    return reports.label_target(default_distribution(spark, root))


def risk_profile(spark, root):
    return reports.risk_profile(attach_bureau_features(spark, root))


def risk_indicators_long(spark, root):
    return reports.risk_indicators_long(risk_profile(spark, root))


def credit_by_contract(spark, root):
    return reports.credit_by_contract(dm_bi(spark, root))


def default_rate_by_contract(spark, root):
    return reports.default_rate_by_contract(dm_bi(spark, root))


def credit_by_region_report(spark, root):
    return reports.credit_by_region_report(dm_bi(spark, root))


def portfolio_cube(spark, root):
    return reports.portfolio_cube(_valid(spark, root))


def sort_by_exposure(spark, root):
    return reports.sort_by_exposure(credit_by_contract(spark, root))


# Repayment
def late_payment_rate_by_target(spark, root):
    return repayment.late_payment_rate_by_target(_valid(spark, root), _table(spark, root, S.INSTALLMENTS))


def loan_arrears(spark, root):
    return repayment.loan_arrears(_table(spark, root, S.INSTALLMENTS))


def bureau_status_transitions(spark, root):
    return repayment.bureau_status_transitions(_table(spark, root, S.BUREAU_BALANCE))


def longest_late_run(spark, root):
    return lateness.longest_late_run(_table(spark, root, S.INSTALLMENTS))


def first_late_survival(spark, root):
    return lateness.first_late_survival(_valid(spark, root), _table(spark, root, S.INSTALLMENTS))


def distinct_payers(spark, root):
    """Answered from the stored daily summaries alone."""
    return payers.distinct_payers(stored_copy(payers.daily_payers(_table(spark, root, S.INSTALLMENTS)), "daily-payers"))


# External credits along time
def latest_credit_before_decision(spark, root):
    return timeline.latest_credit_before_decision(_table(spark, root, S.PREVIOUS), _table(spark, root, S.BUREAU))


def open_credits_at_decision(spark, root):
    return timeline.open_credits_at_decision(_table(spark, root, S.PREVIOUS), _table(spark, root, S.BUREAU))


def peak_open_credits(spark, root):
    return timeline.peak_open_credits(_table(spark, root, S.BUREAU))


# Scorecards and models
def weight_of_evidence(spark, root):
    return scorecard.weight_of_evidence(_valid(spark, root))


def connected_applicants(spark, root):
    return components.connected_applicants(_valid(spark, root), _tables(spark, root))


def monotone_score_bins(spark, root):
    return bins.monotone_score_bins(_valid(spark, root))


def credit_scorecard(spark, root):
    """The applicants are stored once: weights, bins and scores all read them."""
    valid = stored_copy(_valid(spark, root), "scorecard-applicants")
    return bins.credit_scorecard(valid, scorecard.weight_of_evidence(valid), bins.monotone_score_bins(valid))


def first_credit_propensity(spark, root):
    """Prospects by their likelihood to take up a first credit. The applicants with
    their ranks are stored once, for training and scoring."""
    valid = _valid(spark, root).join(rank_credit_in_region(spark, root).select(S.KEY, S.RANK), S.KEY)
    applicants = stored_copy(features.attach_bureau_features(valid, _table(spark, root, S.BUREAU)), "propensity-applicants")
    return propensity.first_credit_propensity(applicants, marts.dm_marketing(applicants), _table(spark, root, S.PREVIOUS))


def default_training_table(spark, root):
    return scorecard.default_training_table(_valid(spark, root), _tables(spark, root))


# Pages and previews
def marketing_page(spark, root):
    return paging.mart_page(dm_marketing(spark, root), paging.MARKETING_ORDER)


def risque_page(spark, root):
    return paging.mart_page(dm_risque(spark, root), paging.RISQUE_ORDER)


def bi_page(spark, root):
    return paging.mart_page(dm_bi(spark, root), paging.BI_ORDER)


def page_json(spark, root):
    return paging.page_json(risque_page(spark, root), paging.RISQUE_ORDER)


def preview(spark, root):
    return paging.preview(_table(spark, root, S.APPLICATIONS))


# Audits
def source_profile(spark, root):
    return profile.source_profile(_tables(spark, root))


def row_count_audit(spark, root):
    """Rows per stage; silver is stored once in the shared folder, so the
    stages built on it do not each rebuild it."""
    tables = _tables(spark, root)
    silver = stored_copy(silver_frame(spark, root), "audit-silver")
    stages = {
        **tables,
        "validated_applications": _valid(spark, root),
        S.SILVER: silver,
        S.DM_MARKETING: marts.dm_marketing(silver),
        S.DM_RISQUE: marts.dm_risque(silver),
        S.DM_BI: marts.dm_bi(silver),
    }
    return audit.row_count_audit(stages)


def mart_invariants_check(spark, root):
    """The consistency laws; evaluating the result fails when one is false.
    Silver is stored once in the shared folder, as every law reads it."""
    silver = stored_copy(silver_frame(spark, root), "checks-silver")
    built = {S.DM_MARKETING: marts.dm_marketing(silver), S.DM_RISQUE: marts.dm_risque(silver), S.DM_BI: marts.dm_bi(silver)}
    checks = audit.mart_invariants(silver, built, _valid(spark, root), _table(spark, root, S.BUREAU))
    return audit.fail_on_false(checks)


# Default model
def default_risk_scoring(spark, root):
    """Train the default model on the risk mart, keep it in the shared folder,
    and score every applicant with the stored model. The mart is stored once, as
    training reads it many times."""
    mart = stored_copy(dm_risque(spark, root), "model-mart")
    path = table_path(work_folder(spark, "models"), "default_model")
    scoring.train_default_model(mart).write().overwrite().save(path)
    return scoring.score(scoring.load_default_model(path), mart)


def default_model_evaluation(spark, root):
    return scoring.evaluate_default_model(stored_copy(dm_risque(spark, root), "model-mart"))


# Expected-result SQL (DuckDB) of the catalogue queries over the raw tables, used by
# the tests to check the Spark plans against an independent engine.
_VALID = quality.VALID_CTE_SQL
_SILVER = silver_plan.SILVER_CTE_SQL
_MARTS = f"{_SILVER}, {marts.DM_MARKETING_CTE_SQL}, {marts.DM_RISQUE_CTE_SQL}, {marts.DM_BI_CTE_SQL}"

RANK_CREDIT_IN_REGION_SQL = f"WITH {_VALID}, {ranking.RANK_CTE_SQL} SELECT * FROM ranked"
ATTACH_BUREAU_FEATURES_SQL = (
    f"WITH {_VALID}, {features.BUREAU_FEATURES_CTE_SQL} SELECT v.*, bf.nb_credits_externes, bf.total_days_credit "
    "FROM valid v LEFT JOIN bf ON bf.SK_ID_CURR = v.SK_ID_CURR"
)
ATTACH_PAYMENT_FEATURES_SQL = (
    f"WITH {_VALID}, {features.PAYMENT_FEATURES_CTE_SQL} SELECT v.*, pf.avg_payment, pf.nb_paiements "
    "FROM valid v LEFT JOIN pf ON pf.SK_ID_CURR = v.SK_ID_CURR"
)
SILVER_CREDITS_SQL = silver_plan.SILVER_CREDITS_SQL
WITHOUT_CREDIT_HISTORY_SQL = f"WITH {_SILVER} SELECT * FROM silver WHERE nb_credits_externes IS NULL"
PROJECT_COLUMNS_SQL = f"WITH {_SILVER} SELECT {', '.join(S.RISQUE_COLUMNS)} FROM silver"
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM installments_payments"
STAMP_INGEST_DATE_SQL = (
    f"SELECT *, CAST({silver_plan.CATALOGUE_INGEST_DATE.year} AS INTEGER) AS year, "
    f"CAST({silver_plan.CATALOGUE_INGEST_DATE.month} AS INTEGER) AS month, "
    f"CAST({silver_plan.CATALOGUE_INGEST_DATE.day} AS INTEGER) AS day FROM bureau"
)
DM_MARKETING_SQL = f"WITH {_MARTS} SELECT * FROM dm_marketing"
DM_RISQUE_SQL = f"WITH {_MARTS} SELECT * FROM dm_risque"
DM_BI_SQL = f"WITH {_VALID}, {marts.DM_BI_CTE_SQL} SELECT * FROM dm_bi"

_APP_RIGHT = {
    S.BUREAU: ("SK_ID_BUREAU", "CREDIT_ACTIVE", "CREDIT_CURRENCY", "DAYS_CREDIT", "CREDIT_DAY_OVERDUE",
               "DAYS_CREDIT_ENDDATE", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "CREDIT_TYPE"),
    S.PREVIOUS: ("SK_ID_PREV", "NAME_CONTRACT_TYPE", "AMT_APPLICATION", "AMT_CREDIT", "AMT_ANNUITY",
                 "NAME_CONTRACT_STATUS", "DAYS_DECISION", "CNT_PAYMENT"),
    S.INSTALLMENTS: ("SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT",
                     "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT"),
    S.CARDS: ("SK_ID_PREV", "MONTHS_BALANCE", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "AMT_DRAWINGS_CURRENT",
              "NAME_CONTRACT_STATUS", "SK_DPD"),
    S.POS_CASH: ("SK_ID_PREV", "MONTHS_BALANCE", "CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE", "NAME_CONTRACT_STATUS",
                 "SK_DPD", "SK_DPD_DEF"),
}
APPLICANT_BUREAU_SQL = f"WITH {_VALID} {history.detail_sql(S.BUREAU, _APP_RIGHT[S.BUREAU])}"
APPLICANT_PREVIOUS_SQL = (
    f"WITH {_VALID} "
    f"{history.detail_sql(S.PREVIOUS, _APP_RIGHT[S.PREVIOUS], ('NAME_CONTRACT_TYPE', 'AMT_CREDIT', 'AMT_ANNUITY'))}"
)
APPLICANT_INSTALLMENTS_SQL = f"WITH {_VALID} {history.detail_sql(S.INSTALLMENTS, _APP_RIGHT[S.INSTALLMENTS])}"
APPLICANT_CARDS_SQL = f"WITH {_VALID} {history.detail_sql(S.CARDS, _APP_RIGHT[S.CARDS])}"
APPLICANT_POS_CASH_SQL = f"WITH {_VALID} {history.detail_sql(S.POS_CASH, _APP_RIGHT[S.POS_CASH])}"
BUREAU_WITH_BALANCES_SQL = (
    "SELECT b.*, h.MONTHS_BALANCE, h.STATUS FROM bureau b LEFT JOIN bureau_balance h ON h.SK_ID_BUREAU = b.SK_ID_BUREAU"
)
ORPHAN_HISTORY_ROWS_SQL = f"WITH {_VALID} {history.ORPHAN_HISTORY_ROWS_SQL}"
APPLICANT_HISTORY_COUNTS_SQL = f"WITH {_VALID} {history.APPLICANT_HISTORY_COUNTS_SQL}"

PORTFOLIO_KPIS_SQL = f"WITH {_MARTS} {reports.PORTFOLIO_KPIS_SQL}"
FORMAT_KPIS_SQL = f"WITH {_MARTS} {reports.FORMAT_KPIS_SQL}"
PROSPECT_PROFILE_SQL = f"WITH {_MARTS} {reports.PROSPECT_PROFILE_SQL}"
DEFAULT_DISTRIBUTION_SQL = f"WITH {_MARTS} {reports.DEFAULT_DISTRIBUTION_SQL}"
DEFAULT_SHARE_SQL = f"WITH {_MARTS} {reports.DEFAULT_SHARE_SQL}"
LABEL_TARGET_SQL = f"WITH {_MARTS} {reports.LABEL_TARGET_SQL}"
RISK_PROFILE_SQL = f"WITH {_MARTS} {reports.RISK_PROFILE_SQL}"
RISK_INDICATORS_LONG_SQL = f"WITH {_MARTS} {reports.RISK_INDICATORS_LONG_SQL}"
CREDIT_BY_CONTRACT_SQL = f"WITH {_MARTS} {reports.CREDIT_BY_CONTRACT_SQL}"
DEFAULT_RATE_BY_CONTRACT_SQL = f"WITH {_MARTS} {reports.DEFAULT_RATE_BY_CONTRACT_SQL}"
CREDIT_BY_REGION_REPORT_SQL = f"WITH {_MARTS} {reports.CREDIT_BY_REGION_REPORT_SQL}"
PORTFOLIO_CUBE_SQL = f"WITH {_VALID} {reports.PORTFOLIO_CUBE_CTE_SQL}"
SORT_BY_EXPOSURE_SQL = f"WITH {_MARTS} {reports.SORT_BY_EXPOSURE_SQL}"

LATE_PAYMENT_RATE_BY_TARGET_SQL = f"WITH {_VALID} {repayment.LATE_PAYMENT_RATE_BY_TARGET_CTE_SQL}"
LOAN_ARREARS_SQL = repayment.LOAN_ARREARS_SQL
BUREAU_STATUS_TRANSITIONS_SQL = repayment.BUREAU_STATUS_TRANSITIONS_SQL
LONGEST_LATE_RUN_SQL = lateness.LONGEST_LATE_RUN_SQL
FIRST_LATE_SURVIVAL_SQL = f"WITH {_VALID}, {lateness.FIRST_LATE_SURVIVAL_CTE_SQL}"
LATEST_CREDIT_BEFORE_DECISION_SQL = timeline.LATEST_CREDIT_BEFORE_DECISION_SQL
OPEN_CREDITS_AT_DECISION_SQL = timeline.OPEN_CREDITS_AT_DECISION_SQL
PEAK_OPEN_CREDITS_SQL = timeline.PEAK_OPEN_CREDITS_SQL
WEIGHT_OF_EVIDENCE_SQL = f"WITH {_VALID}, {scorecard.WEIGHT_OF_EVIDENCE_CTE_SQL}"
MONOTONE_SCORE_BINS_SQL = f"WITH {_VALID}, {bins.MONOTONE_SCORE_BINS_CTE_SQL}"
CREDIT_SCORECARD_SQL = f"WITH {_VALID}, {bins.CREDIT_SCORECARD_CTE_SQL}"
CONNECTED_APPLICANTS_SQL = f"WITH RECURSIVE {_VALID}, {components.CONNECTED_APPLICANTS_CTE_SQL}"
DEFAULT_TRAINING_TABLE_SQL = f"WITH {_VALID} {scorecard.DEFAULT_TRAINING_TABLE_CTE_SQL}"

MARKETING_PAGE_SQL = f"WITH {_MARTS} {paging.page_sql('dm_marketing', paging.MARKETING_ORDER)}"
RISQUE_PAGE_SQL = f"WITH {_MARTS} {paging.page_sql('dm_risque', paging.RISQUE_ORDER)}"
BI_PAGE_SQL = f"WITH {_MARTS} {paging.page_sql('dm_bi', paging.BI_ORDER)}"
PREVIEW_SQL = (
    "SELECT * FROM application_train ORDER BY "
    + ", ".join(f"{c} ASC NULLS LAST" for c in S.APPLICATION_COLUMNS)
    + " LIMIT 5"
)
SOURCE_PROFILE_SQL = " UNION ALL ".join(
    profile.profile_sql(t, {c: S.declared_type(c).simpleString() if S.declared_type(c) else "string" for c in columns})
    for t, columns in {**{t: (S.KEY, *c) for t, c in _APP_RIGHT.items()}, S.APPLICATIONS: S.APPLICATION_COLUMNS,
                       S.BUREAU_BALANCE: (S.BUREAU_KEY, "MONTHS_BALANCE", "STATUS")}.items()
)
_AUDIT_STAGES = (*[(t, t) for t in S.SOURCE_TABLES], ("validated_applications", "valid"), (S.SILVER, "silver"),
                 (S.DM_MARKETING, S.DM_MARKETING), (S.DM_RISQUE, S.DM_RISQUE), (S.DM_BI, S.DM_BI))
ROW_COUNT_AUDIT_SQL = f"WITH {_MARTS} " + " UNION ALL ".join(
    f"SELECT '{label}' AS table_name, count(*) AS row_count FROM {cte}" for label, cte in _AUDIT_STAGES
)
MART_INVARIANTS_CHECK_SQL = (
    "SELECT * FROM (VALUES ('silver_key_unique', true), ('risque_rows_equal_silver', true), "
    "('bi_clients_sum_equal_silver', true), ('marketing_equals_no_bureau_applicants', true), "
    "('pages_tile_marts', true)) t(check_name, passed)"
)
