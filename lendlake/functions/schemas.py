"""Table names, column lists and declared types of the loan-portfolio data model.

Raw tables carry whatever columns their source has; the functions in this package
only rely on the columns named here and pass every other column through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "SK_ID_CURR"
BUREAU_KEY = "SK_ID_BUREAU"
LOAN_KEY = "SK_ID_PREV"
REGION = "REGION_POPULATION_RELATIVE"
CONTRACT = "NAME_CONTRACT_TYPE"
GENDER = "CODE_GENDER"
CREDIT = "AMT_CREDIT"
INCOME = "AMT_INCOME_TOTAL"
TARGET = "TARGET"
DATE_COLUMNS = ("year", "month", "day")

# Raw source tables, under the names their files and database tables carry.
APPLICATIONS = "application_train"
BUREAU = "bureau"
BUREAU_BALANCE = "bureau_balance"
PREVIOUS = "previous_application"
INSTALLMENTS = "installments_payments"
CARDS = "credit_card_balance"
POS_CASH = "pos_cash_balance"
SOURCE_TABLES = (APPLICATIONS, BUREAU, BUREAU_BALANCE, PREVIOUS, INSTALLMENTS, CARDS, POS_CASH)
# Tables the refined applicant table cannot be built without.
SILVER_INPUTS = (APPLICATIONS, BUREAU, INSTALLMENTS)

SILVER = "silver_credits"
DM_MARKETING = "dm_marketing"
DM_RISQUE = "dm_risque"
DM_BI = "dm_bi"
MARTS = (DM_MARKETING, DM_RISQUE, DM_BI)

# Feature columns that the refinement step appends to each applicant.
BUREAU_FEATURES = ("nb_credits_externes", "total_days_credit")
PAYMENT_FEATURES = ("avg_payment", "nb_paiements")
RANK = "rank_credit_region"

# Fixed column lists of the three marts, in publication order.
MARKETING_COLUMNS = (KEY, TARGET, CREDIT, INCOME, CONTRACT, GENDER, RANK)
RISQUE_COLUMNS = (KEY, TARGET, CREDIT, INCOME, *BUREAU_FEATURES, *PAYMENT_FEATURES, RANK)
BI_COLUMNS = (REGION, CONTRACT, "nb_clients", "total_credit", "avg_credit", "nb_defauts", "taux_defaut")

# Declared application schema, in source order.
APPLICATION_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.LongType()),
        T.StructField(TARGET, T.IntegerType()),
        T.StructField(CONTRACT, T.StringType()),
        T.StructField(GENDER, T.StringType()),
        T.StructField("FLAG_OWN_CAR", T.StringType()),
        T.StructField("CNT_CHILDREN", T.IntegerType()),
        T.StructField(INCOME, T.DoubleType()),
        T.StructField(CREDIT, T.DoubleType()),
        T.StructField("AMT_ANNUITY", T.DoubleType()),
        T.StructField("AMT_GOODS_PRICE", T.DoubleType()),
        T.StructField("NAME_INCOME_TYPE", T.StringType()),
        T.StructField("NAME_EDUCATION_TYPE", T.StringType()),
        T.StructField(REGION, T.DoubleType()),
        T.StructField("DAYS_BIRTH", T.IntegerType()),
        T.StructField("DAYS_EMPLOYED", T.IntegerType()),
        T.StructField("OCCUPATION_TYPE", T.StringType()),
        T.StructField("ORGANIZATION_TYPE", T.StringType()),
        T.StructField("EXT_SOURCE_2", T.DoubleType()),
    ]
)
APPLICATION_COLUMNS = tuple(f.name for f in APPLICATION_SCHEMA.fields)


def declared_type(name: str) -> T.DataType | None:
    """Declared type of a column by naming convention: ids are bigint, flags and
    counts of days, months or children are int, amounts, ratios and scores are
    double, names and codes of applications are text. None for unknown columns."""
    if name.startswith("SK_ID_"):
        return T.LongType()
    if name in _DOUBLE_DAY_COUNTS:
        return T.DoubleType()
    if name in _INT_COLUMNS or name.startswith(("DAYS_", "MONTHS_")):
        return T.IntegerType()
    if name.startswith(("AMT_", "EXT_SOURCE", "CNT_", "NUM_")) or name == REGION:
        return T.DoubleType()
    return APPLICATION_SCHEMA[name].dataType if name in APPLICATION_COLUMNS else None


# Whole-number columns whose names do not start with DAYS_ or MONTHS_.
_INT_COLUMNS = frozenset(
    {TARGET, "CNT_CHILDREN", "CREDIT_DAY_OVERDUE", "SK_DPD", "SK_DPD_DEF", "NUM_INSTALMENT_NUMBER", *DATE_COLUMNS}
)
# Day counts that the instalment source stores with a fractional type.
_DOUBLE_DAY_COUNTS = frozenset({"DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT"})


def _typed(c: Column, name: str, target: T.DataType) -> Column:
    if isinstance(target, T.StringType):
        return c.cast("string")
    if name == TARGET:
        # A label is read as a number first and kept only when whole, so "1.0"
        # gives 1 and "0.5" gives NULL instead of being truncated to 0.
        as_double = c.try_cast("double")
        whole = as_double.isNotNull() & ~F.isnan(as_double) & (as_double == F.floor(as_double))
        return F.when(whole, as_double.try_cast("int"))
    return c.try_cast(target)


def typed_columns(df: DataFrame, types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Convert every known column to its declared type, turning values that do not
    convert into NULL instead of failing the job (ANSI casts would throw). Columns
    without a declared type stay as they are.

    `types` overrides the naming convention of `declared_type` per column.
    """
    types = types or {}
    cols = []
    for field in df.schema.fields:
        target = types.get(field.name) or declared_type(field.name)
        if target is None or field.dataType == target:
            cols.append(F.col(field.name))
        else:
            cols.append(_typed(F.col(field.name), field.name, target).alias(field.name))
    return df.select(*cols)
