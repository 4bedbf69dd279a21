"""Row counts through the flow and the consistency laws between silver and the
marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.schemas import DM_BI, DM_MARKETING, DM_RISQUE, KEY
from lendlake.operators.paging import BI_ORDER, MARKETING_ORDER, RISQUE_ORDER, keys_unique


def row_count_audit(stages: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each stage, in the given order."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in stages.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _flag(name: str):
    return F.coalesce(F.col(name), F.lit(False))


def _single(df: DataFrame, name: str, passed) -> DataFrame:
    return df.agg(F.lit(name).alias("check_name"), passed.alias("passed"))


def mart_invariants(silver: DataFrame, marts: Mapping[str, DataFrame], valid: DataFrame, bureau: DataFrame) -> DataFrame:
    """(check_name, passed) for the laws that correct marts satisfy:
    silver's key is unique; dm_risque has silver's rows; dm_bi's clients sum to
    silver's rows; dm_marketing holds exactly the valid applicants without a
    bureau row; pages of one size tile every mart, which holds exactly when each
    mart's page order key is unique."""
    key_counts = silver.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
    unique = _single(key_counts, "silver_key_unique", F.coalesce(F.max("_n"), F.lit(1)) <= 1)

    def same_total(name: str, silver_weight, other: DataFrame, other_weight) -> DataFrame:
        sides = silver.select(silver_weight.cast("bigint").alias("_s"), F.lit(0).cast("bigint").alias("_o"))
        sides = sides.unionByName(other.select(F.lit(0).cast("bigint").alias("_s"), other_weight.cast("bigint").alias("_o")))
        return _single(sides, name, F.coalesce(F.sum("_s"), F.lit(0)) == F.coalesce(F.sum("_o"), F.lit(0)))

    risque_eq = same_total("risque_rows_equal_silver", F.lit(1), marts[DM_RISQUE], F.lit(1))
    bi_eq = same_total("bi_clients_sum_equal_silver", F.lit(1), marts[DM_BI], F.col("nb_clients"))

    known = bureau.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    expected = valid.select(KEY).join(known, on=KEY, how="left_anti").withColumn("_e", F.lit(True))
    actual = marts[DM_MARKETING].select(KEY).withColumn("_a", F.lit(True))
    both = expected.join(actual, on=KEY, how="full")
    marketing = _single(both, "marketing_equals_no_bureau_applicants", F.coalesce(F.min(_flag("_e") & _flag("_a")), F.lit(True)))

    orders = {DM_MARKETING: MARKETING_ORDER, DM_RISQUE: RISQUE_ORDER, DM_BI: BI_ORDER}
    tiles = None
    for name, order in orders.items():
        check = keys_unique(marts[name], order).select((F.col("rows") == F.col("keys")).alias("ok"))
        tiles = check if tiles is None else tiles.unionByName(check)
    pages = _single(tiles, "pages_tile_marts", F.min("ok"))
    return unique.unionByName(risque_eq).unionByName(bi_eq).unionByName(marketing).unionByName(pages)


def fail_on_false(checks: DataFrame) -> DataFrame:
    """The checks, raising an error when any of them is false once evaluated."""
    message = F.concat(F.lit("consistency check failed: "), F.col("check_name"))
    return checks.select("check_name", F.when(F.col("passed"), F.col("passed")).otherwise(F.raise_error(message)).alias("passed"))

