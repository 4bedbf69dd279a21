"""Stable pages of the marts, their JSON documents, and ordered previews.

A page is `ORDER BY keys LIMIT size OFFSET (page - 1) * size`, planned by Spark
as a distributed top-k (each task keeps `page * size` rows, one task merges).
Over a key that is unique in the mart the order is total, so pages of one size
tile the mart exactly. Deep pages cost more; bulk readers use the gold Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.ordering import ascending_nulls_last
from lendlake.functions.schemas import CONTRACT, KEY, REGION

DEFAULT_PAGE = 1
DEFAULT_SIZE = 100
# Stable page orders of the three marts.
MARKETING_ORDER = (KEY,)
RISQUE_ORDER = (KEY,)
BI_ORDER = (REGION, CONTRACT)


def check_page(page: int, size: int) -> None:
    if page < 1 or size < 1:
        raise ValueError(f"page and size must be at least 1, got page={page} size={size}")


def mart_page(mart: DataFrame, order_by: Sequence[str], page: int = DEFAULT_PAGE, size: int = DEFAULT_SIZE) -> DataFrame:
    """Rows `(page - 1) * size + 1` to `page * size` of the mart ordered by
    `order_by` ascending, NULLs last; past the end, no rows."""
    check_page(page, size)
    ordered = mart.orderBy(*ascending_nulls_last(order_by))
    return ordered.offset((page - 1) * size).limit(size)


def page_json(
    page_rows: DataFrame,
    order_by: Sequence[str],
    page: int = DEFAULT_PAGE,
    size: int = DEFAULT_SIZE,
) -> DataFrame:
    """One row, `json`: {"page", "size", "data"} with the page's rows in page
    order as objects keyed by column name, NULLs kept as null. JSON has no NaN
    number, so a NaN amount is written as the string "NaN" and the document
    stays valid JSON.

    The input is one page, at most `size` rows, so collecting it into one array
    is bounded by the page size, not by the mart.
    """
    check_page(page, size)
    columns = page_rows.columns
    position = F.row_number().over(Window.orderBy(*ascending_nulls_last(order_by)))
    numbered = page_rows.select(position.alias("_pos"), F.struct(*columns).alias("_row"))
    rows = F.array_sort(F.collect_list(F.struct("_pos", "_row")))
    doc = F.struct(F.lit(page).alias("page"), F.lit(size).alias("size"), F.transform(rows, lambda r: r["_row"]).alias("data"))
    return numbered.agg(F.to_json(doc, {"ignoreNullFields": "false"}).alias("json"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first `n` rows ordered by every column in table order, ascending,
    NULLs last: a distributed top-k, repeats kept."""
    return df.orderBy(*ascending_nulls_last(df.columns)).limit(n)


def keys_unique(mart: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """One row, `rows` and `keys`: pages of any size tile the mart exactly when
    the order key is unique, that is when the two counts are equal."""
    per_key = mart.groupBy(*order_by).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("keys"))


def page_sql(mart: str, order_by: Sequence[str], page: int = DEFAULT_PAGE, size: int = DEFAULT_SIZE) -> str:
    """Expected-result SQL (DuckDB) of one page of a mart CTE."""
    order = ", ".join(f"{c} ASC NULLS LAST" for c in order_by)
    return f"SELECT * FROM {mart} ORDER BY {order} LIMIT {size} OFFSET {(page - 1) * size}"
