"""Profile of raw tables: what each column holds, before anything trusts it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.operators.repayment import known


def profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, missing ones (NULL or NaN), different values, rows of
    the most frequent value, the range of a number, and the characters of the longest text.

    The table is read once. Its values are counted before they are shuffled, so a
    placeholder or a dominant key arrives as one row from each task. Numbers and texts keep
    their own types, as a bigint does not fit a double."""
    kinds = {"whole": "bigint", "fraction": "double", "text": "string"}

    def cell(field: T.StructField):
        kind = "text" if isinstance(field.dataType, T.StringType) else "fraction" if isinstance(field.dataType, T.FractionalType) else "whole"
        value = F.col(field.name).cast(kinds[kind])
        values = {k: (known(value) if k == "fraction" else value) if k == kind else F.lit(None).cast(t) for k, t in kinds.items()}
        return F.struct(F.lit(field.name).alias("column_name"), *[v.alias(k) for k, v in values.items()])

    counts = table.select(F.explode(F.array(*map(cell, table.schema))).alias("cell")).select("cell.*").groupBy(
        "column_name", *kinds).agg(F.count(F.lit(1)).alias("n"))
    present = F.coalesce(F.col("whole").cast("string"), F.col("fraction").cast("string"), F.col("text")).isNotNull()
    number = F.coalesce(F.col("whole").cast("double"), F.col("fraction"))
    found = counts.withColumn("present", present).groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(~F.col("present"), F.col("n"))), F.lit(0)).alias("n_missing"),
        F.count_if("present").alias("n_distinct"),
        F.coalesce(F.max(F.when(F.col("present"), F.col("n"))), F.lit(0)).alias("n_top"),
        F.min(number).alias("min_value"), F.max(number).alias("max_value"), F.max(F.char_length("text")).alias("max_length"),
    )
    # An empty table has no values to count, yet each of its columns has a row.
    columns = table.sparkSession.createDataFrame([(name, c) for c in table.columns], "table_name string, column_name string")
    return columns.join(found, "column_name", "left").select("table_name", "column_name", *[
        F.coalesce(c, F.lit(0)).alias(c) if c.startswith("n_") else c for c in found.columns[1:]])


def source_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """The profiles of all `tables`, under their names."""
    return reduce(DataFrame.unionByName, [profile(table, name) for name, table in tables.items()])


def profile_sql(table: str, columns: dict[str, str]) -> str:
    """Expected-result SQL (DuckDB) of one table's profile; `columns` maps each to its type."""
    parts = []
    for c, kind in columns.items():
        text = kind == "string"
        seen = f"CASE WHEN {c}::VARCHAR <> 'nan' THEN {c} END" if kind == "double" else c
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(sum(n) FILTER (WHERE v IS NULL), 0)::BIGINT AS n_missing, "
            "count(v) AS n_distinct, coalesce(max(n) FILTER (WHERE v IS NOT NULL), 0) AS n_top, "
            + ("NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, max(length(v))::INTEGER AS max_length " if text else "min(v)::DOUBLE AS min_value, max(v)::DOUBLE AS max_value, NULL::INTEGER AS max_length ")
            + f"FROM (SELECT {seen} AS v, count(*) AS n FROM {table} GROUP BY 1)"
        )
    return " UNION ALL ".join(parts)
