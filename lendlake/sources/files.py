"""File sources: raw CSV exports, raw Parquet tables and the date-partitioned
Parquet layers (bronze, silver, gold)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_source_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table stored as `<root>/<name>.parquet`."""
    return spark.read.parquet(table_path(root, f"{name}.parquet"))


# How exports are written and read: quotes are doubled, blanks around values count, an
# empty field is NULL and a quoted empty one an empty string.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Stands for an empty field while reading, as Spark would else take `""` for NULL too.
NO_VALUE = "\x00"
CSV_READ_OPTIONS = CSV_OPTIONS | {"nullValue": NO_VALUE, "enforceSchema": False}
INFERRED_TYPES = (T.IntegerType, T.LongType, T.DoubleType)


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """A CSV export with a header. With a `schema`, columns are matched by their name
    in the header, whatever their order; a missing one is an error. Without one, types
    are inferred from the text (whole numbers int or bigint, other numbers and NaN
    double, anything else string), which costs an extra pass over the files.

    Values may hold line breaks, so each file is read by one task; exports without
    any can be split with `multi_line=False`."""
    reader = spark.read.options(**CSV_READ_OPTIONS, multiLine=multi_line)
    if schema is None:
        found = reader.option("inferSchema", True).csv(path).schema
        types = [f.dataType if isinstance(f.dataType, INFERRED_TYPES) else T.StringType() for f in found]
        return reader.schema(T.StructType([T.StructField(f.name, t) for f, t in zip(found, types)])).csv(path)
    header = csv_text_scan(spark, path, multi_line).columns
    missing = [name for name in schema.names if name not in header]
    if missing:
        raise ValueError(f"{path} has no columns {missing}")
    known = {f.name: f.dataType for f in schema}
    ordered = T.StructType([T.StructField(name, known.get(name, T.StringType())) for name in header])
    return reader.schema(ordered).csv(path).select(*schema.names)


def csv_text_scan(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A CSV export with a header, every column read as text."""
    return spark.read.options(**CSV_READ_OPTIONS, multiLine=multi_line).csv(path)


def parquet_scan(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """A layer's table from its folder. Partition columns (`year`, `month`,
    `day`) come back from the directory names, after the data columns. Give
    `schema` to read a table that may be empty: Spark cannot infer the schema of
    a folder without data files."""
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def write_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write a table as CSV with a header; NULL becomes an empty field, strings
    are quoted when needed and keep their blanks."""
    out = df if files is None else df.repartition(files)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
