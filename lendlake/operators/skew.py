"""A left join that stays balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task. Adaptive execution can split such
a task only if nothing has partitioned either side before. Here the many rows of a hot
key are spread over as many tasks as its size calls for, and its few partner rows are
copied once for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.session import stored_copy

# Rows of one key that a task takes: about 100 MB.
DEFAULT_HOT_ROWS = 1_000_000


def key_salts(many: DataFrame, key: str, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """(key, salts) of the keys with more than `hot_rows` rows: over how many tasks
    each is spread. Reads only the key column. The table is stored, so that joins know
    its size and broadcast it only if it is small."""
    counts = many.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    salts = F.ceil(F.col("rows") / hot_rows).cast("int").alias("_salts")
    return stored_copy(counts.where(F.col("rows") > hot_rows).select(key, salts), "hot-keys")


def balanced_left_join(few: DataFrame, many: DataFrame, key: str, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """`few LEFT JOIN many USING (key)`: the columns of `few`, then the others of
    `many`. Every matching row counts; a row of `few` without a match, or with a NULL
    key, appears once with NULLs."""
    hot = key_salts(many, key, hot_rows)
    copies = few.join(hot, key, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)))
    # The salt depends on the row and its input partition only, so a retried task repeats it.
    drawn = F.pmod(F.xxhash64(F.spark_partition_id(), *many.columns), F.coalesce("_salts", F.lit(1))).cast("int")
    spread = many.join(hot, key, "left").withColumn("_salt", drawn).drop("_salts").withColumn("_matched", F.lit(True))
    joined = copies.join(spread, [key, "_salt"], "left")
    # A hot key has matches; a copy of its partner row that met none of them is surplus.
    kept = joined.where(F.col("_salts").isNull() | F.col("_matched"))
    return kept.select(*few.columns, *[c for c in many.columns if c != key])
