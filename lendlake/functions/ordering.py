"""Total orders over rows that do not depend on input order or partitioning.

Spark orders NULL before every value in an ascending sort of a struct, so each
column is preceded by its NULL flag: false sorts before true, which puts NULLs
last. Doubles already order NaN above every number, and strings compare by
UTF-8 bytes, which is code-point order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(columns: Sequence[str]) -> Column:
    """Struct that compares like `ORDER BY c1 ASC NULLS LAST, c2 ASC NULLS LAST, ...`."""
    parts = []
    for i, name in enumerate(columns):
        parts.append(F.col(name).isNull().alias(f"n{i}"))
        parts.append(F.col(name).alias(f"v{i}"))
    return F.struct(*parts)


def unpack_key(key: Column, columns: Sequence[str]) -> list[Column]:
    """Columns of a struct built by `nulls_last_key`, under their own names."""
    return [key.getField(f"v{i}").alias(name) for i, name in enumerate(columns)]


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Sort expressions for `ORDER BY ... ASC NULLS LAST` over the columns."""
    return [F.col(c).asc_nulls_last() for c in columns]
