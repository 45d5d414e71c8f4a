"""Array lengths and sums. Null elements count toward the length; a null array is empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_length(array: str) -> Column:
    """Return the number of elements in an array, or 0 if it is null."""
    return F.expr(f"CAST(coalesce(array_size({array}), 0) AS BIGINT)")


def array_sum(array: str, expr: str) -> Column:
    """Sum the integer SQL expression `expr` over each `item` of an array, treating nulls as 0."""
    return F.expr(array_sum_sql(array, expr))


def array_sum_sql(array: str, expr: str) -> str:
    """Return `array_sum` as a SQL string, for use inside a SQL lambda."""
    return f"coalesce(aggregate({array}, 0L, (total, item) -> total + coalesce({expr}, 0)), 0)"
