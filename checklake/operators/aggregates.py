"""A shorthand for grouped aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarize(rows: DataFrame, by: Sequence[Column | str], **totals: str) -> DataFrame:
    """Group by `by` and aggregate. Each keyword maps an output column to a SQL aggregate expression."""
    return rows.groupBy(*by).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in totals.items())
    )
