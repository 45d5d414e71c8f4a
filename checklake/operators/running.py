"""Compute running aggregates within groups of any size.

A window function sends a whole group to one task. To avoid that, each group is split into
consecutive slices: windows run within slices, and one subtotal row per slice carries the
aggregates across them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checklake.sources.scratch import materialize

SLICE_COLUMN = "slice"


class RunningAggregate(NamedTuple):
    """An aggregate `function` of `value` over a group's rows before, or after, the current row."""

    function: Literal["sum", "min", "max"]
    value: str
    side: Literal["before", "after"] = "before"

    def over(
        self, value: str, partition_by: Sequence[str], order: Sequence[str]
    ) -> str:
        direction = "ASC" if self.side == "before" else "DESC"
        return (
            f"{self.function}({value}) OVER (PARTITION BY {', '.join(partition_by)} "
            f"ORDER BY {', '.join(f'{name} {direction}' for name in order)} "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )

    def combine(self, left: str, right: str) -> str:
        if self.function == "sum":
            return f"coalesce({left}, 0) + coalesce({right}, 0)"
        return f"{'least' if self.function == 'min' else 'greatest'}({left}, {right})"


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **totals: RunningAggregate,
) -> DataFrame:
    """Add `totals`, excluding the current row. An empty sum is 0; an empty min or max is null.

    `order` must be unique within a group. The column `slice` must be non-decreasing along `order`;
    use a coarser form of it, such as the hour of a timestamp, or `with_range_slices`.
    """
    slice_keys = [*keys, SLICE_COLUMN]
    subtotals_df = rows.groupBy(*slice_keys).agg(
        *(
            F.expr(f"{agg.function}({agg.value}) AS {name}")
            for name, agg in totals.items()
        )
    )
    carryover_df = subtotals_df.selectExpr(
        *(f"{key} AS _{key}" for key in slice_keys),
        *(
            f"{agg.over(name, keys, [SLICE_COLUMN])} AS _{name}"
            for name, agg in totals.items()
        ),
    ).where(" OR ".join(f"_{name} IS NOT NULL" for name in totals))
    within_slice_df = rows.selectExpr(
        "*",
        *(
            f"{agg.over(agg.value, slice_keys, order)} AS {name}"
            for name, agg in totals.items()
        ),
    )
    join_condition = F.expr(" AND ".join(f"{key} <=> _{key}" for key in slice_keys))
    return within_slice_df.join(carryover_df, join_condition, "left").selectExpr(
        *(name for name in rows.columns if name != SLICE_COLUMN),
        *(f"{agg.combine(name, f'_{name}')} AS {name}" for name, agg in totals.items()),
    )


def with_range_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a `slice` column by range partitioning, for an ordering that has no natural slices.

    Spark picks the range boundaries by sampling, so the result is materialized to keep them stable.
    """
    partitioned_df = rows.repartitionByRange(*keys, *order).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )
    return materialize(partitioned_df, "slices")
