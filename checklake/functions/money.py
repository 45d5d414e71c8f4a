"""Money arithmetic in integer cents, so that sums are exact and independent of row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from checklake.functions.lists import array_sum


def to_cents(amount: str) -> Column:
    """Convert an amount to cents, rounding half away from zero.

    Null, NaN and infinite amounts become 0. A finite amount that overflows decimal(18,2) raises.
    """
    return F.expr(to_cents_sql(amount))


def to_cents_sql(amount: str) -> str:
    """Return `to_cents` as a SQL string, for use inside a SQL lambda."""
    scaled = f"(CAST({amount} AS DOUBLE) * 100)"
    # Decimal arithmetic is slow, and only needed near a half cent or for very large amounts.
    return f"""CASE
        WHEN abs({scaled}) < 1e13 AND abs({scaled} - rint({scaled})) < 0.4e0
            THEN CAST(rint({scaled}) AS BIGINT)
        WHEN abs(CAST({amount} AS DOUBLE)) < double('inf') THEN coalesce(
            CAST(try_cast({amount} AS DECIMAL(18, 2)) * 100 AS BIGINT),
            raise_error('The amount ' || {amount} || ' is too large for decimal(18,2)')
        )
        ELSE 0
    END"""


def sum_cents(array: str, field: str) -> Column:
    """Sum `field` over an array of structs, in cents."""
    return array_sum(array, to_cents_sql(f"item.{field}"))


def money(cents_expr: str, name: str | None = None) -> Column:
    """Convert cents to a decimal(18,2) column aliased as `name` (default: the input name)."""
    amount = f"CAST(CAST({cents_expr} AS DECIMAL(20, 0)) * 0.01BD AS DECIMAL(18, 2))"
    return F.expr(f"{amount} AS {name or cents_expr}")


def divide_rounded(dividend: str, divisor: str) -> Column:
    """Divide using integer arithmetic, rounding half away from zero. `divisor` must be positive."""
    numerator = f"abs({dividend})"
    denominator = f"({divisor})"
    round_up = (
        f"{numerator} % {denominator} >= {denominator} - {numerator} % {denominator}"
    )
    return F.expr(
        f"if({dividend} < 0, -1, 1) * ({numerator} div {denominator} + int({round_up}))"
    )


def is_finite(amount: str) -> Column:
    """Return true if the amount is neither NaN nor infinite, or null if it is null."""
    return F.expr(f"abs({amount}) < double('inf')")
