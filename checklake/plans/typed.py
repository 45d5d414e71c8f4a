"""Cast string and double columns in Silver tables to native date, timestamp and decimal types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.functions.clock import clock_time, utc_instant, valid_date
from checklake.schemas import DETAIL_LINES, GUEST_CHECKS
from checklake.sources.dataset import read_silver

# The ERP encodes each field's type in its name suffix.
_PARSERS_BY_SUFFIX = {"usDt": valid_date, "UTC": utc_instant, "Lcl": clock_time}
_AMOUNT_SUFFIX = "Ttl"


def cast_to_native_types(df: DataFrame) -> DataFrame:
    """Cast columns by name suffix and count each row's invalid dates and times in `n_unparsed`.

    UTC columns become timestamps and local columns become timestamps without a time zone; neither
    is derived from the other. Amounts are rounded to six decimal places and become null if they
    are non-finite or overflow.
    """
    datetime_columns: dict[str, Column] = {
        name: parse(name)
        for name in df.columns
        for suffix, parse in _PARSERS_BY_SUFFIX.items()
        if name.endswith(suffix)
    }
    amount_columns = {
        name: F.expr(f"try_cast({name} AS DECIMAL(18, 6))")
        for name in df.columns
        if name.endswith(_AMOUNT_SUFFIX)
    }
    non_null_count_sql = (
        " + ".join(f"int({name} IS NOT NULL)" for name in datetime_columns) or "0"
    )
    typed_df = df.withColumns(
        {**datetime_columns, **amount_columns, "n_unparsed": F.expr(non_null_count_sql)}
    )
    return typed_df.withColumn(
        "n_unparsed", F.expr(f"n_unparsed - ({non_null_count_sql})")
    )


def typed_guest_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guest checks table with native types for analysis."""
    return cast_to_native_types(read_silver(spark, data_dir, GUEST_CHECKS))


def typed_detail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail lines table with native types for analysis."""
    return cast_to_native_types(read_silver(spark, data_dir, DETAIL_LINES))
