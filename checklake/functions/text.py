"""String formatting for serving tables, which store every value as a string.

Output matches Python's: ``True``, ``10000000.0``, ``0.0005``, ``5e-05``, ``nan``. Spark's casts
would produce ``true``, ``1.0E7`` and ``5.0E-4`` instead. Nulls are preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, FloatType

from checklake.functions.conversion import convert
from checklake.functions.fields import Field, identifier
from checklake.schemas import STRING


def cast_columns_to_string(df: DataFrame) -> DataFrame:
    """Cast every column to string, preserving column names."""
    row = Field.row(df.schema)
    return df.selectExpr(
        *(
            f"{_to_string_sql(row.child(name))} AS {identifier(name)}"
            for name in row.type.names
        )
    )


def _to_string_sql(field: Field) -> str:
    """Return SQL that formats a field as a string."""
    if isinstance(field.type, BooleanType):
        return (
            f"CASE WHEN {field.sql} THEN 'True' WHEN NOT {field.sql} THEN 'False' END"
        )
    if isinstance(field.type, (DoubleType, FloatType)):
        return _double_to_string_sql(f"CAST({field.sql} AS DOUBLE)")
    return convert(field, STRING).value


def _double_to_string_sql(x: str) -> str:
    # Java and Python format doubles identically from 0.001 to 1e7, which covers nearly all amounts.
    # Outside that range, Java before version 19 may emit extra digits (2e23 becomes
    # 1.9999999999999998E23), so use the Jackson formatter bundled with Spark.
    shortest = (
        f"reflect('com.fasterxml.jackson.core.io.NumberOutput', 'toString', {x}, true)"
    )
    padded = f"CAST(CAST({shortest} AS DECIMAL(38, 21)) AS STRING)"
    fixed_point = rf"regexp_replace({padded}, r'(\.[0-9]+?)0*\z', '$1')"
    one_digit = f"format_string('%.0e', {x})"
    return f"""CASE
        WHEN {x} IS NULL OR {x} = 0 OR (abs({x}) >= 1e-3 AND abs({x}) < 1e7)
            THEN CAST({x} AS STRING)
        WHEN isnan({x}) THEN 'nan'
        WHEN abs({x}) = double('inf') THEN if({x} > 0, 'inf', '-inf')
        WHEN abs({x}) >= 1e-4 AND abs({x}) < 1e16 THEN {fixed_point}
        WHEN CAST({one_digit} AS DOUBLE) = {x} THEN {one_digit}
        WHEN abs({x}) >= 1 THEN replace({shortest}, 'E', 'e+')
        WHEN abs({x}) >= 1e-9 THEN replace({shortest}, 'E-', 'e-0')
        ELSE lower({shortest})
    END"""
