"""Strict casting of values to their declared types, without silent data loss.

Spark's built-in casts truncate 2.5 to 2 and accept " 1e3 " as a number. Here a value either
converts exactly or is flagged as a type violation (`Conversion.misfit`):

* integer columns accept whole numbers within range, so 2.0 is valid and 2.5 is not;
* double columns accept any number;
* a string is numeric only if it is digits with an optional minus sign and decimal fraction;
* boolean columns accept booleans and the strings true and false;
* string columns accept any value, with nested values serialized as JSON;
* null is always valid.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from checklake.functions.fields import Field, literal

_INTEGER_PATTERN = r"r'^-?[0-9]+(\.0+)?\z'"
_DECIMAL_PATTERN = r"r'^-?[0-9]+(\.[0-9]+)?\z'"


class Conversion(NamedTuple):
    """SQL for a converted value (null if invalid) and a predicate that detects type violations.

    `misfit` distinguishes a failed cast from a null input. It is None if the source type cannot
    produce a violation, so such columns add no validation cost.
    """

    value: str
    misfit: str | None = None


def convert(field: Field, target: DataType, depth: int = 0) -> Conversion:
    """Convert a field to the `target` type, recursing into arrays and structs."""
    if field.type.simpleString() == target.simpleString():
        return Conversion(field.sql)
    if isinstance(field.type, NullType):
        return Conversion(_typed_null_sql(target))
    if isinstance(target, ArrayType):
        return _convert_array(field.as_list(), target, depth)
    if isinstance(target, StructType):
        return _convert_struct(field, target, depth)
    if isinstance(target, StringType):
        is_nested = isinstance(field.type, (ArrayType, MapType, StructType))
        return Conversion(
            f"to_json({field.sql})" if is_nested else f"CAST({field.sql} AS STRING)"
        )
    if _is_safe_upcast(field.type, target):
        return Conversion(f"CAST({field.sql} AS {target.simpleString()})")
    value = _convert_scalar(field, target)
    return Conversion(value, f"({field.is_present} AND {value} IS NULL)")


def any_of(conditions: list[str | None]) -> str | None:
    """Combine the non-empty SQL conditions with OR, or return None if there are none."""
    predicates = [condition for condition in conditions if condition]
    return f"({' OR '.join(predicates)})" if predicates else None


def _typed_null_sql(target: DataType) -> str:
    return f"CAST(NULL AS {target.simpleString()})"


def _is_safe_upcast(source: DataType, target: DataType) -> bool:
    if isinstance(target, DoubleType):
        return isinstance(source, NumericType)
    return isinstance(target, LongType) and isinstance(source, IntegralType)


def _convert_array(array: Field, target: ArrayType, depth: int) -> Conversion:
    item = f"item_{depth}"
    inner = convert(Field(item, array.type.elementType), target.elementType, depth + 1)
    violation = (
        inner.misfit
        and f"coalesce(exists({array.sql}, {item} -> {inner.misfit}), false)"
    )
    return Conversion(f"transform({array.sql}, {item} -> {inner.value})", violation)


def _convert_struct(field: Field, target: StructType, depth: int) -> Conversion:
    children = {f.name: convert(field.child(f.name), f.dataType, depth) for f in target}
    struct_args = ", ".join(
        f"{literal(name)}, {child.value}" for name, child in children.items()
    )
    return Conversion(
        f"CASE WHEN {field.is_present} THEN named_struct({struct_args}) END",
        any_of([child.misfit for child in children.values()]),
    )


def _convert_scalar(field: Field, target: DataType) -> str:
    if isinstance(field.type, StringType):
        return _cast_from_string(field.sql, target)
    if isinstance(field.type, VariantType):
        # JSON numbers in scientific notation are valid, but their string form would be rejected.
        number = _convert_scalar(
            Field(f"try_cast({field.sql} AS DOUBLE)", DoubleType()), target
        )
        return (
            f"coalesce({_cast_from_string(f'CAST({field.sql} AS STRING)', target)}, "
            f"CASE WHEN schema_of_variant({field.sql}) = 'DOUBLE' THEN {number} END)"
        )
    if not isinstance(field.type, NumericType) or not isinstance(target, NumericType):
        return _typed_null_sql(target)
    if isinstance(field.type, (DoubleType, FloatType, DecimalType)):
        return _cast_from_fractional(field, target)
    return f"try_cast({field.sql} AS {target.simpleString()})"


def _cast_from_fractional(field: Field, target: DataType) -> str:
    if isinstance(target, DoubleType):
        return field.sql
    limit = 2**31 if isinstance(target, IntegerType) else 2**63
    return (
        f"CASE WHEN {field.sql} >= {-limit} AND {field.sql} < {limit} AND {field.sql} % 1 = 0 "
        f"THEN CAST({field.sql} AS {target.simpleString()}) END"
    )


def _cast_from_string(expr: str, target: DataType) -> str:
    if isinstance(target, BooleanType):
        return f"CASE {expr} WHEN 'true' THEN true WHEN 'false' THEN false END"
    if isinstance(target, DoubleType):
        return (
            f"CASE WHEN {expr} RLIKE {_DECIMAL_PATTERN} THEN CAST({expr} AS DOUBLE) END"
        )
    if isinstance(target, IntegralType):
        integer_part = (
            f"try_cast(substring_index({expr}, '.', 1) AS {target.simpleString()})"
        )
        return f"CASE WHEN {expr} RLIKE {_INTEGER_PATTERN} THEN {integer_part} END"
    return f"try_cast({expr} AS {target.simpleString()})"
