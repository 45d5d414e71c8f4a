"""Nested field access for schemas that are only known at runtime.

Bronze schemas are inferred per batch, so a field may be missing, or be a JSON string in one batch
and an array in another. `Field` resolves a path case-sensitively against the stored schema and
returns a SQL expression that is null wherever the path does not exist. Expressions are built as
SQL strings because a load needs hundreds of them, and each Column operation is a JVM round trip.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)


def identifier(name: str) -> str:
    """Quote `name` for use as a column, table or database identifier in Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Field:
    """A SQL expression and its data type. An empty expression represents the top-level row."""

    sql: str
    type: DataType

    @classmethod
    def row(cls, schema: StructType) -> Field:
        return cls("", schema)

    @property
    def is_present(self) -> str:
        """SQL predicate that is true if the value is neither SQL NULL nor JSON null."""
        if isinstance(self.type, VariantType):
            return f"({self.sql} IS NOT NULL AND NOT is_variant_null({self.sql}))"
        return f"{self.sql} IS NOT NULL"

    def child(self, name: str) -> Field:
        """Return the child field `name`, matched case-sensitively."""
        if isinstance(self.type, StructType):
            if name not in self.type.names:
                return MISSING
            prefix = f"{self.sql}." if self.sql else ""
            return Field(prefix + identifier(name), self.type[name].dataType)
        variant = self._as_variant()
        if variant is None:
            return MISSING
        if name.isidentifier():
            return Field(
                f"try_variant_get({variant}, {literal('$.' + name)})", VariantType()
            )
        map_sql = f"try_cast({variant} AS MAP<STRING, VARIANT>)"
        return Field(f"try_element_at({map_sql}, {literal(name)})", VariantType())

    def at(self, path: str) -> Field:
        """Resolve a dotted path to a nested field."""
        field = self
        for name in path.split("."):
            field = field.child(name)
        return field

    def as_list(self) -> Field:
        """Return this value as an array, which is null unless it is an array or a JSON array."""
        if isinstance(self.type, ArrayType):
            return self
        variant = self._as_variant()
        if variant is None:
            return Field("CAST(NULL AS ARRAY<VOID>)", ArrayType(NullType()))
        return Field(f"try_cast({variant} AS ARRAY<VARIANT>)", ArrayType(VariantType()))

    def _as_variant(self) -> str | None:
        if isinstance(self.type, VariantType):
            return self.sql
        if isinstance(self.type, StringType):
            return f"try_parse_json({self.sql})"
        return None


MISSING = Field("NULL", NullType())


def scalar_paths(data_type: DataType, path: str) -> Iterator[str]:
    """Yield the dotted path of every leaf field in `data_type`, prefixed with `path`."""
    if isinstance(data_type, ArrayType):
        yield from scalar_paths(data_type.elementType, path)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from scalar_paths(field.dataType, f"{path}.{field.name}")
    else:
        yield path


def prune_schema(
    schema: StructType, paths: Iterable[str], outlines: Iterable[str] = ()
) -> StructType:
    """Prune a nested schema to `paths`, for use as a Parquet read schema.

    Spark reads every field of an array's elements once a query uses two of them, so jobs prune
    the scan explicitly. Arrays in `outlines` are read only for their lengths and null elements.
    """
    selections = [(tuple(path.split(".")), True) for path in paths]
    selections += [(tuple(path.split(".")), False) for path in outlines]
    return _prune_type(schema, selections)


def _prune_type(
    dtype: DataType, selections: list[tuple[tuple[str, ...], bool]]
) -> DataType:
    if ((), True) in selections:
        return dtype
    if isinstance(dtype, ArrayType):
        return ArrayType(_prune_type(dtype.elementType, selections))
    if not isinstance(dtype, StructType):
        return dtype
    by_field: dict[str, list] = {}
    for parts, keep_subtree in selections:
        if parts and parts[0] in dtype.names:
            by_field.setdefault(parts[0], []).append((parts[1:], keep_subtree))
    if not by_field:
        # Parquet needs at least one leaf column to detect null structs, so read the cheapest.
        by_field[min(dtype, key=_read_cost).name] = []
    return StructType(
        [
            StructField(name, _prune_type(dtype[name].dataType, rest))
            for name, rest in by_field.items()
        ]
    )


def _read_cost(field: StructField) -> int:
    if isinstance(field.dataType, (ArrayType, StructType)):
        return 2
    return 1 if isinstance(field.dataType, (StringType, VariantType)) else 0
