"""Infer the structure of JSON documents that have no declared schema.

Schemas are merged on the executors, so the driver collects only a schema-sized result regardless
of data volume. If a field has mixed types, an additional pass determines which types occur.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    NullType,
    StructField,
    StructType,
    VariantType,
)

from checklake.functions.fields import Field
from checklake.schemas import BIGINT, BOOLEAN, DOUBLE, STRING
from checklake.session import CASE_SENSITIVE_SETTINGS, under_settings

OBJECT, LIST = "struct", "list"

# The path from the document root to a value: field names, with None for an array's elements.
FieldPath = tuple[str | None, ...]


@dataclass
class Shape:
    """The structure observed at one path: value types, object members and array elements."""

    kinds: set[str] = field(default_factory=set)
    members: dict[str, Shape] = field(default_factory=dict)
    element: Shape | None = None

    def at(self, path: FieldPath) -> Shape:
        shape = self
        for segment in path:
            if segment is None:
                shape.element = shape.element or Shape()
                shape = shape.element
            else:
                shape = shape.members.setdefault(segment, Shape())
        return shape

    def walk(self, path: FieldPath = ()) -> Iterator[tuple[FieldPath, Shape]]:
        """Yield this shape and all its descendants, each with its path."""
        yield path, self
        for name, member in self.members.items():
            yield from member.walk((*path, name))
        if self.element:
            yield from self.element.walk((*path, None))

    @property
    def spark_type(self) -> DataType:
        """A Spark type for all observed values. Mixed types and empty objects stay JSON strings."""
        if self.kinds == {LIST}:
            return ArrayType(self.element.spark_type)
        if self.kinds == {OBJECT} and self.members:
            return self.struct_type
        return infer_scalar_type(self.kinds)

    @property
    def struct_type(self) -> StructType:
        """The members as a struct, sorted by name to match Spark's JSON reader."""
        members = sorted(self.members.items())
        return StructType(
            [StructField(name, shape.spark_type) for name, shape in members]
        )


def infer_scalar_type(type_names: Collection[str]) -> DataType:
    """Return the narrowest scalar type that can hold values of all the given types."""
    if set(type_names) == {"bigint"}:
        return BIGINT
    if type_names and set(type_names) <= {"bigint", "double"}:
        return DOUBLE
    return BOOLEAN if set(type_names) == {"boolean"} else STRING


def to_dotted_path(path: FieldPath) -> str:
    """Join a path's field names with dots, omitting array segments."""
    return ".".join(segment for segment in path if segment is not None)


def discover_shape(documents: DataFrame) -> Shape:
    """Infer the merged shape of all objects in the variant column `document`."""
    return infer_shapes_by_group(documents.withColumn("group", F.lit("")), "group").get(
        "", Shape()
    )


def infer_shapes_by_group(documents: DataFrame, group_col: str) -> dict[str, Shape]:
    """Infer the shape of the variant column `document` for each value of `group_col`."""
    shapes: dict[str, Shape] = {}
    # By default, Spark merges fields whose names differ only in case.
    with under_settings(
        documents.select(group_col, "document"), CASE_SENSITIVE_SETTINGS
    ) as case_sensitive_df:
        paths: list[FieldPath] = [()]
        values_df = case_sensitive_df.selectExpr(
            group_col, "0 AS route", f"'{OBJECT}' AS kind", "document AS value"
        )
        while paths:
            schemas_df = values_df.groupBy(group_col, "route", "kind").agg(
                F.schema_of_variant_agg("value")
            )
            mixed_type_paths: set[FieldPath] = set()
            for group, path_index, _, schema in schemas_df.collect():
                root = shapes.setdefault(group, Shape())
                mixed_type_paths.update(
                    _add_type_to_shape(
                        root, paths[path_index], _parse_variant_schema(schema)
                    )
                )
            paths = list(mixed_type_paths)
            values_df = (
                _sample_values_by_kind(case_sensitive_df, group_col, paths)
                if paths
                else values_df
            )
    return shapes


def _parse_variant_schema(variant_schema: str) -> DataType:
    def object_to_struct(match: re.Match) -> str:
        return "STRUCT<" if match[0] == "OBJECT<" else match[0]

    return DataType.fromDDL(re.sub("`[^`]*`|OBJECT<", object_to_struct, variant_schema))


def _add_type_to_shape(
    root: Shape, path: FieldPath, data_type: DataType
) -> Iterator[FieldPath]:
    """Merge a type into the shape, and yield the mixed-type paths that are only known as variant."""
    shape = root.at(path)
    if isinstance(data_type, VariantType):
        yield path
    elif isinstance(data_type, StructType):
        shape.kinds.add(OBJECT)
        for member in data_type:
            yield from _add_type_to_shape(root, (*path, member.name), member.dataType)
    elif isinstance(data_type, ArrayType):
        shape.kinds.add(LIST)
        yield from _add_type_to_shape(root, (*path, None), data_type.elementType)
    elif not isinstance(data_type, NullType):
        shape.kinds.add(
            "double" if isinstance(data_type, DecimalType) else data_type.simpleString()
        )


def _sample_values_by_kind(
    documents: DataFrame, group_col: str, paths: Sequence[FieldPath]
) -> DataFrame:
    value_arrays_sql = ", ".join(_values_at_path_sql(path) for path in paths)
    return (
        documents.selectExpr(
            group_col, f"posexplode(array({value_arrays_sql})) AS (route, found)"
        )
        .selectExpr(group_col, "route", "explode(found) AS value")
        .where("value IS NOT NULL")
        .withColumn(
            "kind", F.expr("regexp_extract(schema_of_variant(value), '^[A-Z]+', 0)")
        )
    )


def _values_at_path_sql(path: FieldPath) -> str:
    value = Field("value", VariantType())
    values_sql = "array(document)"
    for segment in path:
        if segment is None:
            values_sql = f"flatten(array_compact(transform({values_sql}, value -> {value.as_list().sql})))"
        else:
            values_sql = f"transform({values_sql}, value -> {value.child(segment).sql})"
    return values_sql
