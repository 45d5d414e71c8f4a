"""Bronze document metadata (IDs, lineage, ingestion date) and document size metrics."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from checklake.functions.fields import Field, identifier
from checklake.functions.lists import array_length, array_sum
from checklake.operators import lookup
from checklake.operators.json_documents import (
    explode_documents,
    resolve_case_collisions,
)
from checklake.operators.json_shapes import Shape
from checklake.operators.running import (
    SLICE_COLUMN,
    RunningAggregate,
    with_running_aggregates,
)
from checklake.schemas import (
    BIGINT,
    BOOLEAN,
    CHECKS,
    CHECKS_BEFORE,
    DOCUMENT_SCHEMA,
    STRING,
    Table,
)

METADATA_SCHEMA = (
    f"doc_id bigint, source_file string, doc_pos int, {CHECKS_BEFORE} int, landing_no int, "
    "ingestion_date date"
)
FILE_KEY_COLUMNS = ("path", "modified_at")
# Maximum checks per Bronze row: a few megabytes, and more than a store produces in a day.
SECTION_CHECKS = 1024

_METADATA_COLUMNS = tuple(column.split()[0] for column in METADATA_SCHEMA.split(", "))
_PARTITION_COLUMNS = ("batch_key", "trigger_id", "landing")


def _collect_field_names(kind: DataType) -> set[str]:
    if isinstance(kind, ArrayType):
        return _collect_field_names(kind.elementType)
    if not isinstance(kind, StructType):
        return set()
    return set(kind.names).union(
        *(_collect_field_names(field.dataType) for field in kind)
    )


# Field names that jobs reference. These are never renamed when resolving case collisions.
KNOWN_FIELD_NAMES = _collect_field_names(DOCUMENT_SCHEMA) | {"tipTtl"}


def get_known_field_names(tables: Collection[Table]) -> set[str]:
    """Return `KNOWN_FIELD_NAMES` plus the tables' source fields, whose casing takes precedence."""
    source_paths = (
        column.source for table in tables for column in table.columns if column.source
    )
    source_names = {
        name.lower(): name for path in source_paths for name in path.split(".")
    }
    return set(
        ({name.lower(): name for name in KNOWN_FIELD_NAMES} | source_names).values()
    )


def build_lossless_schema(shape: Shape) -> StructType:
    """Return the inferred schema, avoiding lossy type coercion of declared fields.

    An ID that is sometimes written as 12.0 would become a double and lose precision beyond 2^53,
    and a number like 5e-05 mixed with strings would no longer be numeric. Such fields stay variants.
    """
    return _resolve_lossless_type(shape, shape.struct_type, DOCUMENT_SCHEMA)


def _resolve_lossless_type(
    shape: Shape, inferred: DataType, declared: DataType | None
) -> DataType:
    if isinstance(inferred, ArrayType) and isinstance(declared, ArrayType):
        return ArrayType(
            _resolve_lossless_type(
                shape.element, inferred.elementType, declared.elementType
            )
        )
    if isinstance(inferred, StructType) and isinstance(declared, StructType):
        declared_types = {field.name: field.dataType for field in declared}
        field_types = (
            _resolve_lossless_type(
                shape.members[f.name], f.dataType, declared_types.get(f.name)
            )
            for f in inferred
        )
        return StructType(list(map(StructField, inferred.names, field_types)))
    if "double" not in shape.kinds or declared in (None, BOOLEAN):
        return inferred
    if declared == STRING:
        return STRING
    return VariantType() if declared == BIGINT or inferred == STRING else inferred


def assign_first_doc_ids(
    parsed_df: DataFrame, n_files: int, first_id: int
) -> DataFrame:
    """Return the metadata and `first_doc_id` of each of the `n_files` files, without documents.

    IDs start at `first_id` and are ordered by modification time, path and position in the file, so
    they do not depend on how Spark partitions the files. A file list small enough to broadcast is
    numbered in a single task; a larger one is bucketed by minute.
    """
    files_df = parsed_df.selectExpr(
        *FILE_KEY_COLUMNS, "n_bytes", "status", "n_docs", "0 AS run"
    )
    order_by = ["modified_at", "path"]
    doc_offset = RunningAggregate("sum", "n_docs")
    if n_files <= lookup.MAX_BROADCAST_FILES:
        offsets_df = files_df.withColumn(
            "earlier", F.expr(doc_offset.over("n_docs", ["run"], order_by))
        )
    else:
        bucketed_df = files_df.withColumn(
            SLICE_COLUMN, F.expr("unix_seconds(modified_at) div 60")
        )
        offsets_df = with_running_aggregates(
            bucketed_df, ["run"], order_by, earlier=doc_offset
        )
    first_doc_id = F.expr(f"{first_id}L + coalesce(earlier, 0)")
    return offsets_df.withColumn("first_doc_id", first_doc_id).drop("run", "earlier")


def build_bronze_rows(
    chunks_df: DataFrame,
    schema: StructType,
    landing_no: int,
    day: Column,
    known_names: Collection[str] = KNOWN_FIELD_NAMES,
) -> DataFrame:
    """Build Bronze rows from each document's fields, lineage, `doc_id` and `ingestion_date`.

    `chunks_df` holds parsed chunks with their file's `first_doc_id`. A value that is not an object
    or array where `schema` expects one becomes null without affecting its sibling fields.

    Documents are split into rows of at most `SECTION_CHECKS` checks, regardless of file size. Each
    row repeats the other fields, so no downstream job needs the whole document in a single task.
    """
    storage_schema = resolve_case_collisions(
        schema, known_names, _METADATA_COLUMNS + _PARTITION_COLUMNS
    )
    lineage_columns = (
        "path",
        "first_doc_id",
        "docs_before",
        CHECKS_BEFORE,
        day.alias("ingestion_date"),
    )
    documents_df = explode_documents(chunks_df, *lineage_columns)
    typed_df = documents_df.withColumn(
        "head", F.col("doc.head").try_cast(schema).cast(storage_schema)
    )
    field_exprs = {name: f"head.{identifier(name)}" for name in storage_schema.names}
    checks_before = CHECKS_BEFORE
    if CHECKS.path in field_exprs:
        sections = _split_checks_into_sections(
            schema[CHECKS.path].dataType, storage_schema[CHECKS.path].dataType
        )
        typed_df = typed_df.select(
            "*", F.posexplode(sections).alias("section_no", "section")
        )
        field_exprs[CHECKS.path] = "section"
        checks_before += f" + section_no * {SECTION_CHECKS}"
    return typed_df.selectExpr(
        "first_doc_id + docs_before + doc_pos - 1 AS doc_id",
        *(f"{expr} AS {identifier(name)}" for name, expr in field_exprs.items()),
        "path AS source_file",
        "docs_before + doc_pos AS doc_pos",
        f"{checks_before} AS {CHECKS_BEFORE}",
        f"{landing_no} AS landing_no",
        "ingestion_date",
    )


def _split_checks_into_sections(
    inferred_type: DataType, storage_type: DataType
) -> Column:
    """Split a document's checks into an array with one `storage_type` element per Bronze row."""
    inline_checks = F.col(f"head.{CHECKS.path}")

    def map_slices(checks: Column, convert: Callable[[Column], Column]) -> Column:
        def slice_array(array: Column) -> Column:
            last_pos = F.greatest(F.array_size(array), F.lit(1))
            starts = F.sequence(F.lit(1), last_pos, F.lit(SECTION_CHECKS))
            return F.transform(
                starts, lambda start: convert(F.slice(array, start, SECTION_CHECKS))
            )

        return F.transform(F.array(checks), slice_array)[0]

    if isinstance(inferred_type, ArrayType):
        extracted_checks = F.transform(
            "doc.checks", lambda check: check.try_cast(inferred_type.elementType)
        )
        return map_slices(
            F.coalesce(extracted_checks.cast(storage_type), inline_checks),
            lambda section: section,
        )
    # A document in this delivery has a non-array value here, so all store the field as JSON.
    variant_checks = F.try_variant_get("doc.head", f"$.{CHECKS.path}", "array<variant>")
    return map_slices(
        F.coalesce("doc.checks", variant_checks),
        lambda section: F.coalesce(
            F.to_variant_object(section).try_cast(storage_type), inline_checks
        ),
    )


def aggregate_per_document(
    documents_df: DataFrame, *fields: Column | str, **totals: tuple[Callable, Column]
) -> DataFrame:
    """Return `fields` and `totals` per document; each total is (aggregate, per-section value)."""
    if CHECKS_BEFORE not in documents_df.columns:
        return documents_df.select(
            *fields, *(value.alias(n) for n, (_, value) in totals.items())
        )
    agg_exprs = (
        agg_func(value).alias(name) for name, (agg_func, value) in totals.items()
    )
    by_document = documents_df.groupBy(F.col("doc_id").alias("_document"), *fields)
    return by_document.agg(*agg_exprs).drop("_document")


def count_checks(documents_df: DataFrame) -> Column:
    """Return the length of each document's checks array."""
    return array_length(_get_checks_field(documents_df).sql)


def count_children(documents_df: DataFrame, name: str) -> Column:
    """Sum the lengths of the nested array `name` across a document's checks."""
    checks = _get_checks_field(documents_df)
    children = Field("item", checks.type.elementType).child(name).as_list()
    return array_sum(checks.sql, f"array_size({children.sql})")


def count_non_null(documents_df: DataFrame, name: str) -> Column:
    """Count the checks with a non-null value for the field `name`, declared or not."""
    checks = _get_checks_field(documents_df)
    value = Field("item", checks.type.elementType).child(name)
    return array_sum(checks.sql, f"int({value.is_present})")


def _get_checks_field(documents_df: DataFrame) -> Field:
    return Field.row(documents_df.schema).child("guestChecks").as_list()
