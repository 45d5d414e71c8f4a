"""Data quality audits of raw files before ingestion."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from checklake.functions.batch_keys import to_batch_key
from checklake.functions.conversion import convert
from checklake.functions.fields import Field, literal
from checklake.functions.lists import array_length, array_sum
from checklake.operators.aggregates import summarize
from checklake.operators.json_documents import (
    EMPTY,
    MALFORMED,
    DOCUMENT_PARTS_SQL,
    READABLE,
    parse_status,
    parse_variant_documents,
    with_parsed_documents,
)
from checklake.operators.json_shapes import (
    LIST,
    OBJECT,
    infer_shapes_by_group,
    to_dotted_path,
    infer_scalar_type,
)
from checklake.operators.running import (
    RunningAggregate,
    with_range_slices,
    with_running_aggregates,
)
from checklake.schemas import (
    CHECK_FIELDS,
    DOCUMENT_SCHEMA,
    ITEM_FIELDS,
    LINE_FIELDS,
    TAX_FIELDS,
)
from checklake.session import create_report_df
from checklake.sources.dataset import read_deliveries
from checklake.sources.raw import list_raw_files
from checklake.sources.raw_ranges import parse_raw_files
from checklake.sources.scratch import materialize, new_scratch_folder

NO_CHECKS = "no_checks"
MISFIT = "misfit"
OK = "ok"

_PART_FIELD = Field("item", VariantType())
_HAS_TYPE_VIOLATION = (
    f"exists(parts, item -> {convert(_PART_FIELD, DOCUMENT_SCHEMA).misfit})"
)
_DECLARED_KEYS = {
    "check": [*CHECK_FIELDS, "taxes", "detailLines"],
    "tax": [*TAX_FIELDS],
    "line": [*LINE_FIELDS, "menuItem"],
    "item": [*ITEM_FIELDS],
}


def with_validation_status(files_df: DataFrame) -> DataFrame:
    """Validate each file independently and add `status`, `n_bytes`, `n_docs` and `n_checks`.

    The status is the first that applies: empty, malformed, no_checks, misfit (type mismatch) or ok.
    """
    counts_df = _with_document_parts(with_parsed_documents(files_df)).withColumns(
        {
            "status": parse_status(),
            "n_bytes": F.expr("bigint(coalesce(octet_length(body), 0))"),
            "n_docs": array_length("documents"),
        }
    )
    # Nearly every file parses with the declared schema, which rules out type mismatches in one
    # cheap pass. Only the rest are validated value by value, which accepts e.g. 2.0 as an int.
    strict_schema = f"STRUCT<guestChecks: {DOCUMENT_SCHEMA['guestChecks'].dataType.simpleString()}, _bad: STRING>"
    options = (
        "map('columnNameOfCorruptRecord', '_bad', 'allowNonNumericNumbers', 'false')"
    )
    fails_strict_parse = (
        f"from_json(body, '{strict_schema}', {options})._bad IS NOT NULL"
    )
    status = _validation_status(
        f"if({fails_strict_parse}, {_HAS_TYPE_VIOLATION}, false)"
    )
    return counts_df.withColumn("status", status).drop("documents", "parts")


def validate_raw_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `with_validation_status` results for each `path` in a folder.

    Large files are split across multiple tasks.
    """
    with parse_raw_files(list_raw_files(spark, folder)) as parsed:
        chunks_df = _with_document_parts(parsed.pieces)
        stats_df = summarize(
            chunks_df,
            ["path"],
            n="sum(n_checks)",
            is_bad=f"bool_or({_HAS_TYPE_VIOLATION})",
        )
        counts_df = (
            parsed.files.drop("documents").join(stats_df, "path", "left").fillna(0)
        )
        validated_df = counts_df.withColumnRenamed("n", "n_checks").withColumn(
            "status", _validation_status("is_bad")
        )
        return materialize(
            validated_df.select("path", "status", "n_bytes", "n_docs", "n_checks"),
            "raw",
        )


def _with_document_parts(parsed_df: DataFrame) -> DataFrame:
    parts_df = parsed_df.selectExpr(
        "*", f"flatten(transform(documents, doc -> {DOCUMENT_PARTS_SQL})) AS parts"
    )
    checks = _PART_FIELD.child("guestChecks").as_list()
    return parts_df.withColumn(
        "n_checks", array_sum("parts", f"array_size({checks.sql})")
    )


def _validation_status(has_type_violation: str) -> Column:
    return F.expr(f"""CASE
            WHEN status <> '{READABLE}' THEN status
            WHEN n_checks = 0 THEN '{NO_CHECKS}'
            WHEN {has_type_violation} THEN '{MISFIT}'
            ELSE '{OK}'
        END""")


def quarantine_files(files_df: DataFrame, location: str) -> DataFrame:
    """Validate files in one pass, write the results to `location` and return the stored results.

    Files that cannot be loaded are written to `<location>/quarantined=true` with their body
    unchanged. Results for the other files go to the sibling partition with a null body.
    """
    validated_df = with_validation_status(files_df).withColumn(
        "quarantined", F.col("status").isin(EMPTY, MALFORMED, MISFIT)
    )
    results_df = validated_df.withColumn("body", F.expr("if(quarantined, body, NULL)"))
    results_df.write.parquet(location, partitionBy="quarantined")
    return files_df.sparkSession.read.schema(results_df.schema).parquet(location)


def raw_file_validation(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Validate every delivered file and quarantine those that cannot be loaded under `location`."""
    location = location or new_scratch_folder(spark, "raw_verdicts")
    results_df = quarantine_files(read_deliveries(spark, data_dir), location)
    return results_df.select("file_id", "status", "n_bytes", "n_docs", "n_checks")


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each daily batch's schema: every field's dotted path, list flag and data type."""
    documents_df = _read_documents_by_batch(spark, data_dir)
    json_types_by_field: dict[tuple[str, str], set[str]] = defaultdict(set)
    for batch_key, root in infer_shapes_by_group(documents_df, "batch_key").items():
        for path, shape in root.walk():
            if path:
                json_types_by_field[batch_key, to_dotted_path(path)] |= shape.kinds

    def infer_data_type(json_types: set[str]) -> str:
        return (
            OBJECT
            if json_types == {OBJECT}
            else infer_scalar_type(json_types).simpleString()
        )

    fields = [
        (*key, LIST in types, infer_data_type(types - {LIST}))
        for key, types in json_types_by_field.items()
    ]
    schema = "batch_key string, path string, is_list boolean, data_type string"
    return create_report_df(spark, fields, schema)


def detect_schema_drift(documents_df: DataFrame) -> DataFrame:
    """Find undeclared and missing keys in variant documents, per `batch_key` and nesting level."""
    checks = Field("document", VariantType()).child("guestChecks").as_list()
    checks_df = documents_df.selectExpr("batch_key", f"explode({checks.sql}) AS value")
    check = Field("value", VariantType())
    element = Field("member", VariantType())
    taxes = check.child("taxes").as_list()
    lines = check.child("detailLines").as_list()

    def build_keys_sql(array_sql: str, field: Field) -> str:
        keys = f"map_keys(try_cast({field.sql} AS MAP<STRING, VARIANT>))"
        return f"transform({array_sql}, member -> {keys})"

    keys_by_level = {
        "check": build_keys_sql("array(value)", element),
        "tax": build_keys_sql(taxes.sql, element),
        "line": build_keys_sql(lines.sql, element),
        "item": build_keys_sql(lines.sql, element.child("menuItem")),
    }
    stack_args = ", ".join(
        f"'{level}', {keys}" for level, keys in keys_by_level.items()
    )
    levels_df = checks_df.selectExpr(
        "batch_key", f"stack(4, {stack_args}) AS (level, objects)"
    )
    # There are few distinct key sets, so count them first and then compare them with the schema.
    object_keys_df = levels_df.withColumn("keys", F.explode("objects")).where(
        "keys IS NOT NULL"
    )
    key_sets_df = summarize(
        object_keys_df, ["batch_key", "level", "keys"], n="count(*)"
    )
    declared_keys_sql = " ".join(
        f"WHEN '{level}' THEN array({', '.join(map(literal, keys))})"
        for level, keys in _DECLARED_KEYS.items()
    )
    changes_sql = "map('undeclared', array_except(keys, declared), 'missing', array_except(declared, keys))"
    drift_df = (
        key_sets_df.withColumn(
            "declared", F.expr(f"CASE level {declared_keys_sql} END")
        )
        .selectExpr("*", f"explode({changes_sql}) AS (change, fields)")
        .withColumn("field", F.explode("fields"))
    )
    return summarize(
        drift_df, ["batch_key", "level", "field", "change"], n_objects="sum(n)"
    )


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields the ERP has added or stopped sending, which Silver would drop or leave null."""
    return detect_schema_drift(_read_documents_by_batch(spark, data_dir))


def _read_documents_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    files_df = read_deliveries(spark, data_dir)
    return parse_variant_documents(
        files_df, to_batch_key("arrived_at").alias("batch_key")
    )


def find_duplicate_deliveries(files_df: DataFrame) -> DataFrame:
    """Find files whose body duplicates an earlier file's, with the original's ID and a copy number.

    Bodies are read once and compared by SHA-256 digest to avoid shuffling them.
    """
    digests_df = files_df.where("octet_length(body) > 0").selectExpr(
        "unhex(sha2(body, 256)) AS digest", "arrived_at", "file_id"
    )
    order_by = ["arrived_at", "file_id"]
    ranked_df = with_running_aggregates(
        with_range_slices(materialize(digests_df, "digests"), ["digest"], order_by),
        ["digest"],
        order_by,
        copy_no=RunningAggregate("sum", "1"),
        original=RunningAggregate("min", "struct(arrived_at, file_id)"),
    )
    return ranked_df.where("copy_no > 0").selectExpr(
        "file_id",
        "original.file_id AS first_file_id",
        "int(copy_no) AS copy_no",
        "date(arrived_at) = date(original.arrived_at) AS same_batch",
    )


def raw_repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate deliveries, regardless of folder or file name."""
    return find_duplicate_deliveries(read_deliveries(spark, data_dir))
