"""Parse raw file contents into JSON documents and resolve name collisions in their schemas.

A file's body yields documents if it starts with a complete JSON object, or with an array of
objects. Any other body is empty or malformed and yields none; it never fails the job.

Documents are stored as variants, which are limited to 128 MB. A large text is therefore split into
chunks first, and a document may then consist of a `head` with an empty checks array, and `checks`,
with one variant per check. Otherwise the head is the whole document and `checks` is null. Both
paths run the same parser on the original bytes, so size never affects values or types.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from checklake.operators.json_cuts import split_json_text
from checklake.schemas import CHECKS
from checklake.session import ALLOW_DUPLICATE_KEYS_SETTINGS, under_settings
from checklake.workers import ship_library

READABLE = "readable"
EMPTY = "empty"
MALFORMED = "malformed"

# A variant can be up to three times the size of its source JSON.
MAX_VARIANT_JSON_BYTES = 32 * 2**20
# Text larger than MAX_WHOLE_BYTES is split, scanning RANGE_BYTES at a time.
MAX_WHOLE_BYTES = MAX_VARIANT_JSON_BYTES
RANGE_BYTES = 4 * 2**20
RANGED_JSON_BYTES_PER_TASK = 64 * 2**20
# JSON compresses to about a tenth of its size as Parquet.
MIN_JSON_BYTES_PER_TASK = 4 * 2**20

STRICT_JSON_OPTIONS = "'allowNonNumericNumbers', 'false', 'allowSingleQuotes', 'false'"
# SQL for the parts of the document `doc`: its head, then one document per split-off check.
DOCUMENT_PARTS_SQL = f"""concat(array(doc.head), coalesce(transform(
    doc.checks, check -> to_variant_object(named_struct('{CHECKS.path}', array(check)))
), array()))"""

_JSON_SPLITS_SCHEMA = "array<struct<body: binary, checks: array<binary>>>"


def with_parsed_documents(files: DataFrame, any_large: bool = True) -> DataFrame:
    """Add a `documents` column with the objects parsed from `body`, or null if it is unreadable.

    Large bodies need a separate scan, which `any_large=False` skips when there are known to be none.
    A single check that is too large for a variant fails the job, reporting the file's `path` if known.
    """
    with under_settings(files, ALLOW_DUPLICATE_KEYS_SETTINGS) as lenient_df:
        if not any_large:
            return _with_documents_column(lenient_df, _documents_sql("body"))
        is_large = F.coalesce(F.octet_length("body"), F.lit(0)) > MAX_WHOLE_BYTES
        small_df = _with_documents_column(
            lenient_df.where(~is_large), _documents_sql("body")
        )
        large_df = lenient_df.where(is_large).withColumn(
            "_pieces", _split_body_in_task(files)
        )
        chunk_sql = _chunk_documents_sql("piece.body", "piece.checks", files)
        documents_sql = f"flatten(transform(_pieces, piece -> {chunk_sql}))"
        return small_df.unionByName(
            _with_documents_column(large_df, documents_sql).drop("_pieces")
        )


def _with_documents_column(rows: DataFrame, documents_sql: str) -> DataFrame:
    # Passing the documents through a generator stops Spark from re-parsing them for each reference.
    return rows.selectExpr("*", f"explode(array({documents_sql})) AS documents")


def _documents_sql(text: str, variant_sql: str | None = None) -> str:
    """Build SQL that parses the objects at the start of `text`, storing each whole in `head`."""
    variant_sql = variant_sql or f"try_parse_json({_preserve_negative_zero(text)})"
    elements_sql = f"try_cast({variant_sql} AS ARRAY<VARIANT>)"
    all_objects_sql = (
        "forall(found, v -> try_cast(v AS MAP<STRING, VARIANT>) IS NOT NULL)"
    )
    return rf"""transform(
        if(
            {text} RLIKE r'^[ \t\r\n]*+\{{',
            transform(array({variant_sql}), found -> if(found IS NULL, NULL, array(found))),
            transform(array({elements_sql}), found -> if({all_objects_sql}, found, NULL))
        )[0],
        head -> named_struct('head', head, 'checks', CAST(NULL AS ARRAY<VARIANT>))
    )"""


def _chunk_documents_sql(body: str, checks: str, files: DataFrame) -> str:
    """Build SQL that parses a chunk's bytes into documents, or null if any of them is malformed."""
    file_name = "path" if "path" in files.columns else "'a file'"
    size_error_sql = (
        f"raise_error('A check or field is too large to hold in ' || {file_name})"
    )

    def build_parse_sql(text: str) -> str:
        # Spark's streaming parser has no size limit, so it distinguishes oversized from malformed JSON.
        from_json_sql = f"from_json({text}, 'ARRAY<STRUCT<unused: STRING>>', map({STRICT_JSON_OPTIONS}))"
        is_oversized = f"octet_length({text}) > {MAX_VARIANT_JSON_BYTES} AND {from_json_sql} IS NOT NULL"
        variant_sql = f"try_parse_json({_preserve_negative_zero(text)})"
        return f"coalesce({variant_sql}, if({is_oversized}, {size_error_sql}, NULL))"

    heads_sql = _documents_sql(f"string({body})", build_parse_sql(f"string({body})"))
    check_arrays_sql = f"transform({checks}, list -> try_cast({build_parse_sql('string(list)')} AS ARRAY<VARIANT>))"
    return f"""transform(array(flatten({check_arrays_sql})), listed -> if(
        {checks} IS NOT NULL AND listed IS NULL,
        NULL,
        transform({heads_sql}, doc -> named_struct('head', doc.head, 'checks', listed))
    ))[0]"""


def _split_body_in_task(files: DataFrame) -> Column:
    ship_library(files.sparkSession)
    size_limits = RANGE_BYTES, MAX_WHOLE_BYTES

    def split_bodies(bodies: pa.Array) -> pa.Array:
        split_type = pa.struct({"body": pa.binary(), "checks": pa.list_(pa.binary())})
        return pa.array(
            [list(split_json_text(body.as_py(), *size_limits)) for body in bodies],
            pa.list_(split_type),
        )

    return F.arrow_udf(split_bodies, _JSON_SPLITS_SCHEMA)(F.col("body").cast("binary"))


def _preserve_negative_zero(json_sql: str) -> str:
    """Build SQL that rewrites the number -0.0 as -0e0, since a variant would store it as decimal 0."""
    zero_pattern = r"0\.0++(?![0-9eE])"
    next_match_pattern = rf"""\G((?:[^"-]++|"(?:[^"\\]++|\\.)*+"|-(?!{zero_pattern}))*+)-{zero_pattern}"""
    rewritten_sql = f"regexp_replace({json_sql}, r'{next_match_pattern}', '$1-0e0')"
    return f"if(contains({json_sql}, '-0.0'), {rewritten_sql}, {json_sql})"


def parse_status() -> Column:
    """Classify a file from `with_parsed_documents` as readable, empty or malformed."""
    return F.expr(rf"""CASE
            WHEN documents IS NOT NULL THEN '{READABLE}'
            WHEN body IS NULL OR body RLIKE r'^[ \t\r\n]*+\z' THEN '{EMPTY}'
            ELSE '{MALFORMED}'
        END""")


def parse_files(files: DataFrame, any_large: bool = True) -> DataFrame:
    """Parse each file as one chunk, replacing `body` with `documents`, `status` and `n_docs`."""
    zero_offsets = {"docs_before": F.lit(0), "checks_before": F.lit(0)}
    return _with_parse_status(with_parsed_documents(files, any_large)).withColumns(
        zero_offsets
    )


def parse_chunks(chunks: DataFrame) -> DataFrame:
    """Parse the binary `body` and `checks` of file chunks, as `parse_files` does for whole files."""
    with under_settings(chunks, ALLOW_DUPLICATE_KEYS_SETTINGS) as lenient_df:
        parsed_df = _with_documents_column(
            lenient_df, _chunk_documents_sql("body", "checks", chunks)
        )
        return _with_parse_status(
            parsed_df.withColumn("body", F.col("body").cast("string"))
        ).drop("checks")


def _with_parse_status(parsed_df: DataFrame) -> DataFrame:
    status_columns = {"status": parse_status(), "n_docs": F.array_size("documents")}
    return parsed_df.withColumns(status_columns).drop("body")


def explode_documents(parsed_df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode `documents` into one row each, with `keep_cols`, a 1-based `doc_pos` and `doc`."""
    exploded_df = parsed_df.select(
        *keep_cols, F.posexplode("documents").alias("doc_pos", "doc")
    )
    return exploded_df.withColumn("doc_pos", F.col("doc_pos") + 1)


def explode_document_parts(parsed_df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode like `explode_documents`, but into one variant `document` per `part`.

    Part 0 is the head, and part n holds only the n-th check of a split document. Together the parts
    contain all the fields and checks of the original document.
    """
    documents = explode_documents(parsed_df, *keep_cols)
    return documents.selectExpr(
        "*", f"posexplode({DOCUMENT_PARTS_SQL}) AS (part, document)"
    ).drop("doc")


def parse_variant_documents(files: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Parse the readable files into one row per document part."""
    return explode_document_parts(with_parsed_documents(files), *keep_cols)


def coalesce_small_files(files: DataFrame, n_bytes: int) -> DataFrame:
    """Coalesce files totaling `n_bytes` to avoid writing small Parquet files, without a shuffle.

    Scan partitions that are already large enough are unchanged. Coalesce before a join, not after
    it: otherwise a task repeats the join setup for each partition that it merges.
    """
    return files.coalesce(max(1, round(n_bytes / MIN_JSON_BYTES_PER_TASK)))


def disambiguate_names(
    names: Sequence[str], preferred: Collection[str] = (), taken: Collection[str] = ()
) -> list[str]:
    """Append underscores until the names are unique and distinct from `taken`, ignoring case.

    JSON distinguishes tblName from TblName, but by default Spark cannot read a file with both.
    On a collision, a `preferred` name is left unchanged, or else the one with lowercase first.
    """
    used_names = {name.lower() for name in taken}
    unique_names = list(names)
    ranked_indices = sorted(
        range(len(names)), key=lambda i: (names[i] in preferred, names[i])
    )
    for index in reversed(ranked_indices):
        while not unique_names[index] or unique_names[index].lower() in used_names:
            unique_names[index] += "_"
        used_names.add(unique_names[index].lower())
    return unique_names


def resolve_case_collisions(
    kind: DataType, preferred: Collection[str] = (), taken: Collection[str] = ()
) -> DataType:
    """Apply `disambiguate_names` recursively to a data type. `taken` applies to the top level only."""
    if isinstance(kind, ArrayType):
        return ArrayType(resolve_case_collisions(kind.elementType, preferred))
    if not isinstance(kind, StructType):
        return kind
    names = disambiguate_names(kind.names, preferred, taken)
    return StructType(
        [
            StructField(name, resolve_case_collisions(field.dataType, preferred))
            for name, field in zip(names, kind, strict=True)
        ]
    )
