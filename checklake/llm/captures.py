"""Group the WARC request, response and metadata records of each fetch into a capture.

Crawlers use `WARC-Concurrent-To` inconsistently: the request may reference the response or vice
versa, and metadata may reference either. All of these references are resolved, including those
across archives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checklake.llm.skew import salted_left_join, split_groups
from checklake.sources.scratch import materialize

MAIN_TYPES = ("response", "revisit", "resource")
SIDE_TYPES = ("request", "metadata")
NESTED_COLUMNS = (
    "record_id",
    "record_type",
    "date",
    "target_uri",
    "refers_to",
    "http_status",
    "http_head",
    "payload_bytes",
    "payload_digest",
    "payload",
)
MAX_NESTED_RECORDS = 1000


def assemble_captures(
    records: DataFrame, max_nested: int = MAX_NESTED_RECORDS
) -> DataFrame:
    """Return one row per capture with `capture_id`, `part`, `response`, `requests` and `metadata`.

    `records` has the schema of `warc.read_records`; other columns and record types are ignored.
    Revisit and resource records are treated as responses. The arrays are sorted by record id and
    may be empty.

    Records are deduplicated by id, and a missing id is replaced with a content hash. A record that
    references several responses, or is referenced by several, is assigned to the smallest id.
    Records whose response is missing are grouped under the id they reference, with a null
    `response`. A capture with more than `max_nested` request and metadata records overflows into
    additional rows with higher `part` numbers and a null `response`, so that no single row or task
    has to hold the whole capture.
    """
    supported_df = records.where(F.col("record_type").isin(*MAIN_TYPES, *SIDE_TYPES))
    supported_df = supported_df.select(*NESTED_COLUMNS, "concurrent_to")
    supported_df = supported_df.withColumn(
        "record_id", F.coalesce("record_id", F.md5(F.to_json(F.struct("*"))))
    )
    records_df = materialize(supported_df, "records")
    is_main = F.col("record_type").isin(*MAIN_TYPES)

    members_df = materialize(
        _resolve_capture_ids(records_df.where(is_main), records_df.where(~is_main)),
        "members",
    )
    parts_df = split_groups(members_df, "capture_id", "record_id", max_nested)
    record_arrays = (
        F.sort_array(
            F.collect_list(
                F.when(F.col("record.record_type") == record_type, F.col("record"))
            )
        )
        for record_type in SIDE_TYPES
    )
    side_df = (
        _deduplicate_and_nest(records_df.where(~is_main))
        .join(parts_df, "record_id")
        .groupBy("capture_id", "part")
        .agg(*record_arrays)
        .toDF("capture_id", "part", "requests", "metadata")
    )
    main_df = _deduplicate_and_nest(records_df.where(is_main)).toDF(
        "capture_id", "response"
    )
    first_parts_df = main_df.join(side_df.where("part = 0"), "capture_id", "full")
    return first_parts_df.unionByName(
        side_df.where("part > 0"), allowMissingColumns=True
    ).selectExpr(
        "capture_id",
        "coalesce(part, 0) AS part",
        "response",
        "coalesce(requests, array()) AS requests",
        "coalesce(metadata, array()) AS metadata",
    )


def _deduplicate_and_nest(records: DataFrame) -> DataFrame:
    return records.groupBy("record_id").agg(
        F.min(F.struct(*NESTED_COLUMNS)).alias("record")
    )


def _resolve_capture_ids(main_df: DataFrame, side_df: DataFrame) -> DataFrame:
    """Return the `capture_id` of each request and metadata record."""
    main_refs_df = main_df.selectExpr(
        "explode(concurrent_to) AS record_id", "record_id AS claimed_by"
    )
    side_refs_df = side_df.selectExpr(
        "record_id",
        "coalesce(array_min(concurrent_to), record_id) AS names",
        "record_type = 'request' AS is_request",
    )
    direct_refs_df = (
        side_refs_df.unionByName(main_refs_df, allowMissingColumns=True)
        .groupBy("record_id")
        .agg(
            F.coalesce(F.min("claimed_by"), F.min("names")).alias("capture_id"),
            F.max("is_request").alias("is_request"),
        )
        .where("is_request IS NOT NULL")
    )
    direct_refs_df = materialize(direct_refs_df, "links")
    # A record that references a request inherits that request's capture id.
    requests_df = direct_refs_df.where("is_request").select("record_id", "capture_id")
    resolved_df = salted_left_join(
        direct_refs_df,
        requests_df.toDF("capture_id", "onward"),
        "capture_id",
        "record_id",
    )
    return resolved_df.select(
        "record_id", F.coalesce("onward", "capture_id").alias("capture_id")
    )
