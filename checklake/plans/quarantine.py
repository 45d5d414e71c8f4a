"""Bronze to Silver with row-level validation: load valid rows and quarantine invalid ones."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.lake import QUARANTINE, Lake
from checklake.operators.flatten import batch_totals, misfit_rows
from checklake.plans.loading import recover_interrupted_writes
from checklake.schemas import Table
from checklake.session import run_concurrently, union_all
from checklake.sources.dataset import DRIFTED, read_bronze
from checklake.sources.documents import Documents
from checklake.sources.staging import is_committed, staging


def load_with_quarantine(
    lake: Lake,
    documents: Documents,
    partition: str | None = None,
    load_id: str | None = None,
) -> None:
    """Write valid rows to Silver and invalid rows, with their values, to the quarantine table.

    Each row is validated independently of its parent and children. In a partitioned lake the rows
    overwrite `partition` (a batch key or trigger id), so the load is idempotent. Unpartitioned
    tables and their quarantine table are staged and committed together, at most once per
    `load_id`: after a failure, retry with the same id.
    """
    if (partition is None) != (lake.silver.partition is None):
        raise ValueError(
            "Name a partition if, and only if, the lake's tables have partitions"
        )
    lake.declare_silver()
    outputs = {
        table.name: documents.flatten(table, on_misfit="skip") for table in lake.tables
    }
    outputs[QUARANTINE] = union_all(
        documents.for_table(table, misfit_rows) for table in lake.tables
    )
    lake.silver.create(QUARANTINE, outputs[QUARANTINE].schema)
    if partition is None:
        _append_idempotently(lake, outputs, load_id or uuid4().hex[:16])
    else:
        run_concurrently(
            lake.spark,
            lambda name: lake.silver.replace(name, outputs[name], partition),
            outputs,
        )


def validate_row_counts(
    lake: Lake, documents: Documents, partition: str | None = None
) -> None:
    """Raise unless each table's loaded and quarantined row counts sum to its input row count.

    Only `partition` is counted. If it is omitted, the tables must contain only this load.
    """

    def read_stored_rows(name: str) -> DataFrame:
        df = lake.silver.read(name)
        return df.where(F.col(lake.silver.partition) == partition) if partition else df

    def build_count_deltas(table: Table) -> DataFrame:
        expected_df = documents.for_table(table.keeping(lambda _: False), batch_totals)
        loaded_df = read_stored_rows(table.name).selectExpr(
            f"'{table.name}' AS table_name", "-1 AS n_rows"
        )
        return expected_df.select("table_name", "n_rows").unionByName(loaded_df)

    quarantined_df = read_stored_rows(QUARANTINE).selectExpr(
        "table_name", "-1 AS n_rows"
    )
    deltas_df = union_all([quarantined_df, *map(build_count_deltas, lake.tables)])
    discrepancies = (
        deltas_df.groupBy("table_name")
        .agg(F.sum("n_rows").alias("n"))
        .where("n <> 0")
        .collect()
    )
    if discrepancies:
        raise RuntimeError(
            f"Rows are neither loaded nor quarantined: {dict(discrepancies)}"
        )


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drifted snapshots into an empty lake and return the quarantined rows."""
    lake = Lake.scratch(spark, partition=None)
    documents = read_bronze(spark, data_dir, DRIFTED)
    load_with_quarantine(lake, documents)
    validate_row_counts(lake, documents)
    return lake.silver.read(QUARANTINE).selectExpr(
        "table_name",
        "doc_id",
        "check_pos",
        "child_pos",
        "array_join(bad_columns, ',') AS bad_columns",
    )


def _append_idempotently(
    lake: Lake, outputs: dict[str, DataFrame], load_id: str
) -> None:
    recover_interrupted_writes(lake)
    if is_committed(lake.silver, load_id):
        return
    with staging(lake.silver) as staging_area:

        def stage_table(name: str) -> None:
            staging_area.write(
                name, lake.silver.in_table_order(name, outputs[name]), load_id
            )

        run_concurrently(lake.spark, stage_table, outputs)
        staging_area.commit([load_id], name=load_id)
