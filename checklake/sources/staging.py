"""Exactly-once commits across multiple plain Parquet tables.

Rows are first written to a hidden staging folder next to the tables. A small commit record is then
written, and only after that are the files moved into the tables. A run that fails before writing
the record changes nothing. If it fails afterward, the next run moves the remaining files; a file
that was already moved cannot be added twice.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from checklake.schemas import STRING
from checklake.session import run_concurrently
from checklake.sources import files
from checklake.sources.catalog import STAGED_PART_COLUMN, CatalogTables

# Called with a commit's `note` metadata once its files are in place. May be retried after a failure.
CommitCallback = Callable[[dict], None]


class StagingArea:
    """A unique hidden folder for staging rows before they are committed to a layer's tables."""

    def __init__(self, layer: CatalogTables):
        self.layer, self.id = layer, uuid4().hex[:16]
        self.folder = _staging_folder(layer, self.id)
        self.tables: list[str] = []
        self.is_moving = False

    def write(self, table: str, df: DataFrame, part: str | None = None) -> None:
        """Stage a table's rows under `part` (e.g. a batch), or partitioned by `STAGED_PART_COLUMN`."""
        if part is None:
            df.write.parquet(f"{self.folder}/{table}", partitionBy=STAGED_PART_COLUMN)
        else:
            df.write.parquet(f"{self.folder}/{table}/{STAGED_PART_COLUMN}={part}")
        self.tables.append(table)

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table's staged rows, including `STAGED_PART_COLUMN`."""
        staged_schema = StructType([*schema, StructField(STAGED_PART_COLUMN, STRING)])
        return self.layer.spark.read.schema(staged_schema).parquet(
            f"{self.folder}/{table}"
        )

    def commit(
        self,
        parts: Sequence[str],
        name: str | None = None,
        note: dict | None = None,
        then: CommitCallback | None = None,
    ) -> None:
        """Commit the given parts of all staged tables and discard the rest.

        Unpartitioned tables are appended to; partitioned tables have those partitions overwritten.
        """
        spark, name = self.layer.spark, name or self.id
        if self.layer.partition:
            folders = (
                f"{self.folder}/{t}/{STAGED_PART_COLUMN}={part}"
                for t in self.tables
                for part in parts
            )
            files.ensure_folders_exist(spark, *folders)
        record = {
            "staging": self.id,
            "tables": self.tables,
            "parts": parts,
            "note": note or {},
        }
        self.is_moving = True
        files.create_text_file(
            spark, _commit_record_path(self.layer, "open", name), json.dumps(record)
        )
        _finish_commit(self.layer, name, record, then)
        self.is_moving = False


@contextmanager
def staging(layer: CatalogTables) -> Iterator[StagingArea]:
    """Yield a staging area and delete it on exit, unless a later run must finish its commit."""
    area = StagingArea(layer)
    try:
        yield area
    finally:
        if not area.is_moving:
            files.remove_working_folder(layer.spark, area.folder)


def finish_pending_commits(
    layer: CatalogTables, then: CommitCallback | None = None
) -> None:
    """Complete commits left pending by an interrupted run. The tables must already be declared."""
    for name in files.list_names(layer.spark, _commit_record_path(layer, "open", "")):
        record = json.loads(
            files.read_text_file(layer.spark, _commit_record_path(layer, "open", name))
        )
        _finish_commit(layer, name, record, then)


def is_committed(layer: CatalogTables, name: str) -> bool:
    """Return whether the named commit has completed."""
    return files.exists(layer.spark, _commit_record_path(layer, "done", name))


def _finish_commit(
    layer: CatalogTables, name: str, record: dict, then: CommitCallback | None
) -> None:
    staging_dir = _staging_folder(layer, record["staging"])
    replaced_dir = f"{layer.location}/_replaced/{record['staging']}"

    def move_staged_files(table: str) -> None:
        layer.take_in(
            table, f"{staging_dir}/{table}", record["parts"], f"{replaced_dir}/{table}"
        )

    run_concurrently(layer.spark, move_staged_files, record["tables"])
    if then:
        then(record["note"])
    files.move_paths(
        layer.spark,
        {
            _commit_record_path(layer, "open", name): _commit_record_path(
                layer, "done", name
            )
        },
    )


def _staging_folder(layer: CatalogTables, staging_id: str) -> str:
    return f"{layer.location}/_staged/{staging_id}"


def _commit_record_path(layer: CatalogTables, state: str, name: str) -> str:
    return f"{layer.location}/_commits/{state}/{name}"
