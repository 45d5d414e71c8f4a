"""Silver schema versions, stored in the lake so that all sessions share the same history."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from checklake.schemas import NestingLevel, Table, TableColumn
from checklake.sources import files


class SchemaVersion(NamedTuple):
    """The table definitions in effect between two migrations, and their Silver folder names."""

    number: int
    tables: tuple[Table, ...]
    folders: dict[str, str]


@dataclass(frozen=True)
class SchemaHistory:
    """Schema history with one immutable file per version. Empty if the lake was never migrated."""

    spark: SparkSession
    root: str

    def numbers(self) -> list[int]:
        return sorted(map(int, files.list_names(self.spark, self._file(""))))

    def latest(self) -> SchemaVersion | None:
        return next(map(self.read, reversed(self.numbers())), None)

    def read(self, version_number: int) -> SchemaVersion:
        payload = json.loads(
            files.read_text_file(self.spark, self._file(version_number))
        )
        return SchemaVersion(
            version_number,
            tuple(map(_deserialize_table, payload["tables"])),
            payload["folders"],
        )

    def record(self, version: SchemaVersion) -> None:
        """Save a version as the latest. Fails if another run already wrote that version number."""
        payload = {
            "tables": list(map(_serialize_table, version.tables)),
            "folders": version.folders,
        }
        files.create_text_file(
            self.spark, self._file(version.number), json.dumps(payload, indent=1)
        )

    def _file(self, version_number: int | str) -> str:
        return f"{self.root}/control/schemas/{version_number}"


def _serialize_table(table: Table) -> dict:
    return {
        "name": table.name,
        "levels": list(map(asdict, table.levels)),
        "schema": table.schema.jsonValue(),
        "sources": {column.name: column.source for column in table.columns},
        "control_amount": table.control_amount,
    }


def _deserialize_table(stored: dict) -> Table:
    schema = StructType.fromJson(stored["schema"])
    sources = stored["sources"]
    return Table(
        stored["name"],
        tuple(NestingLevel(**level) for level in stored["levels"]),
        tuple(
            TableColumn(field.name, field.dataType, sources[field.name])
            for field in schema
        ),
        stored["control_amount"],
    )
