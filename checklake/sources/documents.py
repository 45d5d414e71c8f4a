"""Read nested documents whose schema may drift between snapshots."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, replace
from datetime import date
from itertools import groupby

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from checklake.functions.conversion import convert
from checklake.functions.fields import Field, prune_schema, scalar_paths
from checklake.operators.flatten import OnTypeMismatch, flatten
from checklake.operators.stamping import METADATA_SCHEMA
from checklake.schemas import CHECKS_BEFORE, STRING, Table
from checklake.session import create_empty_df, run_concurrently, union_all
from checklake.sources import files

Transform = Callable[[DataFrame], DataFrame]

_MANIFEST_FILE = "_schema.json"
# Always read so that filters can use them, regardless of the fields a job requests.
_REQUIRED_COLUMNS = ("doc_id", "ingestion_date", "landing_no", CHECKS_BEFORE)


@dataclass(frozen=True)
class Documents:
    """Nested documents, read with the schema pruned to the fields that a job needs.

    A field that is bigint on one day and double on the next cannot be read with a single Parquet
    schema. Each schema is therefore read and transformed separately, and the results are unioned.
    """

    spark: SparkSession
    schemas: dict[str, StructType]
    frames: tuple[DataFrame, ...] = ()
    condition: str = "true"

    @classmethod
    def at(cls, spark: SparkSession, *folders: str) -> Documents:
        """Load documents from Parquet folders. All files within a folder must share a schema.

        The schema comes from the folder's manifest. Only folders without one trigger a Spark job.
        """
        if not folders:
            return cls.of(create_empty_df(spark, METADATA_SCHEMA))
        schemas = run_concurrently(
            spark, lambda folder: _read_folder_schema(spark, folder), folders
        )
        return cls(spark, dict(zip(folders, schemas, strict=True)))

    @classmethod
    def in_files(
        cls, spark: SparkSession, paths: Collection[str], schema: StructType
    ) -> Documents:
        """Load documents from Parquet files that all share `schema`."""
        if not paths:
            return cls.of(spark.read.schema(schema).parquet())
        return cls(spark, dict.fromkeys(map(files.escaped, sorted(paths)), schema))

    @classmethod
    def of(cls, df: DataFrame) -> Documents:
        """Wrap an existing DataFrame of documents."""
        return cls(df.sparkSession, {}, (df,))

    def where(self, condition: str) -> Documents:
        """Filter documents by a SQL condition on `ingestion_date`, `doc_id` or `landing_no`."""
        return replace(self, condition=f"{self.condition} AND ({condition})")

    def of_batches(self, dates: Collection[date]) -> Documents:
        return self.where(_ingestion_date_filter(dates))

    def without_batches(self, dates: Collection[date]) -> Documents:
        return self.where(f"NOT {_ingestion_date_filter(dates)}")

    def whole(self) -> DataFrame:
        """Return all stored rows and fields. Fields missing from a folder are filled with null.

        If a field has incompatible types, all columns whose types differ become JSON strings.
        """
        dfs = self._frames(lambda schema: schema)
        try:
            return union_all(dfs, fill_missing=True)
        except AnalysisException:
            dtypes = {column for df in dfs for column in df.dtypes}
            conflicting_columns = {
                name for name, n in Counter(name for name, _ in dtypes).items() if n > 1
            }
            return union_all(
                (_as_json(df, conflicting_columns) for df in dfs), fill_missing=True
            )

    def only(self, paths: Iterable[str], outlines: Iterable[str] = ()) -> DataFrame:
        """Return the documents pruned to `paths`, without flattening them."""
        return union_all(self._narrowed(paths, outlines), fill_missing=True)

    def derive(
        self, transform: Transform, paths: Iterable[str], outlines: Iterable[str] = ()
    ) -> DataFrame:
        """Apply `transform` to all documents, reading only `paths`."""
        return union_all(map(transform, self._narrowed(paths, outlines)))

    def for_table(
        self, table: Table, transform: Callable[[DataFrame, Table], DataFrame]
    ) -> DataFrame:
        """Apply `transform` to all documents, reading only the source fields of `table`."""
        return self.derive(lambda df: transform(df, table), *get_source_paths(table))

    def flatten(self, table: Table, on_misfit: OnTypeMismatch = "fail") -> DataFrame:
        """Flatten all documents into rows of `table`."""
        return self.for_table(table, lambda df, _: flatten(df, table, on_misfit))

    def batch_dates(self) -> list[date]:
        """Return the distinct ingestion dates, oldest first."""
        dates_df = self.only(()).select("ingestion_date").distinct()
        return sorted(row.ingestion_date for row in dates_df.collect())

    def split_by_date(self, max_chunks: int) -> list[Documents]:
        """Split the documents into up to `max_chunks` chunks of consecutive batches, oldest first.

        A single batch is split in two by `doc_id` instead.
        """
        dates = self.batch_dates()
        if len(dates) == 1 and max_chunks > 1:
            min_doc_id, max_doc_id = (
                self.only(()).selectExpr("min(doc_id)", "max(doc_id)").first()
            )
            midpoint = (min_doc_id + max_doc_id) // 2
            return [
                self.where(f"doc_id <= {midpoint}"),
                self.where(f"doc_id > {midpoint}"),
            ]
        chunk_size = max(1, math.ceil(len(dates) / max_chunks))
        chunks = [
            dates[start : start + chunk_size]
            for start in range(0, len(dates), chunk_size)
        ]
        return [self.of_batches(chunk) for chunk in chunks] or [self]

    def _narrowed(
        self, paths: Iterable[str], outlines: Iterable[str]
    ) -> list[DataFrame]:
        paths, outlines = [*_REQUIRED_COLUMNS, *paths], list(outlines)
        return self._frames(lambda schema: prune_schema(schema, paths, outlines))

    def _frames(self, prune: Callable[[StructType], StructType]) -> list[DataFrame]:
        folders_by_schema: dict[str, tuple[StructType, list[str]]] = {}
        for stored_schema, folders in groupby(self.schemas, self.schemas.get):
            schema = prune(stored_schema)
            folders_by_schema.setdefault(schema.json(), (schema, []))[1].extend(folders)
        scans = [
            _recursive_reader(self.spark).schema(schema).parquet(*folders)
            for schema, folders in folders_by_schema.values()
        ]
        return [df.where(self.condition) for df in (*scans, *self.frames)]


def get_source_paths(table: Table) -> tuple[list[str], list[str]]:
    """Return the source paths of a table's column values and of the arrays exploded into rows."""
    columns = [column for column in table.columns if column.source]
    value_paths = [
        path for column in columns for path in scalar_paths(column.type, column.source)
    ]
    return [CHECKS_BEFORE, *value_paths], [level.path for level in table.levels]


def filter_first_sections(documents_df: DataFrame) -> DataFrame:
    """Return one row per document. A document stored in sections keeps only its first section."""
    if CHECKS_BEFORE not in documents_df.columns:
        return documents_df
    return documents_df.where(f"coalesce({CHECKS_BEFORE}, 0) = 0")


def write_manifest(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Write a schema manifest if missing. It is stored inside the folder, so it moves with it."""
    if not files.exists(spark, f"{folder}/{_MANIFEST_FILE}"):
        files.create_text_file(
            spark, f"{folder}/{_MANIFEST_FILE}", schema.toNullable().json()
        )


def _read_folder_schema(spark: SparkSession, folder: str) -> StructType:
    manifest_path = f"{folder.removesuffix('/*.parquet')}/{_MANIFEST_FILE}"
    if files.exists(spark, manifest_path):
        return StructType.fromJson(
            json.loads(files.read_text_file(spark, manifest_path))
        )
    return _recursive_reader(spark).parquet(folder).schema


def _as_json(df: DataFrame, column_names: set[str]) -> DataFrame:
    root = Field.row(df.schema)
    json_columns = {
        n: F.expr(convert(root.child(n), STRING).value)
        for n in column_names & set(df.columns)
    }
    return df.withColumns(json_columns)


def _ingestion_date_filter(dates: Collection[date]) -> str:
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(dates))
    return f"(ingestion_date IN ({date_literals}))" if dates else "false"


def _recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", "true")
