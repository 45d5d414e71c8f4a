"""Builders for small test documents, files and exports. All data is synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from checklake.schemas import (
    BIGINT,
    CHECK_SCHEMA,
    DATE,
    DOUBLE,
    SILVER_TABLES,
    STRING,
    widen_integers,
)

DAY = date(2025, 3, 3)


def tax(**fields) -> dict:
    return {
        "taxNum": 11,
        "txblSlsTtl": 11.0,
        "taxCollTtl": 1.0,
        "taxRate": 10,
        "type": 1,
    } | fields


def item(**fields) -> dict:
    return {
        "miNum": 7,
        "modFlag": False,
        "inclTax": 1.0,
        "activeTaxes": "11",
        "prcLvl": 1,
    } | fields


def line(**fields) -> dict:
    return {
        "guestCheckLineItemId": 2**40,
        "aggTtl": 11.0,
        "aggQty": 1,
        "menuItem": item(),
    } | fields


def check(check_id: int | None = 1, **fields) -> dict:
    return {
        "guestCheckId": check_id,
        "opnBusDt": "2025-03-02",
        "lastUpdatedUTC": "2025-03-02T20:00:00",
        "clsdFlag": True,
        "chkTtl": 11.0,
        "taxes": [tax()],
        "detailLines": [line()],
    } | fields


def document(*checks: dict | None, **fields) -> dict:
    return {
        "curUTC": "2025-03-03T06:00:00",
        "locRef": "A",
        "guestChecks": list(checks),
    } | fields


def make_bronze_rows(
    *documents: dict, day: date = DAY, first_id: int = 1
) -> list[dict]:
    """Convert documents to the Bronze rows of a single batch."""
    return [
        {"doc_id": doc_id, "ingestion_date": day} | content
        for doc_id, content in enumerate(documents, start=first_id)
    ]


def write_raw_file(folder: str | Path, name: str, content: dict | list | str) -> Path:
    """Write a file to a Raw folder: strings verbatim, other content as indented JSON."""
    path = to_local_path(folder) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        content if isinstance(content, str) else json.dumps(content, indent=2)
    )
    return path


def to_local_path(folder: str | Path) -> Path:
    return Path(urlparse(str(folder)).path)


def file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under `folder`, to detect rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in to_local_path(folder).rglob("*")
        if path.is_file()
    }


def _override_fields(
    struct: StructType, overrides: dict[str, DataType | None]
) -> StructType:
    types = {field.name: field.dataType for field in struct} | overrides
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in sorted(types.items())
            if data_type
        ]
    )


def _bronze_schema(check_type: StructType) -> StructType:
    fields = {"doc_id": BIGINT, "curUTC": STRING, "guestChecks": ArrayType(check_type)}
    fields |= {"locRef": STRING, "ingestion_date": DATE}
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _drifted_check_schema() -> StructType:
    widened_schema = widen_integers(CHECK_SCHEMA)
    line_schema = widened_schema["detailLines"].dataType.elementType
    line_overrides = {
        "dspQty": DOUBLE,
        "aggQty": DOUBLE,
        "dtlOcNum": STRING,
        "seatNum": None,
        "errorCode": BIGINT,
        "discount": StructType().add("dscNum", BIGINT),
        "serviceCharge": StructType().add("svcChgNum", BIGINT),
        "tenderMedia": StructType().add("tmedNum", BIGINT),
        "menuItem": _override_fields(
            line_schema["menuItem"].dataType, {"prcLvl": None, "discount": BIGINT}
        ),
    }
    return _override_fields(
        widened_schema,
        {
            "dscTtl": DOUBLE,
            "balDueTtl": BIGINT,
            "gstCnt": STRING,
            "nonTxblSlsTtl": STRING,
            "ocNum": STRING,
            "tblName": None,
            "numChkPrntd": None,
            "TblName": STRING,
            "tipTtl": DOUBLE,
            "taxes": ArrayType(
                _override_fields(
                    widened_schema["taxes"].dataType.elementType, {"taxRate": DOUBLE}
                )
            ),
            "detailLines": ArrayType(_override_fields(line_schema, line_overrides)),
        },
    )


BRONZE_SCHEMA = _bronze_schema(_override_fields(widen_integers(CHECK_SCHEMA), {}))
DELIVERY_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "folder": pa.string(),
        "file_name": pa.string(),
        "arrived_at": pa.timestamp("us"),
        "body": pa.string(),
    }
)
EXPORT_SCHEMAS = {
    "raw_files": DELIVERY_SCHEMA,
    "raw_second_files": DELIVERY_SCHEMA,
    "raw_chain_blocks": pa.schema(
        {
            "block_id": pa.int64(),
            "file_id": pa.int64(),
            "arrived_at": pa.timestamp("us"),
        }
        | {"block_no": pa.int32(), "text": pa.string()}
    ),
    "quarantine_fixes": pa.schema(
        {"fix_id": pa.int64(), "fixed_on": pa.date32(), "table_name": pa.string()}
        | {"doc_id": pa.int64(), "check_pos": pa.int32(), "child_pos": pa.int32()}
        | {"column_name": pa.string(), "new_value": pa.string()}
    ),
    "bronze_docs": to_arrow_schema(BRONZE_SCHEMA),
    "bronze_drifted": to_arrow_schema(_bronze_schema(_drifted_check_schema())),
} | {f"silver_{table.name}": to_arrow_schema(table.schema) for table in SILVER_TABLES}


def write_export(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the given rows as a Parquet export. Omitted tables are written empty."""
    for name, schema in EXPORT_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(list(tables.get(name, [])), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def make_bronze_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, EXPORT_SCHEMAS["bronze_docs"])
    )
