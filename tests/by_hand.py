"""Pure-Python reference implementation of raw delivery processing, used to verify the Spark jobs."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import pyarrow.parquet as pq

from checklake.schemas import (
    BOOLEAN,
    CHECK_FIELDS,
    DOUBLE,
    INT,
    ITEM_FIELDS,
    LINE_FIELDS,
    STRING,
    TAX_FIELDS,
)

TABLE_FIELDS = {
    "guest_checks": CHECK_FIELDS,
    "taxes": TAX_FIELDS,
    "detail_lines": LINE_FIELDS,
    "menu_items": ITEM_FIELDS,
}


@dataclass
class Delivery:
    file_id: int
    day: date
    body: str | None

    @property
    def key(self) -> str:
        return self.day.strftime("%Y%m%d")

    @property
    def documents(self) -> list[dict] | None:
        try:
            value, _ = json.JSONDecoder().raw_decode(
                (self.body or "").lstrip(" \t\r\n")
            )
        except ValueError:
            return None
        values = value if isinstance(value, list) else [value]
        return values if all(isinstance(v, dict) for v in values) else None


def deliveries(data_dir: str, table_name: str = "raw_files") -> list[Delivery]:
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return [
        Delivery(row["file_id"], row["arrived_at"].date(), row["body"]) for row in rows
    ]


def documents(data_dir: str) -> Iterator[tuple[Delivery, int, dict]]:
    for delivery in deliveries(data_dir):
        for position, document in enumerate(delivery.documents or [], start=1):
            yield delivery, position, document


def get_field(value, name: str):
    return value.get(name) if isinstance(value, dict) else None


def get_array(value, name: str) -> list:
    field_value = get_field(value, name)
    return field_value if isinstance(field_value, list) else []


def json_values_by_table(docs: list[dict]) -> dict[str, list]:
    """Return the source JSON value of each row, grouped by Silver table."""
    checks = [check for doc in docs for check in get_array(doc, "guestChecks")]
    lines = [line for check in checks for line in get_array(check, "detailLines")]
    return {
        "guest_checks": checks,
        "taxes": [tax for check in checks for tax in get_array(check, "taxes")],
        "detail_lines": lines,
        "menu_items": [get_field(line, "menuItem") for line in lines],
    }


def fits_type(value, data_type) -> bool:
    if value is None or data_type == STRING:
        return True
    if data_type == BOOLEAN:
        return value in ("true", "false") or isinstance(value, bool)
    if isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
        value = float(value)
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return False
    limit = 2**31 if data_type == INT else 2**63
    return data_type == DOUBLE or (value == int(value) and -limit <= value < limit)


def has_misfit(docs: list[dict]) -> bool:
    return any(
        not fits_type(get_field(value, name), data_type)
        for table, values in json_values_by_table(docs).items()
        for value in values
        for name, data_type in TABLE_FIELDS[table].items()
    )


def documents_by_day(data_dir: str) -> dict[str, list[dict]]:
    docs_by_day: dict[str, list[dict]] = {}
    for delivery in sorted(deliveries(data_dir), key=lambda d: d.day):
        docs_by_day.setdefault(delivery.key, []).extend(delivery.documents or [])
    return docs_by_day


def walk(value, path: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], object]]:
    """Yield every nested value with its field path, in pre-order (a list before its elements)."""
    yield path, value
    if isinstance(value, dict):
        for name, child in value.items():
            yield from walk(child, (*path, name))
    elif isinstance(value, list):
        for child in value:
            yield from walk(child, path)
