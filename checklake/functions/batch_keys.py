"""Batch key helpers. A batch key is the processing date formatted as yyyyMMdd."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def batch_key(day: date | None = None) -> str:
    """Return the batch key for `day` (default: today). Jobs resolve the date once and reuse it."""
    return (day or date.today()).isoformat()[:10].replace("-", "")


def batch_date(key: str) -> date:
    """Parse a batch key into a date."""
    if not re.fullmatch("[0-9]{8}", key):
        raise ValueError(f"A batch key has eight digits, yyyyMMdd; got {key!r}")
    return date.fromisoformat(key)


def to_batch_key(day: str = "ingestion_date") -> Column:
    """Format a DATE or TIMESTAMP_NTZ column as a batch key."""
    return F.expr(f"replace(CAST(CAST({day} AS DATE) AS STRING), '-', '')")


def delivery_key(key: str, landing_no: int) -> str:
    """Return the key of one delivery within a batch, such as 20250414-2."""
    return f"{key}-{landing_no}"
