"""Strict parsing of the ERP's date and timestamp strings.

A value must be a valid date or timestamp formatted exactly as yyyy-MM-dd or
yyyy-MM-ddTHH:mm:ss. Anything else parses to null. Results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_DATE_PREFIX_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_PATTERN = _DATE_PREFIX_PATTERN + r"\z"
_TIMESTAMP_PATTERN = _DATE_PREFIX_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def valid_date(name: str) -> Column:
    """Parse a string column as a DATE."""
    return F.expr(
        f"CASE WHEN {name} RLIKE r'{_DATE_PATTERN}' THEN try_cast({name} AS DATE) END"
    )


def clock_time(name: str) -> Column:
    """Parse a string column as a TIMESTAMP_NTZ, with no time zone conversion."""
    return F.expr(
        f"CASE WHEN {name} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({name} AS TIMESTAMP_NTZ) END"
    )


def utc_instant(name: str) -> Column:
    """Parse a string column as a TIMESTAMP_LTZ, interpreting it as UTC."""
    return F.expr(
        f"CASE WHEN {name} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({name} || 'Z' AS TIMESTAMP_LTZ) END"
    )


def to_epoch_seconds(name: str) -> Column:
    """Parse a string column as Unix epoch seconds, for exact duration arithmetic."""
    return F.unix_seconds(utc_instant(name))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ in UTC. Inverse of `to_epoch_seconds`."""
    return F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
