"""Spark SQL expressions for UTC `timestamp_ntz` values. All are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROSECOND = "INTERVAL '0.000001' SECOND"

_UTC_SUFFIX = "+00:00"
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_ISO_UTC = _ISO_DATE + r"T\d\d:\d\d:\d\d(\.\d{1,6})?\+00:00\z"


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP_NTZ '{to_naive_utc(timestamp).isoformat(' ')}'"


def interval_literal(duration: timedelta) -> str:
    return f"INTERVAL '{duration.total_seconds():f}' SECOND"


def slot_index(timestamp: str, width: timedelta) -> str:
    """Return the index of the time bucket containing `timestamp`, counted from 0001-01-01."""
    return f"(({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00') div {interval_literal(width)})"


def slot_start(timestamp: str, width: timedelta) -> str:
    """Floor `timestamp` to a multiple of `width` since the Unix epoch."""
    remainder_micros = f"pmod(({timestamp} - {EPOCH}) div {MICROSECOND}, {width // timedelta(microseconds=1)})"
    return f"({timestamp} - {remainder_micros} * {MICROSECOND})"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return f"((({end} - {start}) div {MICROSECOND}) / 1e6)"


def to_iso(timestamp: str) -> str:
    """Format a timestamp as ISO 8601, such as 2025-01-31T08:05:00.000000+00:00."""
    text = f"replace(string({timestamp}), ' ', 'T')"
    return f"concat(left({text}, 19), '.', rpad(substr({text}, 21), 6, '0'), '{_UTC_SUFFIX}')"


def from_iso(text: str) -> str:
    """Parse a timestamp in the `to_iso` format with zero to six fractional digits. Any other input yields null."""
    without_suffix = f"left({text}, length({text}) - {len(_UTC_SUFFIX)})"
    return f"IF({text} RLIKE r'{_ISO_UTC}', try_cast({without_suffix} AS timestamp_ntz), NULL)"


def from_iso_date(text: str) -> str:
    """Parse a date in strict yyyy-MM-dd format. Invalid input yields null."""
    return rf"IF({text} RLIKE r'{_ISO_DATE}\z', try_cast({text} AS date), NULL)"
