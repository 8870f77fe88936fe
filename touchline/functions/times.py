"""Conversions between stored UTC ``timestamp_ntz`` values and ``timestamp`` instants.

Session windows require instants. A plain cast would apply the session time zone and shift
timestamps that fall in a daylight saving time gap.
"""

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_instant(utc_time: str) -> str:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``."""
    return f"timestamp_seconds(CAST({utc_time} - {_EPOCH} AS decimal(20, 6)))"


def to_utc_time(instant: str) -> str:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return f"({_EPOCH} + INTERVAL '0.000001' SECOND * unix_micros({instant}))"


def floor_time(utc_time: str, minutes: int) -> str:
    """Round a timestamp down to the start of its bucket. Buckets are ``minutes`` long and aligned to midnight."""
    minute_of_day = f"60 * hour({utc_time}) + minute({utc_time})"
    bucket_index = f"({minute_of_day}) DIV {minutes}"
    return f"(CAST(to_date({utc_time}) AS timestamp_ntz) + INTERVAL {minutes} MINUTES * ({bucket_index}))"
