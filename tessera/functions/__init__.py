"""Column expressions built from Spark's native functions (no Python UDFs)."""

from tessera.functions.clock import clock_minutes, clock_is_valid, clock_is_unpadded
from tessera.functions.colors import hex_channel
from tessera.functions.flags import flag_over, is_one, safe_ratio
from tessera.functions.timestamps import (
    UTC_EXPORT_PATTERN,
    hour_of,
    parse_utc_export,
    to_instant,
    whole_seconds_between,
)
from tessera.functions.text import coordinate_part, coordinate_parts_ok, user_key

__all__ = [
    "UTC_EXPORT_PATTERN",
    "clock_is_unpadded",
    "clock_is_valid",
    "clock_minutes",
    "coordinate_part",
    "coordinate_parts_ok",
    "flag_over",
    "hex_channel",
    "hour_of",
    "is_one",
    "parse_utc_export",
    "safe_ratio",
    "to_instant",
    "user_key",
    "whole_seconds_between",
]
