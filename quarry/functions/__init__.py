"""Reusable column expressions."""

from quarry.functions.columns import (
    device_kind,
    full_name,
    keyed_uniform,
    read_decimal,
    strip_blanks,
    time_label,
    truncate_to_int,
    utc_day,
    utc_month,
    utc_wall_clock,
)

__all__ = [
    "device_kind",
    "full_name",
    "keyed_uniform",
    "read_decimal",
    "strip_blanks",
    "time_label",
    "truncate_to_int",
    "utc_day",
    "utc_month",
    "utc_wall_clock",
]
