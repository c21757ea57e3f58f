"""Column expressions shared by operators (all JVM-side, no Python UDFs)."""

from gridcast.functions.columns import (
    round_half_up,
    nan_to_null,
    is_number,
    floor_to_bucket,
    calendar_columns,
    ntz_to_instant,
    instant_to_ntz,
    ts_literal,
    parse_request_time,
)

__all__ = [
    "round_half_up",
    "nan_to_null",
    "is_number",
    "floor_to_bucket",
    "calendar_columns",
    "ntz_to_instant",
    "instant_to_ntz",
    "ts_literal",
    "parse_request_time",
]
