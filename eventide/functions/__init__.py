"""Column expressions shared by the operators."""

from eventide.functions.payload import decode_columns, REJECT_REASONS
from eventide.functions.timecols import (
    SIX_HOURS_MS,
    epoch_ms,
    floor_to_window,
    java_double_string,
    utc_day,
)

__all__ = [
    "decode_columns",
    "REJECT_REASONS",
    "SIX_HOURS_MS",
    "epoch_ms",
    "floor_to_window",
    "java_double_string",
    "utc_day",
]
