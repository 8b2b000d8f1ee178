"""Decoding of message payloads into (value, event time).

A payload is UTF-8 text ``"<value> <epoch ms>"``, value first. The text is cut
at every single space; piece one is a signed 32-bit value and piece two signed
64-bit milliseconds since 1970-01-01 UTC. Further pieces are ignored. All of
it is built from JVM-side expressions so decoding stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a message cannot become a reading, in the order they are tested.
REJECT_REASONS = (
    "no_payload",
    "not_utf8",
    "bad_format",
    "value_range",
    "time_range",
    "unknown_queue",
)

# Two leading pieces, each an optional sign and ASCII digits, then either a
# space or the very end of the text. \z (not $) so that a trailing newline
# does not pass.
PAYLOAD_PATTERN = r"^[+-]?[0-9]+ [+-]?[0-9]+( |\z)"

# Milliseconds of 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def decode_columns(payload: Column) -> dict[str, Column]:
    """Return ``value``, ``ts_ms``, ``ts`` and ``reason`` columns for a payload.

    ``reason`` is null for a valid payload and otherwise the first failing
    check among ``no_payload``, ``not_utf8``, ``bad_format``, ``value_range``
    and ``time_range``. ``value``, ``ts_ms`` and ``ts`` are null unless the
    payload is valid.
    """
    text = payload.cast("string")
    pieces = F.split(text, " ", 3)
    value = F.get(pieces, 0).try_cast("int")
    ts_ms = F.get(pieces, 1).try_cast("bigint")
    in_years = ts_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS)
    reason = (
        F.when(payload.isNull() | (F.octet_length(payload) == 0), F.lit("no_payload"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(~text.rlike(PAYLOAD_PATTERN), F.lit("bad_format"))
        .when(value.isNull(), F.lit("value_range"))
        .when(ts_ms.isNull() | ~in_years, F.lit("time_range"))
    )
    ok = reason.isNull()
    good_ms = F.when(ok, ts_ms)
    return {
        "value": F.when(ok, value),
        "ts_ms": good_ms,
        "ts": F.timestamp_millis(good_ms),
        "reason": reason,
    }


def reading_columns(payload: Column) -> dict[str, Column]:
    """Cheap form of :func:`decode_columns` for the readings path.

    Returns ``value``, ``ts`` and ``valid`` only: one pattern test, one split
    and one cast per piece, without the ordered reason test, so a filter on
    ``valid`` pushed below the projection stays cheap. A payload is valid
    exactly when :func:`decode_columns` gives no reason. ``ts`` is null for times outside
    the years 1 to 9999, of which some don't fit a timestamp, so it needs no filter before it.
    """
    text = payload.cast("string")
    pieces = F.split(text, " ", 3)
    value = F.get(pieces, 0).try_cast("int")
    ts_ms = F.get(pieces, 1).try_cast("bigint")
    in_years = ts_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS)
    valid = (
        F.is_valid_utf8(text)
        & text.rlike(PAYLOAD_PATTERN)
        & value.isNotNull()
        & in_years
    )
    ts = F.timestamp_millis(F.when(in_years, ts_ms))
    return {"value": value, "ts": ts, "valid": F.coalesce(valid, F.lit(False))}
