"""Time arithmetic and text formats.

Windows are tumbling and aligned to 1970-01-01 00:00 UTC, computed on epoch
microseconds with a floor modulo, so they do not depend on the session time
zone and round down below zero as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIX_HOURS_MS = 6 * 3600 * 1000
DAY_US = 86_400_000_000


def epoch_ms(ts: Column) -> Column:
    """Whole milliseconds since 1970-01-01 UTC, rounded down."""
    return F.unix_millis(ts)


def floor_to_window(ts: Column, length_ms: int = SIX_HOURS_MS) -> Column:
    """Start of the epoch-aligned tumbling window of ``length_ms`` holding ``ts``."""
    us = F.unix_micros(ts)
    length_us = F.lit(int(length_ms) * 1000)
    return F.timestamp_micros(us - F.pmod(us, length_us))


def utc_day(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int"))


def utc_day_string(ts: Column) -> Column:
    """UTC date of ``ts`` as ``yyyy-MM-dd``."""
    return F.date_format(utc_day(ts), "yyyy-MM-dd")


def iso_utc_millis(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, four-digit years."""
    d = utc_day(ts)
    ms_of_day = F.pmod(F.unix_millis(ts), F.lit(86_400_000))
    return F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d.%03dZ",
        F.year(d),
        F.month(d),
        F.dayofmonth(d),
        (ms_of_day / 3_600_000).cast("int"),
        (ms_of_day % 3_600_000 / 60_000).cast("int"),
        (ms_of_day % 60_000 / 1000).cast("int"),
        (ms_of_day % 1000).cast("int"),
    )


def java_double_string(x: Column) -> Column:
    """Text of a double as Java's ``Double.toString`` writes it.

    Spark casts doubles to strings with the JVM's own ``Double.toString``:
    at least one digit after the point (``20.0``), plain notation for
    magnitudes in [1e-3, 1e7) and ``d.dddE<exp>`` outside (``1.0E7``).
    """
    return x.cast("string")
