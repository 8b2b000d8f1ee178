"""Reports and repairs for those who keep the sensors running.

Outages and their tickets, days of service, firmware versions, the effect of repairs,
wrong device clocks, and readings that are thinned out as they age.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.payload import reading_columns
from eventide.functions.timecols import DAY_US, SIX_HOURS_MS, floor_to_window, utc_day
from eventide.operators import ingest, lateness, stats

HOUR_MS, QUARTER_US = 3_600_000, 900_000_000
SUMMARY = ["sum", "min", "max", "count"]


def _span(start: str, end: str) -> Column:
    """Microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def outages(
    readings: DataFrame, sensors: DataFrame, as_of: DataFrame, silence_ms: int = 12 * HOUR_MS
) -> DataFrame:
    """Stretches of over ``silence_ms`` without an arrival (sensor_id, outage_start, outage_end).

    ``as_of`` has one row with the column of that name. The stretch up to it counts, with a
    null end, for sensors that are still in service then. Arrivals are reduced to the first
    and last of each hour before they are put in order, so a busy sensor has few rows; copies
    of messages change nothing. Silences must be longer than an hour.
    """
    if silence_ms <= HOUR_MS:
        raise ValueError("outages must be longer than an hour")
    hours = readings.groupBy(
        "sensor_id", floor_to_window(F.col("received_at"), HOUR_MS).alias("hour")
    ).agg(F.min("received_at").alias("first"), F.max("received_at").alias("outage_start"))
    following = F.lead("first").over(Window.partitionBy("sensor_id").orderBy("hour"))
    known = hours.withColumn("outage_end", following).join(F.broadcast(as_of))
    in_service = known.join(sensors.select("sensor_id", "retired_at"), "sensor_id").where(
        F.col("outage_end").isNotNull() | F.col("retired_at").isNull()
        | (F.col("retired_at") > F.col("as_of"))
    )
    silent = F.unix_micros(F.coalesce("outage_end", "as_of")) - F.unix_micros("outage_start")
    return in_service.where(silent > silence_ms * 1000).select(
        "sensor_id", "outage_start", "outage_end", "as_of"
    )


def blackouts(found: DataFrame, readings: DataFrame, sensors: DataFrame, as_of: DataFrame) -> DataFrame:
    """Longest periods in which at least two, and half, of a site's watched sensors are silent.

    ``found`` are outages (see :func:`outages`). A sensor is watched from its first arrival to
    its last, or without end while in service. Only the beginnings and ends of outages and of
    watches are put in order for each site, summed up by instant.
    """
    one, none = F.lit(1), F.lit(0)
    step = lambda at, silent, watched: F.struct(
        F.col(at).alias("at"), silent.alias("silent"), watched.alias("watched")
    )
    silences = found.select(
        "sensor_id", F.inline(F.array(step("outage_start", one, none), step("outage_end", -one, none)))
    )
    served = readings.groupBy("sensor_id").agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    ).join(sensors.select("sensor_id", "retired_at"), "sensor_id").join(F.broadcast(as_of))
    retired = F.coalesce(F.col("retired_at") <= F.col("as_of"), F.lit(False))
    watches = served.withColumn("last", F.when(retired, F.col("last"))).select(
        "sensor_id", F.inline(F.array(step("first", none, one), step("last", none, -one)))
    )
    steps = silences.unionByName(watches).where("at is not null").join(
        sensors.select("sensor_id", "site_id"), "sensor_id"
    ).groupBy("site_id", "at").agg(F.sum("silent").alias("silent"), F.sum("watched").alias("watched"))
    site = Window.partitionBy("site_id").orderBy("at")
    states = steps.select(
        "site_id", "at", F.lead("at").over(site).alias("until"),
        F.sum("silent").over(site).alias("silent"), F.sum("watched").over(site).alias("watched"),
    ).withColumn("dark", (F.col("silent") >= 2) & (2 * F.col("silent") >= F.col("watched")))
    # Dark instants without a lit one between them have as many lit ones before them.
    periods = states.withColumn("lit", F.count_if(~F.col("dark")).over(site)).where("dark")
    return periods.groupBy("site_id", "lit").agg(
        F.min("at").alias("dark_from"), F.max_by("until", "at").alias("dark_to"),
        F.max("silent").alias("silent"),
    ).drop("lit")


def covering_tickets(found: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add to outages the earliest ticket (ticket_id, fault) that covers each, or null."""
    t = tickets.where("sensor_id is not null").select(
        F.col("sensor_id").alias("of_sensor"), "ticket_id", "opened_at", "closed_at", "fault"
    )
    covers = (
        (F.col("of_sensor") == F.col("sensor_id"))
        & (F.col("opened_at") <= F.coalesce("outage_end", "as_of"))
        & (F.col("closed_at").isNull() | (F.col("closed_at") >= F.col("outage_start")))
    )
    ticket = F.when(F.col("ticket_id").isNotNull(), F.struct("opened_at", "ticket_id", "fault"))
    return found.join(t, covers, "left").groupBy("sensor_id", "outage_start", "outage_end").agg(
        F.min(ticket).alias("ticket")
    ).select("sensor_id", "outage_start", "outage_end", "ticket.ticket_id", "ticket.fault")


def daily_availability(messages: DataFrame, sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Expected and received readings of each queue sensor on each day in service.

    Days are those on which any message arrived. They come as one list, so each sensor gets
    a row for every day of its service, also if it sent nothing.
    """
    days = messages.select(utc_day(F.col("received_at")).alias("day")).groupBy().agg(
        F.collect_set("day").alias("days")
    )
    start = lambda day: F.timestamp_micros(F.unix_date(day).cast("bigint") * DAY_US)
    served = F.filter("days", lambda day: (F.col("installed_at") <= start(day)) & (
        F.col("retired_at").isNull() | (F.col("retired_at") >= start(F.date_add(day, 1)))
    ))
    due = (
        sensors.where("transport = 'queue' and interval_s > 0")
        .join(F.broadcast(days))
        .select("sensor_id", F.explode(served).alias("day"), (86400 / F.col("interval_s")).alias("expected"))
    )
    came = readings.groupBy("sensor_id", utc_day(F.col("ts")).alias("day")).agg(
        F.count("*").alias("received")
    )
    received = F.coalesce("received", F.lit(0)).cast("bigint")
    return due.join(came, ["sensor_id", "day"], "left").select(
        "sensor_id", "day", "expected", received.alias("received"),
        F.least(received / F.col("expected"), F.lit(1.0)).alias("availability"),
    )


def firmware_quality(messages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per firmware version: messages, sensors, and malformed, late and misdated ones.

    The version is read from the JSON in ``props``. Each message is kept once, with all that
    is to be counted; the counts are summed by version and sensor first, so that sensors
    can be counted without keeping their messages apart.
    """
    cols = reading_columns(F.col("payload"))
    rows = messages.select(
        "msg_id", "queue", "received_at", cols["ts"].alias("ts"), cols["valid"].alias("valid"),
        F.coalesce(F.get_json_object("props", "$.fw"), F.lit("unknown")).alias("firmware"),
    ).join(ingest.registered_queues(sensors), "queue", "left")
    rows = lateness.assign_windows(rows)
    read = F.col("valid") & F.col("sensor_id").isNotNull()
    closers = lateness.window_closers(lateness.first_arrivals(rows.where(read)))
    once = rows.dropDuplicates(["msg_id"]).join(closers, ["sensor_id", "window_start"], "left")
    late = read & (lateness.arrival_rank() > F.col("closed_by"))
    misdated = read & (F.abs(_span("received_at", "ts")) > DAY_US)
    flags = {"malformed": ~F.col("valid"), "readings": read, "late": late, "misdated": misdated}
    by_sensor = once.groupBy("firmware", "sensor_id").agg(
        F.count("*").alias("messages"), *(F.count_if(flag).alias(name) for name, flag in flags.items())
    )
    return by_sensor.groupBy("firmware").agg(
        F.sum("messages").alias("messages"), F.count("sensor_id").alias("sensors"),
        *(F.sum(name).alias(name) for name in flags),
    )


def repair_effects(tickets: DataFrame, readings: DataFrame, hours: int = 48) -> DataFrame:
    """A sensor's readings in the ``hours`` before each ticket and after its closing.

    Each period is cut into days, on which it meets the readings of its sensor; so neither
    a busy sensor nor one of many tickets brings all its readings together.
    """
    named = tickets.where("sensor_id is not null and closed_at is not null")
    length = F.expr(f"INTERVAL {int(hours)} HOURS")
    period = lambda name, start, end: F.struct(
        F.lit(name).alias("name"), start.alias("start"), end.alias("end")
    )
    opened, closed = F.col("opened_at"), F.col("closed_at")
    both = F.array(period("before", opened - length, opened), period("after", closed, closed + length))
    days = named.select("ticket_id", "sensor_id", F.explode(both).alias("period")).select(
        "ticket_id", "sensor_id", "period.*",
        F.explode(F.sequence(utc_day(F.col("period.start")), utc_day(F.col("period.end")))).alias("day"),
    )
    inside = (F.col("ts") >= F.col("start")) & (F.col("ts") < F.col("end"))
    met = readings.withColumn("day", utc_day(F.col("ts"))).join(days, ["sensor_id", "day"]).where(inside)
    names = ("before", "after")
    of = {name: F.when(F.col("name") == name, F.col("value")) for name in names}
    counted = met.groupBy("ticket_id").agg(*(
        made.alias(f"{name}_{kind}") for name in names for kind, made in (
            ("readings", F.count(of[name])), ("min", F.min(of[name])),
            ("max", F.max(of[name])), ("avg", F.avg(of[name])),
        )
    ))
    zero = {f"{name}_readings": 0 for name in names}
    return named.select("ticket_id", "sensor_id", "fault").join(counted, "ticket_id", "left").fillna(zero)


def repair_clocks(readings: DataFrame) -> DataFrame:
    """Readings with repaired ``ts``, ``changed``, and ``bad`` where it can't be repaired.

    Event times in seconds that were read as milliseconds are read anew if that brings them
    within a day of their arrival. Then each sensor's usual offset, the lower median of event
    time minus arrival in quarter hours, is taken off. What is still over a day away is bad.

    Rounding keeps order, so the median of rounded offsets is the rounded median: only counts
    of quarter hours are put in order, however many readings a sensor has.
    """
    seconds = F.unix_millis("ts")
    in_years = seconds.between(-62_135_596_800, 253_402_300_799)
    taken = F.when(in_years, F.timestamp_seconds(seconds))
    near = F.abs(F.unix_micros(taken) - F.unix_micros("received_at")) <= DAY_US
    first = readings.withColumn("sent_ts", F.col("ts")).withColumn(
        "ts", F.when(near, taken).otherwise(F.col("ts"))
    )
    shifted = _span("received_at", "ts") + F.lit(QUARTER_US // 2)
    quarter = (shifted - F.pmod(shifted, F.lit(QUARTER_US))) / F.lit(QUARTER_US)
    counts = first.groupBy("sensor_id", quarter.cast("bigint").alias("quarter")).agg(F.count("*").alias("n"))
    by_sensor = Window.partitionBy("sensor_id")
    upto = F.sum("n").over(by_sensor.orderBy("quarter"))
    offsets = counts.withColumns({"upto": upto, "total": F.sum("n").over(by_sensor)}).where(
        "2 * upto >= total"
    ).groupBy("sensor_id").agg((F.min("quarter") * QUARTER_US).alias("offset"))
    ts = F.timestamp_micros(F.unix_micros("ts") - F.col("offset"))
    return (
        first.join(offsets, "sensor_id")
        .withColumn("ts", ts)
        .withColumn("changed", F.col("ts") != F.col("sent_ts"))
        .withColumn("bad", F.abs(_span("received_at", "ts")) > DAY_US)
        .drop("offset")
    )


def repaired_window_stats(repaired: DataFrame, length_ms: int = SIX_HOURS_MS) -> DataFrame:
    """Window statistics of the on-time readings by repaired times, with how many changed."""
    rows = lateness.on_time(lateness.classify_lateness(repaired.where("not bad"), length_ms))
    keys = ["sensor_id", "window_start"]
    return stats.with_avg(rows.groupBy(*keys).agg(
        F.sum(F.col("value").cast("bigint")).alias("sum"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.count("*").alias("count"),
        F.count_if("changed").alias("repaired"),
    )).select(*keys, *SUMMARY, "avg", "repaired")


def as_summaries(readings: DataFrame) -> DataFrame:
    """Each reading as a summary of its own, of level ``raw``."""
    value = F.col("value")
    return readings.select(
        "sensor_id", F.lit("raw").alias("level"), F.col("ts").alias("bucket_start"),
        value.cast("bigint").alias("sum"), value.alias("min"), value.alias("max"),
        F.lit(1).cast("bigint").alias("count"),
    )


def thin_out(
    summaries: DataFrame, as_of: datetime.date, hourly_from: int = 7, daily_from: int = 21
) -> DataFrame:
    """Merge summaries by the hour from ``hourly_from`` days of age, then by the day.

    Works on new readings (see :func:`as_summaries`) as on summaries that were thinned out
    before: an hour lies in one day, so thinning step by step gives what thinning at once does.
    """
    start = F.col("bucket_start")
    age = F.date_diff(F.lit(as_of), utc_day(start))
    daily = (age >= daily_from) | (F.col("level") == "day")
    hourly = (age >= hourly_from) | (F.col("level") == "hour")
    aged = summaries.withColumns({
        "level": F.when(daily, "day").when(hourly, "hour").otherwise("raw"),
        "bucket_start": F.when(daily, floor_to_window(start, 24 * HOUR_MS))
        .when(hourly, floor_to_window(start, HOUR_MS)).otherwise(start),
    })
    return stats.merge_partial_stats(aged, ["sensor_id", "level", "bucket_start"])
