"""Series, energy, revisions, recovered readings and blackouts, worked out by hand."""

from __future__ import annotations

import datetime as dt

from eventide.operators import ingest, revisions, series, upkeep

READING = "msg_id bigint, sensor_id bigint, ts timestamp, value int, received_at timestamp"


def at(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, second, tzinfo=dt.timezone.utc)


def local(moment: dt.datetime | None) -> dt.datetime | None:
    """As ``collect`` returns it: in this machine's zone, without naming it."""
    return moment and moment.astimezone().replace(tzinfo=None)


def test_series_by_hand(spark):
    rows = [(1, at(5, 0, 10), 10), (1, at(5, 0, 40), 40), (1, at(5, 6, 45), 7), (1, at(5, 12, 45), 1),
            (2, at(5, 1), 5), (3, at(5, 1, 1), 5)]
    readings = spark.createDataFrame(rows, "sensor_id bigint, ts timestamp, value int")
    got = {(r[0], r[1]): r[2] for r in series.regular_series(readings).collect()}
    # Six hours and five minutes after 00:40 is too long a gap, six hours after 06:45 isn't.
    want = {(1, local(at(5, 0, 15))): 15.0, (1, local(at(5, 0, 30))): 30.0, (2, local(at(5, 1))): 5.0}
    want |= {(1, local(at(5, 6, 45) + k * dt.timedelta(minutes=15))): 7 - k / 4 for k in range(25)}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    assert series.regular_series(readings.limit(0)).count() == 0


def test_energy_is_split_at_local_midnight(spark):
    sensors = spark.createDataFrame(
        [(1, 1, "power"), (2, 1, "power"), (3, 2, "power"), (4, 1, "level")],
        "sensor_id bigint, site_id int, kind string",
    )
    sites = spark.createDataFrame([(1, "Asia/Kathmandu")], "site_id int, tz string")
    # Midnight in Kathmandu is at 18:15 UTC. Site 2 is unknown, so it is on UTC.
    rows = [(s, at(5, 18), 1000) for s in (1, 3, 4)] + [(s, at(5, 19), -500) for s in (1, 3, 4)]
    rows += [(1, at(6, 1, 0, 1), 9), (2, at(5, 18), 8)]
    readings = spark.createDataFrame(rows, "sensor_id bigint, ts timestamp, value int")
    got = series.daily_energy(readings, sensors, sites).orderBy("site_id", "local_day").collect()
    fifth, sixth = dt.date(2026, 3, 5), dt.date(2026, 3, 6)
    assert [tuple(r) for r in got] == [
        (1, fifth, 0.25, 0.25, 1), (1, sixth, 0.75, 0.75, 1), (2, fifth, 1.0, 1.0, 1),
    ]


def test_revisions_by_hand(spark):
    rows = [
        (1, 1, at(5, 1), 10, at(5, 1)), (2, 1, at(5, 2), 20, at(5, 2)), (2, 1, at(5, 2), 20, at(5, 2)),
        (3, 1, at(5, 13), 1, at(5, 13)),  # closes the windows from 00:00 and 06:00
        (4, 1, at(5, 3), 60, at(5, 14)), (5, 1, at(5, 7), 5, at(5, 15)), (6, 1, at(5, 4), 0, at(5, 15)),
    ]
    made = lambda part: revisions.window_revisions(spark.createDataFrame(part, READING))
    got = sorted(tuple(r) for r in made(rows).collect())
    first, second = local(at(5)), local(at(5, 6))
    times = [local(at(5, hour)) for hour in (13, 14, 15)]
    assert got == [
        (1, first, 1, times[0], times[1], 30, 10, 20, 2, 15.0),
        (1, first, 2, times[1], times[2], 90, 10, 60, 3, 30.0),
        (1, first, 3, times[2], None, 90, 0, 60, 4, 22.5),
        (1, second, 1, times[2], None, 5, 5, 5, 1, 5.0),
    ]
    # What was known before the last arrivals differs only in its end.
    before = sorted(tuple(r) for r in made(rows[:5]).collect())
    assert [r[:4] + r[5:] for r in before] == [r[:4] + r[5:] for r in got[:2]]


def test_misspelt_queues_by_hand(spark):
    sensors = spark.createDataFrame(
        [(1, "a/b"), (2, "c/d"), (3, "C/d"), (4, None), (5, "é/x y")], "sensor_id bigint, queue string"
    )
    queues = ["a/b", " A.b\n", "c.d", "É/x y", "é.X y", "é/xy", ""]
    rows = [(k, q, at(5), b"7 1772668800000") for k, q in enumerate(queues)] * 2
    rows.append((99, "A/B", at(5), b"no reading"))
    messages = spark.createDataFrame(rows, "msg_id bigint, queue string, received_at timestamp, payload binary")
    got = ingest.misrouted_readings(messages, sensors).orderBy("msg_id").collect()
    # The first is registered; "c.d" fits two sensors.
    assert [(r["msg_id"], r["sensor_id"]) for r in got] == [(1, 1), (2, None), (3, None), (4, 5), (5, None), (6, None)]


def test_blackouts_by_hand(spark):
    sensors = spark.createDataFrame(
        [(1, 1, None), (2, 1, None), (3, 1, None), (4, 1, at(3)), (5, 2, None)],
        "sensor_id bigint, site_id int, retired_at timestamp",
    )
    every = [(s, at(day, hour)) for s in (3, 4) for day in range(1, 4) for hour in (0, 8, 16)]
    rows = every + [(1, at(1)), (1, at(2)), (1, at(2, 6)), (2, at(1, 6)), (2, at(2, 6)), (3, at(4)), (5, at(1))]
    readings = spark.createDataFrame(rows, "sensor_id bigint, received_at timestamp")
    as_of = spark.createDataFrame([(at(4),)], "as_of timestamp")
    found = upkeep.outages(readings, sensors, as_of)
    got = upkeep.blackouts(found, readings, sensors, as_of).orderBy("dark_from").collect()
    # Two of four are silent from 06:00 on the 1st until sensor 1 returns for six hours.
    # Sensor 2 only reports once in between. Site 2 has a single sensor.
    assert [tuple(r) for r in got] == [
        (1, local(at(1, 6)), local(at(2)), 2), (1, local(at(2, 6)), None, 2),
    ]
