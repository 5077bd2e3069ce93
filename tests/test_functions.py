"""Calendar and duration functions on hand-picked values."""

import datetime as dt

from pyspark.sql import functions as F

from flightmart.functions.durations import duration_minutes, duration_seconds, format_hours_minutes
from flightmart.functions.utc import month_length, utc_date, utc_hour_start, utc_month_start, whole_minutes_between

UTC = dt.timezone.utc


def test_utc_calendar_ignores_session_zone(spark):
    instants = [
        dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        dt.datetime(2016, 9, 13, 0, 0, 0, tzinfo=UTC),
        dt.datetime(2016, 2, 29, 23, 30, 0, tzinfo=UTC),
    ]
    df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Pacific/Kiritimati", "America/Adak"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = df.select(
                utc_date("ts").alias("d"),
                F.unix_micros(utc_hour_start("ts")).alias("h"),
                utc_month_start("ts").alias("m"),
                month_length(utc_month_start("ts")).alias("n"),
            ).collect()
            assert [r.d for r in rows] == [dt.date(1969, 12, 31), dt.date(2016, 9, 13), dt.date(2016, 2, 29)]
            assert [r.h for r in rows] == [
                int((t.replace(minute=0, second=0) - dt.datetime(1970, 1, 1, tzinfo=UTC)).total_seconds()) * 1_000_000
                for t in instants
            ]
            assert [r.m for r in rows] == [dt.date(1969, 12, 1), dt.date(2016, 9, 1), dt.date(2016, 2, 1)]
            assert [r.n for r in rows] == [31, 30, 29]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_durations_and_rendering(spark):
    # Made-up duration texts, valid and broken.
    texts = ["01:02:59", "25:10:07", "123:06:00", "1 day 01:10:07", "n/a", "", "1:60:00", "01:5:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(duration_seconds("t").alias("s"), duration_minutes("t").alias("m")).collect()
    assert [r.s for r in rows] == [3779, 90607, 443160, None, None, None, None, None, None]
    assert [r.m for r in rows] == [62, 1510, 7386, None, None, None, None, None, None]
    rendered = spark.createDataFrame([(7386,), (0,), (59,)], "m long").select(format_hours_minutes("m").alias("r"))
    assert [r.r for r in rendered.collect()] == ["123:6:00", "0:0:00", "0:59:00"]


def test_whole_minutes_round_down(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2016, 9, 1, 10, 0, 30, tzinfo=UTC), dt.datetime(2016, 9, 1, 10, 1, 0, tzinfo=UTC))],
        "a timestamp, b timestamp",
    )
    row = df.select(whole_minutes_between("a", "b").alias("neg"), whole_minutes_between("b", "a").alias("pos")).first()
    assert (row.neg, row.pos) == (-1, 0)
