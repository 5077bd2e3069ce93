"""Catalog tables of other tools: text times and intervals are read under the declared schema."""

import uuid

import pytest
from pyspark.sql import functions as F

from flightmart.plans import operations
from flightmart.sources.tables import TableSource, conform, read_table, schema_of
from flightmart.sources.warehouse import snapshot_load

from .compare import assert_same_bag
from .tables import ts


@pytest.fixture(params=["UTC", "Asia/Tokyo"])
def session(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def bound(df, text):
    """The instant that a flight's text time is read as, in microseconds."""
    df = df.withColumn("actual_departure", F.lit(text))
    return conform(df, "flights_v").select(F.unix_micros("actual_departure")).first()[0]


def test_text_times(session, data_dir):
    flight = read_table(session, f"{data_dir}/sf0.001", "flights_v").limit(1)
    micros = lambda text: int(ts(text).timestamp() * 1_000_000)
    for text, want in {
        "2016-09-13 10:20:30": micros("2016-09-13T10:20:30"),
        "2016-09-13 10:20:30.000001": micros("2016-09-13T10:20:30") + 1,
        "2016-09-13T10:20:30+03:00": micros("2016-09-13T07:20:30"),
        "2016-09-13": micros("2016-09-13T00:00:00"),
        "2016-13-45 10:00:00": None, "10:20:30": None, "n/a": None, "": None, None: None,
    }.items():
        assert bound(flight, text) == want, text


def test_intervals_become_duration_text(spark, data_dir):
    flight = read_table(spark, f"{data_dir}/sf0.001", "flights_v").limit(1)
    for seconds, want in {0: "00:00:00", 3723: "01:02:03", 90_607: "25:10:07", 360_000: "100:00:00", -5: None, None: None}.items():
        length = F.make_dt_interval(secs=F.lit(seconds).cast("decimal(18,6)"))
        assert conform(flight.withColumn("actual_duration", length), "flights_v").first().actual_duration == want


def test_declared_tables_are_left_as_they_are(spark, data_dir):
    flights = read_table(spark, f"{data_dir}/odd", "flights_v")
    assert conform(flights, "flights_v").schema == flights.schema
    assert_same_bag(conform(flights, "flights_v").collect(), flights.collect())
    plan = conform(flights, "flights_v").where("status = 'Arrived'")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(status,Arrived)" in plan


def test_questions_answer_alike_from_a_loosely_typed_table(session, data_dir):
    root, table = f"{data_dir}/sf0.001", f"loose_{uuid.uuid4().hex[:8]}"
    flights = read_table(session, root, "flights_v")
    since = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    text = lambda c: (since + F.make_dt_interval(secs=(F.unix_micros(c) / 1_000_000).cast("decimal(18,6)"))).cast("string")
    loose = flights.withColumns({c: text(c) for c in ("actual_departure", "actual_arrival")} | {"flight_id": F.col("flight_id").cast("string")})
    snapshot_load(loose.select(*reversed(loose.columns)), table)
    source = TableSource(catalog_prefix="", names=(("flights_v", table),))
    assert source.read(session, "flights_v").schema == schema_of("flights_v")
    for question in (operations.daily_departure_totals, operations.mean_duration_by_origin, operations.daily_departures):
        assert_same_bag(question(session, source).collect(), question(session, root).collect())
