"""Plan properties: no Python evaluation, no Cartesian products, pushed filters."""

import pytest

from flightmart.plans import bookings, mart, network, operations, revenue


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        mart.answers,
        bookings.booking_summary,
        bookings.party_repeats,
        bookings.co_travelers,
        network.two_hop_connections,
        network.missing_direct_pairs,
        operations.schedule_adherence,
    ],
)
def test_no_python_and_no_cartesian(spark, data_dir, query):
    plan = _plan(query(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_day_range_reaches_the_scan(spark, data_dir):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(network.destinations_on_day(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    assert "GreaterThanOrEqual(actual_departure" in plan
    assert "LessThan(actual_departure" in plan


@pytest.mark.parametrize(
    "query, pushed",
    [
        (revenue.route_revenue, "Not(EqualTo(status,Cancelled))"),
        (operations.on_time_performance, "In(status, [Arrived,Departed])"),
        (operations.schedule_adherence, "GreaterThanOrEqual(scheduled_departure"),
    ],
)
def test_filters_reach_the_scan_before_copies_are_removed(spark, data_dir, query, pushed):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        assert pushed in _plan(query(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_repeated_parties_read_tickets_once_and_start_no_job(spark, data_dir):
    spark.sparkContext.setJobGroup("building", "repeated parties")
    plans = [_plan(query(spark, f"{data_dir}/sf0.001")) for query in (bookings.repeated_parties, bookings.repeated_party_bookings)]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    assert [plan.count("FileScan") for plan in plans] == [1, 1]


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(operations.top_revenue_flights(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<flight_id:bigint,amount:decimal(10,2)>" in plan


def test_dimension_broadcast_only_below_the_bound(spark, data_dir):
    from flightmart.operators.joins import dimension
    from flightmart.sources.tables import read_table

    root = f"{data_dir}/sf0.001"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        legs = read_table(spark, root, "ticket_flights")
        flights = read_table(spark, root, "flights_v").select("flight_id", "aircraft_code")
        small = legs.join(dimension(flights), "flight_id")
        large = legs.join(dimension(flights, max_bytes=0), "flight_id")
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
