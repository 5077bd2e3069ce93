"""Laws that tie the reports to the questions, checked on the sf0.01 tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightmart.operators import graph
from flightmart.plans import bookings, mart, network, operations, revenue
from flightmart.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][0]


def test_daily_departures_add_up_to_the_month(spark, root):
    daily = operations.daily_departures_by_city(spark, root).where(
        F.col("day").between(dt.date(2016, 9, 1), dt.date(2016, 9, 30))
    )
    per_city = {r[0]: r[1] for r in daily.groupBy("departure_city").agg(F.sum("departures")).collect()}
    monthly = operations.monthly_departures_per_day(spark, root).where(F.col("month") == dt.date(2016, 9, 1)).collect()
    assert {r.departure_city: r.departures for r in monthly} == per_city
    moscow = [r.per_day for r in monthly if r.departure_city == "Москва"]
    assert moscow == [one(operations.daily_departures(spark, root))]


def test_least_connected_are_the_minimum_of_destination_counts(spark, root):
    counts = network.destination_counts(spark, root).collect()
    low = min(r.destinations for r in counts)
    assert sorted(r.departure_city for r in counts if r.destinations == low) == sorted(
        r.city for r in network.least_connected_cities(spark, root).collect()
    )


def test_top_models_agree_with_counts(spark, root):
    flights = sorted(operations.model_flight_counts(spark, root).collect(), key=lambda r: (-r.flights, r.model))
    assert one(operations.top_model_by_flights(spark, root)) == flights[0].model
    boardings = sorted(operations.model_passenger_counts(spark, root).collect(), key=lambda r: (-r.boardings, r.model))
    assert one(operations.top_model_by_passengers(spark, root)) == boardings[0].model


def test_quietest_days_are_the_minimum_of_daily_totals(spark, root):
    totals = operations.daily_departure_totals(spark, root).collect()
    low = min(r.departures for r in totals)
    tied = sorted(r.day for r in totals if r.departures == low)
    assert sorted(r.day for r in operations.quietest_days_with_ties(spark, root).collect()) == tied
    assert one(operations.quietest_day(spark, root)) == tied[0]


def test_missing_pairs_from_moscow_are_question_13(spark, root):
    pairs = network.missing_direct_pairs(spark, root).where(F.col("origin") == "Москва").select("city")
    assert sorted(pairs.collect()) == sorted(network.no_direct_flight(spark, root).collect())


def test_long_haul_is_the_top_of_mean_durations(spark, root):
    means = [r for r in operations.mean_duration_by_origin(spark, root).collect() if r.mean_hours > 3]
    top = sorted(means, key=lambda r: (-r.mean_hours, r.departure_city))[:5]
    assert [r.departure_city for r in top] == [
        r.city for r in sorted(operations.long_haul_origins(spark, root).collect(), key=lambda r: (-r.mean_hours, r.city))
    ]


def test_rollup_levels_sum_to_the_grand_total(spark, root):
    rows = revenue.revenue_rollup(spark, root).collect()
    grand = [r.revenue for r in rows if r.level == 3]
    assert len(grand) == 1
    for level in (0, 1, 2):
        assert sum(r.revenue for r in rows if r.level == level and r.revenue is not None) == grand[0]


def test_size_distribution_covers_every_ticket(spark, root):
    dist = bookings.booking_size_distribution(spark, root).collect()
    tickets = read_table(spark, root, "tickets").select("ticket_no").distinct().count()
    assert sum(r.party_size * r.bookings for r in dist) == tickets


def test_one_hop_pairs_are_the_edges(spark, root):
    hops = network.route_hops(spark, root)
    edges = graph.city_edges(read_table(spark, root, "routes"))
    one_hop = {(r.origin, r.destination) for r in hops.where("hops = 1").collect()}
    assert one_hop == {(r.src, r.dst) for r in edges.collect()}
    n_cities = edges.select("src").union(edges.select("dst")).distinct().count()
    assert hops.agg(F.max("hops")).first()[0] <= n_cities - 1


def test_mart_filtered_on_an_id_is_that_question(spark, root):
    answers = mart.answers(spark, root)
    assert sorted(r.response for r in answers.where("id = 10").collect()) == sorted(
        r.city for r in network.multi_airport_cities(spark, root).collect()
    )
    assert [r.response for r in answers.where("id = 1").collect()] == [str(one(bookings.max_party_size(spark, root)))]
