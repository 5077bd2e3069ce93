"""Journeys and new seats against searches that try everything, on small timetables made up for the tests."""

import datetime as dt
import random

import pytest

from flightmart.operators.numbering import numbered
from flightmart.plans.rebooking import cancelled_leg_rebooking
from flightmart.plans.timetable import earliest_arrivals

from .tables import flight, leg, ts, write_tables

START = ts("2016-09-10T00:00:00")


def timetable(rng, n, cities="ABCDEF", hours=60):
    """Flights at few times, so that many tie; some are cancelled and some rows repeat."""
    rows = []
    for i in range(n):
        dep, arr = rng.sample(cities, 2)
        row = flight(i, "Cancelled" if rng.random() < 0.25 else "Scheduled", dep, arr, rng.choice(["X1", "X2"]))
        row["scheduled_departure"] = START + dt.timedelta(minutes=30 * rng.randrange(2 * hours))
        row["scheduled_arrival"] = row["scheduled_departure"] + dt.timedelta(minutes=rng.choice([60, 90, 240]))
        rows += [row] * (1 + (i % 9 == 0))
    return rows


def all_journeys(flights, origin, start, connection):
    """The fewest flights of any journey that ends with each flight."""
    fewest = {}
    flights = [f for f in flights if f["status"] != "Cancelled"]
    for n in range(1, len(flights) + 1):
        new = []
        for i, f in enumerate(flights):
            first = n == 1 and f["departure_city"] == origin and f["scheduled_departure"] >= start
            onward = any(flights[j]["arrival_city"] == f["departure_city"] and flights[j]["scheduled_arrival"] + connection <= f["scheduled_departure"] for j in fewest)
            if i not in fewest and (first or onward):
                new.append(i)
        if not new:
            break
        fewest |= dict.fromkeys(new, n)
    best = {}
    for i, n in fewest.items():
        city, reached = flights[i]["arrival_city"], (flights[i]["scheduled_arrival"], n)
        if city != origin:
            best[city] = min(best.get(city, reached), reached)
    return best


@pytest.mark.parametrize("seed, n", [(1, 25), (2, 60), (3, 200)])
def test_earliest_arrivals_equal_those_of_all_journeys(spark, seed, n):
    flights = timetable(random.Random(seed), n)
    folder, start = write_tables(spark, {"flights_v": flights}), START + dt.timedelta(hours=5)
    found = earliest_arrivals(spark, folder, "A", start, dt.timedelta(minutes=30)).collect()
    got = {r.city: (r.arrival.astimezone(dt.timezone.utc), r.flights) for r in found}
    assert len(got) == len(found) and got == all_journeys(flights, "A", start, dt.timedelta(minutes=30))


def test_no_flight_leaves(spark):
    assert earliest_arrivals(spark, write_tables(spark, {}), "A", START).count() == 0


def one_by_one(flights, legs, seats):
    """Gives every leg of a cancelled flight the first later flight that has a seat for it."""
    flights = {f["flight_id"]: f for f in flights}
    legs = {(one["ticket_no"], one["flight_id"]): one["fare_conditions"] for one in legs}
    order = lambda i: (flights[i]["scheduled_departure"], i)
    free = {(i, fare): sum(s["aircraft_code"] == f["aircraft_code"] and s["fare_conditions"] == fare for s in seats) - sum(k[1] == i and v == fare for k, v in legs.items()) for i, f in flights.items() if f["status"] != "Cancelled" for fare in ("Economy", "Business")}
    found = set()
    for ticket, i in sorted((k for k in legs if k[1] in flights and flights[k[1]]["status"] == "Cancelled"), key=lambda k: (*order(k[1]), k[0])):
        old, fare = flights[i], legs[ticket, i]
        fits = [j for j, f in flights.items() if free.get((j, fare), 0) > 0 and f["scheduled_departure"] > old["scheduled_departure"] and (f["departure_city"], f["arrival_city"]) == (old["departure_city"], old["arrival_city"])]
        new = min(fits, key=order, default=None)
        if new is not None:
            free[new, fare] -= 1
        found.add((ticket, i, fare, new, None if new is None else (flights[new]["scheduled_departure"] - old["scheduled_departure"]) // dt.timedelta(minutes=1)))
    return found


@pytest.mark.parametrize("seed, n, n_legs", [(1, 30, 150), (2, 80, 300), (3, 40, 40), (4, 80, 900)])
def test_legs_are_rebooked_as_one_by_one(spark, seed, n, n_legs):
    """Seats run out on some routes; flights tie in time, and some legs repeat or have no flight."""
    rng = random.Random(seed)
    flights = timetable(rng, n, cities="ABC", hours=20)
    legs = [leg(f"{rng.randrange(10**6):06}", rng.randrange(n + 3), fare=rng.choice(["Economy", "Economy", "Business"])) for _ in range(n_legs)]
    seats = [{"aircraft_code": a, "seat_no": f"{i}A", "fare_conditions": "Business" if i < 2 else "Economy"} for a, size in (("X1", 5), ("X2", 9)) for i in range(size)]
    folder = write_tables(spark, {"flights_v": flights, "ticket_flights": legs + legs[:10], "seats": seats})
    found = [tuple(r) for r in cancelled_leg_rebooking(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == one_by_one(flights, legs, seats)


def test_positions_in_groups_of_any_size(spark):
    rows = spark.range(5000).selectExpr("if(id % 10 < 8, 'hot', concat('k', id % 7)) AS key", "id * 37 % 5000 AS value", "id AS other")
    expected = {}
    for r in sorted(rows.collect(), key=lambda r: r.value):
        expected.setdefault(r.key, []).append(r.value)
    found = numbered(rows.repartition(3), ["key"], ["value"])
    assert found.columns == ["key", "value", "other", "place"]
    assert {(r.key, r.value, r.place) for r in found.collect()} == {(k, v, i) for k, values in expected.items() for i, v in enumerate(values)}
