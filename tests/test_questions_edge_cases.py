"""Small hand-made cases: ties, nulls, repeated rows, day boundaries, empty input.

All names, ids and amounts below are made up for the tests.
"""

from pyspark.sql import functions as F

from flightmart.plans import bookings, mart, network, operations

from .tables import flight, leg, ticket, write_tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_party_size_ignores_null_passenger(spark):
    root = write_tables(spark, {"tickets": [ticket("1", "B1", "a"), ticket("2", "B1", "b"), ticket("3", "B1", None)]})
    assert rows(bookings.max_party_size(spark, root)) == [(2,)]


def test_two_readings_of_the_average(spark):
    sizes = {"B1": 1, "B2": 2, "B3": 3, "B4": 6}
    t = [ticket(f"{b}-{i}", b, f"{b}p{i}") for b, n in sizes.items() for i in range(n)]
    root = write_tables(spark, {"tickets": t})
    assert rows(bookings.bookings_above_row_ratio(spark, root)) == [(3,)]
    assert rows(bookings.bookings_above_mean(spark, root)) == [(1,)]


def test_repeated_parties_both_readings(spark):
    t = []
    for b, order in (("B1", "ab"), ("B2", "ba"), ("B3", "ab")):
        t += [ticket(f"{b}{p}", b, p) for p in order]
    for b in ("B4", "B5"):
        t += [ticket(f"{b}{p}", b, p) for p in "cd"]
    t.append(ticket("B6e", "B6", "e"))
    root = write_tables(spark, {"tickets": t})
    assert rows(bookings.repeated_parties(spark, root)) == [(1,)]
    assert rows(bookings.repeated_party_bookings(spark, root)) == [(5,)]


def test_party_manifest_keeps_null_contact(spark):
    t = [ticket("1", "B1", "a"), ticket("2", "B1", "b"), ticket("3", "B1", "c", contact=None), ticket("4", "B2", "d")]
    root = write_tables(spark, {"tickets": t})
    assert len(rows(bookings.party_manifest(spark, root))) == 3
    answers = mart.answers(spark, root).where(F.col("id") == 4).collect()
    assert sorted(r.response is None for r in answers) == [False, False, True]


def test_cities_with_null_are_no_city(spark):
    ap = [{"airport_code": c, "airport_name": c, "city": None, "longitude": 0.0, "latitude": 0.0, "timezone": "UTC"} for c in "PQ"]
    root = write_tables(spark, {"airports": ap})
    assert rows(network.multi_airport_cities(spark, root)) == []


def test_decomposed_city_name_is_another_city(spark):
    ap = [
        {"airport_code": "P", "airport_name": "P", "city": "Орёл", "longitude": 0.0, "latitude": 0.0, "timezone": "UTC"},
        {"airport_code": "Q", "airport_name": "Q", "city": "Орёл", "longitude": 0.0, "latitude": 0.0, "timezone": "UTC"},
    ]
    root = write_tables(spark, {"airports": ap})
    assert rows(network.multi_airport_cities(spark, root)) == []


def test_least_connected_counts_distinct_destinations(spark):
    def route(no, a, b):
        return {"flight_no": no, "departure_airport": a, "departure_airport_name": a, "departure_city": a, "arrival_airport": b,
                "arrival_airport_name": b, "arrival_city": b, "aircraft_code": "X1", "duration": "01:00:00", "days_of_week": [1]}
    root = write_tables(spark, {"routes": [route("1", "A", "B"), route("2", "A", "B"), route("3", "B", "A"), route("4", "B", "C")]})
    assert rows(network.least_connected_cities(spark, root)) == [("A",)]


def test_cancelled_flight_still_connects(spark):
    ap = [{"airport_code": c, "airport_name": c, "city": city, "longitude": 0.0, "latitude": 0.0, "timezone": "UTC"}
          for c, city in (("M", "Москва"), ("X", "X"), ("Y", "Y"))]
    fl = [flight(1, status="Cancelled", dep="Москва", arr="X")]
    root = write_tables(spark, {"airports": ap, "flights_v": fl})
    assert rows(network.no_direct_flight(spark, root)) == [("Y",)]


def test_model_ties_and_pooling(spark):
    ac = [{"aircraft_code": "C1", "model": "X", "range": 1}, {"aircraft_code": "C2", "model": "X", "range": 1},
          {"aircraft_code": "C3", "model": "Y", "range": 1}]
    fl = [flight(1, aircraft="C1"), flight(2, aircraft="C2"), flight(3, aircraft="C3")]
    t = [ticket("T1", "B1", "a"), ticket("T2", "B2", "b"), ticket("T3", "B3", "c"), ticket("T4", "B4", "d"), ticket("T5", "B5", "e")]
    legs = [leg("T1", 1), leg("T2", 2), leg("T3", 3), leg("T4", 3), leg("T5", 3)]
    root = write_tables(spark, {"aircrafts": ac, "flights_v": fl, "tickets": t, "ticket_flights": legs})
    assert rows(operations.top_model_by_flights(spark, root)) == [("X",)]
    assert rows(operations.top_model_by_passengers(spark, root)) == [("Y",)]


def test_model_tie_goes_to_smaller_name(spark):
    ac = [{"aircraft_code": "C1", "model": "B", "range": 1}, {"aircraft_code": "C2", "model": "A", "range": 1}]
    root = write_tables(spark, {"aircrafts": ac, "flights_v": [flight(1, aircraft="C1"), flight(2, aircraft="C2")]})
    assert rows(operations.top_model_by_flights(spark, root)) == [("A",)]
    assert rows(operations.top_model_by_flights(spark, root, with_ties=True)) == [("A",), ("B",)]


def test_early_and_late_cancel_out(spark):
    fl = [flight(1, actual_duration="01:10:00"), flight(2, actual_duration="00:50:00")]
    root = write_tables(spark, {"flights_v": fl})
    assert rows(operations.schedule_deviation(spark, root)) == [(0,)]


def test_day_boundaries_in_utc(spark):
    fl = [
        flight(1, dep="Санкт-Петербург", arr="P", actual_departure="2016-09-12T23:59:59"),
        flight(2, dep="Санкт-Петербург", arr="Q", actual_departure="2016-09-13T00:00:00"),
        flight(3, dep="Санкт-Петербург", arr="R", actual_departure="2016-09-14T00:00:00"),
    ]
    root = write_tables(spark, {"flights_v": fl})
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Vladivostok", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert rows(network.destinations_on_day(spark, root)) == [("Q",)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_decimal_totals_tie_exactly(spark):
    legs = [leg("T1", 1, "0.10"), leg("T2", 1, "0.20"), leg("T3", 2, "0.30")]
    root = write_tables(spark, {"ticket_flights": legs})
    assert rows(operations.top_revenue_flights(spark, root)) == [(1,), (2,)]


def test_monthly_average_truncates(spark):
    fl = [flight(i, dep="Москва", status="Departed", actual_departure=f"2016-09-{1 + i % 30:02d}T10:00:00") for i in range(59)]
    root = write_tables(spark, {"flights_v": fl})
    assert rows(operations.daily_departures(spark, root)) == [(1,)]


def test_long_haul_top_five_and_threshold(spark):
    fl = [flight(i, dep=f"C{i}", actual_duration=f"{4 + i:02d}:00:00") for i in range(7)]
    root = write_tables(spark, {"flights_v": fl})
    assert [r[0] for r in rows(operations.long_haul_origins(spark, root))] == ["C2", "C3", "C4", "C5", "C6"]
    root = write_tables(spark, {"flights_v": [flight(1, dep="Z", actual_duration="03:00:00")]})
    assert rows(operations.long_haul_origins(spark, root)) == []


def test_empty_tables_never_fail(spark):
    root = write_tables(spark, {})
    got = sorted((r.id, r.response) for r in mart.answers(spark, root).collect())
    assert got == [(2, "0"), (3, "0"), (16, None), (20, "0")]


def test_feed_quality_flags_backward_steps_and_conflicts(spark):
    from flightmart.plans import status
    from .tables import ts

    def msg(uid, fid, st, at):
        return {"update_id": uid, "flight_id": fid, "status": st, "updated_at": ts(at), "received_at": ts(at),
                "actual_departure": None, "actual_arrival": None}

    updates = [
        msg(1, 10, "Departed", "2016-09-01T10:00:00"),
        msg(2, 10, "Scheduled", "2016-09-01T11:00:00"),
        msg(3, 11, "On Time", "2016-09-01T09:00:00"),
        msg(3, 11, "On Time", "2016-09-01T09:00:00"),
        msg(4, 11, "Delayed", "2016-09-02T09:00:00"),
        msg(4, 11, "Cancelled", "2016-09-02T09:00:00"),
    ]
    root = write_tables(spark, {"flight_updates": updates})
    got = sorted(tuple(r) for r in status.status_feed_quality(spark, root).collect())
    import datetime as dt
    assert got == [(dt.date(2016, 9, 1), 3, 1, 0), (dt.date(2016, 9, 2), 1, 0, 1)]


def test_contacts_survive_odd_json(spark):
    # Made-up contact strings: a repeated key, an array, broken text, a non-JSON line, null, single quotes, text after the object.
    t = [
        ticket("1", "B1", "a", contact='{"phone": "+71", "email": "a@x.example"}'),
        ticket("2", "B1", "b", contact='{"phone": "+72", "phone": "+73"}'),
        ticket("3", "B1", "c", contact='["+74"]'),
        ticket("4", "B1", "d", contact='{"phone": '),
        ticket("5", "B1", "e", contact="phone: +75"),
        ticket("6", "B1", "f", contact=None),
        ticket("7", "B1", "g", contact="{'phone': '+77'}"),
        ticket("8", "B1", "h", contact='{"phone": "+78"} and more'),
        ticket("9", "B1", "i", contact='{"phone": "+79"}, {"phone": "+79"}'),
        ticket("10", "B1", "j", contact='\n {"phone": "+80", "more": {"email": "no"}} '),
    ]
    root = write_tables(spark, {"tickets": t})
    got = {r.ticket_no: (r.phone, r.email) for r in bookings.passenger_contacts(spark, root).collect()}
    assert got["1"] == ("+71", "a@x.example")
    assert got["2"][0] in ("+72", "+73") and got["2"][1] is None
    assert got["3"] == (None, None) and got["4"] == (None, None)
    assert got["5"] == (None, None) and got["6"] == (None, None)
    assert got["7"] == (None, None) and got["8"] == (None, None) and got["9"] == (None, None)
    assert got["10"] == ("+80", None)
