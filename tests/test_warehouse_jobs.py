"""Incremental loads, merged reports, forecasts and extracts on small tables made up for the tests."""

import datetime as dt
import tempfile
import uuid

import pytest

from flightmart.plans import increments
from flightmart.plans.forecast import final_sales_forecast
from flightmart.plans.increments import BookingWarehouse, bookings_incremental_load
from flightmart.plans.privacy import pseudonymous_trips_extract, pseudonyms
from flightmart.plans.reports import flight_reports_merge
from flightmart.plans.sales import booking_curves

from .compare import bag
from .tables import flight, leg, money, ticket, ts, write_tables


def booking(ref, date, total="100.00"):
    return {"book_ref": ref, "book_date": ts(date), "total_amount": money(total)}


SALES = {
    "bookings": [booking("A", "2016-07-31T23:59:00"), booking("B", "2016-08-01T00:00:00"), booking("B", "2016-08-01T00:00:00"), booking("C", "2016-10-05T10:00:00")],
    "tickets": [ticket("1", "A", "p"), ticket("2", "B", "p"), ticket("3", "B", "q"), ticket("3", "B", "q"), ticket("9", "lost", "r")],
    "ticket_flights": [leg("1", 1), leg("2", 1), leg("2", 2, None), leg("3", 1), leg("3", 1), leg("9", 1)],
    "flights_v": [flight(1), flight(2)],
}


@pytest.fixture
def warehouse():
    return tempfile.mkdtemp(prefix="flightmart-warehouse-")


def contents(tables):
    return [bag(tables.read(name).collect()) for name in ("bookings", "tickets", "ticket_flights", "log")]


def test_months_are_loaded_once_each(spark, warehouse):
    folder = write_tables(spark, SALES)
    log = bookings_incremental_load(spark, folder, warehouse).collect()
    amounts = {r.month: (r.bookings, r.tickets, r.legs, r.amount) for r in log}
    assert amounts == {dt.date(2016, 7, 1): (1, 1, 1, money("100.00")), dt.date(2016, 8, 1): (1, 2, 3, money("200.00")), dt.date(2016, 10, 1): (1, 0, 0, None)}
    tables = BookingWarehouse(spark, warehouse)
    before = contents(tables)
    assert [len(rows) for rows in before] == [3, 3, 4, 3]
    bookings_incremental_load(spark, folder, warehouse)
    tables.load(folder, dt.date(2016, 8, 1))
    assert contents(tables) == before


def test_the_source_is_read_once_for_all_months(spark, monkeypatch):
    reads, plain = [], increments.read_table
    monkeypatch.setattr(increments, "read_table", lambda spark, source, name: reads.append(name) or plain(spark, source, name))
    assert bookings_incremental_load(spark, write_tables(spark, SALES)).count() == 3
    assert sorted(reads) == ["bookings", "ticket_flights", "tickets"]


def test_a_failed_run_is_resumed(spark, warehouse, monkeypatch):
    folder, plain = write_tables(spark, SALES), BookingWarehouse._write

    def fails(self, rows, name, month):
        if name == "log" and month == dt.date(2016, 8, 1):
            raise RuntimeError("lost")
        plain(self, rows, name, month)

    monkeypatch.setattr(BookingWarehouse, "_write", fails)
    with pytest.raises(RuntimeError):
        bookings_incremental_load(spark, folder, warehouse)
    assert BookingWarehouse(spark, warehouse).last_month() == dt.date(2016, 7, 1)
    monkeypatch.setattr(BookingWarehouse, "_write", plain)
    resumed = bookings_incremental_load(spark, folder, warehouse).collect()
    assert bag(resumed) == bag(bookings_incremental_load(spark, folder).collect())
    assert len(contents(BookingWarehouse(spark, warehouse))[2]) == 4


def report(report_id, version, system, status, at, departure=None, flight_id=1):
    return {"report_id": report_id, "version": version, "source_system": system, "flight_id": flight_id, "status": status,
            "actual_departure": departure and ts(departure), "updated_at": ts(at), "received_at": ts(at)}


def test_corrections_and_withdrawals_count_before_the_order_of_events(spark):
    rows = [
        report(1, 1, "tower", "Departed", "2016-09-10T12:00:00", "2016-09-10T11:58:00"),
        report(1, 3, "tower", "Departed", "2016-09-10T10:00:00", "2016-09-10T10:05:00"),  # corrected to an earlier time
        report(2, 1, "airline", "Delayed", "2016-09-10T11:00:00"),
        report(3, 1, "airline", "Cancelled", "2016-09-10T13:00:00"),
        report(3, 2, "airline", None, "2016-09-10T13:30:00"),  # withdrawn
        report(4, 1, "airport", "Delayed", "2016-09-10T11:00:00"),
        report(5, 2, "airport", None, "2016-09-10T11:00:00", flight_id=2),
    ]
    found = flight_reports_merge(spark, write_tables(spark, {"flight_reports": [*reversed(rows), rows[0]]})).collect()
    assert bag(found) == bag([(1, "Delayed", 4, "airport", dt.datetime(2016, 9, 10, 10, 5), None, 3, False)])


def test_curves_reach_all_legs(spark):
    rows = {(r.days_before, r.legs, r.legs_so_far, r.share_so_far) for r in booking_curves(spark, write_tables(spark, SALES)).collect()}
    assert rows == {(41, 1, 1, 0.25), (40, 3, 4, 1.0)}


def test_pseudonyms_need_the_secret(spark):
    folder = write_tables(spark, SALES | {"tickets": [*SALES["tickets"][:1], ticket("2", "B", "P"), ticket("3", "B", None)]})
    def extract(secret):
        return {(r.amount, r.traveller) for r in pseudonymous_trips_extract(spark, folder, secret, f"trips_{uuid.uuid4().hex[:8]}").collect()}

    first = extract("made-up secret")
    assert len(first) == 4 and len({t for _, t in first}) == 3 and (money("100.00"), None) in first
    assert extract("made-up secret") == first and not {t for _, t in extract("another")} - {None} & {t for _, t in first}
    plan = spark.range(1).selectExpr("'p' AS passenger_id").select(pseudonyms("made-up secret")("passenger_id"))
    assert "made-up" not in plan._jdf.queryExecution().toString()


def test_forecast_ignores_later_bookings(spark, data_dir):
    root, table = f"{data_dir}/sf0.01", f"errors_{uuid.uuid4().hex[:8]}"
    found = {r.flight_id: r.predicted_legs for r in final_sales_forecast(spark, root, errors_table=table).collect()}
    errors = spark.table(table).first()
    assert errors.model_error <= 1.25 * errors.median_error and min(found.values()) >= 0
    flights, bookings = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("flights_v", "bookings"))
    assert len(found) == flights.where("scheduled_departure >= '2016-09-15' AND status IN ('Departed', 'Arrived')").select("flight_id").distinct().count()
    known = tempfile.mkdtemp(prefix="flightmart-known-")
    for name in ("flights_v", "tickets", "ticket_flights"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{known}/{name}.parquet")
    # every scored flight leaves from 15 September on, so bookings from 17 September on are too late for many of them
    bookings.where("book_date < '2016-09-17'").write.parquet(f"{known}/bookings.parquet")
    without = {r.flight_id: r.predicted_legs for r in final_sales_forecast(spark, known, errors_table=table).collect()}
    until = {r.flight_id for r in flights.where("scheduled_departure < '2016-10-01'").select("flight_id").collect()}
    assert {i: found[i] for i in found if i in until} == {i: without[i] for i in without if i in until}
