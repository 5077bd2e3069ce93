"""The warehouse's fact table of legs, and an audit of the seats they were given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.utc import utc_month_start
from flightmart.operators.joins import dimension
from flightmart.operators.relations import distinct_flights, distinct_legs, distinct_tickets
from flightmart.plans.sales import distinct_bookings
from flightmart.sources.tables import TableSource, read_table
from flightmart.sources.warehouse import replace_table

FACT_COLUMNS = (
    "ticket_no", "flight_id", "book_ref", "book_date", "passenger_id", "flight_no", "status", "departure_city", "arrival_city",
    "scheduled_departure", "aircraft_code", "model", "fare_conditions", "amount", "departure_month",
)


def leg_facts(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """One row per leg with what is known of its ticket, booking, flight and aircraft; nulls where that is missing."""
    legs = distinct_legs(read_table(spark, source, "ticket_flights"))
    tickets = distinct_tickets(read_table(spark, source, "tickets")).select("ticket_no", "book_ref", "passenger_id")
    bookings = distinct_bookings(read_table(spark, source, "bookings")).select("book_ref", "book_date")
    aircrafts = read_table(spark, source, "aircrafts").select("aircraft_code", "model")
    flights = distinct_flights(read_table(spark, source, "flights_v")).join(dimension(aircrafts), "aircraft_code", "left")
    flights = flights.withColumn("departure_month", utc_month_start("scheduled_departure"))
    # tickets get their booking first, so legs are shuffled once for each of the two joins
    return legs.join(tickets.join(bookings, "book_ref", "left"), "ticket_no", "left").join(flights, "flight_id", "left").select(*FACT_COLUMNS)


def leg_fact_load(spark: SparkSession, source: "TableSource | str", table: str = "flightmart_leg_facts") -> DataFrame:
    """Replace the fact table, partitioned by the UTC month of departure; returns the table.

    Legs without a flight are in the null partition.  Heavy months are written by several tasks.
    """
    return replace_table(leg_facts(spark, source).hint("rebalance", "departure_month"), table, partition_by="departure_month")


def boarding_pass_audit(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """(ticket_no, flight_id, issue, seat_no) for each fault of a boarding pass.

    Issues: ``no_leg`` (the ticket has no leg on the flight), ``shared_seat`` (another pass of the flight has it),
    ``unknown_seat`` (the aircraft has no such seat) and ``other_class`` (the seat isn't in the leg's fare class).
    """
    seat = lambda column: F.upper(F.regexp_replace(column, r"^\s+|\s+$", "")).alias("seat")
    passes = read_table(spark, source, "boarding_passes").dropDuplicates(["ticket_no", "flight_id"]).select("ticket_no", "flight_id", "seat_no", seat("seat_no"))
    legs = distinct_legs(read_table(spark, source, "ticket_flights")).select("ticket_no", "flight_id", "fare_conditions", F.lit(True).alias("has_leg"))
    flights = distinct_flights(read_table(spark, source, "flights_v")).select("flight_id", "aircraft_code")
    seats = read_table(spark, source, "seats").groupBy("aircraft_code", seat("seat_no")).agg(F.collect_set("fare_conditions").alias("classes"))
    taken = passes.where("seat IS NOT NULL").groupBy("flight_id", "seat").agg(F.count(F.lit(1)).alias("passes"))
    seated = (
        passes.join(legs, ["ticket_no", "flight_id"], "left")
        .join(taken, ["flight_id", "seat"], "left")
        .join(flights, "flight_id", "left")
        .join(dimension(seats), ["aircraft_code", "seat"], "left")
    )
    issues = {
        "no_leg": F.col("has_leg").isNull(),
        "shared_seat": F.col("passes") > 1,
        "unknown_seat": F.col("aircraft_code").isNotNull() & F.col("seat").isNotNull() & F.col("classes").isNull(),
        "other_class": ~F.array_contains("classes", F.col("fare_conditions")),
    }
    found = F.array_compact(F.array(*[F.when(holds, name) for name, holds in issues.items()]))
    return seated.select("ticket_no", "flight_id", F.explode(found).alias("issue"), "seat_no")


# Reference SQL (DuckDB dialect)
LEG_FACTS_SQL = """
WITH b AS (SELECT DISTINCT ON (book_ref) * FROM bookings), t AS (SELECT DISTINCT ON (ticket_no) * FROM tickets),
l AS (SELECT DISTINCT ON (ticket_no, flight_id) * FROM ticket_flights), f AS (SELECT DISTINCT ON (flight_id) * FROM flights_v)
SELECT l.ticket_no, l.flight_id, t.book_ref, timezone('UTC', book_date), passenger_id, flight_no, status, departure_city, arrival_city,
       timezone('UTC', scheduled_departure), f.aircraft_code, model, fare_conditions, amount,
       CAST(date_trunc('month', timezone('UTC', scheduled_departure)) AS DATE)
FROM l LEFT JOIN t USING (ticket_no) LEFT JOIN b USING (book_ref) LEFT JOIN f USING (flight_id) LEFT JOIN aircrafts USING (aircraft_code)
"""
BOARDING_PASS_AUDIT_SQL = r"""
WITH p AS (SELECT DISTINCT ON (ticket_no, flight_id) *, upper(regexp_replace(seat_no, '^\s+|\s+$', '', 'g')) AS seat FROM boarding_passes),
l AS (SELECT DISTINCT ON (ticket_no, flight_id) * FROM ticket_flights), f AS (SELECT DISTINCT ON (flight_id) * FROM flights_v),
s AS (SELECT DISTINCT aircraft_code, upper(regexp_replace(seat_no, '^\s+|\s+$', '', 'g')) AS seat, fare_conditions AS class FROM seats),
j AS (SELECT p.*, l.ticket_no IS NOT NULL AS has_leg, l.fare_conditions AS class, f.aircraft_code AS aircraft FROM p
      LEFT JOIN l ON p.ticket_no = l.ticket_no AND p.flight_id = l.flight_id LEFT JOIN f ON f.flight_id = p.flight_id)
SELECT ticket_no, flight_id, 'no_leg', seat_no FROM j WHERE NOT has_leg
UNION ALL SELECT ticket_no, flight_id, 'shared_seat', seat_no FROM j WHERE (flight_id, seat) IN (SELECT (flight_id, seat) FROM p WHERE seat IS NOT NULL GROUP BY flight_id, seat HAVING count(*) > 1)
UNION ALL SELECT ticket_no, flight_id, 'unknown_seat', seat_no FROM j WHERE aircraft IS NOT NULL AND seat IS NOT NULL AND NOT EXISTS (FROM s WHERE s.aircraft_code = aircraft AND s.seat = j.seat)
UNION ALL SELECT ticket_no, flight_id, 'other_class', seat_no FROM j WHERE has_leg AND EXISTS (FROM s WHERE s.aircraft_code = aircraft AND s.seat = j.seat)
  AND NOT EXISTS (FROM s WHERE s.aircraft_code = aircraft AND s.seat = j.seat AND s.class = j.class)
"""
