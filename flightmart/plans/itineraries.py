"""Journeys: each ticket's legs put in flight order.

A ticket's legs are ordered by the flight's scheduled departure, then
flight id.  The journey summary needs only the first and the last leg,
which ``min_by``/``max_by`` aggregates find without sorting (they combine
map-side); consecutive-leg layovers need the order itself and use a
window partitioned by ticket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flightmart.functions.utc import whole_minutes_between
from flightmart.operators.relations import distinct_flights, distinct_legs, distinct_tickets, tasks_for
from flightmart.sources.tables import TableSource, read_table


def _ordered_legs(spark: SparkSession, source, *extra: str) -> DataFrame:
    rows = read_table(spark, source, "ticket_flights")
    flights = distinct_flights(read_table(spark, source, "flights_v")).select(
        "flight_id", "departure_city", "arrival_city", "scheduled_departure", "scheduled_arrival", *extra
    )
    # Dealt out by ticket after the join, all legs of a ticket are in one task and sorted once, whatever is done with them.
    legs = distinct_legs(rows.select("ticket_no", "flight_id").join(flights, "flight_id"), tasks_for(rows))
    return legs.withColumn("order_key", F.struct("scheduled_departure", "flight_id"))


def ticket_itineraries(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Per ticket: legs, origin, final destination, first departure, last arrival, round trip."""
    legs = _ordered_legs(spark, source)
    per_ticket = legs.groupBy("ticket_no").agg(
        F.count(F.lit(1)).alias("legs"),
        F.min_by("departure_city", "order_key").alias("origin"),
        F.max_by("arrival_city", "order_key").alias("destination"),
        F.min_by("scheduled_departure", "order_key").alias("first_departure"),
        F.max_by("scheduled_arrival", "order_key").alias("last_arrival"),
    )
    return per_ticket.withColumn(
        "round_trip", F.coalesce((F.col("legs") > 1) & (F.col("origin") == F.col("destination")), F.lit(False))
    )


def connection_times(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Layover in whole minutes between consecutive legs of each ticket, and whether it is in the same city."""
    legs = _ordered_legs(spark, source)
    w = Window.partitionBy("ticket_no").orderBy("scheduled_departure", "flight_id")
    seq = legs.select(
        "ticket_no",
        F.row_number().over(w).alias("leg_no"),
        F.col("flight_id").alias("from_flight_id"),
        F.lead("flight_id").over(w).alias("to_flight_id"),
        "scheduled_arrival",
        F.lead("scheduled_departure").over(w).alias("next_departure"),
        "arrival_city",
        F.lead("departure_city").over(w).alias("next_city"),
    ).where(F.col("to_flight_id").isNotNull())
    return seq.select(
        "ticket_no",
        F.col("leg_no").cast("int"),
        "from_flight_id",
        "to_flight_id",
        whole_minutes_between("next_departure", "scheduled_arrival").alias("layover_minutes"),
        F.coalesce(F.col("arrival_city") == F.col("next_city"), F.lit(False)).alias("same_city"),
    )


def passenger_trips(spark: SparkSession, source: "TableSource | str", gap_hours: int = 48) -> DataFrame:
    """A passenger's legs grouped into trips: a new trip starts when more than ``gap_hours`` pass
    between the scheduled arrival of one leg and the scheduled departure of the next.

    Legs are distinct (ticket_no, flight_id) pairs on existing flights, of
    tickets with a passenger id, ordered by scheduled departure, then
    flight id and ticket number.  One row per (passenger_id, trip_no)
    with the trip's legs, origin, final destination and times.
    """
    legs = _ordered_legs(spark, source)
    holders = distinct_tickets(read_table(spark, source, "tickets").where(F.col("passenger_id").isNotNull())).select(
        "ticket_no", "passenger_id"
    )
    rows = legs.join(holders, "ticket_no")
    w = Window.partitionBy("passenger_id").orderBy("scheduled_departure", "flight_id", "ticket_no")
    gap_us = F.unix_micros("scheduled_departure") - F.unix_micros(F.lag("scheduled_arrival").over(w))
    starts = rows.withColumn("new_trip", F.coalesce((gap_us > gap_hours * 3_600_000_000).cast("int"), F.lit(1)))
    numbered = starts.withColumn(
        "trip_no", F.sum("new_trip").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    ).withColumn("trip_key", F.struct("scheduled_departure", "flight_id", "ticket_no"))
    return numbered.groupBy("passenger_id", "trip_no").agg(
        F.count(F.lit(1)).alias("legs"),
        F.min_by("departure_city", "trip_key").alias("origin"),
        F.max_by("arrival_city", "trip_key").alias("destination"),
        F.min("scheduled_departure").alias("first_departure"),
        F.max_by("scheduled_arrival", "trip_key").alias("last_arrival"),
    )


def misconnected_passengers(
    spark: SparkSession, source: "TableSource | str", min_connection_minutes: int = 30
) -> DataFrame:
    """Same-city connections whose next leg actually left less than ``min_connection_minutes``
    after the earlier leg actually arrived.

    Consecutive legs follow the schedule order of ``connection_times``; only
    pairs where the earlier flight has an actual arrival and the next one
    an actual departure are judged.  slack_minutes is the actual gap in
    whole minutes, rounded toward negative infinity.
    """
    legs = _ordered_legs(spark, source, "actual_departure", "actual_arrival")
    w = Window.partitionBy("ticket_no").orderBy("scheduled_departure", "flight_id")
    seq = legs.select(
        "ticket_no",
        F.row_number().over(w).alias("leg_no"),
        F.col("flight_id").alias("from_flight_id"),
        F.lead("flight_id").over(w).alias("to_flight_id"),
        "arrival_city",
        F.lead("departure_city").over(w).alias("next_city"),
        "actual_arrival",
        F.lead("actual_departure").over(w).alias("next_departure"),
    )
    judged = seq.where(
        F.col("to_flight_id").isNotNull()
        & (F.col("arrival_city") == F.col("next_city"))
        & F.col("actual_arrival").isNotNull()
        & F.col("next_departure").isNotNull()
    ).withColumn("slack_minutes", whole_minutes_between("next_departure", "actual_arrival"))
    return judged.where(F.col("slack_minutes") < min_connection_minutes).select(
        "ticket_no", F.col("leg_no").cast("int"), "from_flight_id", "to_flight_id", "slack_minutes"
    )


# Reference SQL (DuckDB dialect) for the reports above.
_ORDERED = """
legs AS (SELECT DISTINCT ticket_no, flight_id FROM ticket_flights),
flights AS (SELECT DISTINCT ON (flight_id) * FROM flights_v),
o AS (SELECT l.ticket_no, f.*, row_number() OVER (PARTITION BY l.ticket_no ORDER BY f.scheduled_departure, f.flight_id) AS rn,
             count(*) OVER (PARTITION BY l.ticket_no) AS n
      FROM legs l JOIN flights f USING (flight_id))
"""

TICKET_ITINERARIES_SQL = f"""
WITH {_ORDERED}
SELECT a.ticket_no, a.n::BIGINT AS legs, a.departure_city AS origin, b.arrival_city AS destination,
       timezone('UTC', a.scheduled_departure) AS first_departure, timezone('UTC', b.scheduled_arrival) AS last_arrival,
       coalesce(a.n > 1 AND a.departure_city = b.arrival_city, false) AS round_trip
FROM o a JOIN o b ON a.ticket_no = b.ticket_no AND a.rn = 1 AND b.rn = b.n
"""

CONNECTION_TIMES_SQL = f"""
WITH {_ORDERED}
SELECT a.ticket_no, a.rn::INT AS leg_no, a.flight_id AS from_flight_id, b.flight_id AS to_flight_id,
       CAST(floor((epoch_us(b.scheduled_departure) - epoch_us(a.scheduled_arrival)) / 60000000.0) AS BIGINT) AS layover_minutes,
       coalesce(a.arrival_city = b.departure_city, false) AS same_city
FROM o a JOIN o b ON a.ticket_no = b.ticket_no AND b.rn = a.rn + 1
"""

PASSENGER_TRIPS_SQL = """
WITH legs AS (SELECT DISTINCT ticket_no, flight_id FROM ticket_flights),
f AS (SELECT DISTINCT ON (flight_id) * FROM flights_v),
t AS (SELECT DISTINCT ON (ticket_no) * FROM tickets),
r AS (SELECT t.passenger_id, l.ticket_no, f.flight_id, f.departure_city, f.arrival_city, f.scheduled_departure, f.scheduled_arrival
      FROM legs l JOIN f USING (flight_id) JOIN t USING (ticket_no) WHERE t.passenger_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(scheduled_arrival) OVER w IS NULL
                       OR epoch_us(scheduled_departure) - epoch_us(lag(scheduled_arrival) OVER w) > 48 * 3600000000 THEN 1 ELSE 0 END AS new_trip
      FROM r WINDOW w AS (PARTITION BY passenger_id ORDER BY scheduled_departure, flight_id, ticket_no)),
n AS (SELECT *, CAST(sum(new_trip) OVER (PARTITION BY passenger_id ORDER BY scheduled_departure, flight_id, ticket_no
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INT) AS trip_no FROM g)
SELECT passenger_id, trip_no, count(*)::BIGINT AS legs,
       arg_min(departure_city, (scheduled_departure, flight_id, ticket_no)) AS origin,
       arg_max(arrival_city, (scheduled_departure, flight_id, ticket_no)) AS destination,
       timezone('UTC', min(scheduled_departure)) AS first_departure,
       timezone('UTC', arg_max(scheduled_arrival, (scheduled_departure, flight_id, ticket_no))) AS last_arrival
FROM n GROUP BY 1, 2
"""

MISCONNECTED_PASSENGERS_SQL = """
WITH legs AS (SELECT DISTINCT ticket_no, flight_id FROM ticket_flights),
flights AS (SELECT DISTINCT ON (flight_id) * FROM flights_v),
o AS (SELECT l.ticket_no, f.*, row_number() OVER (PARTITION BY l.ticket_no ORDER BY f.scheduled_departure, f.flight_id) AS rn
      FROM legs l JOIN flights f USING (flight_id)),
p AS (SELECT a.ticket_no, a.rn::INT AS leg_no, a.flight_id AS from_flight_id, b.flight_id AS to_flight_id,
             CAST(floor((epoch_us(b.actual_departure) - epoch_us(a.actual_arrival)) / 60000000.0) AS BIGINT) AS slack_minutes
      FROM o a JOIN o b ON a.ticket_no = b.ticket_no AND b.rn = a.rn + 1
      WHERE a.arrival_city = b.departure_city AND a.actual_arrival IS NOT NULL AND b.actual_departure IS NOT NULL)
SELECT * FROM p WHERE slack_minutes < 30
"""
