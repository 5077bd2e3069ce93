"""Revenue, capacity and load reports over distinct legs and flights.

Legs are reduced to per-flight (or per flight and class) counts and sums
before they meet the flights relation, so the join carries one row per
flight instead of one per leg; the seat maps are a fixed-size dimension
and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.utc import utc_month_start
from flightmart.operators.relations import distinct_flights, distinct_legs, not_cancelled
from flightmart.operators.joins import dimension
from flightmart.sources.tables import TableSource, read_table


def flight_revenue(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Legs sold, business legs and fare revenue per flight id of ticket_flights."""
    legs = distinct_legs(read_table(spark, source, "ticket_flights"))
    return legs.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(F.col("fare_conditions") == "Business").alias("business_legs"),
        F.sum("amount").cast("decimal(20,2)").alias("revenue"),
    )


def route_revenue(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Flights, legs and fare revenue per city pair, flights not cancelled."""
    flights = distinct_flights(read_table(spark, source, "flights_v").where(not_cancelled()))
    per_flight = distinct_legs(read_table(spark, source, "ticket_flights")).groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("legs"), F.sum("amount").alias("revenue")
    )
    return (
        flights.select("flight_id", "departure_city", "arrival_city")
        .join(per_flight, "flight_id", "left")
        .groupBy("departure_city", "arrival_city")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.coalesce(F.sum("legs"), F.lit(0)).cast("long").alias("legs"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        )
    )


def revenue_rollup(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Revenue by origin city, month and fare class with subtotals per (city, month), per city and overall."""
    flights = distinct_flights(read_table(spark, source, "flights_v").where(not_cancelled())).select(
        "flight_id", "departure_city", utc_month_start("scheduled_departure").alias("month")
    )
    per_class = distinct_legs(read_table(spark, source, "ticket_flights")).groupBy("flight_id", "fare_conditions").agg(
        F.count(F.lit(1)).alias("legs"), F.sum("amount").alias("revenue")
    )
    joined = per_class.join(flights, "flight_id")
    rolled = joined.rollup("departure_city", "month", "fare_conditions").agg(
        F.grouping_id().alias("gid"),
        F.sum("legs").cast("long").alias("legs"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    return rolled.select(level.cast("int").alias("level"), "departure_city", "month", "fare_conditions", "legs", "revenue")


def _seat_counts(spark: SparkSession, source) -> DataFrame:
    seats = read_table(spark, source, "seats")
    return seats.groupBy("aircraft_code", "fare_conditions").agg(F.count_distinct("seat_no").alias("seats"))


def seat_capacity(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Seats per aircraft type by fare class, also types without a seat map."""
    seats = read_table(spark, source, "seats")
    per_type = seats.groupBy("aircraft_code").agg(
        F.count_distinct(F.when(F.col("fare_conditions") == "Business", F.col("seat_no"))).alias("business"),
        F.count_distinct(F.when(F.col("fare_conditions") == "Comfort", F.col("seat_no"))).alias("comfort"),
        F.count_distinct(F.when(F.col("fare_conditions") == "Economy", F.col("seat_no"))).alias("economy"),
        F.count_distinct("seat_no").alias("total_seats"),
    )
    aircrafts = read_table(spark, source, "aircrafts").select("aircraft_code", "model")
    return aircrafts.join(per_type, "aircraft_code", "left").select(
        "aircraft_code",
        "model",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("business", "comfort", "economy", "total_seats")],
    )


def flight_load_factor(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Seats sold against seats available for every flight."""
    flights = distinct_flights(read_table(spark, source, "flights_v")).select("flight_id", "status", "aircraft_code")
    seats = dimension(
        read_table(spark, source, "seats").groupBy("aircraft_code").agg(F.count_distinct("seat_no").alias("seats"))
    )
    booked = distinct_legs(read_table(spark, source, "ticket_flights")).groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("booked")
    )
    j = flights.join(seats, "aircraft_code", "left").join(booked, "flight_id", "left")
    seats_c = F.coalesce("seats", F.lit(0)).cast("long")
    booked_c = F.coalesce("booked", F.lit(0)).cast("long")
    return j.select(
        "flight_id",
        "status",
        seats_c.alias("seats"),
        booked_c.alias("booked"),
        F.when(seats_c > 0, booked_c / seats_c).alias("load_factor"),
    )


def overbooked_flights(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Flights and fare classes with more legs sold than the aircraft has seats of that class."""
    flights = distinct_flights(read_table(spark, source, "flights_v")).select("flight_id", "aircraft_code")
    booked = distinct_legs(read_table(spark, source, "ticket_flights")).groupBy("flight_id", "fare_conditions").agg(
        F.count(F.lit(1)).alias("booked")
    )
    seats = dimension(_seat_counts(spark, source))
    return (
        booked.join(flights, "flight_id")
        .join(seats, ["aircraft_code", "fare_conditions"], "left")
        .select("flight_id", "fare_conditions", "booked", F.coalesce("seats", F.lit(0)).cast("long").alias("seats"))
        .where(F.col("booked") > F.col("seats"))
    )


def booking_fare_classes(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Per booking and fare class: distinct legs, revenue, and their shares of the booking's legs and revenue.

    Booking totals come from an aggregate joined back on book_ref (not a
    window), so a very large booking is summed in parallel.
    """
    legs = distinct_legs(read_table(spark, source, "ticket_flights"))
    bookings = read_table(spark, source, "tickets").select("ticket_no", "book_ref").distinct()
    per_ticket = legs.groupBy("ticket_no", "fare_conditions").agg(
        F.count(F.lit(1)).alias("legs"), F.sum("amount").alias("revenue")
    )
    per_class = (
        per_ticket.join(bookings, "ticket_no")
        .groupBy("book_ref", "fare_conditions")
        .agg(F.sum("legs").cast("long").alias("legs"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    )
    totals = per_class.groupBy("book_ref").agg(F.sum("legs").alias("all_legs"), F.sum("revenue").alias("all_revenue"))
    return per_class.join(totals, "book_ref").select(
        "book_ref",
        "fare_conditions",
        "legs",
        "revenue",
        (F.col("legs") / F.col("all_legs")).alias("leg_share"),
        F.when(F.col("all_revenue") != 0, (F.col("revenue") / F.col("all_revenue")).cast("double")).alias("revenue_share"),
    )


def route_load_by_month(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Seats offered and seats sold per city pair and UTC month of scheduled departure, flights not cancelled.

    seats_offered sums each flight's seat count (distinct seats of its
    aircraft type); seats_sold counts distinct legs on those flights.
    """
    flights = distinct_flights(read_table(spark, source, "flights_v").where(not_cancelled())).select(
        "flight_id", "departure_city", "arrival_city", "aircraft_code", utc_month_start("scheduled_departure").alias("month")
    )
    seats = dimension(
        read_table(spark, source, "seats").groupBy("aircraft_code").agg(F.count_distinct("seat_no").alias("seats"))
    )
    sold = distinct_legs(read_table(spark, source, "ticket_flights")).groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("sold")
    )
    per_flight = flights.join(seats, "aircraft_code", "left").join(sold, "flight_id", "left")
    agg = per_flight.groupBy("departure_city", "arrival_city", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.coalesce(F.sum("seats"), F.lit(0)).cast("long").alias("seats_offered"),
        F.coalesce(F.sum("sold"), F.lit(0)).cast("long").alias("seats_sold"),
    )
    return agg.withColumn(
        "load_factor", F.when(F.col("seats_offered") > 0, F.col("seats_sold") / F.col("seats_offered"))
    )


def route_fare_levels(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Fare levels per city pair and fare class on flights not cancelled: legs, lowest, highest and mean fare, distinct fares.

    Legs are reduced per (flight, class) before they meet the flights, so a
    hot flight is summed in parallel; the fare range and the distinct fares
    need the fares themselves, which are grouped by (flight, class, fare)
    first.
    """
    flights = distinct_flights(read_table(spark, source, "flights_v").where(not_cancelled())).select(
        "flight_id", "departure_city", "arrival_city"
    )
    fares = (
        distinct_legs(read_table(spark, source, "ticket_flights"))
        .where(F.col("amount").isNotNull())
        .groupBy("flight_id", "fare_conditions", "amount")
        .agg(F.count(F.lit(1)).alias("legs"))
    )
    levels = (
        fares.join(flights, "flight_id")
        .groupBy("departure_city", "arrival_city", "fare_conditions")
        .agg(
            F.sum("legs").cast("long").alias("legs"),
            F.min("amount").alias("min_fare"),
            F.max("amount").alias("max_fare"),
            F.sum((F.col("amount") * 100).cast("long") * F.col("legs")).alias("cents"),
            F.count_distinct("amount").alias("distinct_fares"),
        )
    )
    # Mean in whole cents, rounded half up, in exact integer arithmetic.
    twice = F.col("cents") * 2 + F.col("legs")
    exact = (twice - F.pmod(twice, F.col("legs") * 2)).cast("decimal(38,0)")
    mean_cents = (exact / (F.col("legs") * 2).cast("decimal(38,0)")).cast("decimal(38,0)")
    return levels.select(
        "departure_city",
        "arrival_city",
        "fare_conditions",
        "legs",
        "min_fare",
        "max_fare",
        (mean_cents / F.lit(100)).cast("decimal(16,2)").alias("mean_fare"),
        "distinct_fares",
    )


# Reference SQL (DuckDB dialect) for the reports above.
_DISTINCT = """
legs AS (SELECT DISTINCT ON (ticket_no, flight_id) * FROM ticket_flights),
flights AS (SELECT DISTINCT ON (flight_id) * FROM flights_v)
"""

FLIGHT_REVENUE_SQL = f"""
WITH {_DISTINCT}
SELECT flight_id, count(*)::BIGINT AS legs, count(*) FILTER (WHERE fare_conditions = 'Business')::BIGINT AS business_legs,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue FROM legs GROUP BY flight_id
"""

ROUTE_REVENUE_SQL = f"""
WITH {_DISTINCT},
pf AS (SELECT flight_id, count(*) AS legs, sum(amount) AS revenue FROM legs GROUP BY flight_id)
SELECT departure_city, arrival_city, count(*)::BIGINT AS flights, coalesce(sum(pf.legs), 0)::BIGINT AS legs,
       CAST(sum(pf.revenue) AS DECIMAL(20,2)) AS revenue
FROM flights LEFT JOIN pf USING (flight_id) WHERE status <> 'Cancelled' GROUP BY 1, 2
"""

REVENUE_ROLLUP_SQL = f"""
WITH {_DISTINCT},
j AS (SELECT f.departure_city, CAST(date_trunc('month', timezone('UTC', f.scheduled_departure)) AS DATE) AS month,
             l.fare_conditions, l.amount
      FROM legs l JOIN flights f USING (flight_id) WHERE f.status <> 'Cancelled')
SELECT CAST(CASE grouping(departure_city, month, fare_conditions) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INT) AS level,
       departure_city, month, fare_conditions, count(*)::BIGINT AS legs, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM j GROUP BY ROLLUP (departure_city, month, fare_conditions)
"""

SEAT_CAPACITY_SQL = """
SELECT a.aircraft_code, a.model,
  count(DISTINCT s.seat_no) FILTER (WHERE s.fare_conditions = 'Business')::BIGINT AS business,
  count(DISTINCT s.seat_no) FILTER (WHERE s.fare_conditions = 'Comfort')::BIGINT AS comfort,
  count(DISTINCT s.seat_no) FILTER (WHERE s.fare_conditions = 'Economy')::BIGINT AS economy,
  count(DISTINCT s.seat_no)::BIGINT AS total_seats
FROM aircrafts a LEFT JOIN seats s USING (aircraft_code) GROUP BY a.aircraft_code, a.model
"""

FLIGHT_LOAD_FACTOR_SQL = f"""
WITH {_DISTINCT},
s AS (SELECT aircraft_code, count(DISTINCT seat_no) AS seats FROM seats GROUP BY 1),
b AS (SELECT flight_id, count(*) AS booked FROM legs GROUP BY 1)
SELECT f.flight_id, f.status, coalesce(s.seats, 0)::BIGINT AS seats, coalesce(b.booked, 0)::BIGINT AS booked,
       CASE WHEN coalesce(s.seats, 0) > 0 THEN coalesce(b.booked, 0)::DOUBLE / s.seats END AS load_factor
FROM flights f LEFT JOIN s USING (aircraft_code) LEFT JOIN b USING (flight_id)
"""

OVERBOOKED_FLIGHTS_SQL = f"""
WITH {_DISTINCT},
s AS (SELECT aircraft_code, fare_conditions, count(DISTINCT seat_no) AS seats FROM seats GROUP BY 1, 2),
b AS (SELECT l.flight_id, f.aircraft_code, l.fare_conditions, count(*) AS booked
      FROM legs l JOIN flights f USING (flight_id) GROUP BY 1, 2, 3)
SELECT b.flight_id, b.fare_conditions, b.booked::BIGINT AS booked, coalesce(s.seats, 0)::BIGINT AS seats
FROM b LEFT JOIN s USING (aircraft_code, fare_conditions) WHERE b.booked > coalesce(s.seats, 0)
"""

BOOKING_FARE_CLASSES_SQL = """
WITH legs AS (SELECT DISTINCT ON (ticket_no, flight_id) * FROM ticket_flights),
b AS (SELECT DISTINCT ticket_no, book_ref FROM tickets),
c AS (SELECT b.book_ref, l.fare_conditions, count(*)::BIGINT AS legs, CAST(sum(l.amount) AS DECIMAL(20,2)) AS revenue
      FROM legs l JOIN b USING (ticket_no) GROUP BY 1, 2)
SELECT book_ref, fare_conditions, legs, revenue,
       legs / sum(legs) OVER (PARTITION BY book_ref) AS leg_share,
       CASE WHEN sum(revenue) OVER (PARTITION BY book_ref) <> 0
            THEN CAST(revenue / sum(revenue) OVER (PARTITION BY book_ref) AS DOUBLE) END AS revenue_share
FROM c
"""

ROUTE_LOAD_BY_MONTH_SQL = """
WITH f AS (SELECT DISTINCT ON (flight_id) * FROM flights_v WHERE status <> 'Cancelled'),
s AS (SELECT aircraft_code, count(DISTINCT seat_no) AS seats FROM seats GROUP BY 1),
l AS (SELECT flight_id, count(*) AS sold FROM (SELECT DISTINCT ticket_no, flight_id FROM ticket_flights) GROUP BY 1),
p AS (SELECT f.departure_city, f.arrival_city, CAST(date_trunc('month', timezone('UTC', f.scheduled_departure)) AS DATE) AS month,
             s.seats, l.sold
      FROM f LEFT JOIN s USING (aircraft_code) LEFT JOIN l USING (flight_id))
SELECT departure_city, arrival_city, month, count(*)::BIGINT AS flights, coalesce(sum(seats), 0)::BIGINT AS seats_offered,
       coalesce(sum(sold), 0)::BIGINT AS seats_sold,
       CASE WHEN coalesce(sum(seats), 0) > 0 THEN coalesce(sum(sold), 0)::DOUBLE / sum(seats) END AS load_factor
FROM p GROUP BY 1, 2, 3
"""

ROUTE_FARE_LEVELS_SQL = """
WITH f AS (SELECT DISTINCT ON (flight_id) * FROM flights_v WHERE status <> 'Cancelled'),
l AS (SELECT DISTINCT ON (ticket_no, flight_id) * FROM ticket_flights WHERE amount IS NOT NULL)
SELECT f.departure_city, f.arrival_city, l.fare_conditions, count(*)::BIGINT AS legs,
       min(l.amount) AS min_fare, max(l.amount) AS max_fare,
       CAST(((2 * CAST(sum(l.amount * 100) AS BIGINT) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(16,2)) AS mean_fare,
       count(DISTINCT l.amount)::BIGINT AS distinct_fares
FROM l JOIN f USING (flight_id) GROUP BY 1, 2, 3
"""
