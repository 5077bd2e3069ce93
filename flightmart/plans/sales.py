"""Sales seen from the bookings: how early they come in, whether totals fit the fares, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.functions.utc import utc_date, utc_month_start
from flightmart.operators.relations import distinct_flights, distinct_legs, distinct_tickets, has_left
from flightmart.sources.tables import TableSource, read_table


def distinct_bookings(bookings: DataFrame) -> DataFrame:
    """One row per book_ref; repeated rows of a booking are copies."""
    return bookings.dropDuplicates(["book_ref"])


def booking_dates(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """(ticket_no, passenger_id, book_date) of every ticket whose booking exists."""
    tickets = distinct_tickets(read_table(spark, source, "tickets")).select("ticket_no", "book_ref", "passenger_id")
    bookings = distinct_bookings(read_table(spark, source, "bookings")).select("book_ref", "book_date")
    return tickets.join(bookings, "book_ref").select("ticket_no", "passenger_id", "book_date")


def booking_curves(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Per city pair and number of days before departure, the legs sold then and the share of all sold by then.

    Legs are counted per flight and day of booking before they meet their flights, and the running sums go over the
    few days of each city pair.
    """
    flights = read_table(spark, source, "flights_v").where(has_left())
    flights = distinct_flights(flights).select("flight_id", "departure_city", "arrival_city", utc_date("scheduled_departure").alias("day"))
    legs = distinct_legs(read_table(spark, source, "ticket_flights")).select("ticket_no", "flight_id")
    sold = legs.join(booking_dates(spark, source), "ticket_no").groupBy("flight_id", utc_date("book_date").alias("booked")).agg(F.count(F.lit(1)).alias("n"))
    days = sold.join(flights, "flight_id").groupBy("departure_city", "arrival_city", F.datediff("day", "booked").alias("days_before"))
    pair = Window.partitionBy("departure_city", "arrival_city")
    so_far = F.sum("legs").over(pair.orderBy(F.desc("days_before")))
    return days.agg(F.sum("n").alias("legs")).select(
        "*", so_far.alias("legs_so_far"), (so_far / F.sum("legs").over(pair)).alias("share_so_far")
    )


def booking_total_check(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Bookings whose recorded total differs from the fares of their legs, or where one of the two is missing."""
    fares = distinct_legs(read_table(spark, source, "ticket_flights")).groupBy("ticket_no")
    fares = fares.agg(F.sum("amount").alias("fare"), F.count_if(F.col("amount").isNull()).alias("unpriced"))
    tickets = distinct_tickets(read_table(spark, source, "tickets")).select("ticket_no", "book_ref")
    booked = tickets.join(fares, "ticket_no", "left").groupBy("book_ref")
    booked = booked.agg(F.sum("fare").cast("decimal(20,2)").alias("fare_total"), F.coalesce(F.sum("unpriced"), F.lit(0)).alias("unpriced"))
    recorded = distinct_bookings(read_table(spark, source, "bookings")).select("book_ref", F.col("total_amount").alias("recorded_total"))
    checked = recorded.join(booked, "book_ref", "full").where(~F.coalesce(F.col("recorded_total") == F.col("fare_total"), F.lit(False)))
    difference = (F.col("recorded_total") - F.col("fare_total")).cast("decimal(20,2)")
    return checked.select("book_ref", "recorded_total", "fare_total", difference.alias("difference"), F.coalesce("unpriced", F.lit(0)).alias("unpriced_legs"))


def passenger_retention(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Per month of first booking and number of months later, how many of these passengers book again."""
    active = booking_dates(spark, source).where("passenger_id IS NOT NULL")
    active = active.select("passenger_id", utc_month_start("book_date").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("passenger_id"))  # over one row per month
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    counts = active.withColumn("cohort_month", first).groupBy("cohort_month", later).agg(F.count(F.lit(1)).alias("passengers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("passengers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("passengers") / F.col("cohort_size"))


# Reference SQL (DuckDB dialect)
_BOOKED = """
WITH b AS (SELECT DISTINCT ON (book_ref) * FROM bookings), t AS (SELECT DISTINCT ON (ticket_no) * FROM tickets),
l AS (SELECT DISTINCT ON (ticket_no, flight_id) * FROM ticket_flights), f AS (SELECT DISTINCT ON (flight_id) * FROM flights_v)
"""
BOOKING_CURVES_SQL = f"""{_BOOKED},
d AS (SELECT departure_city, arrival_city,
             CAST(timezone('UTC', scheduled_departure) AS DATE) - CAST(timezone('UTC', book_date) AS DATE) AS days_before, count(*) AS legs
      FROM l JOIN t USING (ticket_no) JOIN b USING (book_ref) JOIN f USING (flight_id) WHERE status IN ('Departed', 'Arrived') GROUP BY ALL)
SELECT *, CAST(sum(legs) OVER so_far AS BIGINT), sum(legs) OVER so_far / sum(legs) OVER (PARTITION BY departure_city, arrival_city)
FROM d WINDOW so_far AS (PARTITION BY departure_city, arrival_city ORDER BY days_before DESC)
"""
BOOKING_TOTAL_CHECK_SQL = f"""{_BOOKED},
s AS (SELECT t.book_ref, CAST(sum(amount) AS DECIMAL(20,2)) AS fare_total, count(*) FILTER (l.ticket_no IS NOT NULL AND amount IS NULL) AS unpriced
      FROM t LEFT JOIN l USING (ticket_no) GROUP BY ALL)
SELECT book_ref, total_amount, fare_total, CAST(total_amount - fare_total AS DECIMAL(20,2)), coalesce(unpriced, 0)
FROM b FULL JOIN s USING (book_ref) WHERE coalesce(total_amount <> fare_total, true)
"""
PASSENGER_RETENTION_SQL = f"""{_BOOKED},
a AS (SELECT DISTINCT passenger_id, date_trunc('month', timezone('UTC', book_date)) AS month FROM t JOIN b USING (book_ref) WHERE passenger_id IS NOT NULL),
c AS (SELECT passenger_id, min(month) AS cohort FROM a GROUP BY 1), z AS (SELECT cohort, count(*) AS size FROM c GROUP BY 1)
SELECT CAST(cohort AS DATE), CAST(datediff('month', cohort, month) AS INT), count(*), any_value(size), count(*) / any_value(size)
FROM a JOIN c USING (passenger_id) JOIN z USING (cohort) GROUP BY cohort, month
"""
