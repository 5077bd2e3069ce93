"""Approximate aggregates with fixed-size summaries per group.

Distinct passengers per route use HyperLogLog++ sketches
(``approx_count_distinct``): each task builds a small sketch per group and
only sketches are shuffled, whatever the number of passengers.  Duration
quantiles use Spark's mergeable quantile summaries
(``percentile_approx``) with a rank error of 1/accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.durations import duration_minutes
from flightmart.operators.relations import distinct_flights, not_cancelled
from flightmart.sources.tables import TableSource, read_table


def approx_distinct_passengers_per_route(
    spark: SparkSession, source: "TableSource | str", relative_sd: float = 0.01
) -> DataFrame:
    """Estimated distinct passengers per city pair on flights not cancelled."""
    flights = distinct_flights(read_table(spark, source, "flights_v").where(not_cancelled())).select(
        "flight_id", "departure_city", "arrival_city"
    )
    legs = read_table(spark, source, "ticket_flights").select("ticket_no", "flight_id")
    tickets = read_table(spark, source, "tickets").where(F.col("passenger_id").isNotNull()).select("ticket_no", "passenger_id")
    routed = legs.join(flights, "flight_id").select("ticket_no", "departure_city", "arrival_city")
    return (
        routed.join(tickets, "ticket_no")
        .groupBy("departure_city", "arrival_city")
        .agg(F.approx_count_distinct("passenger_id", relative_sd).cast("double").alias("passengers_estimate"))
    )


def approx_duration_quantiles(spark: SparkSession, source: "TableSource | str", accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of actual flight minutes per origin city."""
    rows = read_table(spark, source, "flights_v").select(
        "departure_city", duration_minutes("actual_duration").alias("minutes")
    ).where(F.col("minutes").isNotNull())
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return rows.groupBy("departure_city").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "departure_city", "n", F.col("q")[0].cast("double").alias("p50_minutes"), F.col("q")[1].cast("double").alias("p90_minutes")
    )
