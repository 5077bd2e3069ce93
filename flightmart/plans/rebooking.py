"""New flights for the passengers of cancelled ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.functions.utc import whole_minutes_between
from flightmart.operators.joins import dimension
from flightmart.operators.numbering import numbered
from flightmart.operators.relations import distinct_flights, distinct_legs, not_cancelled
from flightmart.sources.tables import TableSource, read_table

#: Seats of one fare class between two cities are given out on their own.
MARKET = ("departure_city", "arrival_city", "fare_conditions")


def free_seats(flights: DataFrame, legs: DataFrame, seats: DataFrame) -> DataFrame:
    """``flights`` by fare class, with the number of seats not sold, where there are any."""
    capacity = seats.distinct().groupBy("aircraft_code", "fare_conditions").agg(F.count(F.lit(1)).alias("seats"))
    sold = legs.groupBy("flight_id", "fare_conditions").agg(F.count(F.lit(1)).alias("sold"))
    offered = flights.join(dimension(capacity), "aircraft_code").join(sold, ["flight_id", "fare_conditions"], "left")
    return offered.withColumn("free", F.col("seats") - F.coalesce("sold", F.lit(0))).where("free > 0").drop("seats", "sold")


def seat_allocation(waiting: DataFrame, offered: DataFrame) -> DataFrame:
    """(flight_id, fare_conditions, place, new_flight_id, new_departure): a seat for each waiting leg that gets one.

    ``waiting`` has the number of ``legs`` of each cancelled flight and class, ``offered`` the ``free`` seats of the
    others; both have the columns of ``MARKET``, ``flight_id`` and ``scheduled_departure``.  Legs are served in order of
    departure, each by the first later flight with a seat left.

    The free seats of a market are numbered in order of departure, and so are its waiting legs.  A leg takes the seat
    after that of the leg before, or the first that leaves late enough.  So its seat's number is its own number plus the
    largest lead that a leg up to it needed, a running maximum, and whole flights are placed at once.
    """
    columns = [*MARKET, "flight_id", "scheduled_departure"]
    both = waiting.select(*columns, "legs", F.lit(0).alias("free")).unionByName(offered.select(*columns, F.lit(0).alias("legs"), "free"))
    market = Window.partitionBy(*MARKET)
    until = market.orderBy("scheduled_departure", "flight_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = both.withColumns(
        {
            "legs_before": F.sum("legs").over(until) - F.col("legs"),
            "seats_before": F.sum("free").over(until) - F.col("free"),
            # seats of flights that leave at the same time are too early as well
            "too_early": F.sum("free").over(market.orderBy("scheduled_departure")),
        }
    )
    lead = F.max(F.when(F.col("legs") > 0, F.col("too_early") - F.col("legs_before"))).over(until)
    both = both.withColumn("first", F.when(F.col("legs") > 0, F.col("legs_before") + lead).otherwise(F.col("seats_before")))

    # both kinds of flights now are ranges of seat numbers; every stretch between two bounds has at most one of each
    own = F.struct("flight_id", "scheduled_departure", "first", (F.col("first") + F.col("legs") + F.col("free")).alias("end"))
    by_seat = market.orderBy("first")
    stretches = both.select(
        *MARKET,
        "first",
        F.last(F.when(F.col("legs") > 0, own), ignorenulls=True).over(by_seat).alias("old"),
        F.last(F.when(F.col("free") > 0, own), ignorenulls=True).over(by_seat).alias("new"),
        F.lead("first").over(by_seat).alias("next"),
    ).withColumn("end", F.least("next", "old.end", "new.end"))
    taken = stretches.where("old IS NOT NULL AND new IS NOT NULL AND end > first")
    return taken.select(
        F.col("old.flight_id").alias("flight_id"),
        "fare_conditions",
        F.explode(F.sequence(F.col("first") - F.col("old.first"), F.col("end") - F.col("old.first") - 1)).alias("place"),
        F.col("new.flight_id").alias("new_flight_id"),
        F.col("new.scheduled_departure").alias("new_departure"),
    )


def cancelled_leg_rebooking(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """(ticket_no, flight_id, fare_conditions, new_flight_id, wait_minutes) for every leg on a cancelled flight.

    The new flight is the first later one between the same cities that has a seat left in the leg's class when all legs
    before it, by departure, flight and ticket, have theirs.  Without one, the last two columns are null.
    """
    flights = distinct_flights(read_table(spark, source, "flights_v")).select(
        "flight_id", "departure_city", "arrival_city", "scheduled_departure", "aircraft_code", "status"
    )
    legs = distinct_legs(read_table(spark, source, "ticket_flights")).select("ticket_no", "flight_id", "fare_conditions")
    cancelled = flights.where("status = 'Cancelled'").drop("status", "aircraft_code")
    stranded = numbered(legs.join(cancelled.select("flight_id"), "flight_id", "left_semi"), ["flight_id", "fare_conditions"], ["ticket_no"])
    waiting = stranded.groupBy("flight_id", "fare_conditions").agg(F.count(F.lit(1)).alias("legs")).join(cancelled, "flight_id")
    new_seats = seat_allocation(waiting, free_seats(flights.where(not_cancelled()), legs, read_table(spark, source, "seats")))
    rebooked = stranded.join(new_seats, ["flight_id", "fare_conditions", "place"], "left")
    rebooked = rebooked.join(cancelled.select("flight_id", "scheduled_departure"), "flight_id")
    wait = whole_minutes_between("new_departure", "scheduled_departure")
    return rebooked.select("ticket_no", "flight_id", "fare_conditions", "new_flight_id", wait.alias("wait_minutes"))
