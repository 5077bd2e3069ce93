"""Searches of the timetable: how soon a traveller can be anywhere."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.utc import instant
from flightmart.operators.joins import dimension
from flightmart.operators.relations import not_cancelled
from flightmart.session import cut_lineage
from flightmart.sources.tables import TableSource, read_table


def earliest_arrivals(
    spark: SparkSession,
    source: "TableSource | str",
    origin: str = "Москва",
    start: dt.datetime = instant(dt.date(2016, 9, 13)),
    min_connection: dt.timedelta = dt.timedelta(minutes=30),
) -> DataFrame:
    """(city, arrival, flights): the earliest arrival in every city that scheduled flights from ``origin`` lead to.

    The first flight leaves at ``start`` or later, each further one at least ``min_connection`` after the one before has
    arrived in its city.  ``flights`` is the smallest number of flights that gets there at that time.

    Every round adds one flight to the journeys that have just become faster, until none does.  An earlier arrival keeps
    all later connections open, so one time per city is all that a round needs of the one before.
    """
    flights = read_table(spark, source, "flights_v").where(not_cancelled() & (F.col("scheduled_departure") >= F.lit(start)))
    hops = flights.where(F.col("arrival_city") != origin).groupBy("departure_city", "arrival_city", "scheduled_departure")
    hops = cut_lineage(hops.agg(F.min("scheduled_arrival").alias("arrival")))
    ready = spark.range(1).select(F.lit(origin).alias("departure_city"), F.lit(start).alias("ready"))
    found: list[DataFrame] = []
    while True:
        onward = hops.join(dimension(ready), "departure_city").where("scheduled_departure >= ready")
        offers = onward.groupBy(F.col("arrival_city").alias("city")).agg(F.min("arrival").alias("arrival"))
        if found:
            known = reduce(DataFrame.unionByName, found).groupBy("city").agg(F.min("arrival").alias("known"))
            offers = offers.join(known, "city", "left").where("known IS NULL OR arrival < known").drop("known")
        faster = cut_lineage(offers.withColumn("flights", F.lit(len(found) + 1)))
        if found and faster.isEmpty():
            break
        found.append(faster)
        ready = faster.select(F.col("city").alias("departure_city"), (F.col("arrival") + F.lit(min_connection)).alias("ready"))
    best = reduce(DataFrame.unionByName, found).groupBy("city").agg(F.min(F.struct("arrival", "flights")).alias("best"))
    return best.select("city", "best.arrival", "best.flights")
