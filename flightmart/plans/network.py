"""Questions and reports about cities, airports and the route network."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.utc import day_range, partition_days
from flightmart.operators import graph
from flightmart.operators.ranking import at_extreme
from flightmart.operators.relations import has_left
from flightmart.operators.joins import dimension
from flightmart.sources.tables import TableSource, read_table


def multi_airport_cities(spark: SparkSession, source: "TableSource | str", more_than: int = 1) -> DataFrame:
    """Cities (compared byte-wise) with more than ``more_than`` airports."""
    airports = read_table(spark, source, "airports").where(F.col("city").isNotNull())
    return airports.groupBy("city").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > more_than).select("city")


def destination_counts_frame(routes: DataFrame) -> DataFrame:
    return routes.groupBy("departure_city").agg(
        F.count_distinct("arrival_city").alias("destinations"), F.count_distinct("flight_no").alias("flight_numbers")
    )


def destination_counts(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Distinct direct destinations and flight numbers per origin city in routes."""
    return destination_counts_frame(read_table(spark, source, "routes"))


def least_connected_cities(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Origin cities tied for the fewest distinct direct destinations."""
    counts = destination_counts_frame(read_table(spark, source, "routes"))
    return at_extreme(counts, "destinations", largest=False).select(F.col("departure_city").alias("city"))


def _airport_cities(spark: SparkSession, source) -> DataFrame:
    return read_table(spark, source, "airports").where(F.col("city").isNotNull()).select("city").distinct()


def no_direct_flight(spark: SparkSession, source: "TableSource | str", origin: str = "Москва") -> DataFrame:
    """Airport cities that no flight from ``origin`` reaches directly (any status counts as a connection)."""
    cities = _airport_cities(spark, source).where(F.col("city") != origin)
    # Distinct destinations first: map-side aggregation shrinks the flights
    # to one row per city before the anti-join shuffles them.
    reached = (
        read_table(spark, source, "flights_v")
        .where(F.col("departure_city") == origin)
        .select(F.col("arrival_city").alias("city"))
        .distinct()
    )
    return cities.join(reached, "city", "left_anti")


def missing_direct_pairs(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """For every airport city, the other airport cities no flight from it reaches directly.

    Candidates are drawn from the airports dimension, a fixed-size
    relation; its city list is attached to each origin as one array
    (a bounded scalar subquery) and exploded, then the flown pairs are
    removed with an anti-join.
    """
    cities = _airport_cities(spark, source)
    all_cities = cities.agg(F.array_sort(F.collect_list("city"))).scalar()
    pairs = cities.select(F.col("city").alias("origin"), F.explode(all_cities).alias("city")).where(
        F.col("origin") != F.col("city")
    )
    flown = (
        read_table(spark, source, "flights_v")
        .select(F.col("departure_city").alias("origin"), F.col("arrival_city").alias("city"))
        .distinct()
    )
    return pairs.join(flown, ["origin", "city"], "left_anti")


def destinations_on_day(
    spark: SparkSession,
    source: "TableSource | str",
    origin: str = "Санкт-Петербург",
    day: dt.date = dt.date(2016, 9, 13),
) -> DataFrame:
    """Distinct destinations of flights that actually left ``origin`` on one UTC day."""
    flights = read_table(spark, source, "flights_v")
    prune = partition_days(flights.columns, day, day)
    return (
        flights.where(prune & has_left() & (F.col("departure_city") == origin) & day_range("actual_departure", day))
        .where(F.col("arrival_city").isNotNull())
        .select(F.col("arrival_city").alias("city"))
        .distinct()
    )


def route_distances(spark: SparkSession, source: "TableSource | str", radius_km: float = 6371.0) -> DataFrame:
    """Great-circle distance of every airport pair served in routes."""
    routes = read_table(spark, source, "routes").select("departure_airport", "arrival_airport").distinct()
    airports = dimension(read_table(spark, source, "airports").select("airport_code", "latitude", "longitude"))
    a = airports.select(F.col("airport_code").alias("departure_airport"), F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1"))
    b = airports.select(F.col("airport_code").alias("arrival_airport"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"))
    j = routes.join(a, "departure_airport").join(b, "arrival_airport")
    dlat = F.radians(F.col("lat2") - F.col("lat1"))
    dlon = F.radians(F.col("lon2") - F.col("lon1"))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians("lat1")) * F.cos(F.radians("lat2")) * F.pow(F.sin(dlon / 2), 2)
    return j.select("departure_airport", "arrival_airport", (F.lit(2 * radius_km) * F.asin(F.sqrt(h))).alias("distance_km"))


def two_hop_connections(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """City pairs with no direct route that one change connects, with the number of transfer cities.

    Paths are the edge list joined to itself on the transfer city, so a
    hub contributes (in-degree x out-degree) paths before they are counted
    per pair.  The edges come from the timetable (distinct city pairs of
    routes), whose size does not grow with bookings or flights.
    """
    edges = graph.city_edges(read_table(spark, source, "routes"))
    first = edges.select(F.col("src").alias("origin"), F.col("dst").alias("via"))
    second = edges.select(F.col("src").alias("via"), F.col("dst").alias("destination"))
    paths = first.join(second, "via").where(F.col("origin") != F.col("destination"))
    direct = edges.select(F.col("src").alias("origin"), F.col("dst").alias("destination"))
    return (
        paths.join(direct, ["origin", "destination"], "left_anti")
        .groupBy("origin", "destination")
        .agg(F.count(F.lit(1)).alias("via_cities"))
    )


def route_hops(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Fewest flights between every reachable ordered pair of cities."""
    edges = graph.city_edges(read_table(spark, source, "routes"))
    hops = graph.shortest_hops(edges)
    return hops.select(F.col("src").alias("origin"), F.col("dst").alias("destination"), F.col("hops").cast("int"))


def connected_city_groups(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Groups of cities connected by routes in either direction, named by their smallest city."""
    edges = graph.city_edges(read_table(spark, source, "routes"))
    comp = graph.connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("city"), F.col("component").alias("group_id"), "group_size"
    )


def city_hub_rank(spark: SparkSession, source: "TableSource | str", damping: float = 0.85) -> DataFrame:
    """Hub score of each city: the stationary random-walk rank over direct routes."""
    edges = graph.city_edges(read_table(spark, source, "routes"))
    return graph.page_rank(edges, damping=damping).select(F.col("node").alias("city"), "rank")


# Reference SQL (DuckDB dialect) for the questions above.
MULTI_AIRPORT_CITIES_SQL = """
SELECT city FROM airports WHERE city IS NOT NULL GROUP BY city HAVING count(*) > 1
"""

DESTINATION_COUNTS_SQL = """
SELECT departure_city, count(DISTINCT arrival_city)::BIGINT AS destinations, count(DISTINCT flight_no)::BIGINT AS flight_numbers
FROM routes GROUP BY departure_city
"""

LEAST_CONNECTED_CITIES_SQL = f"""
WITH d AS ({DESTINATION_COUNTS_SQL})
SELECT departure_city AS city FROM d WHERE destinations = (SELECT min(destinations) FROM d)
"""

NO_DIRECT_FLIGHT_SQL = """
SELECT DISTINCT city FROM airports WHERE city IS NOT NULL AND city <> 'Москва'
EXCEPT SELECT arrival_city FROM flights_v WHERE departure_city = 'Москва'
"""

MISSING_DIRECT_PAIRS_SQL = """
WITH c AS (SELECT DISTINCT city FROM airports WHERE city IS NOT NULL)
SELECT a.city AS origin, b.city AS city FROM c a, c b WHERE a.city <> b.city
EXCEPT SELECT departure_city, arrival_city FROM flights_v
"""

DESTINATIONS_ON_DAY_SQL = """
SELECT DISTINCT arrival_city AS city FROM flights_v
WHERE status IN ('Arrived', 'Departed') AND departure_city = 'Санкт-Петербург' AND arrival_city IS NOT NULL
  AND actual_departure >= TIMESTAMPTZ '2016-09-13 00:00:00+00' AND actual_departure < TIMESTAMPTZ '2016-09-14 00:00:00+00'
"""

ROUTE_DISTANCES_SQL = """
SELECT r.departure_airport, r.arrival_airport,
  2 * 6371.0 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS distance_km
FROM (SELECT DISTINCT departure_airport, arrival_airport FROM routes) r
JOIN airports a ON a.airport_code = r.departure_airport JOIN airports b ON b.airport_code = r.arrival_airport
"""

_EDGES_SQL = """
e AS (SELECT DISTINCT departure_city AS src, arrival_city AS dst FROM routes
      WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL AND departure_city <> arrival_city)
"""

TWO_HOP_CONNECTIONS_SQL = f"""
WITH {_EDGES_SQL}
SELECT a.src AS origin, b.dst AS destination, count(*)::BIGINT AS via_cities
FROM e a JOIN e b ON a.dst = b.src
WHERE a.src <> b.dst AND NOT EXISTS (SELECT 1 FROM e WHERE e.src = a.src AND e.dst = b.dst)
GROUP BY 1, 2
"""

ROUTE_HOPS_SQL = f"""
WITH RECURSIVE {_EDGES_SQL},
walk(origin, destination, hops) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT w.origin, e.dst, w.hops + 1 FROM walk w JOIN e ON e.src = w.destination
  WHERE w.hops < (SELECT count(DISTINCT c) FROM (SELECT src AS c FROM e UNION SELECT dst FROM e)) AND w.origin <> e.dst)
SELECT origin, destination, min(hops)::INT AS hops FROM walk GROUP BY 1, 2
"""

CONNECTED_CITY_GROUPS_SQL = f"""
WITH RECURSIVE {_EDGES_SQL},
u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
reach(node, other) AS (
  SELECT src, src FROM u
  UNION
  SELECT r.node, u.dst FROM reach r JOIN u ON u.src = r.other),
comp AS (SELECT node, min(other) AS group_id FROM reach GROUP BY node)
SELECT node AS city, group_id, count(*) OVER (PARTITION BY group_id)::BIGINT AS group_size FROM comp
"""
