"""Questions and reports about flight operations: aircraft, schedules, delays and departures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.durations import duration_minutes, duration_seconds
from flightmart.functions.utc import (
    days_in_month,
    instant,
    month_length,
    month_range,
    partition_days,
    utc_date,
    utc_month_start,
)
from flightmart.operators.ranking import at_extreme, first_by, top_k
from flightmart.operators.relations import arrived, has_left, not_cancelled, distinct_flights
from flightmart.operators.joins import dimension
from flightmart.sources.tables import TableSource, read_table


def _flights(spark: SparkSession, source) -> DataFrame:
    return read_table(spark, source, "flights_v")


def _aircrafts(spark: SparkSession, source) -> DataFrame:
    # aircraft types are a small dimension: broadcast after a size check
    return dimension(read_table(spark, source, "aircrafts").select("aircraft_code", "model"))


def model_flight_counts_frame(spark: SparkSession, source) -> DataFrame:
    landed = _flights(spark, source).where(arrived()).groupBy("aircraft_code").agg(F.count(F.lit(1)).alias("flights"))
    return landed.join(_aircrafts(spark, source), "aircraft_code").groupBy("model").agg(F.sum("flights").cast("long").alias("flights"))


def model_flight_counts(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Arrived flights per aircraft model name (codes of one model pool together)."""
    return model_flight_counts_frame(spark, source)


def top_model_by_flights(spark: SparkSession, source: "TableSource | str", with_ties: bool = False) -> DataFrame:
    """The model with the most arrived flights; a tie goes to the smallest model name."""
    counts = model_flight_counts_frame(spark, source)
    best = at_extreme(counts, "flights") if with_ties else first_by(counts, "flights", ["model"])
    return best.select("model")


def model_passenger_counts_frame(spark: SparkSession, source) -> DataFrame:
    tickets = read_table(spark, source, "tickets")
    per_ticket = tickets.groupBy("ticket_no").agg(F.count("passenger_id").alias("people"))
    legs = read_table(spark, source, "ticket_flights").select("ticket_no", "flight_id")
    per_flight = legs.join(per_ticket, "ticket_no").groupBy("flight_id").agg(F.sum("people").alias("boardings"))
    landed = _flights(spark, source).where(arrived()).select("flight_id", "aircraft_code")
    return (
        landed.join(per_flight, "flight_id")
        .join(_aircrafts(spark, source), "aircraft_code")
        .groupBy("model")
        .agg(F.sum("boardings").cast("long").alias("boardings"))
    )


def model_passenger_counts(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Passenger boardings on arrived flights per aircraft model name."""
    return model_passenger_counts_frame(spark, source)


def top_model_by_passengers(spark: SparkSession, source: "TableSource | str", with_ties: bool = False) -> DataFrame:
    """The model that carried the most boardings on arrived flights; a tie goes to the smallest name."""
    counts = model_passenger_counts_frame(spark, source)
    best = at_extreme(counts, "boardings") if with_ties else first_by(counts, "boardings", ["model"])
    return best.select("model")


def _floor_div_col(x, d: int):
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def schedule_deviation(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """|total scheduled - total actual| seconds over arrived flights, in whole minutes."""
    rows = _flights(spark, source).where(arrived()).select(
        duration_seconds("scheduled_duration").alias("planned"), duration_seconds("actual_duration").alias("flown")
    ).where(F.col("planned").isNotNull() & F.col("flown").isNotNull())
    diff = F.abs(F.sum("planned") - F.sum("flown"))
    return rows.agg(_floor_div_col(diff, 60).alias("deviation_minutes"))


def schedule_deviation_by_route(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Scheduled versus actual flight time per city pair, arrived flights."""
    rows = _flights(spark, source).where(arrived()).select(
        "departure_city",
        "arrival_city",
        duration_seconds("scheduled_duration").alias("planned"),
        duration_seconds("actual_duration").alias("flown"),
    ).where(F.col("planned").isNotNull() & F.col("flown").isNotNull())
    agg = rows.groupBy("departure_city", "arrival_city").agg(
        F.count(F.lit(1)).alias("flights"), (F.sum("flown") - F.sum("planned")).cast("long").alias("delta_seconds")
    )
    return agg.withColumn("deviation_minutes", _floor_div_col(F.abs(F.col("delta_seconds")), 60))


def top_revenue_flights(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Flights tied for the highest total amount, any status, also flights missing from flights_v."""
    totals = read_table(spark, source, "ticket_flights").groupBy("flight_id").agg(F.sum("amount").alias("total"))
    return at_extreme(totals, "total", largest=True).select("flight_id")


def daily_departure_totals_frame(flights: DataFrame) -> DataFrame:
    return (
        flights.where(not_cancelled() & F.col("actual_departure").isNotNull())
        .groupBy(utc_date("actual_departure").alias("day"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )


def daily_departure_totals(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Actual departures of flights not cancelled per UTC day."""
    return daily_departure_totals_frame(_flights(spark, source))


def quietest_day(spark: SparkSession, source: "TableSource | str", with_ties: bool = False) -> DataFrame:
    """The UTC day with the fewest actual departures (earliest on a tie), or all tied days."""
    totals = daily_departure_totals_frame(_flights(spark, source))
    best = at_extreme(totals, "departures", largest=False) if with_ties else first_by(totals, "departures", ["day"], largest=False)
    return best.select("day")


def quietest_days_with_ties(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """All UTC days tied for the fewest actual departures."""
    return quietest_day(spark, source, with_ties=True)


def daily_departures(
    spark: SparkSession, source: "TableSource | str", origin: str = "Москва", year: int = 2016, month: int = 9
) -> DataFrame:
    """Flights that left ``origin`` in one UTC month, divided by the month's length and truncated."""
    flights = _flights(spark, source)
    first = dt.date(year, month, 1)
    last = first + dt.timedelta(days=days_in_month(year, month) - 1)
    flights = flights.where(
        partition_days(flights.columns, first, last)
        & has_left()
        & (F.col("departure_city") == origin)
        & month_range("actual_departure", year, month)
    )
    n = F.count(F.lit(1))
    return flights.agg(_floor_div_col(n, days_in_month(year, month)).alias("departures_per_day"))


def daily_departures_by_city(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Flights that actually left, per origin city and UTC day."""
    flights = _flights(spark, source).where(has_left() & F.col("actual_departure").isNotNull())
    return flights.groupBy("departure_city", utc_date("actual_departure").alias("day")).agg(
        F.count(F.lit(1)).alias("departures")
    )


def monthly_departures_per_day(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Departures per origin city and UTC month, and the truncated average per day of that month."""
    flights = _flights(spark, source).where(has_left() & F.col("actual_departure").isNotNull())
    per_month = flights.groupBy("departure_city", utc_month_start("actual_departure").alias("month")).agg(
        F.count(F.lit(1)).alias("departures")
    )
    return per_month.withColumn(
        "per_day", ((F.col("departures") - F.pmod("departures", month_length("month"))) / month_length("month")).cast("long")
    )


def mean_duration_frame(flights: DataFrame) -> DataFrame:
    rows = flights.select("departure_city", duration_minutes("actual_duration").alias("minutes")).where(
        F.col("minutes").isNotNull()
    )
    return rows.groupBy("departure_city").agg(
        F.count(F.lit(1)).alias("flights"), (F.avg("minutes") / 60).alias("mean_hours")
    )


def mean_duration_by_origin(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Mean actual flight time in hours per origin city, all statuses."""
    return mean_duration_frame(_flights(spark, source))


def long_haul_origins(spark: SparkSession, source: "TableSource | str", min_hours: float = 3, k: int = 5) -> DataFrame:
    """Up to k origin cities with the highest mean actual flight time above ``min_hours``."""
    means = mean_duration_frame(_flights(spark, source)).where(F.col("mean_hours") > min_hours)
    return top_k(means, "mean_hours", ["departure_city"], k).select(F.col("departure_city").alias("city"), "mean_hours")


def on_time_performance(spark: SparkSession, source: "TableSource | str", late_after_minutes: int = 15) -> DataFrame:
    """Share of flights per flight number that left more than ``late_after_minutes`` late."""
    flights = distinct_flights(_flights(spark, source).where(has_left() & F.col("actual_departure").isNotNull()))
    delay_us = F.unix_micros("actual_departure") - F.unix_micros("scheduled_departure")
    per_no = flights.groupBy("flight_no").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(delay_us > late_after_minutes * 60_000_000).alias("late"),
        F.avg(delay_us / F.lit(60_000_000.0)).alias("avg_delay_minutes"),
    )
    return per_no.select("flight_no", "flights", "late", (F.col("late") / F.col("flights")).alias("late_share"), "avg_delay_minutes")


def airport_daily_traffic(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Departures and arrivals per airport and UTC day (copies of flights collapsed)."""
    flights = distinct_flights(_flights(spark, source).where(has_left()))
    dep = flights.where(F.col("actual_departure").isNotNull()).select(
        F.col("departure_airport").alias("airport_code"), utc_date("actual_departure").alias("day"),
        F.lit(1).alias("d"), F.lit(0).alias("a"),
    )
    arr = flights.where(arrived() & F.col("actual_arrival").isNotNull()).select(
        F.col("arrival_airport").alias("airport_code"), utc_date("actual_arrival").alias("day"),
        F.lit(0).alias("d"), F.lit(1).alias("a"),
    )
    return dep.unionByName(arr).groupBy("airport_code", "day").agg(
        F.sum("d").cast("long").alias("departures"), F.sum("a").cast("long").alias("arrivals")
    )


def schedule_adherence(
    spark: SparkSession,
    source: "TableSource | str",
    first_day: dt.date = dt.date(2016, 8, 15),
    last_day: dt.date = dt.date(2016, 10, 14),
) -> DataFrame:
    """Days where a flight number's weekly timetable and the flights actually in the data disagree."""
    routes = read_table(spark, source, "routes").dropDuplicates(["flight_no"]).select("flight_no", "days_of_week")
    calendar = routes.select(
        "flight_no", "days_of_week", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    ).withColumn("expected", F.array_contains("days_of_week", F.weekday("day") + 1))
    operated = (
        _flights(spark, source)
        .where((F.col("scheduled_departure") >= instant(first_day)) & (F.col("scheduled_departure") < instant(last_day + dt.timedelta(days=1))))
        .select("flight_no", utc_date("scheduled_departure").alias("day"))
        .distinct()
        .withColumn("operated", F.lit(True))
    )
    joined = calendar.join(operated, ["flight_no", "day"], "left").withColumn("operated", F.coalesce("operated", F.lit(False)))
    return joined.where(F.col("expected") != F.col("operated")).select(
        "flight_no", "day", F.when(F.col("expected"), F.lit("missing")).otherwise(F.lit("unscheduled")).alias("issue")
    )


def aircraft_daily_utilization(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Per aircraft type and UTC day of actual departure: flights that left, and minutes flown by those that arrived.

    Copies of flights collapse to one; arrived flights without a parsable
    actual duration count as flights but add no minutes.
    """
    flights = distinct_flights(_flights(spark, source).where(has_left() & F.col("actual_departure").isNotNull()))
    rows = flights.select(
        "aircraft_code",
        utc_date("actual_departure").alias("day"),
        F.when(arrived(), duration_minutes("actual_duration")).alias("minutes"),
    )
    return rows.groupBy("aircraft_code", "day").agg(
        F.count(F.lit(1)).alias("flights"),
        F.coalesce(F.sum("minutes"), F.lit(0)).cast("long").alias("flown_minutes"),
    )


# Reference SQL (DuckDB dialect) for the questions above.
_DURATION_RE = "'^([0-9]+):([0-5][0-9]):([0-5][0-9])$'"


def _sql_seconds(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, {_DURATION_RE}) THEN "
        f"CAST(regexp_extract({col}, {_DURATION_RE}, 1) AS BIGINT) * 3600 + "
        f"CAST(regexp_extract({col}, {_DURATION_RE}, 2) AS BIGINT) * 60 + "
        f"CAST(regexp_extract({col}, {_DURATION_RE}, 3) AS BIGINT) END"
    )


def _sql_minutes(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, {_DURATION_RE}) THEN "
        f"CAST(regexp_extract({col}, {_DURATION_RE}, 1) AS BIGINT) * 60 + "
        f"CAST(regexp_extract({col}, {_DURATION_RE}, 2) AS BIGINT) END"
    )


def _sql_utc_date(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


MODEL_FLIGHT_COUNTS_SQL = """
SELECT a.model, count(*)::BIGINT AS flights FROM flights_v f JOIN aircrafts a USING (aircraft_code)
WHERE f.status = 'Arrived' GROUP BY a.model
"""

TOP_MODEL_BY_FLIGHTS_SQL = f"""
SELECT model FROM ({MODEL_FLIGHT_COUNTS_SQL}) ORDER BY flights DESC, model LIMIT 1
"""

MODEL_PASSENGER_COUNTS_SQL = """
SELECT a.model, count(t.passenger_id)::BIGINT AS boardings
FROM flights_v f JOIN aircrafts a USING (aircraft_code) JOIN ticket_flights tf ON tf.flight_id = f.flight_id
JOIN tickets t ON t.ticket_no = tf.ticket_no
WHERE f.status = 'Arrived' GROUP BY a.model
"""

TOP_MODEL_BY_PASSENGERS_SQL = f"""
SELECT model FROM ({MODEL_PASSENGER_COUNTS_SQL}) ORDER BY boardings DESC, model LIMIT 1
"""

SCHEDULE_DEVIATION_SQL = f"""
SELECT CAST(floor(abs(sum(p) - sum(a)) / 60) AS BIGINT) AS deviation_minutes FROM (
  SELECT {_sql_seconds('scheduled_duration')} AS p, {_sql_seconds('actual_duration')} AS a
  FROM flights_v WHERE status = 'Arrived') WHERE p IS NOT NULL AND a IS NOT NULL
"""

SCHEDULE_DEVIATION_BY_ROUTE_SQL = f"""
SELECT departure_city, arrival_city, count(*)::BIGINT AS flights, (sum(a) - sum(p))::BIGINT AS delta_seconds,
       CAST(floor(abs(sum(a) - sum(p)) / 60) AS BIGINT) AS deviation_minutes
FROM (SELECT departure_city, arrival_city, {_sql_seconds('scheduled_duration')} AS p, {_sql_seconds('actual_duration')} AS a
      FROM flights_v WHERE status = 'Arrived')
WHERE p IS NOT NULL AND a IS NOT NULL GROUP BY departure_city, arrival_city
"""

TOP_REVENUE_FLIGHTS_SQL = """
WITH s AS (SELECT flight_id, sum(amount) AS total FROM ticket_flights GROUP BY flight_id)
SELECT flight_id FROM s WHERE total = (SELECT max(total) FROM s)
"""

DAILY_DEPARTURE_TOTALS_SQL = f"""
SELECT {_sql_utc_date('actual_departure')} AS day, count(*)::BIGINT AS departures FROM flights_v
WHERE status <> 'Cancelled' AND actual_departure IS NOT NULL GROUP BY 1
"""

QUIETEST_DAY_SQL = f"""
SELECT day FROM ({DAILY_DEPARTURE_TOTALS_SQL}) ORDER BY departures, day LIMIT 1
"""

QUIETEST_DAYS_WITH_TIES_SQL = f"""
WITH d AS ({DAILY_DEPARTURE_TOTALS_SQL}) SELECT day FROM d WHERE departures = (SELECT min(departures) FROM d)
"""

DAILY_DEPARTURES_SQL = """
SELECT CAST(count(*) // 30 AS BIGINT) AS departures_per_day FROM flights_v
WHERE status IN ('Arrived', 'Departed') AND departure_city = 'Москва'
  AND actual_departure >= TIMESTAMPTZ '2016-09-01 00:00:00+00' AND actual_departure < TIMESTAMPTZ '2016-10-01 00:00:00+00'
"""

DAILY_DEPARTURES_BY_CITY_SQL = f"""
SELECT departure_city, {_sql_utc_date('actual_departure')} AS day, count(*)::BIGINT AS departures FROM flights_v
WHERE status IN ('Arrived', 'Departed') AND actual_departure IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_DEPARTURES_PER_DAY_SQL = f"""
SELECT departure_city, month, n::BIGINT AS departures,
       CAST(n // (CAST(month + INTERVAL 1 MONTH AS DATE) - month) AS BIGINT) AS per_day
FROM (SELECT departure_city, CAST(date_trunc('month', {_sql_utc_date('actual_departure')}) AS DATE) AS month, count(*) AS n
      FROM flights_v WHERE status IN ('Arrived', 'Departed') AND actual_departure IS NOT NULL GROUP BY 1, 2)
"""

MEAN_DURATION_BY_ORIGIN_SQL = f"""
SELECT departure_city, count(*)::BIGINT AS flights, avg(m) / 60 AS mean_hours
FROM (SELECT departure_city, {_sql_minutes('actual_duration')} AS m FROM flights_v) WHERE m IS NOT NULL GROUP BY 1
"""

LONG_HAUL_ORIGINS_SQL = f"""
SELECT departure_city AS city, mean_hours FROM ({MEAN_DURATION_BY_ORIGIN_SQL})
WHERE mean_hours > 3 ORDER BY mean_hours DESC, city LIMIT 5
"""

ON_TIME_PERFORMANCE_SQL = """
WITH f AS (SELECT DISTINCT ON (flight_id) * FROM flights_v),
d AS (SELECT flight_no, (epoch_us(actual_departure) - epoch_us(scheduled_departure)) AS us FROM f
      WHERE status IN ('Arrived', 'Departed') AND actual_departure IS NOT NULL)
SELECT flight_no, count(*)::BIGINT AS flights, count(*) FILTER (WHERE us > 15 * 60000000)::BIGINT AS late,
       (count(*) FILTER (WHERE us > 15 * 60000000))::DOUBLE / count(*) AS late_share, avg(us / 60000000.0) AS avg_delay_minutes
FROM d GROUP BY flight_no
"""

AIRPORT_DAILY_TRAFFIC_SQL = f"""
WITH f AS (SELECT DISTINCT ON (flight_id) * FROM flights_v),
u AS (
  SELECT departure_airport AS airport_code, {_sql_utc_date('actual_departure')} AS day, 1 AS d, 0 AS a FROM f
  WHERE status IN ('Arrived', 'Departed') AND actual_departure IS NOT NULL
  UNION ALL
  SELECT arrival_airport, {_sql_utc_date('actual_arrival')}, 0, 1 FROM f WHERE status = 'Arrived' AND actual_arrival IS NOT NULL)
SELECT airport_code, day, sum(d)::BIGINT AS departures, sum(a)::BIGINT AS arrivals FROM u GROUP BY 1, 2
"""

SCHEDULE_ADHERENCE_SQL = f"""
WITH r AS (SELECT DISTINCT ON (flight_no) flight_no, days_of_week FROM routes),
cal AS (SELECT r.flight_no, CAST(d AS DATE) AS day, list_contains(r.days_of_week, isodow(d)::INT) AS expected
        FROM r, generate_series(DATE '2016-08-15', DATE '2016-10-14', INTERVAL 1 DAY) g(d)),
op AS (SELECT DISTINCT flight_no, {_sql_utc_date('scheduled_departure')} AS day FROM flights_v)
SELECT cal.flight_no, cal.day, CASE WHEN expected THEN 'missing' ELSE 'unscheduled' END AS issue
FROM cal LEFT JOIN op ON op.flight_no = cal.flight_no AND op.day = cal.day
WHERE expected <> (op.flight_no IS NOT NULL)
"""

AIRCRAFT_DAILY_UTILIZATION_SQL = f"""
SELECT aircraft_code, {_sql_utc_date('actual_departure')} AS day, count(*)::BIGINT AS flights,
       coalesce(sum(CASE WHEN status = 'Arrived' THEN {_sql_minutes('actual_duration')} END), 0)::BIGINT AS flown_minutes
FROM (SELECT DISTINCT ON (flight_id) * FROM flights_v)
WHERE status IN ('Arrived', 'Departed') AND actual_departure IS NOT NULL
GROUP BY 1, 2
"""
