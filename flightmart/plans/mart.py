"""The results mart: every question's answer as (id, response) text rows.

Each question returns typed columns; this module renders them as text
and unions all answers into one relation, which is planned and executed
as a single job (no answer is fetched to the driver in between).
Responses packing several fields are null when any field is null.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.plans import bookings, network, operations, passengers
from flightmart.sources.tables import TableSource
from flightmart.sources.warehouse import publish_results


def _packed(*cols: str) -> Column:
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("|"))
        parts.append(F.col(c).cast("string"))
    return F.concat(*parts)


def _text(c: str) -> Column:
    return F.col(c).cast("string")


# Question number -> (question, rendering of one answer row).
QUESTIONS: dict[int, tuple[Callable[[SparkSession, "TableSource | str"], DataFrame], Callable[[], Column]]] = {
    1: (bookings.max_party_size, lambda: _text("max_party_size")),
    2: (bookings.bookings_above_row_ratio, lambda: _text("bookings")),
    3: (bookings.repeated_parties, lambda: _text("repeated_parties")),
    4: (bookings.party_manifest, lambda: _packed("book_ref", "passenger_id", "passenger_name", "contact_data")),
    5: (passengers.max_legs_per_booking, lambda: _text("max_legs")),
    6: (passengers.max_legs_per_booking_passenger, lambda: _text("max_legs")),
    7: (passengers.max_legs_per_passenger, lambda: _text("max_legs")),
    8: (passengers.lowest_spenders, lambda: _packed("passenger_id", "passenger_name", "contact_data", "total")),
    9: (passengers.longest_flyers, lambda: _packed("passenger_id", "passenger_name", "contact_data", "flight_time")),
    10: (network.multi_airport_cities, lambda: _text("city")),
    11: (network.least_connected_cities, lambda: _text("city")),
    13: (network.no_direct_flight, lambda: _text("city")),
    14: (operations.top_model_by_flights, lambda: _text("model")),
    15: (operations.top_model_by_passengers, lambda: _text("model")),
    16: (operations.schedule_deviation, lambda: _text("deviation_minutes")),
    17: (network.destinations_on_day, lambda: _text("city")),
    18: (operations.top_revenue_flights, lambda: _text("flight_id")),
    19: (operations.quietest_day, lambda: _text("day")),
    20: (operations.daily_departures, lambda: _text("departures_per_day")),
    21: (operations.long_haul_origins, lambda: _text("city")),
}


def answers(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """All answers as one lazily planned (id, response) relation."""
    parts = [
        question(spark, source).select(F.lit(qid).cast("int").alias("id"), render().alias("response"))
        for qid, (question, render) in sorted(QUESTIONS.items())
    ]
    return reduce(DataFrame.unionByName, parts)


def results_mart(
    spark: SparkSession, source: "TableSource | str", results_table: str = "flightmart_results", ordered: bool = False
) -> DataFrame:
    """Answer every question and replace ``results_table`` with the answers.

    Returns the table, whose rows have no order; with ``ordered``, sorted by question and answer.
    """
    published = publish_results(answers(spark, source), results_table)
    return published.orderBy("id", "response") if ordered else published


def _mart_sql() -> str:
    """Reference SQL of the whole mart, rendered from the questions' own SQL."""
    from flightmart.plans import bookings as b, network as n, operations as o, passengers as p

    def text(expr: str) -> str:
        return f"CAST({expr} AS VARCHAR)"

    def packed(*cols: str) -> str:
        return " || '|' || ".join(text(c) for c in cols)

    parts = {
        1: (b.MAX_PARTY_SIZE_SQL, text("max_party_size")),
        2: (b.BOOKINGS_ABOVE_ROW_RATIO_SQL, text("bookings")),
        3: (b.REPEATED_PARTIES_SQL, text("repeated_parties")),
        4: (b.PARTY_MANIFEST_SQL, packed("book_ref", "passenger_id", "passenger_name", "contact_data")),
        5: (p.MAX_LEGS_PER_BOOKING_SQL, text("max_legs")),
        6: (p.MAX_LEGS_PER_BOOKING_PASSENGER_SQL, text("max_legs")),
        7: (p.MAX_LEGS_PER_PASSENGER_SQL, text("max_legs")),
        8: (p.LOWEST_SPENDERS_SQL, packed("passenger_id", "passenger_name", "contact_data", "total")),
        9: (p.LONGEST_FLYERS_SQL, packed("passenger_id", "passenger_name", "contact_data", "flight_time")),
        10: (n.MULTI_AIRPORT_CITIES_SQL, text("city")),
        11: (n.LEAST_CONNECTED_CITIES_SQL, text("city")),
        13: (n.NO_DIRECT_FLIGHT_SQL, text("city")),
        14: (o.TOP_MODEL_BY_FLIGHTS_SQL, text("model")),
        15: (o.TOP_MODEL_BY_PASSENGERS_SQL, text("model")),
        16: (o.SCHEDULE_DEVIATION_SQL, text("deviation_minutes")),
        17: (n.DESTINATIONS_ON_DAY_SQL, text("city")),
        18: (o.TOP_REVENUE_FLIGHTS_SQL, text("flight_id")),
        19: (o.QUIETEST_DAY_SQL, text("day")),
        20: (o.DAILY_DEPARTURES_SQL, text("departures_per_day")),
        21: (o.LONG_HAUL_ORIGINS_SQL, text("city")),
    }
    return "\nUNION ALL\n".join(
        f"SELECT CAST({qid} AS INT) AS id, {render} AS response FROM ({sql.strip()}) AS q{qid}" for qid, (sql, render) in parts.items()
    )


RESULTS_MART_SQL = _mart_sql()
