"""Extracts for people outside the airline, without personal data."""

from __future__ import annotations

import hashlib
import hmac
import secrets
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.utc import utc_date
from flightmart.operators.relations import distinct_flights, distinct_legs, distinct_tickets
from flightmart.sources.tables import TableSource, read_table
from flightmart.sources.warehouse import replace_table


def pseudonyms(secret: str) -> Callable[[str], Column]:
    """A function of a text column whose values can't be computed without the secret (HMAC with SHA-256); nulls stay.

    The secret travels inside the function.  As a literal in a column expression it would show in plans and logs.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def pseudonym(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: hmac.new(key, text.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return pseudonym


def pseudonymous_trips_extract(
    spark: SparkSession, source: "TableSource | str", secret: str | None = None, table: str = "flightmart_trips_extract"
) -> DataFrame:
    """Write one row per leg whose ticket and flight exist, with a pseudonym for the passenger; returns the table.

    The same secret gives the same pseudonyms in every run.  Without one, a new secret is drawn and forgotten.
    """
    tickets = distinct_tickets(read_table(spark, source, "tickets"))
    travellers = tickets.select("ticket_no", pseudonyms(secret or secrets.token_hex(32))("passenger_id").alias("traveller"))
    flights = distinct_flights(read_table(spark, source, "flights_v")).select(
        "flight_id", "departure_city", "arrival_city", utc_date("scheduled_departure").alias("departure_day")
    )
    trips = distinct_legs(read_table(spark, source, "ticket_flights")).join(travellers, "ticket_no").join(flights, "flight_id")
    return replace_table(trips.select("traveller", "departure_city", "arrival_city", "departure_day", "fare_conditions", "amount"), table)
