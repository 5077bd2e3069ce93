"""The load job: source relations into warehouse tables.

``warehouse_load`` copies ``seats`` as a snapshot and ``flights_v`` as a
table partitioned by ``data_act_dep``, the UTC date of the actual
departure, each replacing what the target held.  Sources are read with
their declared schemas (``relation_extract`` also reads a database
relation in parallel slices).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightmart.sources.extract import extract_relation
from flightmart.sources.tables import TableSource
from flightmart.sources.warehouse import date_partitioned_load, partition_refresh, snapshot_load


def relation_extract(spark: SparkSession, source: "TableSource | str", name: str = "flights_v", **jdbc_options) -> DataFrame:
    """Read one source relation whole, with its declared schema."""
    return extract_relation(spark, source, name, **jdbc_options)


def seats_snapshot_load(
    spark: SparkSession, source: "TableSource | str", table: str = "flightmart_seats", **jdbc_options
) -> DataFrame:
    """Replace the seats warehouse table with an unchanged copy of the source; returns the table."""
    return snapshot_load(extract_relation(spark, source, "seats", **jdbc_options), table)


def flights_partitioned_load(
    spark: SparkSession, source: "TableSource | str", table: str = "flightmart_flights", **jdbc_options
) -> DataFrame:
    """Replace the flights table, partitioned by the UTC date of actual departure; returns the table."""
    return date_partitioned_load(extract_relation(spark, source, "flights_v", **jdbc_options), table)


def warehouse_load(
    spark: SparkSession,
    source: "TableSource | str",
    seats_table: str = "flightmart_wh_seats",
    flights_table: str = "flightmart_wh_flights",
    seats_options: dict | None = None,
    flights_options: dict | None = None,
) -> DataFrame:
    """The whole load job: seats snapshot and date-partitioned flights; returns the flights table.

    With a ``jdbc:`` source, ``seats_options`` and ``flights_options`` go
    to the database reader (connection properties, slicing column, bounds
    and number of slices).
    """
    seats_snapshot_load(spark, source, seats_table, **(seats_options or {}))
    return flights_partitioned_load(spark, source, flights_table, **(flights_options or {}))


def flights_partition_refresh(batch: DataFrame, table: str) -> DataFrame:
    """Reload ``batch`` into the partitioned flights table, replacing only the departure dates it holds."""
    return partition_refresh(batch, table)


# Reference SQL (DuckDB dialect) for the loads above; instants are returned as UTC wall-clock times.
NAIVE_FLIGHT_TIMES = (
    "REPLACE (timezone('UTC', scheduled_departure) AS scheduled_departure, "
    "timezone('UTC', scheduled_arrival) AS scheduled_arrival, "
    "timezone('UTC', actual_departure) AS actual_departure, timezone('UTC', actual_arrival) AS actual_arrival)"
)
RELATION_EXTRACT_SQL = f"SELECT * {NAIVE_FLIGHT_TIMES} FROM flights_v"
SEATS_SNAPSHOT_LOAD_SQL = "SELECT * FROM seats"
FLIGHTS_PARTITIONED_LOAD_SQL = (
    f"SELECT * {NAIVE_FLIGHT_TIMES}, CAST(timezone('UTC', actual_departure) AS DATE) AS data_act_dep FROM flights_v"
)
