"""Binding of the source relations.

Every relation has a declared schema: the jobs never infer one.  A
``TableSource`` says where the relations live, either as one Parquet
dataset per relation under a root folder (``{root}/{name}.parquet``) or
as catalog tables named ``{prefix}{name}``.  Query functions accept a
``TableSource`` or a plain root path.

Other tools may have written a catalog table with looser types: times as
text, durations as intervals.  ``conform`` gives every declared column its
declared type, whatever the session's time zone, so all jobs can read it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DayTimeIntervalType, StringType, StructType, TimestampNTZType, TimestampType

from flightmart.functions.durations import format_interval
from flightmart.functions.utc import parse_utc
from flightmart.sources.warehouse import PARTITION_COLUMN

# Declared column types of the airline relations, in source column order.
SCHEMAS: dict[str, str] = {
    "tickets": "ticket_no string, book_ref string, passenger_id string, passenger_name string, contact_data string",
    "ticket_flights": "ticket_no string, flight_id bigint, fare_conditions string, amount decimal(10,2)",
    "flights_v": (
        "flight_id bigint, flight_no string, scheduled_departure timestamp, scheduled_arrival timestamp, "
        "departure_airport string, departure_city string, arrival_airport string, arrival_city string, "
        "status string, aircraft_code string, actual_departure timestamp, actual_arrival timestamp, "
        "scheduled_duration string, actual_duration string"
    ),
    "flight_updates": (
        "update_id bigint, flight_id bigint, status string, actual_departure timestamp, "
        "actual_arrival timestamp, updated_at timestamp, received_at timestamp"
    ),
    "bookings": "book_ref string, book_date timestamp, total_amount decimal(10,2)",
    "boarding_passes": "ticket_no string, flight_id bigint, boarding_no int, seat_no string",
    "flight_reports": (
        "report_id bigint, version int, source_system string, flight_id bigint, status string, "
        "actual_departure timestamp, actual_arrival timestamp, updated_at timestamp, received_at timestamp"
    ),
    "airports": "airport_code string, airport_name string, city string, longitude double, latitude double, timezone string",
    "aircrafts": "aircraft_code string, model string, range int",
    "seats": "aircraft_code string, seat_no string, fare_conditions string",
    "routes": (
        "flight_no string, departure_airport string, departure_airport_name string, departure_city string, "
        "arrival_airport string, arrival_airport_name string, arrival_city string, aircraft_code string, "
        "duration string, days_of_week array<int>"
    ),
}

# Relations whose row count does not grow with the data (lookup data
# of the airline: airports, aircraft types, seat maps, timetable).  They
# are the only sides the jobs broadcast by hint; every other join is left
# to the adaptive planner, which broadcasts only after measuring.
FIXED_SIZE = frozenset({"airports", "aircrafts", "seats", "routes"})


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def _typed(column: Column, have: DataType, want: DataType) -> Column:
    if have == want:
        return column
    if isinstance(want, TimestampType) and isinstance(have, (StringType, TimestampNTZType)):
        return parse_utc(column.cast("string"))
    if isinstance(want, StringType) and isinstance(have, DayTimeIntervalType):
        return format_interval(column)
    return column.try_cast(want)


def conform(df: DataFrame, name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the declared columns of relation ``name`` in their order and types, then those of ``keep`` that it has.

    Times without a zone are in UTC, and intervals become duration text.  A value that has no counterpart in the
    declared type becomes null and its row stays.  Columns that have their type already are not touched, so filters
    on them still reach the scan.
    """
    have = {f.name.lower(): f.dataType for f in df.schema}
    declared = [_typed(df[f.name], have[f.name.lower()], f.dataType).alias(f.name) for f in schema_of(name)]
    return df.select(*declared, *[c for c in keep if c in df.columns])


@dataclass(frozen=True)
class TableSource:
    """Where the source relations live.

    ``root``: folder with one Parquet dataset per relation.  ``catalog_prefix``:
    read catalog tables ``{catalog_prefix}{name}`` instead (for example
    ``"bookings."`` or ``"airline.bookings_"``).  ``names`` renames single
    relations, e.g. ``{"flights_v": "flights"}``.
    """

    root: str | None = None
    catalog_prefix: str | None = None
    names: tuple[tuple[str, str], ...] = ()

    def physical_name(self, name: str) -> str:
        return dict(self.names).get(name, name)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        physical = self.physical_name(name)
        if self.catalog_prefix is not None:
            df = spark.table(f"{self.catalog_prefix}{physical}")
            if name not in SCHEMAS:
                return df
            return conform(df, name, keep=(PARTITION_COLUMN,))
        if self.root is None:
            raise ValueError("TableSource needs a root folder or a catalog prefix")
        reader = spark.read
        if name in SCHEMAS:
            reader = reader.schema(schema_of(name))
        return reader.parquet(f"{self.root.rstrip('/')}/{physical}.parquet")


def as_source(source: "TableSource | str") -> TableSource:
    return source if isinstance(source, TableSource) else TableSource(root=str(source))


def read_table(spark: SparkSession, source: "TableSource | str", name: str) -> DataFrame:
    """Read one source relation with its declared schema."""
    return as_source(source).read(spark, name)
