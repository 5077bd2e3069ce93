"""Small tables written to a temporary folder, with the declared schemas.

Every row the helpers build is made up for the tests.
"""

import datetime as dt
import decimal
import itertools
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from flightmart.sources.tables import SCHEMAS, schema_of

_counter = itertools.count()

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def money(text: str) -> decimal.Decimal:
    return decimal.Decimal(text)


def _arrow_type(t):
    if isinstance(t, T.StringType):
        return pa.string()
    if isinstance(t, T.LongType):
        return pa.int64()
    if isinstance(t, T.IntegerType):
        return pa.int32()
    if isinstance(t, T.DoubleType):
        return pa.float64()
    if isinstance(t, T.DecimalType):
        return pa.decimal128(t.precision, t.scale)
    if isinstance(t, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(t, T.ArrayType):
        return pa.list_(_arrow_type(t.elementType))
    raise TypeError(t)


def write_tables(spark, tables: dict[str, list[dict]]) -> str:
    """Write every relation (missing ones empty) as Parquet and return the folder."""
    folder = tempfile.mkdtemp(prefix=f"flightmart-t{next(_counter)}-")
    for name in SCHEMAS:
        schema = schema_of(name)
        arrow = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])
        records = tables.get(name, [])
        columns = {f.name: [r.get(f.name) for r in records] for f in schema.fields}
        pq.write_table(pa.table(columns, schema=arrow), f"{folder}/{name}.parquet")
    return folder


def flight(flight_id, status="Arrived", dep="A", arr="B", aircraft="X1", actual_departure=None, actual_duration="01:00:00",
           scheduled_duration="01:00:00", scheduled_departure="2016-09-10T10:00:00", flight_no="PG0001", actual_arrival=None):
    return {
        "flight_id": flight_id, "flight_no": flight_no, "scheduled_departure": ts(scheduled_departure),
        "scheduled_arrival": ts(scheduled_departure) + dt.timedelta(hours=1), "departure_airport": dep + "AP",
        "departure_city": dep, "arrival_airport": arr + "AP", "arrival_city": arr, "status": status,
        "aircraft_code": aircraft, "actual_departure": ts(actual_departure) if actual_departure else None,
        "actual_arrival": ts(actual_arrival) if actual_arrival else None, "scheduled_duration": scheduled_duration,
        "actual_duration": actual_duration,
    }


def ticket(ticket_no, book_ref, passenger_id, name=None, contact='{"phone": "+70000000000"}'):
    return {"ticket_no": ticket_no, "book_ref": book_ref, "passenger_id": passenger_id,
            "passenger_name": name or f"NAME {passenger_id}", "contact_data": contact}


def leg(ticket_no, flight_id, amount="100.00", fare="Economy"):
    return {"ticket_no": ticket_no, "flight_id": flight_id, "fare_conditions": fare,
            "amount": money(amount) if amount is not None else None}
