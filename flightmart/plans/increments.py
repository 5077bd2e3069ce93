"""Loads of what is new: bookings month by month, with their tickets and legs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.utc import utc_month_start
from flightmart.operators.relations import distinct_legs, tasks_for
from flightmart.session import run_folder
from flightmart.sources.tables import SCHEMAS, TableSource, read_table, schema_of

#: One row per run, in the partition of its month.
LOG = "bookings bigint, tickets bigint, legs bigint, amount decimal(20,2), month date"


class BookingWarehouse:
    """Tables of bookings, tickets and legs, and the log of runs, each partitioned by the month of booking.

    A run replaces the partitions of its month and logs itself last.  So a run that is repeated, or resumed after a
    failure, leaves the same rows, and the last month in the log is where the next run goes on.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        for name in ("bookings", "tickets", "ticket_flights", "log"):  # adds no rows, and makes the folder if it's missing
            spark.createDataFrame([], self._schema(name)).write.mode("append").parquet(f"{self.folder}/{name}")

    def _schema(self, name: str) -> str:
        return LOG if name == "log" else f"{SCHEMAS[name]}, month date"

    def _write(self, rows: DataFrame, name: str, month: dt.date) -> None:
        writer = rows.withColumn("month", F.lit(month)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("month").parquet(f"{self.folder}/{name}")

    def read(self, name: str) -> DataFrame:
        """``bookings``, ``tickets``, ``ticket_flights`` or the ``log``; empty before the first run."""
        return self.spark.read.schema(self._schema(name)).parquet(f"{self.folder}/{name}")

    def last_month(self) -> dt.date | None:
        return self.read("log").agg(F.max("month")).first()[0]

    def load(self, source: "TableSource | str", month: dt.date) -> None:
        """Add the bookings of one UTC month, the tickets of these bookings and the legs of these tickets."""
        self.add(by_month(self.spark, source, F.col("month") == F.lit(month)), month)

    def add(self, arrivals: str, month: dt.date) -> None:
        """Add one month of the rows that ``by_month`` has put in folder ``arrivals``, and log the run."""
        added = lambda name: self.read(name).where(F.col("month") == F.lit(month))
        for name in ("bookings", "tickets", "ticket_flights"):
            rows = self.spark.read.schema(self._schema(name)).parquet(f"{arrivals}/{name}").where(F.col("month") == F.lit(month))
            self._write(rows, name, month)
        count = lambda name: added(name).agg(F.count(F.lit(1))).scalar()
        amount = added("ticket_flights").agg(F.sum("amount").cast("decimal(20,2)")).scalar()
        run = self.spark.range(1).select(count("bookings").alias("bookings"), count("tickets").alias("tickets"), count("ticket_flights").alias("legs"), amount.alias("amount"))
        self._write(run, "log", month)


def by_month(spark: SparkSession, source: "TableSource | str", wanted: Column) -> str:
    """Put the bookings of the ``wanted`` months, their tickets and their legs in a new folder, each partitioned by month.

    The source is read and joined once for all months, so that the work doesn't grow with their number.
    """
    folder = run_folder(spark, "bookings_by_month")

    def put(rows: DataFrame, name: str) -> DataFrame:
        rows.select(*schema_of(name).names, "month").write.partitionBy("month").parquet(f"{folder}/{name}")
        return spark.read.schema(f"{SCHEMAS[name]}, month date").parquet(f"{folder}/{name}")

    bookings, tickets, legs = (read_table(spark, source, name) for name in ("bookings", "tickets", "ticket_flights"))
    tasks = tasks_for(legs)
    bookings = bookings.withColumn("month", utc_month_start("book_date")).where(wanted)
    booked = put(bookings.repartition(tasks, "book_ref").dropDuplicates(["book_ref"]), "bookings").select("book_ref", "month")
    # Copies of a ticket name the same booking, so they meet where tickets meet their bookings.
    held = tickets.repartition(tasks, "book_ref").join(booked.repartition(tasks, "book_ref"), "book_ref")
    sold = put(held.dropDuplicates(["book_ref", "ticket_no"]), "tickets").select("ticket_no", "month")
    put(distinct_legs(legs, tasks).join(sold.repartition(tasks, "ticket_no"), "ticket_no"), "ticket_flights")
    return folder


def bookings_incremental_load(spark: SparkSession, source: "TableSource | str", warehouse: str | None = None) -> DataFrame:
    """Load every month of bookings after the last one loaded, a run per month; returns the log of all runs.

    ``warehouse`` is the folder of the tables; without one, they start empty in a new folder.  A month should be over
    before it is loaded, as later runs go on after it.
    """
    tables = BookingWarehouse(spark, warehouse or run_folder(spark, "bookings_incremental_load"))
    last = tables.last_month()
    arrivals = by_month(spark, source, F.col("month") > F.lit(last) if last else F.col("month").isNotNull())
    for row in spark.read.schema(tables._schema("bookings")).parquet(f"{arrivals}/bookings").select("month").distinct().orderBy("month").collect():
        tables.add(arrivals, row.month)
    return tables.read("log").select("month", "bookings", "tickets", "legs", "amount")


# Reference SQL (DuckDB dialect)
BOOKINGS_INCREMENTAL_LOAD_SQL = """
WITH b AS (SELECT DISTINCT ON (book_ref) book_ref, CAST(date_trunc('month', timezone('UTC', book_date)) AS DATE) AS month FROM bookings),
t AS (SELECT DISTINCT ON (ticket_no) ticket_no, month FROM tickets JOIN b USING (book_ref)),
l AS (SELECT DISTINCT ON (ticket_no, flight_id) ticket_no, amount, month FROM ticket_flights JOIN t USING (ticket_no))
SELECT b.month, count(*) AS bookings, (SELECT count(*) FROM t WHERE t.month = b.month) AS tickets,
       (SELECT count(*) FROM l WHERE l.month = b.month) AS legs,
       (SELECT CAST(sum(amount) AS DECIMAL(20,2)) FROM l WHERE l.month = b.month) AS amount
FROM b GROUP BY b.month
"""
