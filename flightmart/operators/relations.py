"""Shared building blocks over the booking relations.

Two readings of the data appear in the jobs.  The *questions* keep every
row as it comes: a repeated row counts again, exactly like a plain join
of the raw relations.  The *reports* first collapse exact copies (rows
equal in their key are copies): legs to distinct (ticket_no, flight_id),
flights to distinct flight_id, tickets to distinct ticket_no.  Legs and
tickets are first dealt out by ticket, to as many tasks as their size asks
for: a task's memory stays the same however large the tables are, a flight
with a tenth of all legs makes no task larger, and what follows by ticket
needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.joins import estimated_bytes

#: Stored bytes that a task takes when rows are dealt out by ticket: of either table, somewhat under a million rows.
LEG_BYTES = 8 * 1024 * 1024
TICKET_BYTES = 24 * 1024 * 1024


def not_cancelled():
    """Status other than Cancelled (a null status is excluded too)."""
    return F.col("status") != F.lit("Cancelled")


def arrived():
    return F.col("status") == F.lit("Arrived")


def has_left():
    """The flight actually left: Arrived or Departed."""
    return F.col("status").isin("Arrived", "Departed")


KNOWN_STATUSES = ("Scheduled", "On Time", "Delayed", "Departed", "Arrived", "Cancelled")


def raw_legs(tickets: DataFrame, ticket_flights: DataFrame, *ticket_columns: str) -> DataFrame:
    """Legs as the questions see them: every ticket_flights row joined to every tickets row of its ticket."""
    t = tickets.select("ticket_no", *ticket_columns)
    return ticket_flights.join(t, "ticket_no")


def tasks_for(table: DataFrame, bytes_each: int = LEG_BYTES) -> int:
    """How many tasks the rows of a stored table need, with ``bytes_each`` of it for each; at least one per core."""
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-estimated_bytes(table) // bytes_each))


def distinct_legs(ticket_flights: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per (ticket_no, flight_id); copies of a leg collapse to one.

    The rows are dealt out by ticket to ``tasks`` tasks.  Name their number where ``ticket_flights`` is not a stored
    table, or to join with other rows dealt out the same way.
    """
    dealt = ticket_flights.repartition(tasks or tasks_for(ticket_flights), "ticket_no")
    return dealt.dropDuplicates(["ticket_no", "flight_id"])


def distinct_flights(flights: DataFrame) -> DataFrame:
    """One row per flight_id; repeated rows of a flight are copies."""
    return flights.dropDuplicates(["flight_id"])


def distinct_tickets(tickets: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per ticket_no; repeated rows of a ticket are copies.  ``tasks`` as for legs."""
    return tickets.repartition(tasks or tasks_for(tickets, TICKET_BYTES), "ticket_no").dropDuplicates(["ticket_no"])
