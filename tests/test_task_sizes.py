"""Large tables are dealt out to more tasks, not to larger ones."""

import re
import uuid

import pytest

from flightmart.operators import relations
from flightmart.plans.itineraries import ticket_itineraries

from .tables import flight, leg, ticket, write_tables

TASKS = 37


@pytest.fixture
def folder(spark, monkeypatch):
    """Small tables made up for the tests, which say that they are as large as 37 tasks of legs."""
    monkeypatch.setattr(relations, "estimated_bytes", lambda table: TASKS * relations.LEG_BYTES)
    legs = [leg("1", 1), leg("1", 2), leg("1", 2), leg("2", 1), leg("3", 1), leg("2", 9)]
    return write_tables(spark, {"tickets": [ticket("1", "A", "p"), ticket("2", "B", "q"), ticket("2", "B", "q")], "ticket_flights": legs, "flights_v": [flight(1), flight(2)]})


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def dealt(text: str) -> int:
    return len(re.findall(rf"hashpartitioning\(ticket_no#\d+, {TASKS}\)", text))


def test_itineraries_sort_legs_by_ticket_once(spark, folder):
    found = ticket_itineraries(spark, folder)
    assert dealt(plan(found)) == 1 and plan(found).count("hashpartitioning(ticket_no") == 1
    assert sorted((r.ticket_no, r.legs) for r in found.collect()) == [("1", 2), ("2", 1), ("3", 1)]
