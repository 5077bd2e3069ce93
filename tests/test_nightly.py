"""The nightly run answers from the tables it has written."""

import uuid

from flightmart.__main__ import main
from flightmart.plans import mart, nightly

from .compare import assert_same_bag, bag
from .tables import flight, leg, ticket, write_tables


def test_answers_come_from_the_written_tables(spark, data_dir):
    root, database = f"{data_dir}/sf0.001", f"night_{uuid.uuid4().hex[:8]}"
    want = mart.answers(spark, root).collect()
    found = nightly.load_and_mart(spark, root, database, {"flights_v": "flights"}, "answers", ordered=True).collect()
    assert_same_bag(found, want)
    assert [(r.id, r.response or "") for r in found] == sorted((r.id, r.response or "") for r in found)
    assert spark.table(f"{database}.flights").count() == spark.read.parquet(f"{root}/flights_v.parquet").count()


def test_a_rerun_shows_no_lost_rows(spark):
    database = f"night_{uuid.uuid4().hex[:8]}"
    rows = {"flights_v": [flight(1), flight(2, dep="B", arr="C")], "tickets": [ticket("1", "A", "p"), ticket("2", "A", "q")], "ticket_flights": [leg("1", 1), leg("2", 2)]}
    before = bag(nightly.load_and_mart(spark, write_tables(spark, rows), database).collect())
    assert bag(nightly.load_and_mart(spark, write_tables(spark, rows), database).collect()) == before
    fewer = write_tables(spark, {name: own[:1] for name, own in rows.items()})
    found = nightly.load_and_mart(spark, fewer, database).collect()
    assert_same_bag(found, mart.answers(spark, fewer).collect())
    assert bag(found) != before
    assert [r.ticket_no for r in spark.table(f"{database}.flightmart_nightly_tickets").collect()] == ["1"]


def test_command_line(spark, data_dir):
    root, database = f"{data_dir}/sf0.001", f"night_{uuid.uuid4().hex[:8]}"
    main(["nightly", "--source", root, "--database", database, "--results-table", "answers"])
    assert {r.id for r in spark.table(f"{database}.answers").select("id").distinct().collect()} == set(range(1, 22)) - {12}
