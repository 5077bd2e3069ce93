"""The nightly run: source relations into the warehouse, then the mart's answers from what was written."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from flightmart.plans import mart
from flightmart.sources.extract import extract_relation
from flightmart.sources.tables import TableSource
from flightmart.sources.warehouse import date_partitioned_load, snapshot_load

#: The relations that the mart's questions read.
RELATIONS = ("seats", "flights_v", "tickets", "ticket_flights", "airports", "routes", "aircrafts")


def load_and_mart(
    spark: SparkSession,
    source: "TableSource | str",
    database: str = "default",
    tables: Mapping[str, str] | None = None,
    results_table: str = "flightmart_nightly_results",
    ordered: bool = False,
    jdbc_options: Mapping[str, dict] | None = None,
) -> DataFrame:
    """Replace the warehouse's copy of every relation, answer the mart's questions from the copies and publish them.

    ``tables`` names the table of a relation where it isn't ``flightmart_nightly_<relation>``; all tables, the results'
    too, are in ``database``, which is created if it doesn't exist.  The flights table is partitioned by the UTC date of
    the actual departure.  The sources are read once, for the copies.  Returns the published table, sorted by question
    and answer if ``ordered``.  ``jdbc_options`` go to the database reader, by relation.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = {name: f"flightmart_nightly_{name}" for name in RELATIONS} | dict(tables or {})
    for name in RELATIONS:
        load = date_partitioned_load if name == "flights_v" else snapshot_load
        load(extract_relation(spark, source, name, **(jdbc_options or {}).get(name, {})), f"{database}.{names[name]}")
    written = TableSource(catalog_prefix=f"{database}.", names=tuple(names.items()))
    return mart.results_mart(spark, written, f"{database}.{results_table}", ordered=ordered)
