"""Flight status from several source systems, whose reports can be corrected, withdrawn and at odds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.sources.tables import TableSource, read_table


def valid_reports(reports: DataFrame) -> DataFrame:
    """The highest version of every report, unless that withdraws it."""
    rest = F.struct(*[c for c in reports.columns if c not in ("report_id", "version")])
    latest = reports.groupBy("report_id").agg(F.max_by(rest, "version").alias("latest"))
    return latest.select("report_id", "latest.*").where("status IS NOT NULL")


def flight_reports_merge(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """(flight_id, status, report_id, source_system, actual_departure, actual_arrival, systems, agree) per flight.

    The last valid report by time of change gives the status, the last with an actual time that time.  ``agree`` tells
    whether all systems that report the flight ended on the same status.  All of it is made of maxima, first per system
    and then per flight, so the order of receipt and repeats don't matter and a flight with many reports needs no sort.
    """
    key = F.struct("updated_at", "report_id")
    timed = lambda column: F.max(F.when(F.col(column).isNotNull(), F.struct(key.alias("key"), column))).alias(column)
    of_system = (
        valid_reports(read_table(spark, source, "flight_reports"))
        .groupBy("flight_id", "source_system")
        .agg(F.max(F.struct(key.alias("key"), "status")).alias("last"), timed("actual_departure"), timed("actual_arrival"))
    )
    last = F.max(F.struct("last", "source_system"))
    merged = of_system.groupBy("flight_id").agg(
        last.alias("final"),
        F.max("actual_departure").alias("departure"),
        F.max("actual_arrival").alias("arrival"),
        F.count(F.lit(1)).alias("systems"),
        (F.min("last.status") == F.max("last.status")).alias("agree"),
    )
    return merged.select(
        "flight_id",
        "final.last.status",
        "final.last.key.report_id",
        "final.source_system",
        "departure.actual_departure",
        "arrival.actual_arrival",
        "systems",
        "agree",
    )


# Reference SQL (DuckDB dialect)
FLIGHT_REPORTS_MERGE_SQL = """
WITH r AS (SELECT DISTINCT ON (report_id) * FROM flight_reports ORDER BY report_id, version DESC),
v AS (SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY updated_at DESC, report_id DESC) AS n,
             row_number() OVER (PARTITION BY flight_id, source_system ORDER BY updated_at DESC, report_id DESC) AS m
      FROM r WHERE status IS NOT NULL)
SELECT flight_id, max(status) FILTER (n = 1), max(report_id) FILTER (n = 1), max(source_system) FILTER (n = 1),
       timezone('UTC', arg_max(actual_departure, (updated_at, report_id)) FILTER (actual_departure IS NOT NULL)),
       timezone('UTC', arg_max(actual_arrival, (updated_at, report_id)) FILTER (actual_arrival IS NOT NULL)),
       count(DISTINCT source_system), count(DISTINCT status) FILTER (m = 1) = 1
FROM v GROUP BY flight_id
"""
