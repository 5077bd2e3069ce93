"""Flight status from the message feed, as batch jobs.

Messages with one update_id are one message.  A flight's messages are
ordered by (updated_at, update_id), its event time, never by arrival.
The current state of a flight is therefore a ``max_by`` over its
messages, an aggregate that is associative, commutative and idempotent:
merging the same or repeated messages again changes nothing, and the
merge can be applied batch by batch in any order (see the streaming
jobs, which reuse ``latest_state`` and ``fold_states``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flightmart.functions.utc import utc_date, whole_seconds_between
from flightmart.operators.relations import distinct_flights
from flightmart.sources.tables import TableSource, read_table
from flightmart.sources.warehouse import replace_table


def _event_key() -> Column:
    return F.struct("updated_at", "update_id")


def latest_state(updates: DataFrame) -> DataFrame:
    """Per flight: the last message and the last non-null actual times, each with its event key.

    Output columns: flight_id, last_key, status, dep_key, actual_departure,
    arr_key, actual_arrival.  Keys are struct(updated_at, update_id).
    """
    key = _event_key()
    dep_key = F.when(F.col("actual_departure").isNotNull(), key)
    arr_key = F.when(F.col("actual_arrival").isNotNull(), key)
    return updates.groupBy("flight_id").agg(
        F.max(key).alias("last_key"),
        F.max_by("status", key).alias("status"),
        F.max(dep_key).alias("dep_key"),
        F.max_by("actual_departure", dep_key).alias("actual_departure"),
        F.max(arr_key).alias("arr_key"),
        F.max_by("actual_arrival", arr_key).alias("actual_arrival"),
    )


def fold_states(states: DataFrame) -> DataFrame:
    """Merge several partial states per flight (from batches) into one: the same max_by rules."""
    return states.groupBy("flight_id").agg(
        F.max("last_key").alias("last_key"),
        F.max_by("status", "last_key").alias("status"),
        F.max("dep_key").alias("dep_key"),
        F.max_by("actual_departure", "dep_key").alias("actual_departure"),
        F.max("arr_key").alias("arr_key"),
        F.max_by("actual_arrival", "arr_key").alias("actual_arrival"),
    )


def apply_states(flights: DataFrame, states: DataFrame) -> DataFrame:
    """Current status per distinct flight of ``flights``: message state where present, else the flight's own."""
    base = distinct_flights(flights).select(
        "flight_id",
        F.col("status").alias("base_status"),
        F.col("actual_departure").alias("base_dep"),
        F.col("actual_arrival").alias("base_arr"),
    )
    j = base.join(states, "flight_id", "left")
    return j.select(
        "flight_id",
        F.coalesce("status", "base_status").alias("status"),
        F.coalesce("actual_departure", "base_dep").alias("actual_departure"),
        F.coalesce("actual_arrival", "base_arr").alias("actual_arrival"),
        F.col("last_key.update_id").alias("last_update_id"),
    )


def merged_status(flights: DataFrame, updates: DataFrame) -> DataFrame:
    known = updates.join(flights.select("flight_id").distinct(), "flight_id", "left_semi")
    return apply_states(flights, latest_state(known.dropDuplicates(["update_id"])))


def flight_status_merge(
    spark: SparkSession, source: "TableSource | str", table: str = "flightmart_flight_status"
) -> DataFrame:
    """Upsert the status feed into the flights table by flight_id; returns the table."""
    flights = read_table(spark, source, "flights_v")
    updates = read_table(spark, source, "flight_updates")
    return replace_table(merged_status(flights, updates), table)


def flight_status_history(
    spark: SparkSession, source: "TableSource | str", table: str = "flightmart_flight_status_history"
) -> DataFrame:
    """Type-2 history: validity interval of every status message of each flight; returns the table."""
    updates = read_table(spark, source, "flight_updates").dropDuplicates(["update_id"])
    w = Window.partitionBy("flight_id").orderBy("updated_at", "update_id")
    hist = updates.select(
        "update_id",
        "flight_id",
        "status",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
    return replace_table(hist, table)


def late_update_report(spark: SparkSession, source: "TableSource | str", late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of the change: messages, messages received over an hour late, and the worst lag."""
    updates = read_table(spark, source, "flight_updates").dropDuplicates(["update_id"])
    lag_us = F.unix_micros("received_at") - F.unix_micros("updated_at")
    return updates.groupBy(utc_date("updated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(lag_us > late_after_seconds * 1_000_000).alias("late"),
        F.max(whole_seconds_between("received_at", "updated_at")).alias("max_lag_seconds"),
    )


# Progress of a flight's status: a message may never move a flight back
# to an earlier stage (Cancelled ends the flight like Arrived does).
STATUS_STAGE = {"Scheduled": 0, "On Time": 1, "Delayed": 1, "Departed": 2, "Arrived": 3, "Cancelled": 3}


def _stage(c: str) -> Column:
    expr = F.lit(None).cast("int")
    for status_name, stage in STATUS_STAGE.items():
        expr = F.when(F.col(c) == status_name, F.lit(stage)).otherwise(expr)
    return expr


def status_feed_quality(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Per UTC day of the change: messages, messages that move a flight to an earlier stage, and conflicting repeats.

    Repeated update ids are one message when their copies agree; a
    conflicting repeat is an update id whose copies differ in status,
    actual times or event time.  Stages follow the order Scheduled, then
    On Time or Delayed, then Departed, then Arrived or Cancelled; a
    message is backwards when its stage is lower than that of the
    flight's previous message in event order.
    """
    updates = read_table(spark, source, "flight_updates")
    copies = updates.groupBy("update_id").agg(
        F.count_distinct(
            F.struct(
                F.coalesce("status", F.lit("")),
                F.coalesce(F.unix_micros("actual_departure"), F.lit(-1)),
                F.coalesce(F.unix_micros("actual_arrival"), F.lit(-1)),
                F.unix_micros("updated_at"),
            )
        ).alias("versions")
    )
    messages = updates.dropDuplicates(["update_id"]).join(copies, "update_id")
    w = Window.partitionBy("flight_id").orderBy("updated_at", "update_id")
    flagged = messages.withColumn("stage", _stage("status")).withColumn(
        "backwards", F.coalesce(F.col("stage") < F.lag("stage").over(w), F.lit(False))
    )
    return flagged.groupBy(utc_date("updated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("backwards").alias("backwards"),
        F.count_if(F.col("versions") > 1).alias("conflicting_repeats"),
    )


# Reference SQL (DuckDB dialect) for the jobs above.
FLIGHT_STATUS_MERGE_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM flight_updates WHERE flight_id IN (SELECT flight_id FROM flights_v)),
last AS (SELECT flight_id, arg_max(status, (updated_at, update_id)) AS status, arg_max(update_id, (updated_at, update_id)) AS uid
         FROM u GROUP BY flight_id),
dep AS (SELECT flight_id, arg_max(actual_departure, (updated_at, update_id)) AS d FROM u WHERE actual_departure IS NOT NULL GROUP BY 1),
arr AS (SELECT flight_id, arg_max(actual_arrival, (updated_at, update_id)) AS a FROM u WHERE actual_arrival IS NOT NULL GROUP BY 1),
f AS (SELECT DISTINCT ON (flight_id) * FROM flights_v)
SELECT f.flight_id, coalesce(last.status, f.status) AS status, timezone('UTC', coalesce(dep.d, f.actual_departure)) AS actual_departure,
       timezone('UTC', coalesce(arr.a, f.actual_arrival)) AS actual_arrival, last.uid AS last_update_id
FROM f LEFT JOIN last USING (flight_id) LEFT JOIN dep USING (flight_id) LEFT JOIN arr USING (flight_id)
"""

FLIGHT_STATUS_HISTORY_SQL = """
SELECT update_id, flight_id, status, timezone('UTC', updated_at) AS valid_from,
       timezone('UTC', lead(updated_at) OVER (PARTITION BY flight_id ORDER BY updated_at, update_id)) AS valid_to,
       lead(updated_at) OVER (PARTITION BY flight_id ORDER BY updated_at, update_id) IS NULL AS is_current
FROM (SELECT DISTINCT ON (update_id) * FROM flight_updates)
"""

LATE_UPDATE_REPORT_SQL = """
SELECT CAST(timezone('UTC', updated_at) AS DATE) AS day, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(updated_at) > 3600000000)::BIGINT AS late,
       max(CAST(floor((epoch_us(received_at) - epoch_us(updated_at)) / 1000000.0) AS BIGINT)) AS max_lag_seconds
FROM (SELECT DISTINCT ON (update_id) * FROM flight_updates) GROUP BY 1
"""

STATUS_FEED_QUALITY_SQL = """
WITH v AS (SELECT update_id, count(DISTINCT (coalesce(status, ''), coalesce(epoch_us(actual_departure), -1),
                                            coalesce(epoch_us(actual_arrival), -1), epoch_us(updated_at))) AS versions
           FROM flight_updates GROUP BY update_id),
m AS (SELECT u.*, v.versions,
             CASE status WHEN 'Scheduled' THEN 0 WHEN 'On Time' THEN 1 WHEN 'Delayed' THEN 1 WHEN 'Departed' THEN 2
                         WHEN 'Arrived' THEN 3 WHEN 'Cancelled' THEN 3 END AS stage
      FROM (SELECT DISTINCT ON (update_id) * FROM flight_updates) u JOIN v USING (update_id)),
f AS (SELECT *, coalesce(stage < lag(stage) OVER (PARTITION BY flight_id ORDER BY updated_at, update_id), false) AS backwards FROM m)
SELECT CAST(timezone('UTC', updated_at) AS DATE) AS day, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE backwards)::BIGINT AS backwards, count(*) FILTER (WHERE versions > 1)::BIGINT AS conflicting_repeats
FROM f GROUP BY 1
"""
