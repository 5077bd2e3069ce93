"""Structured Streaming jobs over the flight status feed.

The feed is a folder of Parquet files of ``flight_updates`` rows in
order of receipt.  Every job runs with a checkpoint location in the
shared checkpoint folder, the same one for every run of a job on one feed and
table, so it can stop and restart without losing or re-applying a message; the default trigger processes what is available
and stops (``availableNow``), and a long-running deployment passes a
processing-time trigger instead.

* ``flight_updates_stream_merge`` keeps the flights table current: each
  micro-batch drops repeated update ids, is reduced to one state row per
  flight (last message and last actual times by event time), logged per
  batch, and folded with the same associative max-by merge as the batch
  job.  A repeat that lands in a later batch is harmless because the
  merge is idempotent, so no cross-batch state or watermark is needed and
  no message is ever dropped for arriving late or out of file order.
* ``hourly_departures_stream`` counts departed flights per origin city
  and UTC hour, late messages included (no watermark: the state is one
  entry per departed flight-hour).
* ``watermarked_departure_counts`` closes each event-time hour once the
  watermark passes it and drops later messages (append mode).
* ``delayed_departure_alerts`` emits one alert per flight that left more
  than an hour late, exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.utc import utc_hour_start, whole_minutes_between
from flightmart.operators.relations import distinct_flights
from flightmart.plans.status import apply_states, fold_states, latest_state
from flightmart.session import lasting_folder
from flightmart.sources.tables import TableSource, as_source, read_table, schema_of
from flightmart.sources.warehouse import replace_table
from flightmart.streaming.batchlog import BatchLog

# The brackets make it a pattern: a stream takes a single file only as the match of one.
FEED_FILES = "flight_updates[.]parquet"


def status_feed(
    spark: SparkSession,
    folder: str,
    file_pattern: str = FEED_FILES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The status feed as a stream: what matches ``file_pattern`` in ``folder``, Parquet files or folders of them."""
    reader = spark.readStream.schema(schema_of("flight_updates"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{file_pattern}")


def _feed_folder(source: "TableSource | str") -> str:
    src = as_source(source)
    if src.root is None:
        raise ValueError("the status feed is read from a folder of files")
    return src.root


def _run(query, trigger: dict | None):
    writer = query.trigger(**(trigger or {"availableNow": True}))
    handle = writer.start()
    if (trigger or {"availableNow": True}).get("availableNow"):
        handle.awaitTermination()
    return handle


def flight_updates_stream_merge(
    spark: SparkSession,
    source: "TableSource | str",
    table: str = "flightmart_flight_status_stream",
    state_dir: str | None = None,
    file_pattern: str = FEED_FILES,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    snapshot_every: int = 50,
) -> DataFrame:
    """Stream the status feed into the flights table; returns the table once the available feed is applied."""
    state_dir = state_dir or lasting_folder(spark, "flight_updates_stream_merge", _feed_folder(source), file_pattern, table)
    log = BatchLog(f"{state_dir}/states", snapshot_every=snapshot_every)
    feed = status_feed(spark, _feed_folder(source), file_pattern, max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.write(latest_state(batch.dropDuplicates(["update_id"])), batch_id, fold=fold_states)
        # A long-running stream also rewrites the table at every snapshot.
        if trigger and snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0:
            replace_table(current_flight_status(spark, source, state_dir), table)

    _run(feed.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{state_dir}/checkpoint"), trigger)
    return replace_table(current_flight_status(spark, source, state_dir), table)


def current_flight_status(spark: SparkSession, source: "TableSource | str", state_dir: str) -> DataFrame:
    """The flights table as of the batches logged so far under ``state_dir``."""
    flights = read_table(spark, source, "flights_v")
    logged = BatchLog(f"{state_dir}/states").read(spark)
    if logged is None:
        return apply_states(flights, latest_state(spark.createDataFrame([], schema_of("flight_updates"))))
    return apply_states(flights, fold_states(logged.drop("batch_id")))


def _departed(feed: DataFrame, flights: DataFrame) -> DataFrame:
    origin = distinct_flights(flights).select("flight_id", "departure_city")
    departed = feed.where((F.col("status") == "Departed") & F.col("actual_departure").isNotNull())
    return departed.join(origin, "flight_id")


def hourly_departures_stream(
    spark: SparkSession,
    source: "TableSource | str",
    table: str = "flightmart_hourly_departures",
    state_dir: str | None = None,
    file_pattern: str = FEED_FILES,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    snapshot_every: int = 50,
) -> DataFrame:
    """Departed flights per origin city and UTC hour, updated by late messages however late."""
    state_dir = state_dir or lasting_folder(spark, "hourly_departures_stream", _feed_folder(source), file_pattern, table)
    log = BatchLog(f"{state_dir}/counts", snapshot_every=snapshot_every)
    flights = read_table(spark, source, "flights_v")
    feed = status_feed(spark, _feed_folder(source), file_pattern, max_files_per_trigger)
    hours = (
        _departed(feed, flights)
        .select("departure_city", utc_hour_start("actual_departure").alias("hour_start"), "flight_id")
        .dropDuplicates(["departure_city", "hour_start", "flight_id"])
        .groupBy("departure_city", "hour_start")
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    query = (
        hours.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: log.write(batch, batch_id, fold=_latest_counts))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    _run(query, trigger)
    logged = log.read(spark)
    if logged is None:
        return replace_table(spark.createDataFrame([], "departure_city string, hour_start timestamp, departures bigint"), table)
    return replace_table(_latest_counts(logged.drop("batch_id")), table)


def _latest_counts(counts: DataFrame) -> DataFrame:
    # Counts only grow, so the latest value of a key is its largest.
    return counts.groupBy("departure_city", "hour_start").agg(F.max("departures").alias("departures"))


def watermarked_departure_counts(
    spark: SparkSession,
    source: "TableSource | str",
    table: str = "flightmart_closed_hour_departures",
    state_dir: str | None = None,
    lateness: str = "2 hours",
    file_pattern: str = FEED_FILES,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Departures per origin city and event-time hour, each hour emitted once after the watermark passes it.

    The watermark trails the latest actual departure seen by ``lateness``.
    An hour is emitted once, in the batch after the watermark passes its
    end; messages for an hour already emitted are dropped (Spark guarantees
    to count every message within ``lateness`` and drops later ones from
    the following batch on).  Hours the watermark has not yet passed are
    not in the output.
    """
    state_dir = state_dir or lasting_folder(spark, "watermarked_departure_counts", _feed_folder(source), file_pattern, table)
    log = BatchLog(f"{state_dir}/closed_hours")
    flights = read_table(spark, source, "flights_v")
    origin = distinct_flights(flights).select("flight_id", "departure_city")
    feed = status_feed(spark, _feed_folder(source), file_pattern, max_files_per_trigger)
    departed = (
        feed.where((F.col("status") == "Departed") & F.col("actual_departure").isNotNull())
        .withWatermark("actual_departure", lateness)
        .dropDuplicatesWithinWatermark(["flight_id"])
        .join(origin, "flight_id")
    )
    counts = departed.groupBy(F.window("actual_departure", "1 hour").alias("w"), "departure_city").agg(
        F.count(F.lit(1)).alias("departures")
    ).select("departure_city", F.col("w.start").alias("hour_start"), "departures")
    query = (
        counts.writeStream.outputMode("append")
        .foreachBatch(lambda batch, batch_id: log.write(batch, batch_id))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    _run(query, trigger)
    logged = log.read(spark)
    if logged is None:
        return replace_table(spark.createDataFrame([], "departure_city string, hour_start timestamp, departures bigint"), table)
    return replace_table(logged.drop("batch_id"), table)


def delayed_departure_alerts(
    spark: SparkSession,
    source: "TableSource | str",
    table: str = "flightmart_delay_alerts",
    state_dir: str | None = None,
    late_after_minutes: int = 60,
    file_pattern: str = FEED_FILES,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    snapshot_every: int = 50,
) -> DataFrame:
    """One alert per flight whose first departure message shows it left more than an hour late.

    Each micro-batch finds, per flight, its earliest departure message
    (by event time) and logs it; an alert is emitted in the batch where a
    flight first crosses the threshold and never again, also after a
    restart (emitted alerts are logged per batch).  The returned table is
    the settled result from every flight's earliest departure message.
    """
    state_dir = state_dir or lasting_folder(spark, "delayed_departure_alerts", _feed_folder(source), file_pattern, table)
    firsts = BatchLog(f"{state_dir}/first_departures", snapshot_every=snapshot_every)
    emitted = BatchLog(f"{state_dir}/emitted")
    flights = distinct_flights(read_table(spark, source, "flights_v")).select(
        "flight_id", "flight_no", "departure_city", "scheduled_departure"
    )
    feed = status_feed(spark, _feed_folder(source), file_pattern, max_files_per_trigger)
    departed = feed.where((F.col("status") == "Departed") & F.col("actual_departure").isNotNull())

    def alert(batch: DataFrame, batch_id: int) -> None:
        key = F.struct("updated_at", "update_id")
        first = batch.dropDuplicates(["update_id"]).groupBy("flight_id").agg(
            F.min(key).alias("first_key"), F.min_by("actual_departure", key).alias("actual_departure")
        )
        firsts.write(first, batch_id, fold=_earliest)
        # an earlier batch may hold an earlier message of the same flight
        known = _earliest(firsts.read(spark, before_batch=batch_id + 1).drop("batch_id")).join(first.select("flight_id"), "flight_id", "left_semi")
        delayed = (
            known.join(flights, "flight_id")
            .withColumn("delay_minutes", whole_minutes_between("actual_departure", "scheduled_departure"))
            .where(_later_than(late_after_minutes))
            .select("flight_id", "flight_no", "departure_city", "delay_minutes")
        )
        done = emitted.read(spark, before_batch=batch_id)
        if done is not None:
            delayed = delayed.join(done.select("flight_id"), "flight_id", "left_anti")
        emitted.write(delayed, batch_id)

    _run(departed.writeStream.foreachBatch(alert).option("checkpointLocation", f"{state_dir}/checkpoint"), trigger)
    logged = firsts.read(spark)
    if logged is None:
        logged = spark.createDataFrame([], "flight_id bigint, actual_departure timestamp")
    else:
        logged = _earliest(logged.drop("batch_id")).select("flight_id", "actual_departure")
    settled = (
        logged.join(flights, "flight_id")
        .withColumn("delay_minutes", whole_minutes_between("actual_departure", "scheduled_departure"))
        .where(_later_than(late_after_minutes))
        .select("flight_id", "flight_no", "departure_city", "delay_minutes")
    )
    return replace_table(settled, table)


def _later_than(minutes: int) -> Column:
    """Whether a flight left more than so many minutes late, to the microsecond."""
    return F.unix_micros("actual_departure") - F.unix_micros("scheduled_departure") > minutes * 60_000_000


def _earliest(firsts: DataFrame) -> DataFrame:
    """Fold logged first-departure rows: the earliest message per flight by event key."""
    return firsts.groupBy("flight_id").agg(
        F.min("first_key").alias("first_key"), F.min_by("actual_departure", "first_key").alias("actual_departure")
    )


# Reference SQL (DuckDB dialect) for the settled results of the streams above.
HOURLY_DEPARTURES_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM flight_updates WHERE status = 'Departed' AND actual_departure IS NOT NULL),
f AS (SELECT DISTINCT ON (flight_id) flight_id, departure_city FROM flights_v)
SELECT f.departure_city, date_trunc('hour', timezone('UTC', u.actual_departure)) AS hour_start, count(DISTINCT u.flight_id)::BIGINT AS departures
FROM u JOIN f USING (flight_id) GROUP BY 1, 2
"""

DELAYED_DEPARTURE_ALERTS_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM flight_updates WHERE status = 'Departed' AND actual_departure IS NOT NULL),
first AS (SELECT flight_id, arg_min(actual_departure, (updated_at, update_id)) AS dep FROM u GROUP BY flight_id),
f AS (SELECT DISTINCT ON (flight_id) * FROM flights_v),
d AS (SELECT f.flight_id, f.flight_no, f.departure_city,
             CAST(floor((epoch_us(first.dep) - epoch_us(f.scheduled_departure)) / 60000000.0) AS BIGINT) AS delay_minutes
      FROM first JOIN f USING (flight_id)
      WHERE epoch_us(first.dep) - epoch_us(f.scheduled_departure) > 3600000000)
SELECT * FROM d
"""
