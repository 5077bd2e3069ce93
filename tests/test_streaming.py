"""The status-feed streams, cut into several files and restarted midway."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from flightmart.plans import status
from flightmart.session import lasting_folder
from flightmart.sources.tables import read_table
from flightmart.streaming import feed

from .compare import assert_same_bag


def _staged_feed(data_dir: str, parts: int) -> tuple[str, list[str]]:
    """A folder with the relations of sf0.001 and the feed split into ``parts`` files in receipt order."""
    src = f"{data_dir}/sf0.001"
    folder = tempfile.mkdtemp(prefix="flightmart-feed-")
    for name in os.listdir(src):
        if name != "flight_updates.parquet":
            os.symlink(f"{src}/{name}", f"{folder}/{name}")
    table = pq.read_table(f"{src}/flight_updates.parquet").sort_by("received_at")
    size = -(-table.num_rows // parts)
    chunks = []
    for i in range(parts):
        path = f"{folder}/.part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        chunks.append(path)
    return folder, chunks


def _release(chunks, upto):
    """Publish the first ``upto`` files with increasing modification times, in receipt order."""
    for i, path in enumerate(chunks[:upto]):
        target = path.replace("/.part-", "/updates-")
        if not os.path.exists(target):
            shutil.copy(path, target)
            os.utime(target, (1_500_000_000 + i, 1_500_000_000 + i))


def test_stream_merge_survives_restart(spark, data_dir):
    folder, chunks = _staged_feed(data_dir, 4)
    state = tempfile.mkdtemp(prefix="flightmart-state-")
    _release(chunks, 2)
    feed.flight_updates_stream_merge(spark, folder, table="t_stream_restart", state_dir=state,
                                     file_pattern="updates-*.parquet", max_files_per_trigger=1)
    _release(chunks, 4)
    got = feed.flight_updates_stream_merge(spark, folder, table="t_stream_restart", state_dir=state,
                                           file_pattern="updates-*.parquet", max_files_per_trigger=1).collect()
    flights = read_table(spark, f"{data_dir}/sf0.001", "flights_v")
    updates = read_table(spark, f"{data_dir}/sf0.001", "flight_updates")
    expected = status.merged_status(flights, updates).collect()
    assert_same_bag(got, expected)
    batches = {r.batch_id for r in spark.read.parquet(f"{state}/states").select("batch_id").distinct().collect()}
    assert len(batches) == 4


def test_replayed_batch_is_applied_once(spark, data_dir):
    folder, chunks = _staged_feed(data_dir, 2)
    _release(chunks, 2)
    state = tempfile.mkdtemp(prefix="flightmart-state-")
    first = feed.flight_updates_stream_merge(spark, folder, table="t_stream_replay", state_dir=state,
                                             file_pattern="updates-*.parquet").collect()
    # Drop the commit of the last batch: the restart must replay it into the same log partition.
    commits = f"{state}/checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    again = feed.flight_updates_stream_merge(spark, folder, table="t_stream_replay", state_dir=state,
                                             file_pattern="updates-*.parquet").collect()
    assert_same_bag(again, first)


def test_hourly_counts_include_late_messages(spark, data_dir):
    folder, chunks = _staged_feed(data_dir, 3)
    _release(chunks, 3)
    got = feed.hourly_departures_stream(spark, folder, table="t_hourly", file_pattern="updates-*.parquet",
                                        max_files_per_trigger=1).collect()
    from .conftest import duck
    expected = duck(f"{data_dir}/sf0.001").execute(feed.HOURLY_DEPARTURES_SQL).fetchall()
    assert_same_bag(got, expected)


def test_alerts_emitted_once_across_batches(spark, data_dir):
    folder, chunks = _staged_feed(data_dir, 3)
    _release(chunks, 3)
    state = tempfile.mkdtemp(prefix="flightmart-state-")
    settled = feed.delayed_departure_alerts(spark, folder, table="t_alerts", state_dir=state,
                                            file_pattern="updates-*.parquet", max_files_per_trigger=1).collect()
    emitted = spark.read.parquet(f"{state}/emitted").collect()
    ids = [r.flight_id for r in emitted]
    assert len(ids) == len(set(ids))
    from .conftest import duck
    expected = duck(f"{data_dir}/sf0.001").execute(feed.DELAYED_DEPARTURE_ALERTS_SQL).fetchall()
    assert_same_bag(settled, expected)


def test_watermarked_counts_close_hours_once(spark, data_dir):
    folder, chunks = _staged_feed(data_dir, 4)
    _release(chunks, 4)
    got = feed.watermarked_departure_counts(spark, folder, table="t_closed", file_pattern="updates-*.parquet",
                                            max_files_per_trigger=1).collect()
    keys = [(r.departure_city, r.hour_start) for r in got]
    assert len(keys) == len(set(keys))
    exact = {
        (r.departure_city, r.hour_start): r.departures
        for r in feed.hourly_departures_stream(spark, folder, table="t_hourly2", file_pattern="updates-*.parquet").collect()
    }
    for r in got:
        assert 0 < r.departures <= exact[(r.departure_city, r.hour_start)]


def test_snapshots_keep_the_same_result(spark, data_dir):
    folder, chunks = _staged_feed(data_dir, 5)
    _release(chunks, 5)
    state = tempfile.mkdtemp(prefix="flightmart-state-")
    got = feed.flight_updates_stream_merge(spark, folder, table="t_stream_snap", state_dir=state,
                                           file_pattern="updates-*.parquet", max_files_per_trigger=1,
                                           snapshot_every=2).collect()
    flights = read_table(spark, f"{data_dir}/sf0.001", "flights_v")
    updates = read_table(spark, f"{data_dir}/sf0.001", "flight_updates")
    assert_same_bag(got, status.merged_status(flights, updates).collect())
    snapshots = sorted(r.batch_id for r in spark.read.parquet(f"{state}/states_snapshots").collect())
    assert snapshots == [2, 4]


def test_files_out_of_receipt_order_lose_nothing(spark, data_dir):
    folder, chunks = _staged_feed(data_dir, 4)
    for i, path in enumerate(reversed(chunks)):
        target = path.replace("/.part-", "/updates-")
        shutil.copy(path, target)
        os.utime(target, (1_500_000_000 + i, 1_500_000_000 + i))
    got = feed.flight_updates_stream_merge(spark, folder, table="t_stream_reversed",
                                           file_pattern="updates-*.parquet", max_files_per_trigger=1).collect()
    flights = read_table(spark, f"{data_dir}/sf0.001", "flights_v")
    updates = read_table(spark, f"{data_dir}/sf0.001", "flight_updates")
    assert_same_bag(got, status.merged_status(flights, updates).collect())


def test_watermark_drops_messages_for_closed_hours(spark, tmp_path):
    """Made-up feed: a departure for the 10:00 hour arrives after that hour has been emitted."""
    import datetime as dt

    import pyarrow as pa

    from .tables import flight, ts, write_tables

    folder = write_tables(spark, {"flights_v": [flight(i, dep="A") for i in range(1, 6)]})
    os.remove(f"{folder}/flight_updates.parquet")

    def msg(uid, fid, dep):
        t = ts(dep)
        return {"update_id": uid, "flight_id": fid, "status": "Departed", "actual_departure": t,
                "actual_arrival": None, "updated_at": t, "received_at": t}

    schema = pa.schema([("update_id", pa.int64()), ("flight_id", pa.int64()), ("status", pa.string()),
                        ("actual_departure", pa.timestamp("us", tz="UTC")), ("actual_arrival", pa.timestamp("us", tz="UTC")),
                        ("updated_at", pa.timestamp("us", tz="UTC")), ("received_at", pa.timestamp("us", tz="UTC"))])
    batches = [
        [msg(1, 1, "2016-09-01T10:05:00"), msg(2, 2, "2016-09-01T14:00:00")],
        [msg(4, 4, "2016-09-01T16:10:00")],
        [msg(3, 3, "2016-09-01T10:30:00"), msg(5, 5, "2016-09-01T20:00:00")],
    ]
    for i, rows in enumerate(batches):
        path = f"{folder}/updates-{i}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (1_500_000_000 + i, 1_500_000_000 + i))
    got = feed.watermarked_departure_counts(spark, folder, table="t_closed_hours", file_pattern="updates-*.parquet",
                                            max_files_per_trigger=1).collect()
    hours = {(r.hour_start.replace(tzinfo=None) if r.hour_start.tzinfo else r.hour_start): r.departures for r in got}
    assert hours == {dt.datetime(2016, 9, 1, 10): 1, dt.datetime(2016, 9, 1, 14): 1, dt.datetime(2016, 9, 1, 16): 1}


def test_feed_may_be_a_folder_of_part_files(spark, data_dir):
    folder, _ = _staged_feed(data_dir, 1)
    dataset = f"{folder}/flight_updates.parquet"
    spark.read.parquet(f"{data_dir}/sf0.001/flight_updates.parquet").repartition(3).write.parquet(dataset)
    for job in (feed.hourly_departures_stream, feed.delayed_departure_alerts, feed.flight_updates_stream_merge):
        got = job(spark, folder, table="t_from_parts").collect()
        assert got
        assert_same_bag(got, job(spark, f"{data_dir}/sf0.001", table="t_from_file").collect())


def test_default_starts_go_on_where_the_last_one_stopped(spark, data_dir):
    """The second start finds nothing new, and a file that arrives later is all that the third one reads."""
    folder = tempfile.mkdtemp(prefix="flightmart-feed-")
    updates = spark.read.parquet(f"{data_dir}/sf0.001/flight_updates.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/flights_v.parquet").write.parquet(f"{folder}/flights_v.parquet")
    middle = updates.approxQuantile("update_id", [0.5], 0.0)[0]
    for part, rows in enumerate((updates.where(F.col("update_id") <= middle), updates.where(F.col("update_id") > middle))):
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/flight_updates.parquet")
        for _ in range(2):
            found = feed.delayed_departure_alerts(spark, folder, table="t_default_alerts").collect()
            batches = os.listdir(f"{lasting_folder(spark, 'delayed_departure_alerts', folder, feed.FEED_FILES, 't_default_alerts')}/checkpoint/commits".removeprefix("file:"))
            assert len([b for b in batches if b.isdigit()]) == part + 1
    assert {r.flight_id for r in found} == {r.flight_id for r in feed.delayed_departure_alerts(spark, f"{data_dir}/sf0.001").collect()}
