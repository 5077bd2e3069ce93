"""Warehouse loads: replacement, partitions, pruning, slices and refresh."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from flightmart.sources.extract import slice_predicates
from flightmart.sources.warehouse import date_partitioned_load, partition_refresh, snapshot_load
from flightmart.sources.tables import read_table

from .tables import flight, write_tables


def _name(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_snapshot_replaces_not_appends(spark, data_dir):
    seats = read_table(spark, f"{data_dir}/sf0.001", "seats")
    table = _name("seats")
    snapshot_load(seats, table)
    again = snapshot_load(seats, table)
    assert again.count() == seats.count()
    assert again.schema == seats.schema


def test_partitioned_load_keeps_nulls_and_drops_old_dates(spark):
    fl = [
        flight(1, status="Departed", actual_departure="2016-09-01T23:30:00"),
        flight(2, status="Departed", actual_departure="2016-09-02T00:30:00"),
        flight(3, status="Scheduled"),
    ]
    root = write_tables(spark, {"flights_v": fl})
    table = _name("flights")
    loaded = date_partitioned_load(read_table(spark, root, "flights_v"), table)
    got = sorted((r.flight_id, r.data_act_dep) for r in loaded.collect())
    assert got == [(1, dt.date(2016, 9, 1)), (2, dt.date(2016, 9, 2)), (3, None)]
    fewer = write_tables(spark, {"flights_v": fl[1:]})
    reloaded = date_partitioned_load(read_table(spark, fewer, "flights_v"), table)
    assert sorted(r.flight_id for r in reloaded.collect()) == [2, 3]
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first().data_type
    parts = {p for p in os.listdir(location.replace("file:", "")) if p.startswith("data_act_dep=")}
    assert parts == {"data_act_dep=2016-09-02", "data_act_dep=__HIVE_DEFAULT_PARTITION__"}


def test_date_filter_prunes_partitions(spark, data_dir):
    table = _name("flights")
    date_partitioned_load(read_table(spark, f"{data_dir}/sf0.001", "flights_v"), table)
    plan = spark.table(table).where(F.col("data_act_dep") == dt.date(2016, 9, 13))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(data_act_dep" in plan


def test_refresh_replaces_only_batch_dates(spark):
    fl = [
        flight(1, status="Departed", actual_departure="2016-09-01T10:00:00"),
        flight(2, status="Departed", actual_departure="2016-09-02T10:00:00"),
        flight(3, status="Scheduled"),
    ]
    root = write_tables(spark, {"flights_v": fl})
    table = _name("flights")
    date_partitioned_load(read_table(spark, root, "flights_v"), table)
    batch_root = write_tables(spark, {"flights_v": [flight(4, status="Departed", actual_departure="2016-09-02T11:00:00")]})
    after = partition_refresh(read_table(spark, batch_root, "flights_v"), table)
    assert sorted(r.flight_id for r in after.collect()) == [1, 3, 4]


def test_slices_cover_every_value_once(spark):
    df = spark.range(-5, 120).select(F.when(F.col("id") % 17 == 0, None).otherwise(F.col("id")).alias("k"))
    for slices in (1, 2, 3, 7, 50):
        preds = slice_predicates("k", 0, 100, slices)
        hits = df.select(sum(F.coalesce(F.expr(p), F.lit(False)).cast("int") for p in preds).alias("hits")) if len(preds) > 1 else None
        if hits is None:
            continue
        assert {r.hits for r in hits.collect()} == {1}


def test_questions_prune_the_partitioned_flights_table(spark, data_dir):
    from flightmart.plans import network, operations
    from flightmart.sources.tables import TableSource

    root = f"{data_dir}/sf0.001"
    table = _name("wh_flights")
    date_partitioned_load(read_table(spark, root, "flights_v"), table)
    bound = TableSource(catalog_prefix="", names=(("flights_v", table),))
    for query in (network.destinations_on_day, operations.daily_departures):
        df = query(spark, bound)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(data_act_dep" in plan
        assert sorted(df.collect()) == sorted(query(spark, root).collect())


def test_jdbc_extract_passes_slices_and_declared_schema(spark, data_dir, monkeypatch):
    """The database reader is replaced by one over the test files; the call it receives is checked."""
    from pyspark.sql import DataFrameReader

    from flightmart.sources.extract import extract_relation
    from flightmart.sources.tables import SCHEMAS, schema_of

    calls = []

    def fake_jdbc(self, url, table, predicates=None, properties=None, **kwargs):
        calls.append((url, table, predicates, properties))
        frame = spark.read.parquet(f"{data_dir}/sf0.001/flights_v.parquet")
        # the database hands back loosely typed columns; the extractor casts them
        return frame.select(*[frame[c].cast("string").alias(c) for c in frame.columns])

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    df = extract_relation(
        spark, "jdbc:postgresql://db/bookings", "flights_v",
        properties={"user": "u"}, slice_column="flight_id", lower=1_000_000, upper=1_000_100, slices=4,
    )
    assert df.schema == schema_of("flights_v")
    url, table, predicates, props = calls[0]
    assert (url, table) == ("jdbc:postgresql://db/bookings", "flights_v")
    assert len(predicates) == 4 and "IS NULL" in predicates[0]
    assert props["customSchema"] == SCHEMAS["flights_v"] and props["user"] == "u" and "fetchsize" in props
    assert df.count() == spark.read.parquet(f"{data_dir}/sf0.001/flights_v.parquet").count()
