"""Writing warehouse tables.

Tables are catalog tables.  When a table is not yet known to the catalog,
it is created at an explicit location (by default under the session's
shared checkpoint folder, ``.../flightmart/warehouse/<name>``) so that a
rerun from a fresh session replaces the files instead of failing on an
existing folder.  Every load replaces the table; the partition refresh
replaces only the partitions its batch holds (dynamic partition
overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.utc import utc_date
from flightmart.session import state_path

PARTITION_COLUMN = "data_act_dep"


def default_location(spark: SparkSession, table: str) -> str:
    return state_path(spark, "warehouse", table.replace(".", "/"))


def table_location(spark: SparkSession, table: str) -> str | None:
    """Storage location of a catalog table, or None when the table does not exist."""
    if not spark.catalog.tableExists(table):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").select("data_type").collect()
    return rows[0][0] if rows else None


def replace_table(
    df: DataFrame,
    table: str,
    partition_by: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Replace ``table`` with the rows of ``df`` and return the table read back.

    An existing table keeps its location; a new one goes to ``location``
    or the default location under the shared folder.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    path = location or table_location(spark, table) or default_location(spark, table)
    writer.option("path", path).saveAsTable(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def snapshot_load(df: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Replace ``table`` with an unchanged copy of ``df`` (every row, every column)."""
    return replace_table(df, table, location=location)


def with_departure_date(flights: DataFrame) -> DataFrame:
    """Add ``data_act_dep``: the UTC calendar date of ``actual_departure`` (null when it is null)."""
    return flights.withColumn(PARTITION_COLUMN, utc_date("actual_departure"))


def _rebalanced(df: DataFrame) -> DataFrame:
    # Rebalance on the partition column: one writer per date in general,
    # while the adaptive planner splits a date that holds too many rows
    # into several files instead of one straggling task.
    return df.hint("rebalance", PARTITION_COLUMN)


def date_partitioned_load(flights: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Replace ``table`` with ``flights`` plus ``data_act_dep``, partitioned on it."""
    return replace_table(_rebalanced(with_departure_date(flights)), table, partition_by=PARTITION_COLUMN, location=location)


def partition_refresh(batch: DataFrame, table: str) -> DataFrame:
    """Reload a batch of flights into a date-partitioned table, replacing only the batch's dates.

    The table must exist (as written by ``date_partitioned_load``).  Rows
    of dates the batch does not hold are left untouched, files included;
    a null date is one partition like any other.
    """
    spark = batch.sparkSession
    columns = spark.table(table).columns
    rows = _rebalanced(with_departure_date(batch)).select(*columns)
    # insertInto follows the session's overwrite mode, so switch it to
    # dynamic for this one statement and put the caller's value back.
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def publish_results(results: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Replace the results table with the mart's (id, response) rows."""
    return replace_table(results.select(F.col("id").cast("int"), F.col("response").cast("string")), table, location=location)
