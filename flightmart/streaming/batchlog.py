"""An idempotent per-batch log for ``foreachBatch`` sinks.

Each micro-batch writes its rows into its own ``batch_id=<n>`` partition
with dynamic partition overwrite.  When a query restarts and replays a
batch that was written but not committed, the replay overwrites the same
partition, so no row is applied twice.  Readers fold the partitions with
an associative merge (max or min by an event key), which makes the
result independent of how the stream was cut into batches.

To keep reads short on a long-running stream, every ``snapshot_every``
batches the log writes the folded state up to that batch as the batch's
partition and records its id in a small marker log.  Readers start at
the latest snapshot and prune older partitions by a literal filter on
``batch_id``; nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchLog:
    def __init__(self, path: str, snapshot_every: int | None = None):
        self.path = path.rstrip("/")
        self.snapshot_every = snapshot_every

    @property
    def _markers(self) -> str:
        return self.path + "_snapshots"

    def _write(self, rows: DataFrame, batch_id: int, path: str) -> None:
        (
            rows.withColumn("batch_id", F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    def write(self, rows: DataFrame, batch_id: int, fold: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Log one batch; with ``fold`` and a snapshot interval, every n-th batch logs the folded state."""
        spark = rows.sparkSession
        if fold is not None and self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            earlier = self.read(spark, before_batch=batch_id)
            state = fold(rows.unionByName(earlier.drop("batch_id"))) if earlier is not None else fold(rows)
            self._write(state, batch_id, self.path)
            self._write(spark.range(1).select(F.lit(True).alias("snapshot")), batch_id, self._markers)
        else:
            self._write(rows, batch_id, self.path)

    def _latest_snapshot(self, spark: SparkSession, before_batch: int | None) -> int | None:
        markers = _read_if_written(spark, self._markers)
        if markers is None:
            return None
        if before_batch is not None:
            markers = markers.where(F.col("batch_id") < before_batch)
        return markers.agg(F.max("batch_id")).first()[0]

    def read(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame | None:
        """Logged rows from the latest snapshot on (optionally only batches before ``before_batch``); None when empty."""
        df = _read_if_written(spark, self.path)
        if df is None:
            return None
        start = self._latest_snapshot(spark, before_batch)
        if start is not None:
            df = df.where(F.col("batch_id") >= start)
        if before_batch is not None:
            df = df.where(F.col("batch_id") < before_batch)
        return df


def _read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows under ``path``, or None when no batch has written any; every other error fails the batch."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
