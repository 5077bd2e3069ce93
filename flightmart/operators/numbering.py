"""Positions of rows within their group, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.session import cut_lineage


def numbered(df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str = "place") -> DataFrame:
    """Adds each row's position, from 0, among the rows with the same ``keys``, sorted by ``order``.

    A plain window would sort a group in one task.  Here the rows are sorted over all tasks, each numbers its own run of
    a group, and the sizes of the runs before it are added.  Keys must not be null.
    """
    runs = df.repartitionByRange(*keys, *order).withColumn("run", F.spark_partition_id())
    runs = cut_lineage(runs)  # the numbers of runs hold for one shuffle only
    in_run = F.row_number().over(Window.partitionBy(*keys, "run").orderBy(*order)) - 1
    earlier = Window.partitionBy(*keys).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    sizes = runs.groupBy(*keys, "run").agg(F.count(F.lit(1)).alias("size"))
    sizes = sizes.select(*keys, "run", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    placed = runs.withColumn("in_run", in_run).join(sizes, [*keys, "run"])
    return placed.select(*df.columns, (F.col("before") + F.col("in_run")).alias(column))
