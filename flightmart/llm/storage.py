"""Intermediate tables in the shared folder, so that a lost executor never costs a recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightmart.session import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and return a frame that reads it.

    The files stay there: the returned frame is lazy and needs them.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
