"""Extremes and top-k over aggregated relations.

``at_extreme`` keeps every row tied at the maximum or minimum of a metric.
The extreme is a scalar subquery planned together with the main query,
so nothing is collected to the driver and the whole job stays one plan;
the subquery's input is a small aggregate, and Spark reuses its exchange.
``first_by`` and ``top_k`` break ties by ascending keys and compile to a
distributed ``TakeOrderedAndProject`` (each task keeps k rows, then one
merge), never a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def at_extreme(df: DataFrame, metric: str, largest: bool = True) -> DataFrame:
    """Rows whose ``metric`` equals its maximum (or minimum); null metrics never win."""
    candidates = df.where(F.col(metric).isNotNull())
    extreme = candidates.agg((F.max if largest else F.min)(metric)).scalar()
    return candidates.where(F.col(metric) == extreme)


def first_by(df: DataFrame, metric: str, keys: Sequence[str], largest: bool = True) -> DataFrame:
    """The single row with the largest (or smallest) metric; ties go to the smallest keys."""
    return top_k(df, metric, keys, 1, largest)


def top_k(df: DataFrame, metric: str, keys: Sequence[str], k: int, largest: bool = True) -> DataFrame:
    """The k rows with the largest (or smallest) metric, ties by ascending keys; nulls never rank."""
    order: list[Column] = [F.col(metric).desc() if largest else F.col(metric).asc()]
    order += [F.col(key).asc() for key in keys]
    return df.where(F.col(metric).isNotNull()).orderBy(*order).limit(k)
