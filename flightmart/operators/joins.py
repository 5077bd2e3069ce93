"""Size-checked broadcast of dimension relations.

The lookup relations (airports, aircraft types, seat maps, routes)
do not grow with the bookings, which makes them natural broadcast sides.
Rather than trusting that, ``dimension`` checks the optimizer's size
estimate of the relation (from file statistics, no job is run) and adds
the broadcast hint only below a bound.  Above it the relation is joined
like any other side: the adaptive planner measures it at run time and
picks a broadcast or a shuffled join with skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def dimension(df: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its estimated size is at most ``max_bytes``."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df
