"""Extracting source relations with a declared schema.

For a database (JDBC) source, the relation is read in parallel slices of
a numeric column.  The slices are explicit predicates: the first takes
values below the first boundary *and* nulls, the last takes values at or
above the last boundary, and the ones between are half-open ranges, so
every row lands in exactly one slice whatever the bounds and the number
of slices.  File sources are already split into parallel tasks by the
reader (``spark.sql.files.maxPartitionBytes``), so they are read once with
the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightmart.sources.tables import SCHEMAS, TableSource, as_source, conform


def slice_predicates(column: str, lower: int, upper: int, slices: int) -> list[str]:
    """SQL predicates that split ``column`` into ``slices`` disjoint, covering ranges."""
    slices = min(slices, upper - lower)
    if slices <= 1:
        return ["1 = 1"]
    step = (upper - lower) / slices
    bounds = [lower + int(round(step * i)) for i in range(1, slices)]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def extract_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    dbtable: str | None = None,
    properties: dict[str, str] | None = None,
    slice_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    slices: int = 1,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a database relation in parallel slices and cast it to its declared schema."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if name in SCHEMAS:
        props.setdefault("customSchema", SCHEMAS[name])
    table = dbtable or name
    if slice_column and lower is not None and upper is not None and slices > 1:
        df = spark.read.jdbc(url, table, predicates=slice_predicates(slice_column, lower, upper, slices), properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return conform(df, name) if name in SCHEMAS else df


def extract_relation(
    spark: SparkSession,
    source: "TableSource | str",
    name: str = "flights_v",
    **jdbc_options,
) -> DataFrame:
    """Read a whole source relation with its declared schema, every row once.

    ``source`` is a folder or ``TableSource`` for file and catalog
    relations, or a ``jdbc:`` URL for a database (extra keyword options go
    to ``extract_jdbc``).
    """
    if isinstance(source, str) and source.startswith("jdbc:"):
        return extract_jdbc(spark, source, name, **jdbc_options)
    return as_source(source).read(spark, name)
