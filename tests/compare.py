"""Bag comparison of Spark rows with DuckDB rows."""

import datetime as dt
import decimal


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def bag(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_key)


def assert_same_bag(spark_rows, duck_rows):
    got, expected = bag(spark_rows), bag(duck_rows)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    assert got == expected
