"""The mart bound to catalog tables by a prefix and per-relation names gives the same answers."""

import uuid

from flightmart.plans import mart
from flightmart.sources.tables import SCHEMAS, TableSource

from .compare import assert_same_bag


def test_mart_reads_catalog_tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    prefix = f"src_{uuid.uuid4().hex[:6]}_"
    names = {"flights_v": "flights"}
    for name in SCHEMAS:
        physical = names.get(name, name)
        spark.catalog.createTable(f"{prefix}{physical}", path=f"{root}/{name}.parquet", source="parquet")
    bound = TableSource(catalog_prefix=prefix, names=tuple(names.items()))
    assert_same_bag(mart.answers(spark, bound).collect(), mart.answers(spark, root).collect())
