"""Answers do not depend on the order of input rows or how files are split."""

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq

from flightmart.plans import bookings, mart

from .compare import assert_same_bag


def _shuffled_copy(src: str) -> str:
    folder = tempfile.mkdtemp(prefix="flightmart-shuffled-")
    rng = np.random.default_rng(11)
    for name in os.listdir(src):
        if not name.endswith(".parquet"):
            continue
        table = pq.read_table(f"{src}/{name}")
        table = table.take(rng.permutation(table.num_rows))
        pq.write_table(table, f"{folder}/{name}", row_group_size=max(1, table.num_rows // 7))
    return folder


def test_mart_ignores_row_order_and_file_splits(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    shuffled = _shuffled_copy(src)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        assert_same_bag(mart.answers(spark, shuffled).collect(), mart.answers(spark, src).collect())
        assert_same_bag(bookings.party_repeats(spark, shuffled).collect(), bookings.party_repeats(spark, src).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
