"""Bucketed numbering and running aggregates equal plain window functions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dinerops.operators.ordering import assign_sequence, first_per_key, running


def _frame(spark, n, keys, seed):
    rnd = random.Random(seed)
    ids = rnd.sample(range(10 * n), n)
    rows = [(i, rnd.choice(keys), rnd.choice([None, rnd.randint(-5, 50)])) for i in ids]
    df = spark.createDataFrame(rows, "request_id long, k string, v int")
    return df.withColumn("call_order", F.col("request_id"))


@pytest.mark.parametrize("width,seed", [(1, 1), (7, 2), (1000, 3)])
def test_sequence_and_running_equal_windows(spark, width, seed):
    # One key carries most rows, as a hot key would.
    df = _frame(spark, 400, ["hot"] * 6 + ["a", "b", None], seed)
    df = df.withColumn("call_bucket", F.floor(F.col("request_id") / width).cast("long"))
    w = Window.partitionBy("k").orderBy("request_id")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.select(
        "request_id",
        F.row_number().over(w).alias("seq"),
        F.coalesce(F.sum("v").over(upto), F.lit(0)).alias("rs"),
        F.max("v").over(before).alias("mx"),
    )
    got = assign_sequence(df, "seq", ["k"])
    got = running(got, ["k"], F.col("v"), "rs")
    got = running(got, ["k"], F.col("v"), "mx", how="max", inclusive=False).select("request_id", "seq", "rs", "mx")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_global_sequence_is_dense(spark):
    df = _frame(spark, 300, ["x"], 4).withColumn("call_bucket", F.floor(F.col("request_id") / 16).cast("long"))
    got = assign_sequence(df, "seq", base=F.lit(100)).orderBy("request_id").select("seq").collect()
    assert [r.seq for r in got] == list(range(101, 401))


def test_sparse_order_is_shared_evenly(spark):
    """Ids far apart, one key holding nearly all rows: numbers stay dense in any number of ranges."""
    ids = [k * k * 1_000_003 % 2**62 for k in range(1, 4001)]
    df = spark.createDataFrame([(i, "hot" if k % 50 else None) for k, i in enumerate(ids)], "call_order long, k string")
    got = assign_sequence(df, "seq", ["k"]).collect()
    for key in ("hot", None):
        mine = sorted((r.call_order, r.seq) for r in got if r.k == key)
        assert [n for _, n in mine] == list(range(1, len(mine) + 1))


def test_first_per_key_skips_null_keys(spark):
    df = spark.createDataFrame([(3, "a", 1), (1, "a", 2), (2, None, 3), (5, "b", 4)],
                               "call_order long, k string, v int")
    got = {tuple(r) for r in first_per_key(df, ["k"], ["v"]).collect()}
    assert got == {("a", 1, 2), ("b", 5, 4)}
