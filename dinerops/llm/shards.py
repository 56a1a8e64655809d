"""A uniform shuffle of a table into shards of exact size.

1. Each block of input rows is permuted on its own.
2. How many rows a block sends to each shard is drawn from the multivariate hypergeometric
   distribution, as a shuffle of the whole table would give.  The draws form a small matrix
   of blocks and shards, whose columns add up to the exact sizes of the shards.
3. Each shard is permuted again.  It is numbered in many parts for that, so that no task
   sorts a whole shard.
4. Steps 1 to 3 handle row numbers only.  The rows then get their places by a join, so that
   long texts are exchanged once at most.

The numbers of rows in two shards differ by one at most.  The first table written keeps the
block and number of each row, so tasks that run again after a loss make the same choices.
Repeated rows are dealt one by one.  An empty table gives an empty result.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerops.sources.staging import stage

BLOCKS = 4096  # blocks at most; more input partitions share them
PART = 50_000  # rows of a shard that one task numbers, on average
_DRAWN = 10**9  # from so many rows on, NumPy draws no hypergeometric numbers


def _share(random: np.random.Generator, own: int, others: int, n: int) -> int:
    """How many of n rows, drawn from two kinds without putting any back, are of the first kind.

    For any number of rows: all outcomes within 12 standard deviations of the likeliest one are
    weighed.  The rest has a probability below what a float can tell from zero.
    """
    total = own + others
    least, most = max(0, n - others), min(n, own)
    if least == most:
        return least
    middle = min(most, max(least, (n + 1) * (own + 1) // (total + 2)))
    reach = 12 * int(np.sqrt(n * (own / total) * (others / total) * ((total - n) / (total - 1)))) + 50
    k = np.arange(max(least, middle - reach), min(most, middle + reach), dtype=np.float64)
    # The logarithm of how much likelier k + 1 is than k.
    steps = np.log(own - k) + np.log(n - k) - np.log(k + 1) - np.log(others - n + k + 1)
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    ends = np.cumsum(np.exp(weight - weight.max()))
    return max(least, middle - reach) + int(np.searchsorted(ends, random.random() * ends[-1], "right"))


def draw(blocks: dict[int, int], shards: int, seed: int) -> Iterator[tuple[int, list[int]]]:
    """For each block the number of rows that it sends to each shard."""
    random = np.random.default_rng(seed)
    total = sum(blocks.values())
    left = total // shards + (np.arange(shards) < total % shards)
    for block, n in sorted(blocks.items()):
        if left.sum() < _DRAWN:
            sent = random.multivariate_hypergeometric(left, n)
        else:
            sent, others = np.zeros(shards, np.int64), int(left.sum())
            for k, own in enumerate(left.tolist()):
                others -= own
                sent[k] = _share(random, own, others, n - int(sent.sum()))
        left = left - sent
        yield block, sent.tolist()


def shuffle_into_shards(docs: DataFrame, shards: int = 24, seed: int = 7) -> DataFrame:
    """The given rows with ``shard`` (from 0) and ``slot``, their place in it (from 0, without gaps).

    Columns of these names are replaced.
    """
    spark = docs.sparkSession
    rows = stage(
        docs.select(
            F.struct("*").alias("doc"), (F.spark_partition_id() % BLOCKS).alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shards", compression="zstd",
    )
    counts = {r[0]: r[1] for r in rows.groupBy("block").count().collect()}
    matrix = [
        {"of": block, "ends": np.cumsum(sent).tolist()} for block, sent in draw(counts, shards, seed)
    ] if counts else []
    sent = spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(matrix)), "array<struct<of: int, ends: array<bigint>>>"))
    )
    local = Window.partitionBy("block").orderBy(F.xxhash64("row", F.lit(seed)), "row")
    dealt = (
        rows.select("block", "row").withColumn("place", F.row_number().over(local))
        .join(F.broadcast(sent), F.col("block") == F.col("of"))  # BLOCKS rows at most
        .select("row", F.size(F.filter("ends", lambda end: end < F.col("place"))).alias("shard"))
    )
    parts = max(1, sum(counts.values()) // (shards * PART))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("row", F.lit(seed + 1)), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = dealt.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base")
    )
    again = Window.partitionBy("shard", "part").orderBy(F.xxhash64("row", F.lit(seed + 2)), "row")
    places = dealt.withColumn("place", F.row_number().over(again)).join(base, ["shard", "part"]).select(
        "row", "shard", (F.col("base") + F.col("place") - 1).alias("slot")
    )
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return rows.select("doc", "row").join(places, "row").select(*kept, "shard", "slot")
