"""Finds items that often occur together in a group."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerops.sources.staging import stage

# Items of one group that are paired in one row; larger groups are cut into such parts.
PART = 128


def frequent_pairs(members: DataFrame, group: str, item: str, least_share: str, part: int = PART) -> DataFrame:
    """Pairs of items that at least ``least_share`` of all groups hold, with how many do (``groups``)
    and the ``lift``: how much more often than if items met by chance.

    Repeated and null members count once and not at all.  A pair is no more frequent than either
    of its items, so rare items leave before pairs are formed.  A group with very many frequent
    items is cut into parts, and each two parts are paired in a row of their own.  Equal pairs are
    counted together before they are shuffled.
    """
    members = stage(members.filter(F.col(group).isNotNull() & F.col(item).isNotNull()).select(
        F.col(group).alias("g"), F.col(item).alias("i")).distinct(), "members")
    total = members.select(F.count_distinct("g")).first()[0]
    least = ceil(Fraction(least_share) * total)
    # At most (items in a group on average) / least_share rows.
    common = stage(members.groupBy("i").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least), "common-items")
    kept = members.join(common, "i", "left_semi")
    parts = kept.groupBy("g").agg(F.ceil(F.count(F.lit(1)) / F.lit(part)).cast("int").alias("parts")).filter("parts > 1")
    placed = kept.join(parts, "g", "left").select(
        "g", "i", F.coalesce("parts", F.lit(1)).alias("parts"),
        F.pmod(F.xxhash64("i"), F.coalesce("parts", F.lit(1))).cast("int").alias("p"),
    )
    lists = placed.groupBy("g", "parts", "p").agg(F.sort_array(F.collect_list("i")).alias("items"))
    # Pairs inside a part, and between it and each later part of a large group.
    inside = lists.select(F.posexplode("items").alias("k", "a"), "items").select(
        "a", F.explode(F.slice("items", F.col("k") + 2, F.greatest(F.size("items") - F.col("k") - 1, F.lit(0)))).alias("b")
    )
    large = lists.filter("parts > 1")
    later = large.select("g", F.col("p").alias("q"), F.col("items").alias("others"))
    across = large.join(later, (large["g"] == later["g"]) & (F.col("p") < F.col("q"))).select(
        F.explode("items").alias("x"), "others").select("x", F.explode("others").alias("y"))
    pairs = inside.unionAll(across.select(F.least("x", "y"), F.greatest("x", "y")))
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("groups")).filter(F.col("groups") >= least)
    one, two = (common.select(F.col("i").alias(side), F.col("n").alias(f"n_{side}")) for side in "ab")
    return counted.join(one, "a").join(two, "b").select(
        F.col("a").alias(f"{item}_a"), F.col("b").alias(f"{item}_b"), "groups",
        (F.col("groups").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )
