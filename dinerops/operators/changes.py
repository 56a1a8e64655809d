"""What differs between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDED, REMOVED, CHANGED = "ADDED", "REMOVED", "CHANGED"


def changed_rows(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Rows added, removed or changed between two states, with the column ``change``.

    A row whose key stays but some other value differs is ``CHANGED``; null differs from any
    value.  Tables without the key only gain and lose rows, repeated ones as often as they do.
    Rows show their values after the change, removed ones those before it.
    """
    columns = after.columns
    if key not in columns:
        return _gains_and_losses(before.select(*columns), after)
    # Only rows that differ are joined: equal ones cancel each other in the count.
    moved = _gains_and_losses(before.select(*columns), after)
    old, new = (moved.filter(F.col("change") == change).drop("change") for change in (REMOVED, ADDED))
    gone = old.join(new, key, "left_anti").withColumn("change", F.lit(REMOVED))
    stays = old.select(key).withColumn("_stays", F.lit(True))
    come = new.join(stays, key, "left").withColumn("change", F.when(F.col("_stays"), CHANGED).otherwise(ADDED))
    return come.select(*columns, "change").unionByName(gone)


def _gains_and_losses(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that one state has more often than the other, as often as it has more of them."""
    both = after.withColumn("_n", F.lit(1)).unionByName(before.withColumn("_n", F.lit(-1)))
    moved = both.groupBy(*after.columns).agg(F.sum("_n").alias("_n")).filter("_n <> 0")
    change = F.when(F.col("_n") > 0, ADDED).otherwise(REMOVED)
    return moved.select(*after.columns, change.alias("change"), F.explode(F.sequence(F.lit(1), F.abs("_n"))).alias("_n")).drop("_n")
