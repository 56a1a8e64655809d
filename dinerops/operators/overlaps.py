"""Counts events at nearby times without forming pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 12  # a slice of time is so many times as long as the distance that counts as near


def count_near(events: DataFrame, keys: list[str], at: Column, within: int, out: str = "near") -> DataFrame:
    """Add how many other events of the same keys lie less than ``within`` before or after each.

    ``at`` is a whole number that measures time.  Events are first counted for each time, and
    times are cut into slices that also get what lies near their edges.  So a key with very many
    events is spread over as many tasks as it has slices, and equal times cost one row.
    """
    width = SLICES * within
    slice_of = lambda t: F.floor(t / F.lit(width)).cast("long")
    times = events.groupBy(*keys, at.alias("_at")).agg(F.count(F.lit(1)).alias("_n"))
    reach = F.sequence(slice_of(F.col("_at") - (within - 1)), slice_of(F.col("_at") + (within - 1)))
    window = Window.partitionBy(*keys, "_slice").orderBy("_at").rangeBetween(-(within - 1), within - 1)
    near = (
        times.withColumn("_slice", F.explode(reach))
        .withColumn("_near", F.sum("_n").over(window))
        .filter(F.col("_slice") == slice_of(F.col("_at")))
        .select(*keys, "_at", "_near")
    )
    found = events.withColumn("_at", at).join(near, [*keys, "_at"])
    return found.withColumn(out, F.col("_near") - 1).select(*events.columns, out)
