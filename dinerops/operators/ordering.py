"""Call order and order-dependent aggregates that stay parallel under skew.

Calls take effect one at a time in a total order (request id, or arrival time
then request id).  Every order-dependent result here (first call per key, rank
within a year, running total within an order) is computed without moving a whole
key to one task:

* first-per-key uses ``min`` aggregates, which combine map-side;
* running sums, counts and maxima split each key into buckets of the order, sum
  each bucket, prefix-sum the small bucket table and then finish inside buckets.
  A key holding a third of all rows is spread over as many tasks as it has buckets;
* dense numbers count rows in ranges of the order that hold about equally many rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerops.sources.staging import stage

ORDER = "call_order"  # total order of calls; a long or a struct, compared as a value
BUCKET = "call_bucket"  # long, non-decreasing along ORDER; bounds the rows one window task sees


@dataclass(frozen=True)
class Ordering:
    """How calls are ordered: the comparable key and the bucket that splits it."""

    name: str
    width: int

    def key(self) -> Column:
        if self.name == "request":
            return F.col("request_id")
        return F.struct(F.col("received_at").alias("received_at"), F.col("request_id").alias("request_id"))

    def bucket(self) -> Column:
        if self.name == "request":
            return F.floor(F.col("request_id") / F.lit(self.width)).cast("long")
        # Whole hours of arrival since 1970, from date fields so no time zone applies.
        hours = F.unix_date(F.to_date(F.col("received_at"))).cast("long") * 24 + F.hour(F.col("received_at"))
        return F.floor(hours / F.lit(self.width)).cast("long")

    def attach(self, calls: DataFrame) -> DataFrame:
        """Add the order key and bucket columns to a call table."""
        return calls.withColumn(ORDER, self.key()).withColumn(BUCKET, self.bucket())


# Request-id order, 2^20 ids per bucket.
BY_REQUEST = Ordering("request", 1 << 20)
# Arrival order (received_at, then request id), one day of arrivals per bucket.
BY_ARRIVAL = Ordering("arrival", 24)


def first_per_key(df: DataFrame, keys: list[str], carry: list[str] = (), order_col: str = ORDER) -> DataFrame:
    """For each non-null key, the first row's order value (as ``first_order``) and
    the ``carry`` columns of that row.  Null keys never equal anything and are left
    out.  Aggregates combine map-side, so a hot key costs no single task."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    aggs = [F.min(order_col).alias("first_order")] + [F.min_by(c, order_col).alias(c) for c in carry]
    return df.filter(cond).groupBy(*keys).agg(*aggs)


def running(
    df: DataFrame,
    parts: list[str],
    value: Column,
    out: str,
    how: str = "sum",
    inclusive: bool = True,
    order_col: str = ORDER,
    bucket_col: str = BUCKET,
) -> DataFrame:
    """Add ``out``: the running sum or max of ``value`` within ``parts``, along
    ``order_col`` (unique within a part), including or excluding the row itself.

    Nulls in ``value`` are skipped; a running sum over nothing is 0 and a running
    max over nothing is null.  Parts compare null-safely.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    src = df.withColumn("_run_v", value)
    part_alias = [f"_run_p{i}" for i in range(len(parts))]
    per_bucket = (
        src.groupBy(*[F.col(p).alias(a) for p, a in zip(parts, part_alias)], F.col(bucket_col).alias("_run_b"))
        .agg(agg("_run_v").alias("_run_bv"))
    )
    earlier = Window.partitionBy(*part_alias).orderBy("_run_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_run_prior", agg("_run_bv").over(earlier)).drop("_run_bv")
    cond = [src[bucket_col] == per_bucket["_run_b"]] + [
        src[p].eqNullSafe(per_bucket[a]) for p, a in zip(parts, part_alias)
    ]
    joined = src.join(per_bucket, cond, "inner").drop("_run_b", *part_alias)
    frame_end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*parts, bucket_col).orderBy(order_col).rowsBetween(Window.unboundedPreceding, frame_end)
    within = agg("_run_v").over(inside)
    if how == "sum":
        zero = F.lit(0)
        result = F.coalesce(F.col("_run_prior"), zero) + F.coalesce(within, zero)
    else:
        result = F.greatest(F.col("_run_prior"), within)
    return joined.withColumn(out, result).drop("_run_v", "_run_prior")


def assign_sequence(
    df: DataFrame, out: str, parts: list[str] = (), base: Column | None = None, order_col: str = ORDER
) -> DataFrame:
    """Dense numbering 1, 2, ... along the order within ``parts``, plus ``base``.

    Equal to ``row_number()`` over the same order.  The rows are written in ranges of the
    order, which tasks share evenly however far apart the order's values lie.  A row's number
    is its place in its range plus the rows of its part in earlier ranges; only those few
    counts are summed in one place.  Ranges may differ from run to run, numbers do not.
    """
    ranged = df.repartitionByRange(*parts, order_col).sortWithinPartitions(*parts, order_col)
    placed = stage(ranged.withColumn("_place", F.monotonically_increasing_id()), "numbering")
    names = [f"_part{i}" for i in range(len(parts))]
    # The upper bits of a place name the range, the lower ones count its rows.
    counts = placed.groupBy(*[F.col(p).alias(n) for p, n in zip(parts, names)], F.shiftright("_place", 33).alias("_range")).agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy(*names).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    match = [F.shiftright("_place", 33) == F.col("_range"), *[F.col(p).eqNullSafe(F.col(n)) for p, n in zip(parts, names)]]
    number = F.col("_place") - F.col("_first") + F.col("_before") + 1
    numbered = placed.join(F.broadcast(counts), match).withColumn(out, number if base is None else number + base)
    return numbered.select(*df.columns, out)
