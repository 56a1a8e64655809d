"""Reports over orders, bookings and the call feed, and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerops.functions.text import folded
from dinerops.functions.values import WIDE_MONEY, line_amount
from dinerops.plans import state
from dinerops.sources.tables import unique_calls


def dish_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dish on order lines: lines, units and revenue (unknown dishes included)."""
    items = state.table(spark, data_dir, "order_items")
    sales = items.groupBy("menu_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("long").alias("units"),
        F.sum(line_amount()).cast(WIDE_MONEY).alias("revenue"),
    )
    menu = state.table(spark, data_dir, "menu").select(F.col("id").alias("menu_id"), "name")
    return sales.join(menu, "menu_id", "left").select("menu_id", "name", "lines", "units", "revenue")


def daily_covers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visit date: active bookings and the guests they bring."""
    res = state.table(spark, data_dir, "reservation").filter(
        (F.col("status") == "active") & F.col("planned_visit_at").isNotNull()
    )
    return res.groupBy(F.to_date("planned_visit_at").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("bookings"), F.sum(F.coalesce(F.col("guests_count"), F.lit(0))).cast("long").alias("guests")
    )


def client_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: orders, bookings and cancelled bookings on record."""
    orders = state.table(spark, data_dir, "guest_orders").groupBy(F.col("client_id").alias("id")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    res = state.table(spark, data_dir, "reservation").groupBy(F.col("client_id").alias("id")).agg(
        F.count(F.lit(1)).alias("reservations"),
        F.sum(F.when(F.col("status") == "cancelled", 1).otherwise(0)).cast("long").alias("cancelled"),
    )
    client = state.table(spark, data_dir, "client").select("id")
    return client.join(orders, "id", "left").join(res, "id", "left").select(
        "id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("orders", "reservations", "cancelled")]
    )


def waiter_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per waiter: orders served and the revenue of their lines.

    Lines are summed per order before the join, so the largest table shrinks to
    one row per order before it meets the orders."""
    per_order = state.table(spark, data_dir, "order_items").groupBy("order_id").agg(
        F.sum(line_amount()).alias("amount")
    )
    orders = state.table(spark, data_dir, "guest_orders").select(F.col("id").alias("order_id"), "waiter_id")
    per_waiter = orders.join(per_order, "order_id", "left").groupBy(F.col("waiter_id").alias("id")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce(F.col("amount"), F.lit(0))).alias("revenue")
    )
    waiter = state.table(spark, data_dir, "waiter").select("id")
    return waiter.join(per_waiter, "id", "left").select(
        "id", F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(WIDE_MONEY).alias("revenue"),
    )


def dedupe_service_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call feed with one row per call (repeated deliveries dropped)."""
    return unique_calls(spark, data_dir)


def late_service_calls(spark: SparkSession, data_dir: str, delay: str = "1 hour") -> DataFrame:
    """Calls received more than ``delay`` after they were made, with the delay."""
    calls = unique_calls(spark, data_dir)
    late = calls.filter(F.col("received_at") > F.col("called_at") + F.expr(f"INTERVAL {delay}"))
    micros = F.expr("timestampdiff(MICROSECOND, called_at, received_at)")
    return late.select(
        "request_id", "procedure", "called_at", "received_at",
        F.floor(micros / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )


# Call arguments and the key each one looks up.
LOOKED_UP = {
    "table_number": ("restaurant_table", "table_number"),
    "client_code": ("client", "client_code"),
    "order_number": ("guest_orders", "order_number"),
    "menu_name": ("menu", "name"),
    "ingredient_name": ("ingredient", "name"),
    "reservation_number": ("reservation", "reservation_number"),
    "waiter_name": ("waiter", "full_name"),
}


def near_miss_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call arguments that match no key exactly but match one after trimming,
    Unicode NFC and lower-casing; ``candidates`` counts the keys they would match.

    Exact matches are removed with a join first, so only the misses go through
    the Python normalisation."""
    # One pass over the de-duplicated feed: each call unpivots to one row per argument.
    args = unique_calls(spark, data_dir).select(
        "request_id",
        F.inline(F.array(*[F.struct(F.lit(arg).alias("argument"), F.col(arg).alias("value")) for arg in LOOKED_UP])),
    ).filter(F.col("value").isNotNull())
    keys = None
    for arg, (table, col) in LOOKED_UP.items():
        src = (state.client(spark, data_dir) if table == "client"
               else state.guest_orders(spark, data_dir) if table == "guest_orders"
               else state.table(spark, data_dir, table))
        k = src.select(F.lit(arg).alias("argument"), F.col(col).alias("value")).filter(F.col("value").isNotNull())
        keys = k if keys is None else keys.unionByName(k)
    keys = keys.distinct()
    misses = args.join(keys, ["argument", "value"], "left_anti")
    by_norm = keys.withColumn("norm", folded(F.col("value"))).groupBy("argument", "norm").agg(
        F.count(F.lit(1)).alias("candidates")
    )
    return misses.withColumn("norm", folded(F.col("value"))).join(by_norm, ["argument", "norm"]).select(
        "request_id", "argument", "value", "candidates"
    )


def approx_distinct_clients_per_month(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per month of order time: estimated distinct clients (HyperLogLog++ sketch,
    merged map-side, so no client id is shuffled)."""
    orders = state.table(spark, data_dir, "guest_orders").filter(F.col("order_time").isNotNull())
    return orders.groupBy(F.trunc(F.to_date("order_time"), "month").alias("month")).agg(
        F.approx_count_distinct("client_id", rsd).cast("double").alias("distinct_clients")
    )


def approx_line_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of line amounts (quantile sketch)."""
    probs = [0.5, 0.9, 0.99]
    items = state.table(spark, data_dir, "order_items").filter(
        F.col("quantity").isNotNull() & F.col("item_price").isNotNull()
    )
    amount = (F.col("quantity").cast("decimal(10,0)") * F.col("item_price")).cast("double")
    q = items.agg(F.percentile_approx(amount, probs, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "amount")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"), "amount"
    )


def approx_hot_dishes(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Dishes on at least ``min_share`` of all order lines, with their share.

    Dish ids come from the bounded menu, so counting per dish combines map-side
    into at most one row per dish and gives exact shares at the cost of a sketch."""
    items = state.table(spark, data_dir, "order_items")
    counts = items.groupBy("menu_id").agg(F.count(F.lit(1)).alias("n"))
    total = items.agg(F.count(F.lit(1))).scalar()
    return counts.select("menu_id", (F.col("n") / total).cast("double").alias("share")).filter(
        F.col("share") >= min_share
    )
