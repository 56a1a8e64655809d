"""Order jobs: order lines with recomputed totals, opening and resetting orders,
and total repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerops.functions.values import line_amount, to_money
from dinerops.operators import orders as ops
from dinerops.operators.pairs import frequent_pairs
from dinerops.plans import state


def _order_lines(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    calls = state.calls(spark, data_dir, "order_add_item_recalc")
    timeline = ops.order_timeline(state.guest_orders(spark, data_dir))
    return ops.apply_order_calls(
        calls, None, timeline, state.table(spark, data_dir, "menu"), state.table(spark, data_dir, "order_items")
    )


def add_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply order-line calls in request order: outcome per call and, for accepted
    calls, the order's total recomputed from all its lines up to that call."""
    return _order_lines(spark, data_dir)["lines"].select("request_id", "outcome", "order_total")


def order_totals_after_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored total of every order an accepted order-line call touched."""
    return _order_lines(spark, data_dir)["totals"]


def _open(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = state.calls(spark, data_dir, "open_order")
    return ops.open_orders(
        calls, state.client(spark, data_dir), state.table(spark, data_dir, "waiter"), state.guest_orders(spark, data_dir)
    )


def open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge open-order calls: unknown client or waiter, existing number, or OK."""
    return _open(spark, data_dir).select("request_id", "outcome")


def opened_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order rows accepted open-order calls append, with a zero total."""
    return ops.opened_rows(_open(spark, data_dir)).select(
        "request_id", "order_number", "client_id", "waiter_id", "order_time", "total_price"
    )


def reset_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset orders by number: outcome per call and the lines each call removes."""
    calls = state.calls(spark, data_dir, "reset_order")
    empty_lines = calls.limit(0)
    timeline = ops.order_timeline(state.guest_orders(spark, data_dir))
    res = ops.apply_order_calls(
        empty_lines, calls, timeline, state.table(spark, data_dir, "menu"), state.table(spark, data_dir, "order_items")
    )
    return res["resets"].select("request_id", "outcome", "lines_removed")


def line_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """(order_id, line_total): per order, the exact sum of its lines' amounts.

    The aggregate runs map-side first, so an order with very many lines is summed
    in pieces.  Lines of unknown orders drop out of the join.
    """
    sums = order_items.groupBy("order_id").agg(F.sum(line_amount()).alias("line_sum"))
    return orders.select(F.col("id").alias("order_id")).join(sums, "order_id", "left").select(
        "order_id", F.coalesce(F.col("line_sum"), F.lit(0)).alias("line_sum")
    )


def recompute_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's total recomputed from all of its lines (0.00 without lines)."""
    totals = line_totals(state.table(spark, data_dir, "guest_orders"), state.table(spark, data_dir, "order_items"))
    return totals.select("order_id", to_money(F.col("line_sum")).alias("total_price"))


def stale_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stored total is null or differs from the sum of their lines."""
    orders = state.table(spark, data_dir, "guest_orders")
    totals = line_totals(orders, state.table(spark, data_dir, "order_items"))
    joined = orders.select(F.col("id").alias("order_id"), F.col("total_price").alias("stored_total")).join(
        totals, "order_id"
    )
    return joined.filter(
        F.col("stored_total").isNull() | (F.col("stored_total") != F.col("line_sum"))
    ).select("order_id", "stored_total", to_money(F.col("line_sum")).alias("line_total"))


def dishes_ordered_together(spark: SparkSession, data_dir: str, least_share: str = "0.001") -> DataFrame:
    """Pairs of dishes that at least ``least_share`` of all orders hold together, for menu planning."""
    pairs = frequent_pairs(state.table(spark, data_dir, "order_items"), "order_id", "menu_id", least_share)
    return pairs.withColumnRenamed("groups", "orders")
