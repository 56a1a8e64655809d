"""Orders: opening orders, resetting them and adding priced lines.

Each order exists from a point in call order on: existing orders always, orders
opened by a call from that call on.  A reset removes every line the order has at
that moment, so the lines of an order fall into segments that each reset starts.
A line call's total is the base of its segment (the stored lines, for the first
segment; nothing after a reset) plus the running sum of accepted lines in the
segment, which :func:`dinerops.operators.ordering.running` computes without
gathering a hot order in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerops.functions.values import line_amount, to_money
from dinerops.operators import lookups
from dinerops.operators import outcomes as oc
from dinerops.operators.ordering import BUCKET, ORDER, first_per_key, running


def order_timeline(orders: DataFrame, opened: DataFrame | None = None) -> DataFrame:
    """(lookup_order, order_id, since): existing orders (since null) and opened ones."""
    existing = lookups.orders_by_number(orders)
    if opened is None:
        return existing.withColumn("since", F.lit(None))
    new = opened.select(F.col("order_number").alias("lookup_order"), "order_id", F.col(ORDER).alias("since"))
    since_type = new.schema["since"].dataType
    return existing.withColumn("since", F.lit(None).cast(since_type)).unionByName(new)


def _resolve(calls: DataFrame, timeline: DataFrame) -> DataFrame:
    j = calls.join(timeline, calls["order_number"] == timeline["lookup_order"], "left")
    visible = F.col("order_id").isNotNull() & (F.col("since").isNull() | (F.col("since") < F.col(ORDER)))
    return j.withColumn("order_id", F.when(visible, F.col("order_id"))).drop("lookup_order", "since")


def open_orders(calls: DataFrame, client: DataFrame, waiter: DataFrame, orders: DataFrame) -> DataFrame:
    """Judge open-order calls; one row per call with its outcome and, for OK, the new
    order's columns (without id).  A call that would open an order with no number,
    or for a waiter name two waiters share, fails the job."""
    c = calls.select("request_id", ORDER, BUCKET, "order_number", "client_code", "waiter_name", "called_at")
    c = c.join(lookups.clients_by_code(client), c["client_code"] == F.col("lookup_code"), "left")
    c = c.join(lookups.waiters_by_name(waiter), c["waiter_name"] == F.col("lookup_waiter"), "left")
    found = F.col("client_id").isNotNull() & F.col("waiter_id").isNotNull()
    existing = lookups.orders_by_number(orders).select(F.col("lookup_order").alias("order_number"))
    firsts = first_per_key(c.filter(found), ["order_number"]).join(existing, "order_number", "left_anti")
    c = c.join(firsts, "order_number", "left")
    opens = found & (F.col("order_number").isNull() | F.col("first_order").eqNullSafe(F.col(ORDER)))
    outcome = oc.first_failing(
        (F.col("client_id").isNull(), oc.CLIENT_NOT_FOUND),
        (F.col("waiter_id").isNull(), oc.WAITER_NOT_FOUND),
        (~opens, oc.ORDER_EXISTS),
    )
    guarded = (
        F.when(opens & F.col("order_number").isNull(), F.raise_error(F.lit("open_order call without order number")))
        .when(opens & (F.col("waiters") > 1), F.raise_error(F.lit("waiter name held by several waiters")))
        .otherwise(outcome)
    )
    return c.select(
        "request_id", ORDER, BUCKET, guarded.cast("string").alias("outcome"), "order_number", "client_id",
        "waiter_id", F.col("called_at").alias("order_time"),
    )


def opened_rows(judged: DataFrame) -> DataFrame:
    """The order rows that accepted open-order calls append (without ids)."""
    return judged.filter(F.col("outcome") == oc.OK).select(
        "request_id", ORDER, BUCKET, "order_number", "client_id", "waiter_id", "order_time",
        F.lit(0).cast("decimal(10,2)").alias("total_price"),
    )


def _null_like(col: str) -> Column:
    return F.when(F.lit(False), F.col(col))


def apply_order_calls(
    line_calls: DataFrame,
    reset_calls: DataFrame | None,
    timeline: DataFrame,
    menu: DataFrame,
    order_items: DataFrame,
    base: DataFrame | None = None,
    keep: Callable[[str, DataFrame], DataFrame] = lambda _name, df: df,
) -> dict[str, DataFrame]:
    """Apply order-line calls (and, optionally, reset calls) in call order.

    Returns ``lines`` (request_id, outcome, order_total, order_id, menu_id, quantity,
    item_price), ``resets`` (request_id, outcome, lines_removed, order_id), ``totals``
    (order_id, total_price: the stored total after the calls, for touched orders),
    ``order_items`` (the table after the calls), and the lines it gained (``new_lines``)
    and lost (``removed_lines``).  ``base`` (order_id,
    base_amount, base_lines), when given, replaces the sums of stored lines: callers
    that carry running totals from earlier batches pass them this way.  ``keep`` gets
    the frames that several results come from, and may return a stored copy of them.
    """
    lines = _resolve(
        line_calls.select("request_id", ORDER, BUCKET, "order_number", "menu_name", "quantity"), timeline
    ).join(lookups.dishes_by_name(menu), F.col("menu_name") == F.col("lookup_dish"), "left")
    lines = lines.withColumn(
        "outcome",
        oc.first_failing(
            (F.col("order_id").isNull(), oc.ORDER_NOT_FOUND),
            (F.col("menu_id").isNull(), oc.DISH_NOT_FOUND),
            (F.col("quantity") < 1, oc.QUANTITY_BELOW_ONE),
        ),
    )
    lines = keep("judged_lines", lines)
    ok = lines.filter(F.col("outcome") == oc.OK).select(
        "request_id", ORDER, BUCKET, "order_id", "menu_id", "quantity", F.col("price").alias("item_price"),
        line_amount("quantity", "price").alias("amount"),
    )

    resets = None
    if reset_calls is not None:
        resets = _resolve(reset_calls.select("request_id", ORDER, BUCKET, "order_number"), timeline)
        resets = resets.withColumn("outcome", oc.first_failing((F.col("order_id").isNull(), oc.ORDER_NOT_FOUND)))
        ok_resets = resets.filter(F.col("outcome") == oc.OK).select("request_id", ORDER, BUCKET, "order_id")
        touched = ok.select("order_id").unionByName(ok_resets.select("order_id")).distinct()
    else:
        touched = ok.select("order_id").distinct()

    if base is None:
        # Summed first: one row for each order moves, not each of its lines.
        stored = order_items.groupBy("order_id").agg(
            F.sum(line_amount()).alias("base_amount"), F.count(F.lit(1)).alias("base_lines")
        ).join(touched, "order_id", "left_semi")
    else:
        stored = base.join(touched, "order_id", "left_semi").select("order_id", "base_amount", "base_lines")

    if resets is None:
        ok_seg = ok.withColumn("seg", _null_like(ORDER))
    else:
        events = ok.select("order_id", ORDER, BUCKET, "request_id", F.lit(False).alias("is_reset")).unionByName(
            ok_resets.select("order_id", ORDER, BUCKET, "request_id", F.lit(True).alias("is_reset"))
        )
        events = running(events, ["order_id"], F.when(F.col("is_reset"), F.col(ORDER)), "seg", "max")
        ok_seg = ok.join(events.filter(~F.col("is_reset")).select("request_id", "seg"), "request_id")

    ok_run = running(ok_seg, ["order_id", "seg"], F.col("amount"), "run_amount", "sum")
    ok_run = ok_run.join(stored, "order_id", "left").withColumn(
        "order_total",
        to_money(F.when(F.col("seg").isNull(), F.coalesce(F.col("base_amount"), F.lit(0))).otherwise(F.lit(0))
                 + F.col("run_amount")),
    )
    ok_run = keep("running_lines", ok_run)
    line_out = lines.join(ok_run.select("request_id", "order_total"), "request_id", "left").select(
        "request_id", ORDER, "outcome", "order_total", "order_id", "menu_id", "quantity",
        F.col("price").alias("item_price"),
    )

    last_events = ok_run.select("order_id", ORDER, F.col("order_total").alias("total"))
    result = {"lines": line_out}
    if resets is not None:
        prev = running(ok_resets, ["order_id"], F.col(ORDER), "prev_seg", "max", inclusive=False)
        seg_lines = ok_run.groupBy("order_id", "seg").agg(F.count(F.lit(1)).alias("seg_lines"))
        prev = prev.join(
            seg_lines,
            (prev["order_id"] == seg_lines["order_id"]) & prev["prev_seg"].eqNullSafe(seg_lines["seg"]),
            "left",
        ).drop(seg_lines["order_id"]).join(stored, "order_id", "left")
        prev = prev.withColumn(
            "lines_removed",
            F.coalesce(F.col("seg_lines"), F.lit(0)).cast("long")
            + F.when(F.col("prev_seg").isNull(), F.coalesce(F.col("base_lines"), F.lit(0))).otherwise(F.lit(0)),
        )
        result["resets"] = resets.join(prev.select("request_id", "lines_removed"), "request_id", "left").select(
            "request_id", ORDER, "outcome", "lines_removed", "order_id"
        )
        last_events = last_events.unionByName(
            ok_resets.select("order_id", ORDER, F.lit(0).cast("decimal(10,2)").alias("total"))
        )
        last_reset = keep("last_resets", ok_resets.groupBy("order_id").agg(F.max(ORDER).alias("last_reset")))
        kept_new = ok_run.join(last_reset, "order_id", "left").filter(F.col("seg").eqNullSafe(F.col("last_reset")))
        kept_old = order_items.join(last_reset.select("order_id"), "order_id", "left_anti")
        removed = order_items.join(last_reset.select("order_id"), "order_id", "left_semi")
    else:
        kept_new, kept_old, removed = ok_run, order_items, order_items.filter(F.lit(False))

    result["totals"] = last_events.groupBy("order_id").agg(F.max_by("total", ORDER).alias("total_price"))
    result["new_lines"] = kept_new.select("order_id", "menu_id", "quantity", "item_price")
    result["removed_lines"] = removed
    result["order_items"] = kept_old.select(*order_items.columns).unionByName(
        result["new_lines"], allowMissingColumns=True
    )
    return result


def apply_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """The order table with the stored totals of touched orders replaced."""
    t = totals.select(F.col("order_id").alias("id"), F.col("total_price").alias("new_total"), F.lit(True).alias("hit"))
    return (
        orders.join(t, "id", "left")
        .withColumn("total_price", F.when(F.col("hit"), F.col("new_total")).otherwise(F.col("total_price")))
        .drop("new_total", "hit")
        .select(*orders.columns)
    )
