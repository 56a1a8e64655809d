"""Jobs for bookings, cancellations and pre-orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerops.functions.values import micros
from dinerops.operators import catalog, reservations as ops
from dinerops.operators import outcomes as oc
from dinerops.operators.overlaps import count_near
from dinerops.plans import replay, state
from dinerops.session import fresh_dir

SITTING_HOURS = 2


def _booked(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.book(
        state.calls(spark, data_dir, "reservation_insert_auto"),
        state.client(spark, data_dir),
        catalog.table_timeline(state.table(spark, data_dir, "restaurant_table")),
        state.table(spark, data_dir, "reservation"),
    )


def book_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge booking calls and number the accepted ones per creation year."""
    return _booked(spark, data_dir).select("request_id", "outcome", "reservation_number")


def booked_reservation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reservation rows (and their table) accepted booking calls create."""
    return ops.booked_rows(_booked(spark, data_dir)).select(
        "request_id", "reservation_number", "client_id", "table_id", "created_at", "planned_visit_at",
        "guests_count", "status", "cancelled_at",
    )


def _cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    timeline = ops.reservation_timeline(state.table(spark, data_dir, "reservation"))
    return ops.cancel(state.calls(spark, data_dir, "reservation_cancel"), timeline)


def cancel_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge cancellations: unknown booking, less than a day's notice, or OK."""
    return _cancelled(spark, data_dir).select("request_id", "outcome")


def reservation_state_after_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings an accepted cancellation changed: status and last accepted time."""
    changed = ops.cancellation_state(_cancelled(spark, data_dir), state.table(spark, data_dir, "reservation"))
    return changed.select("id", "reservation_number", "status", "cancelled_at")


def _preorders(spark: SparkSession, data_dir: str) -> DataFrame:
    timeline = ops.reservation_timeline(state.table(spark, data_dir, "reservation"))
    return ops.preorder(
        state.calls(spark, data_dir, "reservation_item_insert"), timeline, state.table(spark, data_dir, "menu")
    )


def add_preorder_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge pre-order calls: booking, dish, quantity and serve time of day."""
    return _preorders(spark, data_dir).select("request_id", "outcome")


def preorder_items_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pre-order rows accepted pre-order calls append."""
    return _preorders(spark, data_dir).filter(F.col("outcome") == oc.OK).select(
        "request_id", "reservation_id", "menu_id", "quantity", "serve_time"
    )


def cancellable_reservations(spark: SparkSession, data_dir: str, moment: str = "2024-06-01 00:00:00") -> DataFrame:
    """Bookings a cancellation at ``moment`` would still accept (status not read)."""
    res = state.table(spark, data_dir, "reservation")
    t = F.lit(moment).cast("timestamp_ntz")
    return res.filter(
        F.col("planned_visit_at").isNotNull()
        & F.col("reservation_number").isNotNull()
        & ~(t > F.col("planned_visit_at") - ops.one_day())
    ).select("id", "reservation_number", "planned_visit_at", "status")


def clashing_bookings(reservation: DataFrame, tables: DataFrame, hours: float = SITTING_HOURS) -> DataFrame:
    """Active bookings that hold a dining table less than ``hours`` before or after another one,
    with how many others they clash with."""
    active = reservation.filter("status = 'active' and planned_visit_at is not null")
    held = tables.join(active, tables["reservation_id"] == active["id"]).select(
        "reservation_id", "reservation_number", "table_id", "planned_visit_at"
    )
    near = count_near(held, ["table_id"], micros("planned_visit_at"), int(hours * 3_600_000_000), "clashes")
    return near.filter("clashes > 0")


def double_booked_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the call feed and list active bookings that hold one dining table at overlapping times.

    The booking procedure never checks this; nothing is changed or refused."""
    folder = replay.run_replay(spark, data_dir, fresh_dir(spark, "bookings"))
    return clashing_bookings(state.table(spark, folder, "reservation"), state.table(spark, folder, "reservation_tables"))
