"""Bookings, cancellations and pre-orders.

A booking is numbered 'БР/<yy>/<counter>' where yy is the two-digit year of its
creation and the counter continues the highest counter already used with that
prefix.  Accepted bookings of one year are ranked in call order; the ranking is
a bucketed prefix count (see :mod:`dinerops.operators.ordering`), so the few
year keys never funnel all bookings through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerops.functions import keys
from dinerops.functions.values import time_of_day_micros
from dinerops.operators import lookups
from dinerops.operators import outcomes as oc
from dinerops.operators.ordering import BUCKET, ORDER, assign_sequence


def one_day():
    """The notice a cancellation needs: exactly 24 hours."""
    return F.expr("INTERVAL 1 DAY")


def year_counters(reservation: DataFrame, prefixes: DataFrame | None = None) -> DataFrame:
    """Per number prefix 'БР/<yy>/': highest counter whose characters 7-16 are
    digits (``max_counter``) and how many numbers with the prefix are not
    (``bad``).  The aggregate is partial, so it reduces to one row per year map-side.
    With ``prefixes`` (one column, ``prefix``) only those prefixes are looked at."""
    nums = reservation.filter(F.col("reservation_number").startswith(keys.RESERVATION_PREFIX)).select(
        F.substring("reservation_number", 1, len(keys.RESERVATION_PREFIX) + 3).alias("prefix"),
        keys.counter_part(F.col("reservation_number")).alias("part"),
    )
    if prefixes is not None:
        nums = nums.join(F.broadcast(prefixes.select("prefix")), "prefix", "left_semi")
    valid = F.col("part").rlike(r"^[0-9]+\z")
    return nums.groupBy("prefix").agg(
        F.max(F.when(valid, F.col("part").cast("long"))).alias("max_counter"),
        F.sum(F.when(valid, 0).otherwise(1)).cast("long").alias("bad"),
    )


def book(calls: DataFrame, client: DataFrame, tables: DataFrame, reservation: DataFrame) -> DataFrame:
    """Judge booking calls and number the accepted ones.

    ``tables`` is a table timeline (:func:`dinerops.operators.catalog.table_timeline`).
    Returns one row per call: request_id, order, bucket, outcome, reservation_number,
    client_id, table_id and the call's created_at, planned_visit_at, guests_count.
    A malformed counter under a year that gets a booking fails the job.
    """
    c = calls.select(
        "request_id", ORDER, BUCKET, "created_at", "table_number", "client_code", "planned_visit_at", "guests_count"
    )
    c = c.join(lookups.clients_by_code(client), F.col("client_code") == F.col("lookup_code"), "left")
    c = c.join(tables, F.col("table_number") == F.col("lookup_table"), "left")
    visible = F.col("table_id").isNotNull() & (F.col("since").isNull() | (F.col("since") < F.col(ORDER)))
    c = c.withColumn("table_id", F.when(visible, F.col("table_id"))).withColumn(
        "seats_count", F.when(visible, F.col("seats_count"))
    )
    c = c.withColumn(
        "outcome",
        oc.first_failing(
            (F.col("client_id").isNull(), oc.CLIENT_NOT_FOUND),
            (F.col("table_id").isNull(), oc.TABLE_NOT_FOUND),
            (F.col("guests_count") < 1, oc.GUESTS_BELOW_ONE),
            (F.col("guests_count") > F.col("seats_count"), oc.OVER_CAPACITY),
            (F.col("planned_visit_at") < F.col("created_at"), oc.VISIT_BEFORE_CREATION),
        ),
    ).withColumn("yy", keys.two_digit_year(F.col("created_at")))

    accepted = c.filter((F.col("outcome") == oc.OK) & F.col("yy").isNotNull())
    # At most 100 two-digit years: a bounded table, safe to broadcast.
    years = accepted.select("yy").distinct().withColumn("prefix", keys.reservation_year_prefix(F.col("yy")))
    years = years.join(year_counters(reservation, years), "prefix", "left").select(
        "yy",
        F.when(F.col("bad") > 0, F.raise_error(F.lit("malformed reservation counter in a booked year")))
        .otherwise(F.coalesce(F.col("max_counter"), F.lit(0)))
        .cast("long")
        .alias("base"),
    )
    numbered = assign_sequence(
        accepted.select("request_id", ORDER, BUCKET, "yy").join(F.broadcast(years), "yy"), "counter", ["yy"],
        base=F.col("base"),
    ).select("request_id", keys.reservation_number(F.col("yy"), F.col("counter")).alias("reservation_number"))
    return c.join(numbered, "request_id", "left").select(
        "request_id", ORDER, BUCKET, "outcome", "reservation_number", "client_id", "table_id", "created_at",
        "planned_visit_at", "guests_count",
    )


def booked_rows(judged: DataFrame) -> DataFrame:
    """Reservation rows (without ids) that accepted booking calls create."""
    return judged.filter(F.col("outcome") == oc.OK).select(
        "request_id", ORDER, BUCKET, "reservation_number", "client_id", "table_id", "created_at", "planned_visit_at",
        "guests_count", F.lit("active").alias("status"), F.lit(None).cast("timestamp_ntz").alias("cancelled_at"),
    )


def reservation_timeline(reservation: DataFrame, booked: DataFrame | None = None) -> DataFrame:
    """(lookup_reservation, reservation_id, planned_visit_at, since): stored bookings
    (since null) and bookings made by calls (``booked`` carries reservation_id)."""
    existing = lookups.reservations_by_number(reservation)
    if booked is None:
        return existing.withColumn("since", F.lit(None))
    new = booked.filter(F.col("reservation_number").isNotNull()).select(
        F.col("reservation_number").alias("lookup_reservation"), "reservation_id", "planned_visit_at",
        F.col(ORDER).alias("since"),
    )
    return existing.withColumn("since", F.lit(None).cast(new.schema["since"].dataType)).unionByName(new)


def _find(calls: DataFrame, timeline: DataFrame) -> DataFrame:
    j = calls.join(timeline, F.col("reservation_number") == F.col("lookup_reservation"), "left")
    visible = F.col("reservation_id").isNotNull() & (F.col("since").isNull() | (F.col("since") < F.col(ORDER)))
    return (
        j.withColumn("reservation_id", F.when(visible, F.col("reservation_id")))
        .withColumn("planned_visit_at", F.when(visible, F.col("planned_visit_at")))
        .drop("lookup_reservation", "since")
    )


def cancel(calls: DataFrame, timeline: DataFrame) -> DataFrame:
    """Judge cancellations: (request_id, order, outcome, reservation_number, cancelled_at)."""
    c = _find(calls.select("request_id", ORDER, BUCKET, "reservation_number", "cancelled_at"), timeline)
    return c.select(
        "request_id", ORDER, BUCKET,
        oc.first_failing(
            (F.col("planned_visit_at").isNull(), oc.RESERVATION_NOT_FOUND),
            (F.col("cancelled_at") > F.col("planned_visit_at") - one_day(), oc.TOO_LATE),
        ).alias("outcome"),
        "reservation_number", "cancelled_at",
    )


def cancellation_state(judged: DataFrame, reservation: DataFrame) -> DataFrame:
    """Rows of ``reservation`` an accepted cancellation changes, after the calls:
    status 'cancelled' and the cancelled_at of the last accepted call (null kept).
    Every row carrying the cancelled number changes."""
    last = (
        judged.filter(F.col("outcome") == oc.OK)
        .groupBy("reservation_number")
        .agg(F.max_by("cancelled_at", ORDER).alias("new_cancelled_at"))
    )
    return reservation.join(last, "reservation_number").select(
        *[
            F.lit("cancelled").alias("status") if c == "status"
            else F.col("new_cancelled_at").alias("cancelled_at") if c == "cancelled_at"
            else F.col(c)
            for c in reservation.columns
        ]
    )


def apply_cancellations(reservation: DataFrame, judged: DataFrame) -> DataFrame:
    """The reservation table after the accepted cancellations."""
    changed = cancellation_state(judged, reservation).select(
        "id", F.col("status").alias("new_status"), F.col("cancelled_at").alias("new_cancelled_at"),
        F.lit(True).alias("hit"),
    )
    return (
        reservation.join(changed, "id", "left")
        .withColumn("status", F.when(F.col("hit"), F.col("new_status")).otherwise(F.col("status")))
        .withColumn("cancelled_at", F.when(F.col("hit"), F.col("new_cancelled_at")).otherwise(F.col("cancelled_at")))
        .select(*reservation.columns)
    )


def preorder(calls: DataFrame, timeline: DataFrame, menu: DataFrame) -> DataFrame:
    """Judge pre-order calls (independent of each other): outcome and the row to add."""
    c = _find(
        calls.select("request_id", ORDER, BUCKET, "reservation_number", "menu_name", "quantity", "serve_time"),
        timeline,
    ).join(lookups.dishes_by_name(menu).select("lookup_dish", "menu_id"), F.col("menu_name") == F.col("lookup_dish"), "left")
    return c.select(
        "request_id", ORDER, BUCKET,
        oc.first_failing(
            (F.col("reservation_id").isNull(), oc.RESERVATION_NOT_FOUND),
            (F.col("menu_id").isNull(), oc.DISH_NOT_FOUND),
            (F.col("quantity") < 1, oc.QUANTITY_BELOW_ONE),
            (F.col("serve_time") < time_of_day_micros(F.col("planned_visit_at")), oc.SERVE_BEFORE_VISIT),
        ).alias("outcome"),
        "reservation_id", "menu_id", "quantity", "serve_time",
    )
