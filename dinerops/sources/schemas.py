"""Declared schemas of the state tables and the input feeds.

Tables are always read with these schemas, never with inferred ones.  Ids are
longs, money is decimal(10,2), times are wall-clock ``timestamp_ntz`` and a time
of day is a long count of microseconds since midnight.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S = T.LongType(), T.IntegerType(), T.StringType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STATE = {
    "client": _schema(("id", L), ("client_code", S), ("full_name", S), ("passport", S), ("card_number", S)),
    "waiter": _schema(("id", L), ("full_name", S)),
    "restaurant_table": _schema(("id", L), ("table_number", S), ("seats_count", I)),
    "menu": _schema(("id", L), ("name", S), ("price", MONEY)),
    "ingredient": _schema(("id", L), ("name", S)),
    "menu_ingredient": _schema(("menu_id", L), ("ingredient_id", L)),
    "guest_orders": _schema(
        ("id", L), ("order_number", S), ("client_id", L), ("waiter_id", L), ("order_time", TS), ("total_price", MONEY)
    ),
    "order_items": _schema(("order_id", L), ("menu_id", L), ("quantity", I), ("item_price", MONEY)),
    "reservation": _schema(
        ("id", L), ("reservation_number", S), ("client_id", L), ("created_at", TS), ("planned_visit_at", TS),
        ("guests_count", I), ("status", S), ("cancelled_at", TS),
    ),
    "reservation_tables": _schema(("reservation_id", L), ("table_id", L)),
    "reservation_items": _schema(("reservation_id", L), ("menu_id", L), ("quantity", I), ("serve_time", L)),
}

# The eleven state tables in their canonical order.
STATE_TABLES = list(STATE)

# Key columns added by the migration; tables exported before it lack them.
MIGRATED_KEYS = {"client": "client_code", "guest_orders": "order_number"}

FEEDS = {
    "service_calls": _schema(
        ("request_id", L), ("called_at", TS), ("received_at", TS), ("caller_role", S), ("procedure", S),
        ("table_number", S), ("seats_count", I), ("created_at", TS), ("client_code", S), ("planned_visit_at", TS),
        ("guests_count", I), ("ingredient_name", S), ("menu_name", S), ("order_number", S), ("quantity", I),
        ("reservation_number", S), ("cancelled_at", TS), ("serve_time", L), ("waiter_name", S),
    ),
    "access_log": _schema(
        ("event_id", L), ("logged_at", TS), ("role_name", S), ("privilege", S), ("object_name", S), ("object_kind", S)
    ),
    "client_feed": _schema(
        ("feed_id", L), ("received_at", TS), ("client_code", S), ("full_name", S), ("passport", S), ("card_number", S)
    ),
}

ALL = {**STATE, **FEEDS}


def without(schema: T.StructType, column: str) -> T.StructType:
    """The schema with one column left out."""
    return T.StructType([f for f in schema.fields if f.name != column])
