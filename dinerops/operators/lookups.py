"""Business-key lookups: one row per key, so a join never multiplies calls.

Keys compare exactly (case, spaces and Unicode form count) and a null key matches
nothing.  Where the stored key is not unique, the row with the lowest id answers.
Dimensions are aggregated before the join; adaptive execution broadcasts them when
they are small at run time and splits hot keys of the call side otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerops.functions import keys


def by_key(df: DataFrame, key: str, id_col: str, out_key: str, out_id: str, carry: dict[str, str] = None) -> DataFrame:
    carry = carry or {}
    aggs = [F.min(id_col).alias(out_id)] + [F.min_by(src, id_col).alias(dst) for src, dst in carry.items()]
    return df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias(out_key)).agg(*aggs)


def clients_by_code(client: DataFrame) -> DataFrame:
    """(lookup_code, client_id) with codes filled as the migration fills them."""
    coded = client.select("id", keys.filled_client_code().alias("code"))
    return by_key(coded, "code", "id", "lookup_code", "client_id")


def waiters_by_name(waiter: DataFrame) -> DataFrame:
    """(lookup_waiter, waiter_id, waiters) where ``waiters`` counts namesakes."""
    named = waiter.filter(F.col("full_name").isNotNull())
    return named.groupBy(F.col("full_name").alias("lookup_waiter")).agg(
        F.min("id").alias("waiter_id"), F.count(F.lit(1)).alias("waiters")
    )


def dishes_by_name(menu: DataFrame) -> DataFrame:
    """(lookup_dish, menu_id, price) with today's menu price."""
    return by_key(menu, "name", "id", "lookup_dish", "menu_id", {"price": "price"})


def ingredients_by_name(ingredient: DataFrame) -> DataFrame:
    """(lookup_ingredient, ingredient_id)."""
    return by_key(ingredient, "name", "id", "lookup_ingredient", "ingredient_id")


def orders_by_number(orders: DataFrame) -> DataFrame:
    """(lookup_order, order_id) with numbers filled as the migration fills them."""
    numbered = orders.select("id", keys.filled_order_number().alias("number"))
    return by_key(numbered, "number", "id", "lookup_order", "order_id")


def tables_by_number(tables: DataFrame) -> DataFrame:
    """(lookup_table, table_id, seats_count)."""
    return by_key(tables, "table_number", "id", "lookup_table", "table_id", {"seats_count": "seats_count"})


def reservations_by_number(reservation: DataFrame) -> DataFrame:
    """(lookup_reservation, reservation_id, planned_visit_at)."""
    return by_key(
        reservation, "reservation_number", "id", "lookup_reservation", "reservation_id",
        {"planned_visit_at": "planned_visit_at"},
    )


def next_ids(df: DataFrame, id_col: str = "id") -> DataFrame:
    """One-row frame with the highest id in use (0 when empty): new ids go above it."""
    return df.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("max_id"))
