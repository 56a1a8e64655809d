"""Dining tables, ingredients and dish-ingredient links.

Table creation: the first call for a new number adds the table; later calls for
that number, and calls for numbers already stored, are ``TABLE_EXISTS``.  A null
number equals nothing, so such calls always add a table.

Ingredient deletion and linking interact through each ingredient's history: an
ingredient with stored links can never be deleted; otherwise its first event in
call order decides, a deletion (the ingredient is gone from then on) or an
accepted link (it is in use from then on).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerops.operators import lookups
from dinerops.operators import outcomes as oc
from dinerops.operators.ordering import BUCKET, ORDER, first_per_key


def add_tables(calls: DataFrame, tables: DataFrame) -> DataFrame:
    """Judge table-creation calls: (request_id, order, outcome, table_number, seats_count)."""
    existing = lookups.tables_by_number(tables).select(F.col("lookup_table").alias("table_number"))
    c = calls.select("request_id", ORDER, BUCKET, "table_number", "seats_count")
    firsts = first_per_key(c, ["table_number"]).join(existing, "table_number", "left_anti")
    c = c.join(firsts, "table_number", "left")
    adds = F.col("table_number").isNull() | (F.col("first_order") == F.col(ORDER))
    return c.select(
        "request_id", ORDER, BUCKET, F.when(adds, oc.OK).otherwise(oc.TABLE_EXISTS).alias("outcome"),
        "table_number", "seats_count",
    )


def table_timeline(tables: DataFrame, added: DataFrame | None = None) -> DataFrame:
    """(lookup_table, table_id, seats_count, since): stored tables (since null) and
    tables added by calls (``added`` has table_id, table_number, seats_count, order)."""
    existing = lookups.tables_by_number(tables)
    if added is None:
        return existing.withColumn("since", F.lit(None))
    new = added.filter(F.col("table_number").isNotNull()).select(
        F.col("table_number").alias("lookup_table"), "table_id", "seats_count", F.col(ORDER).alias("since")
    )
    return existing.withColumn("since", F.lit(None).cast(new.schema["since"].dataType)).unionByName(new)


def ingredient_calls(
    deletes: DataFrame | None,
    links: DataFrame | None,
    menu: DataFrame,
    ingredient: DataFrame,
    menu_ingredient: DataFrame,
) -> dict[str, DataFrame]:
    """Judge ingredient-deletion and link calls together, in call order.

    Returns ``deletes`` (request_id, order, outcome, ingredient_id) and ``links``
    (request_id, order, outcome, menu_id, ingredient_id); either may be None.
    """
    ing = lookups.ingredients_by_name(ingredient)
    used = menu_ingredient.select("ingredient_id").distinct().withColumn("stored_use", F.lit(True))
    events = []
    d = l = None
    if deletes is not None:
        d = deletes.select("request_id", ORDER, BUCKET, "ingredient_name").join(
            ing, F.col("ingredient_name") == F.col("lookup_ingredient"), "left"
        )
        events.append(d.filter(F.col("ingredient_id").isNotNull()).select("ingredient_id", ORDER, F.lit(True).alias("is_delete")))
    if links is not None:
        l = links.select("request_id", ORDER, BUCKET, "menu_name", "ingredient_name")
        l = l.join(lookups.dishes_by_name(menu).select("lookup_dish", "menu_id"), F.col("menu_name") == F.col("lookup_dish"), "left")
        l = l.join(ing, F.col("ingredient_name") == F.col("lookup_ingredient"), "left")
        resolved = F.col("menu_id").isNotNull() & F.col("ingredient_id").isNotNull()
        events.append(l.filter(resolved).select("ingredient_id", ORDER, F.lit(False).alias("is_delete")))

    history = events[0] if len(events) == 1 else events[0].unionByName(events[1])
    first = first_per_key(history, ["ingredient_id"], carry=["is_delete"])
    gone = (
        first.filter(F.col("is_delete"))
        .join(used, "ingredient_id", "left_anti")
        .select("ingredient_id", F.col("first_order").alias("deleted_at"))
    )
    out = {"deletes": None, "links": None}
    if d is not None:
        d = d.join(gone, "ingredient_id", "left")
        out["deletes"] = d.select(
            "request_id", ORDER, BUCKET,
            oc.first_failing(
                (F.col("ingredient_id").isNull() | (F.col("deleted_at") < F.col(ORDER)), oc.INGREDIENT_NOT_FOUND),
                (F.col("deleted_at").isNull() | (F.col("deleted_at") > F.col(ORDER)), oc.INGREDIENT_IN_USE),
            ).alias("outcome"),
            "ingredient_id",
        )
    if l is not None:
        l = l.join(gone, "ingredient_id", "left")
        alive = F.col("deleted_at").isNull() | (F.col("deleted_at") > F.col(ORDER))
        candidates = l.filter(F.col("menu_id").isNotNull() & F.col("ingredient_id").isNotNull() & alive)
        stored_pairs = menu_ingredient.select("menu_id", "ingredient_id").distinct()
        firsts = first_per_key(candidates, ["menu_id", "ingredient_id"]).join(
            stored_pairs, ["menu_id", "ingredient_id"], "left_anti"
        )
        l = l.join(firsts, ["menu_id", "ingredient_id"], "left")
        out["links"] = l.select(
            "request_id", ORDER, BUCKET,
            oc.first_failing(
                (F.col("menu_id").isNull(), oc.DISH_NOT_FOUND),
                (F.col("ingredient_id").isNull() | ~alive, oc.INGREDIENT_NOT_FOUND),
                (F.col("first_order").isNull() | (F.col("first_order") != F.col(ORDER)), oc.ALREADY_LINKED),
            ).alias("outcome"),
            "menu_id", "ingredient_id",
        )
    return out
