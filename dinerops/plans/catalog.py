"""Jobs for dining tables, ingredients and dish-ingredient links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerops.operators import catalog as ops
from dinerops.operators import outcomes as oc
from dinerops.plans import state


def _tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.add_tables(
        state.calls(spark, data_dir, "restaurant_table_insert"), state.table(spark, data_dir, "restaurant_table")
    )


def add_dining_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge table-creation calls: a new number is added once, the rest exist."""
    return _tables(spark, data_dir).select("request_id", "outcome")


def dining_tables_after_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dining-table rows accepted table-creation calls add (seats as given)."""
    return _tables(spark, data_dir).filter(F.col("outcome") == oc.OK).select("request_id", "table_number", "seats_count")


def _ingredients(spark: SparkSession, data_dir: str, deletes: bool, links: bool) -> dict[str, DataFrame]:
    return ops.ingredient_calls(
        state.calls(spark, data_dir, "ingredient_delete") if deletes else None,
        state.calls(spark, data_dir, "menu_ingredient_insert") if links else None,
        state.table(spark, data_dir, "menu"),
        state.table(spark, data_dir, "ingredient"),
        state.table(spark, data_dir, "menu_ingredient"),
    )


def delete_unused_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge ingredient deletions: unknown (or already deleted), in use, or OK."""
    return _ingredients(spark, data_dir, True, False)["deletes"].select("request_id", "outcome")


def link_dish_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge dish-ingredient link calls: each new pair is linked once."""
    return _ingredients(spark, data_dir, False, True)["links"].select("request_id", "outcome")


def manager_link_rights_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted link calls made by managers, who may run the link procedure but
    hold no insert right on the link table."""
    judged = _ingredients(spark, data_dir, False, True)["links"]
    calls = state.calls(spark, data_dir, "menu_ingredient_insert").filter(
        F.col("caller_role") == "restaurant_manager"
    )
    ok = judged.filter(F.col("outcome") == oc.OK).select("request_id")
    return calls.join(ok, "request_id", "left_semi").select("request_id", "menu_name", "ingredient_name")


def load_ingredient_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-runnable link load: every (dish, ingredient) id pair named by a link call
    whose names both resolve and which menu_ingredient does not hold yet."""
    return new_links(spark, data_dir, data_dir)


def new_links(spark: SparkSession, data_dir: str, feed_dir: str) -> DataFrame:
    """The links that the calls of ``feed_dir`` add to the state in ``data_dir``."""
    pairs = state.calls(spark, feed_dir, "menu_ingredient_insert").select("menu_name", "ingredient_name")
    menu = state.table(spark, data_dir, "menu").select(F.col("name").alias("menu_name"), F.col("id").alias("menu_id"))
    ing = state.table(spark, data_dir, "ingredient").select(
        F.col("name").alias("ingredient_name"), F.col("id").alias("ingredient_id")
    )
    found = pairs.join(menu, "menu_name").join(ing, "ingredient_name").select("menu_id", "ingredient_id").distinct()
    stored = state.table(spark, data_dir, "menu_ingredient")
    return found.join(stored, ["menu_id", "ingredient_id"], "left_anti")


def deletable_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingredients no link row carries, which a deletion call would accept."""
    ing = state.table(spark, data_dir, "ingredient")
    links = state.table(spark, data_dir, "menu_ingredient").select(F.col("ingredient_id").alias("id"))
    return ing.join(links, "id", "left_anti").select("id", "name")


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingredient: link rows and distinct dishes that use it (0 and 0 if unused)."""
    ing = state.table(spark, data_dir, "ingredient")
    use = state.table(spark, data_dir, "menu_ingredient").groupBy(F.col("ingredient_id").alias("id")).agg(
        F.count(F.lit(1)).alias("links"), F.count_distinct("menu_id").alias("dishes")
    )
    return ing.join(use, "id", "left").select(
        "id", "name", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("dishes", F.lit(0)).alias("dishes")
    )
