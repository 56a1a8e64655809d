"""Loads and repairs that are written together as one new state."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerops.functions.values import to_money
from dinerops.operators import changes, integrity, lookups
from dinerops.operators import outcomes as oc
from dinerops.operators.ordering import assign_sequence
from dinerops.plans import catalog, clients, orders, state
from dinerops.session import fresh_dir
from dinerops.sources import snapshot
from dinerops.sources.schemas import STATE_TABLES
from dinerops.sources.staging import stage

REJECTS = "client_rejects"
FEED_COLUMNS = ["feed_id", "client_code", "full_name", "passport", "card_number"]


def load_and_repair(
    spark: SparkSession, state_dir: str, feed_dir: str, folder: str, withdrawn: DataFrame
) -> DataFrame:
    """Bring a state up to date and write it to ``folder``, which is complete only once all is there.

    In order: clients of the feed with a new code are added under new ids, ingredient links named
    by link calls are added, ``withdrawn`` dishes (one column, ``key``) are deleted with their
    links, and every order's total is recomputed from its lines.  Feed rows without a code are set
    aside in ``client_rejects``.  Other tables are carried over.  Repeated on its own result with
    the same feeds this changes nothing but ``client_rejects``, which holds each run's rejects.

    Returns the feed rows that became clients.
    """
    client = state.client(spark, state_dir)
    judged = stage(clients.judge_feed(clients.feed(spark, feed_dir), client), "judged-clients")
    new = judged.filter(F.col("outcome") == oc.INSERTED)
    added = assign_sequence(new, "id", base=F.lit(lookups.next_ids(client).first()[0]))

    links = state.table(spark, state_dir, "menu_ingredient")
    linked = links.unionByName(catalog.new_links(spark, state_dir, feed_dir), allowMissingColumns=True)
    menu, linked, _ = integrity.delete_cascade(withdrawn, state.table(spark, state_dir, "menu"), "id", linked, "menu_id")

    stored = state.guest_orders(spark, state_dir)
    totals = orders.line_totals(stored, state.table(spark, state_dir, "order_items"))
    repaired = stored.drop("total_price").join(
        totals.select(F.col("order_id").alias("id"), to_money(F.col("line_sum")).alias("total_price")), "id"
    ).select(*stored.columns)

    written = {
        "client": client.unionByName(added.select("id", *FEED_COLUMNS[1:]), allowMissingColumns=True),
        "menu": menu, "menu_ingredient": linked, "guest_orders": repaired,
        REJECTS: judged.filter(F.col("outcome") == oc.NULL_CODE).select(*FEED_COLUMNS),
    }
    for name, df in written.items():
        snapshot.write_table(spark, folder, name, df)
    for name in STATE_TABLES:
        if name not in written and snapshot.exists(spark, snapshot.locate(spark, state_dir, name)):
            snapshot.carry_over(spark, folder, name, state_dir)
    snapshot.complete(spark, folder, list(written))
    return new.select(*FEED_COLUMNS)


def every_tenth_dish(spark: SparkSession, data_dir: str, divisor: int = 10) -> DataFrame:
    """Ids of dishes to withdraw, whether the menu or only links hold them."""
    ids = state.table(spark, data_dir, "menu").select(F.col("id").alias("key")).unionByName(
        state.table(spark, data_dir, "menu_ingredient").select(F.col("menu_id").alias("key"))
    )
    return ids.filter(F.col("key") % divisor == 0).distinct()


def load_and_repair_state(spark: SparkSession, data_dir: str, state_dir: str | None = None, folder: str | None = None) -> DataFrame:
    """Load clients and links, withdraw every tenth dish, repair order totals and write the new
    state to ``folder``; lists every row that differs from the given state.

    ``state_dir`` holds the state (``data_dir`` by default), ``data_dir`` the feeds."""
    before, folder = state_dir or data_dir, folder or fresh_dir(spark, "repaired")
    loaded = load_and_repair(spark, before, data_dir, folder, every_tenth_dish(spark, before))

    def differs(name: str, *columns: str) -> DataFrame:
        old, new = (state.table(spark, d, name).select(*columns) for d in (before, folder))
        return changes.changed_rows(old, new).withColumn("table_name", F.lit(name))

    rows = [
        loaded.select("*", F.lit("client").alias("table_name"), F.lit(changes.ADDED).alias("change")),
        spark.read.parquet(f"{folder}/{REJECTS}.parquet").select(
            "*", F.lit(REJECTS).alias("table_name"), F.lit(changes.ADDED).alias("change")),
        differs("menu", "id"), differs("menu_ingredient", "menu_id", "ingredient_id"),
        differs("guest_orders", "id", "total_price"),
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows).select(
        "table_name", "change", "id", *FEED_COLUMNS, "menu_id", "ingredient_id", "total_price"
    )
