"""Client jobs: the re-runnable client load and identity grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerops.operators import load
from dinerops.operators.components import connected_components
from dinerops.operators.ordering import ORDER
from dinerops.plans import state
from dinerops.session import fresh_dir
from dinerops.sources import snapshot
from dinerops.sources.schemas import STATE_TABLES
from dinerops.sources.staging import stage
from dinerops.sources.tables import dedupe, read_full

def judge_feed(feed: DataFrame, client: DataFrame) -> DataFrame:
    """Judge feed rows (with order columns) against clients whose codes are filled."""
    existing = client.select("client_code")
    return load.insert_if_absent(feed, existing, "client_code")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations to load, each once, in feed order."""
    return dedupe(read_full(spark, data_dir, "client_feed"), "feed_id").withColumn(ORDER, F.col("feed_id"))


def load_new_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge client registrations: null code, code already held, or inserted."""
    return judge_feed(feed(spark, data_dir), state.client(spark, data_dir)).select("feed_id", "outcome", "client_code")


def identity_groups(client: DataFrame) -> DataFrame:
    """The group of every client (``id``, ``group_id``).

    Each shared value links its clients to the value's smallest client (a star, so
    no pairs are formed).  Clients that share nothing are groups of their own.
    """
    values = client.select(
        "id", F.explode(F.array(F.concat(F.lit("p:"), "passport"), F.concat(F.lit("c:"), "card_number"))).alias("v")
    ).filter("v is not null")
    hub = values.groupBy("v").agg(F.min("id").alias("hub"), F.max("id").alias("last")).filter("hub <> last")
    groups = connected_components(values.join(hub, "v").select("id", "hub"))
    return client.join(groups, client["id"] == groups["node"], "left").select(
        "id", F.coalesce("component", "id").alias("group_id")
    )


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients linked by an equal passport or card number, directly or through
    a chain; each group is named by its smallest client id."""
    labels = identity_groups(state.table(spark, data_dir, "client"))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("id", "group_id", "group_size")


def merge_clients(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write a state in which every person has one client record.

    The record keeps the group's smallest id and, for each value on its own, that of the
    lowest id that has one.  Orders and bookings move to the surviving id; those of unknown or
    no clients stay.  ``client_map`` leads from every old id to the surviving one.  Merging the
    result again changes nothing.
    """
    client = state.table(spark, data_dir, "client")
    groups = stage(identity_groups(client), "identity-groups")
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(c)
    merged = client.join(groups, "id").groupBy("group_id").agg(*[first(c) for c in client.columns if c != "id"])
    written = {"client": merged.withColumnRenamed("group_id", "id").select(*client.columns), "client_map": groups.select(
        F.col("id").alias("old_id"), F.col("group_id").alias("client_id"))}
    # Only clients that do move are joined, so rows of the others keep to their tasks where these are few.
    moves = groups.filter("id <> group_id").select(F.col("id").alias("client_id"), "group_id")
    for name in ("guest_orders", "reservation"):
        rows = state.table(spark, data_dir, name)
        moved = rows.join(moves, "client_id", "left").withColumn("client_id", F.coalesce("group_id", "client_id"))
        written[name] = moved.select(*rows.columns)
    for name, df in written.items():
        snapshot.write_table(spark, folder, name, df)
    for name in STATE_TABLES:
        if name not in written and snapshot.exists(spark, snapshot.locate(spark, data_dir, name)):
            snapshot.carry_over(spark, folder, name, data_dir)
    snapshot.complete(spark, folder, list(written))


def merge_duplicate_clients(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge client records of one person and move their orders and bookings; one row for each
    surviving record, with how many records, orders and bookings it stands for."""
    folder = folder or fresh_dir(spark, "merged")
    merge_clients(spark, data_dir, folder)
    found = state.table(spark, folder, "client")
    rows = {"records": spark.read.parquet(f"{folder}/client_map.parquet"), "orders": state.table(spark, folder, "guest_orders"),
            "reservations": state.table(spark, folder, "reservation")}
    for name, df in rows.items():
        found = found.join(df.groupBy(F.col("client_id").alias("id")).agg(F.count(F.lit(1)).alias(name)), "id", "left")
    return found.select(
        "id", "client_code", "full_name", "passport", "card_number", *[F.coalesce(c, F.lit(0)).alias(c) for c in rows]
    )


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """By month of their first order, how many guests order in each later month.

    Records of one person count as one guest; unknown client ids are guests of their own."""
    groups = identity_groups(state.table(spark, data_dir, "client")).withColumnRenamed("id", "client_id")
    placed = state.table(spark, data_dir, "guest_orders").filter("client_id is not null and order_time is not null")
    # A client's orders of one month are one row before anything is joined.
    months = placed.select("client_id", F.trunc("order_time", "month").alias("month")).distinct()
    guests = months.join(groups, "client_id", "left").select(F.coalesce("group_id", "client_id").alias("guest"), "month").distinct()
    first = guests.groupBy("guest").agg(F.min("month").alias("cohort_month"))
    later = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    active = guests.join(first, "guest").groupBy("cohort_month", later.cast("int").alias("months_later")).agg(
        F.count(F.lit(1)).alias("guests")
    )
    # Everybody orders in the month of their first order, so that month's count is the cohort's size.
    sizes = active.filter("months_later = 0").select("cohort_month", F.col("guests").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select("cohort_month", "months_later", "guests", "cohort_size")
