"""Key migration, integrity checks and reservation-number checks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerops.functions import keys
from dinerops.operators import integrity as ops
from dinerops.plans import state
from dinerops.session import shared_dir
from dinerops.sources import schemas, snapshot
from dinerops.sources.staging import stage
from dinerops.sources.tables import read_table

# Length limits of the migrated key columns and the ingredient name.
CODE_MAX, ORDER_NUMBER_MAX, INGREDIENT_NAME_MAX = 20, 20, 100


def _migrated(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The table with its key column added (if missing) and filled."""
    key = schemas.MIGRATED_KEYS[table]
    df = ops.add_column_if_missing(read_table(spark, data_dir, table), key, schemas.T.StringType())
    fill = keys.filled_client_code() if table == "client" else keys.filled_order_number()
    return df.withColumn(key, fill)


def key_faults(df: DataFrame, table: str, key: str, limit: int) -> DataFrame:
    """Every row whose key is too long or also held by another row, with its id and key.

    A key held often is counted before the shuffle, and joined back to its rows."""
    rows = df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.col(key).alias("key_value"))
    repeated = rows.groupBy("key_value").count().filter("count > 1 and key_value is not null").select("key_value")
    return (
        rows.filter(F.length("key_value") > limit).withColumn("fault", F.lit("TOO_LONG"))
        .unionByName(rows.join(repeated, "key_value", "left_semi").withColumn("fault", F.lit("REPEATED")))
        .distinct()
    )


def published(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    """The version of a table that was published last, or None."""
    name = snapshot.latest(spark, f"{folder}/_published/{table}")
    return spark.read.parquet(f"{folder}/{table}/{name}.parquet") if name else None


def key_migration_gate(spark: SparkSession, data_dir: str, publish_to: str | None = None) -> DataFrame:
    """Publish each migrated table only if its keys hold; returns every faulty row.

    A table without faults becomes a new version under ``publish_to`` (``migrated`` in the shared
    folder by default) with all its columns; :func:`published` finds the latest.  A faulty one is
    not written, so what was published before stays.  The fault report is a version of its own,
    ``key_faults``."""
    folder = publish_to or f"{shared_dir(spark)}/dinerops/migrated"

    def publish(table: str, df: DataFrame) -> None:
        version = uuid.uuid4().hex[:12]
        df.write.parquet(f"{folder}/{table}/{version}.parquet")
        snapshot.add_version(spark, f"{folder}/_published/{table}", version)

    reports = []
    for table, key, limit in (("client", "client_code", CODE_MAX), ("guest_orders", "order_number", ORDER_NUMBER_MAX)):
        migrated = _migrated(spark, data_dir, table)
        faults = stage(key_faults(migrated, table, key, limit), "key-faults")
        if faults.isEmpty():
            publish(table, migrated)
        reports.append(faults)
    report = reports[0].unionByName(reports[1])
    publish("key_faults", report)
    return report


def require_clean_keys(spark: SparkSession, data_dir: str) -> None:
    """Fail the calling job if a key column breaks a rule after the migration."""
    ops.require_clean(key_column_violations(spark, data_dir), "key columns")


def migrate_client_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client's code after the migration (kept when present, filled when null)."""
    return _migrated(spark, data_dir, "client").select("id", "client_code")


def migrate_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's number after the migration (kept when present, filled from the id)."""
    return _migrated(spark, data_dir, "guest_orders").select("id", "order_number")


def migrated_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column layout of the client and order tables after the migration."""
    rows = []
    for table in ("client", "guest_orders"):
        for pos, field in enumerate(_migrated(spark, data_dir, table).schema.fields, start=1):
            rows.append((table, field.name, field.dataType.jsonValue() if not hasattr(field.dataType, "precision")
                         else field.dataType.simpleString(), pos))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, position int")


def key_column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking a not-null or length rule on the key columns after migration."""
    client = _migrated(spark, data_dir, "client")
    orders = _migrated(spark, data_dir, "guest_orders")
    ingredient = state.table(spark, data_dir, "ingredient")
    links = state.table(spark, data_dir, "menu_ingredient")
    return (
        ops.check_columns(client, "client", "id", ["client_code"], {"client_code": CODE_MAX})
        .unionByName(ops.check_columns(orders, "guest_orders", "id", ["order_number"], {"order_number": ORDER_NUMBER_MAX}))
        .unionByName(ops.check_columns(ingredient, "ingredient", "id", ["name"], {"name": INGREDIENT_NAME_MAX}))
        .unionByName(ops.check_columns(links, "menu_ingredient", "menu_id", ["menu_id", "ingredient_id"]))
    )


def duplicate_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business keys held by more than one row, per table whose key must be unique."""
    checks = [
        ops.check_unique(state.client(spark, data_dir), "client", F.col("client_code")),
        ops.check_unique(state.guest_orders(spark, data_dir), "guest_orders", F.col("order_number")),
        ops.check_unique(state.table(spark, data_dir, "ingredient"), "ingredient", F.col("name")),
        ops.check_unique(state.table(spark, data_dir, "restaurant_table"), "restaurant_table", F.col("table_number")),
        ops.check_unique(state.table(spark, data_dir, "menu"), "menu", F.col("name")),
        ops.check_unique(state.table(spark, data_dir, "reservation"), "reservation", F.col("reservation_number")),
        ops.check_unique(state.table(spark, data_dir, "menu_ingredient"), "menu_ingredient",
                         F.concat(F.col("menu_id").cast("string"), F.lit(","), F.col("ingredient_id").cast("string"))),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child values with no parent row, for each reference between state tables."""
    refs = [
        ("menu_ingredient", "menu_id", "menu"), ("menu_ingredient", "ingredient_id", "ingredient"),
        ("order_items", "order_id", "guest_orders"), ("order_items", "menu_id", "menu"),
        ("guest_orders", "client_id", "client"), ("guest_orders", "waiter_id", "waiter"),
        ("reservation", "client_id", "client"),
    ]
    out = None
    for child, col, parent in refs:
        r = ops.check_references(state.table(spark, data_dir, child), col, state.table(spark, data_dir, parent), "id", f"{child}.{col}")
        out = r if out is None else out.unionByName(r)
    return out


def delete_dishes_cascade(spark: SparkSession, data_dir: str, divisor: int = 10) -> DataFrame:
    """Delete the dishes whose id is divisible by ``divisor`` and, with them, their
    ingredient links; reports each removed link with its number of copies."""
    menu = state.table(spark, data_dir, "menu")
    links = state.table(spark, data_dir, "menu_ingredient")
    ids = menu.select(F.col("id").alias("key")).unionByName(links.select(F.col("menu_id").alias("key")))
    doomed = ids.filter(F.col("key") % divisor == 0)
    _menu_after, _links_after, removed = ops.delete_cascade(doomed, menu, "id", links, "menu_id")
    return removed.groupBy("menu_id", "ingredient_id").agg(F.count(F.lit(1)).alias("copies"))


def next_reservation_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per two-digit booking year: highest well-formed counter, the next one to
    issue, and how many numbers with the year's prefix are malformed."""
    res = state.table(spark, data_dir, "reservation").select("reservation_number")
    prefix_len = len(keys.RESERVATION_PREFIX)
    yy = F.substring("reservation_number", prefix_len + 1, 2)
    with_year = res.filter(
        F.col("reservation_number").startswith(keys.RESERVATION_PREFIX)
        & F.col("reservation_number").rlike(f"^{keys.RESERVATION_PREFIX}[0-9]{{2}}/")
    ).select(yy.alias("yy"), F.col("reservation_number").rlike(keys.WELL_FORMED_RESERVATION).alias("ok"),
             keys.counter_part(F.col("reservation_number")).alias("part"))
    agg = with_year.groupBy("yy").agg(
        F.max(F.when(F.col("ok"), F.col("part").cast("long"))).alias("max_counter"),
        F.sum(F.when(F.col("ok"), 0).otherwise(1)).cast("long").alias("bad_counters"),
    )
    return agg.select("yy", "max_counter", F.coalesce(F.col("max_counter") + 1, F.lit(1)).cast("long").alias(
        "next_counter"), "bad_counters")


def malformed_reservation_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations whose number is malformed, or whose year part disagrees with
    the year the booking was created."""
    res = state.table(spark, data_dir, "reservation").filter(F.col("reservation_number").isNotNull())
    ok = F.col("reservation_number").rlike(keys.WELL_FORMED_RESERVATION)
    yy = F.substring("reservation_number", len(keys.RESERVATION_PREFIX) + 1, 2)
    created = keys.two_digit_year(F.col("created_at"))
    reason = F.when(~ok, "FORMAT").when(F.col("created_at").isNotNull() & (yy != created), "YEAR")
    return res.select("id", "reservation_number", reason.alias("reason")).filter(F.col("reason").isNotNull())
