"""Privilege matrix of the three restaurant roles, and audits against it.

The matrix is fixed (87 grants), so it is broadcast to every join: its size does
not grow with the logs it judges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ADMIN, MANAGER, WAITER = "restaurant_admin", "restaurant_manager", "restaurant_waiter"

# The eleven state tables (the order table is named "orders" in the privilege matrix).
TABLES = ["client", "waiter", "restaurant_table", "menu", "ingredient", "menu_ingredient", "orders",
          "order_items", "reservation", "reservation_tables", "reservation_items"]
# The seven business procedures.
PROCEDURES = ["restaurant_table_insert", "reservation_insert_auto", "ingredient_delete",
              "menu_ingredient_insert", "order_add_item_recalc", "reservation_cancel", "reservation_item_insert"]
# Tables the manager may read, insert into and update.
MANAGER_WRITES = ["restaurant_table", "reservation", "reservation_tables", "reservation_items", "orders", "order_items"]
# Tables the manager may only read.
MANAGER_READS = ["client", "menu", "ingredient", "menu_ingredient"]
# Tables the waiter may read.
WAITER_READS = ["restaurant_table", "reservation", "reservation_tables", "reservation_items", "orders",
                "order_items", "client", "menu"]


def grant_rows() -> list[tuple[str, str, str]]:
    """(role, privilege, object) for every grant."""
    rows = [(ADMIN, p, t) for t in TABLES for p in ("SELECT", "INSERT", "UPDATE", "DELETE")]
    rows += [(ADMIN, "EXECUTE", p) for p in PROCEDURES]
    rows += [(MANAGER, p, t) for t in MANAGER_WRITES for p in ("SELECT", "INSERT", "UPDATE")]
    rows += [(MANAGER, "SELECT", t) for t in MANAGER_READS]
    rows += [(MANAGER, "EXECUTE", p) for p in PROCEDURES if p != "ingredient_delete"]
    rows += [(WAITER, "SELECT", t) for t in WAITER_READS]
    return rows


def grants(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(grant_rows(), "g_role string, g_privilege string, g_object string")


def audit_access(log: DataFrame, grant_table: DataFrame) -> DataFrame:
    """The log with ``allowed``: true exactly when (role, privilege, object) is
    granted.  Nulls and unknown values match no grant."""
    g = F.broadcast(grant_table.withColumn("granted", F.lit(True)))
    cond = (
        (log["role_name"] == g["g_role"]) & (log["privilege"] == g["g_privilege"]) & (log["object_name"] == g["g_object"])
    )
    return log.join(g, cond, "left").withColumn("allowed", F.coalesce(F.col("granted"), F.lit(False))).drop(
        "g_role", "g_privilege", "g_object", "granted"
    )


def execute_violations(calls: DataFrame, grant_table: DataFrame) -> DataFrame:
    """Calls of the seven procedures whose caller role may not execute them."""
    ex = F.broadcast(grant_table.filter(F.col("g_privilege") == "EXECUTE").select("g_role", "g_object"))
    procs = calls.filter(F.col("procedure").isin(PROCEDURES))
    cond = (procs["caller_role"] == ex["g_role"]) & (procs["procedure"] == ex["g_object"])
    return procs.join(ex, cond, "left_anti")
