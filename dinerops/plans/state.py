"""The state tables as jobs see them: declared schemas, keys migrated."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerops.functions import keys
from dinerops.operators.ordering import BY_REQUEST, Ordering
from dinerops.sources.schemas import STATE
from dinerops.sources.tables import read_full, unique_calls

# The columns of all state tables, each once.
COLUMNS = {f.name: f.dataType for schema in STATE.values() for f in schema.fields}


def client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients with missing codes filled as the key migration fills them."""
    df = read_full(spark, data_dir, "client")
    return df.withColumn("client_code", keys.filled_client_code())


def guest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with missing numbers filled as the key migration fills them."""
    df = read_full(spark, data_dir, "guest_orders")
    return df.withColumn("order_number", keys.filled_order_number())


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A state table; of clients and orders, the keys as they stand."""
    return read_full(spark, data_dir, name)


def keyed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A state table, with missing keys filled."""
    return {"client": client, "guest_orders": guest_orders}.get(name, lambda *at: table(*at, name))(spark, data_dir)


def calls(spark: SparkSession, data_dir: str, procedure: str | None, order: Ordering = BY_REQUEST) -> DataFrame:
    """One row per call of ``procedure`` (all when None), with its place in call order."""
    return order.attach(unique_calls(spark, data_dir, procedure))


def all_rows(tables: dict[str, DataFrame], *first: str) -> DataFrame:
    """Rows of several tables in one: the columns ``first``, table_name and every column of
    the state tables, null where a table has none."""
    def wide(name: str, df: DataFrame) -> DataFrame:
        own = set(STATE[name].names)
        return df.select(*first, F.lit(name).alias("table_name"), *[
            F.col(c) if c in own else F.lit(None).cast(kind).alias(c) for c, kind in COLUMNS.items()
        ])

    return reduce(DataFrame.unionAll, [wide(name, df) for name, df in tables.items()])
