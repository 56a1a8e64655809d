"""Integrity checks and the key migration.

Parquet tables enforce no key, reference or not-null rule, so the rules are
checked as jobs that return the violating rows; an empty result means the table
passes, and :func:`require_clean` fails the calling job otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class IntegrityError(RuntimeError):
    """A table breaks a rule the job requires."""


def add_column_if_missing(df: DataFrame, name: str, dtype: T.DataType) -> DataFrame:
    """Add a nullable column once, after all others; an existing column keeps its place and values."""
    return df if name in df.columns else df.withColumn(name, F.lit(None).cast(dtype))


def check_columns(
    df: DataFrame, table_name: str, id_col: str, required: list[str] = (), max_lengths: dict[str, int] = None
) -> DataFrame:
    """Rows breaking a not-null or maximum-length rule:
    (table_name, row_id, column_name, rule), one row per distinct violation.
    Lengths count characters, not bytes."""
    max_lengths = max_lengths or {}
    parts = []
    for col in required:
        parts.append(df.filter(F.col(col).isNull()).select(
            F.col(id_col).alias("row_id"), F.lit(col).alias("column_name"), F.lit("NULL").alias("rule")))
    for col, limit in max_lengths.items():
        parts.append(df.filter(F.length(F.col(col)) > limit).select(
            F.col(id_col).alias("row_id"), F.lit(col).alias("column_name"), F.lit("TOO_LONG").alias("rule")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(table_name).alias("table_name"), "row_id", "column_name", "rule").distinct()


def check_unique(df: DataFrame, table_name: str, key: F.Column) -> DataFrame:
    """Keys held by more than one row: (table_name, key_value, rows).  Null keys
    are skipped; repeated identical rows count.  The count combines map-side."""
    keyed = df.select(key.cast("string").alias("key_value")).filter(F.col("key_value").isNotNull())
    return (
        keyed.groupBy("key_value").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
        .select(F.lit(table_name).alias("table_name"), "key_value", "rows")
    )


def check_references(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, relation: str) -> DataFrame:
    """Child values without a parent: (relation, missing_id, rows).  Null child
    values are not orphans."""
    parents = parent.select(F.col(parent_col).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    kids = child.filter(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("missing_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    orphans = kids.join(parents, kids["missing_id"] == parents["_pk"], "left_anti")
    return orphans.select(F.lit(relation).alias("relation"), "missing_id", "rows")


def delete_cascade(keys: DataFrame, parent: DataFrame, parent_col: str, child: DataFrame, child_col: str):
    """Delete parent rows whose key is in ``keys`` (one column, ``key``) and the child
    rows referring to them.  Returns (parent_after, child_after, child_removed)."""
    k = keys.select(F.col("key")).distinct()
    parent_after = parent.join(k, parent[parent_col] == k["key"], "left_anti")
    child_after = child.join(k, child[child_col] == k["key"], "left_anti")
    removed = child.join(k, child[child_col] == k["key"], "left_semi")
    return parent_after, child_after, removed


def require_clean(violations: DataFrame, what: str) -> None:
    """Fail the calling job when a check reports anything."""
    if not violations.isEmpty():
        raise IntegrityError(f"{what}: rules broken, e.g. {violations.limit(5).collect()}")
