"""Typed table reads.

A table lives at ``<data_dir>/<name>.parquet`` (one file or a folder of files).
Reads always use the declared schema from :mod:`dinerops.sources.schemas`; a file
column whose type differs from the declaration fails the read instead of being
cast silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerops.sources import schemas
from dinerops.sources.snapshot import locate, modified
from dinerops.sources.staging import stage


class SchemaMismatch(TypeError):
    """A stored column has another type than the declared one."""


_SCHEMAS: dict[tuple[str, int], object] = {}


def stored_schema(spark: SparkSession, path: str):
    """The schema stored in the table's files, or None when the table is absent.

    Footers are read once per path and modification time, not on every use."""
    stamp = modified(spark, path)
    if stamp is None:
        return None
    key = (path, stamp)
    if key not in _SCHEMAS:
        _SCHEMAS[key] = spark.read.parquet(path).schema
    return _SCHEMAS[key]


def read_table(spark: SparkSession, data_dir: str, name: str, create_missing: bool = False) -> DataFrame:
    """Read one table with its declared schema.

    Columns keep the order they have in the files, undeclared ones included; a declared
    column the files lack is left out, so the key migration can add it in its own place.
    With ``create_missing`` an absent table comes back empty with the full schema.
    """
    declared = schemas.ALL[name]
    path = locate(spark, data_dir, name)
    stored = stored_schema(spark, path)
    if stored is None:
        if not create_missing:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], declared)
    declared_types = {f.name: f.dataType for f in declared.fields}
    for field in stored.fields:
        want = declared_types.get(field.name, field.dataType)
        if field.dataType != want:
            raise SchemaMismatch(
                f"{name}.{field.name} is stored as {field.dataType.simpleString()}, declared {want.simpleString()}"
            )
    return spark.read.schema(stored).parquet(path)


def read_full(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with every declared column, in declared order (absent ones null).

    Undeclared columns of state tables follow them; those of feeds are left out."""
    df = read_table(spark, data_dir, name, create_missing=True)
    cols = [
        F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schemas.ALL[name].fields
    ]
    declared = set(schemas.ALL[name].names)
    more = [c for c in df.columns if c not in declared] if name in schemas.STATE else []
    return df.select(*cols, *more)


def unique_calls(spark: SparkSession, data_dir: str, procedure: str | None = None) -> DataFrame:
    """The call feed with repeated deliveries removed, optionally for one procedure.

    Copies of a call are identical rows, so keeping any one is exact.  The filter
    on the procedure runs first and reaches the Parquet scan.
    """
    calls = read_full(spark, data_dir, "service_calls")
    if procedure is not None:
        calls = calls.filter(F.col("procedure") == procedure)
    return dedupe(calls, "request_id")


def unique_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole call feed with repeated deliveries removed, for jobs that need all its columns.

    The ids of repeated calls are counted and written first.  Only the few calls that have one
    of them are gathered by id; the others are passed on where they are read."""
    calls = read_full(spark, data_dir, "service_calls")
    repeated = stage(calls.groupBy("request_id").count().filter("count > 1").select(F.col("request_id").alias("repeated")), "repeated")
    same = F.col("request_id").eqNullSafe(F.col("repeated"))
    return calls.join(repeated, same, "left_anti").unionAll(dedupe(calls.join(repeated, same, "left_semi"), "request_id"))


def dedupe(df: DataFrame, key: str) -> DataFrame:
    """One row per key, for feeds whose repeated keys are identical copies.

    The aggregate combines copies map-side, so a key delivered many times never
    gathers in one task.
    """
    return df.dropDuplicates([key])
