"""Access-audit jobs over the database access log and the call feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerops.operators import audit as ops
from dinerops.sources.tables import read_full, unique_calls


def audit_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged access marked granted or not under the privilege matrix."""
    log = read_full(spark, data_dir, "access_log")
    return ops.audit_access(log, ops.grants(spark)).select("event_id", "allowed")


def denied_access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denied accesses per (role, privilege, object); nulls form their own groups."""
    judged = ops.audit_access(read_full(spark, data_dir, "access_log"), ops.grants(spark))
    return judged.filter(~F.col("allowed")).groupBy("role_name", "privilege", "object_name").agg(
        F.count(F.lit(1)).alias("events")
    )


def call_execute_rights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Procedure calls made by a role without the right to execute the procedure."""
    calls = unique_calls(spark, data_dir)
    return ops.execute_violations(calls, ops.grants(spark)).select("request_id", "procedure", "caller_role")


