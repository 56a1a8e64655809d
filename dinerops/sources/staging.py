"""Intermediate tables, written to the shared folder and read back.

Reading a written table cuts the lineage of what follows: a lost executor costs only
the tasks that run, never the steps before the table.  An eager ``checkpoint()`` would
do the same but compute its input twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dinerops.session import fresh_dir


def stage(df: DataFrame, purpose: str, *folders: str, compression: str | None = None) -> DataFrame:
    """Write a frame to a new folder under ``spark.checkpoint.dir`` and return the written table.

    Each value of the columns ``folders`` has a folder of its own.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path, partitionBy=list(folders) or None, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
