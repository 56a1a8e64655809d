"""Snapshots: a complete set of state tables written to a new folder.

A snapshot folder holds ``<table>.parquet`` for each table and, once every table
is written, a ``_COMPLETE`` manifest with the row counts.  A folder without the
manifest is incomplete and never read as state.  Each table also gets a
``_done/<table>`` marker when its write has committed, so an interrupted writer
can resume and rewrite only the tables that are missing.

A table that a run leaves as it is need not be copied: ``_carried/<table>`` names the place
where it lies.  That place must stay as long as the snapshot is used.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def modified(spark: SparkSession, path: str) -> int | None:
    """Modification time of a path (None when absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    return int(fs.getFileStatus(p).getModificationTime())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file through the cluster file system.

    The marker gets its name only once it is whole.  One that exists already stays.
    """
    fs, p = _fs(spark, path)
    _, unfinished = _fs(spark, f"{path}.{uuid.uuid4().hex}.part")
    out = fs.create(unfinished, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(unfinished, p):
        fs.delete(unfinished, False)
        if not fs.exists(p):
            raise OSError(f"cannot write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{MANIFEST}")


def table_done(spark: SparkSession, folder: str, name: str) -> bool:
    return exists(spark, f"{folder}/_done/{name}")


def write_table(spark: SparkSession, folder: str, name: str, df: DataFrame) -> None:
    """Write one table of a snapshot and mark it written.

    The folder is new for the run; a rerun after a stop rewrites the table whole.
    """
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    write_text(spark, f"{folder}/_done/{name}", "")


def locate(spark: SparkSession, folder: str, name: str) -> str:
    """Where a table of a folder lies, also if a snapshot carries it over from another one."""
    carried = f"{folder.rstrip('/')}/_carried/{name}"
    return read_text(spark, carried).strip() if exists(spark, carried) else f"{folder.rstrip('/')}/{name}.parquet"


def carry_over(spark: SparkSession, folder: str, name: str, source: str) -> None:
    """Make a table of the folder ``source`` part of a snapshot without copying it."""
    write_text(spark, f"{folder}/_carried/{name}", locate(spark, source, name))
    write_text(spark, f"{folder}/_done/{name}", "")


def complete(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Mark the snapshot complete with the row counts of its tables; only now may readers use it."""
    rows = [spark.read.parquet(locate(spark, folder, name)).select(F.lit(name).alias("name")) for name in names]
    counts = dict.fromkeys(names, 0) | dict(reduce(DataFrame.unionAll, rows).groupBy("name").count().collect())
    write_text(spark, f"{folder}/{MANIFEST}", json.dumps(counts, sort_keys=True))


def manifest(spark: SparkSession, folder: str) -> dict[str, int]:
    return json.loads(read_text(spark, f"{folder}/{MANIFEST}"))


def add_version(spark: SparkSession, folder: str, name: str) -> None:
    """Make ``name`` the latest version in a folder of markers.  Of two writers at once, both count."""
    fs, p = _fs(spark, folder)
    number = len(fs.listStatus(p)) if fs.exists(p) else 0
    while exists(spark, f"{folder}/{number:09d}"):
        number += 1
    write_text(spark, f"{folder}/{number:09d}", name)
    if read_text(spark, f"{folder}/{number:09d}").strip() != name:
        add_version(spark, folder, name)


def latest(spark: SparkSession, folder: str) -> str | None:
    """The version added last, or None."""
    fs, p = _fs(spark, folder)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    numbers = [name for name in names if name.isdigit()]
    return read_text(spark, f"{folder}/{max(numbers)}").strip() if numbers else None


def input_fingerprint(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A short digest of the input tables' files (paths, sizes, modification times),
    so a restart on the same inputs finds the same run folder."""
    import hashlib

    digest = hashlib.sha256()
    for name in names:
        path = locate(spark, data_dir, name)
        if not exists(spark, path):
            digest.update(f"{name}:absent".encode())
            continue
        fs, p = _fs(spark, path)
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode())
    return digest.hexdigest()[:16]
