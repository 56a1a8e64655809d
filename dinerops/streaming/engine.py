"""Micro-batch plumbing: sources, committed per-batch outputs and final reads."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerops.sources import schemas, snapshot

# Files that one micro-batch reads, so a backlog is worked off in bounded pieces.
FILES_PER_BATCH = 64
_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Waiting rows that are processed at once, and the ranges of arrival that each such part is written in.
ROWS_PER_BATCH = 50_000_000
RANGES = 16
# Batches between compactions of state carried from batch to batch.
COMPACT_EVERY = 16


def source_path(data_dir: str, name: str) -> str:
    """A glob matching the table (one file or a folder of files) so the stream
    source lists it as data rather than as a partitioned folder."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.FEEDS[name])
    reader = reader.option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
    return reader.parquet(source_path(data_dir, name))


def unique_stream(stream: DataFrame, key: str) -> DataFrame:
    """Drop repeated deliveries of ``key``, however late any delivery arrives.

    The keys seen so far are the stream's state and are never timed out, as a time limit
    would also drop first deliveries that come late.  They lie in RocksDB, on disk.
    """
    return stream.dropDuplicates([key])


class BatchOutputs:
    """Outputs of committed micro-batches under ``root``.

    A batch writes each output to ``<root>/<name>/<batch>-<attempt>`` and then the
    marker ``<root>/_commits/<batch>`` naming the attempt.  Readers take only the
    attempts the markers name, so a failed attempt is never read and nothing is
    ever deleted or overwritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def commit_batch(self, batch_id: int, outputs: dict[str, DataFrame]) -> None:
        attempt = uuid.uuid4().hex[:12]
        for name, df in outputs.items():
            df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(
                f"{self.root}/{name}/{batch_id}-{attempt}"
            )
        snapshot.write_text(self.spark, f"{self.root}/_commits/{batch_id}", attempt)

    def committed(self, before: int | None = None, since: int = 0) -> dict[int, str]:
        """The attempt of each committed batch from ``since`` on; other markers stay unread."""
        path = f"{self.root}/_commits"
        if not snapshot.exists(self.spark, path):
            return {}
        fs, p = snapshot._fs(self.spark, path)
        found = {}
        for st in fs.listStatus(p):
            if not st.getPath().getName().isdigit():
                continue
            b = int(st.getPath().getName())
            if b >= since and (before is None or b < before):
                found[b] = snapshot.read_text(self.spark, st.getPath().toString()).strip()
        return found

    def read(self, name: str, schema: T.StructType, before: int | None = None, since: int = 0) -> DataFrame:
        """All committed rows of output ``name`` (with ``batch_id``), optionally only
        from batches ``since`` <= batch < ``before``.  A committed output that is gone
        fails the read."""
        full = _with_batch(schema)
        paths = [f"{self.root}/{name}/{b}-{a}" for b, a in sorted(self.committed(before, since).items())]
        if not paths:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(*paths)

    def carried(self, name: str, schema: T.StructType, before: int, reduce: Callable[[DataFrame], DataFrame],
                every: int = COMPACT_EVERY) -> DataFrame:
        """State carried into batch ``before``: ``reduce`` applied to the committed
        rows of ``name`` from all earlier batches.

        ``reduce`` keeps the output's columns (``batch_id`` included) and gives the
        same result when applied again to its own output plus later rows.  At each
        multiple of ``every`` the reduced state is written once as a compacted table,
        so a batch reads the latest compaction and fewer than ``every`` batch outputs
        however long the stream has run.
        """
        start = (before // every) * every
        if start == 0:
            return reduce(self.read(name, schema, before=before))
        return reduce(self._compacted(name, schema, start, reduce, every).unionByName(
            self.read(name, schema, before=before, since=start)))

    def _compacted(self, name: str, schema: T.StructType, at: int, reduce: Callable[[DataFrame], DataFrame],
                   every: int) -> DataFrame:
        """The reduced state of batches before ``at`` (a multiple of ``every``),
        rolled forward from the latest compaction already written."""
        full = _with_batch(schema)
        marker = f"{self.root}/_compacted/{name}"
        done = at
        while done > 0 and not snapshot.exists(self.spark, f"{marker}/{done}"):
            done -= every
        state = (self.spark.read.schema(full).parquet(self._compaction_path(name, done)) if done > 0
                 else self.spark.createDataFrame([], full))
        while done < at:
            nxt = done + every
            rolled = reduce(state.unionByName(self.read(name, schema, before=nxt, since=done)))
            attempt = uuid.uuid4().hex[:12]
            rolled.write.parquet(f"{self.root}/{name}-compacted/{nxt}-{attempt}")
            snapshot.write_text(self.spark, f"{marker}/{nxt}", attempt)
            state, done = self.spark.read.schema(full).parquet(self._compaction_path(name, nxt)), nxt
        return state

    def _compaction_path(self, name: str, at: int) -> str:
        attempt = snapshot.read_text(self.spark, f"{self.root}/_compacted/{name}/{at}").strip()
        return f"{self.root}/{name}-compacted/{at}-{attempt}"


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])


@contextmanager
def _persisted(*frames: DataFrame):
    """Cache frames for as long as the block runs, whether it finishes or fails."""
    for frame in frames:
        frame.persist()
    try:
        yield
    finally:
        for frame in frames:
            frame.unpersist()


def run_until_caught_up(
    stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
    lookups: tuple[DataFrame, ...] = (),
) -> None:
    """Process everything available now, in micro-batches, then stop.

    Files reach batches in the order of their own times, so this suits work whose result
    does not depend on the order of rows.  ``lookups`` are static frames that every batch
    reads; they are cached for the run.
    """
    def persisted(batch: DataFrame, batch_id: int) -> None:
        with _persisted(batch):  # a batch feeds several outputs: read it once
            process(batch, batch_id)

    conf = stream.sparkSession.conf
    store = conf.get(_STORE)
    with _persisted(*lookups):
        try:
            conf.set(_STORE, _ROCKSDB)
            query = (
                stream.writeStream.foreachBatch(persisted)
                .option("checkpointLocation", checkpoint)
                .trigger(availableNow=True)
                .start()
            )
            query.awaitTermination()
        finally:
            conf.set(_STORE, store)


def run_in_arrival_order(
    stream: DataFrame, order: list[str], process: Callable[[DataFrame, int], None], out: BatchOutputs,
    lookups: tuple[DataFrame, ...] = (), rows_per_batch: int = ROWS_PER_BATCH,
) -> None:
    """Take in everything available now, then process all that waits, earliest arrival first.

    The rows that wait are cut into batches along ``order``, so neither the files they came in
    nor the size of a batch changes which row acts first.  ``process`` commits each batch to
    ``out``.  A stopped run goes on with the batch it was at.  Rows that come in after a run act
    in the next one, however early their arrival says they are.
    """
    spark, inbox = out.spark, BatchOutputs(out.spark, f"{out.root}/_inbox")
    run_until_caught_up(stream, lambda rows, k: inbox.commit_batch(k, {"rows": rows}), f"{out.root}/_checkpoint")
    committed, taken, first = out.committed(), 0, 0
    with _persisted(*lookups):
        for k in count():
            marker = f"{out.root}/_backlogs/{k}"
            if not snapshot.exists(spark, marker):
                arrived = inbox.committed(since=taken)
                if not arrived:
                    return
                snapshot.write_text(spark, marker, json.dumps(
                    _cut(inbox.read("rows", stream.schema, since=taken), order, f"{out.root}/_backlog", rows_per_batch)
                    | {"taken": max(arrived) + 1}
                ))
            backlog = json.loads(snapshot.read_text(spark, marker))
            rows = inbox.read("rows", stream.schema, before=backlog["taken"], since=taken).drop("batch_id")
            if backlog["path"]:
                rows = spark.read.schema(f"{_ddl(stream.schema)}, part int").parquet(backlog["path"])
            for part in range(backlog["parts"]):
                if first + part not in committed:
                    batch = rows.filter(F.col("part") == part).drop("part") if backlog["path"] else rows
                    with _persisted(batch):
                        process(batch, first + part)
            taken, first = backlog["taken"], first + backlog["parts"]


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _cut(rows: DataFrame, order: list[str], path: str, rows_per_batch: int) -> dict:
    """Write waiting rows in parts along the order; few enough rows stay where they are."""
    parts = -(-rows.count() // rows_per_batch) or 1
    if parts == 1:
        return {"parts": 1, "path": None}
    path = f"{path}/{uuid.uuid4().hex[:12]}"
    ranged = rows.drop("batch_id").repartitionByRange(parts * RANGES, *order)
    part = F.floor(F.spark_partition_id() / F.lit(RANGES)).cast("int")
    ranged.withColumn("part", part).write.partitionBy("part").parquet(path)
    return {"parts": parts, "path": path}
