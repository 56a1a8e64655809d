"""Files of token ids, compressed by a range coder over adaptively mixed contexts.

Documents lie in ascending order of their ids; those without an id come first, and those
with the same one are neighbours.  A file is a Parquet file whose rows hold whole documents:
their ids and lengths, and the token ids of all of them in coded blocks (see
:mod:`dinerops.llm.range_coder`), each with its own checksum.  Spark splits such files
between tasks and keeps only those of tasks that ended well.

Null and empty texts consist of the end token alone.  Repeated rows are written one by one.
An empty table gives files without rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinerops.llm.pieces import Encoder
from dinerops.llm.range_coder import SIZE, decode, encode
from dinerops.llm.textblocks import blocks

ABREAST = 1500  # blocks that a task codes side by side
CUT_BYTES = 12 << 20  # of text cut at a time; many words are rare, and each is encoded once in a block
ROW = 16 * SIZE  # documents that begin within so many ids share a row


def _groups(items: list, size: int) -> Iterator[list]:
    for k in range(0, len(items), size):
        yield items[k : k + size]


def _write(shared, end: int):
    def rows(part: int, start: int, keys: list, kind: pa.DataType, docs: list[np.ndarray]) -> pa.RecordBatch:
        lengths = np.array([len(ids) for ids in docs], np.int64)
        before = np.cumsum(lengths) - lengths
        first = np.unique(before // ROW, return_index=True)[1].tolist()
        spans = list(zip(first, [*first[1:], len(docs)]))
        cut = [list(_groups(np.concatenate(docs[a:b]), SIZE)) for a, b in spans]
        coded = chain.from_iterable(map(encode, _groups(list(chain.from_iterable(cut)), ABREAST)))
        return pa.RecordBatch.from_arrays([
            pa.array([part] * len(spans), pa.int32()), pa.array(start + before[first]),
            pa.array([keys[a:b] for a, b in spans], pa.list_(kind)), pa.array([lengths[a:b] for a, b in spans]),
            pa.array([[next(coded) for _ in row] for row in cut], pa.list_(pa.binary())),
        ], ["part", "start", "keys", "lengths", "blocks"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, size, kind = TaskContext.get().partitionId(), 0, 0, pa.null()
        keys: list = []
        docs: list[np.ndarray] = []
        for batch in batches:
            own, kind, at = batch.column(0).to_pylist(), batch.column(0).type, 0
            for texts in blocks(batch.column(1), CUT_BYTES):
                ids, bounds = shared.value.tokens(texts)
                docs += [np.append(ids[a:b], np.int32(end)) for a, b in zip(bounds, bounds[1:])]
                keys += own[at : at + len(texts)]
                at, size = at + len(texts), size + len(ids) + len(texts)
                if size >= ABREAST * SIZE:
                    yield rows(part, start, keys, kind, docs)
                    start, size, keys, docs = start + size, 0, [], []
        if docs:
            yield rows(part, start, keys, kind, docs)

    return run


def write(
    docs: DataFrame, encoder: Encoder, path: str, end: int = 2, key: str = "doc_id", text: str = "text"
) -> None:
    """Write the token ids of every document, each followed by the end token, to a new folder."""
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    # Texts count only among equal ids, so that one id with very many rows fills several files.
    ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("mark"))
    ordered = ordered.repartitionByRange("key", "mark").sortWithinPartitions("key", "mark").drop("mark")
    kind = docs.schema[key].dataType.simpleString()
    ordered.mapInArrow(
        _write(shared, end), f"part int, start long, keys array<{kind}>, lengths array<long>, blocks array<binary>"
    ).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def docs(rows: list[dict], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        ids = chain.from_iterable(map(decode, _groups([b for r in rows for b in r["blocks"]], ABREAST)))
        for r in rows:
            whole = np.concatenate([next(ids) for _ in r["blocks"]]).astype("<u4")
            ends = np.cumsum(r["lengths"])
            starts = ends - r["lengths"]
            yield pa.RecordBatch.from_arrays([
                pa.array(r["keys"], kind), pa.array(r["start"] + starts),
                pa.array([whole[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            ], ["key", "start", "ids"])

    waiting: list[dict] = []
    size, kind = 0, pa.null()
    for batch in batches:
        kind = batch.schema.field("keys").type.value_type
        for k in range(len(batch)):
            waiting += batch.slice(k, 1).to_pylist()
            size += len(waiting[-1]["blocks"])
            if size >= ABREAST:
                yield from docs(waiting, kind)
                waiting, size = [], 0
    yield from docs(waiting, kind)


def read(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every document of the files: its id, the token ids of all documents before it (``start``)
    and its own as little-endian unsigned 32-bit integers (``ids``).  Damaged blocks fail."""
    files = spark.read.parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    # One row for each file, in the order of their ids.
    before = files.groupBy("part").agg(F.sum(size).alias("size")).select(
        "part", F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")
    )
    kind = files.schema["keys"].dataType.elementType.simpleString()
    placed = files.join(F.broadcast(before), "part").select(
        (F.col("start") + F.col("before")).alias("start"), "keys", "lengths", "blocks"
    )
    found = placed.mapInArrow(_read, f"key {kind}, start long, ids binary")
    return found.withColumnRenamed("key", key)
