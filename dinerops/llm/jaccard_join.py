"""Groups near-duplicate documents: an exact join in the Jaccard metric on runs of five words.

A text's set holds its distinct runs of five words, A-Z in lower case; a shorter text is one
run.  Two documents are linked when 100 * shared >= 80 * all runs of the two.

1. Equal sets are one point of the metric space, named by a 64-bit hash.
2. A point can only have a neighbour if four fifths of its runs occur in other sets.  Runs
   are exchanged to count that; those that repeat within a task are settled there.  In most
   corpora few documents remain.
3. Each run serves as a pivot set of its own.  The closest of these pivots to a point are its
   own runs, in one order for all: frequent ones last, as counted in these points, then by
   hash.  A neighbour within the radius can miss a fifth of them at most, so each point joins
   the regions of its first fifth of pivots and one more: linked points meet in a region.
   Regions that share points form a family.
4. Families are joined exactly, by pivots and triangle-inequality windows
   (`jaccard_regions.py`).  A family above `BLOCK` points is divided by size, since linked
   sets are of similar size.  What is still too large is cut into blocks, and each pair of
   blocks is one task.  Only links that connect groups are kept, never all pairs.

Texts that are null or without words have an empty set and are linked with nothing.  Equal
keys are one document if their texts are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerops.llm.jaccard_regions import Sets, connect
from dinerops.llm.textblocks import blocks, mix, shingles, tally, words
from dinerops.operators.components import connected_components
from dinerops.sources.staging import stage

PENDING = 1_000_000  # runs that a task gathers before it sends them
PART = 6_000_000  # runs that one task compares
MARKS = 1 << 25  # bits of the map that tells which documents are candidates
CROWDED = 1 << 18  # runs that make up at least one in so many are the last pivots of a point
BLOCK = 4096  # points of a family that are joined at a time,
BLOCK_RUNS = 1 << 21  # or fewer if they have more runs than this
GRADE = 1.2501  # linked sets lie in one class of size or in neighbouring ones; above 1 / (1 - RADIUS)


def run_sets(texts: pa.Array) -> tuple[Sets, np.ndarray]:
    """The set of each text, in order of hashes, and its name."""
    key, row = shingles(words(texts, lower=True))
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        key[a:b].sort()
    first = np.ones(len(key), bool)
    first[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    key, bounds = key[first], np.searchsorted(row[first], np.arange(len(texts) + 1))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(key + np.uint64(77)), dtype=np.uint64)])
    return Sets(key, bounds), mix(total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in blocks(batch.column(1)):
            sets, name = run_sets(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(texts)), pa.array(name), pa.array(sets.size)], ["id", "point", "size"]
            )
            at += len(texts)


def _send(parts: int):
    """Rows for each part: points, how many of their runs are known to be shared, and the other runs.

    The point 0 stands for runs that several sets of the task have.
    """
    names = ["part", "points", "shared", "counts", "runs"]

    def packed(found: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        points = np.fromiter(found, np.int64, len(found))
        size = np.fromiter(map(len, found.values()), np.int64, len(found))
        run = np.concatenate(list(found.values()))
        owner = np.repeat(np.arange(len(points)), size)
        order = np.argsort(run, kind="stable")
        value, owner = run[order], owner[order]
        new = np.ones(len(value) + 1, bool)
        new[1:-1] = value[1:] != value[:-1]
        alone = new[:-1] & new[1:]
        shared = np.bincount(owner[~alone], minlength=len(points))
        # Point 0 comes last.
        value = np.concatenate([value[alone], value[new[:-1] & ~alone]])
        owner = np.concatenate([owner[alone], np.full(len(value) - int(alone.sum()), len(points))])
        part = (value % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((owner, part))
        value, owner, part = value[order], owner[order], part[order]
        points, home = np.append(points, 0), points.view(np.uint64) % np.uint64(parts)
        ends = np.searchsorted(part, np.arange(parts + 1))
        for k in range(parts):
            own = owner[ends[k] : ends[k + 1]]
            settled = np.flatnonzero((home == k) & (shared > 0))
            who, count = tally(np.concatenate([own, settled]))
            count = count - np.isin(who, settled)
            told = np.where(np.isin(who, settled), np.append(shared, 0)[who], 0)
            if len(who):
                cells = [points[who], told, count.astype(np.int64), (value[ends[k] : ends[k + 1]] >> np.uint64(32)).astype(np.uint32)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k], pa.int32()), *(pa.array([c.tobytes()], pa.binary()) for c in cells)], names
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = {}, 0
        for batch in batches:
            for texts in blocks(batch.column(0)):
                sets, name = run_sets(texts)
                for k in np.flatnonzero(sets.size).tolist():
                    if name[k] not in pending:
                        pending[int(name[k])] = sets[k]
                        size += len(sets[k])
                if size > PENDING:
                    yield from packed(pending)
                    pending, size = {}, 0
        if pending:
            yield from packed(pending)

    return run


def _compare(table: pa.Table) -> pa.Table:
    """How many runs of each point occur elsewhere; only points with such runs."""
    points, told, count, value = (
        np.concatenate([np.frombuffer(x.as_py(), kind) for x in table[name]])
        for name, kind in (("points", np.int64), ("shared", np.int64), ("counts", np.int64), ("runs", np.uint32))
    )
    # The same set may come from several tasks; its runs then count as shared, as those of copies do.
    order = np.sort(value)
    often = np.unique(order[1:][order[1:] == order[:-1]])
    del order
    hit = np.zeros(len(value), bool)
    for k in range(0, len(value) if len(often) else 0, PENDING):
        part = value[k : k + PENDING]
        hit[k : k + PENDING] = often[np.minimum(np.searchsorted(often, part), len(often) - 1)] == part
    total = np.concatenate([np.zeros(1, np.int32), np.cumsum(hit, dtype=np.int32)])
    ends = np.concatenate([[0], np.cumsum(count)])
    found = told + total[ends[1:]] - total[ends[:-1]]
    kept = (found > 0) & (points != 0)
    return pa.table({"point": points[kept], "shared": found[kept]})


def _mark(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(MARKS))


def _marked(mark: Column, marks: DataFrame) -> np.ndarray:
    """A bitmap of `MARKS` bits, in words of 64, of the marks that occur."""
    words = marks.groupBy(F.shiftright(mark, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), mark.bitwiseAND(F.lit(63)).cast("int"))).alias("bits")
    ).toArrow()
    bitmap = np.zeros(MARKS // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def _sets(bitmap):
    """The sets of texts whose mark is in the bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark = batch.column(0).to_numpy()
            known = (bitmap.value[mark >> 6] >> (mark & 63)) & 1
            for texts in blocks(batch.column(1).filter(pa.array(known == 1))):
                sets, name = run_sets(texts)
                runs = pa.array([sets[k].tobytes() for k in range(len(texts))], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(name), pa.array(sets.size), runs], ["point", "size", "runs"])

    return run


def _crowds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that several sets of a task have, and how many."""
    for batch in batches:
        run, n = tally(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(run[n > 1].view(np.int64)), pa.array(n[n > 1])], ["run", "n"])


def _pivots(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crowded, often = shared.value
        for batch in batches:
            near = []
            for cell in batch.column(1):
                runs = np.frombuffer(cell.as_py(), np.int64)
                at = np.minimum(np.searchsorted(crowded, runs), len(crowded) - 1)
                rank = np.where(crowded[at] == runs, often[at], 0) if len(crowded) else np.zeros(len(runs))
                near.append(runs[np.argsort(rank, kind="stable")[: len(runs) // 5 + 1]])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(near, pa.list_(pa.int64()))], ["point", "pivots"])

    return run


def _join(table: pa.Table) -> pa.Table:
    """Links within a bucket of whole families, or within a pair of blocks of one."""
    table = table.sort_by([("family", "ascending"), ("point", "ascending")])
    runs = [np.frombuffer(x.as_py(), np.uint64) for x in table["runs"]]
    bounds = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int64)
    sets, point, family = Sets(np.concatenate(runs), bounds), table["point"].to_numpy(), table["family"].to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], family[1:] != family[:-1]]))
    links = [
        link for a, b in zip(starts, np.append(starts[1:], len(family))) if b - a > 1
        for link in connect(sets, np.arange(a, b))
    ]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": point[a], "b": point[b]})


def _candidates(docs: DataFrame, named: DataFrame, text: str) -> DataFrame:
    """Points of which at least four fifths of the runs occur in other sets, or in copies."""
    total = named.agg(F.sum("size")).first()[0] or 0
    parts = max(12, -(-total // PART))
    sent = docs.select(text).mapInArrow(
        _send(parts), "part int, points binary, shared binary, counts binary, runs binary"
    )
    shared = sent.groupBy("part").applyInArrow(_compare, "point long, shared long").groupBy("point").agg(
        F.sum("shared").alias("shared")
    )
    points = named.filter("size > 0").groupBy("point").agg(F.first("size").alias("size"), F.min("id").alias("id"))
    return points.join(shared, "point").filter("100 * shared >= 80 * size").select("point", "id")


def _families(sets: DataFrame) -> DataFrame:
    """Points with the smallest point that shared regions lead to."""
    spark = sets.sparkSession
    total = sets.agg(F.sum("size")).first()[0] or 0
    crowds = sets.select("runs").mapInArrow(_crowds, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    crowds = crowds.filter(F.col("n") >= max(2, total / CROWDED)).orderBy("run").toArrow()
    shared = spark.sparkContext.broadcast((crowds["run"].to_numpy(), crowds["n"].to_numpy()))
    pivots = sets.select("point", "runs").mapInArrow(_pivots(shared), "point long, pivots array<long>")
    regions = stage(pivots.select("point", F.explode("pivots").alias("pivot")), "regions")
    first = regions.groupBy("pivot").agg(F.min("point").alias("first"), F.count("point").alias("n")).filter("n > 1")
    return connected_components(regions.join(first, "pivot").select("point", "first").distinct())


def _blocks() -> Column:
    """How many blocks the points of each group need."""
    return F.ceil(F.greatest(F.count("point") / BLOCK, F.sum("size") / BLOCK_RUNS)).cast("int")


def _regions(members: DataFrame) -> DataFrame:
    """Where each point is compared: cut, place, pair, family, point.

    Linked sets differ in size by a fifth at most.  A family too large for one block is
    divided into classes of size, and each point also joins the next larger class.
    """
    grade = F.floor(F.log("size") / F.log(F.lit(GRADE)))
    grades = F.when(F.col("blocks") == 1, F.array(F.lit(-1).cast("long"))).otherwise(F.array(grade, grade + 1))
    members = members.join(members.groupBy("family").agg(_blocks().alias("blocks")), "family").select(
        "family", "point", "size", F.explode(grades).alias("grade")
    )
    found = members.groupBy("family", "grade").agg(_blocks().alias("cuts"), F.count("point").alias("n")).filter("n > 1")
    total = members.agg(F.coalesce(_blocks(), F.lit(1))).first()[0]
    cuts, own = F.col("cuts"), F.pmod(F.xxhash64("point"), F.col("cuts")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), cuts - 1), lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j"))
    )
    region = F.xxhash64("family", "grade")
    return members.join(found, ["family", "grade"]).select(
        (cuts > 1).alias("cut"), F.when(cuts == 1, F.pmod(region, F.lit(max(1, total)))).otherwise(region).alias("place"),
        F.explode(pairs).alias("pair"), region.alias("family"), "point",
    )


def group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: key, n_shingles, component_id.

    ``component_id`` is the smallest key that links lead to, the document's own included.
    """
    kind = docs.schema[key].dataType.simpleString()
    named = stage(
        docs.select(F.col(key).alias("id"), F.col(text)).mapInArrow(_names, f"id {kind}, point long, size long"), "points"
    )
    near = stage(_candidates(docs, named, text), "candidates")
    # Most other texts are left out before any shuffle; the join drops the rest of them.
    bitmap = docs.sparkSession.sparkContext.broadcast(_marked(_mark("id"), near))
    sets = stage(
        docs.select(_mark(key).alias("mark"), text).mapInArrow(_sets(bitmap), "point long, size long, runs binary")
        .join(near, "point", "left_semi").dropDuplicates(["point"]),
        "sets",
    )
    family = stage(_families(sets).select(F.col("node").alias("point"), F.col("component").alias("family")), "families")
    every = family.unionByName(family.select(F.col("family").alias("point"), "family").distinct())
    placed = stage(_regions(every.join(sets.select("point", "size"), "point")), "places")
    links = placed.join(sets.select("point", "runs"), "point").groupBy("cut", "place", "pair").applyInArrow(_join, "a long, b long")
    groups = connected_components(links).withColumnsRenamed({"node": "point", "component": "of"})
    points = named.filter("size > 0").groupBy("point").agg(F.min("id").alias("least")).join(groups, "point", "left")
    points = points.withColumn("of", F.coalesce("of", "point"))
    least = points.groupBy("of").agg(F.min("least").alias("component_id"))
    labels = points.join(least, "of").select("point", "component_id")
    return named.join(labels, "point", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )
