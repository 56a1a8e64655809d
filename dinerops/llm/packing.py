"""Packs documents into token windows of one size, online, by the sum-of-squares rule.

Each task packs its documents as they come, so nothing is shuffled.  A document fills
whole windows first.  The rest of it goes where the sum of squared counts of open windows
at each fill level becomes least, which keeps all levels available and so finds a window
with exactly the right gap for most later documents.  The task tracks only the number of
open windows at each level.  At its end it cuts the least filled open windows up to close
the gaps of the others, so each task pads one window at most.

Null and empty texts consist of the end token alone.  Repeated rows are packed one by one.
An empty table gives no windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerops.llm.pieces import CUT_BYTES, ByteLevel
from dinerops.llm.textblocks import blocks

SIZE = 2048


class Packer:
    """Open windows by fill level.  A piece is (document, its tokens before it, its token ids)."""

    def __init__(self, size: int = SIZE):
        self.size = size
        self.count = np.zeros(size + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(size + 1)]

    def level(self, length: int) -> int:
        """The fill level to add to, 0 for a new window; the fuller one of equal choices."""
        last = self.size - length
        here, there = self.count[: last + 1], self.count[length:]
        change = 2 * (there - here) + 2  # one window leaves a level and joins another
        change[last] = 1 - 2 * here[last]  # it closes
        change[here == 0] = np.iinfo(np.int64).max
        change[0] = 2 * there[0] + 1  # a new one opens
        return last - int(np.argmin(change[::-1]))

    def add(self, piece: tuple) -> list | None:
        """Place a piece shorter than a window; returns the window if that fills it."""
        at = self.level(len(piece[2]))
        window = self.open[at].pop() if at else []
        self.count[at] -= at > 0
        window.append(piece)
        at += len(piece[2])
        if at == self.size:
            return window
        self.open[at].append(window)
        self.count[at] += 1
        return None

    def rest(self) -> Iterator[list]:
        """Close all windows; pieces of the emptiest are cut to fill the fullest."""
        windows = [w for level in self.open for w in level]
        loose: list[tuple] = []
        low, high = 0, len(windows) - 1
        while high >= low:
            window, high = windows[high], high - 1
            gap = self.size - sum(len(p[2]) for p in window)
            while gap and (loose or low <= high):
                if not loose:
                    loose, low = windows[low], low + 1
                doc, start, ids = loose.pop()
                window.append((doc, start, ids[:gap]))
                if len(ids) > gap:
                    loose.append((doc, start + gap, ids[gap:]))
                gap -= len(window[-1][2])
            yield window
        if loose:
            yield loose


def _pack(shared, end: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, number, done = Packer(size), TaskContext.get().partitionId() << 33, []
        names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def close(window: list) -> None:
            nonlocal number
            offset = 0
            for (key, total), start, ids in window:
                done.append((key, start, len(ids), ids.tobytes(), total, number, offset))
                offset += len(ids)
            number += 1

        def flush(kind: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*done)) or [[]] * 7
            done.clear()
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        kind = pa.null()
        for batch in batches:
            keys, kind, at = batch.column(0).to_pylist(), batch.column(0).type, 0
            for texts in blocks(batch.column(1), CUT_BYTES):
                ids, bounds = shared.value.tokens(texts)
                for k in range(len(texts)):
                    own = np.append(ids[bounds[k] : bounds[k + 1]], np.int32(end)).astype("<u4")
                    doc, whole = (keys[at + k], len(own)), len(own) // size * size
                    for start in range(0, whole, size):
                        close([(doc, start, own[start : start + size])])
                    if whole < len(own) and (window := packer.add((doc, whole, own[whole:]))):
                        close(window)
                at += len(texts)
                yield flush(kind)
        for window in packer.rest():
            close(window)
        if done:
            yield flush(kind)

    return run


def pack(
    docs: DataFrame, encoder: ByteLevel, end: int = 1, size: int = SIZE, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row for each piece of a document in a window of `size` tokens.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers, ``start``
    the document's tokens before it, ``offset`` its place in the window ``sequence_id``,
    and ``doc_tokens`` the document's tokens with the end token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    kind = docs.schema[key].dataType.simpleString()
    packed = docs.select(F.col(key).alias("id"), F.col(text)).mapInArrow(
        _pack(shared, end, size),
        f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
    return packed.withColumnRenamed("id", key)
