"""Counts tokens without moving texts: a table of frequent pieces, then worker caches.

The lengths of frequent pieces are learnt from a sample of documents and sent to every
task as one compact hash table of at most `FREQUENT` entries.  Pieces that the table
lacks are encoded once by each worker and remembered.  The sample only decides what is
fast: every text is counted whole and exactly.  No piece is shuffled for the count.

Null texts count as empty and have no tokens.  Repeated rows are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerops.llm.pieces import CACHED, CUT_BYTES, LONG, Encoder
from dinerops.llm.textblocks import blocks, hashes, sums, utf8

SAMPLE = 5_000  # documents from which frequent pieces are learnt
FREQUENT = 1 << 16


class LengthTable:
    """Numbers of tokens of frequent pieces by hash, and a worker's cache for the others."""

    def __init__(self, encoder: Encoder, pieces: list[str]):
        self.encoder, self.known = encoder, {}
        keys = self._hash(pa.array(pieces, pa.large_string()))
        order = np.argsort(keys)
        self.keys = keys[order]
        self.lengths = np.array([len(x) for x in encoder.encode(pieces)], np.int64)[order]

    @staticmethod
    def _hash(pieces: pa.Array) -> np.ndarray:
        data, offsets = utf8(pieces)
        return hashes(data, offsets[:-1], offsets[1:])

    def of(self, distinct: pa.Array) -> np.ndarray:
        keys = self._hash(distinct)
        if not len(self.keys):
            found, hit = np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        else:
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found, hit = self.lengths[at], self.keys[at] == keys
        missed = np.flatnonzero(~hit)
        if len(missed):
            pieces = distinct.take(pa.array(missed)).to_pylist()
            fresh = [p for p in pieces if p not in self.known]
            extra = dict(zip(fresh, map(len, self.encoder.encode(fresh))))
            found[missed] = [self.known[p] if p in self.known else extra[p] for p in pieces]
            if len(self.known) + len(extra) > CACHED:
                self.known = {}
            self.known.update((p, n) for p, n in extra.items() if len(p) <= LONG)
        return found


def _pieces(encoder: Encoder):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(batch.column(0)):
                found = encoder.cut(texts)
                yield pa.RecordBatch.from_arrays(
                    [found.distinct.cast(pa.string()), pa.array(np.bincount(found.code, minlength=len(found.distinct)))],
                    ["piece", "n"],
                )

    return run


def frequent_pieces(docs: DataFrame, encoder: Encoder, text: str = "text") -> list[str]:
    """The most frequent pieces of about `SAMPLE` documents; at most `FREQUENT` of them."""
    rows = docs.count()
    sample = docs.select(text).sample(min(1.0, SAMPLE / max(rows, 1)), seed=1)
    counts = sample.mapInArrow(_pieces(encoder), "piece string, n long").filter(F.length("piece") <= LONG)
    top = counts.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(FREQUENT)
    return top.select("piece").toArrow()["piece"].to_pylist()


def _count(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            at = 0
            for texts in blocks(batch.column(1), CUT_BYTES):
                pieces = table.encoder.cut(texts)
                tokens = sums(table.of(pieces.distinct)[pieces.code], pieces.bounds)
                size = np.diff(utf8(texts)[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(size), pa.array(tokens)], ["id", "bytes", "tokens"]
                )
                at += len(texts)

    return run


def count_tokens(docs: DataFrame, encoder: Encoder, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: key, n_bytes (UTF-8) and n_tokens of its whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(LengthTable(encoder, frequent_pieces(docs, encoder, text)))
    kind = docs.schema[key].dataType.simpleString()
    counted = docs.select(F.col(key).alias("id"), F.col(text)).mapInArrow(
        _count(shared), f"id {kind}, bytes long, tokens long"
    )
    return counted.toDF(key, "n_bytes", "n_tokens")
