"""Scores texts under a byte-level language model: context-tree weighting.

Text counts as its words, A-Z in lower case, with one space between them and one end
mark.  `fit` counts, over all training documents, every word and every byte with the
`DEPTH` bytes before it.  Both counts stay tables that grow with the corpus.  The byte
counts describe a weighed context tree (`byte_tree.py`) whose subtrees are weighed in
parallel; the levels above them are merged from sums over all subtrees.

`score` gives each document the log10 probability of its text under the tree and, as
the base to compare with, under single word frequencies with half a count added.

Every context seen in training counts, however rare.  To save joins, the values of the most
frequent runs of bytes (`GRAMS` at most) and of frequent words (one in `WORDS` of all or more)
are sent to every task.  All others are looked up by a join; runs of bytes are weighed for that once
for each distinct one.

Null and empty texts consist of the end mark alone.  An empty training set gives an even
chance for every bit.  Repeated rows are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerops.llm.byte_tree import DEPTH, Known, Mixed, log10, merged_above, mix, nodes_of, weigh
from dinerops.llm.textblocks import Tally, blocks, hashes, sums, utf8, words
from dinerops.sources.staging import stage

GRAMS = 1 << 21
WORDS = 1 << 21
TOP = 3  # last bytes of context that the grams of a subtree share
GROUP = 1 << 17  # distinct grams that one task weighs at a time, on average
_END = "\n"
_PARTS = ["row", "id", "n_tokens", "n_known", "base", "score", "kind", "key", "n"]


class Tree(NamedTuple):
    """The counts of all grams, and the levels above the subtrees."""

    grams: DataFrame  # key, n
    distinct: int
    upper: Broadcast[list[Mixed]]

    def values(self, asked: DataFrame, distinct: int) -> DataFrame:
        """log10 probability (``value``) of each of the distinct grams asked for (``key``)."""
        part = _subtree(self.distinct + distinct).alias("part")
        return (
            self.grams.select("key", "n", part).groupBy("part")
            .cogroup(asked.select("key", part).groupBy("part"))
            .applyInArrow(_values(self.upper), "key long, value double")
        )

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each gram after the bytes before it."""
        new, at = np.unique(grams, return_inverse=True)
        asked = self.grams.sparkSession.createDataFrame(pa.table({"key": new}))
        found = self.values(asked, len(new)).toArrow().sort_by("key")
        return found["value"].to_numpy()[at]


class Model(NamedTuple):
    tree: Tree
    known: Known  # values of the frequent grams
    words: DataFrame  # word (hash), n
    frequent: tuple[np.ndarray, np.ndarray]  # hashes in order, counts
    least: int  # count from which a word is among the frequent ones
    documents: int
    tokens: int
    distinct: int


def byte_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte with the DEPTH bytes before it, the first and last position of each text."""
    plain = pc.ascii_trim_whitespace(pc.replace_substring_regex(pc.ascii_lower(texts), r"[\x20\x09-\x0D]+", " "))
    data, offsets = utf8(pc.binary_join_element_wise(_END * DEPTH, plain, _END, ""))
    gram = np.zeros(max(0, len(data) - DEPTH), dtype=np.int64)
    for k in range(DEPTH + 1):
        gram = (gram << 8) | data[k : len(data) - DEPTH + k]
    return gram, offsets[:-1], offsets[1:] - DEPTH


def _inside(size: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    change = np.zeros(size + 1, dtype=np.int8)
    change[first] += 1
    change[last] -= 1
    return np.cumsum(change[:-1], dtype=np.int8).astype(bool)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, documents = {"word": Tally(), "gram": Tally()}, 0

    def taken(kind: str) -> Iterator[pa.RecordBatch]:
        if found := counts[kind].take():
            yield pa.RecordBatch.from_pydict(
                {"kind": pa.repeat(kind, len(found[0])), "key": found[0].view(np.int64), "n": found[1]}
            )

    for batch in batches:
        for texts in blocks(batch.column(0)):
            found = words(texts, lower=True)
            counts["word"].add(hashes(found.data, found.start, found.end))
            gram, first, last = byte_grams(texts)
            counts["gram"].add(gram[_inside(len(gram), first, last)])
            documents += len(texts)
            for kind in counts:
                if counts[kind].full:
                    yield from taken(kind)
    for kind in counts:
        yield from taken(kind)
    yield pa.RecordBatch.from_pydict({"kind": ["text"], "key": [0], "n": [documents]})


def _subtree(distinct: int) -> Column:
    """The group in which a gram is weighed, together with all that share its last bytes of context."""
    context = F.shiftright("key", 8).bitwiseAND(F.lit((1 << (8 * TOP)) - 1))
    return F.pmod(F.xxhash64(context), F.lit(max(64, distinct // GROUP)))


def _roots(table: pa.Table) -> pa.Table:
    """What a group of subtrees adds to the nodes right above them."""
    level = weigh(DEPTH, *nodes_of(table["key"].to_numpy(), table["n"].to_numpy()), None, TOP)[0]
    return pa.table(dict(zip(("key", "zeros", "ones", "below"), merged_above(level))))


def _values(upper: Broadcast[list[Mixed]]):
    def run(known: pa.Table, asked: pa.Table) -> pa.Table:
        grams, levels = asked["key"].to_numpy(), upper.value
        if len(grams) and known.num_rows:
            nodes = nodes_of(known["key"].to_numpy(), known["n"].to_numpy())
            levels = levels + mix(weigh(DEPTH, *nodes, None, TOP), levels[-1])
        return pa.table({"key": grams, "value": log10(levels, grams)})

    return run


def fit(docs: DataFrame, text: str = "text") -> Model:
    """Learn the tree and the word counts from every document given."""
    counts = stage(
        docs.select(text).mapInArrow(_count, "kind string, key long, n long")
        .groupBy("kind", "key").agg(F.sum("n").alias("n")),
        "language-model",
    )
    size = {r[0]: (r[1], r[2]) for r in counts.groupBy("kind").agg(F.sum("n"), F.count("n")).collect()}
    documents = size.get("text", (0, 0))[0]
    total, distinct = size.get("word", (0, 0))
    positions, different = size.get("gram", (0, 0))
    grams = counts.filter("kind = 'gram'").select("key", "n")
    roots = (
        grams.withColumn("part", _subtree(different)).groupBy("part")
        .applyInArrow(_roots, "key long, zeros long, ones long, below double")
        .groupBy("key").agg(F.sum("zeros"), F.sum("ones"), F.sum("below")).orderBy("key").toArrow()
    )
    upper = mix(weigh(TOP - 1, *(c.to_numpy() for c in roots.columns), 0)) if roots.num_rows else []
    tree = Tree(grams, different, docs.sparkSession.sparkContext.broadcast(upper))
    sizes = grams.groupBy("n").count().orderBy(F.desc("n")).toArrow()
    fitting = int((np.cumsum(sizes["count"].to_numpy()) <= GRAMS).sum())
    enough = sizes["n"][fitting - 1].as_py() if fitting else positions + 1
    often = tree.values(grams.filter(F.col("n") >= enough), min(different, GRAMS)).toArrow()
    least = max(1, -(-total // WORDS))
    table = counts.filter("kind = 'word'").select(F.col("key").alias("word"), "n")
    frequent = table.filter(F.col("n") >= least).toArrow()
    keys = frequent["word"].to_numpy()
    order = np.argsort(keys)
    return Model(
        tree, Known(often["key"].to_numpy(), often["value"].to_numpy()), table, (keys[order], frequent["n"].to_numpy()[order]), least, documents, total + documents,
        distinct + (documents > 0),
    )


def _repeats(row: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of row and key, with how often each occurs."""
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
    starts = np.flatnonzero(new)
    return row[starts], key[starts], np.diff(np.append(starts, len(row)))


def _score(shared):
    """For each document one row with what its frequent words and grams give, and one for each rarer one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, keys, counts, end = shared.value
        for batch in batches:
            at = 0
            for texts in blocks(batch.column(2)):
                rows = batch.slice(at, len(texts))
                at += len(texts)
                found = words(texts, lower=True)
                word = hashes(found.data, found.start, found.end).view(np.int64)
                place = np.minimum(np.searchsorted(keys, word), max(0, len(keys) - 1))
                known = keys[place] == word if len(keys) else np.zeros(len(word), bool)
                value = np.where(known, np.log10(counts[place] + 0.5) if len(keys) else 0.0, 0.0)
                bounds = np.concatenate([[0], np.cumsum(found.per_row)])
                gram, first, last = byte_grams(texts)
                each = tree.lookup(gram)
                rare = np.flatnonzero(np.isnan(each))
                each[rare] = 0.0
                total = np.concatenate([[0.0], np.cumsum(each)])
                n = len(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0), rows.column(1), pa.array(found.per_row + 1),
                        pa.array(sums(known, bounds) + (end > 0)),
                        pa.array(sums(value, bounds) + np.log10(end + 0.5)),
                        pa.array(total[last] - total[first]), *(pa.nulls(n, t) for t in (pa.string(), pa.int64(), pa.int64())),
                    ],
                    _PARTS,
                )
                of = np.searchsorted(first, rare, "right") - 1
                inside = rare < last[of]  # other grams reach from one text into the next
                unknown = np.flatnonzero(~known)
                for kind, row, key in (
                    ("gram", of[inside], gram[rare[inside]]), ("word", found.row[unknown], word[unknown])
                ):
                    row, key, times = _repeats(row, key)
                    m = len(row)
                    yield pa.RecordBatch.from_arrays(
                        [
                            rows.column(0).take(pa.array(row)), pa.nulls(m, rows.column(1).type),
                            *(pa.nulls(m, pa.int64()) for _ in range(2)), *(pa.nulls(m, pa.float64()) for _ in range(2)),
                            pa.repeat(kind, m), pa.array(key), pa.array(times),
                        ],
                        _PARTS,
                    )

    return run


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: key, n_tokens, n_known, train_tokens, base_score, score.

    The code length of a text in bits is ``-score * log2(10)``.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.known, *model.frequent, model.documents))
    id_type = docs.schema[key].dataType.simpleString()
    parts = stage(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(text)).mapInArrow(
            _score(shared),
            f"row long, id {id_type}, n_tokens long, n_known long, base double, score double, kind string, key long, n long",
        ),
        "language-scores",
    )
    asked = stage(parts.filter("kind = 'gram'").select("key").distinct(), "language-grams")
    grams = model.tree.values(asked, asked.count())
    rare_words = model.words.filter(F.col("n") < model.least).select(F.col("word").alias("key"), F.col("n").alias("c"))
    whole = parts.filter("kind is null").select("row", "id", "n_tokens", "n_known", "base", "score")
    by_gram = parts.filter("kind = 'gram'").select("row", "key", "n").join(grams, "key").select(
        "row", (F.col("n") * F.col("value")).alias("score")
    )
    by_word = parts.filter("kind = 'word'").select("row", "key", "n").join(rare_words, "key", "left").select(
        "row", F.when(F.col("c").isNotNull(), F.col("n")).alias("n_known"),
        (F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("base"),
    )
    base = np.log10(model.tokens + 0.5 * (model.distinct + 1))
    return (
        whole.unionByName(by_gram, allowMissingColumns=True).unionByName(by_word, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            F.max("id").alias(key), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
            F.sum("base").alias("base_score"), F.sum("score").alias("score"),
        )
        .select(
            key, "n_tokens", "n_known", F.lit(int(model.tokens)).cast("long").alias("train_tokens"),
            (F.col("base_score") - F.col("n_tokens") * F.lit(float(base))).alias("base_score"), "score",
        )
    )
