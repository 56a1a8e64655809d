"""Language identification with n-gram filters that answer for all languages at once.

The filter is a Bloom filter whose slots hold one bit for each language instead of a
single bit.  Looking up an n-gram reads one slot for each hash and returns, as a bit mask,
every language that has the n-gram.  Counting the set bits of each language over a text
gives the share of its n-grams that the language knows.  Chance hits are taken off by each
language's own rate of false positives.  The language with the largest share wins.

N-grams are three characters long: letters in lower case, and one blank for everything
else.  A language has an n-gram that makes up at least one in `GRAMS` of its n-grams, so
no corpus can overfill the filter, and at least one in `STRAY` of what it makes up in the
language that uses it most, so stray foreign sentences do not count.

Texts that are null or have no letter are of language ``und`` with score 0.  Without any
training text that is everyone's language.  Of equal shares the more common language wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerops.llm.textblocks import Tally, blocks, mix, sums, utf8

UNKNOWN = "und"
GRAMS = 1 << 15
STRAY = 16
SLOTS = 1 << 19
HASHES = 2
_BLANK = 32


@cache
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, or a blank if it is no letter."""
    out = np.full(sys.maxunicode + 1, _BLANK, dtype=np.int64)
    for c in map(chr, range(sys.maxunicode + 1)):
        if c.isalpha():
            low = c.lower()
            out[ord(c)] = ord(low) if len(low) == 1 else ord(c)
    return out


def letter_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a block of texts that have a letter in the middle, and the bounds of each text."""
    data, offsets = utf8(pc.binary_join_element_wise("\n", texts, "\n", ""))
    points = _folded()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    middle = np.flatnonzero(points[1:-1] != _BLANK) + 1
    grams = points[middle - 1] << 42 | points[middle] << 21 | points[middle + 1]
    return grams, np.searchsorted(middle, chars)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Tally] = {}

    def taken() -> Iterator[pa.RecordBatch]:
        for lang, tally in counts.items():
            if found := tally.take():
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.repeat(lang, len(found[0])), "gram": found[0], "n": found[1]}
                )

    for batch in batches:
        at = 0
        for texts in blocks(batch.column(1)):
            langs = batch.column(0).slice(at, len(texts)).to_pylist()
            at += len(texts)
            grams, bounds = letter_grams(texts)
            whose = np.repeat(np.array(langs, dtype=object), np.diff(bounds))
            for lang in set(langs):
                counts.setdefault(lang, Tally(500_000)).add(grams[whose == lang])
        if any(t.full for t in counts.values()):
            yield from taken()
    yield from taken()


class LanguageFilter:
    """Slots of one bit for each language, 64 languages to a word."""

    def __init__(self, langs: list[str], grams: np.ndarray, lang: np.ndarray):
        self.langs = langs
        self.slots = np.zeros((SLOTS, max(1, -(-len(langs) // 64))), dtype=np.uint64)
        for k in range(HASHES):
            np.bitwise_or.at(self.slots, (self._slot(grams, k), lang >> 6), np.uint64(1) << (lang & 63).astype(np.uint64))
        self.chance = np.array([self._bit(self.slots, i).mean() ** HASHES for i in range(len(langs))])

    @staticmethod
    def _slot(grams: np.ndarray, k: int) -> np.ndarray:
        return (mix(grams.view(np.uint64) + np.uint64(k * 0x632BE59BD9B4E019 % 2**64)) % np.uint64(SLOTS)).view(np.int64)

    @staticmethod
    def _bit(masks: np.ndarray, i: int) -> np.ndarray:
        return (masks[:, i >> 6] >> np.uint64(i & 63)) & np.uint64(1)

    def masks(self, grams: np.ndarray) -> np.ndarray:
        """The languages that have each n-gram."""
        found = self.slots[self._slot(grams, 0)]
        for k in range(1, HASHES):
            found = found & self.slots[self._slot(grams, k)]
        return found

    def identify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The language of each text, and the share of its n-grams that the language has."""
        grams, bounds = letter_grams(texts)
        count = np.diff(bounds)
        if not self.langs:
            return pa.repeat(UNKNOWN, len(texts)), np.zeros(len(texts))
        masks = self.masks(grams)
        hits = np.array([sums(self._bit(masks, i), bounds) for i in range(len(self.langs))])
        chance = self.chance[:, None]
        share = np.clip((hits / np.maximum(count, 1) - chance) / (1 - chance + 1e-12), 0, 1)
        best = np.where(count > 0, share.argmax(axis=0), len(self.langs))
        names = pa.array([*self.langs, UNKNOWN]).take(pa.array(best))
        return names, np.where(count > 0, share.max(axis=0), 0.0)


def fit(docs: DataFrame, lang: str = "lang", text: str = "text") -> LanguageFilter:
    """Learn from every document given that has a language."""
    known = docs.filter(F.col(lang).isNotNull()).select(F.col(lang).cast("string").alias("lang"), F.col(text))
    counts = known.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "lang").withColumn("share", F.col("n") / F.col("total"))
    usual = shares.filter(F.col("share") >= 1 / GRAMS)
    most = usual.groupBy("gram").agg(F.max("share").alias("most"))
    kept = usual.join(most, "gram").filter(F.col("share") * STRAY >= F.col("most")).select("lang", "gram", "total").toArrow()
    sizes = dict(zip(kept["lang"].to_pylist(), kept["total"].to_pylist()))
    langs = sorted(sizes, key=lambda x: (-sizes[x], x))
    place = pc.index_in(kept["lang"].combine_chunks(), pa.array(langs, pa.string())).to_numpy(zero_copy_only=False)
    return LanguageFilter(langs, kept["gram"].to_numpy(), place.astype(np.int64))


def identify(docs: DataFrame, languages: LanguageFilter, text: str = "text", into: str = "language") -> DataFrame:
    """Add the struct column `into` (lang, score) to the documents."""
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    @F.arrow_udf("struct<lang: string, score: double>")
    def language(texts: pa.Array) -> pa.Array:
        names, scores = [pa.array([], pa.string())], [np.empty(0)]
        for block in blocks(texts):
            lang, score = shared.value.identify(block)
            names.append(lang)
            scores.append(score)
        return pa.StructArray.from_arrays([pa.concat_arrays(names), pa.array(np.concatenate(scores))], ["lang", "score"])

    return docs.withColumn(into, language(text))
