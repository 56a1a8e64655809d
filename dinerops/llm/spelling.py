"""Finds words that are one letter apart, and the usual form of each.

Two words are near if one inserted, deleted or replaced letter turns one into the other.  All
words that a deletion or a replacement makes of a known word are generated in the task that
holds it and looked up in Bloom filters, one for each length of words.  Only those that a
filter knows are shuffled, to a join with the words themselves that removes false positives.
So no pair of words is ever compared in vain but for those.

A filter is a table of 64-bit blocks.  Every word sets a few bits in one of them.  The filters
together have at most `most_blocks` blocks, however many words there are: with more words they
let more through, which costs time and changes no result.

Null texts have no words.  Equal counts are settled by code-point order.  An empty table gives
no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerops.llm.pieces import CUT_BYTES, cut_at
from dinerops.llm.textblocks import LOWER, blocks, mix, utf8
from dinerops.sources.staging import stage

# Letters of words: basic Latin in lower case, and everything from U+00C0 to U+00FF as it stands.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
_LEAD = 0xC3  # first byte in UTF-8 of all letters from U+00C0 on, and of no others

BLOCKS_PER_WORD = 0.25  # 16 bits for each word
MOST_BLOCKS = 1 << 24
PROBES = 1 << 21  # generated words that a task looks up at once
_BASE = 0xD1342543DE82EF95


def count_words(docs: DataFrame, least_letters: int = 6, text: str = "text") -> DataFrame:
    """How often each run of letters occurs in all texts (``word``, ``n``).

    A-Z count as lower case, other letters as they stand.  Shorter words are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(batch.column(0), CUT_BYTES):
                data, offsets = utf8(texts)
                data = LOWER[data]
                letter = (data >= 97) & (data <= 122) | (data == _LEAD)
                letter[1:] |= data[:-1] == _LEAD
                begins = letter.copy()
                begins[1:] ^= letter[:-1]
                found = cut_at(data, offsets, begins)
                words = pc.and_(
                    pc.greater_equal(pc.utf8_length(found.distinct), least_letters),
                    pc.match_substring_regex(found.distinct, "^[a-zÀ-ÿ]"),
                )
                n = pa.array(np.bincount(found.code, minlength=len(found.distinct)).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [found.distinct.filter(words).cast(pa.string()), n.filter(words)], ["word", "n"]
                )

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def _value(letters: np.ndarray) -> np.ndarray:
    return mix(letters.astype(np.uint64) + np.uint64(1))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _BASE, np.uint64), dtype=np.uint64)


def _block(key: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each word in a filter, and the bits that it has there."""
    key, one = mix(key), np.uint64(1)
    bits = one << (key & np.uint64(63))
    for shift in (6, 12, 18):
        bits |= one << ((key >> np.uint64(shift)) & np.uint64(63))
    return ((key >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64), bits


def _by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, list[str]]]:
    """Words of each length with their rows."""
    length = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for n in np.unique(length).tolist():
        rows = np.flatnonzero(length == n)
        yield n, rows, words.take(pa.array(rows)).to_pylist()


def filters(words: DataFrame, most_blocks: int = MOST_BLOCKS) -> dict[int, np.ndarray]:
    """A Bloom filter for the words of each length."""
    count = {r.length: r.n for r in words.groupBy(F.length("word").alias("length")).agg(F.count("word").alias("n")).collect()}
    scale = min(BLOCKS_PER_WORD, most_blocks / max(1, sum(count.values())))
    size = {length: int(n * scale) + 1 for length, n in count.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, own in _by_length(batch.column(0)):
                at, bits = _block((_value(_letters(own)) * _powers(length)).sum(1, dtype=np.uint64), size[length])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), length, np.int32)), pa.array(at), pa.array(bits.view(np.int64))],
                    ["length", "block", "bits"],
                )

    rows = words.select("word").mapInArrow(run, "length int, block long, bits long")
    table = rows.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (c.to_numpy() for c in table.columns)
    found = {n: np.zeros(blocks_, np.uint64) for n, blocks_ in size.items()}
    for n, own in found.items():
        own[block[length == n]] = bits[length == n].view(np.uint64)
    return found


def _known(table: np.ndarray | None, key: np.ndarray) -> np.ndarray:
    """Where a filter knows the key."""
    if table is None:
        return np.empty(0, np.int64)
    at, bits = _block(key, len(table))
    return np.flatnonzero(table[at] & bits == bits)


def _candidates(words: list[str], tables: dict[int, np.ndarray]) -> Iterator[tuple[int, str]]:
    """Words that the filters know and that a deletion, or a replacement by a later letter, makes
    of words of one length; with the place of the word.  The rest follows from symmetry."""
    letters = _letters(words)
    n, length = letters.shape
    power, alphabet = _powers(length), _letters([LETTERS])[0]
    own = _value(letters) * power
    upto = np.cumsum(own, 1, dtype=np.uint64)
    whole = upto[:, -1:]
    # The letters after a deleted one move up by one place.
    cut = (upto - own) + (whole - upto) * np.uint64(pow(_BASE, -1, 1 << 64))
    for k in _known(tables.get(length - 1), cut.ravel()).tolist():
        row, at = divmod(k, length)
        if not at or letters[row, at - 1] != letters[row, at]:
            yield row, words[row][:at] + words[row][at + 1 :]
    row, at, letter = np.nonzero(letters[:, :, None] < alphabet)
    changed = whole[row, 0] - own[row, at] + (_value(alphabet)[:, None] * power)[letter, at]
    for k in _known(tables.get(length), changed).tolist():
        word, place = words[row[k]], at[k]
        yield int(row[k]), word[:place] + LETTERS[letter[k]] + word[place + 1 :]


def near_words(words: DataFrame, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """All pairs of near words, in both directions: ``word``, ``near`` and how often that occurs
    (``near_n``).  ``words`` has distinct words of LETTERS with their counts ``n``."""
    shared = words.sparkSession.sparkContext.broadcast(filters(words, most_blocks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows, own in _by_length(batch.column(0)):
                step = max(1, PROBES // (length * len(LETTERS)))
                for k in range(0, len(own), step):
                    found = list(_candidates(own[k : k + step], shared.value))
                    at = pa.array([rows[k + row] for row, _ in found], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [*(c.take(at) for c in batch.columns), pa.array([w for _, w in found], pa.string())],
                        ["word", "n", "near"],
                    )

    guessed = words.select("word", "n").mapInArrow(run, "word string, n long, near string")
    pairs = guessed.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(
        F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    )
    return pairs.select(F.inline(both))


def roots(forms: DataFrame) -> DataFrame:
    """The last form that forms lead to from each word.  Every form occurs more often than its
    word, so there are no circles.  Each round doubles the steps that a row has gone."""
    now = stage(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stage(now.join(further, "root", "left"), "spelling-roots")
        if step.filter("next is not null").isEmpty():
            return now
        now = step.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(words: DataFrame, ratio: int = 5, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """The usual form of every word: of its near words the one that occurs most, if it occurs at
    least `ratio` times as often as the word.

    Returns ``word``, ``form`` (null without one), ``root`` (where forms lead to, the word itself
    without one), ``n``, ``n_near`` (how many words are near) and ``form_n``.
    """
    words = stage(words.select("word", "n"), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words, most_blocks).groupBy("word").agg(F.count("near").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= ratio * F.col("n")
    judged = stage(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n"),
    ), "spelling-forms")
    return judged.join(roots(judged.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
