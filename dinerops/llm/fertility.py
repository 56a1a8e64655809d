"""Quality rules from how a public vocabulary splits a text.

A tokeniser made for clean text needs few tokens for clean text.  Three measures of each
whole text follow from its tokens:

* characters for each token,
* the share of tokens that stand for a single byte, which the vocabulary falls back to,
* token entropy, as a share of what so many tokens could have at most.

`bands` learns from all documents which values are usual in each language, and `judge`
rejects a document outside them.  Entropy has a band for each doubling of the number of
tokens, as longer texts repeat more.  Before that, two base rules reject texts with fewer
than 10 words and texts in which more than a fifth of the words lie in repeated runs of
five words.

Null and empty texts have no words and fail the base rules.  A document without a
language is judged among those without one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerops.llm.pieces import SentencePieces
from dinerops.llm.textblocks import SPACE, blocks, hashes, mix, shingles, sums, words

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

# How far a band reaches below the lower and above the upper quartile, in distances between
# the two, and the least such distance: a share of the median and a constant.  Text that the
# vocabulary splits badly or that repeats itself lies low, so the bands are tighter there.
REACH = {
    "chars_per_token": (2.5, 6.0, 0.02, 0.0),
    "byte_share": (6.0, 6.0, 0.02, 0.003),
    "entropy": (2.5, 6.0, 0.02, 0.0),
}
_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")
_RATES = tuple(REACH)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def base_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and words in repeated runs of five."""
    found = words(texts)
    data, offsets, count = found.data, found.offsets, found.per_row
    first = np.concatenate([[0], np.cumsum(count)])
    run, row = shingles(found)
    long_enough = count[row] >= 5
    run, row = run[long_enough], row[long_enough]
    # Runs of one text are numbered from 0; the k-th covers its words k to k + 4.
    place = np.arange(len(run)) - np.searchsorted(row, row)
    twice = np.flatnonzero(_repeated(run ^ mix(row.astype(np.uint64) + np.uint64(1))))
    cover = np.zeros(len(found.start) + 1, np.int64)
    np.add.at(cover, first[row[twice]] + place[twice], 1)
    np.add.at(cover, first[row[twice]] + place[twice] + 5, -1)
    # Lines end at a line feed or with their text.
    ends = np.union1d(np.flatnonzero(data == 10), offsets[1:])
    starts = np.concatenate([[0], ends[:-1] + (data[np.minimum(ends[:-1], max(0, len(data) - 1))] == 10)]) if len(ends) else ends
    starts = np.minimum(starts, ends)
    worded = np.searchsorted(found.start, ends) > np.searchsorted(found.start, starts)
    starts, ends = starts[worded], ends[worded]
    line_row = np.searchsorted(offsets, starts, "right") - 1
    keys = hashes(data, starts, ends) ^ mix(line_row.astype(np.uint64) + np.uint64(1))
    _, earliest = np.unique(keys, return_index=True)
    again = np.ones(len(keys), dtype=bool)
    again[earliest] = False
    return {
        "n_words": count,
        "word_chars": sums(((data & 0xC0) != 0x80) & ~SPACE[data], offsets),
        "n_symbols": sums(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_row[again], minlength=len(count)),
        "n_repeat_words": sums(np.cumsum(cover[:-1]) > 0, first),
    }


def token_rates(texts: pa.Array, encoder: SentencePieces) -> dict[str, np.ndarray]:
    ids, bounds = encoder.tokens(texts)
    model, count = encoder.load(), np.diff(bounds)
    if not hasattr(encoder, "byte_ids"):
        encoder.byte_ids = np.array([model.is_byte(i) for i in range(len(model))])
    row = np.repeat(np.arange(len(count)), count)
    keys = np.sort(row * len(model) + ids)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    often = np.diff(np.append(starts, len(keys)))
    spread = np.bincount(keys[starts] // len(model), often * np.log2(often), len(count))
    some = np.maximum(count, 1)
    chars = pa.compute.utf8_length(texts).to_numpy(zero_copy_only=False)
    return {
        "n_tokens": count,
        "chars_per_token": chars / some,
        "byte_share": sums(encoder.byte_ids[ids], bounds) / some,
        "entropy": np.where(count > 1, (np.log2(some) - spread / some) / np.log2(np.maximum(count, 2)), 0.0),
    }


def _measure(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in blocks(batch.column(2)):
                values = base_counts(texts) | token_rates(texts, shared.value)
                keys = [batch.column(k).slice(at, len(texts)) for k in (0, 1)]
                at += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*keys, *(pa.array(values[n]) for n in (*_FIELDS, *_RATES))], ["id", "lang", *_FIELDS, *_RATES]
                )

    return run


def measure(
    docs: DataFrame, encoder: SentencePieces, key: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """One row for each document: id, lang, the base counts and the token measures."""
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    kind = docs.schema[key].dataType.simpleString()
    schema = ", ".join(
        [f"id {kind}", "lang string", *(f"{n} long" for n in _FIELDS), *(f"{n} double" for n in _RATES)]
    )
    rows = docs.select(F.col(key).alias("id"), F.col(lang).cast("string").alias("lang"), F.col(text))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rows.mapInArrow(_measure(shared), schema).withColumns(
        {"base_failed": failed, "octave": F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))).cast("int")}
    )


def bands(measured: DataFrame) -> DataFrame:
    """The usual range of each measure for each language and doubling of length, by `REACH`."""
    quartiles = [F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(n) for n in _RATES]
    found = measured.filter(~F.col("base_failed")).groupBy("lang", "octave").agg(*quartiles)
    out = []
    for n, (below, above, share, least) in REACH.items():
        low, mid, high = (F.col(n)[k] for k in range(3))
        gap = F.greatest(high - low, mid * share + least)
        out += [(low - below * gap).alias(f"{n}_low"), (high + above * gap).alias(f"{n}_high")]
    return found.select("lang", "octave", *out)


def judge(measured: DataFrame) -> DataFrame:
    """Add `kept`: the document passes the base rules and lies inside every band."""
    usual = bands(measured).withColumnsRenamed({"lang": "of_lang", "octave": "of_octave"})
    inside = F.lit(True)
    for n in _RATES:
        inside = inside & F.col(n).between(F.col(f"{n}_low"), F.col(f"{n}_high"))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & (F.col("octave") == F.col("of_octave"))
    return measured.join(usual, same, "left").select(
        *measured.columns, (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept")
    )
