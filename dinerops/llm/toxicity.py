"""Finds toxic words with a linear-chain conditional random field.

Training takes at most `SAMPLE` labelled documents, without repeated texts.

1. Each word has features: itself and its beginnings of 3 to 7 bytes, in lower case.  The
   number of toxic and of clean documents with a feature gives its log odds, less three
   standard errors.  Features with clearly positive odds make the lexicon.
2. Words of toxic documents that the lexicon marks are the labelled tokens.  On them the
   field learns how much the odds count and how toxic and clean words follow each other.
3. Forward-backward gives each word of a text its marginal probability of being toxic.  A
   logistic curve over their sum and their maximum, fitted to the labels of the documents,
   gives the score of the text.

Every word of every text is tagged.  Texts are cut into runs of `RUN` words for that, each
read with `LEAD` words more on either side; what lies further away no longer matters.

Null and empty texts have no words and score as a text without any toxic word.  If no
document is labelled toxic, every score is near 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerops.llm.textblocks import Tally, Words, blocks, hashes, mix, sums, words

SAMPLE = 20_000  # labelled documents to learn from, at most
TAGGED = 3_000  # of which so many train the field
BEGINNINGS = (3, 4, 5, 6, 7)
LEAST_ODDS = 1.0
RUN, LEAD = 128, 24

_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def find_words(texts: pa.Array) -> Words:
    """Runs of letters and other non-ASCII characters, with A-Z in lower case."""
    return words(texts, lower=True, between=_BETWEEN)


def features(found: Words) -> Iterator[np.ndarray]:
    """One hash for each word and kind of feature; 0 where a word is too short for it."""
    yield hashes(found.data, found.start, found.end)
    for k in BEGINNINGS:
        whole = found.end - found.start > k
        key = mix(hashes(found.data, found.start, np.minimum(found.start + k, found.end)) + np.uint64(k))
        yield np.where(whole, key, np.uint64(0))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {0: Tally(), 1: Tally()}
    for batch in batches:
        at = 0
        for texts in blocks(batch.column(0)):
            label = batch.column(1).slice(at, len(texts)).to_numpy(zero_copy_only=False)
            at += len(texts)
            found = find_words(texts)
            for key in features(found):
                for value, tally in counts.items():
                    mine = (label[found.row] == value) & (key != 0)
                    own, row = key[mine], found.row[mine]
                    order = np.lexsort((own, row))
                    first = np.ones(len(order), bool)
                    first[1:] = (own[order][1:] != own[order][:-1]) | (row[order][1:] != row[order][:-1])
                    tally.add(own[order][first])
    for value, tally in counts.items():
        if found := tally.take():
            n = len(found[0])
            yield pa.RecordBatch.from_pydict(
                {"key": found[0].view(np.int64), "toxic": found[1] * value, "clean": found[1] * (1 - value)}
                if n else {"key": pa.array([], pa.int64()), "toxic": pa.array([], pa.int64()), "clean": pa.array([], pa.int64())}
            )


class Lexicon:
    """Log odds of features, looked up behind a bitmap that turns most words away."""

    def __init__(self, keys: np.ndarray, odds: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.odds = keys[order], odds[order]
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[keys & np.uint64((1 << 20) - 1)] = True

    def of(self, found: Words) -> np.ndarray:
        """The highest log odds among the features of each word, 0 if none is known."""
        best = np.zeros(len(found.start))
        for key in features(found):
            maybe = np.flatnonzero(self.seen[key & np.uint64((1 << 20) - 1)])
            if len(maybe) and len(self.keys):
                at = np.minimum(np.searchsorted(self.keys, key[maybe]), len(self.keys) - 1)
                hit = self.keys[at] == key[maybe]
                best[maybe[hit]] = np.maximum(best[maybe[hit]], self.odds[at[hit]])
        return best


def runs(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of each run with its lead on both sides (-1 outside the text), and which are its own."""
    first = np.concatenate([[0], np.cumsum(count)])
    pieces = -(-count // RUN)
    row = np.repeat(np.arange(len(count)), pieces)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * RUN
    place = start[:, None] + np.arange(-LEAD, RUN + LEAD)[None, :]
    inside = (place >= 0) & (place < count[row][:, None])
    own = inside & (place >= start[:, None]) & (place < start[:, None] + RUN)
    return np.where(inside, place + first[row][:, None], -1), own


class Field:
    """Two tags, clean and toxic.  Weights: the tag itself, its odds, and tags that follow each other."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = np.array([-4.0, 1.0, 0.0, 0.0]) if weights is None else weights

    def marginals(self, odds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of the toxic tag at each place, and of a toxic pair and a change from each place to the next."""
        bias, scale, stay, change = self.weights
        emit = np.exp(np.clip(np.where(inside, bias + scale * odds, -30.0), -30, 30))  # toxic against clean
        stay, change = np.exp(np.clip([stay, change], -3, 3))
        n, length = odds.shape
        ahead, back = np.empty((n, length)), np.ones((n, length))  # share of toxic; odds of what follows
        share = emit[:, 0] / (1 + emit[:, 0])
        ahead[:, 0] = share
        for t in range(1, length):
            toxic = emit[:, t] * (share * stay + (1 - share) * change)
            share = toxic / (toxic + share * change + (1 - share))
            ahead[:, t] = share
        for t in range(length - 2, -1, -1):
            after = emit[:, t + 1] * back[:, t + 1]
            back[:, t] = (change + stay * after) / (1 + change * after)
        toxic = ahead * back
        one = toxic / (toxic + 1 - ahead)
        after = emit[:, 1:] * back[:, 1:]
        here = ahead[:, :-1]
        both, differ = here * stay * after, here * change + (1 - here) * change * after
        total = both + differ + (1 - here)
        return one, both / total, differ / total

    def learn(self, odds: np.ndarray, inside: np.ndarray, tags: np.ndarray, steps: int = 150) -> Field:
        """Gradient ascent on the likelihood of the tags, with a weak pull towards 0."""
        pair = inside[:, 1:] & inside[:, :-1]
        seen = np.array([
            tags[inside].sum(), (tags * odds)[inside].sum(), (tags[:, 1:] * tags[:, :-1])[pair].sum(),
            (tags[:, 1:] != tags[:, :-1])[pair].sum(),
        ], float)
        speed, size = np.zeros(4), np.zeros(4)
        for k in range(1, steps + 1):
            one, both, differ = self.marginals(odds, inside)
            expected = np.array([one[inside].sum(), (one * odds)[inside].sum(), both[pair].sum(), differ[pair].sum()])
            slope = (seen - expected - 0.1 * self.weights) / max(seen[0], 1.0)
            speed = 0.9 * speed + 0.1 * slope
            size = 0.99 * size + 0.01 * slope**2
            self.weights = self.weights + 0.1 * (speed / (1 - 0.9**k)) / (np.sqrt(size / (1 - 0.99**k)) + 1e-8)
        return self


class Tagger:
    def __init__(self, lexicon: Lexicon, field: Field, curve: np.ndarray):
        self.lexicon, self.field, self.curve = lexicon, field, curve

    def tag(self, found: Words) -> np.ndarray:
        """The marginal probability of each word of a block to be toxic."""
        odds = self.lexicon.of(found)
        place, own = runs(found.per_row)
        out = np.zeros(len(odds))
        if len(odds):
            one = self.field.marginals(np.where(place >= 0, odds[place], 0.0), place >= 0)[0]
            out[place[own]] = one[own]
        return out

    def summary(self, found: Words, toxic: np.ndarray) -> np.ndarray:
        """For each text 1, the logarithm of 1 + the expected toxic words, and the highest marginal."""
        count = found.per_row
        highest = np.zeros(len(count))
        np.maximum.at(highest, found.row, toxic)
        total = sums(toxic, np.concatenate([[0], np.cumsum(count)]))
        return np.stack([np.ones(len(count)), np.log1p(np.maximum(total, 0)), highest], axis=1)

    def score(self, summary: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(summary @ self.curve, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method with a weak pull towards 0."""
    w, pull = np.zeros(x.shape[1]), np.diag([1e-3, *[0.1] * (x.shape[1] - 1)])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (y - p) - pull @ w)
    return w


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Tagger:
    """Learn from at most `SAMPLE` of the labelled documents, picked by a hash of their key."""
    marked = labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).cast("int").alias("_label"))
    marked = marked.orderBy(F.xxhash64(key), key).limit(SAMPLE)
    sample = docs.select(key, text).join(F.broadcast(marked), key).filter(F.col(text).isNotNull())
    sample = sample.groupBy(text).agg(F.max("_label").alias("label"), F.min(F.xxhash64(key)).alias("place")).persist()
    try:
        size = dict(sample.groupBy("label").count().collect())
        toxic, clean = size.get(1, 0), size.get(0, 0)
        t, c = F.col("toxic") + 0.5, F.col("clean") + 0.5
        odds = F.ln(t / (toxic + 1)) - F.ln(c / (clean + 1)) - 3 * F.sqrt(1 / t + 1 / c)
        known = (
            sample.select(text, "label").mapInArrow(_document_counts, "key long, toxic long, clean long")
            .groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .filter("toxic >= 3").select("key", odds.alias("odds")).filter(F.col("odds") > LEAST_ODDS).toArrow()
        )
        lexicon = Lexicon(known["key"].to_numpy().view(np.uint64), known["odds"].to_numpy())
        some = sample.orderBy("place").limit(TAGGED).select(text, "label").toArrow()
        field = _learn_field(lexicon, some)
        tagger = Tagger(lexicon, field, np.zeros(3))
        rows = sample.select(text, "label").mapInArrow(_summaries(tagger), "one double, total double, highest double, label int")
        found = rows.toArrow()
        x = np.stack([found[n].to_numpy() for n in ("one", "total", "highest")], axis=1)
        tagger.curve = _logistic(x, found["label"].to_numpy()) if len(x) else np.array([-5.0, 0.0, 0.0])
        return tagger
    finally:
        sample.unpersist()


def _learn_field(lexicon: Lexicon, sample: pa.Table) -> Field:
    parts = []
    labels, at = sample["label"].to_numpy(), 0
    for texts in blocks(sample[0]):
        found = find_words(texts)
        odds = lexicon.of(found)
        tags = (odds > 0) & (labels[at : at + len(texts)][found.row] == 1)
        at += len(texts)
        place, own = runs(found.per_row)
        # Runs without any word of the lexicon say the same; one in ten stands for them.
        kept = ((odds[place] > 0) & (place >= 0)).any(axis=1) if len(odds) else np.zeros(0, bool)
        kept |= np.arange(len(place)) % 10 == 0
        place = place[kept]
        if len(place):
            parts.append((np.where(place >= 0, odds[place], 0.0), place >= 0, np.where(place >= 0, tags[place], False)))
    if not parts:
        return Field()
    return Field().learn(*(np.concatenate(x) for x in zip(*parts)))


def _summaries(tagger: Tagger):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in blocks(batch.column(0)):
                found = find_words(texts)
                values = tagger.summary(found, tagger.tag(found))
                label = batch.column(1).slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.ascontiguousarray(v)) for v in values.T), label], ["one", "total", "highest", "label"]
                )

    return run


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def detect(docs: DataFrame, tagger: Tagger, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add the struct column `into`: the score, and ``spans`` with the offending words.

    Spans are character offsets of the words that are more likely toxic than not.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.arrow_udf("struct<score: double, spans: array<struct<start: int, end: int>>>")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores, spans = [np.empty(0)], []
        for block in blocks(texts):
            found = find_words(block)
            toxic = shared.value.tag(found)
            scores.append(shared.value.score(shared.value.summary(found, toxic)))
            own: list[list[dict]] = [[] for _ in range(len(block))]
            worst = np.flatnonzero(toxic >= 0.5)
            if len(worst):
                chars = np.concatenate([[0], np.cumsum((found.data & 0xC0) != 0x80)])
                before = chars[found.offsets[found.row[worst]]]
                for row, a, b in zip(
                    found.row[worst].tolist(), (chars[found.start[worst]] - before).tolist(),
                    (chars[found.end[worst]] - before).tolist(),
                ):
                    own[row].append({"start": a, "end": b})
            spans += own
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(spans, _SPANS)], ["score", "spans"])

    return docs.withColumn(into, toxicity(text))
