"""Splits texts where no token can cross, and encodes each distinct piece only once.

A tokeniser treats the pieces between such places independently, so the tokens of a
text are those of its pieces in order.  Pieces repeat far more often than texts do.
"""

from __future__ import annotations

import json
from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dinerops.llm.textblocks import SPACE, utf8

CACHED = 300_000  # pieces that a worker remembers before it starts anew
LONG = 200  # longer pieces are not remembered
# Bytes of text cut at a time: larger blocks repeat more pieces, which are looked up once.
CUT_BYTES = 4 << 20
_MARK = "▁"  # stands for a space in SentencePiece vocabularies

# Characters with Unicode's White_Space property beyond ASCII.
WIDE_SPACES = "\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


class Pieces(NamedTuple):
    distinct: pa.Array  # strings
    code: np.ndarray  # which distinct piece stands at each place
    bounds: np.ndarray  # the places at which each text begins and ends


def cut_at(data: np.ndarray, offsets: np.ndarray, begins: np.ndarray) -> Pieces:
    """Cut a block of texts where `begins` says, and between texts."""
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(begins)
    if not len(start):
        return Pieces(pa.array([], pa.string()), np.empty(0, np.int32), np.zeros(len(offsets), np.int64))
    cuts = pa.py_buffer(np.append(start, len(data)).astype(np.int64))
    found = pa.LargeStringArray.from_buffers(len(start), cuts, pa.py_buffer(np.ascontiguousarray(data)))
    found = found.dictionary_encode()
    return Pieces(found.dictionary, found.indices.to_numpy(), np.searchsorted(start, offsets))


def sentence_pieces(texts: pa.Array) -> Pieces:
    """Cut before each run of spaces and around line feeds, for SentencePiece vocabularies.

    Right for vocabularies without an entry that has a space after another character, or
    a line feed.  A text gets the leading space that the model adds; an empty text has no
    pieces.
    """
    texts = pc.replace_substring(texts, _MARK, " ")
    data, offsets = utf8(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")))
    space, feed = data == 32, data == 10
    begins = feed.copy()
    begins[1:] |= feed[:-1] | (space[1:] & ~space[:-1])
    return cut_at(data, offsets, begins)


def spaced_words(texts: pa.Array, whole: str) -> Pieces:
    """Cut where the byte-level pattern always cuts: the last character of a run of white
    space goes with the word after it, what is before that in the run stands alone.

    Texts that match the pattern `whole` stay in one piece.
    """
    data, offsets = utf8(texts)
    space = SPACE[data]
    before, after = np.zeros(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    begins = space & ~(before & after)
    for row in np.flatnonzero(pc.match_substring_regex(texts, whole).to_numpy(zero_copy_only=False)):
        begins[offsets[row] : offsets[row + 1]] = False
    return cut_at(data, offsets, begins)


def lone_words(texts: pa.Array) -> Pieces:
    """Cut into words and leave out the white space, for vocabularies that drop it."""
    data, offsets = utf8(texts)
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    sizes = [np.count_nonzero(inside[a:b]) for a, b in zip(offsets, offsets[1:])]
    return cut_at(data[inside], np.cumsum([0, *sizes]), begins[inside])


def spread(ids: np.ndarray, start: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts from those of their distinct pieces, and where each text begins and ends."""
    length = np.diff(start)[pieces.code]
    at = np.zeros(len(length) + 1, np.int64)
    np.cumsum(length, out=at[1:])
    return ids[np.arange(at[-1]) + np.repeat(start[:-1][pieces.code] - at[:-1], length)], at[pieces.bounds]


class Encoder:
    """Token ids of distinct pieces, remembered by each worker.  Made from a vocabulary's bytes."""

    def __init__(self, vocabulary: bytes):
        self.vocabulary, self.known, self.model = vocabulary, {}, None

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary, "known": {}, "model": None}

    def cut(self, texts: pa.Array) -> Pieces:
        raise NotImplementedError

    def encode(self, pieces: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def ids(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and where those of each piece begin."""
        pieces, known = distinct.to_pylist(), self.known
        fresh = [p for p in pieces if p not in known]
        extra = dict(zip(fresh, (array("i", x).tobytes() for x in self.encode(fresh)))) if fresh else {}
        found = [known.get(p) or extra.get(p, b"") for p in pieces] if extra else [known[p] for p in pieces]
        if len(known) + len(extra) > CACHED:
            known.clear()
        known.update((p, x) for p, x in extra.items() if len(p) <= LONG)
        start = np.zeros(len(found) + 1, np.int64)
        np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) >> 2, out=start[1:])
        return np.frombuffer(b"".join(found), np.int32), start

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of a block of texts, and where those of each text begin and end."""
        pieces = self.cut(texts)
        return spread(*self.ids(pieces.distinct), pieces)


class SentencePieces(Encoder):
    """A vocabulary file of the sentencepiece library."""

    def load(self):
        if self.model is None:
            from sentencepiece import SentencePieceProcessor

            self.model = SentencePieceProcessor(model_proto=self.vocabulary)
        return self.model

    def cut(self, texts: pa.Array) -> Pieces:
        return sentence_pieces(texts)

    def encode(self, pieces: list[str]) -> list[list[int]]:
        # A line feed in front keeps the model's own leading space away from the piece.
        skip = len(self.load().encode("\n"))
        return [x[skip:] for x in self.model.encode(["\n" + p for p in pieces], num_threads=1)]


# How byte-level vocabularies split text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_ranks(vocab: dict[str, int]) -> dict[bytes, int]:
    """A byte-level vocabulary by its bytes.  Printable Latin-1 characters stand for their own
    byte, and the characters from 256 on for the remaining bytes in order."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(own)))}
    return {bytes(byte[c] for c in token): rank for token, rank in vocab.items()}


class ByteLevel(Encoder):
    """A byte-level vocabulary file of the tokenizers library, whose ids follow its merges.

    Pieces without added tokens are encoded by tiktoken from the same vocabulary, which is
    several times faster for short ones.
    """

    def load(self):
        if self.model is None:
            import os
            import re

            # Spark runs a task on every core; threads of the library's own would only wait.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            self.model = Tokenizer.from_str(self.vocabulary.decode())
            import tiktoken

            file = json.loads(self.vocabulary)
            added = [t["content"] for t in file.get("added_tokens", [])]
            self.whole = "|".join([f"[{WIDE_SPACES}]", *map(re.escape, added)])
            self.special = re.compile("|".join(map(re.escape, added)) or r"(?!)")
            ranks = _byte_ranks({t: i for t, i in file["model"]["vocab"].items() if t not in added})
            self.fast = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        return self.model

    def cut(self, texts: pa.Array) -> Pieces:
        self.load()
        return spaced_words(texts, self.whole)

    def encode(self, pieces: list[str]) -> list[list[int]]:
        model, special, fast = self.load(), self.special.search, self.fast.encode_ordinary
        return [model.encode(p, add_special_tokens=False).ids if special(p) else fast(p) for p in pieces]


# Pieces that lower-casing and one pattern split as this kind of vocabulary does: ASCII without
# apostrophes and signs of added tokens, and Latin-1 letters.
PLAIN = "^[!-&(-;=-~À-ÖØ-öø-ÿ]+$"
# Their parts are runs of letters, single digits and runs of other signs.
_DIGIT, _LETTER = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[48:58] = _DIGIT
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = _LETTER


def plain_parts(words: pa.Array) -> Pieces:
    """Cut plain words into the parts that are encoded on their own.  Far fewer of these are distinct."""
    data, offsets = utf8(words)
    kind = _KIND[data]
    begins = kind == _DIGIT
    begins[1:] |= kind[1:] != kind[:-1]
    return cut_at(data, offsets, begins)


class WordEnds(Encoder):
    """A vocabulary file of the tokenizers library that marks ends of words and drops white space.

    Its first 256 ids are bytes, the next 256 the same bytes at the end of a word, and the rest
    follow its merges.  Plain pieces are encoded by tiktoken from the same vocabulary, many in
    one call: a zero byte stands for the end of a word.
    """

    def load(self):
        if self.model is None:
            import os

            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            self.model = Tokenizer.from_str(self.vocabulary.decode())
            import tiktoken

            file = json.loads(self.vocabulary)
            suffix = file["model"]["end_of_word_suffix"]
            vocab = file["model"]["vocab"]
            ends = {t: i for t, i in vocab.items() if t.endswith(suffix) and t != suffix}
            ranks = _byte_ranks({t: i for t, i in vocab.items() if t not in ends})
            ranks |= {t + b"\0": i for t, i in _byte_ranks({t[: -len(suffix)]: i for t, i in ends.items()}).items()}
            ranks[b"\0"] = max(ranks.values()) + 1  # always joins the byte before it
            self.fast = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
            self.ends = np.zeros(max(ranks.values()) + 1, bool)
            self.ends[list(ends.values())] = True
        return self.model

    def cut(self, texts: pa.Array) -> Pieces:
        return lone_words(texts)

    def encode(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self.load().encode_batch(pieces, add_special_tokens=False)]

    def ids(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        self.load()
        plain = pc.match_substring_regex(distinct, PLAIN)
        parts = plain_parts(pc.utf8_lower(distinct.filter(plain)))
        sign, none = (pa.scalar(x, parts.distinct.type) for x in ("\0", ""))
        marked = utf8(pc.binary_join_element_wise(parts.distinct, none, sign))[0].tobytes().decode()
        found = np.array(self.fast.encode_ordinary(marked), np.int32)
        found, bounds = spread(found, np.append(0, np.flatnonzero(self.ends[found]) + 1), parts)

        odd, odd_start = super().ids(distinct.filter(pc.invert(plain)))
        plain = plain.to_numpy(zero_copy_only=False)
        length = np.empty(len(distinct), np.int64)
        length[plain], length[~plain] = np.diff(bounds), np.diff(odd_start)
        start = np.concatenate([[0], np.cumsum(length)])
        ids = np.empty(start[-1], np.int32)
        own = np.repeat(plain, length)
        ids[own], ids[~own] = found, odd
        return ids, start


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
