"""Codes blocks of token ids with an adaptive mixture of contexts and a range coder.

Each block is coded in parts, and the parts of many blocks side by side, one array element each,
so a step costs a few array operations for all of them.  No block needs another one, and the
contexts of each part start empty.

A block lists its distinct ids with their counts and codes the places of its ids in that
list.  Three predictions are mixed for each place:

* order 0: every place by its count;
* order 1 and order 2: the place that last followed the last one, or the last two.

How much each context adds to the mixture is learnt from how often it was right when both
contexts had the same run of successes.  All arithmetic is on integers, or on quotients that
doubles hold exactly enough to be rounded down, so every machine decodes the same ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIZE = 4095  # ids in a block
PARTS = 4  # in each block; they share its list of ids
WIDE = 4096  # more than the places of a block
SLOTS = 1024  # of each part for what order 2 has seen
TOTAL = 1 << 16  # all predictions add up to this
SHARE = 3 << 14  # most that orders 1 and 2 can have of it; the rest exceeds SIZE
TOGETHER = 128  # parts, or steps, that the encoder prepares at once; their arrays stay in the cache
RATE = 4  # a context's share moves by one in 2**RATE of the way with each id
# Checksum of all that follows, ids, distinct ids, bytes of the list, words of each part.
_HEAD = struct.Struct(f"<IHHI{PARTS}H")

_EDGES = np.array([[0], [1]])
_STEPS = np.arange(SIZE)


class Damaged(ValueError):
    """A block does not match its checksum."""


class Shares:
    """How much order 1 and order 2 add to the mixture in each of many parts.

    Arrays with two rows hold what belongs to order 1 and order 2.
    """

    def __init__(self, n: int):
        self.mass = np.full(2 * n * 32, SHARE >> 2, np.int32)
        self.states = np.arange(n) * 32 + np.array([[0], [n * 32]])

    def weigh(self, state: np.ndarray) -> np.ndarray:
        """The shares of both contexts in the first parts, whose contexts are in these states."""
        self.state = self.states[:, : state.size] + state
        self.extra = self.mass.take(self.state)
        return self.extra

    def learn(self, hit: np.ndarray) -> None:
        """Note which contexts were right; order 2 counts alone where both were."""
        self.mass[self.state] = self.extra + ((np.int32(SHARE) * hit - self.extra) >> RATE)


def _state(guess: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The runs of successes of both contexts, and whether they expect the same place."""
    return runs[0] + (runs[1] << 2) + ((guess[0] == guess[1]).view(np.int8) << 4)


def _foresee(x: np.ndarray) -> np.ndarray:
    """What order 1 and order 2 say before each place, for rows of places that are all known.

    Sorting the places of a row by context, then by time, puts each next to the one that
    last followed the same context.  Gives what `Model.follows` holds at each step.
    """
    rows, steps = x.shape
    last = np.zeros((rows, steps + 2), np.int32)
    last[:, 2:] = x
    found = np.zeros((2, rows * steps), np.int16)
    begin = np.arange(rows)[:, None] * steps
    for said, context in zip(found, (last[:, 1:-1], (last[:, 1:-1] * 677 + last[:, :-2]) & (SLOTS - 1))):
        keys = np.sort(context * WIDE + np.arange(steps, dtype=np.int32), axis=1)
        at = (keys & (WIDE - 1)) + begin
        came, keys = x.take(at), keys >> 12
        known = keys[:, 1:] == keys[:, :-1]
        again = known & (came[:, 1:] == came[:, :-1])
        after = (came[:, :-1] << 2) + 1
        after[:, 1:] += again[:, :-1]
        after[:, 2:] += again[:, 1:-1] & again[:, :-2]
        said[at[:, 1:]] = after * known
    return found.reshape(2, rows, steps)


class Model:
    """Predictions for the next place in each of many parts, given the counts of all blocks and
    the block that each part belongs to."""

    def __init__(self, counts: list[np.ndarray], block: np.ndarray):
        n = len(block)
        # Tables by place are only as wide as needed, so that those of all blocks stay in the cache.
        wide = np.array([len(c) + 1 for c in counts], np.int64)
        base, rows = np.cumsum(wide) - wide, np.arange(len(counts)) * WIDE
        self.ends = np.zeros(wide.sum(), np.int16)  # occurrences of all places before each
        self.places = np.zeros(len(counts) * WIDE, np.int16)  # each place as often as it occurs
        for at, row, c in zip(base, rows, counts):
            self.ends[at + 1 : at + 1 + len(c)] = np.cumsum(c)
            self.places[row : row + c.sum()] = np.repeat(np.arange(len(c)), c)
        self.base, self.rows = base[block], rows[block]
        self.total = np.array([c.sum() for c in counts], np.float64)[block]
        own = np.cumsum(wide[block])
        size = int(own[-1]) if n else 0
        self.follows = np.zeros(size + n * SLOTS, np.int16)  # the place that came last, * 4 + successes
        self.tables = np.stack([own - wide[block], size + np.arange(n) * SLOTS])
        self.shares = Shares(n)
        self.last = np.zeros((2, n), np.int64)  # the last place, and where order 2 looks

    def predict(self, n: int) -> None:
        """Mix the predictions for the first `n` parts."""
        self.at = self.tables[:, :n] + self.last[:, :n]
        old = self.follows.take(self.at)
        self.guess, self.runs = old >> 2, old & 3
        self.extra = self.shares.weigh(_state(self.guess, self.runs))
        self.left = TOTAL - self.extra[0] - self.extra[1]

    def _share(self, at: np.ndarray) -> np.ndarray:
        """What orders 1 and 2 leave for the counts before a place."""
        return _scale(self.ends.take(at), self.left, self.total[: self.left.size])

    def interval(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the predictions for x begin and end."""
        low, high = self._share(self.base[: x.size] + x + _EDGES)
        below, upto = self.extra * (self.guess < x), self.extra * (self.guess <= x)
        return low + below[0] + below[1], high + upto[0] + upto[1]

    def find(self, target: np.ndarray) -> np.ndarray:
        """The place whose predictions hold the target."""
        n = target.size
        # What a context adds lies behind its place's own share, and behind what the other one
        # adds to a lower place.  Close both gaps.
        gaps = self._share(self.base[:n] + 1 + self.guess)
        first = self.guess[0] <= self.guess[1]
        gaps[0] += self.extra[1] * ~first
        gaps[1] += self.extra[0] * first
        inside = np.minimum(np.maximum(target + 1 - gaps, 0), self.extra)
        target = target - inside[0] - inside[1]
        return self.places.take(self.rows[:n] + (((target + 1) * self.total[:n] - 1) / self.left).astype(np.int64))

    def learn(self, x: np.ndarray) -> None:
        """Note what came."""
        n, hit = len(x), self.guess == x
        self.follows[self.at] = (x << 2) + 1 + hit * np.minimum(self.runs, 2)
        hit[0] &= ~hit[1]
        self.shares.learn(hit)
        self.last[1, :n] = (x * 677 + self.last[0, :n]) & (SLOTS - 1)
        self.last[0, :n] = x


def _scale(counts: np.ndarray, left: np.ndarray, total: np.ndarray) -> np.ndarray:
    return (counts * left / total).astype(np.int32)


def _cut(lengths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The parts of blocks, longest first: the block of each, where it begins there, and its length."""
    size = np.array(lengths, np.int64)[:, None]
    each = -(-size // PARTS)
    begin = np.minimum(each * np.arange(PARTS), size)
    length = np.minimum(size - begin, each).ravel()
    order = np.argsort(-length, kind="stable")
    return order // PARTS, begin.ravel()[order], length[order]


def _active(lengths: np.ndarray) -> np.ndarray:
    """How many of the parts, longest first, still have an id at each step."""
    return np.searchsorted(-lengths, -np.arange(lengths[0] if lengths.size else 0), "left")


def _pack(ids: np.ndarray, counts: np.ndarray) -> bytes:
    """A sorted list of distinct ids with their counts, the bytes of each significance together."""
    steps = ids.astype("<u4")
    steps[1:] -= steps[:-1].copy()
    columns = [steps, counts.astype("<u2")]
    planes = b"".join(c.view(np.uint8).reshape(len(ids), c.itemsize).T.tobytes() for c in columns)
    return zlib.compress(planes, 1, 12)  # lists are short: a small window is set up faster


def _unpack(data: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(zlib.decompress(data), np.uint8)
    steps, counts = planes[: 4 * n].reshape(4, n).T.tobytes(), planes[4 * n :].reshape(2, n).T.tobytes()
    return np.cumsum(np.frombuffer(steps, "<u4"), dtype=np.uint32), np.frombuffer(counts, "<u2").astype(np.int64)


def _places(block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of a block in order, the place of each id among them, and their counts."""
    keys = block.astype(np.int64)
    keys <<= 12
    keys += _STEPS[: len(keys)]
    keys.sort()
    ids = keys >> 12
    edges = np.ones(len(ids) + 1, bool)
    np.not_equal(ids[1:], ids[:-1], out=edges[1:-1])
    edges = edges.nonzero()[0] if len(ids) else np.zeros(1, np.int64)
    counts = edges[1:] - edges[:-1]
    keys &= WIDE - 1
    places = np.empty(len(ids), np.int64)
    places[keys] = _STEPS[: len(counts)].repeat(counts)
    return ids[edges[:-1]], places, counts


def encode(blocks: list[np.ndarray]) -> list[bytes]:
    """Code blocks of at most SIZE ids each, which are below 2**32."""
    places, before, lists = [], [], []
    for ids in blocks:
        ids, place, count = _places(ids)
        places.append(place)
        before.append(np.append(0, np.cumsum(count)).astype(np.int16))
        lists.append((len(place), len(ids), _pack(ids, count)))

    block, begin, lengths = _cut([len(ids) for ids in blocks])
    steps, n = int(lengths[0]) if lengths.size else 0, len(block)
    # For each step and part: occurrences of lower places, and of these and its own.
    ends = np.zeros((steps, 2, n), np.int16)
    states = np.zeros((steps, n), np.int8)
    above = np.zeros((steps, 4, n), bool)  # whether a place is above, then at or above, each guess
    for first in range(0, n, TOGETHER):
        some = slice(first, first + TOGETHER)
        coded = np.zeros((len(block[some]), int(lengths[first])), np.int32)
        edges = np.zeros((2, *coded.shape), np.int16)
        for row, (k, at, size) in enumerate(zip(block[some], begin[some], lengths[some])):
            coded[row, :size] = x = places[k][at : at + size]
            edges[0, row, :size], edges[1, row, :size] = before[k][x], before[k][x + 1]
        old = _foresee(coded)
        guess, part = old >> 2, np.s_[: coded.shape[1], ..., some]
        ends[part] = edges.transpose(2, 0, 1)
        states[part] = _state(guess, old & 3).T
        above[part] = np.concatenate([guess < coded, guess <= coded]).transpose(2, 0, 1)

    shares, totals = Shares(n), np.array([max(len(ids), 1) for ids in blocks], np.float64)[block]
    low, size = np.zeros(n, np.int64), np.full(n, 1 << 48, np.int64)
    words, used = np.zeros((steps + 3, n), np.int32), np.zeros(n, np.int64)  # a column for each part
    actives = _active(lengths)
    for step, n in enumerate(actives):
        if step % TOGETHER == 0:
            some = slice(step, step + TOGETHER)
            below, upto = above[some, :2], above[some, 2:]
            hits = below != upto
            hits[:, 0] &= ~hits[:, 1]
            extra = np.zeros(hits.shape, np.int32)
            for k, active in enumerate(actives[some]):
                extra[k, :, :active] = shares.weigh(states[step + k, :active])
                shares.learn(hits[k, :, :active])
            edges = _scale(ends[some], (TOTAL - extra[:, 0] - extra[:, 1])[:, None], totals)
            edges[:, 0] += (extra * below).sum(1, np.int32)
            edges[:, 1] += (extra * upto).sum(1, np.int32)
        start, end = edges[step % TOGETHER, :, :n]
        unit = size[:n] >> 16
        low[:n] += unit * start
        size[:n] = unit * (end - start)
        full = np.flatnonzero(size[:n] < 1 << 32)
        # The part above 32 bits is settled but for a carry, which its word has room for.
        rest, at = low[full], used[full]
        words[at, full] = rest >> 32
        used[full] = at + 1
        low[full] = (rest & 0xFFFFFFFF) << 16
        size[full] <<= 16
    columns = np.arange(len(block))
    for part in (low >> 32, low >> 16 & 0xFFFF, low & 0xFFFF):
        words[used, columns] = part
        used += 1
    words = words[: used.max(initial=1)]
    for k in range(len(words) - 1, 0, -1):
        words[k - 1] += words[k] >> 16
    streams = np.ascontiguousarray(words.astype("<u2").T)

    parts: list[list] = [[b""] * PARTS for _ in blocks]
    order = np.lexsort([begin, block])
    for k, column in enumerate(order.tolist()):
        parts[k // PARTS][k % PARTS] = streams[column, : used[column]].tobytes()
    found = []
    for (size, distinct, data), coded in zip(lists, parts):
        head = _HEAD.pack(0, size, distinct, len(data), *(len(c) >> 1 for c in coded))
        body = b"".join([head[4:], data, *coded])
        found.append(struct.pack("<I", zlib.crc32(body)) + body)
    return found


def decode(blocks: list[bytes]) -> list[np.ndarray]:
    """The ids of coded blocks; a damaged block fails."""
    for data in blocks:
        if len(data) < _HEAD.size or zlib.crc32(memoryview(data)[4:]) != _HEAD.unpack_from(data)[0]:
            raise Damaged("a block of token ids does not match its checksum")
    heads = [_HEAD.unpack_from(data)[1:] for data in blocks]
    lists = [_unpack(data[_HEAD.size : _HEAD.size + head[2]], head[1]) for data, head in zip(blocks, heads)]
    block, begin, lengths = _cut([head[0] for head in heads])
    order = np.lexsort([begin, block])
    sizes = np.array([head[3:] for head in heads], np.int64).ravel()
    words = np.zeros((len(block), int(sizes.max(initial=2)) + 1), np.uint16)
    for k, column in enumerate(order.tolist()):
        if k % PARTS == 0:
            at = _HEAD.size + heads[k // PARTS][2]
        words[column, : sizes[k]] = np.frombuffer(blocks[k // PARTS], "<u2", sizes[k], at)
        at += 2 * int(sizes[k])
    words = np.ascontiguousarray(words.T)  # the parts are read side by side

    model, n = Model([counts for _, counts in lists], block), len(block)
    found = np.zeros((int(lengths[0]) if n else 0, n), np.int16)
    code = words[:3].astype(np.int64).T @ np.array([1 << 32, 1 << 16, 1])
    size, used = np.full(n, 1 << 48, np.int64), np.full(n, 3, np.int64)
    for step, n in enumerate(_active(lengths)):
        model.predict(n)
        unit = size[:n] >> 16
        found[step, :n] = x = model.find((code[:n] / unit).astype(np.int32))
        start, end = model.interval(x)
        model.learn(x)
        code[:n] -= unit * start
        size[:n] = unit * (end - start)
        full = np.flatnonzero(size[:n] < 1 << 32)
        at = used[full]
        code[full] = (code[full] << 16) + words[at, full]
        used[full] = at + 1
        size[full] <<= 16

    found = np.ascontiguousarray(found.T)
    result = [np.empty(head[0], np.uint32) for head in heads]
    for column, (k, at, size) in enumerate(zip(block, begin, lengths)):
        result[k][at : at + size] = lists[k][0][found[column, :size]]
    return result
