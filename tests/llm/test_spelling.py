"""Spelling variants against a search through all one-letter changes."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from dinerops.llm import spelling


def _brute(count: dict[str, int], ratio: int = 5) -> set[tuple]:
    form, near = {}, {}
    for w, n in count.items():
        edits = {w[:i] + w[i + 1 :] for i in range(len(w))}
        edits |= {w[:i] + a + w[i + 1 :] for i in range(len(w)) for a in spelling.LETTERS}
        edits |= {w[:i] + a + w[i:] for i in range(len(w) + 1) for a in spelling.LETTERS}
        own = [x for x in edits if x in count and x != w]
        best = min(own, key=lambda x: (-count[x], x), default=None)
        near[w], form[w] = len(own), best if best and count[best] >= ratio * n else None
    rows = set()
    for w, n in count.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, near[w], count[form[w]] if form[w] else None))
    return rows


def _words() -> dict[str, int]:
    """Words made up for the test: near ones, ties, doubled letters and a chain of forms."""
    r = random.Random(3)
    words = {"".join(r.choice("abcé") for _ in range(r.randint(1, 6))): r.choice([1, 2, 5, 10, 50, 250]) for _ in range(600)}
    return words | {"balloon": 625, "baloon": 125, "baloom": 25, "bblloom": 1, "zzzzzz": 1, "zzzzz": 5, "zzzzzÿ": 5}


@pytest.mark.parametrize("most_blocks", [spelling.MOST_BLOCKS, 1])
def test_variants_equal_a_full_search(spark, most_blocks):
    """Also with filters so small that they let nearly everything through."""
    count = _words()
    found = spelling.group_variants(spark.createDataFrame(list(count.items()), "word string, n long"), most_blocks=most_blocks)
    assert {tuple(r) for r in found.collect()} == _brute(count)


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "Straße STRASSE straße", "école École", "abcdef7abcdef Жabcdef́x", "abcde", "abcdef" * 20_000, "ABCDEF", "x×÷ÿabc"]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    want = Counter({"straße": 2, "strasse": 1, "abcdef": 4, "abcdef" * 20_000: 1, "x×÷ÿabc": 1})
    assert {r.word: r.n for r in spelling.count_words(rows).collect()} == want
    assert {r.word for r in spelling.count_words(rows, 5).collect()} == {*want, "école", "École", "abcde"}


def test_no_words_give_no_rows(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
