"""Token-id files and their coder: exact round trips on rows made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest

from dinerops.llm import id_files, range_coder
from dinerops.llm.pieces import WordEnds, read_vocabulary


@pytest.fixture(scope="module")
def encoder():
    return WordEnds(read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def _ids(text, encoder):
    return encoder.load().encode(text or "", add_special_tokens=False).ids + [2]


def test_blocks_survive_coding():
    r = np.random.default_rng(1)
    blocks = [
        np.array([], int), np.array([7]), np.full(range_coder.SIZE, 3), np.arange(range_coder.SIZE) * 1_000_003 % 2**32,
        r.zipf(1.4, 3000) % 50_000, r.integers(0, 2, 4000), np.tile([5, 9, 9, 1], 900),
    ]
    coded = range_coder.encode(blocks)
    for want, got in zip(blocks, range_coder.decode(coded)):
        assert got.tolist() == want.tolist()
    # Repeated contexts cost next to nothing, so the last block is far below one byte for each id.
    assert len(coded[-1]) < 300
    # Each block can be read without the others.
    assert range_coder.decode([coded[4]])[0].tolist() == blocks[4].tolist()
    assert range_coder.encode([]) == [] and range_coder.decode([]) == []


def test_a_changed_byte_is_noticed():
    block = bytearray(range_coder.encode([np.arange(100) % 7])[0])
    block[-2] ^= 1
    with pytest.raises(range_coder.Damaged):
        range_coder.decode([bytes(block)])
    with pytest.raises(range_coder.Damaged):
        range_coder.decode([b""])


def test_parts_of_a_block_are_read_side_by_side(monkeypatch):
    steps, predict = [], range_coder.Model.predict
    monkeypatch.setattr(range_coder.Model, "predict", lambda model, n: steps.append(n) or predict(model, n))
    for size in (1, 2, 5, 9, 1000, range_coder.SIZE):
        steps.clear()
        ids = np.arange(size) ** 2 % 77
        assert range_coder.decode(range_coder.encode([ids]))[0].tolist() == ids.tolist()
        assert len(steps) == -(-size // range_coder.PARTS) and sum(steps) == size


def test_files_hold_every_document_in_order(spark, scratch, encoder):
    long = "Über den Fluss don't stop 1234 <|endoftext|> " * 4000
    rows = [(9, "later words", 1), (3, None, 1), (4, "", 1), (5, long, 1), (7, "a b\n c", 1), (7, "a b\n c", 1), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    id_files.write(docs, encoder, f"{scratch}/ids")
    found = id_files.read(spark, f"{scratch}/ids").orderBy("start").collect()
    rows.sort(key=lambda r: -1 if r[0] is None else r[0])
    before = 0
    for (doc_id, text, _), row in zip(rows, found, strict=True):
        want = _ids(text, encoder)
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, before, want)
        before += len(want)


def test_no_documents_give_no_rows(spark, scratch, encoder):
    id_files.write(spark.createDataFrame([], "doc_id long, text string"), encoder, f"{scratch}/ids")
    assert id_files.read(spark, f"{scratch}/ids").count() == 0


def test_plain_pieces_equal_the_library(spark, encoder):
    import pyarrow as pa

    texts = ["Hello, World! it's 2024-05-06 (ÄÖÜß) x<y a|b <|endoftext|>z", "école Ωmega µm ½ ", "\t", "ÀÉÎ;ñ×÷ª b"]
    ids, bounds = encoder.tokens(pa.array(texts))
    for k, text in enumerate(texts):
        assert ids[bounds[k] : bounds[k + 1]].tolist() == _ids(text, encoder)[:-1]


def test_distinct_parts_of_words_are_encoded_once(encoder, monkeypatch):
    import pyarrow as pa

    names = ["red", "Green", "blue", "été", "grey", "pink", "7", "--"]
    text = " ".join(f"{a}/{b}.{c}" for a in names for b in names for c in names)
    encoder.load()
    fast, given = encoder.fast, []
    monkeypatch.setattr(encoder, "fast", type("Noted", (), {"encode_ordinary": lambda _, x: given.append(x) or fast.encode_ordinary(x)})())
    assert encoder.tokens(pa.array([text]))[0].tolist() == _ids(text, encoder)[:-1]
    assert sum(map(len, given)) < 100 < len(text)
