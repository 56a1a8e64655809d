"""What each stage of the corpus pipeline keeps, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, _key string, _text string, _language string, _toxicity string"
WORDS = {
    "en": "the house of this river with many stones and where that water thinks through night".split(),
    "de": "das Haus ist über dem Fluss und zwischen Steinen schläft eine müde Katze nicht".split(),
}


def _text(seed: int, n: int = 60, lang: str = "en") -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS[lang]) for _ in range(n))


def _docs(spark, texts):
    """Documents with columns named like those that stages could add."""
    return spark.createDataFrame([(k, t, lang, "s", "a", "b", "c", "d") for k, t, lang in texts], SCHEMA)


def _kept(name, spark, docs, folder):
    out = dict(pipeline.STAGES)[name](spark, docs, folder)
    assert out.columns == docs.columns
    rows = out.collect()
    assert all(r[4:] == ("a", "b", "c", "d") for r in rows)
    return Counter(r.doc_id for r in rows)


def test_documents_in_no_known_language_go(spark, scratch):
    texts = [(k, _text(k, lang=lang), lang) for k, lang in enumerate(["en", "de"] * 30)]
    odd = [(100, None, None), (101, "", "en"), (102, "12345 67890 !!! 555", None), (103, "жёлтый цветок стоит у окна", None)]
    docs = _docs(spark, texts + odd + texts[:1])
    assert _kept("language", spark, docs, scratch) == Counter([k for k, *_ in texts] + [0])


def test_toxic_documents_go(spark, scratch):
    texts = [(k, _text(k) + (" you vile scum" if k % 4 == 0 else ""), "en") for k in range(200)]
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(150)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = _docs(spark, texts + [(900, None, None), (901, "", None)])
    assert set(_kept("toxicity", spark, docs, scratch)) == {k for k in range(200) if k % 4} | {900, 901}


def test_one_document_of_each_group_stays(spark, scratch):
    # Words with numbers, so that different texts share no runs.
    one, two = (" ".join(f"w{n}x{k}" for k in range(80)) for n in (1, 2))
    texts = [(5, one, "en"), (3, one.replace("w1x40", "changed"), "en"), (9, one, "en"), (9, one, "en"), (7, two, "en"),
             (8, None, None), (10, "", None), (None, "no id at all", None), (None, "no id either", None)]
    assert _kept("near_duplicates", spark, _docs(spark, texts), scratch) == Counter([3, 7, 8, 10, None, None])


def test_documents_with_benchmark_passages_go(spark, scratch):
    item = " ".join(f"q{k}" for k in range(30))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [(1, f"{_text(1)} {item} {_text(2)}", "en"), (2, f"{_text(3)} {item.replace('q9 ', 'other ')}", "en"),
             (3, _text(4), "en"), (4, None, None), (5, "", None), (3, _text(4), "en")]
    assert _kept("benchmark", spark, _docs(spark, texts), scratch) == Counter([3, 3, 4, 5])


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES])
def test_stages_take_empty_tables(spark, scratch, name):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = _docs(spark, [(1, "text", "en")]).limit(0)
    assert dict(pipeline.STAGES)[name](spark, docs, scratch).count() == 0
