"""Turns raw documents into packed training windows.

Each stage is a function of (spark, docs, data_dir).  It gets what the stage before it kept
and returns the documents that it keeps, with their columns.  The last stage returns
windows of tokens.  Between stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerops.llm import decontamination, jaccard_join, language_id, packing, toxicity
from dinerops.llm.pieces import ByteLevel, read_vocabulary
from dinerops.sources.staging import stage

# Least share of a text's letter n-grams that its language must have.
LANGUAGE_SHARE = 0.25
TOXIC = 0.5


def _wrapped(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Documents as one column beside the given ones, so that no other names can clash."""
    return docs.select(F.struct("*").alias("doc"), *columns)


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text is in a language that the documents themselves teach.

    Null texts and texts without letters are in no language and go.  Repeated rows stay.
    """
    found = language_id.identify(_wrapped(docs, "text"), language_id.fit(docs), into="language")
    known = (F.col("language.lang") != language_id.UNKNOWN) & (F.col("language.score") >= LANGUAGE_SHARE)
    return found.filter(known).select("doc.*")


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic.

    Null and empty texts and repeated rows stay.
    """
    tagger = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.detect(_wrapped(docs, "text"), tagger, into="toxicity").filter(F.col("toxicity.score") < TOXIC).select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, by id.

    The text counts as part of the id, so documents without an id or with the same one
    stay apart unless their texts are near-duplicates.  Null and empty texts have no
    near-duplicates; of repeated rows one stays.
    """
    key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
        F.xxhash64("text").alias("text"),
    ).alias("key")
    groups = jaccard_join.group(docs.select(key, "text"), key="key")
    first = groups.filter(F.col("key") == F.col("component_id")).select("key").distinct()
    return _wrapped(docs, key).join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no passage of a benchmark.

    Null and empty texts and repeated rows stay.
    """
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    key = F.xxhash64("text").alias("key")
    found = decontamination.find_items(docs.select(key, "text"), items, key="key").select("key").distinct()
    return _wrapped(docs, key).join(found, "key", "left_anti").select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into windows of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(docs, ByteLevel(read_vocabulary(path)))


STAGES = [
    ("language", in_known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, keep in STAGES:
        docs = stage(keep(spark, docs, data_dir), f"corpus-{name}")
    return docs
