"""Jobs over the stored corpus: each applies one operator to its whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerops.llm import centroids, decontamination, fertility, id_files, jaccard_join, language_id, language_model, packing, toxicity
from dinerops.llm.html_extraction import extract_text
from dinerops.llm.pieces import ByteLevel, SentencePieces, WordEnds, read_vocabulary
from dinerops.llm.shards import shuffle_into_shards
from dinerops.llm.token_counts import count_tokens
from dinerops.session import fresh_dir
from dinerops.sources.staging import stage


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A file in the folder of public vocabularies that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(remainder: int) -> Column:
    """Whether a document belongs to one of five parts, dealt by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == remainder, F.lit(False))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every text, learnt from four fifths of the documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = language_model.fit(docs.filter(~fold(1)))
    return language_model.score(docs, model).withColumn("held_out", fold(1))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every text, and whether it exceeds a context of 4096."""
    encoder = SentencePieces(read_vocabulary(_vocabulary("piece_bpe_32k.model")))
    counted = count_tokens(_table(spark, data_dir, "documents"), encoder)
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def judge_fertility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts of every text, and whether it passes the base and tokeniser rules."""
    encoder = SentencePieces(read_vocabulary(_vocabulary("piece_bpe_32k.model")))
    measured = stage(fertility.measure(_table(spark, data_dir, "documents"), encoder), "fertility")
    return fertility.judge(measured).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_tokens", "chars_per_token", "byte_share", "entropy",
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in windows of 2048 tokens."""
    encoder = ByteLevel(read_vocabulary(_vocabulary("byte_bpe_50k.json")))
    return packing.pack(_table(spark, data_dir, "documents"), encoder).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text, learnt from four fifths of the documents."""
    docs = _table(spark, data_dir, "documents")
    languages = language_id.fit(docs.filter(~fold(0)))
    return language_id.identify(docs.select("doc_id", "text"), languages).select(
        "doc_id", fold(0).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every text is, learnt from labels of four fifths of the documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    tagger = toxicity.fit(docs, _table(spark, data_dir, "labels").filter(~fold(0)))
    return toxicity.detect(docs, tagger).select(
        "doc_id", fold(0).alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), F.size("toxicity.spans").alias("n_spans"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents in 24 shards with equal numbers of rows, and list what each place holds."""
    dealt = shuffle_into_shards(_table(spark, data_dir, "documents")).sortWithinPartitions("shard", "slot")
    written = stage(dealt, "document-shards", "shard", compression="zstd")
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, nearly word for word."""
    return decontamination.find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    pages = extract_text(_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, named by its smallest id."""
    return jaccard_join.group(_table(spark, data_dir, "documents"))


def write_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to compressed files, and list what the files hold."""
    path = fresh_dir(spark, "token-ids")
    encoder = WordEnds(read_vocabulary(_vocabulary("word_bpe_49k.json")))
    id_files.write(_table(spark, data_dir, "documents"), encoder, path)
    return id_files.read(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every complete embedding, with the squared distances summed over each and all."""
    vectors = centroids.whole_numbers(_table(spark, data_dir, "embeddings"))
    found, places = centroids.cluster(vectors, F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256))
    found = stage(found, "clusters")
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(places.tolist())]
    # One row for each cluster that has vectors.
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(
        spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster"
    )
    return found.join(F.broadcast(sums), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia",
        found.agg(F.sum("distance")).scalar().alias("inertia"), "centroid_sha256",
    )
