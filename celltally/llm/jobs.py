"""Runnable jobs over the tables ``documents``, ``pages``, ``embeddings``,
``benchmark`` and ``labels`` of a folder. Each reads whole tables, applies one operator
with production settings and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.llm import byte_pairs, language_model, mixing, neighbours, passages, periodic, quality, severity, sharding, similar, spelling, warc
from celltally.llm.shared import table


def _fold(folds: int) -> Column:
    """The fold of a document, 0 to ``folds`` - 1, from the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to WARC archives, equal payloads once, and read back."""
    records = warc.archive_and_read(table(spark, source_dir, "pages"))
    return records.select(
        F.col("key").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"), "url",
    )


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in a mix in which each source weighs the square root of its bytes."""
    docs = table(spark, source_dir, "documents").select("doc_id", "source", mixing.text_size("text").alias("size"))
    return mixing.mix(docs, size=F.col("size"))


def group_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near copies: at least 80 % of the five-word shingles in common."""
    return similar.group_similar(table(spark, source_dir, "documents"))


def grade_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's expected severity of toxic language."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    model = severity.fit_severity(docs, table(spark, source_dir, "labels"))
    return severity.grade_severity(docs, model).drop("text")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one, searched for among all."""
    vectors = table(spark, source_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def find_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and which of them it holds with their words in another order."""
    return passages.contamination(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"), near=16)


def judge_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's chance of being good text. A fifth of the labels is held out."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    network = quality.fit_quality(docs, table(spark, source_dir, "labels").where(_fold(5) != 0))
    judged = quality.judge_quality(docs, network).drop("text")
    return judged.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into eight shards of equal row counts."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law")
    )
    return sharding.shuffle_into_shards(rows, 8).withColumn("grown_shard", F.lit(None).cast("int"))


def score_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's probability under a language model that has not seen a seventh of them."""
    docs = table(spark, source_dir, "documents")
    scores = language_model.score_texts(docs, _fold(7) != 2)
    return scores.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def summarise_periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's looped passages: how many, the one with most periods, and digests of all
    of them and of the text with each cut to its first period."""
    found = periodic.periodic_runs(docs)
    # The greatest of these has most periods, then the smallest start, then the smallest period.
    ranked = F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"),
    ))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, length, period = -F.col("best.start"), F.col("best.length"), -F.col("best.period")
    return found.withColumn("best", F.array_max(ranked)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        ((1000 * length - (1000 * length) % period) / period).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def group_spellings(docs: DataFrame) -> DataFrame:
    """Every frequent word of the documents with the more frequent word that it is a variant of."""
    return spelling.group_spellings(docs)


def tokenize_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens in a byte-level vocabulary, as a count and a digest, and a digest of the text decoded from them.

    The folder of ``byte_bpe_50k.tiktoken`` is that of the environment variable TOKENIZER_DIR unless given.
    """
    vocabulary = byte_pairs.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_pairs.encode_texts(table(spark, source_dir, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return byte_pairs.decode_tokens(encoded, vocabulary).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
