"""Prepare a text corpus for training: screen, deduplicate, decontaminate, mix and shard.

Every stage takes the documents that the one before has kept. Between stages they
are written as Parquet to the session's shared folder, so a lost executor costs
one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltally.llm import mixing, passages, severity, sharding, similar
from celltally.llm.shared import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic in any grade. Null and empty texts stay."""
    model = severity.fit_severity(docs, table(spark, sf_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return severity.grade_severity(rows, model).where("grade = 0").select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest doc_id.

    A text repeated under one doc_id, or without any, stays once. Documents without words have no copies.
    """
    groups = similar.group_similar(docs)
    others = groups.where("component_id <> doc_id").select("doc_id").distinct()
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.octet_length("text"))
    kept = docs.join(others, "doc_id", "left_anti").select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    return kept.withColumn("copy", F.row_number().over(same)).where("copy = 1").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth consists of benchmark passages.

    Texts are known by their digest, so repeated and missing ids do no harm.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    texts = docs.select(digest.alias("digest"), "text")
    found = passages.contamination(texts, table(spark, sf_dir, "benchmark"), "digest")
    bad = found.where("contaminated").select("digest").distinct()
    kept = docs.select(F.struct(*docs.columns).alias("row"), digest.alias("digest")).join(bad, "digest", "left_anti")
    return kept.select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, ordered so that every prefix holds the sources by the square root of their sizes."""
    rows = docs.select(F.struct("*").alias("row"))
    mixed = mixing.mix(rows, F.col("row.source"), mixing.text_size("row.text"))
    return mixing.in_mixed_order(mixed).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their ``shard`` (0 to 7) and ``slot`` in it. Stretch after stretch of the mix is shuffled uniformly into the shards."""
    return sharding.deal_in_order(docs, 8)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
