"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, label: Column, rows: int) -> DataFrame:
    """``docs`` that have a non-null label, with it as ``label``; about ``rows`` of them at most.

    The hash of the key decides, so the sample is the same in every run. The
    sampled labels are few by construction and are sent to every task, so
    documents are not shuffled.
    """
    usable = labels.select(F.col(key).alias("_key"), label.alias("label")).where("label is not null and _key is not null")
    share = min(1.0, rows / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64("_key"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.join(F.broadcast(drawn), F.col(key) == F.col("_key")).drop("_key")
