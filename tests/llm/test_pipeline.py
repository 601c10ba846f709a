"""The stages of the corpus pipeline on documents made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

CLASHING = "bad string, row string, digest string, shard_size string"


def text(seed, n=80):
    draw = random.Random(seed)
    return " ".join(f"word{draw.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """60 clean documents, toxic ones, copies, a benchmark passage, a null and an empty text."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, text(i)) for i in range(60)]
    docs += [(100 + i, text(100 + i, 60) + " you vile stinking idiot" * 5) for i in range(40)]
    docs += [(200 + i, text(1) + " more" * (i % 2)) for i in range(9)]
    docs += [(300, text(900, 40) + " " + text(901, 40)), (301, None), (302, "")]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "x", "y", "z", "0") for i, t in docs]
    tables = {
        "documents": (rows, f"doc_id bigint, text string, lang string, source string, n_chars bigint, {CLASHING}"),
        "labels": ([(i, 1, int(100 <= i < 200)) for i, _ in docs if i < 200], "doc_id bigint, quality int, toxic int"),
        "benchmark": ([("b1", text(901, 40)), ("b2", None), ("b3", text(902, 3))], "item_id string, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_stages_remove_what_they_should_and_nothing_else(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    everything = {r.doc_id for r in docs.collect()}
    removed = {}
    for name in ("toxicity", "similar documents", "benchmark decontamination", "source mixing"):
        kept = stages[name](spark, docs, folder)
        assert kept.columns == docs.columns
        removed[name] = everything - {r.doc_id for r in kept.collect()}
    assert removed["toxicity"] == set(range(100, 140))
    assert removed["similar documents"] == set(range(200, 209))
    assert removed["benchmark decontamination"] == {300}
    assert removed["source mixing"] == set()


def test_the_whole_pipeline_shards_what_is_left(spark, folder):
    shards = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in shards) == [*range(60), 301, 302]
    for shard in range(8):
        slots = sorted(r.slot for r in shards if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (7, 8)
