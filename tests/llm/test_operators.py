"""Corpus operators against brute force and round trips, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from celltally.llm import language_model, mixing, neighbours, passages, quality, severity, sharding, similar, url_lists, warc
from celltally.llm.shared import stored

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, source string, severity string"


def blank_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def prose(seed, n):
    draw = random.Random(seed)
    return [f"w{int(draw.paretovariate(0.6)) % 5000}é" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, near and exact copies, short, empty, null and very long texts."""
    rows = []
    for i in range(40):
        words = prose(i, 30 + 7 * i)
        rows.append(" ".join(words))
        for k in range(i % 4):
            rows.append(" ".join([*words[: len(words) - k], f"New{k}"]))
    rows += ["", None, None, "one", "ONE", "one two", "\t \n", "x" * 600_000, " ".join(prose(99, 60_000)), rows[0], rows[0]]
    data = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_groups_match_all_pairs(docs, empty):
    sets = {}
    for r in docs.collect():
        w = blank_words(r.text)
        n = min(5, len(w))
        sets[r.doc_id] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if n else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    low, high = sorted((group[a], group[b]))
                    group = {i: low if g == high else g for i, g in group.items()}
                    changed = True
    found = similar.group_similar(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert similar.group_similar(empty).count() == 0


def test_passages_match_a_scan(spark, docs, empty):
    text = {r.doc_id: r.text for r in docs.collect()}
    items = [(1, " ".join(blank_words(text[20])[3:25])), (2, "ONE"), (3, ""), (4, None), (None, "one two"), (2, "zzz")]
    items = spark.createDataFrame(items, "item_id bigint, text string")

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))

    windows = {}
    for r in items.collect():
        w = words(r.text)
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add(r.item_id)
    expected = {}
    for i, t in text.items():
        w, hit, found = words(t), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k : k + n])]
        ids = sorted(str(x) for x in found if x is not None)
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        expected[i] = (len(w), len(hit), len(ids), digest, len(hit) > 0 and 20 * len(hit) >= len(w))
    found = {r.doc_id: tuple(r)[1:-1] for r in passages.contamination(docs, items).collect()}
    assert found == expected
    assert passages.contamination(empty, items).count() == 0
    assert not passages.contamination(docs, items.limit(0)).where("n_hit > 0").count()


@pytest.mark.parametrize("block", [passages.QUERY_BYTES, 1])
def test_words_close_together_match_a_scan(spark, monkeypatch, block):
    """Passages with their words in another order or further apart, searched for together and one by one."""
    monkeypatch.setattr(passages, "QUERY_BYTES", block)
    draw = np.random.default_rng(5)
    letters = np.array(list("abcdefghij"))
    texts = {i: " ".join(draw.choice(letters, n)) for i, n in enumerate([0, 1, 3, 8, 30, 90, 40, 5])}
    items = {f"i{k}": " ".join(draw.choice(letters, n)) for k, n in enumerate([1, 2, 4, 4, 5, 7, 0])} | {"absent": "a zz"}
    docs = spark.createDataFrame([*texts.items(), (99, None)], "doc_id bigint, text string").coalesce(1)
    found = passages.find_passages(
        passages.build_index(docs), spark.createDataFrame([*items.items(), (None, "a b")], "item_id string, text string"), window=4, near=6
    ).collect()

    def close(words, window):
        return any(set(window) <= set(words[p : p + 6]) for p in range(len(words)))

    expected = {99: []}
    for i, t in texts.items():
        expected[i] = sorted(
            k for k, item in items.items()
            if (w := item.split()) and any(close(t.split(), w[a : a + 4]) for a in range(max(1, len(w) - 3)))
        )
    assert {r.doc_id: r.near_items for r in found} == expected
    assert any(set(r.near_items) - set(r["items"]) for r in found)


def test_archives_round_trip(spark, empty):
    pages = [(3, "http://a/", "<p>é\r\n\r\n</p>"), (1, None, None), (2, "http://b/ c", ""), (5, "x", "<p>é\r\n\r\n</p>"), (4, "", "z" * 10**6)]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    found = {int(r.key): r for r in warc.archive_and_read(frame).collect()}
    assert {k: r.refers_to for k, r in found.items()} == {1: None, 2: "1", 3: None, 4: None, 5: "3"}
    for key, _, html in pages:
        body = (html or "").encode()
        r = found[key]
        assert (r.payload_bytes, r.payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert r.record_type == "revisit" or bytes(r.payload) == body
    assert warc.archive_and_read(frame.limit(0)).count() == 0


def test_schedule_keeps_every_source_within_one_turn(spark):
    units = {"a": 50, "b": 30, None: 13, "d": 7}
    plan = mixing.schedule(spark.createDataFrame(list(units.items()), "source string, units int")).orderBy("slot").collect()
    assert [r.slot for r in plan] == list(range(100))
    done = Counter()
    for r in plan:
        assert r.release <= r.slot < r.deadline
        done[r.source] += 1
        assert all(abs(done[s] - u * (r.slot + 1) / 100) < 1 for s, u in units.items())


def test_mix_keeps_all_documents_in_order(docs, empty):
    mixed = mixing.mix(docs, block_bytes=2000)
    assert mixed.count() == docs.count() and not mixed.where("mix_slot is null").count()
    ordered = mixing.in_mixed_order(mixed, 4)
    assert ordered.columns == docs.columns
    slots = {r.doc_id: (r.mix_slot, r.mix_offset) for r in mixed.collect()}
    places = [slots[r.doc_id] for r in ordered.select("doc_id").collect()]
    assert places == sorted(places)
    assert mixing.in_mixed_order(mixing.mix(empty)).count() == 0


def test_mix_keeps_weights_of_thousands_of_sources(spark):
    units = spark.range(12_001).select(
        F.when(F.col("id") > 0, F.col("id")).alias("source"), F.when(F.col("id") > 0, 100).otherwise(24_489).alias("units")
    )
    rows = units.select("source", F.explode(F.sequence(F.lit(1), F.when(F.col("source").isNull(), 60).otherwise(1))).alias("n"))
    mixed = mixing.mix(rows, size=F.lit(10), units=units, block_bytes=10)
    slots = sorted((r.mix_slot, r.source is None) for r in mixed.collect())
    assert len({s for s, _ in slots}) == len(slots) == 12_060
    for k in (500, 1000, 2900):
        assert abs(sum(large for slot, large in slots if slot < k) - k * 24_489 / 1_224_489) < 2


def test_shards_keep_the_mix(spark):
    sizes = {"a": 16_000, "b": 1_000, None: 250}
    rows = [(i, s, f"{s} {i} " + "x" * 90) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").repartition(5)
    mixed = mixing.in_mixed_order(mixing.mix(docs, block_bytes=1000), 6)
    found = sharding.deal_in_order(stored(mixed, "mixed"), 8).collect()
    assert len({(r.source, r.doc_id) for r in found}) == len(found) == len(rows)
    roots = {s: math.sqrt(sum(len(t) + 1 for _, x, t in rows if x == s)) for s in sizes}
    for shard in range(8):
        own = sorted((r.slot, r.source or "") for r in found if r.shard == shard)
        assert [slot for slot, _ in own] == list(range(len(own))) and len(own) in (len(rows) // 8, len(rows) // 8 + 1)
        share = Counter(s for _, s in own[:300])
        assert all(abs(share[s or ""] / 300 - root / sum(roots.values())) < 0.05 for s, root in roots.items())
    assert sharding.deal_in_order(stored(mixed.limit(0), "mixed"), 8).count() == 0


def test_stretches_of_a_table_are_shuffled_into_shards(spark):
    rows = sharding.deal_in_order(stored(spark.range(0, 16_003, 1, 3), "ordered"), 4, stretches=4).collect()
    shard = {r.id: r.shard for r in rows}
    for s in range(4):
        own = sorted((r.slot, r.id) for r in rows if r.shard == s)
        assert [slot for slot, _ in own] == list(range(len(own))) and len(own) in (4000, 4001)
        assert all(i // 4004 == slot // 1001 for slot, i in own)
    # Four neighbours are in four different shards as often as chance has it: 4! / 4**4 = 9.4 %.
    apart = sum(len({shard[i + k] for k in range(4)}) == 4 for i in range(0, 16_000, 4)) / 4000
    assert 0.07 < apart < 0.12


def test_shards_are_exact_and_gapless(docs, empty):
    rows = sharding.shuffle_into_shards(docs.union(docs.limit(3)), 4).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == docs.count() + 3 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert sharding.shuffle_into_shards(empty, 4).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(0)
    vectors = draw.standard_normal((1500, 16)).astype(np.float32)
    vectors[100:200] = vectors[0]  # many equal vectors
    odd = [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [math.nan] * 16), (2004, [None] * 16), (2050, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = neighbours.nearest(frame, frame.where("vec_id % 50 = 0"), shard_rows=600).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for q in range(0, 1500, 50):
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -9
        best = np.lexsort((np.arange(1500), -scores))[:5]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        assert all(abs(s - unit[q] @ unit[v]) < 1e-9 for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(best.tolist()))
    assert hits >= 0.9 * 150
    assert all(r.query_id < 2000 for r in found)


@pytest.mark.parametrize("others, copies", [(0, 21), (600, 60), (900, 450)])
def test_vectors_of_one_direction_are_all_found(spark, others, copies):
    """Scaled copies tie, so the smallest keys come first."""
    draw = np.random.default_rng(others)
    one = draw.standard_normal(16)
    rows = [(3 * i, (one * draw.uniform(0.01, 100)).astype(np.float32).tolist()) for i in range(copies)]
    rows += [(3 * i + 1, v.astype(np.float32).tolist()) for i, v in enumerate(draw.standard_normal((others, 16)))]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = {}
    for r in neighbours.nearest(frame, frame.where("vec_id % 3 = 0"), shard_rows=400).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {3 * i: [3 * j for j in range(6) if j != i][:5] for i in range(copies)}


def test_language_model_counts_and_beats_single_words(docs, empty):
    train = F.col("doc_id") % 7 != 2
    text = {r.doc_id: [*blank_words(r.text), "\n"] for r in docs.collect()}
    counts = Counter(w for i, t in text.items() if i % 7 != 2 for w in t)
    n, v = sum(counts.values()), len(counts)
    found = language_model.score_texts(docs, train).collect()
    assert len(found) == len(text)
    for r in found:
        words = text[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert sum(r.score for r in found if r.doc_id % 7 == 2) > sum(r.base_score for r in found if r.doc_id % 7 == 2)
    assert language_model.score_texts(empty, train).count() == 0
    assert language_model.score_texts(docs, F.lit(False)).where("n_known = 0 and score < 0").count() == len(text)


def test_language_model_tells_all_contexts_apart(spark):
    n = 40_000
    after = F.when(F.col("kind") < 4, F.col("i")).otherwise((F.col("i") + F.col("kind")) % n)
    docs = spark.range(7 * n).select((F.col("id") % n).alias("i"), F.floor(F.col("id") / n).alias("kind"), F.col("id").alias("doc_id"))
    docs = docs.withColumn("text", F.concat(F.lit("a"), "i", F.lit(" b"), after))
    scores = language_model.score_texts(docs, F.col("doc_id") < 3 * n).where(F.col("doc_id") >= 3 * n)
    seen = F.col("doc_id") < 4 * n
    worst, best = scores.agg(F.min(F.when(seen, F.col("score"))), F.max(F.when(~seen, F.col("score")))).first()
    assert worst > best + 1


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up insults mark toxic texts, shouting marks bad ones."""
    rows = []
    for i in range(600):
        words, toxic, good = prose(i, 60), i % 5 == 0, i % 3 != 0
        if toxic:
            words[i % 50] = ("blargface", "snotwit")[i % 2]
        text = " ".join(words)
        rows.append((i, text if good else text.upper().replace(" ", "!! "), int(toxic), int(good)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, quality int").repartition(3).cache()


def test_severity_on_held_out_texts(labelled, docs, empty):
    labels = labelled.select("doc_id", "toxic")
    model = severity.fit_severity(labelled, labels.where("doc_id % 4 <> 0"))
    wrong = severity.grade_severity(labelled, model).where("doc_id % 4 = 0 and (grade > 0) <> (toxic = 1)").count()
    assert wrong <= 5
    graded = severity.grade_severity(docs, model)
    assert graded.count() == docs.count() and graded.where("severity between 0 and 3").count() == docs.count()
    nothing = severity.fit_severity(empty, labels.limit(0))
    assert severity.grade_severity(docs, nothing).where("grade > 0").count() == 0


def test_quality_on_held_out_texts(labelled, docs, empty):
    labels = labelled.select("doc_id", "quality")
    network = quality.fit_quality(labelled, labels.where("doc_id % 4 <> 0"))
    wrong = quality.judge_quality(labelled, network).where("doc_id % 4 = 0 and (score >= 0.5) <> (quality = 1)").count()
    assert wrong <= 7
    judged = quality.judge_quality(docs, network)
    assert judged.where("score between 0 and 1").count() == docs.count()
    assert quality.judge_quality(empty, quality.fit_quality(empty, labels.limit(0))).count() == 0


def test_url_lists_apply_at_fetch_time(spark):
    entries = [("spam", "Bad.example/", "add", "2024-01-10"), ("spam", "bad.example", "remove", "2024-02-10"),
               ("adult", "x.example/a", "add", "2024-01-01"), ("adult", None, "add", "2024-01-01"), ("adult", "y.example", "add", None)]
    entries = spark.createDataFrame(entries, "list string, pattern string, action string, dated string")
    captures = [(1, "http://www.bad.example/q?x=1", "2024-01-10"), (2, "http://bad.example", "2024-01-09"), (3, "https://bad.example:8080/", "2024-02-10"),
                (4, "http://x.example/a/b#c", "2025-01-01"), (5, "http://x.example/ab", "2025-01-01"), (6, None, "2025-01-01"), (7, "http://bad.example", None),
                (1, "http://www.bad.example/q?x=1", "2024-01-10")]
    captures = spark.createDataFrame(captures, "id int, url string, fetched_at string")
    found = sorted((r.id, r.listed_by) for r in url_lists.screen(captures, entries).collect())
    assert found == [(1, ["spam"]), (1, ["spam"]), (2, []), (3, []), (4, ["adult"]), (5, []), (6, []), (7, [])]
