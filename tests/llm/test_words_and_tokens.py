"""Periodic runs, spelling variants and tokens against brute force, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
import tiktoken

from celltally.llm import byte_pairs, jobs, periodic, spelling

SCHEMA = "doc_id bigint, text string, tokens string, runs string, word string"


def rows(spark, texts):
    """Null, repeated and clashing columns beside the texts."""
    data = [(None if i == 3 else i // 2 if i < 3 else i, t, "clash", "clash", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(data, SCHEMA).repartition(3)


def runs_by_trying(words, shortest=6):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            smaller = any(words[start : start + length - p] == words[start + p : start + length] for p in range(1, q))
            if length >= max(shortest, 4 * q) and not smaller:
                found.append((start, length, q))
            i += i == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def looped_texts(seed, n):
    draw = random.Random(seed)
    texts = []
    for _ in range(n):
        words = [draw.choice(["a", "A", "b", "ção", "x."][: draw.randint(1, 5)]) for _ in range(draw.randint(0, 90))]
        if len(words) > 8 and draw.random() < 0.7:
            a, p = draw.randrange(len(words) // 2), draw.randint(1, len(words) // 4)
            words[a:] = [words[a + i % p] for i in range(len(words) - a)]
        texts.append(draw.choice([" ", "\t", " \n "]).join(words))
    return texts


def test_periodic_runs_match_trying_every_period(spark):
    texts = looped_texts(5, 300) + [None, "", " \n ", "la " * 50_000, "one word " * 7]
    found = {}
    for r in periodic.periodic_runs(rows(spark, texts), shortest=6).collect():
        found.setdefault(r.doc_id, []).append((r.n_words, [tuple(x) for x in r.runs], r.collapsed))
    assert sum(map(len, found.values())) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_trying(words) if len(words) < 1000 else [(0, 50_000, 1)]
        cut = {k for s, n, q in runs for k in range(s + q, s + n)}
        expected = (len(words), runs, " ".join(w for k, w in enumerate(words) if k not in cut))
        assert expected in found[None if i == 3 else i // 2 if i < 3 else i]


def test_run_summary_takes_most_periods_then_the_first(spark):
    texts = ["x", "x", "x", "x", "a b a b a b a b z c d c d c d c d", "q " * 6 + "a b " * 6, None]
    found = {r.doc_id: r for r in jobs.summarise_periodic_runs(rows(spark, texts)).collect()}
    for i in (4, 5):
        runs = runs_by_trying(texts[i].split())
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]))
        assert found[i][1:6] == (len(runs), *best, 1000 * best[1] // best[2])
    assert found[6][1:6] == (0, None, None, None, None)


def test_periodic_runs_of_no_documents(spark):
    assert periodic.periodic_runs(rows(spark, ["a"]).limit(0)).collect() == []


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i + 1 :] == b[i:] or a[i:] == b[i + 1 :]


@pytest.mark.parametrize("together", [7, 10_000])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, together):
    monkeypatch.setattr(spelling, "TOGETHER", together)
    draw = random.Random(together)
    base = ["".join(draw.choice("abé") for _ in range(draw.randint(5, 9))) for _ in range(60)]
    words = [w for w in base for _ in range(draw.choice([1, 4, 5, 6, 30, 200]))]
    for w in base[:30]:
        at = draw.randrange(len(w))
        words += [w[:at] + draw.choice(["", "c", "ÿ" + w[at]]) + w[at + 1 :]] * draw.randint(4, 7)
    draw.shuffle(words)
    texts = [draw.choice([" ", "1", "ł", "-"]).join(words[i::40]) for i in range(40)] + [None, "", "abÉabab" * 20_000]
    counts = Counter(re.findall("[A-Za-zÀ-ÿ]+", " ".join(t or "" for t in texts)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    form, expected = {}, {}
    for w, n in counts.items():
        others = [x for x in counts if near(w, x)]
        top = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = top if top and counts[top] >= 5 * n else None
        expected[w] = [form[w], n, len(others), counts.get(form[w])]
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        expected[w].insert(1, root)
    found = {r.word: list(r)[1:] for r in spelling.group_spellings(rows(spark, texts)).collect()}
    assert found == expected and any(form.values())


def test_only_ascii_letters_are_lower_cased(spark):
    counted = spelling.count_words(rows(spark, ["ÉCOLES Écoles éCOLES"] * 5))
    assert {(r.word, r.n) for r in counted.collect()} == {("Écoles", 10), ("écoles", 5)}


def test_spellings_of_no_documents(spark):
    assert spelling.group_spellings(rows(spark, ["a"]).limit(0)).collect() == []


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_tokens_match_another_encoder_and_decode_to_the_text(spark, vocabulary):
    draw = random.Random(8)
    letters = "eeetaoinshr'  \n\t0123,.<|ßéक्षि漢字🙂‍ \u0085\x1c"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 120))) for _ in range(300)]
    texts += [None, "", "<|endoftext|>", "I'll they're   \n\n  done  ", "ab" * 150_000, "word, other " * 200_000, "  " * 5_000]
    other = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs._ranks(vocabulary), special_tokens={})
    encoded = byte_pairs.encode_texts(rows(spark, texts), vocabulary)
    found = Counter((r.text, r.tokens, r.decoded) for r in byte_pairs.decode_tokens(encoded, vocabulary).collect())
    assert found == Counter((t, np.array(other.encode_ordinary(t or ""), "<u4").tobytes(), t or "") for t in texts)


def test_small_memory_gives_the_same_tokens(vocabulary, monkeypatch):
    ranks = byte_pairs._ranks(vocabulary)
    words = [w.encode() for w in ("tokenisation", "retokenised", "ununabhängig", "xqzjkk", "a" * 99)]
    expected = [byte_pairs.Transducer(ranks).encode(w) for w in words]
    monkeypatch.setattr(byte_pairs, "_STATES", 1)
    monkeypatch.setattr(byte_pairs, "_PAIRS", 1)
    small = byte_pairs.Transducer(ranks)
    assert [small.encode(w) for w in words * 2] == expected * 2


def test_many_different_words_are_encoded_without_a_state_for_each(vocabulary):
    draw = random.Random(3)  # words made up for the test
    words = list({" " + "".join(draw.choice(["th", "on", "ing", "é", "漢", "er", "\0", "q"]) for _ in range(draw.randint(1, 9))) for _ in range(5_000)})
    ranks = byte_pairs._ranks(vocabulary)
    known = byte_pairs._Matches(byte_pairs.Transducer(ranks))
    other = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    assert known.encode([[w] for w in words]) == [np.array(other.encode_ordinary(w), "<u4").tobytes() for w in words]
    assert len(known.machine.states) == 1


def test_decoding_in_pieces_holds_back_unfinished_characters():
    raw = "é漢🙂x".encode()
    assert list(byte_pairs.decode_stream(raw[i : i + 1] for i in range(len(raw)))) == ["", "é", "", "", "漢", "", "", "", "🙂", "x", ""]
    assert "".join(byte_pairs.decode_stream(iter([b"a\xff", b"\xe6\xbc"]))) == "a��"


def test_unknown_ids_and_null_tokens(spark, vocabulary):
    data = spark.createDataFrame([(1, bytearray(b"\xff\xff\xff\xff")), (2, None)], "id int, tokens binary")
    assert {r.id: r.decoded for r in byte_pairs.decode_tokens(data, vocabulary).collect()} == {1: "�", 2: ""}


def test_a_vocabulary_needs_every_byte():
    with pytest.raises(ValueError, match="byte 1"):
        byte_pairs.Transducer({b"\x00": 0})
