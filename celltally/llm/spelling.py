"""Group spelling variants: rare words that are one edit away from a much more frequent one.

Two words one edit apart agree in their first or in their last half, so words meet in lists
that share either. Each list is sorted, and every word of it is compared with the list from its start:
neighbours share the rows of the edit matrix up to the letter in which they differ, of which only the three
cells next to the diagonal matter. A stretch of the list whose common beginning is
already two edits away is left out as a whole. All words of a list are compared at the same
time, letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.llm.batches import grouped
from celltally.llm.shared import stored
from celltally.llm.words import RUN_BYTES, text_runs, utf8

#: Entries of lists in one task, on average, and words that are compared with their lists at once.
LIST_ROWS, TOGETHER = 50_000, 10_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.isin(_LOWER, np.arange(97, 123))
#: In UTF-8, U+00C0 to U+00FF are this byte and one more.
_ACCENTED = 0xC3


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(words, code points in each)."""
    raw, offsets = utf8(texts)
    lead = raw == _ACCENTED
    inside = _LETTER[raw] | lead
    inside[1:] |= lead[:-1]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(raw)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    bounds = np.append(np.cumsum(inside)[starts] - 1, inside.sum())
    points = np.r_[0, np.cumsum(~lead[inside])][bounds]
    data = [None, pa.py_buffer(bounds.astype(np.int64).tobytes()), pa.py_buffer(_LOWER[raw[inside]].tobytes())]
    return pa.Array.from_buffers(pa.large_string(), len(starts), data), np.diff(points)


def count_words(docs: DataFrame, text: str = "text", shortest: int = 6, fewest: int = 5) -> DataFrame:
    """(word, n) for words of at least ``shortest`` code points that stand at least ``fewest`` times in all texts.

    A word is an unbroken run of A to Z and U+00C0 to U+00FF; only A to Z are
    lower-cased. Null and empty texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text_runs(batches, text, 4 * RUN_BYTES):
            words, points = _words(run.column(text))
            found = words.filter(pa.array(points >= shortest)).value_counts()
            yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.string()), found.field(1)], names=["word", "n"])

    counted = docs.select(text).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def one_edit_apart(words: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of rows that share their first ``half`` letters and are one edit apart, in both orders.

    ``words`` has sorted rows of letters, all filled or all but the last place, which is 0 then.
    """
    n, width = words.shape
    differ = words[1:] != words[:-1]
    shared = np.r_[0, differ.argmax(axis=1)]  # letters in common with the word before
    cuts = [np.append(np.flatnonzero(shared == d), n) for d in range(width)]
    bounds = np.append(np.flatnonzero(shared < half), n)
    group = np.searchsorted(bounds, np.arange(n), side="right") - 1
    short = words[:, -1] == 0
    # One more empty place at the end, so that every word has a letter after each.
    letters = np.pad(words, ((0, 0), (0, 2)))
    pairs = []
    for begin in range(0, n, TOGETHER):
        word = np.arange(begin, min(n, begin + TOGETHER))
        first, end = bounds[group[word]], bounds[group[word] + 1]
        # Edits between the shared letters and one fewer, as many, and one more letters of the word.
        less, even, more = np.ones(len(word), np.int8), np.zeros(len(word), np.int8), np.ones(len(word), np.int8)
        for d in range(half, width):
            # Each stretch falls into one for each next letter.
            a, b = np.searchsorted(cuts[d], first + 1), np.searchsorted(cuts[d], end)
            parts = b - a + 1
            i = np.repeat(np.arange(len(word)), parts)
            nth = np.arange(len(i)) - np.repeat(np.cumsum(parts) - parts, parts)
            cut = a[i] + nth
            first, end = np.where(nth == 0, first[i], cuts[d][cut - 1]), np.where(nth == parts[i] - 1, end[i], cuts[d][np.minimum(cut, len(cuts[d]) - 1)])
            word, less, even, more = word[i], less[i], even[i], more[i]
            letter = letters[first, d]
            next_less = np.minimum(less + (letters[word, d - 1] != letter), even + 1)
            next_even = np.minimum(np.minimum(even + (letters[word, d] != letter), more + 1), next_less + 1)
            next_more = np.minimum(more + (letters[word, d + 1] != letter), next_even + 1)
            if d == width - 1:  # words that ended before keep their cells
                ended = letter == 0
                next_less, next_even, next_more = np.where(ended, [less, even, more], [next_less, next_even, next_more])
            near = np.minimum(np.minimum(next_less, next_even), next_more) <= 1
            word, first, end = word[near], first[near], end[near]
            less, even, more = next_less[near], next_even[near], next_more[near]
        edits = np.choose(short[first].astype(int) - short[word] + 1, [less, even, more])
        pairs.append(np.stack([word, first])[:, edits == 1])
    found = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), np.int64)
    return found[0], found[1]


def _compare(lists: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each entry, how many words of its list are near, and the most frequent one of them."""
    for rows in grouped(lists, ["kind"]):
        rows = rows.combine_chunks()
        kind, n, word = rows["kind"][0].as_py(), rows["n"].to_numpy(), rows["word"].combine_chunks()
        length, backward = kind // 2, kind % 2 == 1
        half = length // 2
        size = pc.utf8_length(rows["list_word"]).to_numpy()
        words = np.zeros((len(n), length + 1), np.uint8)
        words[np.arange(length + 1) < size[:, None]] = np.frombuffer("".join(rows["list_word"].to_pylist()).encode("latin-1"), np.uint8)
        one, other = one_edit_apart(words, half)
        # Two words of the greater length belong to the next kind; words that share both halves, to the forward list.
        wanted = (size[one] == length) | (size[other] == length)
        if backward:
            back = np.arange(1, half + 1)
            a, b = (np.take_along_axis(words[i], size[i][:, None] - back, 1) for i in (one, other))
            wanted &= (a != b).any(axis=1)
        one, other = one[wanted], other[wanted]
        place = np.empty(len(n), np.int64)
        place[pc.sort_indices(word).to_numpy()] = np.arange(len(n))
        order = np.lexsort((place[other], -n[other], one))
        one, other = one[order], other[order]
        best = np.full(len(n), -1)
        begins = np.flatnonzero(np.r_[True, one[1:] != one[:-1]]) if len(one) else np.empty(0, np.int64)
        best[one[begins]] = other[begins]
        top = pa.array(best, pa.int64(), mask=best < 0)
        yield pa.RecordBatch.from_arrays(
            [word, rows["n"].combine_chunks(), pa.array(np.bincount(one, minlength=len(n)), pa.int64()), word.take(top), rows["n"].combine_chunks().take(top)],
            names=["word", "n", "n_near", "top", "top_n"],
        )


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``vocabulary`` (word, n) with n_near, the words one edit away, and the most frequent of them: ``top`` and ``top_n``.

    An edit inserts, deletes or replaces one code point. Equal counts go to the first
    word in code-point order. Words are distinct, of six letters or more, and have no code point above U+00FF.
    """
    size = F.length("word")
    lists = []
    for backward in (0, 1):
        turned = F.reverse("word") if backward else F.col("word")
        for shorter in (0, 1):  # the list of its own length, and that of words one letter shorter
            length = (size - shorter).cast("int")
            lists.append(F.struct(
                (2 * length + backward).alias("kind"), F.left(turned, F.floor(length / 2)).alias("half"), turned.alias("list_word"),
            ))
    entries = vocabulary.select("word", "n", F.inline(F.array(*lists)))
    tasks = max(1, -(-4 * vocabulary.count() // LIST_ROWS))
    dealt = entries.repartition(tasks, "kind", "half").sortWithinPartitions("kind", "list_word").drop("half")
    compared = dealt.mapInArrow(_compare, "word string, n bigint, n_near bigint, top string, top_n bigint")
    best = F.min(F.when(F.col("n_near") > 0, F.struct((-F.col("top_n")).alias("less"), "top")))
    return compared.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n", "n_near", F.col("best.top").alias("top"), (-F.col("best.less")).alias("top_n"),
    )


def group_spellings(docs: DataFrame, text: str = "text", times: int = 5) -> DataFrame:
    """Every word of the corpus (``count_words``) with the word that it is a variant of.

    Returns word, form, root, n, n_near and form_n. ``form`` is the most frequent word one edit away, if it stands
    at least ``times`` as often, else null. ``root`` is the last word when forms are followed
    from the word; without a form, the word itself.
    """
    vocabulary = stored(count_words(docs, text), "vocabulary")
    is_form = F.col("top_n") >= times * F.col("n")
    words = stored(near_words(vocabulary).select(
        "word", F.when(is_form, F.col("top")).alias("form"), "n", "n_near", F.when(is_form, F.col("top_n")).alias("form_n"),
    ), "spellings")
    forms = words.where("form is not null").select(F.col("word").alias("at"), F.col("form").alias("next"))
    roots = forms.select(F.col("at").alias("word"), F.col("next").alias("root"))
    # Each step is ``times`` as frequent as the one before, so the ways are short.
    while True:
        step = roots.join(forms, F.col("root") == F.col("at"), "left")
        step = stored(step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = step.drop("moved")
        if step.where("moved").isEmpty():
            break
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
