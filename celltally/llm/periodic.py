"""Find runs of words that repeat with a fixed period, such as looped phrases.

The words of several texts lie one after another, and words of different texts never
count as equal. Sorting all positions by the 1, 2, 4, ... words that begin there gives
their suffix array and, on the way, a number for each block of such a length. A run of
period q with at least four periods holds a block of q to 2 q words that starts at a
multiple of half its length and recurs q words on. Such recurrences overlap and so form
a progression whose step is the period: the next one is enough. A wavelet tree over the
suffix array finds it, and comparing blocks of falling length stretches it to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from celltally.llm.words import BLANK_SEPARATED, text_runs, utf8

#: Periods that a run has at least; the blocks are laid out for this many.
TIMES = 4
#: Text worked on together, in bytes.
RUN_BYTES = 2 << 20

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(all words between blanks as they are written, the place of each text's first word and the end)."""
    raw, offsets = utf8(texts)
    inside = BLANK_SEPARATED[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(raw)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    letters = np.r_[0, np.cumsum(inside)]
    bounds = np.r_[letters[starts], letters[-1]].astype(np.int64)
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(raw[inside].tobytes())]
    )
    return words, np.searchsorted(starts, offsets)


class Blocks:
    """Numbers for all blocks of 1, 2, 4, ... items, and the suffix array."""

    def __init__(self, items: np.ndarray):
        n = len(items)
        self.order = np.argsort(items, kind="stable")
        #: ``ranks[k]`` numbers the blocks of 2**k items by the place of the first equal one in ``order``.
        self.ranks = [self._number(items[self.order], np.arange(n))]
        while True:
            ranks = self.ranks[-1]
            size = 1 << len(self.ranks) - 1
            in_order = ranks[self.order]
            same = in_order[1:] == in_order[:-1]
            open_ = np.flatnonzero(np.r_[same, False] | np.r_[False, same])
            if not len(open_):
                break
            # Only blocks that have an equal one need their second half.
            places = self.order[open_]
            after = places + size
            second = np.where(after < n, ranks[np.minimum(after, n - 1)] + 1, 0)
            keys = ranks[places].astype(np.int64) * (n + 1) + second
            sort = np.argsort(keys, kind="stable")
            self.order[open_] = places[sort]
            self.ranks.append(self._number(keys[sort], open_, ranks))

    def _number(self, keys: np.ndarray, at: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        ranks = np.empty(len(self.order), np.int32) if before is None else before.copy()
        new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
        ranks[self.order[at]] = np.repeat(at[new], np.diff(np.r_[new, len(keys)]))
        return ranks

    def common(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many items agree before the places ``a`` < ``b``, and from them on."""
        n = len(self.order)
        back, on = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            size, ranks = 1 << k, self.ranks[k]
            i, j = a + on, b + on
            on += size * ((j < n) & (ranks[np.minimum(i, n - 1)] == ranks[np.minimum(j, n - 1)]))
            i, j = a - back - size, b - back - size
            back += size * ((i >= 0) & (ranks[np.maximum(i, 0)] == ranks[np.maximum(j, 0)]))
        return back, on


class WaveletTree:
    """Numbers from 0 on, split bit by bit from the highest."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values)).bit_length())
        self.levels = []
        for bit in reversed(range(self.bits)):
            one = (values >> bit & 1).astype(bool)
            zeros = np.zeros(len(values) + 1, np.int32)
            np.cumsum(~one, out=zeros[1:])
            self.levels.append(zeros)
            values = np.concatenate([values[~one], values[one]])

    def successor(self, first: np.ndarray, end: np.ndarray, above: np.ndarray) -> np.ndarray:
        """The smallest value greater than ``above`` at the places ``first`` to ``end`` - 1, -1 for none."""
        a, b, wanted = first, end, above + 1
        smaller = np.zeros(len(first), np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.levels):
            one = (wanted >> bit & 1).astype(bool)
            left, right = zeros[a], zeros[b]
            smaller += np.where(one, right - left, 0)
            a = np.where(one, zeros[-1] + a - left, left)
            b = np.where(one, zeros[-1] + b - right, right)
        there = np.flatnonzero(smaller < end - first)
        a, b, rank = first[there], end[there], smaller[there]
        value = np.zeros(len(there), np.int64)
        for zeros in self.levels:
            left, right = zeros[a], zeros[b]
            one = rank >= right - left
            value = 2 * value + one
            rank = rank - np.where(one, right - left, 0)
            a = np.where(one, zeros[-1] + a - left, left)
            b = np.where(one, zeros[-1] + b - right, right)
        found = np.full(len(first), -1, np.int64)
        found[there] = value
        return found


def find_runs(items: np.ndarray, shortest: int) -> np.ndarray:
    """(start, length, period) of each run in ``items``, by start and period."""
    none = np.empty((0, 3), np.int64)
    if len(items) < shortest:
        return none
    blocks = Blocks(items)
    tree = WaveletTree(blocks.order)
    found = [none]
    for k, ranks in enumerate(blocks.ranks):
        size = 1 << k
        at = np.arange(0, len(items), max(1, size // 2))
        equal = np.bincount(ranks, minlength=len(items))[ranks[at]]
        at, equal = at[equal > 1], equal[equal > 1]
        first = ranks[at].astype(np.int64)
        period = tree.successor(first, first + equal, at) - at
        # Shorter periods belong to shorter blocks.
        fits = (period <= size) & (2 * period > size)
        at, period = at[fits], period[fits]
        back, on = blocks.common(at, at + period)
        length = back + on + period
        whole = length >= np.maximum(shortest, TIMES * period)
        found.append(np.stack([at - back, length, period], axis=1)[whole])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 6) -> DataFrame:
    """The runs in every text, and what is left when each run is cut to its first period.

    Words stand between blanks and line ends, and upper and lower case differ. A run is a stretch of words
    with smallest period q, at least ``shortest`` and 4 q words long, that goes on neither side. Returns the key,
    n_words, runs (array of start, length, period, by start and period) and collapsed, the words
    kept, joined by single spaces. A null or empty text has no words, no runs and an
    empty collapsed text. Equal and null keys keep a row each.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text_runs(batches, text, RUN_BYTES):
            words, first = words_of(run.column(text))
            codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
            owner = np.repeat(np.arange(run.num_rows), np.diff(first))
            runs = find_runs(owner * (len(words) + 1) + codes, shortest)
            start, length, period = runs.T
            edges = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
            kept = np.cumsum(edges)[:-1] == 0
            left = np.r_[0, np.cumsum(kept)][first]
            kept_words = pa.LargeListArray.from_arrays(pa.array(left, pa.int64()), words.filter(pa.array(kept)))
            collapsed = pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary()))
            of_text = pa.array(np.searchsorted(start, first), pa.int32())
            found = pa.StructArray.from_arrays([pa.array(x) for x in (start - first[owner[start]], length, period)], fields=list(_RUN))
            yield pa.RecordBatch.from_arrays(
                [run.column(key), pa.array(np.diff(first), pa.int64()), pa.ListArray.from_arrays(of_text, found), collapsed.cast(pa.large_string()).cast(pa.string())],
                names=[key, "n_words", "runs", "collapsed"],
            )

    return docs.select(key, text).mapInArrow(find, schema)
