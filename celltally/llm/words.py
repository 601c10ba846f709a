"""Words of text columns as arrays, for code that runs inside Arrow tasks.

Texts are read as UTF-8 bytes straight from Arrow buffers and split by a set
of separator bytes after lower-casing A-Z. A word is known by a 64-bit
hash of its bytes: two different words share one with a chance of about
2**-64. Long inputs are worked through in segments, so the memory beyond the
result stays within a few times ``SEGMENT`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT = 1 << 18
#: Texts handed out together by ``text_runs``, in bytes.
RUN_BYTES = 4 << 20

_LOWER = bytes(range(65)) + b"abcdefghijklmnopqrstuvwxyz" + bytes(range(91, 256))


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """256 flags, false for the bytes of the inclusive ``ranges``."""
    inside = np.ones(256, dtype=bool)
    for first, last in ranges:
        inside[first : last + 1] = False
    return inside


#: Words between blanks and line ends.
BLANK_SEPARATED = separators((0x20, 0x20), (0x09, 0x0D))
#: Words of letters and digits; every byte beyond ASCII counts as a letter.
ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_BASE = np.uint64(0x9E3779B97F4A7C13)
_BYTE_CODE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_POWER = _powers(_BASE, SEGMENT + 1)
_INVERSE_POWER = _powers(_INVERSE, SEGMENT + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, one to one."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@dataclass
class Words:
    """Words of several texts, one after another."""

    hashes: np.ndarray
    #: Text i has the words first[i] to first[i + 1] - 1.
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string array; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    if not len(texts):
        return raw[:0], np.zeros(1, np.int64)
    return raw[at[0] : at[-1]], at - at[0]


def text_runs(batches: Iterator[pa.RecordBatch], column: str, size: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs of about ``size`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _segments(raw: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges that cut no word."""
    start = 0
    while start < len(raw):
        stop = min(len(raw), start + SEGMENT)
        if stop < len(raw):
            near = max(start, stop - 4096)
            gaps = np.flatnonzero(~inside[raw[near:stop]])
            if not len(gaps):
                near, gaps = start, np.flatnonzero(~inside[raw[start:stop]])
            if len(gaps):
                stop = near + int(gaps[-1]) + 1
            else:  # one word fills the segment: go on to its end
                while stop < len(raw) and inside[raw[stop]] and stop not in offsets:
                    more = np.flatnonzero(~inside[raw[stop : stop + SEGMENT]])
                    next_text = offsets[np.searchsorted(offsets, stop, side="right")]
                    stop = min(int(next_text), stop + (int(more[0]) if len(more) else SEGMENT))
        yield start, stop
        start = stop


def split_words(texts: pa.Array, inside: np.ndarray, prefix: int = 0) -> Words:
    """Words of all ``texts``. With ``prefix``, the hashes are of each word's
    first ``prefix`` bytes, whole words if shorter."""
    raw, offsets = utf8(texts)
    folded = inside[np.frombuffer(_LOWER, np.uint8)]
    table = folded.tobytes()
    hashes, starts = [], []
    bounds = np.unique(offsets)
    for begin, end in _segments(raw, offsets, folded):
        text = raw[begin:end].tobytes()
        part = np.frombuffer(text.translate(_LOWER), np.uint8)
        word = np.frombuffer(text.translate(table), bool)
        first = word.copy()
        first[1:] &= ~word[:-1]
        last = word.copy()
        last[:-1] &= ~word[1:]
        cuts = bounds[np.searchsorted(bounds, begin) : np.searchsorted(bounds, end)] - begin
        first[cuts] = word[cuts]
        before = cuts[cuts > 0] - 1
        last[before] = word[before]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        if prefix:
            e = np.minimum(e, s + prefix)
        n = len(part)
        power, inverse = (_POWER, _INVERSE_POWER) if n <= SEGMENT else (_powers(_BASE, n + 1), _powers(_INVERSE, n + 1))
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODE[part] * power[:n], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * inverse[s]))
        starts.append(s + begin)
    all_starts = np.concatenate(starts) if starts else np.empty(0, np.int64)
    return Words(
        np.concatenate(hashes) if hashes else np.empty(0, np.uint64),
        np.searchsorted(all_starts, offsets, side="left"),
    )


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct runs of ``size`` words, sorted; the whole text if it has fewer words."""
    if not len(words):
        return words
    n = min(size, len(words))
    out = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        out = mix(out * _BASE + words[i : len(words) - n + 1 + i])
    return np.unique(out)
