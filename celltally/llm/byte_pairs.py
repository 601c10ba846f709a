"""Byte-level BPE: texts to token ids and back.

The merges of a vocabulary are compiled into a finite-state transducer while texts
are read. After each byte it holds every way in which the bytes so far can still turn out:
whole tokens and the start of one more. A sequence of tokens is what merging gives exactly if
each two neighbours stay apart when merged alone, so only one way ever ends in a whole token.
Tokens that all ways share are put out at once; the rest waits for as many bytes as the
longest token has, at most. Ways that have been met together form one state, whose step for
each byte is worked out once.

Short matches, which are most of a text, differ too much to meet the same states again. They go
through many at a time, each different one once. Of the ways of a match, only the one that is whole
is kept after each byte: its last token is one of those that end there, found by links in the tree of tokens.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from celltally.llm.words import text_runs

#: Texts are split by this pattern, and each match is encoded by itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single blank between other characters always begins a match: long texts are cut there.
_CUT = regex.compile(r"(?<=\S) (?=\S)")
_SEGMENT = 1 << 20
#: What a process remembers: encoded matches up to a length, states, and pairs of tokens. Each is forgotten when full.
_MATCHES, _MATCH_LENGTH, _STATES, _PAIRS = 400_000, 48, 50_000, 400_000
#: Short matches that go through the transducer together.
_MATCHES_TOGETHER = 1 << 15
_TOKENS_TOGETHER = 1 << 16


class _State(dict):
    """Steps by byte: (ids put out, next state). ``ways`` has (last token, ids not yet put out,
    place in the tree of tokens) for each way; ``rest`` is put out if the text ends here."""

    __slots__ = ("machine", "ways", "rest")

    def __init__(self, machine: Transducer, ways: tuple):
        self.machine, self.ways = machine, ways
        self.rest = next((ids for _, ids, place in ways if not place), b"")

    def __missing__(self, byte: int) -> tuple[bytes, _State]:
        self[byte] = step = self.machine.step(self.ways, byte)
        return step


class _Apart(dict):
    """Whether two tokens stay apart, under first << 32 | second."""

    def __init__(self, machine: Transducer):
        self.machine = machine

    def __missing__(self, pair: int) -> bool:
        token = self.machine.token
        self[pair] = apart = self.machine.stay_apart(token.get(pair >> 32, b""), token[pair & 0xFFFFFFFF])
        return apart


class Transducer:
    """The merges of a vocabulary, given as the rank of each token's bytes. Ranks are ids,
    and are put out as four bytes each."""

    def __init__(self, ranks: dict[bytes, int]):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary has no token for byte {missing[0]}")
        self.ranks = ranks
        self.none = max(ranks.values()) + 1
        self.token = {rank: token for token, rank in ranks.items()}
        self.packed = {rank: rank.to_bytes(4, "little") for rank in self.token}
        # A tree of all tokens: the place after ``byte`` at ``place`` is under 256 * place + byte.
        self.places: dict[int, int] = {}
        self.ends: dict[int, int] = {}  # places where a token ends
        self.open = {0}  # places where a longer token goes on
        for token, rank in ranks.items():
            place = 0
            for byte in token:
                self.open.add(place)
                place = self.places.setdefault(256 * place + byte, len(self.places) + 1)
            self.ends[place] = rank
        self._link_tree()
        self.apart = _Apart(self)
        self._forget()

    def _link_tree(self) -> None:
        """The tree as arrays, with links from each place to that of its longest ending that also starts a token."""
        self.tree = np.array(sorted(self.places), np.int64)
        self.children = np.array([self.places[key] for key in self.tree.tolist()], np.int64)
        self.back = np.zeros(len(self.places) + 1, np.int64)
        #: The longest token that ends at each place, and the next shorter one that ends like each token.
        self.longest = np.full(len(self.back), self.none)
        self.longest[list(self.ends)] = list(self.ends.values())
        self.shorter, self.sizes = np.full(self.none, self.none), np.zeros(self.none, np.int64)
        self.sizes[list(self.token)] = [len(token) for token in self.token.values()]
        level = np.flatnonzero(self.tree < 256)
        while len(level):
            parents, here = self.tree[level] >> 8, self.children[level]
            if parents.any():
                self.back[here] = self._follow(self.back[parents], self.tree[level] & 255)
            token, ending = self.longest[here], self.longest[self.back[here]]
            self.longest[here] = np.where(token == self.none, ending, token)
            self.shorter[token[token != self.none]] = ending[token != self.none]
            level = np.flatnonzero(np.isin(self.tree >> 8, here))

    def _follow(self, places: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """For each place and next byte, the place of the longest ending that starts a token."""
        found, left = np.zeros(len(places), np.int64), np.arange(len(places))
        while len(left):
            key = 256 * places + letters[left]
            at = np.minimum(np.searchsorted(self.tree, key), len(self.tree) - 1)
            on = self.tree[at] == key
            found[left[on]] = self.children[at[on]]
            left, places = left[~on], self.back[places[~on]]
        return found

    def _forget(self) -> None:
        self.states: dict[tuple, _State] = {}
        self.start = self._state(((self.none, b"", 0),))

    def _state(self, ways: tuple) -> _State:
        found = self.states.get(ways)
        if found is None:
            found = self.states[ways] = _State(self, ways)
        return found

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether merging both together, lowest rank first, gives each of them whole."""
        data, rank, none = left + right, self.ranks.get, self.none
        if left and data in self.ranks:
            return False
        cuts = list(range(len(data) + 1))
        joined = [rank(data[i : i + 2], none) for i in range(len(data) - 1)]
        while joined:
            least = min(joined)
            if least == none:
                break
            i = joined.index(least)
            if cuts[i + 1] == len(left):
                return False
            del cuts[i + 1], joined[i]
            if i:
                joined[i - 1] = rank(data[cuts[i - 1] : cuts[i + 1]], none)
            if i < len(joined):
                joined[i] = rank(data[cuts[i] : cuts[i + 2]], none)
        return len(cuts) == bool(left) + 2

    def step(self, ways: tuple, byte: int) -> tuple[bytes, _State]:
        after, waiting = [], []
        for last, ids, place in ways:
            place = self.places.get(256 * place + byte)
            if place is None:
                continue
            if place in self.open:
                after.append((last, ids, place))
                waiting.append(ids)
            token = self.ends.get(place)
            if token is not None and self.apart[last << 32 | token]:
                ids += self.packed[token]
                after.append((token, ids, 0))
                waiting.append(ids)
        first, other = min(waiting), max(waiting)
        shared = 0
        while first[shared : shared + 4] == other[shared : shared + 4] != b"":
            shared += 4
        if shared:
            after = [(last, ids[shared:], place) for last, ids, place in after]
        return first[:shared], self._state(tuple(after))

    def encode(self, match: bytes) -> bytes:
        """The ids of one match of the split pattern."""
        if len(self.states) > _STATES:
            self._forget()
        if len(self.apart) > _PAIRS:
            self.apart.clear()
        state, out = self.start, []
        for byte in match:
            ids, state = state[byte]
            if ids:
                out.append(ids)
        found = b"".join((*out, state.rest))
        # A token that merging does not reach still stands for a whole match.
        return self.packed[self.ranks[match]] if len(found) > 4 and match in self.ranks else found

    def encode_together(self, matches: list[bytes]) -> list[bytes]:
        """The ids of each of many short matches: all take the step for their first byte, then for their second, and so on."""
        if len(self.apart) > _PAIRS:
            self.apart.clear()
        sizes = np.fromiter(map(len, matches), np.int64, len(matches))
        order = np.argsort(-sizes, kind="stable")  # those still going come first
        ends = sizes[order]
        letters = np.array(matches, "S").view(np.uint8).reshape(len(matches), -1)[order].T.copy()
        # The last token before each byte and at the end: of those that end there, the one that stays apart from the last token before it.
        whole = np.full((len(letters) + 1, len(matches)), self.none)
        places = np.zeros(len(matches), np.int64)
        for i, column in enumerate(letters, 1):
            going = int(np.searchsorted(-ends, -i, side="right"))
            places = self._follow(places[:going], column[:going])
            token, left = self.longest[places], np.arange(going)
            while len(left):
                last = whole[i - self.sizes[token[left]], left]
                pairs, which = np.unique(last << 32 | token[left], return_inverse=True)
                left = left[~np.fromiter(map(self.apart.__getitem__, pairs.tolist()), bool, len(pairs))[which]]
                token[left] = self.shorter[token[left]]
            whole[i, :going] = token
        # Tokens are read off from the last one back and fill each row from its right end.
        width = len(letters)
        ids, first, left = np.zeros((len(matches), width), "<u4"), np.full(len(matches), width), np.flatnonzero(ends)
        while len(left):
            token = whole[ends[left], left]
            first[left] -= 1
            ids[left, first[left]] = token
            ends[left] -= self.sizes[token]
            left = left[ends[left] > 0]
        packed, found = ids.tobytes(), [b""] * len(matches)
        for row, (at, start) in enumerate(zip(order.tolist(), first.tolist())):
            found[at] = packed[4 * (row * width + start) : 4 * (row + 1) * width]
        return [self.packed[self.ranks[m]] if m in self.ranks else ids for m, ids in zip(matches, found)]


class _Matches(dict):
    """Encoded matches by text."""

    def __init__(self, machine: Transducer):
        self.machine = machine

    def __missing__(self, match: str) -> bytes:
        return self.machine.encode(match.encode())

    def learn(self, texts: list[list[str]]) -> None:
        """Encode the short ones among the matches of ``texts`` that are not known yet."""
        if len(self) >= _MATCHES:
            self.clear()
        new = [match for match in set().union(*texts).difference(self) if len(match) <= _MATCH_LENGTH]
        for a in range(0, len(new), _MATCHES_TOGETHER):
            some = new[a : a + _MATCHES_TOGETHER]
            self.update(zip(some, self.machine.encode_together(list(map(str.encode, some)))))

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text, given as its matches."""
        self.learn(texts)
        return [b"".join(map(self.__getitem__, matches)) for matches in texts]


def read_ranks(path: str) -> bytes:
    """A vocabulary file: a line for each token, its bytes in base64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


def _ranks(vocabulary: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


@lru_cache(maxsize=2)
def _known_matches(vocabulary: bytes) -> _Matches:
    """Kept by the process from one task to the next."""
    return _Matches(Transducer(_ranks(vocabulary)))


def _segments(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > _SEGMENT:
        cut = _CUT.search(text, start + _SEGMENT)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def encode_texts(docs: DataFrame, vocabulary: bytes, text: str = "text", split: str = SPLIT) -> DataFrame:
    """``docs`` with ``tokens``: the ids of the whole text as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the content of a rank file (``read_ranks``). A null or
    empty text has no tokens. Bytes that are not UTF-8 are read as U+FFFD. Strings of
    special tokens are ordinary text. A column named ``tokens`` is replaced.
    """
    docs = docs.drop("tokens")
    schema = StructType([*docs.schema, StructField("tokens", BinaryType())])
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = _known_matches(shared.value)
        pieces = regex.compile(split)
        for run in text_runs(batches, text, _SEGMENT):
            texts = [(raw.as_py() or b"").decode("utf-8", "replace") for raw in run.column(text).cast(pa.binary())]
            if len(texts) > 1:
                found = matches.encode([pieces.findall(whole) for whole in texts])
            else:  # it may be long
                found = [b"".join(matches.encode([pieces.findall(part)])[0] for part in _segments(texts[0]))]
            yield pa.RecordBatch.from_arrays([*run.columns, pa.array(found, pa.binary())], names=schema.names)

    return docs.mapInArrow(encode, schema)


def decode_stream(pieces: Iterator[bytes]) -> Iterator[str]:
    """Text as it becomes complete. The decoder holds back the bytes of an unfinished character
    until the next piece; bytes that cannot belong to one become U+FFFD."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for piece in pieces:
        yield decoder.decode(piece)
    yield decoder.decode(b"", final=True)


def decode_tokens(encoded: DataFrame, vocabulary: bytes, tokens: str = "tokens", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its ``tokens`` stand for in column ``text``, which is replaced if present.

    Ids that the vocabulary lacks become U+FFFD. Null tokens give an empty text.
    """
    encoded = encoded.drop(text)
    schema = StructType([*encoded.schema, StructField(text, StringType())])
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _ranks(shared.value)
        known = np.full(max(ranks.values()) + 2, b"\xff", object)
        known[list(ranks.values())] = list(ranks)
        for run in text_runs(batches, tokens):
            found = []
            for packed in run.column(tokens):
                ids = np.minimum(np.frombuffer(packed.as_py() or b"", "<u4"), len(known) - 1)
                parts = (known[ids[a : a + _TOKENS_TOGETHER]] for a in range(0, len(ids), _TOKENS_TOGETHER))
                found.append("".join(decode_stream(b"".join(part.tolist()) for part in parts)))
            yield pa.RecordBatch.from_arrays([*run.columns, pa.array(found, pa.string())], names=schema.names)

    return encoded.mapInArrow(decode, schema)
