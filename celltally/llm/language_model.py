"""Score texts with a hierarchical Pitman-Yor language model.

Words sit in restaurants. Each preceding word has one, and all of them
share the restaurant of single words as their parent: a new table in a context is a
new customer there. Its own parent gives every known word, and unknown words as one,
the same chance. Each sweep seats the customers anew, one by one; predictions average over sweeps.

Words are dealt to parts by their hash. A part holds its words' customers in every
context and so can seat them alone, given how many tables each of these contexts has
in all parts. Those totals are added up where the context's own word belongs and sent
back to the parts that asked, so no task holds the contexts of the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.llm.batches import grouped
from celltally.llm.shared import stored
from celltally.llm.words import BLANK_SEPARATED, split_words, text_runs

#: Text behind one part of the vocabulary, and in one block of documents.
PART_BYTES, BLOCK_BYTES = 24 << 20, 8 << 20
#: Rounds that settle the totals, and sweeps over a part in each; the first BURN_IN are not averaged.
ROUNDS, SWEEPS, BURN_IN = 2, 4, 1

_END, _START = np.uint64(0x51A7E0F7E87), np.uint64(0)
#: A context is known by the leading bytes of its word's hash: of ten million words, some 45 pairs share one.
_CONTEXT_BYTES = 5
_SHIFT = np.uint64(64 - 8 * _CONTEXT_BYTES)
_PARTS = "part int, words binary, sizes binary, contexts binary, counts binary, tokens bigint, types bigint"
_TOTALS = "array<struct<owner:int,tables:binary>>"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, context, text) of every token; each text ends with an end token."""
    words = split_words(texts, BLANK_SEPARATED)
    n = len(words.first) - 1
    tokens = np.insert(words.hashes, words.first[1:], _END)
    text = np.repeat(np.arange(n), words.counts() + 1)
    before = np.r_[np.uint64(0), tokens[:-1]]
    contexts = before >> _SHIFT
    contexts[words.first[:-1] + np.arange(n)] = _START
    return tokens, contexts, text


def _squeeze(values: np.ndarray) -> bytes:
    """The size, then the first bytes of all numbers together, the second ones and so on, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _expand(packed: bytes, kind: str) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _pack(hashes: np.ndarray) -> bytes:
    """Hashes that are mostly in order, as the steps between them."""
    return _squeeze(np.diff(hashes, prepend=np.uint64(0)))


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(_expand(packed, "u8"), dtype=np.uint64)


def _part(words: np.ndarray, parts: int) -> np.ndarray:
    """The part of each word. Sorted words have sorted parts."""
    return ((words >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first place, length) of each run of equal values."""
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.empty(0, np.int64)
    return first, np.diff(np.r_[first, len(values)])


def _places(keys: np.ndarray) -> np.ndarray:
    """The order of ``keys``, with each place packed below the leading bits of its
    key: numbers sort several times faster than their places do."""
    bits = np.uint64(len(keys).bit_length())
    packed = (keys >> bits << bits) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    found = keys[order]
    # Two keys that differ in their last bits only may stand in the wrong order.
    return order if (found[1:] >= found[:-1]).all() else np.argsort(keys)


def _ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(different values in order, place of each value among them)."""
    order = _places(values)
    first, size = _runs(values[order])
    ranks = np.empty(len(values), np.uint32)
    ranks[order] = np.repeat(np.arange(len(first), dtype=np.uint32), size)
    return values[order[first]], ranks


def _order(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """The order by word and context."""
    different, ranks = _ranks(words)
    both = ranks.astype(np.uint64)
    others, ranks = _ranks(contexts)
    both *= np.uint64(len(others))
    both += ranks
    both <<= np.uint64(max(0, 63 - (len(different) * len(others)).bit_length()))
    return _places(both)


def _count_table(docs: DataFrame, parts: int) -> DataFrame:
    """One row for each part: its words and how often each stands in each context."""

    def pack(part, words, contexts, counts) -> dict:
        first, sizes = _runs(words)
        packed = _pack(words[first]), _squeeze(sizes.astype("u4")), _pack(contexts), _squeeze(counts.astype("u4"))
        return dict(zip(("words", "sizes", "contexts", "counts"), packed)) | {
            "part": int(part), "tokens": int(counts.sum()), "types": len(first),
        }

    def merged(words, contexts, counts):
        order = _order(words, contexts)
        words, contexts, counts = words[order], contexts[order], counts[order]
        new = np.r_[True, (words[1:] != words[:-1]) | (contexts[1:] != contexts[:-1])]
        first = np.flatnonzero(new)
        return words[first], contexts[first], np.add.reduceat(counts, first)

    schema = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("words", "sizes", "contexts", "counts")),
                        ("tokens", pa.int64()), ("types", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text_runs(batches, "text", BLOCK_BYTES):
            tokens, contexts, _ = _tokens(run.column("text"))
            words, contexts, counts = merged(tokens, contexts, np.ones(len(tokens), np.int64))
            first, size = _runs(_part(words, parts))
            rows = [pack(_part(words[a : a + 1], parts)[0], words[a : a + n], contexts[a : a + n], counts[a : a + n]) for a, n in zip(first, size)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, ["part"]):
            pieces = [_unpacked(r) for r in rows.to_pylist()]
            joined = [np.concatenate(x) for x in zip(*pieces)]
            del pieces
            joined = merged(*joined)
            yield pa.RecordBatch.from_pylist([pack(rows["part"][0].as_py(), *joined)], schema)
            del joined

    counted = docs.where("train").select("text").mapInArrow(count, _PARTS)
    return stored(counted.repartition("part").sortWithinPartitions("part").mapInArrow(merge, _PARTS), "word-counts")


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = np.repeat(_unpack(row["words"]), _expand(row["sizes"], "u4"))
    return words, _unpack(row["contexts"]), _expand(row["counts"], "u4").astype(np.int64)


@dataclass(frozen=True)
class Restaurants:
    """What all parts know of each other."""

    tokens: int
    types: int
    start_customers: float = 0.0  # in the context of first words
    start_tables: float = 0.0
    parent_customers: float = 0.0
    parent_tables: float = 0.0
    discount: float = 0.7
    parent_discount: float = 0.7
    strength: float = 1.0


class _Seating:
    """The customers of one part's words, seated given the totals of all parts.

    ``asked`` has the part's contexts and its own words as contexts, in order;
    ``row["totals"]`` has the tables of each, none before the first round."""

    def __init__(self, row: dict, all_: Restaurants):
        words, contexts, self.counts = _unpacked(row)
        self.word_first, self.contexts = _runs(words)
        self.words = words[self.word_first]
        self.word_counts = np.add.reduceat(self.counts, self.word_first)
        self.asked, ranks = _ranks(np.r_[contexts, self.words >> _SHIFT])
        self.at, own = ranks[: len(words)], ranks[len(words) :]
        del words, contexts
        found = b"".join(x["tables"] for x in row.get("totals") or [])
        new = all_.strength + all_.discount * (np.frombuffer(found, np.uint32) if found else np.zeros(len(self.asked)))
        # What a word adds to the score of the next one, whichever that is. Nothing follows an end token.
        self.next = np.where(self.words == _END, 0.0, np.log10(new[own] / (all_.strength + self.word_counts)))
        draw = np.random.default_rng(row["part"])
        self.new_weight = new[self.at]
        base = 1 / (all_.types + 1)
        share = self.word_counts / max(1, all_.tokens)
        order = _largest_first(self.counts)
        self.mean_tables, self.mean_share = np.zeros(len(self.counts)), np.zeros(len(self.words))
        for sweep in range(SWEEPS):
            tables = _seat(self.counts, self.new_weight * np.repeat(share, self.contexts), all_.discount, draw, order)
            parents = np.add.reduceat(tables, self.word_first)
            parent_new = (all_.strength + all_.parent_discount * all_.parent_tables) * base
            parent_tables = _seat(parents, np.full(len(parents), parent_new), all_.parent_discount, draw, _largest_first(parents))
            share = (parents - all_.parent_discount * parent_tables + parent_new) / (all_.strength + max(all_.parent_customers, 1))
            if sweep >= BURN_IN:
                self.mean_tables += tables / (SWEEPS - BURN_IN)
                self.mean_share += share / (SWEEPS - BURN_IN)
        self.tables, self.parents, self.parent_tables = tables, parents, parent_tables

    @cached_property
    def entries(self) -> np.ndarray:
        """One number for each word and context, in order."""
        return np.repeat(np.arange(len(self.words)) * len(self.asked), self.contexts) + self.at


def _largest_first(customers: np.ndarray) -> np.ndarray:
    """Places with two customers or more; a single one always has a table."""
    several = np.flatnonzero(customers > 1)
    return several[np.argsort(-customers[several])]


def _seat(
    customers: np.ndarray, new: np.ndarray, discount: float, draw: np.random.Generator, order: np.ndarray
) -> np.ndarray:
    """Tables after seating ``customers`` one by one: the next one opens a table
    with chance new / (new + seated - discount * tables). From the 64th on, small
    blocks of customers are seated together."""
    out = np.ones(len(customers))
    c, a = customers[order].astype(np.int64), new[order]
    tables = np.ones(len(c))
    seated, size = 1, 1
    while len(c) and c[0] > seated:
        n = int(np.searchsorted(-c, -seated, side="left"))
        chance = a[:n] / (a[:n] + seated - discount * tables[:n])
        if size == 1:
            tables[:n] += draw.random(n) < chance
        else:
            tables[:n] += draw.binomial(np.minimum(size, c[:n] - seated), chance)
        seated += size
        size = max(1, seated // 32) if seated >= 64 else 1
    out[order] = tables
    return out


def _settle(counts: DataFrame, parts: int) -> tuple[Restaurants, DataFrame]:
    """Seat all parts a few times and carry the totals of the restaurants over.
    Returns what all parts know and ``counts`` with the ``totals`` of each part's contexts."""
    tokens, types = counts.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    all_ = Restaurants(tokens, types, parent_customers=float(types), parent_tables=float(types))
    known = counts.withColumn("totals", F.lit(None).cast(_TOTALS))
    for _ in range(ROUNDS):

        def seat(batches: Iterator[pa.RecordBatch], all_: Restaurants = all_) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                    s = _Seating(row, all_)
                    tables = np.bincount(s.at, s.tables, len(s.asked)).astype(np.uint32)
                    first, size = _runs(_part(s.asked << _SHIFT, parts))
                    owners = _part(s.asked[first] << _SHIFT, parts)
                    start = s.asked[s.at] == _START
                    # The parent's totals, those of first words, and how many have one and two customers.
                    sums = [s.parents.sum(), s.parent_tables.sum(), s.counts[start].sum(), s.tables[start].sum(),
                            *((x == n).sum() for x in (s.parents, s.counts) for n in (1, 2))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(owners, pa.int32()), pa.array([row["part"]] * len(first), pa.int32()),
                         pa.array([_pack(s.asked[a : a + n]) for a, n in zip(first, size)], pa.binary()),
                         pa.array([tables[a : a + n].tobytes() for a, n in zip(first, size)], pa.binary()),
                         pa.array([[float(x) for x in sums]] + [None] * (len(first) - 1), pa.list_(pa.float64()))],
                        names=["owner", "part", "contexts", "tables", "sums"],
                    )
                    del s, row  # before the next part is seated

        def add_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in grouped(batches, ["owner"]):
                pieces = [_unpack(x.as_py()) for x in rows["contexts"]]
                tables = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in rows["tables"]])
                _, ranks = _ranks(np.concatenate(pieces))
                total = np.bincount(ranks, tables).astype(np.uint32)[ranks]
                ends = np.cumsum([len(x) for x in pieces])
                answers = [x.tobytes() for x in np.split(total, ends[:-1])]
                columns = [rows["part"].combine_chunks(), rows["owner"].combine_chunks(), pa.array(answers, pa.binary())]
                yield from pa.Table.from_arrays(columns, names=["part", "owner", "tables"]).to_batches()

        seated = stored(known.mapInArrow(seat, "owner int, part int, contexts binary, tables binary, sums array<double>"), "restaurants")
        found = seated.where("sums is not null").agg(*(F.coalesce(F.sum(F.get("sums", F.lit(i))), F.lit(0.0)) for i in range(8))).first()

        def discount(ones: float, twos: float) -> float:
            return float(np.clip(ones / max(1.0, ones + 2 * twos), 0.05, 0.95))

        all_ = replace(
            all_, parent_customers=found[0], parent_tables=found[1], start_customers=found[2], start_tables=found[3],
            parent_discount=discount(found[4], found[5]), discount=discount(found[6], found[7]),
        )
        asked = seated.drop("sums").repartition("owner").sortWithinPartitions("owner")
        totals = asked.mapInArrow(add_tables, "part int, owner int, tables binary").groupBy("part")
        known = counts.join(totals.agg(F.array_sort(F.collect_list(F.struct("owner", "tables"))).alias("totals")), "part")
    return all_, known


def score_texts(docs: DataFrame, train, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text of ``docs``, learning from the rows where ``train`` holds.

    Returns the key, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 under smoothed counts of single words) and score (log10 under
    the model). Tokens are words between blanks, A-Z lower-cased, and one end
    token for each text; a null or empty text has the end token alone. Rows with
    equal or null keys each keep their own result.

    Documents send each part its tokens and get sums back. Parts with
    more tokens than others are answered by several tasks.
    """
    kind = docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text").cast("bigint") + 1), F.lit(0))).first()[0]
    parts = max(1, math.ceil(size / PART_BYTES))
    counts = _count_table(docs, parts)
    all_, known = _settle(counts, parts)

    load = np.zeros(parts)
    for row in counts.select("part", "tokens").toLocalIterator():
        load[row["part"]] = row["tokens"]
    copies = np.maximum(1, np.ceil(load / (2 * max(1.0, load.mean())))).astype(int)
    shared = docs.sparkSession.sparkContext.broadcast(all_)

    columns = f"part int, copy int, block bigint, ids array<{kind}>, words binary, sizes binary, contexts binary, counts binary, texts binary"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for i, run in enumerate(text_runs(batches, "text", BLOCK_BYTES)):
            block = (task << 32) + i
            tokens, contexts, owner = _tokens(run.column("text"))
            lengths = np.bincount(owner, minlength=run.num_rows).astype(np.uint32)
            order = _order(tokens, contexts)
            tokens, contexts, owner = tokens[order], contexts[order], owner[order].astype(np.uint32)
            # Each pair of word and context is sent once, with the text of each time it occurs.
            pairs = np.append(np.flatnonzero(np.r_[True, (tokens[1:] != tokens[:-1]) | (contexts[1:] != contexts[:-1])]), len(tokens))
            tokens, contexts = tokens[pairs[:-1]], contexts[pairs[:-1]]
            first, n = _runs(_part(tokens, parts))
            found = [(-1, i, b"", b"", b"", b"", lengths.tobytes())]
            for a, b in zip(first, first + n):
                start, repeats = _runs(tokens[a:b])
                part = int(_part(tokens[a : a + 1], parts)[0])
                texts = owner[pairs[a] : pairs[b]].astype("u2" if run.num_rows <= 65536 else "u4")
                found.append((part, i % int(copies[part]), _pack(tokens[a:b][start]), _squeeze(repeats.astype("u4")),
                              _pack(contexts[a:b]), _squeeze(np.diff(pairs[a : b + 1]).astype("u4")), _squeeze(texts)))
            part, copy, *packed = zip(*found)
            ids = pa.ListArray.from_arrays(pa.array([0] + [run.num_rows] * len(found), pa.int32()), run.column("id"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array(copy, pa.int32()), pa.array([block] * len(found)), ids, *(pa.array(x, pa.binary()) for x in packed)],
                names=["part", "copy", "block", "ids", "words", "sizes", "contexts", "counts", "texts"],
            )

    answers = f"block bigint, part int, ids array<{kind}>, texts binary, sums binary"

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_ = shared.value
        model, held = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in ("part", "block", "words", "sizes", "contexts", "counts", "texts", "totals")}
                ids = batch.column("ids").slice(i, 1)
                if row["part"] < 0:
                    texts, sums = row["texts"], b""
                elif row["block"] < 0:
                    model = None  # frees the last part before this one is seated
                    model, held = _Seating(row, all_), row["part"]
                    continue
                else:
                    texts, sums = _answer(row, model if held == row["part"] else None, all_)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]]), pa.array([row["part"]], pa.int32()), ids, pa.array([texts], pa.binary()), pa.array([sums], pa.binary())],
                    names=["block", "part", "ids", "texts", "sums"],
                )

    repeated = docs.sparkSession.createDataFrame([(p, c) for p, n in enumerate(copies.tolist()) for c in range(n)], "part int, copy int")
    models = known.join(F.broadcast(repeated), "part").select(
        "part", "copy", F.lit(-1).cast("bigint").alias("block"), F.lit(None).cast(f"array<{kind}>").alias("ids"),
        "words", "sizes", "contexts", "counts", F.lit(None).cast("binary").alias("texts"), "totals",
    )
    asked = docs.select("id", "text").mapInArrow(ask, columns)
    asked = asked.withColumn("ids", F.when(F.col("part") < 0, F.col("ids"))).withColumn("totals", F.lit(None).cast(_TOTALS))
    met = models.union(asked).repartition("part", "copy").sortWithinPartitions("part", "copy", "block")
    out = f"{key} {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"

    first_word = math.log10((all_.strength + all_.discount * all_.start_tables) / (all_.strength + all_.start_customers))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, ["block"]):
            head = rows["part"].to_pylist().index(-1)
            ids = rows["ids"][head].values
            total = np.zeros((3, len(ids)))
            for texts, sums in zip(rows["texts"], rows["sums"]):
                if len(sums.as_py()):
                    total[:, np.frombuffer(texts.as_py(), np.uint32)] += np.frombuffer(sums.as_py()).reshape(3, -1)
            total[2] += first_word
            n = np.frombuffer(rows["texts"][head].as_py(), np.uint32).astype(np.int64)
            numbers = [pa.array(n), pa.array(total[0].astype(np.int64)), pa.array(np.full(len(ids), all_.tokens, np.int64)), *map(pa.array, total[1:])]
            yield pa.RecordBatch.from_arrays([ids, *numbers], names=[key, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return met.mapInArrow(answer, answers).repartition("block").sortWithinPartitions("block").mapInArrow(add_up, out)


def _answer(row: dict, model: _Seating | None, all_: Restaurants) -> tuple[bytes, bytes]:
    """(texts of a block, their sums: known tokens, base score, score) for the tokens of one part."""
    words, repeats = _unpack(row["words"]), _expand(row["sizes"], "u4")
    contexts, times = _unpack(row["contexts"]), _expand(row["counts"], "u4")
    wide = int.from_bytes(row["texts"][:8], "little") == 4 * int(times.sum())
    texts = _expand(row["texts"], "u4" if wide else "u2").astype(np.int64)
    base = 1 / (all_.types + 1)
    unknown = (all_.strength + all_.parent_discount * all_.parent_tables) * base / (all_.strength + max(all_.parent_customers, 1))
    count, share, following = np.zeros(len(words)), np.full(len(words), unknown), np.zeros(len(words))
    place = np.full(len(words), -1)
    if model is not None:
        at = np.minimum(np.searchsorted(model.words, words), len(model.words) - 1)
        known = model.words[at] == words
        place[known] = at[known]
        count[known], share[known] = model.word_counts[at[known]], model.mean_share[at[known]]
        following[known] = model.next[at[known]]
    place, share = np.repeat(place, repeats), np.repeat(share, repeats)
    # Chances are relative to the context's weight of a new table; ``following`` brings that in with the word before.
    chance = share.copy()
    if model is not None:
        # Entries are sorted by word and context, so one number finds both.
        n = len(model.asked)
        at = np.minimum(np.searchsorted(model.asked, contexts), n - 1)
        there = (model.asked[at] == contexts) & (place >= 0)
        wanted = place * n + at
        at = np.minimum(np.searchsorted(model.entries, wanted), len(model.entries) - 1)
        hit = (model.entries[at] == wanted) & there
        at = at[hit]
        chance[hit] += (model.counts[at] - all_.discount * model.mean_tables[at]) / model.new_weight[at]
    smoothed = np.log10((count + 1) / (all_.tokens + all_.types + 1))
    n = int(texts.max()) + 1
    there = np.flatnonzero(np.bincount(texts, minlength=n))
    sums = [np.bincount(texts, np.repeat(x, times), n)[there] for x in (np.repeat(count > 0, repeats), np.repeat(smoothed, repeats), np.log10(chance) + np.repeat(following, repeats))]
    return there.astype(np.uint32).tobytes(), np.concatenate(sums).tobytes()
