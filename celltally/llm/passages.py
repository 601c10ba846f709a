"""Find passages of a small text collection inside a large one.

The large side becomes a positional inverted index, stored as a table: each row
covers a run of whole documents and maps every word to its positions. A search
sends the passages to the index in blocks of bounded size. Within a
row, each passage starts from its rarest word and keeps the positions at which
the other words follow at the right distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from celltally.llm.shared import stored
from celltally.llm.words import ALPHANUMERIC, split_words, text_runs

#: Text of the documents in one index row, and of the passages searched for at once.
INDEX_ROW_BYTES = 2 << 20
QUERY_BYTES = 8 << 20

_SPANS = "array<struct<first:bigint,last:bigint>>"


def build_index(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The positional index of ``docs``, stored in the session's shared folder.

    Columns: part and row (a key), ids and first_word of the documents,
    then terms (sorted word hashes), term_first and positions, three packed arrays.
    A null text has no words. Documents are never cut, so the longest one
    sets the memory that a task needs.
    """
    id_type = docs.schema[id_column].dataType
    schema = T.StructType(
        [
            T.StructField("run", T.LongType()),
            T.StructField("ids", T.ArrayType(id_type)),
            *(T.StructField(c, T.BinaryType()) for c in ("first_word", "terms", "term_first", "positions")),
        ]
    )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, rows in enumerate(text_runs(batches, "text", INDEX_ROW_BYTES)):
            words = split_words(rows.column("text"), ALPHANUMERIC)
            order = np.argsort(words.hashes, kind="stable")
            terms, first = np.unique(words.hashes[order], return_index=True)
            packed = (
                words.first.astype(np.uint32),
                terms,
                np.r_[first, len(order)].astype(np.uint32),
                order.astype(np.uint32),
            )
            ids = pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column("id"))
            columns = [pa.array([run], pa.int64()), ids, *(pa.array([x.tobytes()], pa.binary()) for x in packed)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInArrow(index, schema)
    # The run counts within a task; the task's number makes it a key once stored.
    return stored(rows.select(F.spark_partition_id().alias("part"), "*"), "passage-index")


@dataclass
class _Query:
    """Windows of several items: their words as places in ``terms``, -1 after the last."""

    terms: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: list[str | None]


def _query_blocks(items: DataFrame, id_column: str, text: str, window: int) -> Iterator[_Query]:
    """The items' windows, in blocks of about QUERY_BYTES of text."""
    rows = items.select(F.col(id_column).cast("string").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    block, size = [], 0
    for row in rows.toLocalIterator():
        block.append(row)
        size += len(row["text"]) + 100
        if size >= QUERY_BYTES:
            yield _windows(block, window)
            block, size = [], 0
    yield _windows(block, window)


def _windows(rows: list, window: int) -> _Query:
    words = split_words(pa.array([r["text"] for r in rows], pa.large_string()), ALPHANUMERIC)
    terms, place = np.unique(words.hashes, return_inverse=True)
    found, lengths, owners = [np.empty((0, window), np.int64)], [], []
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        n = min(window, b - a)
        if n:
            own = np.lib.stride_tricks.sliding_window_view(place[a:b], n)
            found.append(np.pad(own, ((0, 0), (0, window - n)), constant_values=-1))
            lengths += [n] * len(own)
            owners += [i] * len(own)
    return _Query(terms, np.concatenate(found), np.array(lengths, int), np.array(owners, int), [r["id"] for r in rows])


class _Postings:
    """One row of the index, for the terms of a query."""

    def __init__(self, row: dict, query: _Query):
        self.first_word = np.frombuffer(row["first_word"], np.uint32).astype(np.int64)
        terms = np.frombuffer(row["terms"], np.uint64)
        ends = np.frombuffer(row["term_first"], np.uint32).astype(np.int64)
        self.positions = np.frombuffer(row["positions"], np.uint32)
        at = np.minimum(np.searchsorted(terms, query.terms), max(len(terms) - 1, 0))
        known = terms[at] == query.terms if len(terms) else np.zeros(len(query.terms), bool)
        self.start = np.where(known, ends[at], 0)
        self.count = np.where(known, ends[np.minimum(at + 1, len(ends) - 1)] - ends[at], 0)

    def of(self, term: int) -> np.ndarray:
        return self.positions[self.start[term] : self.start[term] + self.count[term]].astype(np.int64)

    def document(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_word, position, side="right") - 1


def _rarest_first(postings: _Postings, query: _Query) -> Iterator[tuple[int, np.ndarray]]:
    """(window, its offsets from the rarest word on) for windows whose words all occur."""
    if not len(query.windows):
        return
    counts = np.where(query.windows >= 0, postings.count[query.windows], np.iinfo(np.int64).max)
    for w in np.flatnonzero(counts.min(axis=1) > 0):
        yield w, np.argsort(counts[w], kind="stable")[: query.lengths[w]]


def _exact(postings: _Postings, query: _Query) -> tuple[np.ndarray, np.ndarray]:
    """(window, first position) of all exact occurrences."""
    windows, starts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for w, offsets in _rarest_first(postings, query):
        terms = query.windows[w]
        at = postings.of(terms[offsets[0]]) - offsets[0]
        for offset in offsets[1:]:
            if not len(at):
                break
            others = postings.of(terms[offset])
            near = np.minimum(np.searchsorted(others, at + offset), len(others) - 1)
            at = at[others[near] == at + offset]
        if len(at):
            at = at[(at >= 0) & (postings.document(at) == postings.document(at + query.lengths[w] - 1))]
            windows.append(np.full(len(at), w))
            starts.append(at)
    return np.concatenate(windows), np.concatenate(starts)


def _near(postings: _Postings, query: _Query, near: int) -> tuple[np.ndarray, np.ndarray]:
    """(window, start) of stretches of ``near`` words, or to the end of the document, that hold all words of the window."""
    windows, starts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for w, offsets in _rarest_first(postings, query):
        terms = query.windows[w][offsets]
        at = postings.of(terms[0])
        document = postings.document(at)
        low = np.maximum(at - near + 1, postings.first_word[document])
        high = np.minimum(at + near, postings.first_word[document + 1])
        # First the surroundings of the rarest word, then each stretch in those that hold all words.
        low, high = _holding(postings, terms[1:], low, high)
        if len(low):
            start = (low[:, None] + np.arange(near)).ravel()
            start, _ = _holding(postings, terms, start, np.minimum(start + near, np.repeat(high, near)))
            windows.append(np.full(len(start), w))
            starts.append(start)
    return np.concatenate(windows), np.concatenate(starts)


def _holding(postings: _Postings, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches from ``low`` to before ``high`` in which all terms occur."""
    for term in terms:
        if not len(low):
            break
        others = postings.of(term)
        holds = np.searchsorted(others, low) < np.searchsorted(others, high)
        low, high = low[holds], high[holds]
    return low, high


def find_passages(
    index: DataFrame, items: DataFrame, id_column: str = "item_id", text: str = "text", window: int = 13,
    near: int | None = None,
) -> DataFrame:
    """Documents of ``index`` in which windows of ``items`` occur.

    A window is ``window`` consecutive words of an item, or all of an item with
    fewer words; an item without words has none.

    One row per document, found or not: doc_id, n_words, spans (first and last
    word of each stretch found word for word, from 0, merged), items (distinct ids as
    text, sorted; a null id is left out) and near_items, which are the items with a window
    whose words all stand within ``near`` consecutive words of the document, in any order.
    Without ``near`` there are none. Repeated documents each have their row.
    """
    id_type = index.schema["ids"].dataType.elementType
    key = T.StructType([T.StructField(c, T.LongType()) for c in ("part", "run", "place")])
    schema = T.StructType(
        [*key, T.StructField("doc_id", id_type), T.StructField("n_words", T.LongType())]
        + [T.StructField("spans", T._parse_datatype_string(_SPANS)), *(T.StructField(c, T.ArrayType(T.StringType())) for c in ("items", "near_items"))]
    )

    def search(query: _Query) -> DataFrame:
        shared = index.sparkSession.sparkContext.broadcast(query)

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    yield _matches({c: batch.column(c)[i].as_py() for c in batch.schema.names}, shared.value, near)

        def _matches(row: dict, query: _Query, near: int | None) -> pa.RecordBatch:
            postings = _Postings(row, query)
            windows, first = _exact(postings, query)
            spans = _spans(postings, first, first + query.lengths[windows] - 1)
            items = _items(postings, query, windows, first)
            n = len(row["ids"])
            close = [[]] * n if near is None else _items(postings, query, *_near(postings, query, near))
            columns = [[row["part"]] * n, [row["run"]] * n, range(n), row["ids"], np.diff(postings.first_word), spans, items, close]
            arrow = [pa.array(x, t) for x, t in zip(columns, arrow_types)]
            return pa.RecordBatch.from_arrays(arrow, names=schema.names)

        return index.mapInArrow(rows, schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_types = to_arrow_schema(schema).types
    found = [search(query) for query in _query_blocks(items, id_column, text, window)]
    if len(found) == 1:
        return found[0].drop(*key.names)
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more.where(F.size("near_items") + F.size("items") + F.size("spans") > 0))
    merged = every.groupBy(*key.names).agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        *(F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("items", "near_items")),
    )
    return merged.withColumn("spans", _merged(F.col("spans"))).drop(*key.names)


def _merged(spans):
    """Sorted spans with overlapping and adjoining ones made one."""

    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"))
        return F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] + 1 >= span["first"]),
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined)),
        ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.array().cast(_SPANS), add)


def _spans(postings: _Postings, first: np.ndarray, last: np.ndarray) -> list[list[dict]]:
    """The stretches that matches cover, merged, for each document of the row."""
    spans: list[list] = [[] for _ in postings.first_word[1:]]
    if not len(first):
        return spans
    change = np.zeros(int(postings.first_word[-1]) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last + 1, -1)
    hit = np.r_[0, (np.cumsum(change[:-1]) > 0).astype(np.int8), 0]
    hit_starts, hit_ends = np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1)
    # A stretch that goes on over the end of a document is cut there.
    cuts = postings.first_word[1:-1]
    inner = cuts[(hit[np.minimum(cuts, len(hit) - 2)] == 1) & (hit[np.minimum(cuts + 1, len(hit) - 1)] == 1)]
    hit_starts, hit_ends = np.union1d(hit_starts, inner), np.union1d(hit_ends, inner)
    for a, b, d in zip(hit_starts, hit_ends, postings.document(hit_starts)):
        spans[d].append({"first": int(a - postings.first_word[d]), "last": int(b - 1 - postings.first_word[d])})
    return spans


def _items(postings: _Postings, query: _Query, windows: np.ndarray, at: np.ndarray) -> list[list[str]]:
    """The items whose windows were found at the positions ``at``, for each document of the row."""
    items: list[set] = [set() for _ in postings.first_word[1:]]
    for d, i in np.unique(np.stack([postings.document(at), query.items[windows]], axis=1), axis=0):
        if query.names[i] is not None:
            items[d].add(query.names[i])
    return [sorted(x) for x in items]


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = 13,
    share: int = 20, near: int | None = None,
) -> DataFrame:
    """How much of each document is in ``benchmark`` (item_id, text).

    One row per document: doc_id, n_words, n_hit (words inside any occurring
    window), n_items, items_sha256 (of the sorted item ids, comma-joined),
    contaminated (at least one word in ``share`` is hit) and near_items: the items
    with a window whose words all stand within ``near`` consecutive words, in any order.
    They show reworded passages and do not contaminate.
    A document without words, or with a null text, is clean.
    """
    found = find_passages(build_index(docs, id_column, text), benchmark, window=window, near=near)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", "near_items").select(
        F.col("doc_id").alias(id_column),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "near_items",
    )
