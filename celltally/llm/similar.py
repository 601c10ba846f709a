"""Group documents whose sets of word shingles overlap by a given share.

Every text becomes a point: its shingles are hashed into ``GROUPS`` groups and
counted. Two texts share at most the sum of the smaller counts over all groups, and a
box around many points bounds them all at once. Trees of such boxes rule out nearly
all pairs of a block; the rest are compared shingle by shingle.

Blocks come from minima of the shingles' hashes. Two sets with a Jaccard
similarity of 0.8 agree in no block with a chance of about 7e-10.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.llm.batches import grouped
from celltally.llm.components import connected_components
from celltally.llm.shared import stored
from celltally.llm.words import BLANK_SEPARATED, mix, shingles, split_words, text_runs

GROUPS = 32
BANDS, BAND_ROWS = 40, 4
#: Points of one tile and of one leaf of a tree, and about the most shingles of a tile.
TILE, LEAF = 4096, 32
TILE_SHINGLES = 4_000_000
#: Ids up to this number are sent to all tasks to pick texts; more are joined.
MOST_SENT = 2_000_000
#: Members that each group of near copies is first compared with.
CENTRES = 3

_draw = np.random.default_rng(7)
_MULTIPLY = _draw.integers(0, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_FLIP = _draw.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)


def _block_keys(items: np.ndarray) -> np.ndarray:
    low = (items >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FLIP), np.iinfo(np.uint32).max, np.uint32)
    for a in range(0, len(low), 512):  # small enough to stay in the cache
        x = low[a : a + 512] ^ _FLIP[:, None]
        x *= _MULTIPLY[:, None]
        np.minimum(least, x.min(axis=1), out=least)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in least.reshape(BANDS, BAND_ROWS).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def _runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for run in text_runs(batches, "text"):
        words = split_words(run.column("text"), BLANK_SEPARATED)
        yield run, [shingles(words.hashes[a:b], size) for a, b in zip(words.first, words.first[1:])]


def sketch(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """(id, n_shingles, whole, counts, keys) of every text: the number of its
    distinct shingles, a digest of the set, its point and its blocks."""
    kind = docs.schema[key].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, sets in _runs(batches, size):
            counts = [np.bincount((s % np.uint64(GROUPS)).astype(int), minlength=GROUPS).astype(np.uint32).tobytes() for s in sets]
            whole = [np.array([np.bitwise_xor.reduce(s), s.sum(dtype=np.uint64)], np.uint64).tobytes() for s in sets]
            keys = [_block_keys(s) if len(s) else np.empty(0, np.int64) for s in sets]
            columns = [run.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(whole, pa.binary()),
                       pa.array(counts, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "whole", "counts", "keys"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(build, f"id {kind}, n_shingles bigint, whole binary, counts binary, keys array<bigint>")


def _shingle_sets(docs: DataFrame, wanted: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """(id, items) for the texts with an id in ``wanted``."""
    kind = docs.schema[key].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, sets in _runs(batches, size):
            yield pa.RecordBatch.from_arrays([run.column("id"), pa.array([s.tobytes() for s in sets], pa.binary())], names=["id", "items"])

    chosen = F.broadcast(wanted) if wanted.count() <= MOST_SENT else wanted
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(chosen, "id", "left_semi")
    return stored(rows.mapInArrow(build, f"id {kind}, items binary"), "shingle-sets")


def _needed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that two sets with ``sizes`` together must share."""
    return -(-sizes * percent // (100 + percent))


def _overlap(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share enough."""
    few, many = (x, y) if len(x) < len(y) else (y, x)
    at = np.minimum(np.searchsorted(many, few), len(many) - 1)
    common = int(np.count_nonzero(many[at] == few))
    return 100 * common >= percent * (len(x) + len(y) - common)


def _as_sets(column: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint64) for x in column]


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sets overlap enough, stored."""
    schema = pairs.schema

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_overlap(x, y, percent) for x, y in zip(_as_sets(batch.column("x")), _as_sets(batch.column("y")))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("id").alias("a"), F.col("items").alias("x"))
    other = sets.select(F.col("id").alias("b"), F.col("items").alias("y"))
    return stored(pairs.join(one, "a").join(other, "b").select("a", "b", "x", "y").mapInArrow(compare, schema), "links")


def _leaf_order(points: np.ndarray) -> np.ndarray:
    """Order the points so that runs of LEAF lie close together: slices by total, then by the widest group."""
    order = np.argsort(points.sum(axis=1), kind="stable")
    slice_ = LEAF * max(1, int(np.sqrt(len(points) / LEAF)))
    for a in range(0, len(order), slice_):
        part = order[a : a + slice_]
        widest = np.argmax(np.ptp(points[part], axis=0))
        order[a : a + slice_] = part[np.argsort(points[part, widest], kind="stable")]
    return order


@dataclass
class _Block:
    """Texts that share the block ``key``, from one tile or two."""

    key: int
    points: np.ndarray
    sets: list[np.ndarray]
    keys: np.ndarray
    tile: np.ndarray
    group: np.ndarray

    def links(self, percent: int) -> Iterator[tuple[int, int]]:
        """Pairs that overlap enough and join two groups.

        Groups grow with every link, and pairs within one are not compared, so there are
        fewer links than texts. Pairs are left to the first block that both share.
        """
        order = _leaf_order(self.points)
        points, keys, tile, group = self.points[order], self.keys[order], self.tile[order], self.group[order]
        total = points.sum(axis=1)
        two_tiles = tile.min() != tile.max()
        cuts = np.arange(0, len(points), LEAF)
        top, least = np.maximum.reduceat(points, cuts), np.minimum.reduceat(total, cuts)
        for i, a in enumerate(cuts):
            bound = np.minimum(top[i], top[i:]).sum(axis=1)
            for j in i + np.flatnonzero(bound >= _needed(least[i] + least[i:], percent)):
                p, q = slice(a, a + LEAF), slice(cuts[j], cuts[j] + LEAF)
                near = group[p, None] != group[None, q]
                if two_tiles:
                    near &= tile[p, None] != tile[None, q]
                if not near.any():
                    continue
                shared = np.minimum(points[p, None], points[None, q]).sum(axis=2)
                near &= shared >= _needed(total[p, None] + total[None, q], percent)
                x, y = np.nonzero(np.triu(near, 1) if i == j else near)
                x, y = x + a, y + cuts[j]
                first = (keys[x] == keys[y]).argmax(axis=1)
                here = keys[x, first] == self.key
                for x, y in zip(x[here], y[here]):
                    if group[x] != group[y] and _overlap(self.sets[order[x]], self.sets[order[y]], percent):
                        group[group == group[y]] = group[x]
                        yield order[x], order[y]


def _block_links(entries: DataFrame, points: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between different components that share a block.

    Blocks beyond TILE members or TILE_SHINGLES shingles are cut into tiles, and every two
    tiles meet in a tree of their own, so no task holds more than two tiles of a block.
    """
    size = F.greatest(F.count("*") / TILE, F.sum("n_shingles") / TILE_SHINGLES)
    tiles = entries.groupBy("key").agg(F.ceil(size).cast("int").alias("tiles"))
    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    spread = entries.join(tiles, "key").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    spread = spread.withColumn("with", F.explode(every))
    spread = spread.select("key", F.least("tile", "with").alias("i"), F.greatest("tile", "with").alias("j"), "tile", "id", "component")
    rows = spread.join(points, "id").join(sets, "id").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    kind = entries.schema["id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in grouped(batches, ["key", "i", "j"]):
            found = _Block(
                block.column("key")[0].as_py(),
                np.stack([np.frombuffer(c.as_buffer(), np.uint32) for c in block.column("counts")]).astype(np.int64),
                _as_sets(block.column("items")),
                block.column("keys").combine_chunks().flatten().to_numpy().reshape(-1, BANDS),
                block.column("tile").to_numpy(),
                np.unique(block.column("component").to_numpy(), return_inverse=True)[1],
            ).links(percent)
            pairs = np.array(list(found), np.int64).reshape(-1, 2)
            ids = block.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(pairs[:, 0])), ids.take(pa.array(pairs[:, 1]))], names=["a", "b"])

    columns = ["key", "i", "j", "tile", "id", "component", "counts", "keys", "items"]
    found = rows.select(*columns).mapInArrow(search, f"a {kind}, b {kind}")
    return stored(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), "links")


def group_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id) for every row of ``docs``.

    Two texts are linked when 100 * |A and B| >= percent * |A or B| over their
    distinct runs of ``size`` words; a text with fewer words is one run.
    ``component_id`` is the smallest key that can be reached over links. Texts without words,
    null ones included, are linked with nothing. Rows with a null key are left out of
    all links and keep component null. Keys are whole numbers.

    Texts with equal sets count once. Each block first compares its members with one of them,
    which joins groups of near copies without forming all their pairs. Only blocks
    that still hold several components go through the trees.
    """
    points = stored(sketch(docs, key, text, size), "sketches")
    named = points.where("n_shingles > 0 and id is not null")
    equal = named.groupBy("n_shingles", "whole").agg(F.min("id").alias("rep"))
    reps = points.join(equal.select(F.col("rep").alias("id")).distinct(), "id", "left_semi").where("n_shingles > 0")

    entries = reps.select(F.explode("keys").alias("key"), "id", "n_shingles")
    crowded = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    entries = stored(entries.join(crowded, "key"), "blocks")
    sets = _shingle_sets(docs, entries.select("id").distinct(), key, text, size)

    order = F.xxhash64("id", F.pmod("key", F.lit(CENTRES)))
    centre = entries.groupBy("key").agg(F.min_by("id", order).alias("centre"))
    pairs = entries.join(centre, "key").where("id <> centre")
    links = _verified(pairs.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct(), sets, percent)
    groups = stored(connected_components(links), "components")

    # Blocks within one component have nothing left to find.
    entries = entries.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = entries.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    details = reps.select("id", "counts", "keys")
    links = links.union(_block_links(entries.join(split.select("key"), "key"), details, sets, percent))
    groups = stored(connected_components(links), "components")

    whole = equal.join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    whole = whole.select("n_shingles", "whole", F.coalesce("component", "rep").alias("component_id"))
    return points.join(whole, ["n_shingles", "whole"], "left").select(
        F.col("id").alias(key), "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )
