"""Approximate nearest neighbours by cosine, from a pruned graph in each shard.

Every shard links its vectors into a directed graph. A vector's neighbours are
proposed by a greedy search for it, then pruned: one is kept unless an
already kept one is clearly nearer to it. That leaves near links and a few long
ones, so that a beam search from the middle reaches any vector in a few steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a shard, on average: a bound on what one task holds.
SHARD_ROWS = 8_000
DEGREE, BEAM, RELAXED = 24, 48, 1.2
#: Vectors that a query keeps in view; more of them find more of the true neighbours.
QUERY_BEAM = 160
#: Scores are rounded to these.
DECIMALS = 12
#: Vectors that are searched for, or added to the graph, together.
TOGETHER = 256


class PrunedGraph:
    """A graph over unit vectors; ``links`` holds DEGREE neighbours each, -1 for none."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        n = len(vectors)
        self.links = np.full((n, DEGREE), -1, np.int64)
        self.start = int(np.argmax(vectors @ vectors.mean(axis=0)))
        order = np.random.default_rng(1).permutation(n)
        order = np.r_[self.start, order[order != self.start]]
        for relaxed in (1.0, RELAXED):  # the second pass adds the long links
            size = 1
            a = 0
            while a < n:
                self._add(order[a : a + size], relaxed)
                a += size
                size = min(TOGETHER, max(1, a))

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """(places, distances) of the ``beam`` nearest found for each query, nearest first, place -1 for none."""
        m, n = len(queries), len(self.vectors)
        found = np.full((m, beam), -1, np.int64)
        far = np.full((m, beam), np.inf, np.float32)
        done = np.ones((m, beam), bool)
        found[:, 0], done[:, 0] = self.start, False
        far[:, 0] = 1 - queries @ self.vectors[self.start]
        seen = np.zeros((m, n), bool)
        seen[:, self.start] = True
        active = np.arange(m)
        while len(active):
            at = np.argmin(done[active], axis=1)  # the nearest one not yet looked at
            open_ = ~done[active, at]
            active, at = active[open_], at[open_]
            if not len(active):
                break
            done[active, at] = True
            near = self.links[found[active, at]]
            rows = np.repeat(active, DEGREE).reshape(near.shape)
            new = (near >= 0) & ~seen[rows, near]
            seen[rows[new], near[new]] = True
            away = np.where(new, 1 - np.einsum("ad,akd->ak", queries[active], self.vectors[near]), np.inf)
            every = np.concatenate([far[active], away.astype(np.float32)], axis=1)
            best = np.argsort(every, axis=1, kind="stable")[:, :beam]
            far[active] = np.take_along_axis(every, best, 1)
            found[active] = np.take_along_axis(np.concatenate([found[active], np.where(new, near, -1)], axis=1), best, 1)
            done[active] = np.take_along_axis(np.concatenate([done[active], ~new], axis=1), best, 1)
        return np.where(np.isfinite(far), found, -1), far

    def _add(self, places: np.ndarray, relaxed: float) -> None:
        found, _ = self.search(self.vectors[places])
        self._relink(places, np.concatenate([found, self.links[places]], axis=1), relaxed)
        # Link back; vectors with too many links are pruned again.
        to = self.links[places]
        from_ = np.repeat(places, DEGREE)[to.ravel() >= 0]
        to = to.ravel()[to.ravel() >= 0]
        order = np.argsort(to, kind="stable")
        to, from_ = to[order], from_[order]
        targets, first, counts = np.unique(to, return_index=True, return_counts=True)
        for a in range(0, len(targets), TOGETHER):
            t, c = targets[a : a + TOGETHER], counts[a : a + TOGETHER]
            extra = np.full((len(t), int(c.max())), -1, np.int64)
            column = np.arange(extra.shape[1])
            inside = column < c[:, None]
            extra[inside] = from_[(first[a : a + TOGETHER, None] + column)[inside]]
            self._relink(t, np.concatenate([self.links[t], extra], axis=1), relaxed)

    def _relink(self, places: np.ndarray, near: np.ndarray, relaxed: float) -> None:
        """Choose the links of ``places`` among the candidates ``near``."""
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[near == places[:, None]] = -1
        away = np.where(near >= 0, 1 - np.einsum("ad,akd->ak", self.vectors[places], self.vectors[near]), np.inf)
        order = np.argsort(away, axis=1, kind="stable")[:, : 2 * BEAM]
        near, away = np.take_along_axis(near, order, 1), np.take_along_axis(away, order, 1)
        vectors = self.vectors[near]
        between = 1 - vectors @ vectors.transpose(0, 2, 1)
        rows = np.arange(len(places))
        kept = np.full((len(places), DEGREE), -1, np.int64)
        left = np.isfinite(away)
        for k in range(DEGREE):
            at = np.argmax(left, axis=1)
            some = left[rows, at]
            if not some.any():
                break
            kept[some, k] = near[rows, at][some]
            left &= relaxed * between[rows, at] > away
            left[rows, at] = False
        self.links[places] = kept


def _directions(unit: np.ndarray) -> np.ndarray:
    """For each unit vector, the place of one that points the same way and stands for all of these."""
    same_way = np.empty(len(unit), np.int64)
    side = unit @ np.random.default_rng(2).standard_normal(unit.shape[1])
    left = np.argsort(side)
    while len(left):
        new = np.r_[True, np.diff(side[left]) > 1e-6]
        head = left[new][np.cumsum(new) - 1]
        equal = np.einsum("nd,nd->n", unit[left], unit[head]) > 1 - 1e-12
        same_way[left[equal]] = head[equal]
        left = left[~equal]
    return same_way


class Shard:
    """A graph with one point for each direction and the ``k`` + 1 smallest keys there: no other
    vector of that direction can be among the ``k`` nearest."""

    def __init__(self, held: pd.DataFrame, k: int):
        exact = _unit(held.v)
        heads, at = np.unique(_directions(exact), return_inverse=True)
        keys = pd.Series(held.ids.to_numpy()).groupby(at).agg(lambda x: sorted(i for ids in x for i in ids)[: k + 1])
        self.k, self.keys, self.exact = k, keys.to_numpy(), exact[heads]
        self.graph = PrunedGraph(self.exact.astype(np.float32))

    def answer(self, sought: pd.DataFrame) -> pd.DataFrame:
        out, k = [], self.k
        for a in range(0, len(sought), TOGETHER):
            part = sought.iloc[a : a + TOGETHER]
            targets = _unit(part.v)
            found, _ = self.graph.search(targets.astype(np.float32), max(QUERY_BEAM, 4 * k))
            for query, target, places in zip(part.ids, targets, found):
                places = places[places >= 0]
                scores = np.round(self.exact[places] @ target, DECIMALS)
                best = np.argsort(-scores, kind="stable")
                # Equal scores at the end of the list may hold smaller keys.
                best = best[scores[best] >= scores[best[min(k, len(best) - 1)]]]
                near = [(-scores[i], j) for i in best for j in self.keys[places[i]] if j != query[0]]
                out += [(query[0], j, -s) for s, j in sorted(near)[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def _unit(vectors: pd.Series) -> np.ndarray:
    """In double precision. Dividing by the largest component first keeps squares from overflowing."""
    exact = np.stack(vectors.to_numpy()).astype(np.float64)
    exact /= np.abs(exact).max(axis=1)[:, None]
    return exact / np.sqrt((exact**2).sum(axis=1))[:, None]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each row of ``queries``, the row with the query's own key left out.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision to 12 decimals, so that vectors of one direction tie. Ties go to the smaller key. Vectors that are null, empty, zero or hold a
    null or non-finite component take no part on either side; vectors are
    only compared with those of the same length. Every shard answers every query; a task holds
    one graph and takes the queries in batches.
    """
    usable = F.col(vector).isNotNull() & (F.size(vector) > 0)
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists(vector, lambda x: x != 0)
    taken = vectors.where(usable).where(finite & some).select(F.col(key).alias("id"), F.col(vector).alias("v"))
    asked = queries.where(usable).where(finite & some).select(F.col(key).alias("id"), F.col(vector).alias("v"))

    copy = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    distinct = taken.withColumn("copy", copy).where(F.col("copy") <= k + 1)
    distinct = distinct.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    shard = F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int")
    points = distinct.select(F.size("v").alias("dims"), shard.alias("shard"), "ids", "v", F.lit(False).alias("asked"))
    probes = asked.select(
        F.size("v").alias("dims"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.array("id").alias("ids"), "v", F.lit(True).alias("asked"),
    )

    def answer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held, graph = None, [], None
        for frame in frames:
            for (shard, dims, asked), part in frame.groupby(["shard", "dims", "asked"]):
                if current != (shard, dims):
                    current, held, graph = (shard, dims), [], None
                if not asked:
                    held.append(part[["ids", "v"]])
                elif held or graph:
                    if graph is None:
                        graph, held = Shard(pd.concat(held, ignore_index=True), k), []
                    yield graph.answer(part)

    kind = vectors.schema[key].dataType.simpleString()
    dealt = points.unionByName(probes).repartition(shards, "shard", "dims").sortWithinPartitions("shard", "dims", "asked")
    found = dealt.mapInPandas(answer, f"query_id {kind}, vec_id {kind}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
