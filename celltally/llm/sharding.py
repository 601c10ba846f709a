"""Shards of exactly equal row counts, shuffled uniformly or in the order of a written table."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shuffle_into_shards(
    rows: DataFrame, shards: int = 8, seed: int = 17, rows_per_part: int = 5_000_000, least_parts: int = 64
) -> DataFrame:
    """``rows`` with a ``shard`` (0 to ``shards`` - 1) and a ``slot`` in it,
    counted from 0 without gaps. Every arrangement of the rows is equally likely
    and shard sizes differ by one row at most.

    The rows are dealt into parts by a hash. Their counts alone go to the driver,
    which draws how many rows each part gives to each section of each shard: a
    matrix of multivariate hypergeometric draws whose row and column sums are
    exact. Each part then permutes its rows and deals them out by that matrix,
    and each section permutes what it got. No step holds more than one part
    or one section, whatever a single text or source weighs.

    Rows that are equal in all columns are interchangeable. Nulls are values.
    Columns named ``shard`` or ``slot`` are replaced. An empty table gives an
    empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    return _shuffle(rows.drop("shard", "slot"), F.lit(0), 1, shards, seed, rows_per_part, least_parts)


def deal_in_order(written: DataFrame, shards: int = 8, seed: int = 17, stretches: int = 64) -> DataFrame:
    """``written`` with a ``shard`` (0 to ``shards`` - 1) and a ``slot`` in it,
    counted from 0 without gaps, roughly in the order of the table.

    ``written`` is read from Parquet files as Spark wrote them: its order is file after
    file and row after row. It is cut into ``stretches`` of equal row counts, and
    each is shuffled into the shards as ``shuffle_into_shards`` does, after the rows of the one
    before. So a prefix of any shard is a random part of the same part of the table, to
    within a stretch, and within a stretch every arrangement is equally likely.
    Shard sizes differ by one row at most. Only row counts go to the driver.
    Columns named ``shard`` or ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    columns = [F.col(f"`{c}`") for c in written.columns if c not in ("shard", "slot")]
    place = written.metadataColumn("_metadata")
    rows = written.select(*columns, place["file_name"].alias("_file"), place["row_index"].alias("_row"))
    counts = {r["_file"]: r["count"] for r in rows.groupBy("_file").count().toLocalIterator()}
    # File names start with the number of the partition, which has five digits or more.
    files = sorted(counts, key=lambda name: (len(name), name))
    before = np.cumsum([0, *(counts[f] for f in files)]).tolist()
    starts = written.sparkSession.createDataFrame(list(zip(files, before)), "_file string, _before bigint")
    # Each stretch but the last gives every shard the same number of rows.
    length = shards * max(1, math.ceil(before[-1] / (shards * stretches)))
    stretch = F.floor((F.col("_before") + F.col("_row")) / length).cast("int")
    placed = rows.join(F.broadcast(starts), "_file").select(*columns, stretch.alias("_stretch"))
    return _shuffle(placed, F.col("_stretch"), stretches, shards, seed, 5_000_000, shards, length).drop("_stretch")


def _shuffle(
    rows: DataFrame, stretch: Column, stretches: int, shards: int, seed: int, rows_per_part: int, least_parts: int, length: int = 0
) -> DataFrame:
    """Each stretch of ``length`` rows shuffled into the shards by itself, one after another."""
    columns = [F.col(f"`{c}`") for c in rows.columns]
    key = F.xxhash64(F.lit(seed), *columns)
    parts = max(least_parts, math.ceil((length or rows.count()) / rows_per_part))
    part = (stretch * parts + F.pmod(key, F.lit(parts))).cast("int")
    counts = np.zeros(stretches * parts, dtype=np.int64)
    for found in rows.select(part.alias("part")).groupBy("part").count().toLocalIterator():
        counts[found["part"]] = found["count"]

    per_shard = math.ceil(parts / shards)
    sections = shards * per_shard
    bounds, offsets = [], []
    for i, own in enumerate(counts.reshape(stretches, parts)):
        sizes = _section_sizes(int(own.sum()), shards, sections)
        dealt = _communication_matrix(own, sizes, seed + i)
        bounds += [(i * parts + p, i * sections, np.cumsum(row).tolist()) for p, row in enumerate(dealt)]
        before = np.concatenate([np.cumsum(np.r_[0, s[:-1]]) for s in sizes.reshape(shards, per_shard)])
        offsets += [(i * sections + s, i * (length // shards) + n) for s, n in enumerate(before.tolist())]
    spark = rows.sparkSession
    bounds = spark.createDataFrame(bounds, "_part int, _first int, _bounds array<bigint>")
    offsets = spark.createDataFrame(offsets, "_section int, _before bigint")

    first = Window.partitionBy("_part").orderBy("_key")
    second = Window.partitionBy("_section").orderBy("_again")
    return (
        rows.select(*columns, part.alias("_part"), F.xxhash64(key, F.lit("deal")).alias("_key"))
        .withColumn("_rank", F.row_number().over(first))
        .join(F.broadcast(bounds), "_part")
        .withColumn("_section", F.col("_first") + F.size(F.filter("_bounds", lambda b: b < F.col("_rank"))))
        .drop("_bounds", "_first", "_part", "_rank")
        .withColumn("_again", F.xxhash64("_key", F.lit("settle")))
        .withColumn("_place", F.row_number().over(second))
        .join(F.broadcast(offsets), "_section")
        .select(
            *columns,
            F.floor(F.col("_section") % sections / per_shard).cast("int").alias("shard"),
            (F.col("_before") + F.col("_place") - 1).alias("slot"),
        )
    )


def _section_sizes(total: int, shards: int, sections: int) -> np.ndarray:
    """Rows of each section: shards first share the rows evenly, then the
    sections of each shard do."""

    def even(n: int, k: int) -> np.ndarray:
        return n // k + (np.arange(k) < n % k)

    return np.concatenate([even(int(n), sections // shards) for n in even(total, shards)])


def _communication_matrix(counts: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """Rows that each part sends to each section. Part after part draws
    without replacement from the places that are left."""
    draw = np.random.default_rng(seed)
    left = sizes.astype(np.int64).copy()
    out = np.zeros((len(counts), len(sizes)), dtype=np.int64)
    for i, n in enumerate(counts):
        rest = int(left.sum())
        for j, places in enumerate(left):
            if not n:
                break
            rest -= int(places)
            take = _hypergeometric(draw, int(places), rest, int(n))
            out[i, j] = take
            n -= take
        left -= out[i]
    return out


def _hypergeometric(draw: np.random.Generator, good: int, bad: int, n: int) -> int:
    """Good ones among ``n`` drawn from ``good`` + ``bad``."""
    if not good or not n:
        return 0
    if good + bad < 10**9:
        return int(draw.hypergeometric(good, bad, n))
    # Numpy's sampler ends there: invert the distribution function, built from
    # the ratios of neighbouring probabilities around the mean.
    mean = n * (good / (good + bad))
    reach = 12 * math.sqrt(mean) + 12
    k = np.arange(int(max(0, n - bad, mean - reach)), int(min(n, good, mean + reach)) + 1, dtype=np.float64)
    steps = np.log((good - k) * (n - k)) - np.log((k + 1) * (bad - n + k + 1)) if len(k) > 1 else np.zeros(1)
    logs = np.r_[0.0, np.cumsum(steps[:-1])]
    chance = np.cumsum(np.exp(logs - logs.max()))
    return int(k[np.searchsorted(chance, draw.random() * chance[-1])])
