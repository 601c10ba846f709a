"""Nearest neighbours on the globe, exact at any density.

Places are sorted along a curve that keeps near ones together and cut into blocks of
equal size, so a crowded spot is many small blocks rather than one full cell. The corners of
all blocks are few enough to be sent to every task. From a first neighbour in its own
block, or from the far corner of the best other block, each place knows how far its
neighbour can be at most, and is compared with the blocks that reach that near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
#: Places in a block, and blocks at most: beyond both, blocks grow.
BLOCK_PLACES, MOST_BLOCKS = 2_000, 20_000
#: Room for rounding when distances through the globe (radius 1) are compared: about six millimetres.
SLACK = 1e-9
#: Neighbouring places that are compared together with those around them.
_TOGETHER = 64


def _spread_bits(x: Column) -> Column:
    """The 31 bits of ``x`` with a zero between each two."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x.bitwiseOR(F.shiftleft(x, shift))).bitwiseAND(F.lit(mask))
    return x


def _curve(lat: Column, lon: Column) -> Column:
    """Places with near numbers are near each other."""
    top = 2**31 - 1
    across = F.floor((lon + 180) / 360 * top).cast("bigint")
    up = F.floor((lat + 90) / 180 * top).cast("bigint")
    return F.shiftleft(_spread_bits(up), 1).bitwiseOR(_spread_bits(across))


class _Places:
    """Places of one block as arrays."""

    def __init__(self, lat, lon, owner, number):
        self.lat, self.lon = np.radians(np.asarray(lat, float)), np.radians(np.asarray(lon, float))
        self.owner, self.number = np.asarray(owner, object), np.asarray(number, np.int64)
        flat = np.cos(self.lat)
        self.point = np.stack([flat * np.cos(self.lon), flat * np.sin(self.lon), np.sin(self.lat)], axis=1)

    def reach_along_curve(self) -> np.ndarray:
        """No farther than this (through the globe) is a place with another owner, for places sorted along the curve."""
        reach, owner = np.full(len(self.lat), np.inf), pd.factorize(self.owner)[0]
        steps = [1, 2, 3, 5, *(2**k for k in range(3, 40))]
        for step in (n for n in steps if n < len(owner)):
            gap = np.sqrt(((self.point[step:] - self.point[:-step]) ** 2).sum(axis=1))
            gap[owner[step:] == owner[:-step]] = np.inf
            reach[step:] = np.minimum(reach[step:], gap)
            reach[:-step] = np.minimum(reach[:-step], gap)
        return reach

    def nearest_other(self, others: _Places, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place, the nearest of ``others`` with another owner, metres) for each place that has one within its ``reach``."""
        codes, _ = pd.factorize(np.concatenate([self.owner, others.owner]), sort=True)
        mine, theirs = codes[: len(self.owner)], codes[len(self.owner) :]
        found = [np.empty((3, 0))]
        for a in range(0, len(mine), _TOGETHER):
            point = self.point[a : a + _TOGETHER]
            outside = np.maximum(0, np.maximum(others.point - point.max(axis=0), point.min(axis=0) - others.point))
            near = np.flatnonzero((outside**2).sum(axis=1) <= (reach[a : a + _TOGETHER].max() + SLACK) ** 2)
            if not len(near):
                continue
            gap = sum((point[:, None, k] - others.point[None, near, k]) ** 2 for k in range(3))
            gap[mine[a : a + _TOGETHER, None] == theirs[near]] = np.inf
            least = gap.min(axis=1, keepdims=True)
            # Close calls are settled by the exact distance, then by number and owner.
            i, j = np.nonzero((gap <= least * (1 + 1e-6) + SLACK**2) & np.isfinite(gap))
            j = near[j]
            metres = self._metres(a + i, others, j)
            order = np.lexsort((theirs[j], others.number[j], metres, i))
            first = order[np.r_[True, np.diff(i[order]) > 0]] if len(order) else order
            found.append(np.stack([a + i[first], j[first], metres[first]]))
        place, other, metres = np.concatenate(found, axis=1)
        return place.astype(int), other.astype(int), metres

    def _metres(self, i: np.ndarray, others: _Places, j: np.ndarray) -> np.ndarray:
        """To the micrometre: places that are equally far tie in spite of rounding errors."""
        up = np.sin((others.lat[j] - self.lat[i]) / 2) ** 2
        across = np.sin((others.lon[j] - self.lon[i]) / 2) ** 2
        half = np.sqrt(np.minimum(1, up + np.cos(self.lat[i]) * np.cos(others.lat[j]) * across))
        return np.round(2 * EARTH_RADIUS_M * np.arcsin(half), 6)


_CONTENT = "lat array<double>, lon array<double>, owner array<string>, number array<bigint>"
_CORNERS = "low array<double>, high array<double>, one_owner string, several boolean"


def _blocks(places: DataFrame) -> DataFrame:
    """One row for each block: its places, its corners and whether it has one owner only."""
    total = places.count()
    size = max(BLOCK_PLACES, -(-total // MOST_BLOCKS))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def block(part: pd.DataFrame) -> pd.DataFrame:
            point = _Places(part.lat, part.lon, part.owner, part.number).point
            row = [part[c].tolist() for c in ("lat", "lon", "owner", "number")]
            row += [point.min(axis=0).tolist(), point.max(axis=0).tolist(), part.owner.iloc[0], part.owner.nunique() > 1]
            return pd.DataFrame([row], columns=["lat", "lon", "owner", "number", "low", "high", "one_owner", "several"])

        rest = None
        for frame in frames:
            rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            while len(rest) >= size:
                yield block(rest.iloc[:size])
                rest = rest.iloc[size:]
        if rest is not None and len(rest):
            yield block(rest)

    tasks = max(1, -(-total // (4 * size)))
    dealt = places.withColumn("curve", _curve(F.col("lat"), F.col("lon"))).repartitionByRange(tasks, "curve").sortWithinPartitions("curve")
    cut_up = dealt.drop("curve").mapInPandas(cut, f"{_CONTENT}, {_CORNERS}")
    return cut_up.withColumn("block", F.monotonically_increasing_id()).checkpoint()


def nearest_of_other_owner(places: DataFrame) -> DataFrame:
    """For every place, the nearest one with another owner, however far.

    ``places`` has distinct (owner, lat, lon) with a ``number``, none of them null, lat from -90 to 90 and lon from -180
    to 180. Returns owner, lat, lon and ``rival`` (metres, number, owner). Equal
    distances go to the lower number, then to the first owner by code point. Places without any rival are left out.
    """
    blocks = _blocks(places)
    corners = blocks.select("block", "low", "high", "one_owner", "several").toPandas()
    if corners.empty:
        return places.select("owner", "lat", "lon", F.lit(None).cast("struct<metres:double,number:bigint,owner:string>").alias("rival"))
    first_owner, owners = pd.factorize(corners.one_owner)
    shared = blocks.sparkSession.sparkContext.broadcast((
        corners.block.to_numpy(), np.stack(corners.low), np.stack(corners.high), first_owner, corners.several.to_numpy(),
        {owner: i for i, owner in enumerate(owners)},
    ))

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, low, high, first_owner, several, known = shared.value
        for frame in frames:
            for row in frame.itertuples():
                mine = _Places(row.lat, row.lon, row.owner, row.number)
                at_most = np.full(len(mine.lat), np.inf)
                place, _, metres = mine.nearest_other(mine, mine.reach_along_curve())
                at_most[place] = 2 * np.sin(metres / EARTH_RADIUS_M / 2)
                far = np.sqrt((np.maximum(np.abs(high - row.low), np.abs(row.high - low)) ** 2).sum(axis=1))
                owner, owners = pd.factorize(mine.owner)
                has_rival = np.stack([several | (first_owner != known.get(o, -1)) for o in owners])
                for i, rivals in enumerate(has_rival):
                    if rivals.any():
                        at_most[owner == i] = np.minimum(at_most[owner == i], far[rivals].min())
                between = np.maximum(0, np.maximum(low - row.high, row.low - high))
                reach = at_most[np.isfinite(at_most)].max(initial=-1) + SLACK
                for b in np.flatnonzero(np.sqrt((between**2).sum(axis=1)) <= reach):
                    gap = np.maximum(0, np.maximum(low[b] - mine.point, mine.point - high[b]))
                    asks = (np.sqrt((gap**2).sum(axis=1)) <= at_most + SLACK) & has_rival[owner, b]
                    if asks.any():
                        content = [np.asarray(x)[asks].tolist() for x in (row.lat, row.lon, row.owner, row.number, at_most)]
                        yield pd.DataFrame([[ids[b], *content]], columns=["block", "my_lat", "my_lon", "my_owner", "my_number", "my_reach"])

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                mine = _Places(row.my_lat, row.my_lon, row.my_owner, row.my_number)
                theirs = _Places(row.lat, row.lon, row.owner, row.number)
                place, other, metres = mine.nearest_other(theirs, np.asarray(row.my_reach, float))
                yield pd.DataFrame({
                    "owner": mine.owner[place], "lat": np.asarray(row.my_lat)[place], "lon": np.asarray(row.my_lon)[place],
                    "metres": metres, "number": theirs.number[other], "rival_owner": theirs.owner[other],
                })

    asked = blocks.select("lat", "lon", "owner", "number", "low", "high").mapInPandas(
        ask, "block bigint, my_lat array<double>, my_lon array<double>, my_owner array<string>, my_number array<bigint>, my_reach array<double>",
    )
    met = asked.join(blocks.select("block", "lat", "lon", "owner", "number"), "block")
    near = met.mapInPandas(compare, "owner string, lat double, lon double, metres double, number bigint, rival_owner string")
    rival = F.struct("metres", "number", F.col("rival_owner").alias("owner"))
    return near.groupBy("owner", "lat", "lon").agg(F.min(rival).alias("rival"))
