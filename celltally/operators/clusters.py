"""Places on the globe grouped by closeness, over any number of steps.

The globe lies in a grid of cubes so small that all places in one are near each other. So whole cubes are
linked rather than places, and a crowded spot is a few cubes, however many places it has.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.operators.spatial import EARTH_RADIUS_M

#: A cube's number has 21 bits for each direction, which is enough for this distance or more.
LEAST_METRES = 15.0
_BITS = 21
_MIDDLE = 2 ** (_BITS - 1)
#: Places compared with each other at a time.
PACK = 500


def _chord(metres: float) -> float:
    """A distance along the globe as one through it."""
    return 2 * EARTH_RADIUS_M * math.sin(metres / EARTH_RADIUS_M / 2)


def _side(metres: float) -> float:
    return _chord(metres) / math.sqrt(3) * (1 - 1e-6)


def _point(lat: Column, lon: Column) -> list[Column]:
    north, east = F.radians(lat), F.radians(lon)
    return [F.cos(north) * F.cos(east) * EARTH_RADIUS_M, F.cos(north) * F.sin(east) * EARTH_RADIUS_M, F.sin(north) * EARTH_RADIUS_M]


def _number(steps: list[Column]) -> Column:
    x, y, z = (s + _MIDDLE for s in steps)
    return F.shiftleft(x, 2 * _BITS) + F.shiftleft(y, _BITS) + z


def cube(lat: Column, lon: Column, metres: float) -> Column:
    """Number of the cube that a place lies in."""
    if metres < LEAST_METRES:
        raise ValueError(f"places are grouped from a distance of {LEAST_METRES} m on")
    return _number([F.floor(p / _side(metres)).cast("bigint") for p in _point(lat, lon)])


def _close_cubes(places: DataFrame, metres: float) -> DataFrame:
    """Pairs (a, b) of cubes that hold places at most ``metres`` apart."""
    side, most = _side(metres), _chord(metres) ** 2
    spot = F.struct(*[p.alias(n) for n, p in zip("xyz", _point(F.col("lat"), F.col("lon")))])
    spots = places.select(cube(F.col("lat"), F.col("lon"), metres).alias("cube"), spot.alias("spot"), F.xxhash64("lat", "lon").alias("dealt"))
    packs = spots.groupBy("cube").agg(F.ceil(F.count("*") / PACK).alias("packs")).checkpoint()
    full = spots.join(packs, "cube").groupBy("cube", F.expr("pmod(dealt, packs)").alias("pack")).agg(F.collect_list("spot").alias("spots"))
    full = full.select("cube", "spots").checkpoint()
    # One of each two opposite steps, and only to cubes that the globe's surface passes through.
    steps = [s for s in product(range(-2, 3), repeat=3) if s > (0, 0, 0)]
    at = [F.shiftright("cube", 2 * _BITS), F.shiftright("cube", _BITS) % (2 * _MIDDLE), F.col("cube") % (2 * _MIDDLE)]
    step = F.inline(F.array(*[F.struct(*[F.lit(d).alias(n) for n, d in zip(("dx", "dy", "dz"), s)]) for s in steps]))
    reached = packs.select("cube", *[(a - _MIDDLE).alias(n) for n, a in zip("xyz", at)]).select("cube", "x", "y", "z", step)
    to = [F.col(n) + F.col("d" + n) for n in "xyz"]
    height = F.sqrt(sum(((t + 0.5) * side) ** 2 for t in to))
    reached = reached.where(F.abs(height - EARTH_RADIUS_M) <= side).select(F.col("cube").alias("a"), _number(to).alias("b"))
    pairs = reached.join(packs.select(F.col("cube").alias("b")), "b")
    one, other = (full.select(F.col("cube").alias(n), F.col("spots").alias(f"at_{n}")) for n in "ab")

    def near(p: Column, q: Column) -> Column:
        return sum((p[n] - q[n]) * (p[n] - q[n]) for n in "xyz") <= most

    close = F.exists("at_a", lambda p: F.exists("at_b", lambda q: near(p, q)))
    return pairs.join(one, "a").join(other, "b").where(close).select("a", "b").distinct()


def _joined(links: DataFrame) -> DataFrame:
    """(cube, site) for all cubes of ``links``, the site being the smallest cube that can be reached.

    Each round, every cube takes the smallest site among its neighbours', and then that site's own, so
    that the way to the smallest cube shortens faster and faster.
    """
    both = links.union(links.select("b", "a")).checkpoint()
    sites = both.groupBy(F.col("a").alias("cube")).agg(F.least(F.min("b"), F.first("a")).alias("site")).checkpoint()
    while True:
        around = both.join(sites, both["b"] == sites["cube"]).groupBy("a").agg(F.min("site").alias("least"))
        lower = sites.join(around, F.col("cube") == F.col("a")).select("cube", F.col("site").alias("old"), F.least("site", "least").alias("site"))
        own = sites.select(F.col("cube").alias("site"), F.col("site").alias("further"))
        moved = lower.join(own, "site").select("cube", "old", F.least("site", "further").alias("site")).checkpoint()
        if moved.where("site <> old").isEmpty():
            return sites
        sites = moved.select("cube", "site")


def with_cluster(rows: DataFrame, metres: float, name: str = "cluster") -> DataFrame:
    """``rows`` with the number of their cluster. Rows at most ``metres`` apart, along the globe, share one, and so do
    all that are connected through others. ``rows`` has latitude (-90 to 90) and longitude (-180 to 180), never null."""
    places = rows.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).distinct()
    sites = _joined(_close_cubes(places, metres)).select(F.col("cube").alias("_cube"), "site")
    numbered = rows.withColumn("_own", cube(F.col("latitude"), F.col("longitude"), metres))
    return numbered.join(sites, F.col("_own") == F.col("_cube"), "left").select(
        *[rows[c] for c in rows.columns], F.coalesce("site", "_own").alias(name)
    )
