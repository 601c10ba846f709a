"""Nearest rival sites against trying all pairs, on positions made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from celltally.operators import clusters, spatial
from celltally.plans.reports import nearest_rival_station, physical_sites

SCHEMA = "empresa_estacao string, numero_estacao bigint, latitude double, longitude double, owner string, lat string"


def metres(a, b):
    (p, x), (q, y) = ((math.radians(v) for v in s) for s in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, h)))


def by_all_pairs(sites):
    expected = {}
    for s in sites:
        rivals = [(round(metres(s[2:], r[2:]), 6), r[1], r[0]) for r in sites if r[0] != s[0]]
        expected[s] = min(rivals, default=None)
    return expected


def found(spark, rows):
    data = [(*r, "clash", "clash") for r in rows]
    result = {}
    for r in nearest_rival_station(spark.createDataFrame(data, SCHEMA).repartition(3)).collect():
        assert tuple(r[:4]) not in result
        result[tuple(r[:4])] = None if r.distancia_m is None else (round(r.distancia_m, 6), r.rival_estacao, r.rival_prestadora)
    return result


@pytest.mark.parametrize("block", [3, 40, 2_000])
def test_nearest_rivals_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spatial, "BLOCK_PLACES", block)
    draw = random.Random(block)
    sites = set()
    for i in range(500):
        owner = draw.choice("AAAAAB") if i % 3 else draw.choice("ABCD")
        place = {
            0: (-23.55 + draw.randint(0, 40) * 1e-4, -46.63 + draw.randint(0, 40) * 1e-4),  # a third in one crowded spot
            1: (draw.uniform(-90, 90), draw.uniform(-180, 180)),
            2: (draw.choice([-16.5, 0.0, 90.0, -90.0]), draw.choice([-180.0, 180.0, 179.9999, -179.9999, 0.0])),
        }[i % 3]
        sites.add((owner, draw.randint(1, 99), *place))
    assert found(spark, list(sites)) == by_all_pairs(sites)


def test_ties_go_to_the_lower_number_then_the_first_owner(spark):
    sites = [("A", 9, 0.0, 0.0), ("C", 5, 0.0, 1.0), ("B", 5, 0.0, -1.0), ("D", 4, 0.0, 1.5), ("B", 7, 0.0, 1.0)]
    assert found(spark, sites)[sites[0]][1:] == (5, "B")


def test_spelling_repeats_and_faulty_rows_change_nothing(spark):
    sites = [("TIM", 1, -10.0, -50.0), ("VIVO", 2, -10.0, -50.0), ("VIVO", 3, -11.0, -50.0)]
    noise = [(" tim ", 1, -10.0, -50.0), ("Vivo", 2, -10.0, -50.0), (None, 4, -10.0, -50.0), ("X", None, -10.0, -50.0),
             ("X", 5, None, -50.0), ("X", 5, math.nan, -50.0), ("X", 5, -10.0, math.nan), ("X", 5, 90.1, 0.0), ("X", 5, 0.0, -180.1)]
    assert found(spark, sites + noise) == by_all_pairs(sites)
    assert found(spark, sites)[sites[0]] == (0.0, 2, "VIVO")


def test_without_rivals_there_is_none(spark):
    assert found(spark, [("A", 1, 1.0, 1.0), ("a", 2, 2.0, 2.0)]) == {("A", 1, 1.0, 1.0): None, ("A", 2, 2.0, 2.0): None}
    assert nearest_rival_station(spark.createDataFrame([], SCHEMA)).collect() == []


def sites_by_all_pairs(rows):
    left, sites = set(rows), set()
    while left:
        site, todo = set(), [left.pop()]
        while todo:
            row = todo.pop()
            site.add(row)
            near = {r for r in left if metres(row[2:], r[2:]) <= 50}
            left -= near
            todo += near
        sites.add((*min(r[2:] for r in site), len({r[1] for r in site} - {None}), len({r[0].strip().upper() for r in site if r[0]})))
    return sites


@pytest.mark.parametrize("pack", [3, 500])
def test_sites_match_all_pairs(spark, monkeypatch, pack):
    monkeypatch.setattr(clusters, "PACK", pack)
    draw = random.Random(pack)
    step = 1 / 111_195  # about a metre
    rows = [("A", i, -23.5 + i * 45 * step, -46.6) for i in range(40)]  # a row of masts, each near the next
    for i in range(600):
        place = draw.choice([
            (-10 + draw.uniform(0, 30) * step, -50 + draw.uniform(0, 30) * step),  # one crowded spot
            (-12 + draw.uniform(0, 1500) * step, -50 + draw.uniform(0, 1500) * step),
            (draw.uniform(0, 900) * step, draw.choice([180.0, -180.0, 180 - 20 * step])),
            (draw.choice([90.0, 90 - 20 * step, -90.0]), draw.uniform(-180, 180)),
        ])
        rows.append((draw.choice(["A", " a", "B", None]), draw.choice([None, *range(50)]), *place))
    noise = [("C", 1, None, 0.0), ("C", 1, 0.0, math.nan), ("C", 1, 91.0, 0.0)]
    data = [(7, *r) for r in rows + rows[:50] + noise] + [(6, "C", 1, 5.0, 5.0)]
    frame = spark.createDataFrame(data, "entrega bigint, empresa_estacao string, numero_estacao bigint, latitude double, longitude double")
    found = [tuple(r) for r in physical_sites(frame.repartition(3)).collect()]
    assert len(found) == len(set(found)) and set(found) == sites_by_all_pairs(rows)
    assert physical_sites(frame.limit(0)).collect() == []


def test_places_within_reach_give_the_same_neighbours():
    steps = np.arange(1500)
    places = spatial._Places(-10 + steps * 1e-3, -50 + np.sin(steps), np.array(["a", "b", "c"], object)[steps // 7 % 3], steps)
    reach = places.reach_along_curve()
    everywhere = places.nearest_other(places, np.full(len(reach), np.inf))
    assert all(np.array_equal(x, y) for x, y in zip(places.nearest_other(places, reach), everywhere))
    assert len(everywhere[0]) == len(steps) and np.isfinite(reach).all()
