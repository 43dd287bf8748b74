"""Nearest sites against distances between all homes and sites."""

import math

import numpy as np
import pytest

from tablewright.operators import neighbours
from tablewright.plans import property as prop
from tests.oracle import assert_matches_sql

SCHEMA = "id long, latitude double, longitude double, price double"


def haversine(a, b):
    la, lo, lb, mo = map(math.radians, (*a, *b))
    return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - mo) / 2) ** 2)))


def check(spark, homes, sites, k):
    found = neighbours.nearest_sites(spark.createDataFrame(homes, SCHEMA), spark.createDataFrame(sites, SCHEMA), "id", "price", k)
    got = {}
    for r in found.collect():
        got.setdefault(r.id, []).append((r["rank"], r.site, r.distance_km, r.site_value))
    for key, lat, lon, _ in homes:
        ranked = sorted((round(haversine((lat, lon), s[1:3]), 7), s[0], s[3]) for s in sites if s[0] != key)[:k]
        mine = sorted(got.get(key, []))
        assert [x[0] for x in mine] == list(range(1, len(ranked) + 1))
        assert [(x[1], x[3]) for x in mine] == [(x[1], x[2]) for x in ranked], key
        assert np.allclose([x[2] for x in mine], [x[0] for x in ranked], atol=1e-6)


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_SITES", 16)
    monkeypatch.setattr(neighbours, "TASK_POINTS", 40)
    monkeypatch.setattr(neighbours, "BLOCK", 64)


def test_all_over_the_globe(spark, small_tiles):
    rng = np.random.default_rng(1)
    places = [(float(a), float(b)) for a, b in zip(np.degrees(np.arcsin(rng.uniform(-1, 1, 500))), rng.uniform(-180, 180, 500))]
    places += [(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0), (-0.0, 0.0)]
    rows = [(i, a, b, float(i)) for i, (a, b) in enumerate(places)]
    check(spark, rows, [r for r in rows if r[0] % 3], 5)


def test_crowded_city_beside_empty_land(spark, small_tiles):
    rng = np.random.default_rng(2)
    city = [(i, float(a), float(b), 1.0) for i, (a, b) in enumerate(rng.normal((34, -118), 0.01, (400, 2)).round(3))]
    farms = [(1000 + i, float(a), float(b), 2.0) for i, (a, b) in enumerate(rng.uniform((30, -125), (40, -110), (150, 2)).round(2))]
    tower = [(2000 + i, 34.5, -118.5, None) for i in range(130)]
    check(spark, city + farms + tower, city + farms[:5] + tower[:90], 5)


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_sites(spark, n):
    rows = [(i, 10.0, float(i), 1.0) for i in range(4)]
    check(spark, rows, rows[:n], 5)


def test_comparable_homes_match_all_pairs(spark, root):
    assert_matches_sql(prop.comparable_homes(spark, root), prop.COMPARABLE_HOMES_SQL, root, rel_tol=1e-6)


def test_comparable_homes_of_odd_rows(spark, odd_root):
    assert_matches_sql(prop.comparable_homes(spark, odd_root), prop.COMPARABLE_HOMES_SQL, odd_root, rel_tol=1e-6)
