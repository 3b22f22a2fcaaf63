"""Nearest places on the globe against a comparison of all pairs."""

import math
import random

from pyspark.sql import functions as F

from quarry.operators.nearest import coordinates, nearest_of_each_kind


def _km(a, b):
    (lat1, lon1), (lat2, lon2) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(3)

    def spot():
        return round(rng.uniform(-90, 90), 3), round(rng.uniform(-180, 180), 3)

    town = [(10 + rng.random() / 50, 20 + rng.random() / 50) for _ in range(40)]
    points = [spot() for _ in range(60)] + town[:20] + [(0.0, 179.999), (90.0, 0.0), (-90.0, 50.0), (0.0, 0.0), (0.0, 0.0)]
    places = [(*spot(), rng.choice("ab"), i) for i in range(50)] + [(*t, "a", 100 + i) for i, t in enumerate(town)]
    places += [(0.0, -179.999, "c", 7), (0.0, -179.999, "c", 5), (89.9, 180.0, "c", 9)]
    found = nearest_of_each_kind(spark.createDataFrame(points, "lat double, lon double"), spark.createDataFrame(places, "lat double, lon double, kind string, id int"))
    got = {(r.lat, r.lon, r.kind): (r.id, r.distance_km) for r in found.collect()}
    assert len(got) == found.count() == 3 * len(set(points))
    for (lat, lon, kind), (place, km) in got.items():
        best = min((_km((lat, lon), p[:2]), p[3]) for p in places if p[2] == kind)
        assert math.isclose(km, best[0], abs_tol=1e-6) and (place == best[1] or kind != "c")


def test_unreadable_locations_are_null(spark):
    texts = [" 1.5 , -2", "1.5", "1,2,3", "91,0", "0,181", "1d,2", "NaN,1", "", None, "-90,180"]
    rows = spark.createDataFrame([(t,) for t in texts], "location string").select(coordinates(F.col("location")).alias("p")).collect()
    assert [tuple(r.p) if r.p else None for r in rows] == [(1.5, -2.0)] + [None] * 8 + [(-90.0, 180.0)]
