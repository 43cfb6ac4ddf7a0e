"""Exact medians and nearest places against plain Python."""

import math
import random
import statistics

import pytest

from quarry.operators.medians import exact_medians
from quarry.operators import nearest
from quarry.operators.nearest import nearest_places


def test_medians_equal_those_of_sorted_values(spark):
    rng = random.Random(5)
    columns = {
        "odd": [rng.gauss(0, 1e6) for _ in range(501)],
        "even": [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(500)],
        "ties": [rng.choice([0.0, 0.0, 1.0, 2.5]) for _ in range(400)],
        "close": [1 + i * 2**-52 for i in range(300)],
        "halves": [-3.0] * 10 + [7.0] * 10,
        "endless": [math.inf, -math.inf, 4.0, math.nan],
        "top": [math.inf] * 3,
        "one": [-0.25],
        "none": [],
    }
    rows = [tuple(v[i] if i < len(v) else None for v in columns.values()) for i in range(501)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(4)
    got = {r["column_name"]: (r["count"], r["median"]) for r in exact_medians(df, list(columns)).collect()}
    for name, listed in columns.items():
        listed = [v for v in listed if not math.isnan(v)]
        assert got[name] == (len(listed), statistics.median(listed) if listed else None), name
    assert exact_medians(df.limit(0), ["odd"]).collect()[0]["median"] is None


def km(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    part = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(part)))


@pytest.mark.parametrize("block, at_once", [(256, 100_000), (8, 10)])
def test_nearest_places_equal_a_comparison_of_all(spark, monkeypatch, block, at_once):
    monkeypatch.setattr(nearest, "SMALLEST_BLOCK", block)
    monkeypatch.setattr(nearest, "POINTS_AT_ONCE", at_once)
    rng = random.Random(6)
    # a crowded region, the date line, both poles, and one spot with many places
    places = [(rng.uniform(40, 42), rng.uniform(-100, -98)) for _ in range(150)]
    places += [(rng.uniform(-5, 5), side * rng.uniform(179, 180)) for side in (-1, 1) for _ in range(10)]
    places += [(90.0, 0.0), (-89.9, 50.0), *[(10.0, 10.0)] * 8]
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    points += [(0.0, 180.0), (0.0, -180.0), (90.0, 77.0), (-90.0, 0.0), (10.0, 10.0), *places[:30]]
    invalid = [(None, 1.0), (91.0, 1.0), (1.0, 181.0), (math.nan, 1.0)]
    frame = lambda rows, name: spark.createDataFrame(
        [(f"{i:03}", *p) for i, p in enumerate(rows)], f"{name} string, latitude double, longitude double"
    )
    got = {}
    for r in nearest_places(frame(points + invalid, "point"), frame(places + invalid, "place"), "point", "place").collect():
        got[r["point"], r["rank"]] = (r["place"], round(r["distance_km"], 6))
    expected = {}
    for i, point in enumerate(points):
        ranked = sorted((km(point, p), f"{j:03}") for j, p in enumerate(places))
        expected |= {(f"{i:03}", n + 1): (name, round(far, 6)) for n, (far, name) in enumerate(ranked[:3])}
    assert got == expected
    few = nearest_places(frame(points, "point"), frame(places[:2], "place"), "point", "place")
    assert few.count() == 2 * len(points)
    assert nearest_places(frame(points, "point"), frame(invalid, "place"), "point", "place").count() == 0


def test_points_far_from_all_places_move_few_rows(spark, monkeypatch):
    """From far away very many places are about equally near."""
    counts, saved = [], nearest.saved

    def counted(df, label):
        out = saved(df, label)
        counts.append(out.count())
        return out

    monkeypatch.setattr(nearest, "saved", counted)
    spread = "{0} + rand({2}) * {1}"
    frame = lambda lat, lon: spark.range(2000).selectExpr(
        "id", f"{spread.format(*lat, 1)} AS latitude", f"{spread.format(*lon, 2)} AS longitude"
    )
    places = saved(frame((26, 20), (-120, 40)).withColumnRenamed("id", "place"), "made-up-places")
    points = saved(frame((-60, 80), (20, 120)), "made-up-points")
    assert nearest_places(points, places, "id", "place").count() == 3 * 2000
    assert max(counts) <= 4 * 2000
