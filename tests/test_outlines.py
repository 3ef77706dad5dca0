"""Outlines of mixed shapes, their areas and centroids, on shapes made up for the test."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pyrolink.functions import rings
from pyrolink.operators import geometry

SCHEMA = "g string, kind string, x double, y double, r double, xs array<double>, ys array<double>, sizes array<int>"


def disc(g, x, y, r):
    return g, "disc", float(x), float(y), float(r), [], [], []


def rectangles(g, *boxes):
    """One polygon whose rings are rectangles; later ones inside the first are holes."""
    xs = [float(v) for a, b, c, d in boxes for v in (a, c, c, a, a)]
    ys = [float(v) for a, b, c, d in boxes for v in (b, b, d, d, b)]
    return g, "poly", None, None, 0.0, xs, ys, [5] * len(boxes)


def areas(spark, rows):
    found = geometry.outline_area_by_group(spark.createDataFrame(rows, SCHEMA), "g").collect()
    assert len({r.g for r in found}) == len(found)
    return {r.g: r.area_m2 for r in found}


def test_rectangles_count_once(spark):
    rng = np.random.default_rng(4)
    rows, wanted = [], {}
    for g in range(12):
        grid = np.zeros((100, 100), bool)
        for _ in range(rng.integers(1, 12)):
            a, b = rng.integers(0, 80, 2)
            c, d = a + rng.integers(1, 20), b + rng.integers(1, 20)
            rows.append(rectangles(str(g), (a * 100, b * 100, c * 100, d * 100)))
            grid[a:c, b:d] = True
        wanted[str(g)] = grid.sum() * 1e4
    assert areas(spark, rows + rows[:5]) == pytest.approx(wanted, rel=1e-12)


def test_holes_touching_and_mixed_shapes(spark):
    ring = ((0, 0, 10_000, 10_000), (3000, 3000, 7000, 7000))
    found = areas(spark, [
        rectangles("hole", *ring),
        rectangles("part of the hole", *ring), rectangles("part of the hole", (3000, 3000, 7000, 5000)),
        rectangles("disc in the hole", *ring), disc("disc in the hole", 5000, 5000, 1000),
        rectangles("disc on the border", (0, 0, 10_000, 10_000)), disc("disc on the border", 10_000, 5000, 1000),
        rectangles("covered disc", (0, 0, 10_000, 10_000)), disc("covered disc", 5000, 5000, 1000),
        rectangles("neighbours", (0, 0, 1000, 1000)), rectangles("neighbours", (1000, 0, 2000, 500)),
        disc("disc", 0, 0, 500), disc("disc", 0, 0, 500),
    ])
    circle = math.pi * 1e6
    wanted = {
        "hole": 84e6, "part of the hole": 92e6, "disc in the hole": 84e6 + circle, "disc on the border": 100e6 + circle / 2,
        "covered disc": 100e6, "neighbours": 1.5e6, "disc": math.pi * 25e4,
    }
    assert found == pytest.approx(wanted, rel=2e-4)


def test_centroids(spark):
    shape = lambda *boxes: [[(float(x), float(y)) for x, y in ((a, b), (c, b), (c, d), (a, d), (a, b))] for a, b, c, d in boxes]
    far = 2_000_000
    rows = [
        ("plain", shape((far, far, far + 4, far + 2))),
        ("hole", shape((0, 0, 4, 4), (2, 0, 4, 4))),
        ("many points on one side", [[(0.0, 0.0), (1.0, 0.0), (1.1, 0.0), (1.2, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]]),
        ("flat", [[(0.0, 0.0), (2.0, 0.0), (4.0, 0.0), (0.0, 0.0)]]),
        ("none", []),
    ]
    df = spark.createDataFrame(rows, "name string, rings array<array<struct<x:double,y:double>>>")
    found = {r.name: (r.c.x, r.c.y) for r in df.select("name", rings.centroid(F.col("rings")).alias("c")).collect()}
    assert found["plain"] == pytest.approx((far + 2, far + 1))
    assert found["hole"] == pytest.approx((1, 2))
    assert found["many points on one side"] == pytest.approx((2, 2))
    assert found["flat"] == pytest.approx((2, 0))
    assert found["none"] == (None, None)
