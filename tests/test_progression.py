from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyrolink.functions.geo import ACRE_M2
from pyrolink.operators.geometry import flat_rings, outline_area_by_group
from pyrolink.plans.perimeters import perimeter_progression, progression


def square(x0, y0, x1, y1):
    return [(float(x), float(y)) for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))]


def test_rectangles(spark):
    """A hole that burns later, repeated and smaller perimeters, and a cell filled at last."""
    rows = [
        (1, 1, [square(0, 0, 5000, 5000), square(1000, 1000, 2000, 2000)]),
        (1, 1, [square(0, 0, 5000, 5000), square(1000, 1000, 2000, 2000)]),
        (1, 3, [square(1500, 1500, 3000, 3000)]),
        (1, 4, [square(100, 100, 200, 200)]),
        (1, 6, [square(0, 0, 6000, 5000)]),
        (2, 3, [square(-10, -10, 10, 10)]),
    ]
    fires = spark.createDataFrame(
        [(f, "s", date(2023, 5, d), r) for f, d, r in rows],
        "fire_id long, source string, end_date date, rings array<array<struct<x: double, y: double>>>",
    )
    got = {(r.fire_id, r.day.day): (r.n_perimeters, r.area_m2, r.new_acres) for r in progression(fires).collect()}
    want = {(1, 1): (2, 24e6, 24e6), (1, 3): (3, 24.25e6, 0.25e6), (1, 4): (4, 24.25e6, 0), (1, 6): (5, 30e6, 5.75e6), (2, 3): (1, 400, 400)}
    assert got.keys() == want.keys()
    for key, (n, area, new) in want.items():
        assert got[key] == (n, pytest.approx(area, abs=1e-3), pytest.approx(new / ACRE_M2, abs=0.006)), key


def test_last_footprint_is_the_union_of_all_perimeters(spark, sf0001):
    from pyrolink.functions import rings as R
    from pyrolink.plans.common import Inputs
    from pyrolink.plans.perimeters import perimeter_fires

    steps = perimeter_progression(spark, sf0001)
    last = {r.fire_id: r.area for r in steps.groupBy("fire_id").agg(F.max_by("area_m2", "day").alias("area")).collect()}
    fires, _ = perimeter_fires(Inputs(spark, sf0001))
    xs, ys, sizes = flat_rings(R.project_rings(F.col("rings")))
    none = F.lit(None).cast("double")
    whole = outline_area_by_group(fires.select(
        "fire_id", F.lit("poly").alias("kind"), none.alias("x"), none.alias("y"), none.alias("r"),
        xs.alias("xs"), ys.alias("ys"), sizes.alias("sizes"),
    ), "fire_id")
    areas = {r.fire_id: r.area_m2 for r in whole.collect()}
    assert last.keys() == areas.keys() and len(last) > 5
    assert all(last[k] == pytest.approx(areas[k], rel=1e-9) for k in last)
