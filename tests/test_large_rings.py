"""Rings with very many points, and the map layer's rings."""

import math
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from pyrolink.functions import rings, shapes
from pyrolink.plans import perimeters


def ring(x, y, r, n):
    """A closed ring of ``n`` corners that waves around a circle."""
    turn = np.linspace(0, 2 * math.pi, n + 1)
    wave = r * (1 + 0.01 * np.sin(50 * turn))
    xs, ys = x + wave * np.cos(turn), y + wave * np.sin(turn)
    xs[-1], ys[-1] = xs[0], ys[0]
    return xs, ys, [n + 1]


def test_rings_of_100000_points_take_bounded_memory():
    a, b, far = ring(0, 0, 10_000, 100_000), ring(15_000, 0, 10_000, 100_000), ring(14_500, 14_500, 10_000, 100_000)
    tracemalloc.start()
    assert shapes.polygons_overlap(*a, *b)
    assert not shapes.polygons_overlap(*a, *far)
    assert shapes._ring_simple(np.column_stack(a[:2]))
    assert tracemalloc.get_traced_memory()[1] < 300e6
    tracemalloc.stop()


def test_blocks_hold_every_meeting_pair():
    rng = np.random.default_rng(3)
    start = rng.uniform(0, 100, (900, 2))
    edges = np.hstack([start, start + rng.normal(0, 3, (900, 2))])
    wanted = shapes._touch_matrix(edges[:500], edges[500:])
    found = np.zeros_like(wanted)
    for i, j in shapes._near(edges[:500], edges[500:]):
        found[np.ix_(i, j)] |= shapes._touch_matrix(edges[:500][i], edges[500:][j])
    low, high = np.minimum(edges[:, :2], edges[:, 2:]), np.maximum(edges[:, :2], edges[:, 2:])
    boxes = ((low[:500, None] <= high[None, 500:]) & (high[:500, None] >= low[None, 500:])).all(axis=2)
    assert (found & boxes == wanted & boxes).all() and (wanted & boxes).any()


def distance_to_ring(p, points):
    best = math.inf
    for (ax, ay), (bx, by) in zip(points[:-1], points[1:]):
        length = (bx - ax) ** 2 + (by - ay) ** 2
        t = min(max(((p[0] - ax) * (bx - ax) + (p[1] - ay) * (by - ay)) / length, 0), 1) if length else 0
        best = min(best, math.dist(p, (ax + t * (bx - ax), ay + t * (by - ay))))
    return best


def test_map_layer_keeps_its_laws(spark, sf0001):
    layer = perimeters.perimeter_map_layer(spark, sf0001).collect()
    members = perimeters.assoc_perimeter_components(spark, sf0001).collect()
    table = {r.perim_id: r for r in spark.read.parquet(f"{sf0001}/perimeters.parquet").collect()}
    assert len(layer) == len({r.fire_id for r in members}) == len({r.fire_id for r in layer})
    end = lambda i: max(table[i].date_end or table[i].date_start, table[i].date_start)
    for r in layer:
        own = [m.perim_id for m in members if m.fire_id == r.fire_id]
        assert r.perim_id == max(own, key=lambda i: (end(i), table[i].gis_acres, -i))
        assert (r.gis_acres, r.end_date) == (table[r.perim_id].gis_acres, end(r.perim_id))
        given = [[(p.x, p.y) for p in ring] for ring in table[r.perim_id].rings]
        given = [g if g[0] == g[-1] else [*g, g[0]] for g in given if len(set(g)) > 2]
        assert len(given) == len(r.rings)
        for before, after in zip(given, ([(p.x, p.y) for p in ring] for ring in r.rings)):
            rest = iter(before)
            assert all(p in rest for p in after) and after[0] == after[-1] and len(after) > 3
            assert max(distance_to_ring(p, after) for p in before) <= 0.001 + 1e-12


def test_an_area_works_its_rings_out_once(spark):
    """Rings that are computed, such as projected ones, are named once in the expression."""
    assert str(rings.nested_polygon_area(F.col("outline"))).count("outline") == 1
    ring = [(0.0, 0.0), (4.0, 0.0), (4.0, 3.0), (0.0, 3.0), (0.0, 0.0)]
    hole = [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0), (1.0, 1.0)]
    df = spark.createDataFrame([([ring, hole],), ([],)], "outline array<array<struct<x: double, y: double>>>")
    assert [r[0] for r in df.select(rings.nested_polygon_area(F.col("outline"))).collect()] == [11.0, 0.0]
