import math

import numpy as np

from pyrolink.functions import shapes


def lens_area(r1, r2, d):
    if d >= r1 + r2:
        return 0.0
    if d <= abs(r1 - r2):
        return math.pi * min(r1, r2) ** 2
    a = r1 * r1 * math.acos((d * d + r1 * r1 - r2 * r2) / (2 * d * r1))
    b = r2 * r2 * math.acos((d * d + r2 * r2 - r1 * r1) / (2 * d * r2))
    c = 0.5 * math.sqrt((-d + r1 + r2) * (d + r1 - r2) * (d - r1 + r2) * (d + r1 + r2))
    return a + b - c


def union_of(discs):
    area = mx = my = 0.0
    for i, (x, y, r) in enumerate(discs):
        nb = [(a - x, b - y, q) for j, (a, b, q) in enumerate(discs) if j != i]
        dx, dy, rn = zip(*nb) if nb else ((), (), ())
        a, b, c = shapes.disc_union_moments(x, y, r, dx, dy, rn)
        area, mx, my = area + a, mx + b, my + c
    return area, mx / area, my / area


def test_two_disc_union_matches_lens():
    for d in (0.0001, 100.0, 300.0, 600.0, 717.0, 800.0):
        r = 358.9
        area, cx, cy = union_of([(1000.0, 2000.0, r), (1000.0 + d, 2000.0, r)])
        want = 2 * math.pi * r * r - lens_area(r, r, d)
        assert abs(area - want) < 1e-6 * want
        assert abs(cx - (1000.0 + d / 2)) < 1e-6 and abs(cy - 2000.0) < 1e-6


def test_nested_and_unequal_discs():
    area, cx, cy = union_of([(0.0, 0.0, 500.0), (100.0, 0.0, 200.0)])
    assert abs(area - math.pi * 500 ** 2) < 1e-6
    area, _, _ = union_of([(0.0, 0.0, 300.0), (400.0, 0.0, 200.0)])
    want = math.pi * (300 ** 2 + 200 ** 2) - lens_area(300, 200, 400)
    assert abs(area - want) < 1e-6 * want


def test_union_against_grid_estimate():
    rng = np.random.default_rng(7)
    discs = [(float(x), float(y), 300.0) for x, y in rng.uniform(0, 1500, size=(12, 2))]
    area, cx, cy = union_of(discs)
    xs, ys = np.meshgrid(np.linspace(-400, 1900, 1200), np.linspace(-400, 1900, 1200))
    inside = np.zeros_like(xs, bool)
    for x, y, r in discs:
        inside |= (xs - x) ** 2 + (ys - y) ** 2 <= r * r
    cell = (2300 / 1199) ** 2
    est = inside.sum() * cell
    assert abs(area - est) / est < 0.01
    assert abs(cx - xs[inside].mean()) < 5 and abs(cy - ys[inside].mean()) < 5


def rect(x0, y0, x1, y1):
    xs = [x0, x1, x1, x0, x0]
    ys = [y0, y0, y1, y1, y0]
    return xs, ys, [5]


def test_polygon_overlap_area_rectangles():
    a = rect(0, 0, 2, 2)
    assert shapes.polygon_overlap_area(*a, *rect(2, 0, 3, 2)) == 0.0
    assert shapes.polygon_overlap_area(*a, *rect(0.5, 0.5, 1.5, 1.5)) == 1.0
    assert abs(shapes.polygon_overlap_area(*a, *rect(1, 1, 3, 3)) - 1.0) < 1e-12
    assert abs(shapes.polygon_overlap_area(*a, *a) - 4.0) < 1e-12
    xs, ys, _ = rect(0, 0, 4, 4)
    hx, hy, _ = rect(1, 1, 3, 3)
    holed = (xs + hx, ys + hy, [5, 5])
    assert shapes.polygon_overlap_area(*holed, *rect(1.2, 1.2, 2.8, 2.8)) == 0.0
    assert abs(shapes.ring_area(*holed) - 12.0) < 1e-12


def test_touching_polygons_do_not_overlap():
    rng = np.random.default_rng(5)
    for _ in range(500):
        # Triangles on both sides of a random line, meeting at a corner on the other's edge.
        p, d = rng.uniform(-2e6, 2e6, 2), rng.normal(size=2)
        d /= np.hypot(*d)
        n, size = np.array([-d[1], d[0]]), rng.uniform(10, 5000)
        a = np.array([p, p + size * d, p + size * n, p])
        corner = p + size * rng.uniform(0.1, 0.9) * d
        b = np.array([corner, corner - size * n + size * d, corner - size * n, corner])
        pa, pb = (a[:, 0], a[:, 1], [4]), (b[:, 0], b[:, 1], [4])
        assert not shapes.polygons_overlap(*pa, *pb)
        thin = b + 1e-3 * n
        assert shapes.polygons_overlap(*pa, thin[:, 0], thin[:, 1], [4])


def test_crossing_polygons_share_the_right_area():
    # A diamond over a square leaves four corners of the square uncovered.
    diamond = ([0, 1.5, 0, -1.5, 0], [-1.5, 0, 1.5, 0, -1.5], [5])
    assert abs(shapes.polygon_overlap_area(*rect(-1, -1, 1, 1), *diamond) - (4 - 4 * 0.125)) < 1e-12


def test_distances():
    a = rect(0, 0, 2, 2)
    assert shapes.polygon_distance(*a, *rect(5, 0, 6, 2)) == 3.0
    assert shapes.polygon_distance(*a, *rect(2, 0, 3, 2)) == 0.0
    assert shapes.polygon_distance(*a, *rect(0.5, 0.5, 1, 1)) == 0.0
    assert shapes.point_polygon_distance(1.0, 1.0, *a) == 0.0
    assert abs(shapes.point_polygon_distance(5.0, 6.0, *a) - 5.0) < 1e-12


def test_simplify_laws():
    t = np.linspace(0, 2 * math.pi, 200)
    ring = np.column_stack([np.cos(t) * 0.01, np.sin(t) * 0.01])
    ring[-1] = ring[0]
    out = shapes.simplify_ring(ring, 0.001, [])
    assert 4 <= len(out) <= len(ring)
    assert (out[0] == out[-1]).all()
    keep = {tuple(p) for p in out}
    assert keep <= {tuple(p) for p in ring}
    seg = np.column_stack([out[:-1], out[1:]])
    for p in ring:
        assert shapes._point_seg_dist(p[0], p[1], seg).min() <= 0.001 + 1e-12


def test_a_polygon_inside_another_is_found_without_its_whole_area(monkeypatch):
    turn = np.linspace(0, 2 * np.pi, 401)
    outer, inner = [(r * np.cos(turn), r * np.sin(turn), [401]) for r in (900.0, 500.0)]
    strips, shared_length = [], shapes._shared_length
    monkeypatch.setattr(shapes, "_shared_length", lambda *covers: strips.append(1) or shared_length(*covers))
    assert shapes.polygons_overlap(*outer, *inner)
    assert len(strips) < 10
    assert abs(shapes.polygon_overlap_area(*outer, *inner) / (np.pi * 500.0**2) - 1) < 1e-3
