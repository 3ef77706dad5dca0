"""Crowded observations: few of them stand for all, with the same results (all points are made up for the tests)."""

import datetime
import os

import numpy as np
from pyspark.sql import functions as F

from pyrolink import session
from pyrolink.functions import shapes
from pyrolink.operators import assoc, clump, components, geometry, outer


def test_outer_points_decide_every_distance():
    rng = np.random.default_rng(7)
    r = 1000.0
    x, y = rng.random((2, 900)) * r * outer.SIDE
    kept = outer.outer_points(x, y, r)
    assert len(kept) < 90
    for reach in (r, 1.3 * r, 5 * r):
        at = rng.uniform(-6 * r, 7 * r, (2, 4000))
        nearest = [np.hypot(x[i, None] - at[0], y[i, None] - at[1]).min(axis=0) for i in (np.arange(900), kept)]
        assert ((nearest[0] < reach) == (nearest[1] < reach)).all()


def _nodes(spark, places):
    day, at = datetime.date(2023, 7, 1), datetime.datetime(2023, 7, 2)
    rows = [(i, at, "feed", day, float(x), float(y), 300.0, 700.0, 100.0, 1) for i, (x, y) in enumerate(places)]
    names = "det_id long, ingest_time timestamp, source string, day date, x double, y double, r double, grow double, acres double, rows int"
    return spark.createDataFrame(rows, names).withColumn("node", F.struct("det_id", "ingest_time"))


def _groups(places, reach):
    label = list(range(len(places)))
    for i, p in enumerate(places):
        for j in range(i):
            if np.hypot(*(p - places[j])) < reach and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if k == high else k for k in label]
    return label


def test_crowded_clumps_and_their_links(spark):
    rng = np.random.default_rng(3)
    places = np.vstack([rng.normal(0, 900, (150, 2)), rng.uniform(-15000, 15000, (80, 2))])
    label = _groups(places, 2000.0)
    clumped = clump.clump_nodes(_nodes(spark, places))
    assert {r.det_id: r.clump_id for r in clumped.collect()} == dict(enumerate(label))

    seeds = clumped.select("clump_id", F.lit(0).alias("back_days"), F.lit(0).alias("forward_days"),
                           F.lit(1500.0).alias("search_m")).distinct()
    found = {(r.seed_clump_id, r.other_clump_id) for r in assoc.space_time_edges(clumped, seeds).collect()}
    assert found == {
        (a, b) for a, p in zip(label, places) for b, q in zip(label, places) if a != b and np.hypot(*(p - q)) < 3500
    }


def test_crowded_discs_have_the_area_of_their_union(spark):
    places = np.random.default_rng(5).random((400, 2)) * 800
    got = geometry.union_area_by_group(_nodes(spark, places).withColumn("g", F.lit(1)), "g").first()
    step = 4.0
    gx, gy = np.meshgrid(*[np.arange(-300, 1100, step)] * 2)
    inside = np.zeros(gx.shape, bool)
    for x, y in places:
        inside |= (gx - x) ** 2 + (gy - y) ** 2 < 300.0**2
    assert got.n_disc_shapes == 400
    assert abs(got.union_area_m2 / (inside.sum() * step**2) - 1) < 0.005


def test_components_keep_one_table_of_edges(spark):
    def tables():
        root = session.output_root(spark)
        return {n for n in (os.listdir(root) if os.path.isdir(root) else []) if n.startswith("edges-")}

    before = tables()
    chain = spark.range(40).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    assert {r.u for r in components.star_edges(chain).collect()} == {0}
    assert len(tables() - before) == 1


def test_boxes_of_squares_tell_most_distances(spark):
    rng = np.random.default_rng(11)
    rows, reach = [], 2000.0
    for i in range(300):
        a, b = rng.uniform(0, 900, (4, 2)), rng.uniform(0, 900, (5, 2)) + rng.uniform(-3000, 3000, 2)
        near = bool((np.hypot(*(a[:, None] - b[None]).T) < reach).any())
        boxes = [v for p in (a, b) for v in (*(p.min(axis=0) - reach / 2), *(p.max(axis=0) + reach / 2))]
        rows.append((near, a.tolist(), b.tolist(), *map(float, boxes)))
    point = "array<array<double>>"
    box = ", ".join(f"{s}_{c} double" for s in "ab" for c in ("minx", "miny", "maxx", "maxy"))
    pairs = spark.createDataFrame(rows, f"near boolean, pa {point}, pb {point}, {box}")
    named = pairs.withColumns({f"{s}_points": F.transform(f"p{s}", lambda p: F.struct(p[0].alias("x"), p[1].alias("y"))) for s in "ab"})
    found = named.select("near", outer.any_within(F.lit(reach)).alias("found"),
                         outer.any_within(F.lit(reach)).isNotNull().alias("known")).collect()
    assert all(r.known and r.near == r.found for r in found)
    # Boxes alone decide for all pairs but those near the limit, so points may be missing there.
    blind = named.withColumns({f"{s}_points": F.lit(None).cast("array<struct<x: double, y: double>>") for s in "ab"})
    told = [r for r in blind.select("near", outer.any_within(F.lit(reach)).alias("found")).collect() if r.found is not None]
    assert len(told) > 100 and all(r.near == r.found for r in told)


def test_outline_in_cells_adds_up_to_the_union():
    rng = np.random.default_rng(2)
    side = 4000.0
    for n in (1, 2, 40):
        x, y, r = *rng.uniform(-6000, 6000, (2, n)), rng.uniform(50, 3000, n)
        others = [np.arange(n) != i for i in range(n)]
        union = sum(np.array(shapes.disc_union_moments(x[i], y[i], r[i], x[o] - x[i], y[o] - y[i], r[o])) for i, o in enumerate(others))
        parts = np.zeros(3)
        for left in side * np.arange(-3, 3):
            for low in side * np.arange(-3, 3):
                in_cell = (x + r >= left) & (x - r <= left + side) & (y + r >= low) & (y - r <= low + side)
                cell = [np.array([v]) for v in (in_cell.sum(), left, low)]
                parts += np.ravel(shapes.outline_moments(x[in_cell], y[in_cell], r[in_cell], *cell, side))
        assert np.allclose(parts, union, rtol=1e-9, atol=1.0)


def _tables(spark):
    root = session.output_root(spark)
    return set(os.listdir(root)) if os.path.isdir(root) else set()


def test_clumps_and_links_leave_only_their_results(spark, monkeypatch):
    places = np.random.default_rng(9).uniform(-20000, 20000, (60, 2))
    nodes = _nodes(spark, places).withColumn("day", F.date_add("day", (F.col("det_id") % 7).cast("int")))
    before = _tables(spark)
    clumped = clump.clump_nodes(nodes)
    assert [t.split("-")[0] for t in _tables(spark) - before] == ["clumped"]

    seeds = clumped.select("clump_id", F.lit(2).alias("back_days"), F.lit(1).alias("forward_days"),
                           F.lit(1500.0).alias("search_m")).distinct()
    rows = clumped.select("clump_id", "day", "x", "y").collect()
    linked = {
        (a.clump_id, b.clump_id) for a in rows for b in rows
        if a.clump_id != b.clump_id and -2 <= (b.day - a.day).days <= 1 and np.hypot(a.x - b.x, a.y - b.y) < 3500
    }
    for least in (assoc.TURN_SQUARES, 10):  # in one turn and in several
        monkeypatch.setattr(assoc, "TURN_SQUARES", least)
        before = _tables(spark)
        found = [(r.seed_clump_id, r.other_clump_id) for r in assoc.space_time_edges(clumped, seeds).collect()]
        assert len(found) == len(linked) > 20 and set(found) == linked
        assert len(_tables(spark) - before) == 1
