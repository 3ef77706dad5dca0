"""Source loads against a brute-force Python model of their rules (smallest data)."""

import math
import os

import duckdb
import numpy as np
from pyspark.sql import functions as F

from pyrolink.functions.geo import ACRE_M2, project
from pyrolink.plans import loads


def _uf(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def _on_segment(px, py, ax, ay, bx, by):
    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    return abs(cross) < 1e-12 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by)


def _inside(px, py, rings):
    """Even-odd rule over all rings; points on an edge are inside."""
    odd = False
    for ring in rings:
        pts = [(p["x"], p["y"]) for p in ring]
        if pts and pts[0] != pts[-1]:
            pts.append(pts[0])
        for (ax, ay), (bx, by) in zip(pts, pts[1:]):
            if _on_segment(px, py, ax, ay, bx, by):
                return True
            if (ay > py) != (by > py) and px < ax + (py - ay) * (bx - ax) / (by - ay):
                odd = not odd
    return odd


def test_load_satellite_source_brute_force(spark, sf0001):
    slug = "sat_crops"  # unequal small and large search distances
    con = duckdb.connect()
    cfg = con.execute(f"SELECT * FROM read_parquet('{sf0001}/source_configs.parquet') WHERE slug = '{slug}'").df().iloc[0]
    det = spark.read.parquet(os.path.join(sf0001, "detections.parquet")).where(
        (F.col("source") == slug) & F.col("year_day").rlike("^[0-9]{7}$")
        & F.col("lat").between(-90, 90) & F.col("lon").between(-360, 360)
    )
    x, y = project(F.col("lon"), F.col("lat"))
    rows = det.select(
        "det_id", "ingest_time", "lat", "lon", F.to_date("year_day", "yyyyDDD").alias("day"), x.alias("x"), y.alias("y")
    ).collect()
    zones = sorted(
        ((z.zone_id, z.acre_pixel, z.rings) for z in spark.read.parquet(os.path.join(sf0001, "pixel_areas.parquet")).collect()),
        key=lambda z: z[0],
    )

    def acres_of(lon, lat):
        for _, a, rings in zones:
            if _inside(lon, lat, rings):
                return 100.0 if a is None else a
        return 100.0

    recs = [(r.det_id, r.ingest_time, r.day, r.x, r.y, acres_of(r.lon, r.lat)) for r in rows]
    nodes = sorted({(d, t) for d, t, *_ in recs})
    info = {}
    for d, t, day, xx, yy, a in recs:
        info[(d, t)] = (day, xx, yy, math.sqrt(a * ACRE_M2 / math.pi), a)
    cr = cfg.clump_radius
    pairs = []
    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            da, db = info[a], info[b]
            if da[0] == db[0] and math.hypot(da[1] - db[1], da[2] - db[2]) < da[3] + db[3] + 2 * cr:
                pairs.append((a, b))
    lab = _uf(nodes, pairs)
    clump_of = {n: lab[n][0] for n in nodes}  # smallest det_id of the clump
    members = {}
    for n in nodes:
        members.setdefault(clump_of[n], []).append(n)
    counts = {}
    for d, t, *_ in recs:
        counts[(d, t)] = counts.get((d, t), 0) + 1
    area = {c: sum(info[n][4] * counts[n] for n in ms) * ACRE_M2 for c, ms in members.items()}
    day = {c: info[ms[0]][0] for c, ms in members.items()}
    back, fwd = int(cfg.back_days), int(cfg.forward_days)
    links = []
    clumps = sorted(members)
    for a in clumps:
        dist = cfg.large_fire_distance if area[a] > cfg.size_threshold else cfg.small_fire_distance
        for b in clumps:
            if a == b or not (-back <= (day[b] - day[a]).days <= fwd):
                continue
            if any(
                math.hypot(info[p][1] - info[q][1], info[p][2] - info[q][2]) < info[p][3] + info[q][3] + 2 * cr + dist
                for p in members[a] for q in members[b]
            ):
                links.append((a, b))
    fire = _uf(clumps, links)
    want = {}
    for c in clumps:
        f = fire[c]
        w = want.setdefault(f, [day[c], day[c], 0, 0, 0.0])
        w[0], w[1] = min(w[0], day[c]), max(w[1], day[c])
        w[2] += 1
        w[3] += sum(counts[n] for n in members[c])
        w[4] += area[c]
    got = loads.load_satellite_source(spark, sf0001, slug).collect()
    assert len(got) == len(want)
    for g in got:
        w = want[g.fire_id]
        assert (g.start_date, g.end_date, g.n_clumps, g.n_detections) == tuple(w[:4])
        assert np.isclose(g.area_m2, w[4], rtol=1e-9)
        assert np.isclose(g.probability, 1 - cfg.false_alarm_rate)


def test_load_ground_source_brute_force(spark, sf0001):
    import datetime as dt
    import re
    from collections import Counter

    con = duckdb.connect()
    cfg = con.execute(
        f"SELECT * FROM read_parquet('{sf0001}/source_configs.parquet') WHERE slug = 'ground_reports'"
    ).df().iloc[0]
    rep = con.execute(f"SELECT * FROM read_parquet('{sf0001}/incident_reports.parquet')").df()

    def day(s):
        if not isinstance(s, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
            return None
        try:
            return dt.date.fromisoformat(s)
        except ValueError:
            return None

    recs = []
    for r in rep.itertuples():
        s = day(r.start_date)
        ok = (
            s is not None and r.area == r.area and r.area > 0
            and r.latitude == r.latitude and -90 <= r.latitude <= 90
            and r.longitude == r.longitude and -360 <= r.longitude <= 360
        )
        if not ok:
            continue
        e = day(r.report_date) or s
        if e < s:
            s = e
        if e > s and r.area / (e - s).days <= 10:
            e = s
        key = r.incident_number.strip().upper() if isinstance(r.incident_number, str) else ""
        name = r.incident_name.strip() if isinstance(r.incident_name, str) else None
        ftype = r.incident_type.strip() if isinstance(r.incident_type, str) else None
        recs.append((r.report_id, key, s, e, r.area, name, ftype))
    gap = max(int(cfg.back_days), int(cfg.forward_days))
    ids = [r[0] for r in recs]
    by_key = {}
    for r in recs:
        if r[1]:
            by_key.setdefault(r[1], []).append(r)
    pairs = []
    for group in by_key.values():
        for a in group:
            for b in group:
                if a[0] < b[0] and (
                    (a[2] - dt.timedelta(days=gap) <= b[3] and b[2] <= a[3] + dt.timedelta(days=gap))
                    or (b[2] - dt.timedelta(days=gap) <= a[3] and a[2] <= b[3] + dt.timedelta(days=gap))
                ):
                    pairs.append((a[0], b[0]))
    fire = _uf(ids, pairs)
    groups = {}
    for r in recs:
        groups.setdefault(fire[r[0]], []).append(r)

    def modal(values):
        c = Counter(v for v in values if v is not None)
        if not c:
            return None
        top = max(c.values())
        return min(v for v, n in c.items() if n == top)

    got = {g.fire_id: g for g in loads.load_ground_source(spark, sf0001).collect()}
    assert set(got) == set(groups)
    for fid, ms in groups.items():
        g = got[fid]
        assert g.fire_key == ms[0][1]
        assert g.start_date == min(m[2] for m in ms) and g.end_date == max(m[3] for m in ms)
        assert g.n_reports == len(ms)
        assert np.isclose(g.area_m2, sum(m[4] for m in ms) * ACRE_M2, rtol=1e-9)
        assert g.fire_name == modal(m[5] for m in ms)
        assert g.fire_type == modal(m[6] for m in ms)
        assert np.isclose(g.probability, 1 - cfg.false_alarm_rate)


def test_methods_are_chosen_by_name(spark, sf0001):
    import dataclasses

    import pytest

    from pyrolink.plans.common import Inputs

    inp = Inputs(spark, sf0001)
    for c in inp.configs.values():
        assert loads.loader_for(c) is loads.LOADERS[c.ingest_method]
    sat = inp.configs["sat_grass"]
    with pytest.raises(ValueError, match="unknown ingest method"):
        loads.loader_for(dataclasses.replace(sat, ingest_method="lidar"))
    with pytest.raises(ValueError, match="clump by"):
        loads.loader_for(dataclasses.replace(sat, clump_method="identity"))
    calls = []

    def my_load(inp_, c, root):
        calls.append(c.slug)
        return loads.load_points(inp_, c, root)

    try:
        loads.register_loader("my_points", my_load)
        mine = dataclasses.replace(sat, ingest_method="my_points", clump_method="mine", assoc_method="mine")
        assert loads.loader_for(mine) is my_load
    finally:
        loads.LOADERS.pop("my_points", None)
