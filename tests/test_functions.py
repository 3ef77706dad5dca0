import datetime as dt
import math

from pyspark.sql import functions as F

from pyrolink.functions import dates, geo, rings, text


def test_projection_check_value():
    x, y = geo.albers_xy(-100.0, 38.0)
    assert abs(x - (-347822.5176)) < 1e-3
    assert abs(y - 1670145.8631) < 1e-3


def test_projection_columns_round_trip(spark):
    pts = [(-100.0, 38.0), (-75.0, 35.0), (-124.4, 48.9), (-80.1, 25.2), (0.0, 0.0), (-179.9, 84.9)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    x, y = geo.project(F.col("lon"), F.col("lat"))
    p = df.select("lon", "lat", x.alias("x"), y.alias("y"))
    lon, lat = geo.unproject(F.col("x"), F.col("y"))
    for r in p.select("lon", "lat", "x", "y", lon.alias("lon2"), lat.alias("lat2")).collect():
        ex, ey = geo.albers_xy(r.lon, r.lat)
        assert abs(r.x - ex) < 1e-6 and abs(r.y - ey) < 1e-6
        assert abs(r.lon2 - r.lon) < 1e-7 and abs(r.lat2 - r.lat) < 1e-7


def test_year_day_and_ymd(spark):
    df = spark.createDataFrame(
        [("2020123",), ("2023365",), ("2023366",), ("2024366",), ("2023-01-05",), (None,), ("20231",)],
        "t string",
    )
    got = [r[0] for r in df.select(dates.parse_year_day(F.col("t"))).collect()]
    assert got == [dt.date(2020, 5, 2), dt.date(2023, 12, 31), None, dt.date(2024, 12, 31), None, None, None]
    got = [r[0] for r in df.select(dates.parse_ymd(F.col("t"))).collect()]
    assert got == [None, None, None, None, dt.date(2023, 1, 5), None, None]


def test_end_of_day_and_interval(spark):
    df = spark.createDataFrame(
        [(dt.date(2023, 5, 2), dt.date(2023, 5, 1)), (dt.date(2023, 5, 2), None)], "s date, e date"
    )
    s, e = dates.ordered_interval(F.col("s"), F.col("e"))
    rows = df.select(dates.day_start(s).alias("a"), dates.day_end(e).alias("b")).collect()
    assert rows[0].a == dt.datetime(2023, 5, 1) and rows[0].b == dt.datetime(2023, 5, 1, 23, 59, 59)
    assert rows[1].a == dt.datetime(2023, 5, 2) and rows[1].b == dt.datetime(2023, 5, 2, 23, 59, 59)


def test_title_case_and_ids(spark):
    df = spark.createDataFrame([("o'neil FIRE",), ("big  creek 2",), (None,), ("brûlé fire",)], "s string")
    got = [r[0] for r in df.select(text.title_case(F.col("s"))).collect()]
    assert got == ["O'Neil Fire", "Big  Creek 2", None, "Brûlé Fire"]
    ids = spark.createDataFrame([(7,), (123456789,)], "n long").select(text.text_id("EVT", F.col("n")))
    assert [r[0] for r in ids.collect()] == ["EVT00000007", "EVT123456789"]


def test_ring_rules(spark):
    square = [{"x": 0.0, "y": 0.0}, {"x": 2.0, "y": 0.0}, {"x": 2.0, "y": 2.0}, {"x": 0.0, "y": 2.0}]
    hole = [{"x": 0.5, "y": 0.5}, {"x": 1.0, "y": 0.5}, {"x": 1.0, "y": 1.0}, {"x": 0.5, "y": 1.0}, {"x": 0.5, "y": 0.5}]
    degenerate = [{"x": 5.0, "y": 5.0}, {"x": 6.0, "y": 6.0}, {"x": 5.0, "y": 5.0}]
    df = spark.createDataFrame([([square, hole, degenerate],)], "rings array<array<struct<x:double,y:double>>>")
    c = df.select(rings.clean_rings(F.col("rings")).alias("r"))
    row = c.select(
        F.size("r").alias("n"), rings.count_points(F.col("r")).alias("p"),
        rings.nested_polygon_area(F.col("r")).alias("a"),
    ).first()
    assert row.n == 2 and row.p == 10 and abs(row.a - (4.0 - 0.25)) < 1e-12
    e = c.select(rings.ring_edges(F.col("r")).alias("e"))
    probe = [(1.5, 1.5, True), (0.75, 0.75, False), (2.0, 1.0, True), (0.5, 0.75, True), (3.0, 1.0, False)]
    for px, py, want in probe:
        got = e.select(rings.point_in_edges(F.lit(px), F.lit(py), F.col("e"))).first()[0]
        assert got == want, (px, py)


def test_radius_and_units(spark):
    r = spark.range(1).select(geo.radius_from_acres(F.lit(100.0)), geo.m2_to_acres(F.lit(2.5 * geo.ACRE_M2))).first()
    assert abs(r[0] - math.sqrt(100 * 4046.8564224 / math.pi)) < 1e-9
    assert r[1] == 2.5
