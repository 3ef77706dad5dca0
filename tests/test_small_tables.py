"""Jobs on a few rows made up for the test, whose results can be worked out by hand."""

import datetime

import pytest

from pyrolink import session
from pyrolink.plans import ingest, loads, perimeters

ACRE = 4046.8564224
D = datetime.date
T = datetime.datetime


def square(west, south, east, north):
    return [[(west, south), (east, south), (east, north), (west, north), (west, south)]]


def detection(number, year_day, lat, lon, source="sat_grass", fire_type=None):
    return number, year_day, lat, lon, "VIIRS", 2.5, 80, fire_type, "T", source, T(2023, 7, 1), "file"


DETECTIONS = [
    detection(1, "2023150", 40.0, -120.0),
    detection(2, "2023150", 40.0, -119.99),  # about 850 metres from the first
    detection(3, "2023152", 40.0, -120.01),
    detection(4, "2023150", 45.0, -110.0),
    detection(4, "2023150", 45.0, -110.0),
    detection(5, None, 45.0, -110.0),
    detection(6, "2023150", None, -110.0),
    detection(7, "2023150", 45.0, -100.5, "sat_trees", " Rx "),
]
PERIMETERS = [
    (10, "a1", " One ", "WF", D(2023, 6, 1), D(2023, 6, 3), 100.0, None, "perim_ops", square(-120.0, 40.0, -119.98, 40.02)),
    (11, "", None, None, D(2023, 6, 10), None, 200.0, None, "perim_ops", square(-119.99, 40.0, -119.97, 40.02)),
    (12, "A1 ", "One", "WF", D(2023, 12, 1), D(2023, 11, 30), 50.0, None, "perim_ops", square(-100.0, 40.0, -99.0, 41.0)),
    (13, None, None, None, D(2023, 6, 1), None, 10.0, None, "perim_ops", [square(-90.0, 40.0, -89.0, 41.0)[0][:4]]),
    (14, "a1", None, None, D(2023, 6, 1), None, 0.0, None, "perim_ops", square(-120.0, 40.0, -119.98, 40.02)),
]


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory):
    session.prepare(spark)
    root = str(tmp_path_factory.mktemp("tables"))
    rings = "rings array<array<struct<x:double,y:double>>>"
    tables = {
        "detections": (DETECTIONS, "det_id long, year_day string, lat double, lon double, method string, frp double, "
                       "confidence int, fire_type string, tile string, source string, ingest_time timestamp, scan_file string"),
        "perimeters": (PERIMETERS, "perim_id long, fire_id string, fire_name string, fire_type string, date_start date, "
                       f"date_end date, gis_acres double, map_method string, source string, {rings}"),
        "pixel_areas": ([(1, "grass", 50.0, square(-120.005, 39.9, -119.995, 40.1)), (2, "crops", 70.0, square(-120.02, 39.9, -119.98, 40.1)),
                         (3, "trees", None, square(-101.0, 44.0, -100.0, 46.0))], f"zone_id long, cover string, acre_pixel double, {rings}"),
        "fire_seasons": ([(1, "6, 7,8", square(-125.0, 35.0, -115.0, 44.0)), (2, None, square(-101.0, 44.0, -100.0, 46.0))],
                         f"zone_id long, wf_season string, {rings}"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    for name in ("source_configs", "stream_configs", "incident_reports"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def close(found, wanted):
    wanted = sorted(wanted, key=str)
    assert len(found) == len(wanted)
    for f, w in zip(found, wanted):
        assert [x for x in f if not isinstance(x, float)] == [x for x in w if not isinstance(x, float)]
        assert [x for x in f if isinstance(x, float)] == pytest.approx([x for x in w if isinstance(x, float)], abs=1e-4)


def test_satellite_scan(spark, folder):
    found = ingest.scan_satellite(spark, folder).collect()
    assert len(found) == len(DETECTIONS)
    by = {r.raw_id: r for r in found}
    assert (by[3].start_ts, by[3].end_ts) == (T(2023, 6, 1), T(2023, 6, 1, 23, 59, 59))
    assert by[5].start_ts is by[5].end_ts is None
    assert (by[1].fire_name, by[1].fire_type, by[7].fire_type) == ("Unknown", None, "RX")
    assert by[1].attrs["method"] == "VIIRS" and by[1].attrs["fire_type"] == "" and float(by[1].attrs["frp"]) == 2.5
    assert "fire_type" not in by[7].attrs and "lat" not in by[7].attrs


def test_attributes_as_rows(spark, folder):
    found = [tuple(r) for r in ingest.attribute_unpivot(spark, folder).select("det_id", "name", "value").collect()]
    assert (1, "ingest_time", "2023-07-01 00:00:00") in found and (1, "fire_type", "") in found
    assert found.count((4, "method", "VIIRS")) == 2
    assert not {name for i, name, _ in found if i == 7} & {"det_id", "lat", "lon", "year_day", "fire_type"}


def test_pixel_areas_and_seasons(spark, folder):
    everywhere = rows(ingest.layer_pixel_area(spark, folder), "det_id", "zone_id", "acres")
    first = [(2, 2, 70.0), (3, 2, 70.0), *[(4, None, 100.0)] * 2, (5, None, 100.0), (7, 3, 100.0)]
    assert everywhere == sorted([(1, 1, 50.0), (1, 2, 70.0), *first], key=str)
    assert rows(ingest.layer_lookup_first(spark, folder), "det_id", "zone_id", "acres") == sorted([(1, 1, 50.0), *first], key=str)
    assert rows(ingest.firetype_by_season(spark, folder), "det_id", "month", "zone_id", "fire_type") == sorted(
        [(1, 5, 1, "RX"), (2, 5, 1, "RX"), (3, 6, 1, "WF"), *[(4, 5, None, "RX")] * 2, (7, 5, 2, "RX")], key=str)


def test_perimeter_scan(spark, folder):
    by = {r.raw_id: r for r in ingest.scan_perimeters(spark, folder).collect()}
    assert (by[12].start_ts, by[12].end_ts) == (T(2023, 11, 30), T(2023, 11, 30, 23, 59, 59))
    assert (by[13].end_ts, by[13].n_points, by[13].valid_shape) == (T(2023, 6, 1, 23, 59, 59), 5, True)
    assert by[10].area_m2 == pytest.approx(100 * ACRE) and by[10].fire_name == " One "


def test_perimeter_fires(spark, folder):
    first, last = D(2023, 6, 1), D(2023, 11, 30)
    assert rows(perimeters.assoc_perimeter_components(spark, folder), "perim_id", "fire_id") == [(10, 10), (11, 10), (12, 10), (13, 13)]
    assert rows(perimeters.fire_dates(spark, folder), "fire_id", "start_date", "end_date", "days") == [
        (10, first, last, 183), (13, first, first, 1)]
    close(rows(perimeters.fire_area_field(spark, folder), "fire_id", "area_m2", "acres"), [(10, 350 * ACRE, 350.0), (13, 10 * ACRE, 10.0)])
    close(rows(perimeters.fire_probability(spark, folder), "fire_id", "probability"), [(10, 0.99), (13, 0.99)])
    root = session.run_root(spark, "small")
    close(rows(loads.load_source(spark, folder, "perim_ops", root), "fire_id", "start_date", "end_date", "n_perimeters", "area_m2", "probability"),
          [(10, first, last, 3, 350 * ACRE, 0.99), (13, first, first, 1, 10 * ACRE, 0.99)])
    places = spark.read.parquet(f"{root}/clump").where("clump_id < 12")
    close(rows(places, "clump_id", "lon", "lat"), [(10, -119.99, 40.01), (11, -119.98, 40.01)])
