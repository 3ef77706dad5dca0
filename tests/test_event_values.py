"""Event attributes and daily files on a few members made up for the test."""

import datetime

import pytest

from pyrolink.operators import events as ev
from pyrolink.operators.sequence import number_rows

D = datetime.date
ACRE = 4046.8564224


@pytest.fixture(scope="module")
def members(spark):
    rows = [
        ("e1", "a", 1, 100.0, None, "WF", D(2023, 6, 1), D(2023, 6, 2), 0.5),
        ("e1", "a", 2, 50.0, " North ", None, D(2023, 6, 3), D(2023, 6, 3), 0.5),
        ("e1", "b", 3, 999.0, "Other", "RX", D(2023, 5, 1), D(2023, 6, 1), 0.8),
        ("e2", "b", 4, 7.0, " ", None, D(2023, 6, 9), D(2023, 6, 9), 0.8),
    ]
    return spark.createDataFrame(rows, "event string, source string, fire_id long, area_m2 double, name string, ftype string, "
                                       "start_date date, end_date date, probability double")


@pytest.fixture(scope="module")
def weights(spark):
    kinds = ("size", "shape", "growth", "name", "type")
    return spark.createDataFrame([("a", 0.9, 0.9, 0.9, 0.9, 0.1), ("b", 0.5, 0.5, 0.5, 0.5, 0.8)],
                                 "source string, " + ", ".join(f"{k}_weight double" for k in kinds))


def test_attributes_probability_and_dates(members, weights):
    found = {r.event: tuple(r)[1:] for r in ev.attributes(members, weights).collect()}
    assert found == {"e1": (150.0, "North", "RX"), "e2": (7.0, ev.UNKNOWN_EVENT_NAME, None)}
    found = {r.event: (r.n_fires, r.probability) for r in ev.probability(members).collect()}
    assert found["e1"] == (3, pytest.approx(0.95)) and found["e2"] == (1, pytest.approx(0.8))
    found = {r.event: tuple(r)[1:] for r in ev.dates(members).collect()}
    assert found == {"e1": (D(2023, 5, 1), D(2023, 6, 3), 34), "e2": (D(2023, 6, 9), D(2023, 6, 9), 1)}


def test_growth_is_spread_over_days_and_places(spark):
    clumps = spark.createDataFrame(
        [("e", D(2023, 6, 1), D(2023, 6, 2), 100.0, 1.0, 2.0), ("e", D(2023, 6, 2), D(2023, 6, 2), 50.0, 1.0, 2.0),
         ("e", D(2023, 6, 2), D(2023, 6, 2), 50.0, 3.0, 4.0)],
        "event string, start_date date, end_date date, area_m2 double, lon double, lat double")
    found = {(r.day.day, r.lon): r.fraction for r in ev.day_fractions(clumps).collect()}
    assert found == pytest.approx({(1, 1.0): 0.25, (2, 1.0): 0.5, (2, 3.0): 0.25})


def test_window_modes(spark):
    dates = {"inside": (5, 6), "starts": (9, 20), "spans": (1, 30), "before": (1, 2), "last day": (10, 10)}
    events = spark.createDataFrame([(k, D(2023, 6, a), D(2023, 6, b)) for k, (a, b) in dates.items()], "k string, start_date date, end_date date")
    found = {r.k: (r.in_endpoint, r.in_overlap) for r in ev.in_window(events, D(2023, 6, 4), D(2023, 6, 10)).collect()}
    assert found == {"inside": (True, True), "starts": (True, True), "spans": (False, True), "last day": (True, True)}


def test_positions_within_groups(spark):
    rows = [(g, i * 7 % 101) for i in range(101) for g in ("hot", None)] + [("one", 5)]
    frame = spark.createDataFrame(rows, "g string, at long").repartition(7)
    found = number_rows(frame, ["at"], "n", within="g", size="size").collect()
    assert {(r.g, r.at, r.n, r.size) for r in found} == {(g, i, i + 1, 101) for i in range(101) for g in ("hot", None)} | {("one", 5, 1, 1)}
    assert sorted(r.n for r in number_rows(frame, ["at"], "n").collect()) == list(range(1, 204))
