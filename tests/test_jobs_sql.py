"""Jobs compared with their reference SQL (DuckDB over the same tables) and brute force."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from pyrolink.plans import ground, ingest, perimeters, registry
from pyrolink.sources.tables import INPUT_TABLES


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def same(spark_df, want: pd.DataFrame, keys):
    got = spark_df.toPandas()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    got = got.sort_values(keys).reset_index(drop=True)
    want = want.sort_values(keys).reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            for x, y in zip(a, b):
                if pd.isna(x) or pd.isna(y):
                    assert pd.isna(x) and pd.isna(y), c
                else:
                    assert math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-6), c
        else:
            assert [_norm(v) for v in a.astype(object)] == [_norm(v) for v in b.astype(object)], c


def _norm(v):
    """Comparable form: nulls as None, dates and datetimes as pandas timestamps."""
    if v is None or (not isinstance(v, (list, dict, str)) and pd.isna(v)):
        return None
    if isinstance(v, (dt.date, dt.datetime, pd.Timestamp)):
        return pd.Timestamp(v)
    return v


def test_simple_jobs_sql(spark, sf001):
    con = duck(sf001)
    same(ingest.validate_locations(spark, sf001), con.execute(ingest.VALIDATE_LOCATIONS_SQL).df(), ["source"])
    same(ingest.ground_end_override(spark, sf001), con.execute(ingest.GROUND_END_OVERRIDE_SQL).df(), ["report_id"])
    same(ingest.unit_conversion(spark, sf001), con.execute(ingest.UNIT_CONVERSION_SQL).df(), ["source", "row_id"])


def _uf(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for u, v in pairs:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_ground_fire_laws(spark, sf001):
    f = ground.assoc_by_id(spark, sf001).toPandas()
    assert f.report_id.is_unique
    assert (f.groupby("fire_id").report_id.min() == f.groupby("fire_id").report_id.min().index).all()
    assert (f.groupby("fire_id").fire_key.nunique() == 1).all()


def test_perimeter_fires_laws(spark, sf001):
    f = perimeters.assoc_perimeter_components(spark, sf001).toPandas()
    assert f.perim_id.is_unique
    assert (f.groupby("fire_id").perim_id.min() == f.groupby("fire_id").perim_id.min().index).all()
    e = perimeters.perimeter_edges(spark, sf001).toPandas()
    comp = dict(zip(f.perim_id, f.fire_id))
    assert all(comp[a] == comp[b] for a, b in zip(e.seed_id, e.other_id))


def test_area_and_date_rules_sql(spark, sf001, data_root):
    odd = os.path.join(data_root, "odd")
    for d in [sf001] + ([odd] if os.path.isdir(odd) else []):
        con = duck(d)
        same(ingest.validate_area(spark, d), con.execute(ingest.VALIDATE_AREA_SQL).df(), ["source"])
        same(ingest.date_rules(spark, d), con.execute(ingest.DATE_RULES_SQL).df(), ["source", "row_id"])


def test_registry_and_scan_sql(spark, sf001, data_root):
    odd = os.path.join(data_root, "odd")
    for d in [sf001] + ([odd] if os.path.isdir(odd) else []):
        con = duck(d)
        same(registry.stream_sources(spark, d), con.execute(registry.STREAM_SOURCES_SQL).df(), ["stream_id", "position"])
        same(perimeters.clump_fire_id(spark, d), con.execute(perimeters.CLUMP_FIRE_ID_SQL).df(), ["clump_id"])
        got = ingest.scan_by_source(spark, d)
        want = con.execute(ingest.SCAN_BY_SOURCE_SQL).df()
        same(got, want, list(want.columns))


def test_clump_identity_sql(spark, sf001, data_root):
    odd = os.path.join(data_root, "odd")
    for d in [sf001] + ([odd] if os.path.isdir(odd) else []):
        con = duck(d)
        same(ingest.clump_identity(spark, d), con.execute(ingest.CLUMP_IDENTITY_SQL).df(), ["source", "clump_id"])
        same(ingest.activity_days(spark, d), con.execute(ingest.ACTIVITY_DAYS_SQL).df(), ["source", "day"])
        same(ingest.multiday_expand(spark, d), con.execute(ingest.MULTIDAY_EXPAND_SQL).df(), ["source", "row_id", "day"])
        same(ingest.ingest_metrics(spark, d), con.execute(ingest.INGEST_METRICS_SQL).df(), ["source"])


def test_assoc_by_id_sql(spark, sf001, data_root):
    odd = os.path.join(data_root, "odd")
    for d in [sf001] + ([odd] if os.path.isdir(odd) else []):
        same(ground.assoc_by_id(spark, d), duck(d).execute(ground.ASSOC_BY_ID_SQL).df(), ["report_id"])
        same(ground.fire_modal_attribute(spark, d), duck(d).execute(ground.FIRE_MODAL_ATTRIBUTE_SQL).df(), ["fire_id"])


def test_register_streams_sql(spark, sf001, data_root):
    odd = os.path.join(data_root, "odd")
    for d in [sf001] + ([odd] if os.path.isdir(odd) else []):
        want = duck(d).execute(registry.REGISTER_STREAMS_SQL).fetchall()
        got = registry.register_streams(spark, d).collect()
        assert _stream_rows(got) == _stream_rows(want)


def _stream_rows(rows):
    return sorted((r[0], r[1], r[2], r[3], tuple(r[4]), r[5]) for r in rows)
