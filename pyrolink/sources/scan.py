"""Scans that map each input feed to canonical raw records.

A source's ``field_map`` names the input column behind each canonical field
(start_date, end_date, area, fire_type, fire_id, fire_name, lat, lon).  The
mapping is resolved on the driver from the small registry, so the scan is one
``select`` per feed: canonical columns are CASE expressions over the source
slug, and every input column that no canonical field takes is kept as text in
the ``attrs`` map.  No row is dropped or reordered here.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrolink.functions import dates, rings
from pyrolink.functions.geo import ACRE_M2
from pyrolink.sources.configs import SourceConfig

# Canonical fields each ingest method cannot do without.
REQUIRED_FIELDS = {
    "points": ("start_date", "lat", "lon"),
    "reports": ("start_date", "area", "fire_id", "fire_name", "lat", "lon"),
    "polygons": ("start_date", "area", "fire_id", "fire_name", "fire_type"),
}
# Name given to every satellite record.
SATELLITE_FIRE_NAME = "Unknown"


def _sources_of(cfgs: dict[str, SourceConfig], method: str) -> list[SourceConfig]:
    return [c for c in cfgs.values() if c.ingest_method == method]


def check_mapping(df: DataFrame, cfg: SourceConfig) -> None:
    """Raise before reading rows when a required field is unmapped or absent."""
    for canonical in REQUIRED_FIELDS.get(cfg.ingest_method, ()):
        column = cfg.mapped(canonical)
        if not column:
            raise ValueError(f"source {cfg.slug}: required field {canonical!r} is not mapped")
        if column not in df.columns:
            raise ValueError(
                f"source {cfg.slug}: field {canonical!r} maps to missing column {column!r}"
            )
    for canonical in ("end_date", "fire_type", "fire_id", "fire_name", "area"):
        column = cfg.mapped(canonical)
        if column and column not in df.columns:
            raise ValueError(
                f"source {cfg.slug}: field {canonical!r} maps to missing column {column!r}"
            )


def mapped_column(
    df: DataFrame, cfgs: Iterable[SourceConfig], canonical: str, source_col: str = "source"
) -> Column:
    """Canonical column as a CASE over the source slug (null where unmapped)."""
    cfgs = list(cfgs)
    targets = {c.mapped(canonical) for c in cfgs}
    if len(targets) == 1:
        only = targets.pop()
        return F.col(only) if only else F.lit(None)
    expr = None
    for c in cfgs:
        value = F.col(c.mapped(canonical)) if c.mapped(canonical) else F.lit(None)
        cond = F.col(source_col) == c.slug
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def text_of(c: Column, dtype: str = "") -> Column:
    """Value as text for the attribute map; null as ''.

    Timestamps are written ``yyyy-MM-dd HH:mm:ss`` in the session time zone.
    """
    if dtype.startswith("timestamp"):
        return F.coalesce(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit(""))
    return F.coalesce(c.cast("string"), F.lit(""))


def attribute_map(df: DataFrame, cfgs: Iterable[SourceConfig], keep_out: Iterable[str]) -> Column:
    """Map of every unmapped input column to its text value."""
    cfgs = list(cfgs)
    keep_out = set(keep_out)
    always = set.intersection(
        *[{c.mapped(k) for k in c.field_map} - {""} for c in cfgs]
    ) if cfgs else set()
    entries = []
    types = dict(df.dtypes)
    for name in df.columns:
        if name in keep_out or name in always:
            continue
        mapped_by = [c.slug for c in cfgs if name in set((c.field_map or {}).values())]
        entry = F.struct(F.lit(name).alias("key"), text_of(F.col(name), types[name]).alias("value"))
        if mapped_by:
            entry = F.when(~F.col("source").isin(*mapped_by), entry)
        entries.append(entry)
    return F.map_from_entries(F.filter(F.array(*entries), lambda e: e.isNotNull()))


def scan_points(detections: DataFrame, cfgs: dict[str, SourceConfig]) -> DataFrame:
    """Satellite detections as canonical raw records (one row per input row)."""
    srcs = _sources_of(cfgs, "points")
    for c in srcs:
        check_mapping(detections, c)
    day = dates.parse_year_day(mapped_column(detections, srcs, "start_date"))
    ftype = mapped_column(detections, srcs, "fire_type")
    return detections.select(
        F.col("det_id").alias("raw_id"),
        "source",
        "ingest_time",
        day.alias("start_day"),
        dates.day_start(day).alias("start_ts"),
        dates.day_end(day).alias("end_ts"),
        mapped_column(detections, srcs, "lat").cast("double").alias("lat"),
        mapped_column(detections, srcs, "lon").cast("double").alias("lon"),
        F.lit(SATELLITE_FIRE_NAME).alias("fire_name"),
        F.upper(F.trim(ftype.cast("string"))).alias("fire_type"),
        attribute_map(detections, srcs, keep_out=("det_id", "source")).alias("attrs"),
    )


def scan_reports(reports: DataFrame, cfg: SourceConfig) -> DataFrame:
    """Ground incident reports of one source as canonical raw records."""
    check_mapping(reports, cfg)
    m = cfg.mapped
    s = dates.parse_ymd(F.col(m("start_date")))
    e = dates.parse_ymd(F.col(m("end_date"))) if m("end_date") else F.lit(None).cast("date")
    end_day = F.when(s.isNotNull(), F.coalesce(e, s))

    def col(k: str) -> Column:
        return F.col(m(k)) if m(k) else F.lit(None)

    return reports.select(
        F.col("report_id").alias("raw_id"),
        F.lit(cfg.slug).alias("source"),
        s.alias("start_day"),
        e.alias("end_day_raw"),
        dates.day_start(s).alias("start_ts"),
        dates.day_end(end_day).alias("end_ts"),
        col("area").cast("double").alias("area_acres"),
        col("fire_id").cast("string").alias("fire_id"),
        col("fire_name").cast("string").alias("fire_name"),
        col("fire_type").cast("string").alias("fire_type"),
        col("lat").cast("double").alias("lat"),
        col("lon").cast("double").alias("lon"),
        attribute_map(
            reports, [cfg], keep_out=("report_id", "source")
        ).alias("attrs"),
    )


def scan_polygons(perimeters: DataFrame, cfgs: dict[str, SourceConfig]) -> DataFrame:
    """Perimeter polygons as canonical raw records with repaired rings."""
    srcs = _sources_of(cfgs, "polygons")
    for c in srcs:
        check_mapping(perimeters, c)
    start = mapped_column(perimeters, srcs, "start_date").cast("date")
    end_raw = mapped_column(perimeters, srcs, "end_date").cast("date")
    s, e = dates.ordered_interval(start, end_raw)
    cleaned = rings.clean_rings(F.col("rings"))
    return (
        perimeters.select(
            F.col("perim_id").alias("raw_id"),
            "source",
            s.alias("start_day"),
            e.alias("end_day"),
            dates.day_start(s).alias("start_ts"),
            dates.day_end(e).alias("end_ts"),
            mapped_column(perimeters, srcs, "area").cast("double").alias("area_acres"),
            (mapped_column(perimeters, srcs, "area").cast("double") * ACRE_M2).alias("area_m2"),
            mapped_column(perimeters, srcs, "fire_id").cast("string").alias("fire_id"),
            mapped_column(perimeters, srcs, "fire_name").cast("string").alias("fire_name"),
            mapped_column(perimeters, srcs, "fire_type").cast("string").alias("fire_type"),
            cleaned.alias("rings"),
            attribute_map(
                perimeters, srcs, keep_out=("perim_id", "source", "rings")
            ).alias("attrs"),
        )
        .withColumn("n_rings", F.size("rings"))
        .withColumn("n_points", rings.count_points(F.col("rings")))
        .withColumn("valid_shape", F.col("n_rings") > 0)
    )
