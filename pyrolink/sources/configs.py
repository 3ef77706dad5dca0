"""Source and stream registries.

A *source* is one feed of observations with its field mapping, processing
methods and reconciliation weights; a *stream* is a named set of sources and
a date window to reconcile.  Both registries are small dimension tables: they
are validated here, joined to the data by slug (broadcast only after their
size is checked) and read on the driver only to parameterise plans.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from pyrolink.functions.dates import parse_yyyymmdd
from pyrolink.functions.text import name_key, stream_slug

# Canonical fields every source maps to an input column ('' when unmapped).
CANONICAL_FIELDS = (
    "start_date",
    "end_date",
    "area",
    "fire_type",
    "fire_id",
    "fire_name",
    "lat",
    "lon",
)
INGEST_METHODS = ("points", "reports", "polygons")
DATA_POLICIES = ("append", "replace")
WEIGHT_KINDS = ("size", "shape", "growth", "name", "type")

# Largest registry that is shipped to every task as a broadcast.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is within ``max_rows``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


@dataclass(frozen=True)
class SourceConfig:
    """Driver-side view of one registered source (plan parameters only)."""

    source_id: int
    name: str
    slug: str
    ingest_method: str
    geometry_type: str
    clump_method: str
    assoc_method: str
    fire_type_method: str
    new_data_policy: str
    field_map: dict = field(hash=False, default_factory=dict)
    false_alarm_rate: float | None = None
    clump_radius: float | None = None
    pixel_threshold: int | None = None
    back_days: int = 0
    forward_days: int = 0
    small_fire_distance: float | None = None
    large_fire_distance: float | None = None
    size_threshold: float | None = None

    def mapped(self, canonical: str) -> str:
        return (self.field_map or {}).get(canonical) or ""


def load_source_configs(configs: DataFrame) -> dict[str, SourceConfig]:
    """Collect the source registry to the driver, keyed by slug.

    A registry over :data:`MAX_BROADCAST_ROWS` sources is refused.  Every
    per-source table (parameters, weights, display names) has one row per
    registered source, so this check is the size bound under which those
    tables are broadcast in joins.
    """
    names = SourceConfig.__dataclass_fields__.keys()
    out: dict[str, SourceConfig] = {}
    rows = configs.limit(MAX_BROADCAST_ROWS + 1).collect()
    if len(rows) > MAX_BROADCAST_ROWS:
        raise ValueError(f"the source registry holds more than {MAX_BROADCAST_ROWS} sources")
    for row in rows:
        d = row.asDict()
        out[d["slug"]] = SourceConfig(**{k: d.get(k) for k in names})
    return out


def register_sources(configs: DataFrame, ingest_methods: Iterable[str] = INGEST_METHODS) -> DataFrame:
    """Normalise and validate source rows into the registry with weights.

    A row is valid when its methods and data policy are known, all canonical
    field keys are present, the required mappings are non-empty for its
    geometry and ingest method, and no other row has the same name key.
    """
    fm = F.col("field_map")
    has_all = F.lit(True)
    for k in CANONICAL_FIELDS:
        has_all = has_all & F.coalesce(F.array_contains(F.map_keys(fm), k), F.lit(False))

    def filled(k: str) -> Column:
        return F.coalesce(F.length(fm[k]) > 0, F.lit(False))

    point = F.lower(F.trim(F.col("geometry_type"))) == "point"
    rep_poly = F.col("ingest_method").isin("reports", "polygons")
    required = (
        filled("start_date")
        & (~point | (filled("lat") & filled("lon")))
        & (~rep_poly | (filled("area") & filled("fire_id") & filled("fire_name")))
    )
    nk = name_key(F.col("name"))
    dup = F.count(F.lit(1)).over(Window.partitionBy(nk)) > 1
    valid = (
        F.col("ingest_method").isin(*ingest_methods)
        & F.col("new_data_policy").isin(*DATA_POLICIES)
        & has_all
        & required
        & ~dup
    )
    return configs.select(
        "source_id",
        nk.alias("name_key"),
        "slug",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        "false_alarm_rate",
        "size_weight",
        "shape_weight",
        "growth_weight",
        "name_weight",
        "type_weight",
        "start_date_uncertainty",
        "end_date_uncertainty",
        (F.col("location_uncertainty") * 1000.0 / 2.0).alias("location_radius_m"),
    )


def weights(configs: DataFrame) -> DataFrame:
    """Per-source weight row used by reconciliation (keyed by ``source`` slug)."""
    return configs.select(
        F.col("slug").alias("source"),
        F.trim(F.col("name")).alias("source_name"),
        "false_alarm_rate",
        "size_weight",
        "shape_weight",
        "growth_weight",
        "name_weight",
        "type_weight",
        F.coalesce("start_date_uncertainty", F.lit(0)).alias("start_unc_days"),
        F.coalesce("end_date_uncertainty", F.lit(0)).alias("end_unc_days"),
        (F.col("location_uncertainty") * 1000.0 / 2.0).alias("location_radius_m"),
    )


def stream_source_matches(streams: DataFrame, configs: DataFrame) -> DataFrame:
    """Resolve each stream's listed source names against the registry.

    One row per (stream_id, position) with the single matching source id, or
    status ``missing`` / ``ambiguous``.
    """
    listed = streams.select(
        "stream_id", F.posexplode("sources").alias("pos0", "listed_name")
    ).withColumn("position", F.col("pos0") + 1)
    reg = configs.select(
        name_key(F.col("name")).alias("nk"), F.col("source_id").alias("sid")
    )
    joined = listed.join(
        F.broadcast(reg), name_key(F.col("listed_name")) == F.col("nk"), "left"
    )
    agg = joined.groupBy("stream_id", "position", "listed_name").agg(
        F.count("sid").alias("n"), F.min("sid").alias("sid")
    )
    return agg.select(
        "stream_id",
        F.col("position").cast("int").alias("position"),
        "listed_name",
        F.when(F.col("n") == 1, F.col("sid")).alias("matched_id"),
        F.when(F.col("n") == 1, "ok")
        .when(F.col("n") == 0, "missing")
        .otherwise("ambiguous")
        .alias("status"),
    )


def register_streams(streams: DataFrame, configs: DataFrame) -> DataFrame:
    """Stream registry: slug, parsed window, resolved source ids and status."""
    matches = stream_source_matches(streams, configs)
    per = matches.groupBy("stream_id").agg(
        F.array_sort(F.array_distinct(F.collect_list("matched_id"))).alias("source_ids"),
        F.min(F.col("status") == "ok").alias("all_ok"),
    )
    slug = stream_slug(F.col("name"))
    dup = F.count(F.lit(1)).over(Window.partitionBy(slug)) > 1
    base = streams.select(
        "stream_id",
        slug.alias("stream_slug"),
        parse_yyyymmdd(F.col("start_date")).alias("window_start"),
        parse_yyyymmdd(F.col("end_date")).alias("window_end"),
        dup.alias("dup"),
    )
    out = base.join(per, "stream_id", "left")
    return out.select(
        "stream_id",
        "stream_slug",
        "window_start",
        "window_end",
        F.coalesce("source_ids", F.array().cast("array<bigint>")).alias("source_ids"),
        (F.coalesce("all_ok", F.lit(True)) & ~F.col("dup")).alias("resolved"),
    )


@dataclass(frozen=True)
class Stream:
    """Driver-side view of one stream: window and resolved source slugs."""

    stream_id: int
    name: str
    slug: str
    window_start: object
    window_end: object
    source_slugs: tuple
    export_path: str
    auto_reconcile: bool


def load_stream(streams: DataFrame, configs: DataFrame, stream_id: int) -> Stream:
    """Resolve one stream; unknown or ambiguous source names are an error."""
    reg = register_streams(streams.where(F.col("stream_id") == stream_id), configs)
    rows = reg.collect()
    if not rows:
        raise ValueError(f"stream {stream_id} is not registered")
    r = rows[0]
    if not r["resolved"]:
        bad = (
            stream_source_matches(streams.where(F.col("stream_id") == stream_id), configs)
            .where(F.col("status") != "ok")
            .collect()
        )
        names = ", ".join(f"{b['listed_name']!r} ({b['status']})" for b in bad)
        raise ValueError(f"stream {stream_id} cannot be reconciled: {names or 'duplicate slug'}")
    srow = streams.where(F.col("stream_id") == stream_id).first()
    ids = list(r["source_ids"])
    slugs = [
        s["slug"]
        for s in configs.where(F.col("source_id").isin(ids)).select("slug").collect()
    ]
    return Stream(
        stream_id=stream_id,
        name=srow["name"],
        slug=r["stream_slug"],
        window_start=r["window_start"],
        window_end=r["window_end"],
        source_slugs=tuple(sorted(slugs)),
        export_path=srow["export_path"],
        auto_reconcile=bool(srow["auto_reconcile"]),
    )


def source_params(configs: DataFrame) -> DataFrame:
    """Processing parameters per source slug (column ``source``), for broadcast joins."""
    return configs.select(
        F.col("slug").alias("source"),
        "clump_radius",
        "pixel_threshold",
        F.coalesce("back_days", F.lit(0)).alias("back_days"),
        F.coalesce("forward_days", F.lit(0)).alias("forward_days"),
        "small_fire_distance",
        "large_fire_distance",
        "size_threshold",
        "false_alarm_rate",
        "new_data_policy",
    )
