"""Source loads: scan, validate, clump and associate one source; write its tables.

Each source names its ingest method in its configuration (``points``,
``reports`` or ``polygons``); :data:`LOADERS` maps the name to the load, and
users may register a whole load of their own with :func:`register_loader`, or
single stages with :func:`register_method`.  A load writes,
under the output folder, partitioned by source:

* ``raw_points``, ``raw_reports``, ``raw_polygons``: canonical raw records
  with the attribute map, one table per ingest method (policy: replace or append);
* ``raw_clump``: raw-to-clump links (raw_id, ingest_time for detections),
  ``clump``: clumps;
* ``clump_fire``: clump-to-fire links, ``fire``: fires;
* ``fire_type_votes``: how many detections of a satellite fire have its type;
* ``ingest_log``: rows read, dropped by rule and kept (appended per run);

plus the ``source`` and ``weights`` registries.  Clumps and fires are always
recomputed from every stored raw row of the source, so ``append`` keeps them
consistent with the accumulated records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrolink import session
from pyrolink.functions import rings as R
from pyrolink.functions.geo import ACRE_M2, unproject, valid_lat_lon
from pyrolink.operators import ingest
from pyrolink.operators.assoc import id_islands
from pyrolink.plans import ground as G
from pyrolink.plans import perimeters as P
from pyrolink.plans import registry
from pyrolink.plans import satellite as S
from pyrolink.plans.common import Inputs
from pyrolink.sources import configs as cfg
from pyrolink.sources import scan, sinks
from pyrolink.sources.scan import SATELLITE_FIRE_NAME

Loader = Callable[[Inputs, cfg.SourceConfig, str], DataFrame]


def _log(raw: DataFrame, slug: str, bad_date, bad_area, bad_loc, root: str) -> None:
    """Append one ingest-log row: counts per drop rule (first failing rule)."""
    a = raw.select(
        F.coalesce(bad_date, F.lit(False)).alias("d"),
        F.coalesce(bad_area, F.lit(False)).alias("a"),
        F.coalesce(bad_loc, F.lit(False)).alias("l"),
    )
    row = a.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(F.col("d"), 1)).alias("bad_date"),
        F.count(F.when(~F.col("d") & F.col("a"), 1)).alias("bad_area"),
        F.count(F.when(~F.col("d") & ~F.col("a") & F.col("l"), 1)).alias("bad_location"),
        F.count(F.when(~F.col("d") & ~F.col("a") & ~F.col("l"), 1)).alias("rows_kept"),
    ).withColumn("source", F.lit(slug)).withColumn("logged_at", F.current_timestamp())
    sinks.write_partition(row, root, "ingest_log", "source", slug, "append")


def _stored(spark: SparkSession, root: str, table: str, slug: str) -> DataFrame:
    df = sinks.read_partition(spark, root, table, "source", slug)
    if df is None:
        raise RuntimeError(f"table {table} was not written")
    return df


def load_points(inp: Inputs, c: cfg.SourceConfig, root: str, detections: DataFrame | None = None) -> DataFrame:
    """Load one satellite feed; returns its fire table."""
    spark = inp.spark
    det = inp.t.detections if detections is None else detections
    raw = scan.scan_points(det.where(F.col("source") == c.slug), {c.slug: c})
    _log(raw, c.slug, raw["start_day"].isNull(), F.lit(False), ~valid_lat_lon(raw["lat"], raw["lon"]), root)
    sinks.write_partition(ingest.valid_points(raw), root, "raw_points", "source", c.slug, c.new_data_policy)
    stored = _stored(spark, root, "raw_points", c.slug)
    run = S.run(inp, c.slug, pixel=True, count_rows=True, valid=stored)
    sinks.write_partition(
        run.clumped.select(F.col("det_id").alias("raw_id"), "ingest_time", "clump_id", "source"),
        root, "raw_clump", "source", c.slug,
    )
    clumps = run.clumps
    clump_rows = clumps.select(
        "clump_id", F.col("day").alias("start_date"), F.col("day").alias("end_date"),
        F.col("n_detections").alias("n_members"), (F.col("acres_sum") * ACRE_M2).alias("area_m2"),
        F.lit(None).cast("double").alias("lon"), F.lit(None).cast("double").alias("lat"),
        F.lit("").alias("fire_key"), "source",
    )
    _write_clumps(clump_rows, clumps.select("clump_id", "fire_id", "source"), root, c.slug)
    types = S.fire_types(
        S.detection_types(inp, c, stored).join(
            run.clumped.select("det_id", "ingest_time", "clump_id").join(
                clumps.select("clump_id", "fire_id"), "clump_id"),
            ["det_id", "ingest_time"],
        )
    )
    sinks.write_partition(types.withColumn("source", F.lit(c.slug)), root, "fire_type_votes", "source", c.slug)
    fires = clumps.groupBy("fire_id", "source").agg(
        F.min("day").alias("start_date"),
        F.max("day").alias("end_date"),
        F.count(F.lit(1)).alias("n_clumps"),
        F.sum("n_detections").alias("n_members"),
        (F.sum("acres_sum") * ACRE_M2).alias("area_m2"),
    ).join(
        _stored(spark, root, "fire_type_votes", c.slug).select("fire_id", "fire_type"), "fire_id", "left"
    ).select(
        "fire_id", F.lit("").alias("fire_key"), "start_date", "end_date", "n_clumps", "n_members", "area_m2",
        F.lit(SATELLITE_FIRE_NAME).alias("fire_name"), "fire_type",
        F.lit(1 - (c.false_alarm_rate or 0.0)).alias("probability"), "source",
    )
    sinks.write_partition(fires, root, "fire", "source", c.slug)
    return _stored(spark, root, "fire", c.slug).select(
        "fire_id", "source", "start_date", "end_date", "n_clumps",
        F.col("n_members").alias("n_detections"), "area_m2", "probability",
    )


def load_reports(inp: Inputs, c: cfg.SourceConfig, root: str) -> DataFrame:
    """Load one incident-report source; returns its fire table."""
    spark = inp.spark
    raw = scan.scan_reports(inp.t.incident_reports.where(F.col("source") == c.slug), c)
    _log(raw, c.slug, raw["start_day"].isNull(), ~ingest.area_ok(raw["area_acres"]),
         ~valid_lat_lon(raw["lat"], raw["lon"]), root)
    valid = ingest.valid_reports(raw, override=True)
    sinks.write_partition(valid.drop("area_m2"), root, "raw_reports", "source", c.slug, c.new_data_policy)
    stored = ingest.valid_reports(_stored(spark, root, "raw_reports", c.slug).drop("start_date", "end_date"), override=True)
    f = G.ground_fires(inp, stored)
    clumps = f.select(
        F.col("row_id").alias("clump_id"), "start_date", "end_date", F.lit(1).cast("bigint").alias("n_members"),
        "area_m2", "lon", "lat", "fire_key", "fire_id", "source",
    )
    sinks.write_partition(
        clumps.select(F.col("clump_id").alias("raw_id"), F.lit(None).cast("timestamp").alias("ingest_time"),
                      "clump_id", "source"),
        root, "raw_clump", "source", c.slug,
    )
    _write_clumps(clumps.drop("fire_id"), clumps.select("clump_id", "fire_id", "source"), root, c.slug)
    t = G.fire_table(f)
    fires = t.select(
        "fire_id", "fire_key", "start_date", "end_date", F.col("n_reports").alias("n_clumps"),
        F.col("n_reports").alias("n_members"), "area_m2", "fire_name", "fire_type", "probability", "source",
    )
    sinks.write_partition(fires, root, "fire", "source", c.slug)
    return _stored(spark, root, "fire", c.slug).select(
        "fire_id", "fire_key", "start_date", "end_date", F.col("n_members").alias("n_reports"), "area_m2",
        "fire_name", "fire_type", "probability",
    )


def load_polygons(inp: Inputs, c: cfg.SourceConfig, root: str) -> DataFrame:
    """Load one perimeter source; returns its fire table."""
    spark = inp.spark
    raw = scan.scan_polygons(inp.t.perimeters.where(F.col("source") == c.slug), {c.slug: c})
    _log(raw, c.slug, raw["start_day"].isNull(), ~ingest.area_ok(raw["area_acres"]), ~raw["valid_shape"], root)
    sinks.write_partition(ingest.valid_polygons(raw).drop("start_date", "end_date"), root, "raw_polygons", "source",
                          c.slug, c.new_data_policy)
    stored = ingest.valid_polygons(_stored(spark, root, "raw_polygons", c.slug))
    f, _ = P.perimeter_fires(inp, P.perimeter_records(inp, stored))
    lon, lat = unproject(F.col("centre.x"), F.col("centre.y"))
    clumps = f.withColumn("centre", R.centroid(R.project_rings(F.col("rings")))).select(
        F.col("row_id").alias("clump_id"), "start_date", "end_date", F.lit(1).cast("bigint").alias("n_members"),
        "area_m2", lon.alias("lon"), lat.alias("lat"), "fire_key", "fire_id", "source",
    )
    sinks.write_partition(
        clumps.select(F.col("clump_id").alias("raw_id"), F.lit(None).cast("timestamp").alias("ingest_time"),
                      "clump_id", "source"),
        root, "raw_clump", "source", c.slug,
    )
    _write_clumps(clumps.drop("fire_id"), clumps.select("clump_id", "fire_id", "source"), root, c.slug)
    t = P.fire_table(f)
    fkey = f.groupBy("fire_id").agg(F.min("fire_key").alias("fire_key"))
    names = G.modal_value(f, "fire_id", "name", "fire_name")
    types = G.modal_value(f, "fire_id", "ftype", "fire_type")
    fires = t.join(fkey, "fire_id").join(names, "fire_id", "left").join(types, "fire_id", "left").select(
        "fire_id", "fire_key", "start_date", "end_date", F.col("n_perimeters").alias("n_clumps"),
        F.col("n_perimeters").alias("n_members"), "area_m2", "fire_name", "fire_type", "probability", "source",
    )
    sinks.write_partition(fires, root, "fire", "source", c.slug)
    return _stored(spark, root, "fire", c.slug).select(
        "fire_id", "start_date", "end_date", F.col("n_members").alias("n_perimeters"), "area_m2", "probability"
    )


def load_by_stages(inp: Inputs, c: cfg.SourceConfig, root: str) -> DataFrame:
    """Load a source by the ingest, clump and association methods that it names; returns its fire table.

    Areas are summed, dates span all records, and a clump lies at the mean
    position of its records.  Blank keys of records stay blank.
    """
    spark, by = inp.spark, {stage: METHODS[stage][name] for stage, name in _stage_names(c).items()}
    optional = {"fire_key": "string", "fire_name": "string", "fire_type": "string", "lon": "double", "lat": "double"}
    records = by["ingest"](inp, c)
    for name, kind in optional.items():
        if name not in records.columns:
            records = records.withColumn(name, F.lit(None).cast(kind))
    records = records.withColumn("source", F.lit(c.slug))
    raw_table = f"raw_{c.ingest_method}"
    sinks.write_partition(records, root, raw_table, "source", c.slug, c.new_data_policy)
    stored = _stored(spark, root, raw_table, c.slug)
    raw_clump = by["clump"](stored, c).select(
        "raw_id", F.lit(None).cast("timestamp").alias("ingest_time"), "clump_id", F.lit(c.slug).alias("source")
    )
    sinks.write_partition(raw_clump, root, "raw_clump", "source", c.slug)
    members = stored.join(_stored(spark, root, "raw_clump", c.slug).select("raw_id", "clump_id"), "raw_id")
    clumps = members.groupBy("clump_id", "source").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"),
        F.count(F.lit(1)).alias("n_members"), F.sum("area_m2").alias("area_m2"),
        F.avg("lon").alias("lon"), F.avg("lat").alias("lat"),
        F.coalesce(F.min("fire_key"), F.lit("")).alias("fire_key"),
    ).select("clump_id", "start_date", "end_date", "n_members", "area_m2", "lon", "lat", "fire_key", "source")
    sinks.write_partition(clumps, root, "clump", "source", c.slug)
    clumps = _stored(spark, root, "clump", c.slug)
    links = by["association"](clumps, c).select("clump_id", "fire_id", F.lit(c.slug).alias("source"))
    sinks.write_partition(links, root, "clump_fire", "source", c.slug)
    links = _stored(spark, root, "clump_fire", c.slug).select("clump_id", "fire_id")
    of_fire = members.join(links, "clump_id")
    fires = clumps.join(links, "clump_id").groupBy("fire_id").agg(
        F.min("fire_key").alias("fire_key"), F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"),
        F.count(F.lit(1)).alias("n_clumps"), F.sum("n_members").alias("n_members"), F.sum("area_m2").alias("area_m2"),
    )
    for name in ("fire_name", "fire_type"):
        value = of_fire.select("fire_id", F.trim(name).alias("value"))
        fires = fires.join(G.modal_value(value, "fire_id", "value", name), "fire_id", "left")
    fires = fires.select(
        "fire_id", "fire_key", "start_date", "end_date", "n_clumps", "n_members", "area_m2", "fire_name", "fire_type",
        F.lit(1 - (c.false_alarm_rate or 0.0)).alias("probability"), F.lit(c.slug).alias("source"),
    )
    sinks.write_partition(fires, root, "fire", "source", c.slug)
    return _stored(spark, root, "fire", c.slug)


def identity_clumps(records: DataFrame, c: cfg.SourceConfig) -> DataFrame:
    """Every record is a clump of its own."""
    return records.select("raw_id", F.col("raw_id").alias("clump_id"))


def incident_fires(clumps: DataFrame, c: cfg.SourceConfig) -> DataFrame:
    """Clumps with the same key whose dates meet within the source's window are one fire."""
    gap = F.lit(max(c.back_days or 0, c.forward_days or 0))
    rows = clumps.select("source", F.col("clump_id").alias("row_id"), "fire_key", "start_date", "end_date", gap.alias("gap"))
    return id_islands(rows, "gap").select(F.col("row_id").alias("clump_id"), "fire_id")


# Methods by stage and name, for loads that run stage by stage.
METHODS: dict[str, dict[str, Callable[..., DataFrame]]] = {
    "ingest": {},
    "clump": {"identity": identity_clumps},
    "association": {"incident_id": incident_fires},
}


def register_method(stage: str, name: str, method: Callable[..., DataFrame]) -> None:
    """Make ``name`` usable as the ingest, clump or association method of sources.

    * ``ingest(inputs, config)`` returns valid records: ``raw_id``,
      ``start_date``, ``end_date``, ``area_m2`` and, where known, ``fire_key``,
      ``fire_name``, ``fire_type``, ``lon`` and ``lat``;
    * ``clump(records, config)`` returns ``raw_id`` and ``clump_id``;
    * ``association(clumps, config)`` returns ``clump_id`` and ``fire_id``.

    Ids are longs, and every record and clump appears once.
    """
    if stage not in METHODS:
        raise ValueError(f"unknown stage {stage!r}; expected one of {tuple(METHODS)}")
    METHODS[stage][name] = method


def _stage_names(c: cfg.SourceConfig) -> dict[str, str]:
    return {"ingest": c.ingest_method, "clump": c.clump_method, "association": c.assoc_method}


def _write_clumps(clumps: DataFrame, links: DataFrame, root: str, slug: str) -> None:
    sinks.write_partition(clumps, root, "clump", "source", slug)
    sinks.write_partition(links, root, "clump_fire", "source", slug)


LOADERS: dict[str, Loader] = {
    "points": load_points,
    "reports": load_reports,
    "polygons": load_polygons,
}


# Clump and association methods that each built-in load carries out.
BUILT_IN_METHODS = {
    "points": ("daily_overlap", "space_time"),
    "reports": ("identity", "incident_id"),
    "polygons": ("identity", "perimeter"),
}


def register_loader(method: str, loader: Loader) -> None:
    """Make ``method`` usable as an ingest method name in source configurations.

    A registered loader runs the whole load of its sources, including their
    clumping and association, whatever method names they configure.
    """
    LOADERS[method] = loader
    BUILT_IN_METHODS.pop(method, None)


def loader_for(c: cfg.SourceConfig) -> Loader:
    """The load of a source by its configured method names; unknown names are an error."""
    if c.ingest_method in METHODS["ingest"]:
        for stage, name in _stage_names(c).items():
            if name not in METHODS[stage]:
                raise ValueError(f"source {c.slug}: unknown {stage} method {name!r}")
        return load_by_stages
    if c.ingest_method not in LOADERS:
        raise ValueError(f"source {c.slug}: unknown ingest method {c.ingest_method!r}")
    built_in = BUILT_IN_METHODS.get(c.ingest_method)
    if built_in is not None and (c.clump_method, c.assoc_method) != built_in:
        raise ValueError(
            f"source {c.slug}: {c.ingest_method} loads clump by {built_in[0]!r} and associate by "
            f"{built_in[1]!r}, not {c.clump_method!r} and {c.assoc_method!r}"
        )
    return LOADERS[c.ingest_method]


def register(inp: Inputs, root: str) -> None:
    """Write the source registry and the weight table; invalid rows are an error."""
    reg = registry.write_sources(inp.t.source_configs, root, {*LOADERS, *METHODS["ingest"]})
    bad = reg.where(~F.col("valid")).select("source_id", "slug").collect()
    if bad:
        names = ", ".join(f"{b['slug']} (id {b['source_id']})" for b in bad)
        raise ValueError(f"invalid source configuration rows: {names}")


def load_source(spark: SparkSession, data_dir: str, slug: str, root: str | None = None) -> DataFrame:
    """Register the sources and load ``slug`` with its configured method."""
    inp = Inputs(spark, data_dir)
    root = root or session.run_root(inp.spark, "loads")
    if slug not in inp.configs:
        raise ValueError(f"source {slug!r} is not registered")
    c = inp.configs[slug]
    load = loader_for(c)
    register(inp, root)
    return load(inp, c, root)


def stored_fires(spark: SparkSession, root: str, slug: str) -> DataFrame:
    """The loaded fires of one source."""
    return _stored(spark, root, "fire", slug)


def has_source(spark: SparkSession, root: str, slug: str) -> bool:
    """Whether ``slug`` has a loaded fire table partition under ``root``."""
    return session.path_exists(spark, sinks.partition_dir(root, "fire", "source", slug))


def load_sources(inp: Inputs, root: str, slugs) -> None:
    """Load each registered source of ``slugs`` from ``inp`` under its data policy."""
    todo = [s for s in sorted(set(slugs)) if s in inp.configs]
    if not todo:
        return
    register(inp, root)
    for slug in todo:
        c = inp.configs[slug]
        loader_for(c)(inp, c, root)


def ensure_loaded(inp: Inputs, root: str, slugs) -> None:
    """Load each registered source of ``slugs`` that has no fire table yet under ``root``."""
    load_sources(inp, root, [s for s in set(slugs) if s in inp.configs and not has_source(inp.spark, root, s)])


def load_satellite_source(spark: SparkSession, data_dir: str, slug: str = "sat_grass") -> DataFrame:
    """Load one satellite feed end to end and return its fires."""
    return load_source(spark, data_dir, slug)


def satellite_fire_types(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every satellite feed and return each fire's most common detection type with its votes."""
    inp = Inputs(spark, data_dir)
    root = root or session.run_root(inp.spark, "loads")
    slugs = [c.slug for c in inp.sources_by_method("points")]
    load_sources(inp, root, slugs)
    votes = spark.read.parquet(sinks.table_dir(root, "fire_type_votes")).where(F.col("source").isin(slugs))
    return votes.select("fire_id", "source", "fire_type", "n_detections", "n_typed", "n_votes")


def load_ground_source(spark: SparkSession, data_dir: str, slug: str = "ground_reports") -> DataFrame:
    """Load the incident-report source end to end and return its fires."""
    return load_source(spark, data_dir, slug)


def load_perimeter_source(spark: SparkSession, data_dir: str, slug: str = "perim_ops") -> DataFrame:
    """Load one perimeter source end to end and return its fires."""
    return load_source(spark, data_dir, slug)


def load_sources_by_config(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every registered source by its configured methods; counts per slug."""
    inp = Inputs(spark, data_dir)
    root = root or session.run_root(inp.spark, "loads")
    register(inp, root)
    rows = []
    loaders = {slug: loader_for(c) for slug, c in inp.configs.items()}
    for slug, c in sorted(inp.configs.items()):
        loaders[slug](inp, c, root)
        counts = []
        # A registered load may keep its raw records elsewhere; each has a link to its clump.
        own_table = session.path_exists(inp.spark, sinks.table_dir(root, f"raw_{c.ingest_method}"))
        for table in (f"raw_{c.ingest_method}" if own_table else "raw_clump", "clump", "fire"):
            counts.append(_stored(inp.spark, root, table, slug).count())
        rows.append((slug, *counts))
    return inp.spark.createDataFrame(rows, "slug string, raw_rows bigint, clumps bigint, fires bigint")
