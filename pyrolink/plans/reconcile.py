"""Stream reconciliation: fires of a stream's sources into events, their tables and exports.

A stream names sources and a date window.  The job builds every source's
fires (satellite clumps associated in space and time, incident reports by
incident number, perimeters by overlap and fire id), keeps the fires active
in the window, links them across sources within each seed source's location
and date uncertainty, takes events as connected components, resolves each
event's attributes from its highest-weighted members and spreads its area
over days and places from the clumps of its top growth-weight members.

Tables written under the output folder, partitioned by ``stream_id``:
``event``, ``event_fires`` (with a hash of each fire's state), ``event_links``
(the links between its fires), ``event_day`` and ``event_outline`` (the shapes
whose union is the event's outline, one a row).  Before writing, the stream's
stored events overlapping the window are purged; others are kept.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrolink import session
from pyrolink.functions import geo
from pyrolink.functions.geo import ACRE_M2
from pyrolink.functions.text import text_id, title_case
from pyrolink.operators import events as ev
from pyrolink.operators import export, purge
from pyrolink.operators import reconcile as rc
from pyrolink.operators.geometry import union_area_by_group
from pyrolink.operators.sequence import number_rows
from pyrolink.operators import clump
from pyrolink.plans import loads
from pyrolink.plans import perimeters as P
from pyrolink.plans import satellite as S
from pyrolink.plans.common import Inputs
from pyrolink.sources import configs as cfg
from pyrolink.sources import sinks

DEFAULT_STREAM_ID = 2
EVENT_TABLES = ("event", "event_fires", "event_links", "event_day", "event_outline")
FIRE_KEY = ["source", "fire_id"]
LINK_COLS = ["seed_source", "seed_id", "other_source", "other_id"]


@dataclass
class StreamFires:
    """Fires of a stream's sources with their shape members and growth clumps."""

    fires: DataFrame  # source, fire_id, start_date, end_date, area_m2, name, ftype, probability, state (hash that changes with the fire)
    members: DataFrame  # reconcile.MEMBER_COLS
    clumps: DataFrame  # source, fire_id, clump_id, start_date, end_date, area_m2, lon, lat
    detections: DataFrame | None  # source, fire_id, clump_id, day, method, frp


def _stored(spark: SparkSession, root: str, table: str, slugs) -> DataFrame:
    """Rows of the given sources in a loaded table (partition pruning by source)."""
    return spark.read.parquet(sinks.table_dir(root, table)).where(F.col("source").isin(list(slugs)))


def stream_fires(inp: Inputs, slugs, root: str) -> StreamFires:
    """Fires of the given sources, with shapes and growth clumps, from their loaded tables.

    Sources without loaded tables under ``root`` are loaded first.  Fire
    shapes are the members of their clumps: satellite detections as discs of
    their pixel radius grown by the clump radius, perimeters as their rings,
    incident reports and records of registered methods as discs sized by their area.
    """
    spark = inp.spark
    slugs = sorted(s for s in set(slugs) if s in inp.configs)
    if not slugs:
        raise ValueError("the stream has no registered source")
    loads.ensure_loaded(inp, root, slugs)
    methods = {s: inp.configs[s].ingest_method for s in slugs}
    fire = _stored(spark, root, "fire", slugs)
    clump_rows = _stored(spark, root, "clump", slugs)
    links = _stored(spark, root, "clump_fire", slugs)
    fires = fire.select(
        "source", "fire_id", "start_date", "end_date", "area_m2",
        F.col("fire_name").alias("name"), F.col("fire_type").alias("ftype"), "probability",
        "n_members",
    )
    members, clumps, dets = [], [], None

    sat = [s for s in slugs if methods[s] == "points"]
    if sat:
        raw = _stored(spark, root, "raw_points", sat)
        nodes = clump.detection_nodes(S.pixel_acres(inp, raw), inp.params, acres_col="pixel_acres")
        raw_links = _stored(spark, root, "raw_clump", sat).select(
            F.col("raw_id").alias("det_id"), "ingest_time", "clump_id"
        )
        m = nodes.join(raw_links, ["det_id", "ingest_time"]).join(links, ["clump_id", "source"])
        loc = union_area_by_group(m, group="clump_id", grow_col="grow")
        lon, lat = geo.unproject(F.col("cx"), F.col("cy"))
        clumps.append(
            clump_rows.where(F.col("source").isin(sat)).join(links, ["clump_id", "source"])
            .join(loc.select("clump_id", lon.alias("lon_c"), lat.alias("lat_c")), "clump_id")
            .select("source", "fire_id", "clump_id", "start_date", "end_date", "area_m2",
                    F.col("lon_c").alias("lon"), F.col("lat_c").alias("lat"))
        )
        members.append(
            rc.disc_members_xy(
                m.select("source", "fire_id", "x", "y", (F.col("r") + F.col("grow")).alias("r")).distinct()
            )
        )
        dets = raw.select(
            F.col("raw_id").alias("det_id"), "ingest_time", "source", F.col("start_day").alias("day"),
            F.col("attrs")["method"].alias("method"), F.col("attrs")["frp"].try_cast("double").alias("frp"),
        ).join(raw_links, ["det_id", "ingest_time"]).join(links, ["clump_id", "source"])

    rep = [s for s in slugs if methods[s] not in ("points", "polygons")]
    if rep:
        c = clump_rows.where(F.col("source").isin(rep)).join(links, ["clump_id", "source"])
        clumps.append(c.select("source", "fire_id", "clump_id", "start_date", "end_date", "area_m2", "lon", "lat"))
        members.append(
            rc.disc_members(
                c.select("source", "fire_id", "lon", "lat",
                         geo.radius_from_acres(F.col("area_m2") / ACRE_M2).alias("r"))
            )
        )

    pol = [s for s in slugs if methods[s] == "polygons"]
    if pol:
        c = clump_rows.where(F.col("source").isin(pol)).join(links, ["clump_id", "source"])
        clumps.append(c.select("source", "fire_id", "clump_id", "start_date", "end_date", "area_m2", "lon", "lat"))
        shapes = _stored(spark, root, "raw_polygons", pol).select(
            F.col("raw_id").alias("clump_id"), "source", "rings"
        ).join(links, ["clump_id", "source"])
        members.append(rc.polygon_members(shapes.select("source", "fire_id", "rings")))

    members, clumps = reduce(DataFrame.unionByName, members), reduce(DataFrame.unionByName, clumps)
    return StreamFires(_with_state(fires, members, clumps, inp.weights), members, clumps, dets)


def _with_state(fires: DataFrame, members: DataFrame, clumps: DataFrame, weights: DataFrame) -> DataFrame:
    """Fires with ``state``: a hash that changes with anything that an event takes from a fire or its source."""
    def summed(rows: DataFrame, name: str, *columns) -> DataFrame:
        # A sum doesn't depend on the order of rows, and repeated ones don't cancel out.
        return rows.groupBy(*FIRE_KEY).agg(F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).alias(name))

    shapes = summed(members, "shapes", *rc.MEMBER_COLS)
    places = summed(clumps, "places", "start_date", "end_date", F.round("area_m2"), F.round("lon", 6), F.round("lat", 6))
    source = weights.select("source", F.xxhash64(*[c for c in weights.columns if c != "source"]).alias("weights"))
    own = ["start_date", "end_date", F.round("area_m2"), "name", "ftype", "probability", "n_members"]
    return fires.join(shapes, FIRE_KEY, "left").join(places, FIRE_KEY, "left").join(F.broadcast(source), "source", "left").select(
        *[c for c in fires.columns if c != "n_members"], F.xxhash64(*own, "shapes", "places", "weights").alias("state")
    )


@dataclass
class Reconciled:
    stream: cfg.Stream
    events: DataFrame  # event key struct "event" and resolved attributes
    event_fires: DataFrame
    event_links: DataFrame
    event_days: DataFrame
    outlines: DataFrame
    detections: DataFrame | None


def reconcile(inp: Inputs, stream: cfg.Stream, root: str, exclude_fires: DataFrame | None = None) -> Reconciled:
    """Events of one stream from the loaded tables under ``root`` (not written)."""
    sf = stream_fires(inp, stream.source_slugs, root)
    fires = P.fires_in_window(sf.fires, stream.source_slugs, stream.window_start, stream.window_end)
    if exclude_fires is not None:
        fires = fires.join(exclude_fires.select("source", "fire_id"), ["source", "fire_id"], "left_anti")
    links = rc.link_edges(fires, sf.members, inp.weights).checkpoint()
    fe = rc.events_of(fires, links).checkpoint()
    return resolve(inp, stream, sf, fe, links)


def resolve(inp: Inputs, stream: cfg.Stream, sf: StreamFires, fe: DataFrame, links: DataFrame) -> Reconciled:
    """Event attributes, fire links and daily rows from fires labelled with their ``event``.

    ``fe``: the fire columns of :class:`StreamFires` plus ``event``, the
    struct(fire_id, source) of the event's smallest member fire.  ``links``:
    the links between those fires.
    """
    w = inp.weights
    m = fe.select("event", "source", "fire_id", "area_m2", "name", "ftype", "start_date", "end_date", "probability")
    attrs = ev.attributes(m, w)
    prob = ev.probability(m)
    growth = ev.top_weight(m, w, ("growth",)).select("event", "source", "fire_id")
    gc = sf.clumps.join(growth, ["source", "fire_id"]).select(
        "event", "clump_id", "start_date", "end_date", "area_m2",
        F.round("lon", 6).alias("lon"), F.round("lat", 6).alias("lat"),
    )
    fr = ev.day_fractions(gc)
    days = fr.join(attrs.select("event", "total_area_m2"), "event").select(
        "event", "day", "lon", "lat", (F.col("fraction") * F.col("total_area_m2")).alias("daily_area_m2")
    )
    span = days.groupBy("event").agg(F.min("day").alias("start_date"), F.max("day").alias("end_date"))
    event_id = F.xxhash64(F.lit(stream.stream_id), F.col("event.fire_id"), F.col("event.source"))
    events = (
        attrs.join(prob, "event").join(span, "event", "left")
        .withColumn("event_id", event_id)
        .withColumn("event_key", F.format_string("%s:%d", F.col("event.source"), F.col("event.fire_id")))
        .withColumn("stream_id", F.lit(stream.stream_id).cast("bigint"))
    )
    event_fires = fe.select(event_id.alias("event_id"), F.lit(stream.stream_id).cast("bigint").alias("stream_id"),
                            "source", "fire_id", "state")
    event_days = days.join(events.select("event", "event_id", "event_key"), "event").withColumn(
        "stream_id", F.lit(stream.stream_id).cast("bigint")
    )
    sid = F.lit(stream.stream_id).cast("bigint").alias("stream_id")
    seed = fe.select(event_id.alias("event_id"), F.col("source").alias("seed_source"), F.col("fire_id").alias("seed_id"))
    event_links = links.join(seed, ["seed_source", "seed_id"]).select("event_id", *LINK_COLS, sid)
    top = ev.top_weight(m, w, ("shape",)).select(event_id.alias("event_id"), *FIRE_KEY)
    outlines = sf.members.join(top, FIRE_KEY).select(
        "event_id", *FIRE_KEY, "kind", "x", "y", "r", "xs", "ys", "sizes", sid
    )
    dets = None
    if sf.detections is not None:
        dets = sf.detections.join(fe.select("source", "fire_id", "event"), ["source", "fire_id"]).join(
            events.select("event", "event_key"), "event"
        )
    return Reconciled(stream, events, event_fires, event_links, event_days, outlines, dets)


def write_events(spark: SparkSession, r: Reconciled, root: str, doomed: DataFrame | None = None) -> None:
    """Purge stored events, then write the new ones.

    ``doomed`` (event_id, stream_id) names the stored events to drop; by
    default every stored event of the stream overlapping its window.  Stored
    events that the run built again are replaced in any case.
    """
    s = r.stream
    new = {
        "event": r.events.select(
            "event_id", "event_key", "display_name", "start_date", "end_date", "total_area_m2", "probability",
            "fire_type", F.current_date().alias("create_date"), "stream_id",
        ),
        "event_fires": r.event_fires,
        "event_links": r.event_links,
        "event_outline": r.outlines,
        "event_day": r.event_days.select(
            "event_id", F.col("day").alias("event_date"), "lon", "lat", "daily_area_m2", "stream_id"
        ),
    }
    stored = stored_events(spark, root, s.stream_id)
    if stored is not None:
        if doomed is None:
            doomed = purge.doomed_events(stored["event"], s.stream_id, s.window_start, s.window_end, None)
        gone = doomed.select("event_id", "stream_id").unionByName(r.events.select("event_id", "stream_id"))
        kept = purge.purge(stored, gone)
        new |= {t: kept[t].select(*new[t].columns).unionByName(new[t]).checkpoint() for t in kept}
    write_event_tables(new, root, s.stream_id)


def stored_events(spark: SparkSession, root: str, stream_id: int) -> dict[str, DataFrame] | None:
    """The stored event tables of one stream, or None before its first run."""
    stored = {t: sinks.read_partition(spark, root, t, "stream_id", stream_id) for t in EVENT_TABLES}
    return None if stored["event"] is None else {t: rows for t, rows in stored.items() if rows is not None}


def described(stored: dict[str, DataFrame]) -> DataFrame:
    """Stored events with their number of fires and their smallest fire as key."""
    keys = stored["event_fires"].groupBy("event_id").agg(
        F.min(F.struct("fire_id", "source")).alias("first"), F.count(F.lit(1)).alias("n_fires")
    )
    return stored["event"].join(keys, "event_id").select(
        "event_id", F.col("first.source").alias("event_source"), F.col("first.fire_id").alias("event_fire_id"), "n_fires",
        "start_date", "end_date", "total_area_m2", "display_name", "fire_type", "probability",
    )


def write_event_tables(tables: dict[str, DataFrame], root: str, stream_id: int) -> None:
    """Replace one stream's rows in each given event table."""
    for name, df in tables.items():
        sinks.write_partition(df, root, name, "stream_id", stream_id)


def purge_events(spark: SparkSession, root: str, stream_id: int, window_start, window_end,
                 keep: DataFrame | None = None) -> DataFrame:
    """Rewrite a stream's event tables without its events in the window, sparing ``keep``; row counts per table."""
    stored = stored_events(spark, root, stream_id)
    if stored is None:
        raise ValueError(f"stream {stream_id} has no stored events")
    doomed = purge.doomed_events(stored["event"], stream_id, window_start, window_end, keep)
    after = {t: df.checkpoint() for t, df in purge.purge(stored, doomed).items()}
    counts = purge.purge_counts(stored, after)
    write_event_tables(after, root, stream_id)
    return counts


def reconcile_incremental(inp: Inputs, stream: cfg.Stream, root: str) -> DataFrame:
    """Bring a stream's stored events up to date after new deliveries, as one run over all rows would leave them.

    Whether two fires link depends on these two and their sources alone, so the
    stored links between unchanged fires still hold.  Only fires that are new or
    have changed in any way (moved, grown, merged, renamed) look for links
    again, in both directions and with each seed's own reach.  Events that lost
    a fire or are reached by a new link are built again from all their fires;
    all others stay as stored.  The order of deliveries makes no difference.

    Returns the stream's stored events after the run with ``status``:
    ``kept``, ``merged`` (built again with fires of stored events) or ``new``.
    Without stored events and links this is a full run.
    """
    spark, sid = inp.spark, stream.stream_id
    stored = stored_events(spark, root, sid)
    if stored is None or "event_links" not in stored:
        write_events(spark, reconcile(inp, stream, root), root)
        return sinks.read_partition(spark, root, "event", "stream_id", sid).withColumn("status", F.lit("new"))
    sf = stream_fires(inp, stream.source_slugs, root)
    sf.fires = sf.fires.checkpoint()
    fires = P.fires_in_window(sf.fires, stream.source_slugs, stream.window_start, stream.window_end)
    known = stored["event_fires"].select("event_id", *FIRE_KEY, "state")
    same = known.join(sf.fires, [*FIRE_KEY, "state"], "left_semi").select("event_id", *FIRE_KEY).checkpoint()
    changed = fires.join(same, FIRE_KEY, "left_anti").select(*FIRE_KEY).checkpoint()
    found = rc.link_edges(fires, sf.members, inp.weights, only_seeds=changed).unionByName(
        rc.link_edges(fires, sf.members, inp.weights, only_others=changed)
    ).distinct().checkpoint()

    ends = [found.select(F.col(f"{side}_source").alias("source"), F.col(f"{side}_id").alias("fire_id")) for side in ("seed", "other")]
    reached = same.join(ends[0].unionByName(ends[1]), FIRE_KEY, "left_semi").select("event_id")
    lost = known.join(same, FIRE_KEY, "left_anti").select("event_id")
    stale = reached.unionByName(lost).distinct().checkpoint()
    settled = same.join(stale, "event_id", "left_anti")
    todo = fires.join(settled, FIRE_KEY, "left_anti").checkpoint()

    links = stored["event_links"].join(stale, "event_id", "left_semi").select(*LINK_COLS)
    unchanged = todo.join(changed, FIRE_KEY, "left_anti")
    for side in ("seed", "other"):
        held = unchanged.select(F.col("source").alias(f"{side}_source"), F.col("fire_id").alias(f"{side}_id"))
        links = links.join(held, [f"{side}_source", f"{side}_id"], "left_semi")
    links = links.select(*LINK_COLS).unionByName(found).checkpoint()
    r = resolve(inp, stream, sf, rc.events_of(todo, links).checkpoint(), links)

    merged = r.event_fires.join(known.select(*FIRE_KEY), FIRE_KEY, "left_semi").select("event_id").distinct()
    status = r.events.select("event_id").join(merged.withColumn("merged", F.lit("merged")), "event_id", "left").select(
        "event_id", F.coalesce("merged", F.lit("new")).alias("status")
    ).checkpoint()
    write_events(spark, r, root, stale.withColumn("stream_id", F.lit(sid).cast("bigint")))
    out = sinks.read_partition(spark, root, "event", "stream_id", sid)
    return out.join(status, "event_id", "left").withColumn("status", F.coalesce("status", F.lit("kept")))


def _stream(inp: Inputs, stream_id: int) -> cfg.Stream:
    return cfg.load_stream(inp.t.stream_configs, inp.t.source_configs, stream_id)


def reconcile_stream(spark: SparkSession, data_dir: str, stream_id: int = DEFAULT_STREAM_ID,
                     root: str | None = None) -> DataFrame:
    """Reconcile one stream and write its event tables; returns the stream's events."""
    inp = Inputs(spark, data_dir)
    root = root or session.run_root(inp.spark, "stream")
    r = reconcile(inp, _stream(inp, stream_id), root)
    write_events(inp.spark, r, root)
    return sinks.read_partition(inp.spark, root, "event", "stream_id", stream_id)


def export_daily(inp: Inputs, r: Reconciled, root: str) -> tuple[DataFrame, DataFrame]:
    """Daily events and locations of a reconciled stream, written as CSV per day."""
    s = r.stream
    names = ev.source_names(
        r.event_fires.join(r.events.select("event_id", "event"), "event_id").select("event", "source"),
        inp.t.source_configs,
    )
    e = ev.in_window(r.events.where(F.col("start_date").isNotNull()), s.window_start, s.window_end).where(
        "in_overlap"
    ).join(names, "event")
    daily = export.daily_events(e, s.window_start, s.window_end, s.name)
    ids = number_rows(e.select("event_key", "display_name", "fire_type"), ["event_key"], "n").select(
        "event_key", text_id(export.EVENT_ID_PREFIX, F.col("n")).alias("id"),
        title_case(F.col("display_name")).alias("event_name"), "fire_type",
    )
    stats = None
    if r.detections is not None:
        stats = export.detection_stats(r.detections.select("event_key", "clump_id", "day", "method", "frp")
                                       .withColumnRenamed("clump_id", "clump")).select(
            "event_key", "day", "detect_cnt", "mean_frp"
        )
    locs = export.daily_locations(
        r.event_days.select("event_key", "day", "lon", "lat", "daily_area_m2"), ids, stats,
        s.window_start, s.window_end, s.name,
    )
    base = os.path.join(root, "exports", s.export_path.strip("/"))
    export.write_daily_csv(daily.drop("event_key"), os.path.join(base, "events"))
    export.write_daily_csv(locs.withColumn("day", F.col("date_time")), os.path.join(base, "locations"))
    return daily.drop("event_key"), locs


def export_stream_daily(spark: SparkSession, data_dir: str, stream_id: int = DEFAULT_STREAM_ID,
                        root: str | None = None) -> DataFrame:
    """Reconcile one stream and write its daily events and locations CSV files."""
    inp = Inputs(spark, data_dir)
    root = root or session.run_root(inp.spark, "stream")
    r = reconcile(inp, _stream(inp, stream_id), root)
    write_events(inp.spark, r, root)
    daily, _ = export_daily(inp, r, root)
    return daily


def reconcile_auto_streams(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Purge, reconcile and export every stream marked for automatic reconciliation."""
    inp = Inputs(spark, data_dir)
    root = root or session.run_root(inp.spark, "streams")
    reg = cfg.register_streams(inp.t.stream_configs, inp.t.source_configs)
    auto = inp.t.stream_configs.where("auto_reconcile").join(reg, "stream_id").select(
        "stream_id", "stream_slug", "resolved"
    ).orderBy("stream_id").collect()
    rows = []
    for a in auto:
        if not a["resolved"]:
            rows.append((a["stream_id"], a["stream_slug"], "unresolved", 0, 0, 0))
            continue
        r = reconcile(inp, _stream(inp, a["stream_id"]), root)
        write_events(inp.spark, r, root)
        daily, locs = export_daily(inp, r, root)
        n_ev = sinks.read_partition(inp.spark, root, "event", "stream_id", a["stream_id"]).count()
        rows.append((a["stream_id"], a["stream_slug"], "ok", n_ev, daily.count(), locs.count()))
    return inp.spark.createDataFrame(
        rows, "stream_id bigint, stream_slug string, status string, n_events bigint, "
              "n_event_day_rows bigint, n_location_rows bigint"
    )
