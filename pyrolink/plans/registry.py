"""Registry jobs: validated source and stream registries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from pyrolink import session
from pyrolink.sources import configs as cfg
from pyrolink.sources import sinks
from pyrolink.sources.tables import Tables


def write_sources(configs: DataFrame, root: str, ingest_methods: Iterable[str] = cfg.INGEST_METHODS) -> DataFrame:
    """Write the source registry, with each row's validity, and the weight table; returns the registry."""
    sinks.write_table(cfg.register_sources(configs, ingest_methods), root, "source")
    sinks.write_table(cfg.weights(configs), root, "weights")
    return configs.sparkSession.read.parquet(sinks.table_dir(root, "source"))


def write_streams(streams: DataFrame, configs: DataFrame, root: str) -> DataFrame:
    """Write the stream registry and return it."""
    sinks.write_table(cfg.register_streams(streams, configs), root, "stream")
    return configs.sparkSession.read.parquet(sinks.table_dir(root, "stream"))


def register_sources(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Source registry with validity, weights and the location radius, written with the weight table."""
    t = Tables(spark, data_dir)
    return write_sources(t.source_configs, root or session.run_root(t.spark, "registry"))


def register_streams(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream registry: slug, window and resolved source ids, written as a table."""
    t = Tables(spark, data_dir)
    return write_streams(t.stream_configs, t.source_configs, root or session.run_root(t.spark, "registry"))


def stream_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed source name of each stream with its match status."""
    t = Tables(spark, data_dir)
    return cfg.stream_source_matches(t.stream_configs, t.source_configs)


# Reference SQL: each listed source name of each stream against the registry
# (lower-cased, trimmed names), with the match status.
STREAM_SOURCES_SQL = """
WITH l AS (SELECT stream_id, unnest(sources) AS listed_name,
                  generate_subscripts(sources, 1) AS position FROM stream_configs),
m AS (SELECT l.stream_id, l.position, l.listed_name, c.source_id
      FROM l LEFT JOIN source_configs c ON lower(trim(c.name)) = lower(trim(l.listed_name)))
SELECT stream_id, CAST(position AS INTEGER) AS position, listed_name,
       CASE WHEN count(source_id) = 1 THEN min(source_id) END AS matched_id,
       CASE count(source_id) WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'ambiguous' END AS status
FROM m GROUP BY stream_id, position, listed_name
"""

# Reference SQL: stream registry rows with slug, window, matched source ids
# and whether every listed name resolved to exactly one source.
REGISTER_STREAMS_SQL = f"""
WITH m AS ({STREAM_SOURCES_SQL}),
per AS (SELECT stream_id, list_sort(list_distinct(list(matched_id) FILTER (WHERE matched_id IS NOT NULL)))
               AS source_ids, bool_and(status = 'ok') AS all_ok
        FROM m GROUP BY stream_id),
b AS (SELECT stream_id, regexp_replace(lower(trim(name)), '\\s+', '-', 'g') AS stream_slug,
             CASE WHEN regexp_full_match(trim(start_date), '[0-9]{{8}}')
                  THEN CAST(try_strptime(trim(start_date), '%Y%m%d') AS DATE) END AS window_start,
             CASE WHEN regexp_full_match(trim(end_date), '[0-9]{{8}}')
                  THEN CAST(try_strptime(trim(end_date), '%Y%m%d') AS DATE) END AS window_end
      FROM stream_configs),
d AS (SELECT *, count(*) OVER (PARTITION BY stream_slug) > 1 AS dup FROM b)
SELECT stream_id, stream_slug, window_start, window_end,
       coalesce(source_ids, CAST([] AS BIGINT[])) AS source_ids,
       coalesce(all_ok, true) AND NOT dup AS resolved
FROM d LEFT JOIN per USING (stream_id)
"""
