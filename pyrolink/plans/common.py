"""Shared plan steps: tables, registries and canonical records of one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrolink.operators import ingest
from pyrolink.sources import configs as cfg
from pyrolink.sources import scan
from pyrolink.sources.tables import Tables


class Inputs:
    """Input tables of one data folder with their registries and canonical scans."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.t = Tables(spark, data_dir)
        self.spark = self.t.spark

    @cached_property
    def configs(self) -> dict[str, cfg.SourceConfig]:
        return cfg.load_source_configs(self.t.source_configs)

    @cached_property
    def params(self) -> DataFrame:
        """Per-source parameters; size bounded by the registry check of :attr:`configs`."""
        self._require_sources()
        return cfg.source_params(self.t.source_configs)

    @cached_property
    def weights(self) -> DataFrame:
        """Per-source weights; size bounded by the registry check of :attr:`configs`."""
        self._require_sources()
        return cfg.weights(self.t.source_configs)

    def _require_sources(self) -> None:
        if not self.configs:
            raise ValueError("no sources are registered")

    def sources_by_method(self, method: str) -> list[cfg.SourceConfig]:
        return [c for c in self.configs.values() if c.ingest_method == method]

    def ground_config(self, slug: str = "ground_reports") -> cfg.SourceConfig:
        if slug not in self.configs:
            raise ValueError(f"source {slug!r} is not registered")
        return self.configs[slug]

    @cached_property
    def raw_points(self) -> DataFrame:
        return scan.scan_points(self.t.detections, self.configs)

    @cached_property
    def raw_reports(self) -> DataFrame:
        """Canonical ground records of every report source present in the table."""
        frames = []
        for c in self.sources_by_method("reports"):
            frames.append(
                scan.scan_reports(self.t.incident_reports.where(F.col("source") == c.slug), c)
            )
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    @cached_property
    def raw_polygons(self) -> DataFrame:
        return scan.scan_polygons(self.t.perimeters, self.configs)

    @cached_property
    def valid_points(self) -> DataFrame:
        return ingest.valid_points(self.raw_points)

    def valid_reports(self, override: bool = True) -> DataFrame:
        return ingest.valid_reports(self.raw_reports, override)

    @cached_property
    def valid_polygons(self) -> DataFrame:
        return ingest.valid_polygons(self.raw_polygons)
