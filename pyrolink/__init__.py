"""pyrolink: reconcile independent observations of fire activity on Spark.

Satellite detections, ground incident reports and mapped perimeters are
normalised into canonical raw records, grouped into same-day clumps,
associated into per-source fires, reconciled across sources into events and
published as daily event and location tables.  Every stage is a DataFrame
plan: grid-partitioned distance joins, connected components by iterative
star contraction, window and grouped aggregates, and partitioned writes.
"""

__version__ = "0.1.0"
