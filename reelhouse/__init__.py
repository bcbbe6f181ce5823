"""Spark jobs that turn nested, loosely typed title-catalogue feeds into
analysis-ready tables.

Layers:

* bronze: landed feed responses are parsed into one raw record row per
  result element, with an append-only audit log of loads;
* silver: records are typed and normalised into four dimensions with dense
  surrogate keys, one fact table and two bridge tables, checked against their
  declared keys and references before they are published;
* gold: a denormalised mart, director tables and genre metrics with exact
  medians and the catalogue's rounding rules.

Every step is a DataFrame transformation planned by Catalyst; the only
driver-side values are scalars and per-partition summaries.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
