"""corvid: analytics jobs on Spark DataFrames.

The package turns seven families of data work into Spark jobs:

* rideshare trip enrichment, monthly reports and zone-graph ranking
  (``corvid.plans.trips``, ``corvid.plans.graph``),
* a drinks-industry knowledge graph: mapping two sources, querying and
  rule inference (``corvid.plans.kg``, ``corvid.plans.inference``),
* return statistics of market indices (``corvid.plans.returns``),
* growth regressions of country indicators (``corvid.plans.growth``),
* allergen detection from dish text and photos, and a small image
  classifier (``corvid.plans.allergen``, ``corvid.plans.vision``),
* keyed emission records maintained from request and response logs
  (``corvid.plans.records``),
* streaming versions of the trip and record jobs (``corvid.streaming``).

Building blocks live in ``corvid.sources`` (scans and sinks),
``corvid.operators`` (reusable DataFrame operators) and
``corvid.functions`` (column expressions and vectorised helpers).
"""

__version__ = "0.1.0"
