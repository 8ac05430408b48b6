"""Asset reliability analytics on Spark.

Sensor telemetry (a JSON-lines file and a broker topic), maintenance work orders
and failure logs go in; cleaned silver readings, daily reliability KPIs per asset
(gold), quality reports and a published serving table come out.  Every step is a
DataFrame transformation or a Structured Streaming query, so Catalyst plans the
work and Spark partitions it.

Subpackages:

* ``functions``  scalar Column rules: timestamp parsing, NaN handling, rounding,
  lenient casts, JSON rendering.
* ``sources``    readers and writers: JSON lines, CSV, JSON arrays, the telemetry
  topic, the silver and gold layers and the serving table.
* ``operators``  DataFrame to DataFrame steps: cleaning, dedup, daily aggregates,
  KPI formulas, reports and quality checks.
* ``plans``      batch jobs that chain operators and sinks: silver, gold, the
  quality gate and the checked publication.
* ``streaming``  the ingest job from the topic into bronze and stream silver.
"""

__version__ = "0.1.0"
