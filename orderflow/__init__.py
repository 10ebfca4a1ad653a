"""orderflow: order fulfilment and shop analytics on Spark DataFrames.

Layers, from the bottom up:

* ``sources``   -- explicit schemas and readers for the landed tables and topic envelopes.
* ``functions`` -- Column-level helpers (packed dates, event times, grading, time buckets).
* ``operators`` -- DataFrame -> DataFrame building blocks (landing, classification,
  lifecycle, breaches, revenue, commerce reports, metrics).
* ``plans``     -- the named jobs: each takes ``(spark, root)`` where ``root`` is a folder
  holding the tables as ``<name>.parquet`` and returns a lazy DataFrame.
* ``streaming`` -- Structured Streaming jobs (append log, running revenue, stream landing,
  live SLA monitoring, continuous rollups).
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
