"""Transit vehicle pings to queryable paths on Apache Spark.

Modules:

* `pingpaths.sources`: fixed-schema table reads and idempotent stores.
* `pingpaths.functions`: column expressions (valid fixes, service dates, poll times, GeoJSON).
* `pingpaths.operators`: deduplication, path segmentation, the per-minute updater, catalogs,
  feed parsing and stored-path repair, as DataFrame-to-DataFrame functions.
* `pingpaths.plans`: the jobs, each a function of (spark, tables_dir, **parameters).
* `pingpaths.streaming`: Structured Streaming jobs and their stateful builders.
"""

__version__ = "0.1.0"
