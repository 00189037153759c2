"""Spark-native ingest, curation and exploration of running-activity data.

The package turns pages of activity records fetched from a fitness service into
timestamped snapshots, curates the newest snapshot into a typed table with
distance, duration, speed, cadence and pace metrics, keeps an id-keyed history
across snapshots and answers the dashboard's questions (preview, date range,
labels, lookup) as lazy DataFrames.

Layout:

* ``functions``  - column expressions (metrics, stamps, labels, coordinates).
* ``sources``    - table, CSV, JSON and paged-API readers, the file manifest.
* ``sinks``      - CSV/JSON snapshot writers, atomic publishing, catalog tables.
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``plans``      - end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming``  - Structured Streaming jobs (incremental refresh, history upsert).
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]

import sys

from pyspark import cloudpickle

# Ship this package's code with every job that calls its Python helpers, so
# executors need no separate installation of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
