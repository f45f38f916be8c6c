"""tickwell: an equity market-data warehouse and analytics library on PySpark.

Layers, each a set of ``DataFrame -> DataFrame`` functions:

* ``tickwell.sources``   -- declared schemas, table readers and sinks (Parquet lake,
  CSV, tab-separated dumps, JDBC).
* ``tickwell.functions`` -- column expressions (surrogate keys, lenient numeric
  parsing, calendar keys, URL parts).
* ``tickwell.operators`` -- reusable table operators (keep-latest, type-2 history,
  point-in-time joins, indicators, statistics, data checks, reshaping, forecasting).
* ``tickwell.plans``     -- the jobs: staging, warehouse, marts, research, ingest,
  quality and the daily entry points.  Each job takes ``(spark, tables_dir)``.
* ``tickwell.streaming`` -- the restartable incremental price load.
"""

__version__ = "0.1.0"
