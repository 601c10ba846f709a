"""Spark-native warehouse for mobile-network open data.

The package loads zipped CSV and spreadsheet sources into raw tables, stages
them into typed, cleaned models, and publishes station-count and
quality-indicator marts, all as DataFrame functions that Catalyst plans:

* ``celltally.functions`` - column expressions (trimming, casts, dates, flags)
  and header-name cleaning.
* ``celltally.operators`` - relational building blocks (filters, joins,
  distinct counts, pivots, top-1 per key) and data-quality checks.
* ``celltally.sources`` - archive listing and unpacking, CSV and ODS reading,
  type inference and the Parquet / catalog sinks.
* ``celltally.plans`` - the staging models, the marts, the ingestion jobs and
  the warehouse build that checks models before publishing what reads them.
* ``celltally.streaming`` - incremental, restartable ingestion of archives as
  they land.
* ``celltally.jobs`` - one runnable job per published result, taking a
  session and a folder of raw Parquet tables.
"""

__version__ = "0.1.0"
