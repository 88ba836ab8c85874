"""clicktrail: Spark jobs for e-commerce clickstream analytics.

The package turns raw web events into enriched (staged) events, visitor
sessions, first-click and last-click purchase attribution, data-quality
reports and a daily pipeline-health log.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's built-in functions, so
Catalyst can prune columns, push filters into the Parquet scan and plan the
shuffles.

Layout:

* ``clicktrail.functions`` - column expressions (channel, device, payload, time).
* ``clicktrail.operators`` - DataFrame transformations (staging, sessions,
  attribution, quality rules, monitoring, table merges, reports).
* ``clicktrail.sources`` - readers and writers: delivered CSV feeds, Parquet
  tables, versioned table folders, CSV export.
* ``clicktrail.plans`` - runnable jobs that read a folder of tables and return
  (and where needed, write) a result.
* ``clicktrail.streaming`` - Structured Streaming variants of the jobs.
"""

__version__ = "0.1.0"
