"""Runnable jobs.

Every job takes a ``SparkSession`` and ``root``, the folder holding the
warehouse tables (``web_events.parquet``, ``feed_lines.parquet``,
``session_store.parquet``, ``attribution_store.parquet``,
``health_log.parquet``), plus keyword parameters whose defaults are the
current reporting period (``clicktrail.config``).  Jobs return a DataFrame;
jobs whose result is a table write it first (to ``out``, by default a fresh
folder under the session's checkpoint folder) and return it read back.
"""
