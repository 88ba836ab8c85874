"""Structured Streaming versions of the jobs.

Raw events (or delivered feed files) arrive as files in a landing folder and
are read with ``readStream``; files are taken in delivery order (their
modification time), so micro-batches follow arrival order.  Two kinds of
state are used:

* Spark's own stateful aggregation (event counts, raw health figures, hourly
  crawler alerts): the state store and the checkpoint give exactly-once
  results across restarts; ``foreachBatch`` publishes each batch's complete
  result as a committed table version;
* ``foreachBatch`` jobs that keep their state as committed table versions
  named by batch id (sessions, attribution, key de-duplication, the quality
  report, feed ingest).  A batch that is replayed after a stop finds its
  version already committed and is skipped, so nothing is lost or counted
  twice.
"""
