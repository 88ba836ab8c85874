"""Jobs that take events back out of the warehouse.

Each reads the tables folder ``root`` and writes the corrected tables to ``out``,
a tables folder that the other jobs can read in turn.  ``root`` never changes, so
a job that was stopped runs again with the same ``out`` and writes what is missing.
``out`` belongs to one request: another one raises before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail import config
from clicktrail.operators import corrections
from clicktrail.operators.staging import stage_events, unified_client
from clicktrail.plans.common import raw_events
from clicktrail.sources.tables import ATTRIBUTION_STORE, HEALTH_LOG, SESSION_STORE, WEB_EVENTS, new_output_dir, read_table, table_path, write_once


def _request(asked: DataFrame, out: str) -> DataFrame:
    """The request as ``out`` keeps it."""
    kept = write_once(asked, table_path(out, "request"))
    if not (kept.exceptAll(asked).isEmpty() and asked.exceptAll(kept).isEmpty()):
        raise ValueError(f"{out} holds the result of another request")
    return kept


def withdraw_delivery(
    spark: SparkSession, root: str, files: tuple[str, ...] = config.WITHDRAWN_FILES, today=config.TODAY, out: str | None = None
) -> DataFrame:
    """Take the events of faulty files back out and correct all that they reached.

    ``files`` are names of delivered files, or how names begin.  Writes the raw
    events, sessions, attribution and health log without them; returns the log.
    """
    out = out or new_output_dir(spark, "withdraw_delivery")
    _request(spark.createDataFrame([(name,) for name in sorted(set(files))], "file_name string"), out)
    raw, attribution, log = raw_events(spark, root), read_table(spark, root, ATTRIBUTION_STORE), read_table(spark, root, HEALTH_LOG)
    faulty = F.lit(False)
    for name in files:
        faulty = faulty | F.col("source_file").startswith(name)
    withdrawn = raw.where(faulty)
    rest = write_once(raw.where(~faulty), table_path(out, WEB_EVENTS))
    staged = stage_events(rest)
    visitors = write_once(corrections.visitors_of(withdrawn), table_path(out, "corrected_visitors"))
    orders = write_once(corrections.orders_of(stage_events(raw), visitors), table_path(out, "corrected_orders"))
    sessions = corrections.sessions_without(read_table(spark, root, SESSION_STORE), staged, visitors, today)
    write_once(sessions, table_path(out, SESSION_STORE))
    corrected = write_once(corrections.attribution_without(attribution, staged, orders, today), table_path(out, ATTRIBUTION_STORE))
    return write_once(corrections.health_without(log, withdrawn, attribution, orders, rest, corrected), table_path(out, HEALTH_LOG))


def erase_visitors(spark: SparkSession, root: str, requested: DataFrame, out: str | None = None) -> DataFrame:
    """Erase visitors' events and sessions under every id that belongs to them.

    ``requested`` has one column of visitor ids; order, repeats and nulls don't
    matter.  Writes both tables without the erased rows; returns a receipt for each
    visitor.  The tables in ``root`` stay as they are and are the caller's to delete.
    """
    out = out or new_output_dir(spark, "erase_visitors")
    asked = _request(requested.toDF("client_key").where("client_key is not null").distinct(), out)
    raw, sessions = raw_events(spark, root), read_table(spark, root, SESSION_STORE)
    covered = write_once(corrections.covered_ids(raw, asked), table_path(out, "covered_ids"))
    write_once(corrections.without_visitors(raw, unified_client(), covered), table_path(out, WEB_EVENTS))
    write_once(corrections.without_visitors(sessions, F.col("unified_client"), covered), table_path(out, SESSION_STORE))
    return write_once(corrections.erasure_receipts(covered, raw, sessions), table_path(out, "receipts"))
