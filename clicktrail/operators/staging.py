"""Staging: enrich raw events once, for every later job.

``stage_events`` is a single projection over the raw event table (no shuffle):
visitor id, UTC date, marketing channel, device class and revenue.  The JSON
payload is parsed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.config import PURCHASE
from clicktrail.functions.channel import marketing_channel
from clicktrail.functions.device import device_class
from clicktrail.functions.payload import (
    parsed_payload,
    payload_revenue,
    payload_transaction_id,
)
from clicktrail.functions.time import utc_date

STAGED_COLUMNS = (
    "unified_client",
    "pkey",
    "ts",
    "event_name",
    "event_data",
    "user_agent",
    "event_date",
    "channel",
    "device",
    "revenue",
)


def unified_client(client_id="client_id", client_id_alt="clientId") -> Column:
    """Visitor id: ``client_id`` when present, else ``clientId`` (exact text)."""
    a = F.col(client_id) if isinstance(client_id, str) else client_id
    b = F.col(client_id_alt) if isinstance(client_id_alt, str) else client_id_alt
    return F.coalesce(a, b)


def event_revenue(event_name: Column, payload: Column) -> Column:
    """Purchase revenue of the payload for purchases; 0 for other events."""
    return F.when(event_name == F.lit(PURCHASE), payload_revenue(payload)).otherwise(
        F.lit(0).cast("decimal(18,4)")
    )


def stage_events(raw: DataFrame, compat: bool = False, keep=()) -> DataFrame:
    """Staged events: one row per raw event, nothing filtered.

    ``keep`` names extra raw columns to carry along (for example
    ``page_url`` or ``source_file``) for jobs that need them.
    """
    parsed = raw.withColumn("_payload", parsed_payload("event_data"))
    cols = [
        unified_client().alias("unified_client"),
        F.col("pkey"),
        F.col("ts"),
        F.col("event_name"),
        F.col("event_data"),
        F.col("user_agent"),
        utc_date("ts").alias("event_date"),
        marketing_channel(F.col("_payload"), "page_url", "referrer", compat).alias("channel"),
        device_class("user_agent", compat).alias("device"),
        event_revenue(F.col("event_name"), F.col("_payload")).alias("revenue"),
    ]
    cols += [F.col(c) for c in keep if c not in STAGED_COLUMNS]
    return parsed.select(*cols)


def purchase_events(raw: DataFrame, compat: bool = False, keep=()) -> DataFrame:
    """All purchase events with order id, revenue and day.

    Repeats, NULL times and NULL visitors are kept.
    """
    parsed = raw.where(F.col("event_name") == F.lit(PURCHASE)).withColumn(
        "_payload", parsed_payload("event_data")
    )
    cols = [
        F.col("pkey"),
        unified_client().alias("unified_client"),
        F.col("ts"),
        utc_date("ts").alias("event_date"),
        payload_transaction_id(F.col("_payload")).alias("transaction_id"),
        payload_revenue(F.col("_payload")).alias("revenue"),
    ]
    cols += [F.col(c) for c in keep]
    return parsed.select(*cols)


def event_order(ts="ts", pkey="pkey", channel="channel") -> Column:
    """Total order of a visitor's events: time, then key (NULL as ''), then channel."""
    return F.struct(
        F.col(ts).alias("ts"),
        F.coalesce(F.col(pkey), F.lit("")).alias("pk"),
        F.col(channel).alias("ch"),
    )
