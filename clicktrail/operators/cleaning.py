"""The clean event table: every row-level quality rule as a filter.

Rules run in a fixed order, each on the rows that the ones before it left.  Two of
them keep the first row of a group in delivery order, so what counts as first
depends on the rules before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import PURCHASE, QualityConfig
from clicktrail.functions.bots import is_crawler
from clicktrail.functions.payload import canonical_payload, is_valid_json, parsed_payload, payload_revenue_number
from clicktrail.llm.store import saved, with_rows
from clicktrail.operators.keys import enforce_primary_key, repeated_values


def first_problem(raw: DataFrame, cfg: QualityConfig = QualityConfig()) -> DataFrame:
    """All rows of ``raw`` with ``problem``: the first rule that removes the row, or NULL.

    Run on the rows it left without a problem, it finds none.
    """
    keyed = enforce_primary_key(raw)
    missing = (
        F.when(~F.col("accepted"), F.col("reason"))
        .when(F.col("ts").isNull(), "null_timestamp")
        .when(F.col("event_name").isNull(), "null_event_name")
        .when(F.col("client_id").isNull() & F.col("clientId").isNull(), "null_client")
    )
    # Accepted rows differ in file and line, so these name a row.
    place = F.struct("source_file", "source_line")
    same = F.struct("client_id", "clientId", F.unix_micros("ts").alias("ts"), "event_name", canonical_payload("event_data").alias("payload"))
    rows = keyed.withColumn("_missing", missing)
    # Few rows agree even without their payloads, and only these are compared whole.
    plain = ("client_id", "clientId", "ts", "event_name")
    alike, compared = repeated_values(rows.where("_missing is null"), *plain), F.col("_missing").isNull()
    if alike is not None:
        rows = rows.withColumn("_hash", F.xxhash64(*plain)).join(alike.withColumn("_alike", F.lit(True)), "_hash", "left")
        compared = compared & F.col("_alike").isNotNull()
    rows = rows.withColumn("_same", F.when(compared, F.sha2(F.to_json(same), 256)))
    repeated = rows.where(F.col("_same").isNotNull()).groupBy("_same").agg(F.count(F.lit(1)).alias("_n"), F.min(place).alias("_first"))
    rows = with_rows(rows, saved(repeated.where("_n > 1").drop("_n"), "repeated-events"), "_same", "left")

    as_of = F.lit(cfg.as_of)
    out_of_range = (F.col("ts") > as_of + F.lit(cfg.future_tolerance)) | (F.col("ts") < as_of - F.lit(cfg.past_tolerance))
    revenue = payload_revenue_number(parsed_payload("event_data"))
    problem = (
        F.when(F.col("_missing").isNotNull(), F.col("_missing"))
        .when(F.col("_first") != place, "duplicate_row")
        .when(out_of_range, "timestamp_range")
        .when(~is_valid_json("event_data"), "invalid_json")
        .when(~F.col("event_name").isin(*cfg.expected_event_names), "unexpected_event")
        .when((F.col("event_name") == PURCHASE) & (revenue <= F.lit(cfg.revenue_threshold)), "invalid_revenue")
        .when(is_crawler("user_agent", cfg.bot_regex), "bot_traffic")
    )
    return rows.select(*raw.columns, problem.alias("problem"))
