"""Column expressions shared by the operators (all JVM-side built-ins)."""

from clicktrail.functions.bots import is_crawler, is_health_bot
from clicktrail.functions.channel import marketing_channel
from clicktrail.functions.device import device_class
from clicktrail.functions.payload import (
    canonical_payload,
    is_valid_json,
    parsed_payload,
    payload_revenue,
    payload_text,
    payload_transaction_id,
)
from clicktrail.functions.time import (
    hours_between,
    seconds_between,
    utc_date,
    utc_hour,
)
from clicktrail.functions.text import url_path

__all__ = [
    "canonical_payload",
    "device_class",
    "hours_between",
    "is_crawler",
    "is_health_bot",
    "is_valid_json",
    "marketing_channel",
    "parsed_payload",
    "payload_revenue",
    "payload_text",
    "payload_transaction_id",
    "seconds_between",
    "url_path",
    "utc_date",
    "utc_hour",
]
