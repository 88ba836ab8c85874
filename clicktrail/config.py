"""Default parameters of the clickstream jobs.

Values that define the business rules are kept together here so that a team
can override them per call.  Everything is passed explicitly to operators;
no operator reads the wall clock.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone

UTC = timezone.utc

# The five event names the tracking plan defines.
EXPECTED_EVENT_NAMES = (
    "page_viewed",
    "email_filled_on_popup",
    "product_added_to_cart",
    "checkout_started",
    "checkout_completed",
)

PAGE_VIEW = "page_viewed"
ADD_TO_CART = "product_added_to_cart"
CHECKOUT_STARTED = "checkout_started"
PURCHASE = "checkout_completed"
EMAIL_LEFT = "email_filled_on_popup"

# Crawler detection used by validation and by the crawler reports:
# a case-insensitive regular expression over the user agent.
BOT_REGEX = "(bot|crawler|spider|googlebot|ahrefs)"

# Crawler detection used by the daily health log: case-insensitive
# substrings of the user agent (this list has no "spider").
HEALTH_BOT_SUBSTRINGS = ("bot", "crawler", "googlebot", "ahrefs")

# URL query parameters whose value names the marketing channel.
TRACKING_PARAMETERS = ("utm_source", "gclid", "irclickid", "sfdr_ptcid")

# Those of them that ad networks add to the address of a click.
CLICK_PARAMETERS = ("gclid", "irclickid", "sfdr_ptcid")

SESSION_GAP = timedelta(minutes=30)
ATTRIBUTION_LOOKBACK = timedelta(days=7)

# Reporting period of the current delivery and the daily run defaults.
PERIOD_START = date(2025, 2, 23)
PERIOD_END = date(2025, 3, 8)
RUN_DATE = date(2025, 3, 8)
AS_OF = datetime(2025, 3, 9, 0, 0, 0, tzinfo=UTC)
TODAY = date(2025, 3, 9)
# The delivery that proved faulty, by how its file names begin.
WITHDRAWN_FILES = ("events_20250305_",)


@dataclass(frozen=True)
class QualityConfig:
    """Parameters of the data-quality report (``validate_events``)."""

    expected_event_names: tuple = EXPECTED_EVENT_NAMES
    revenue_threshold: float = 0.0
    bot_regex: str = BOT_REGEX
    max_null_pct: float = 0.1
    timestamp_null_limit: float = 0.0
    event_name_null_limit: float = 0.0
    referrer_null_limit: float = 0.5
    bot_share_limit: float = 0.05
    anomaly_drop_threshold: float = 0.5
    session_gap_threshold: timedelta = timedelta(days=1)
    max_events_per_client: int = 100
    future_tolerance: timedelta = timedelta(days=1)
    past_tolerance: timedelta = timedelta(days=365)
    max_span: timedelta = timedelta(days=14)
    stale_after: timedelta = timedelta(days=1)
    as_of: datetime = AS_OF
    revenue_start: date | None = PERIOD_START
    revenue_end: date | None = PERIOD_END
    compat: bool = False
    extra: dict = field(default_factory=dict)


def as_utc(value: datetime) -> datetime:
    """Return ``value`` as an aware UTC datetime (naive values are UTC)."""
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)
