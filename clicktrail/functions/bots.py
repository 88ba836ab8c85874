"""Crawler detection on the user agent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktrail.config import BOT_REGEX, HEALTH_BOT_SUBSTRINGS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_crawler(user_agent, regex: str = BOT_REGEX) -> Column:
    """Case-insensitive regex match; NULL agents never match (false)."""
    return F.coalesce(_col(user_agent).rlike("(?i)" + regex), F.lit(False))


def is_health_bot(user_agent, substrings=HEALTH_BOT_SUBSTRINGS) -> Column:
    """Case-insensitive substring match used by the health log."""
    ua = F.lower(_col(user_agent))
    cond = None
    for s in substrings:
        c = ua.contains(s.lower())
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))
