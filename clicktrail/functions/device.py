"""Device class of an event from its user agent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-insensitive substrings of the user agent for each class.
TABLET_MARKERS = ("ipad", "tablet")
MOBILE_MARKERS = ("mobile", "android", "iphone")


def _any(text: Column, words) -> Column:
    cond = None
    for w in words:
        c = text.contains(w)
        cond = c if cond is None else (cond | c)
    return cond


def device_class(user_agent, compat: bool = False) -> Column:
    """'tablet', 'mobile' or 'desktop' (a NULL agent is desktop).

    Tablets are tested first, so an iPad agent that also says "Mobile" is a
    tablet.  ``compat=True`` tests phones first, as the legacy SQL jobs did.
    """
    ua = F.lower(F.col(user_agent) if isinstance(user_agent, str) else user_agent)
    tablet, mobile = _any(ua, TABLET_MARKERS), _any(ua, MOBILE_MARKERS)
    if compat:
        return F.when(mobile, "mobile").when(tablet, "tablet").otherwise("desktop")
    return F.when(tablet, "tablet").when(mobile, "mobile").otherwise("desktop")
