"""Marketing channel of an event.

The channel is the first value found of:

1. the top-level ``utm_source`` of the JSON payload;
2. the value of the leftmost tracking parameter (``utm_source``, ``gclid``,
   ``irclickid``, ``sfdr_ptcid``) after ``?`` or ``&`` in the page URL, then in
   the referrer; the value is non-empty and ends before the next ``&`` or
   ``#``;
3. the referrer's host: the text between the first ``://`` and the next
   ``/``, when not empty;
4. ``'direct'``.

``compat=True`` reproduces the legacy SQL jobs for step 2: it searches the text
``page_url + '?' + referrer`` (a NULL or empty referrer counts as empty text,
a NULL page URL gives no match) and lets the value run to the next ``&`` only,
so a value at the end of the URL absorbs ``?`` and the referrer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktrail.config import TRACKING_PARAMETERS
from clicktrail.functions.payload import parsed_payload, payload_text

_NAMES = "|".join(TRACKING_PARAMETERS)
TRACKING_PATTERN = f"[?&]({_NAMES})=([^&#]+)"
TRACKING_PATTERN_COMPAT = f"[?&]({_NAMES})=([^&]+)"
# Parameters that hold the id of one click, not the name of a source.
CLICK_IDS = ("gclid", "irclickid", "sfdr_ptcid")
HOST_PATTERN = "://([^/]*)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _extract(text: Column, pattern: str, group: int) -> Column:
    # regexp_extract yields '' when nothing matches; '' is never a valid value here.
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def tracking_value(page_url, referrer, compat: bool = False) -> Column:
    """Value of the leftmost tracking parameter, or NULL."""
    url, ref = _col(page_url), _col(referrer)
    if compat:
        text = F.concat(url, F.lit("?"), F.coalesce(F.nullif(ref, F.lit("")), F.lit("")))
        return _extract(text, TRACKING_PATTERN_COMPAT, 2)
    return F.coalesce(_extract(url, TRACKING_PATTERN, 2), _extract(ref, TRACKING_PATTERN, 2))


def referrer_host(referrer) -> Column:
    """Host part of the referrer URL, or NULL when there is none."""
    return _extract(_col(referrer), HOST_PATTERN, 1)


def marketing_channel(payload_variant, page_url, referrer, compat: bool = False) -> Column:
    """Channel of an event; ``payload_variant`` is the parsed payload."""
    return F.coalesce(
        payload_text(payload_variant, "utm_source"),
        tracking_value(page_url, referrer, compat),
        referrer_host(referrer),
        F.lit("direct"),
    )


def channel_name(channel, event_data, page_url, referrer) -> Column:
    """The channel under a name that groups its visits.

    A channel that is a click id becomes the parameter's name, as every click
    has an id of its own; any other stays as it is.
    """
    parameter = F.coalesce(_extract(_col(page_url), TRACKING_PATTERN, 1), _extract(_col(referrer), TRACKING_PATTERN, 1))
    named = parameter.isin(*CLICK_IDS) & payload_text(parsed_payload(event_data), "utm_source").isNull()
    return F.when(named, parameter).otherwise(_col(channel))
