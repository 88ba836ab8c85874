"""Small text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_path(page_url) -> Column:
    """URL cut before the first ``?`` or ``#`` (NULL stays NULL)."""
    url = F.col(page_url) if isinstance(page_url, str) else page_url
    return F.regexp_extract(url, "^([^?#]*)", 1)
