"""Keyed and cleaned event tables against plain loops over the same rows."""

import datetime as dt
import json
import re
from collections import Counter

import pytest
from conftest import data_dir

from clicktrail.config import EXPECTED_EVENT_NAMES
from clicktrail.operators import cleaning
from clicktrail.sources.tables import read_table

FIELDS = ("page_url", "referrer", "ts", "event_name", "event_data", "user_agent")


def place(row):
    return row.source_file.encode(), row.source_line


def content(row):
    return frozenset({row.client_id, row.clientId} - {None}), *(row[f] for f in FIELDS)


def plain_problems(rows):
    """The rules one after the other, each over the rows that are left."""
    as_of, problems, left = dt.datetime(2025, 3, 9), {}, sorted(enumerate(rows), key=lambda r: place(r[1]))

    def payload(text):
        def pairs(found):
            if len(dict(found)) < len(found):
                raise ValueError
            return ("object", frozenset(found))

        def frozen(value):
            return ("array", *map(frozen, value)) if isinstance(value, list) else (type(value) is str, value)

        try:
            return "json", frozen(json.loads(text, object_pairs_hook=lambda p: pairs([(k, frozen(v)) for k, v in p]), parse_constant=lambda c: 1 / 0))
        except (ValueError, TypeError, ZeroDivisionError):
            return "text", text

    def revenue(row):
        try:
            return float(json.loads(row.event_data)["revenue"])
        except (ValueError, TypeError, KeyError):
            return None

    def rule(name, fails):
        nonlocal left
        for i, row in left:
            if fails(row):
                problems[i] = name
        left = [(i, row) for i, row in left if i not in problems]

    def repeats(key):
        seen = set()
        return lambda row: key(row) in seen or seen.add(key(row)) or False

    rule("null_key", lambda r: r.pkey is None)
    rule("repeated_key", repeats(lambda r: r.pkey))
    rule("null_timestamp", lambda r: r.ts is None)
    rule("null_event_name", lambda r: r.event_name is None)
    rule("null_client", lambda r: r.client_id is None and r.clientId is None)
    rule("duplicate_row", repeats(lambda r: (r.client_id, r.clientId, r.ts, r.event_name, payload(r.event_data))))
    rule("timestamp_range", lambda r: not as_of - dt.timedelta(365) <= r.ts <= as_of + dt.timedelta(1))
    rule("invalid_json", lambda r: r.event_data is not None and payload(r.event_data)[0] == "text")
    rule("unexpected_event", lambda r: r.event_name not in EXPECTED_EVENT_NAMES)
    rule("invalid_revenue", lambda r: r.event_name == "checkout_completed" and revenue(r) is not None and revenue(r) <= 0)
    rule("bot_traffic", lambda r: any(w in (r.user_agent or "").lower() for w in ("bot", "crawler", "spider", "ahrefs")))
    return Counter((place(r), r.pkey, problems.get(i)) for i, r in enumerate(rows))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_events_follow_the_rules_in_order(spark, folder):
    raw = read_table(spark, data_dir(folder), "web_events")
    judged = cleaning.first_problem(raw)
    rows = judged.collect()
    assert Counter((place(r), r.pkey, r.problem) for r in rows) == plain_problems(raw.collect())
    kept = judged.where("problem is null").drop("problem")
    assert cleaning.first_problem(kept).where("problem is not null").isEmpty()
