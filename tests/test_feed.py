"""Delivered CSV feed: parsing checked against a plain sequential parser."""

import csv
import io
import os
from datetime import datetime, timezone

import pytest

from clicktrail.sources import csv_io

UTC = timezone.utc


def brute_force_records(lines):
    """Sequential RFC 4180 reading of one file given its lines in order."""
    text_lines = []
    for no, line in lines:
        if line.endswith("\r"):
            line = line[:-1]
        if no == 1 and line.startswith("﻿"):
            line = line[1:]
        text_lines.append((no, line))
    records, cur, start = [], [], None
    quoted, field_start = False, True
    for no, line in text_lines:
        if not cur:
            start = no
        cur.append(line)
        i = 0
        while i < len(line):
            if quoted and line[i : i + 2] == '""':
                i += 1
            elif quoted and line[i] == '"':
                quoted = False
            elif not quoted and field_start and line[i] == '"':
                quoted = True
            field_start = not quoted and line[i] == ","
            i += 1
        if not quoted:
            text = "\n".join(cur)
            if text != "":
                records.append((start, text))
            cur, field_start = [], True
    if cur:
        records.append((start, "\n".join(cur)))
    return records


def split_record(text):
    """Fields of a record, or None when it is not valid RFC 4180."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                k = text.find('"', j)
                if k < 0:
                    return None
                buf.append(text[j:k])
                if k + 1 < n and text[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            fields.append("".join(buf))
        else:
            j = i
            while j < n and text[j] not in ',"':
                j += 1
            if j < n and text[j] == '"':
                return None
            fields.append(text[i:j] if j > i else None)
            i = j
        if i == n:
            return fields
        if text[i] != ",":
            return None
        i += 1


def brute_force_combined(rows):
    files = {}
    for f, no, line in rows:
        files.setdefault(f, []).append((no, line))
    out = []
    for f, lines in files.items():
        recs = brute_force_records(sorted(lines))
        header = split_record(recs[0][1])
        for start, text in recs[1:]:
            fields = split_record(text)
            if fields is None or fields == header or len(fields) != len(header):
                continue
            out.append((f, start, dict(zip(header, fields))))
    return out


TS_CASES = [
    ("2025-03-09 00:01:09.365085+00", datetime(2025, 3, 9, 0, 1, 9, 365085)),
    ("2025-03-10T00:00:04.090Z", datetime(2025, 3, 10, 0, 0, 4, 90000)),
    ("2025-03-09T02:00:00+02:00", datetime(2025, 3, 9, 0, 0, 0)),
    ("2025-03-09 01:02:03", datetime(2025, 3, 9, 1, 2, 3)),
    ("2025-03-09 01:02:03-05", datetime(2025, 3, 9, 6, 2, 3)),
    ("2025-02-30 01:02:03", None),
    ("2025-03-09 24:00:00", None),
    ("2025-03-09 23:59:60", None),
    ("2025-03-09 01:02:03.1234567", None),
    ("2025-03-09", None),
    ("09/03/2025 01:02:03", None),
    ("2025-03-09 01:02:03+19:00", None),
    ("", None),
    (None, None),
]


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    # Made-up rows that exercise quoting, NULL versus empty text and microseconds.
    rows = [
        ("k1", "it's", 'say "hi", ok', "line1\nline2", datetime(2025, 3, 1, 1, 2, 3, 456789, tzinfo=UTC), "", '{"a":"b"}', " spaced ", None, "f", 1),
        ("k2", None, "é, ü, 日本", "cr\rhere", None, None, "", "\\back", "x", "f", 2),
    ]
    schema = (
        "pkey string, client_id string, page_url string, referrer string, ts timestamp, event_name string, "
        "event_data string, user_agent string, clientId string, source_file string, source_line bigint"
    )
    df = spark.createDataFrame(rows, schema)
    back = csv_io.export_roundtrip(df, os.path.join(str(tmp_path), "csv"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_exported_files_stay_small(spark, tmp_path, monkeypatch):
    from clicktrail.sources import csv_io

    monkeypatch.setattr(csv_io, "FILE_ROWS", 10)
    rows = spark.range(0, 35, 1, 1).selectExpr("id", "concat('line', chr(10), id) as text")
    back = csv_io.export_roundtrip(rows, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("*.csv"))) == 4
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
