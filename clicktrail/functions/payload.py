"""Reading the JSON payload (``event_data``) of an event.

The payload is stored as text so that malformed payloads can be counted.  It
is parsed with ``try_parse_json`` into a VARIANT; keys are read with
``try_variant_get`` as strings and converted with ``try_cast``, so numbers
keep every digit and bad values become NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"

# An object whose values are plain text, numbers, booleans or null: nearly every payload.
_WS = r"[ \t\n\r]*+"
_TEXT = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt])*+"'
_VALUE = rf"(?:{_TEXT}|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+|true|false|null)"
_MEMBER = f"{_WS}{_TEXT}{_WS}:{_WS}{_VALUE}{_WS}"
FLAT_OBJECT = rf"\A{_WS}\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_WS})\}}{_WS}\z"

# Pieces of rendered JSON: texts, numbers and what stands between them.
JSON_PIECES = r'"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++|-'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_payload(event_data) -> Column:
    """VARIANT of the payload, NULL when it is not one valid JSON text.

    It is also NULL for an object that repeats a key, as its value is undefined.
    """
    return F.when(is_valid_json(event_data), F.try_parse_json(_col(event_data)))


def is_valid_json(event_data) -> Column:
    """True when the text is one valid JSON value (NULL for NULL text).

    Spark's parsers ignore what follows the first value.  Text that is valid both
    as the only element of an array and as a member of an object is one value.
    Flat objects are recognised by a pattern, which spares both parsers.
    """
    text, broken = _col(event_data), "_corrupt_record"
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)
    member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"v string, {broken} string", strict)
    return F.when(text.rlike(FLAT_OBJECT), True).when(text.isNotNull(), element.isNotNull() & member[broken].isNull())


def payload_text(variant, key: str) -> Column:
    """Top-level ``key`` of a parsed payload as text; NULL if absent or JSON null."""
    return F.try_variant_get(_col(variant), f"$.{key}", "string")


def payload_revenue(variant) -> Column:
    """Top-level ``revenue`` as decimal(18,4), rounded half up.

    Numbers and numeric text are accepted; anything else (``n/a``, booleans,
    objects, overflow) is NULL.
    """
    return payload_text(variant, "revenue").try_cast(MONEY)


def payload_revenue_number(variant) -> Column:
    """Top-level ``revenue`` as an unrounded double, NULL if it is not numeric."""
    text = F.trim(payload_text(variant, "revenue"))
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def payload_transaction_id(variant) -> Column:
    """Top-level ``transaction_id`` as text."""
    return payload_text(variant, "transaction_id")


def canonical_payload(event_data) -> Column:
    """Grouping key under which equal JSON values compare equal.

    Valid JSON is rendered by ``to_json`` of the VARIANT (keys sorted,
    whitespace dropped, decimal spelling normalised); other text is kept as
    is.  Numbers written with an exponent are spelled out, within 20 digits
    before and 18 after the point.  A one-letter tag keeps the two kinds apart.
    """
    text = _col(event_data)
    as_json = F.to_json(parsed_payload(text))
    as_json = F.when(text.rlike("[0-9][eE][+-]?[0-9]"), _spelled_out(as_json)).otherwise(as_json)
    return F.when(text.isNull(), F.lit(None)).otherwise(
        F.coalesce(F.concat(F.lit("j"), as_json), F.concat(F.lit("t"), text))
    )


def _spelled_out(rendered: Column) -> Column:
    def number(piece: Column) -> Column:
        digits = piece.try_cast("decimal(38,18)").cast("string")
        return F.when(piece.rlike("^-?[0-9]"), F.regexp_replace(digits, r"\.?0+$", ""))

    pieces = F.regexp_extract_all(rendered, F.lit(JSON_PIECES), F.lit(0))
    return F.array_join(F.transform(pieces, lambda p: F.coalesce(number(p), p)), "")
