"""Verdicts on raw JSON request bodies, as column expressions.

A body is parsed once into a ``VARIANT`` (Spark's semi-structured type) and
every check reads JSON types from it, so a quoted number and a number are
told apart without a Python parser.

Accepted quote bodies are JSON objects with
  * ``symbol``: a JSON string (empty, padded or any case is fine),
  * ``tradeValue``: a JSON number, or a string holding a decimal number,
  * ``isoDateTime``: a string ``yyyy-MM-ddTHH:mm:ss[.fraction]Z``.
Leverage bodies have ``symbol`` and ``leverage`` (like ``tradeValue``).
Members must be present and non-null; extra members are ignored; there are
no range checks.  A numeric offset instead of ``Z`` is rejected, as Java 11's
ISO instant parser rejects it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON numbers as typed by the variant parser.
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
# A decimal number as a Java BigDecimal reads it, after trimming.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An instant in ISO-8601 UTC form with seconds and 0-9 fraction digits.
_INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?[Zz]$"


def parsed(body: str | Column = "body") -> Column:
    """The body as a variant, or null when it is not valid JSON.

    The parser stops after the first value.  Text after it is found by parsing
    the body as an array's only item and as an object's only member: what
    could continue the one breaks the other.
    """
    b = F.col(body) if isinstance(body, str) else body
    item = F.try_parse_json(F.concat(F.lit("["), b, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"b":'), b, F.lit("}")))
    return F.when(item.isNotNull(), F.variant_get(member, "$.b", "variant"))


def _member(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _type_of(m: Column) -> Column:
    return F.schema_of_variant(m)


def is_object(v: Column) -> Column:
    return F.coalesce(_type_of(v).startswith("OBJECT"), F.lit(False))


def _string_member_reason(v: Column, name: str) -> Column:
    m = _member(v, name)
    return (
        F.when(m.isNull(), F.lit(f"missing {name}"))
        .when(F.is_variant_null(m), F.lit(f"null {name}"))
        .when(_type_of(m) != "STRING", F.lit(f"{name} is not a string"))
    )


def _numeric_member_reason(v: Column, name: str) -> Column:
    m = _member(v, name)
    t = _type_of(m)
    text = F.trim(F.variant_get(m, "$", "string"))
    return (
        F.when(m.isNull(), F.lit(f"missing {name}"))
        .when(F.is_variant_null(m), F.lit(f"null {name}"))
        .when(t.rlike(_NUMERIC_TYPES), F.lit(None).cast("string"))
        .when((t == "STRING") & text.rlike(_DECIMAL_TEXT), F.lit(None).cast("string"))
        .otherwise(F.lit(f"{name} is not a number"))
    )


def numeric_value(v: Column, name: str) -> Column:
    """The member as the nearest double (numbers and numeric strings)."""
    m = _member(v, name)
    as_text = F.trim(F.variant_get(m, "$", "string"))
    return F.when(_type_of(m) == "STRING", as_text.try_cast("double")).otherwise(
        F.try_variant_get(m, "$", "double")
    )


def _instant_text(v: Column, name: str) -> Column:
    return F.variant_get(_member(v, name), "$", "string")


def instant_ms(v: Column, name: str = "isoDateTime") -> Column:
    """Epoch milliseconds of an ISO-8601 UTC instant, sub-milliseconds truncated.

    Seconds are parsed by Spark (invalid calendar dates give null) and the
    first three fraction digits are added, so nanosecond input is truncated
    rather than rounded.
    """
    text = _instant_text(v, name)
    seconds = F.try_to_timestamp(
        F.upper(F.substring(text, 1, 19)), F.lit("yyyy-MM-dd'T'HH:mm:ss")
    )
    frac = F.regexp_extract(text, r"\.([0-9]{1,9})[Zz]$", 1)
    millis = F.rpad(F.substring(frac, 1, 3), 3, "0").cast("long")
    return F.unix_seconds(seconds) * F.lit(1000) + millis


def _instant_reason(v: Column, name: str = "isoDateTime") -> Column:
    base = _string_member_reason(v, name)
    text = _instant_text(v, name)
    return F.coalesce(
        base,
        F.when(~text.rlike(_INSTANT_TEXT), F.lit(f"{name} is not a UTC date and time")).when(
            instant_ms(v, name).isNull(), F.lit(f"{name} is not a valid date")
        ),
    )


def reject_reason(v: Column, feed: str) -> Column:
    """Why a parsed body is rejected, or null when it is accepted."""
    if feed == "quote":
        members = [
            _string_member_reason(v, "symbol"),
            _numeric_member_reason(v, "tradeValue"),
            _instant_reason(v, "isoDateTime"),
        ]
    elif feed == "leverage":
        members = [
            _string_member_reason(v, "symbol"),
            _numeric_member_reason(v, "leverage"),
        ]
    else:
        raise ValueError(f"unknown feed {feed!r}")
    return (
        F.when(v.isNull(), F.lit("unparsable body"))
        .when(~is_object(v), F.lit("body is not a JSON object"))
        .otherwise(F.coalesce(*members))
    )


def is_corrupt(v: Column) -> Column:
    """True when the body cannot be decoded as a record at all."""
    return v.isNull() | ~is_object(v)
