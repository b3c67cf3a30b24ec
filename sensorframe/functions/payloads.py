"""Decoding of JSON payloads carried as text.

A payload is usable when it parses to a JSON object. Decoding stays in the JVM:
``from_json`` into ``map<string,variant>`` keeps each value's JSON type, so
nested objects, strings, numbers and nulls stay distinguishable without a
Python UDF. Repeated keys resolve to the last occurrence, as a JSON reader
building a dictionary would (the session sets ``mapKeyDedupPolicy=LAST_WIN``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..columns import q

PAYLOAD_TYPE = "map<string,variant>"
#: From the end of the last number to the next one: strings and anything that is neither string nor number come first.
NEXT_NUMBER = r'\G((?:[^"\-0-9]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'
DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once a row however often ``use`` names it, also for each element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def payload_object(text: Column) -> Column:
    """The payload as ``map<string,variant>``; NULL when missing, malformed or not an object."""
    # Read as the only element of an array: text behind the object then makes the whole malformed.
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{PAYLOAD_TYPE}>")
    return once(parsed, lambda p: F.when(F.size(p) == 1, F.map_from_entries(F.map_entries(F.get(p, F.lit(0))))))


def rejection_reason(text_name: str) -> Column:
    """Why the payload in column ``text_name`` is unusable.

    'no_payload' when NULL, 'malformed' when not valid JSON, 'not_object' when
    valid JSON of another kind; NULL when the payload is a usable object.
    """
    c = q(text_name)
    parsed = f"from_json(concat('[', {c}, ']'), 'array<{PAYLOAD_TYPE}>')"
    whole = f"try_parse_json(concat('[', {c}, ']'))"
    return F.expr(
        f"""CASE WHEN {c} IS NULL THEN 'no_payload'
                 WHEN get(transform(array({parsed}), p -> size(p) = 1 AND get(p, 0) IS NOT NULL), 0) THEN NULL
                 WHEN try_variant_get({whole}, '$[0]', 'variant') IS NOT NULL
                      AND try_variant_get({whole}, '$[1]', 'variant') IS NULL THEN 'not_object'
                 ELSE 'malformed' END"""
    )


def variant_text(v: Column) -> Column:
    """A JSON value as text: strings unquoted, JSON null as NULL, objects and arrays as JSON."""
    return F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.try_variant_get(v, "$", "string"), F.to_json(v))
    )


def text_number(text: Column) -> Column:
    """Plain decimal text to double; all other text (NaN, infinities, type suffixes, hexadecimal) gives NULL."""
    number = F.when(text.rlike(DECIMAL), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def variant_number(v: Column) -> Column:
    """A JSON number or numeric string as double; anything else (bool, object, junk, NaN) is NULL."""
    return text_number(variant_text(v))


def _inner_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", PAYLOAD_TYPE)


def flat_entries(m: Column) -> Column:
    """Flatten a payload map one level: a nested object's keys become ``parent.child``.

    Returns ``array<struct<key:string, value:variant>>``; deeper values stay variants.
    """
    return F.flatten(
        F.transform(
            F.map_entries(m),
            lambda e: once(_inner_object(e["value"]), lambda inner: F.when(
                inner.isNotNull(),
                F.transform(
                    F.map_entries(inner),
                    lambda c: F.struct(
                        F.concat(e["key"], F.lit("."), c["key"]).alias("key"), c["value"].alias("value")
                    ),
                ),
            ).otherwise(F.array(F.struct(e["key"].alias("key"), e["value"].alias("value"))))),
        )
    )


def _texts(json: Column) -> Column:
    return F.map_from_entries(F.map_entries(F.from_json(json, "map<string,string>")))


def flat_texts(text: Column) -> Column:
    """The fields of a usable payload as ``array<struct<key:string, text:string>>``, flattened one level.

    Scalars are the text that landed: ``0.000`` stays ``0.000``, a string loses its quotes, JSON null is NULL.
    Deeper objects and arrays are compact JSON.
    """
    def landed(quoted: Column, value: Column) -> Column:
        return once(variant_text(value), lambda plain: F.when(text_number(plain).isNotNull(), quoted).otherwise(plain)).alias("text")

    def fields(quoted: Column, e: Column) -> Column:
        def nested(inner: Column) -> Column:
            return once(_texts(quoted[e["key"]]), lambda texts: F.transform(F.map_entries(inner), lambda c: F.struct(
                F.concat(e["key"], F.lit("."), c["key"]).alias("key"), landed(texts[c["key"]], c["value"]))))

        return once(_inner_object(e["value"]), lambda inner: F.when(inner.isNotNull(), nested(inner)).otherwise(
            F.array(F.struct(e["key"].alias("key"), landed(quoted[e["key"]], e["value"])))))

    # With its numbers quoted, a payload read as strings gives them back unchanged.
    return once(_texts(F.regexp_replace(text, NEXT_NUMBER, '$1"$2"')), lambda quoted: F.flatten(
        F.transform(F.map_entries(payload_object(text)), lambda e: fields(quoted, e))))


def field_value(m: Column, raw_field: str) -> Column:
    """The variant under a flattened field name; ``parent.child`` reaches one level down."""
    direct = m.getItem(raw_field)
    if "." not in raw_field:
        return direct
    parent, child = raw_field.split(".", 1)
    nested = _inner_object(m.getItem(parent)).getItem(child)
    return F.coalesce(nested, direct)
