"""Payload expressions: JSON field lookup, text patterns and path-safe values.

Payloads are opaque bytes with no declared schema, so fields are looked up by
name with ``get_json_object`` rather than by a parsed struct; that keeps the
lookup inside the JVM and never infers a schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def payload_text(value: Column) -> Column:
    """Payload bytes as text. Invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def json_path(field: str, separator: str | None = None) -> str:
    """A JSON path for a field name.

    Without a separator the whole name is one key, dots included; with one, the
    name is split on it into nested keys.
    """
    parts = field.split(separator) if separator else [field]
    return "$" + "".join("['" + p.replace("\\", "\\\\").replace("'", "\\'") + "']" for p in parts)


def json_field(text: Column, field: str, separator: str | None = None) -> Column:
    """Text of a JSON field: a string's contents or a number, object or array as JSON."""
    return F.get_json_object(text, json_path(field, separator))


def json_keys(text: Column) -> Column:
    """Keys of a top-level JSON object; NULL when the text is not a JSON object."""
    return F.json_object_keys(text)


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object (empty objects included)."""
    return json_keys(text).isNotNull()


def json_has_key(text: Column, key: str) -> Column:
    """True when the top-level object has the key, whatever its value (null included)."""
    return F.coalesce(F.array_contains(json_keys(text), F.lit(key)), F.lit(False))


def json_value_type(text: Column, field: str, separator: str | None = None) -> Column:
    """Variant type name of a field (``STRING``, ``BIGINT``, ``DECIMAL(..)``, ``DOUBLE``,
    ``BOOLEAN``, ``OBJECT<..>``, ``ARRAY<..>``, ``VOID``), NULL when absent or unparsable."""
    value = F.try_parse_json(text)
    return F.schema_of_variant(F.try_variant_get(value, json_path(field, separator), "variant"))


def is_json_number_type(type_name: Column) -> Column:
    """True for the variant type names of JSON numbers."""
    return (type_name == "BIGINT") | (type_name == "DOUBLE") | type_name.startswith("DECIMAL")


LONG_MAX = 9223372036854775807
LONG_MIN = -9223372036854775808


def double_to_long(d: Column) -> Column:
    """A double truncated toward zero to a 64-bit integer, saturating at the range ends; NaN gives 0."""
    return (F.when(F.isnan(d), F.lit(0).cast("bigint"))
            .when(d >= F.lit(9.223372036854776e18), F.lit(LONG_MAX).cast("bigint"))
            .when(d <= F.lit(-9.223372036854776e18), F.lit(LONG_MIN).cast("bigint"))
            .otherwise(d.try_cast("bigint")))


def numeric_text_to_long(text: Column) -> Column:
    """Text read as a 64-bit float, truncated toward zero; NULL when not a number."""
    return double_to_long(text.try_cast("double"))


def path_safe(value: Column) -> Column:
    """A value made safe as one directory level: ``/`` and a leading ``..`` escaped."""
    escaped = F.regexp_replace(F.regexp_replace(value, "%", "%25"), "/", "%2F")
    return F.regexp_replace(escaped, r"^\.\.", "%2E%2E")
