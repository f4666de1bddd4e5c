"""Strict JSON decoding into VARIANT, evaluated inside the JVM.

``try_parse_json`` alone accepts trailing text after the first value. Wrapping the text
as ``[<text>,"<end marker>"]`` and requiring exactly two elements with the marker last
turns any trailing text, extra value or early close into a rejection, so the result is
the value only when the input is exactly one JSON value. Duplicate object keys keep the
last occurrence (``spark.sql.variant.allowDuplicateKeys``), as Python's json module does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

END_MARKER = "\u0001end-of-document\u0001"
_END_MARKER_JSON = '"\\u0001end-of-document\\u0001"'


def utf8_text(content: Column) -> Column:
    """Bytes as text; NULL when they are not valid UTF-8."""
    text = content.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def wrapped_json(text: Column) -> Column:
    """``[<text>,"<end marker>"]`` parsed as VARIANT (NULL when not valid JSON)."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _END_MARKER_JSON + "]")))


def unwrap_json(wrapped: Column) -> Column:
    """The single value inside :func:`wrapped_json`, or NULL when there was not exactly one."""
    elements = F.try_variant_get(wrapped, "$", "array<variant>")
    exact = (F.size(elements) == 2) & (
        F.try_variant_get(wrapped, "$[1]", "string") == F.lit(END_MARKER)
    )
    return F.when(exact, F.try_variant_get(wrapped, "$[0]", "variant"))


def strict_json(text: Column) -> Column:
    """The VARIANT of ``text`` when it holds exactly one JSON value, else NULL.

    For one parse per row when the result is used several times, select
    :func:`wrapped_json` first and apply :func:`unwrap_json` in a following projection.
    """
    return unwrap_json(wrapped_json(text))


def has_key(value: Column, key: str) -> Column:
    """True when ``value`` is an object holding ``key`` (whatever its value, even null)."""
    return F.try_variant_get(value, f"$[{_quote(key)}]", "variant").isNotNull()


def get(value: Column, *keys: str, as_type: str = "variant") -> Column:
    """Value at the nested object keys, as ``as_type``; NULL when absent or not castable."""
    path = "$" + "".join(f"[{_quote(k)}]" for k in keys)
    return F.try_variant_get(value, path, as_type)


def json_type(value: Column) -> Column:
    """JSON type name of a value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID, OBJECT<..>."""
    return F.schema_of_variant(value)


def _quote(key: str) -> str:
    return '"' + key.replace("\\", "\\\\").replace('"', '\\"') + '"'
