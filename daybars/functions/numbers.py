"""Typed prices and volumes from document text, with the reason a value is refused."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PRICE_LIMIT = 10**12  # prices are stored as decimal(18,6)
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith(
        "DECIMAL"
    )


def price(kind: Column, text: Column) -> tuple[Column, Column, Column]:
    """(decimal(18,6) price, malformed flag, storage flag) of a JSON string or number.

    ``kind`` is the JSON type name and ``text`` the value as text. Text must be a plain
    decimal number; it is rounded half away from zero to 6 places. A rounded magnitude of
    10^12 or more cannot be stored.
    """
    plain = ((kind == "STRING") & text.rlike(PLAIN_DECIMAL)) | (
        _is_number(kind) & ~text.isin("Infinity", "-Infinity", "NaN")
    )
    ok = F.coalesce(plain, F.lit(False))
    wide = text.try_cast("decimal(38,6)")
    too_big = ok & (wide.isNull() | (F.abs(wide) >= F.lit(PRICE_LIMIT)))
    return F.when(ok & ~too_big, wide.cast("decimal(18,6)")), ~ok, too_big


def volume(kind: Column, text: Column, as_long: Column, number_allowed: Column) -> tuple[Column, Column, Column]:
    """(bigint volume, malformed flag, storage flag).

    Text must be integer text; where ``number_allowed``, a JSON number keeps its integer part (toward zero), which
    ``as_long`` (the value read as bigint) already holds. Values beyond 64 bits cannot be
    stored.
    """
    is_text = (kind == "STRING") & text.rlike(PLAIN_INTEGER)
    is_number = number_allowed & _is_number(kind) & ~text.isin("Infinity", "-Infinity", "NaN")
    ok = F.coalesce(is_text | is_number, F.lit(False))
    value = F.when(is_text, text.try_cast("decimal(38,0)").try_cast("bigint")).otherwise(as_long)
    too_big = ok & value.isNull()
    return F.when(ok & ~too_big, value), ~ok, too_big


def iso_date(text: Column) -> Column:
    """Date of ``yyyy-MM-dd`` text; NULL for any other form."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
