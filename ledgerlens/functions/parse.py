"""Strict text-to-type parsing.

Spark's casts are lenient (they trim spaces, accept ``+``, ``1e3`` or a time
after a date). The sales file must be typed strictly, so every parse checks
the exact text shape with a regular expression first and only then casts with
``try_cast``, which yields null instead of raising on overflow or an impossible
calendar day. All of it stays in JVM expressions inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shapes accepted by the sales file's typing rules.
INTEGER_TEXT = r"^-?[0-9]+\z"                      # optional '-' then digits
SIGNED_INTEGER_TEXT = r"^[+-]?[0-9]+\z"            # optional sign then digits
PRICE_TEXT = r"^[0-9]+(\.[0-9]{1,2})?\z"           # digits, optional '.' and 1-2 digits
DECIMAL_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"   # yyyy-MM-dd

PRICE_TYPE = "DECIMAL(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _try_cast(c: Column, sql_type: str) -> Column:
    return c.try_cast(sql_type)


def strict_int(text: Column | str, pattern: str = INTEGER_TEXT) -> Column:
    """INT of an optional '-' followed by digits that fits 32 bits, else null."""
    t = _col(text)
    return F.when(t.rlike(pattern), _try_cast(t, "INT"))


def strict_bigint(text: Column | str, pattern: str = SIGNED_INTEGER_TEXT) -> Column:
    """BIGINT of a signed digit string that fits 64 bits, else null."""
    t = _col(text)
    return F.when(t.rlike(pattern), _try_cast(t, "BIGINT"))


def strict_price(text: Column | str) -> Column:
    """DECIMAL(18,2) of digits with an optional '.' and one or two digits."""
    t = _col(text)
    return F.when(t.rlike(PRICE_TEXT), _try_cast(t, PRICE_TYPE))


def iso_date(text: Column | str) -> Column:
    """DATE of a ``yyyy-MM-dd`` text naming a real calendar day, else null."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_TEXT), _try_cast(t, "DATE"))


def is_iso_date(text: Column | str) -> Column:
    """True when the text is a real ``yyyy-MM-dd`` day (null for null text)."""
    return iso_date(text).isNotNull()


def is_decimal_number_text(text: Column | str) -> Column:
    """True for a decimal number, optionally with an exponent (no spaces)."""
    t = _col(text)
    return t.rlike(DECIMAL_NUMBER_TEXT) & _try_cast(t, "DOUBLE").isNotNull()
