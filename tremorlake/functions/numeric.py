"""Lenient numeric reads of feed properties that arrive as JSON text.

A property counts as a number when it is a JSON number or a string holding a decimal
number (optional sign, fraction and exponent, surrounding white space allowed).
Anything else -- ``"n/a"``, ``""``, ``"-"``, booleans, objects -- gives null instead of
failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, white space around it.
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(text: Column | str) -> Column:
    """Double value of numeric text; null for anything that is not a decimal number.

    The pattern guard keeps out what a plain cast would also accept (``NaN``,
    ``Infinity``, ``1d``); the cast itself trims surrounding white space.
    """
    t = _col(text)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def lenient_long(text: Column | str) -> Column:
    """Integer value of numeric text, truncated toward zero (``"-3.7"`` gives -3)."""
    t = _col(text)
    exact = F.when(t.rlike(_INTEGER), t.try_cast("bigint"))
    return F.coalesce(exact, lenient_double(t).try_cast("bigint"))


# Java renders doubles below 1e-3 or from 1e7 in scientific notation ("5.0E-4"), while
# the documents write them in plain notation up to those limits ("0.0005",
# "12345678.0") and in Python's short scientific form beyond ("1e-05", "1e+16").
_JAVA_SCI = r"^-?[0-9]\.[0-9]+E-?[0-9]+$"


def json_number_text(text: Column | str) -> Column:
    """Text of a JSON value as the document spells it.

    The JSON reader renders a number it reads into a text field with Java's
    ``Double.toString``.  Its scientific forms are turned back into the feed's
    spelling: plain decimals for 1e-4 <= |x| < 1e16, ``1.5e-05`` / ``1e+16`` beyond.
    Any other text is returned unchanged.
    """
    t = _col(text)
    exponent = F.substring_index(t, "E", -1).try_cast("int")
    plain = F.regexp_replace(
        F.regexp_replace(t.try_cast("decimal(38,18)").cast("string"), "0+$", ""), "[.]$", ".0")
    short = F.regexp_replace(F.regexp_replace(t, "[.]0E", "E"), "E(-?)([0-9])$", "E$10$2")
    python_sci = F.regexp_replace(F.regexp_replace(short, "E-", "e-"), "E([0-9])", "e+$1")
    return (
        F.when(~t.rlike(_JAVA_SCI), t)
        .when((exponent <= -5) | (exponent >= 16), python_sci)
        .otherwise(plain)
    )
