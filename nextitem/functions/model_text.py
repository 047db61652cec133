"""Parsing of action values stored as text in model files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal, optionally signed, optionally with an exponent ("8.19E-4").
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def stripped(text: Column) -> Column:
    """Text without leading and trailing white space (space, tab, CR, LF, FF, VT)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_value(text: Column) -> Column:
    """The finite double a value text holds, or null.

    Empty text, null, ``NaN``, ``n/a``, comma decimals (``0,12``) and numbers
    that overflow a double are all null.  Surrounding white space is ignored.
    """
    clean = stripped(text)
    number = F.when(clean.rlike(DECIMAL_PATTERN), clean.try_cast("double"))
    return F.when(~F.isnan(number) & (F.abs(number) < F.lit(float("inf"))), number)


def is_padded(text: Column) -> Column:
    """True when the text has leading or trailing white space."""
    return text != stripped(text)
