"""Lenient and strict reading of numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
# Patterns end in \z (true end of text): in Java regex "$" also matches before a final
# line break, which would let "5\r" pass as a number.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A base-10 integer: optional minus sign followed by ASCII digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"
SIGNED_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def trim_space(text: Column) -> Column:
    """Remove leading and trailing white space (tabs and line breaks included)."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def parse_decimal(text: Column) -> Column:
    """DOUBLE read from trimmed text when it is a decimal number, else null.

    Thousands separators, empty text and words such as ``n/a`` give null; negative
    amounts are kept.
    """
    trimmed = trim_space(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def parse_integer(text: Column, type_name: str = "int") -> Column:
    """Integer read from trimmed text when it is a whole number that fits, else null."""
    trimmed = trim_space(text)
    return F.when(trimmed.rlike(SIGNED_INTEGER_PATTERN), trimmed.try_cast(type_name))


def coerce(text: Column, type_name: str, strict: bool = False) -> Column:
    """Cast text to ``type_name``; strict mode fails the job on bad text, lenient gives null."""
    return text.cast(type_name) if strict else text.try_cast(type_name)
