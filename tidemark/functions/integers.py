"""Strict text-to-integer conversion.

A text is an integer when it is an optional sign followed by ASCII digits only: no blanks,
dot or exponent. Leading zeros are allowed, so "007" and "+7" are 7.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -2147483648
INT32_MAX = 2147483647

_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
_DIGITS = r"^[0-9]+\z"


def _as_decimal(text: Column) -> Column:
    # decimal(38,0) holds every value we compare; longer digit strings simply fail to convert.
    return text.try_cast("decimal(38,0)")


def is_strict_int32(text: Column) -> Column:
    """True when ``text`` is a signed decimal integer within the 32-bit range; false for null."""
    d = _as_decimal(text)
    return F.coalesce(text.rlike(_SIGNED_DIGITS) & d.between(INT32_MIN, INT32_MAX), F.lit(False))


def strict_int32(text: Column) -> Column:
    """The 32-bit integer value of ``text``, or null when it is not a strict integer."""
    return F.when(is_strict_int32(text), _as_decimal(text).cast("int"))


def is_digits(text: Column) -> Column:
    """True when ``text`` is ASCII digits only (leading zeros allowed, no sign)."""
    return F.coalesce(text.rlike(_DIGITS), F.lit(False))


def digits_id(text: Column) -> Column:
    """The id named by an all-digit path segment, as bigint.

    Null when the text is not all digits, or when the digits exceed 64 bits (such an id
    cannot name a stored row); use ``is_digits`` to tell the two apart.
    """
    d = _as_decimal(text)
    return F.when(is_digits(text) & (d <= F.lit(9223372036854775807)), d.cast("bigint"))
