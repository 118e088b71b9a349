"""Strict text-to-number parsing as column expressions.

Spark's casts are lenient (they trim white space, and ``try_cast`` accepts
``NaN`` or ``1d`` as doubles), so every parse here is guarded by a regular
expression first and typed with ``try_cast`` second.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, not $: in Java regular expressions $ also matches before
# a final line break, and a trailing line break must fail the parse.

# An optionally signed run of ASCII digits.
INT_PATTERN = r"^[+-]?[0-9]+\z"

# A plain decimal number: optional sign, digits with an optional fraction (or
# a fraction alone), optional signed exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The usual case: no exponent and no more decimals than are kept.
SHORT_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]{0,18})?|\.[0-9]{1,18})\z"

# Double fields of the bureau export also carry the special values Spark's CSV
# writer produces for NaN and infinities.
EXPORT_DOUBLE_PATTERN = (
    r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
    r"|^NaN\z|^[+-]?Infinity\z|^[+-]?Inf\z"
)

DECIMAL_TYPE = "decimal(38,18)"


@lru_cache(maxsize=1)
def unicode_digit_map() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII equivalent.

    Derived from the Unicode database (general category Nd) rather than
    listed, so it covers all scripts Python's database knows.
    """
    source, target = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)


def ascii_digits(col: Column) -> Column:
    """Replace every Unicode decimal digit (e.g. full-width) by its ASCII digit.

    Pure ASCII text, the common case, skips the translation.
    """
    source, target = unicode_digit_map()
    return F.when(F.octet_length(col) == F.length(col), col).otherwise(F.translate(col, source, target))


def strict_int(text: Column, unicode_digits: bool = True) -> Column:
    """Parse text as a 32-bit int: optional sign and digits, nothing else.

    Null for anything else: blanks, spaces, ``NA``, ``NaN``, hex, thousands
    separators, decimals, exponents and values outside the 32-bit range.
    """
    norm = ascii_digits(text) if unicode_digits else text
    return F.when(norm.rlike(INT_PATTERN), norm.try_cast("int"))


def strict_decimal(text: Column, unicode_digits: bool = True) -> Column:
    """Parse text as an exact decimal(38,18); null when it is not a plain
    decimal number or does not fit, also for digits beyond the 18th decimal.

    The exponent is read first: one that no fitting value needs is not handed to
    the number parser, which would write out all its zeros.
    """
    norm = ascii_digits(text) if unicode_digits else text
    mantissa = F.regexp_replace(norm, "[eE].*", "")
    digits = F.regexp_replace(mantissa, "[^0-9]", "")
    exponent = F.when(norm.rlike("[eE]"), F.regexp_extract(norm, "[eE](.*)", 1).try_cast("int")).otherwise(0)
    trailing_zeros = F.length(digits) - F.length(F.rtrim(digits, F.lit("0")))
    decimals = F.length(F.regexp_extract(mantissa, r"\.([0-9]*)", 1)) - trailing_zeros - exponent.cast("bigint")
    exact = (
        F.when(norm.rlike(SHORT_DECIMAL_PATTERN), norm.try_cast(DECIMAL_TYPE))
        .when(F.rtrim(digits, F.lit("0")) == "", F.lit(0).cast(DECIMAL_TYPE))
        .when((decimals <= 18) & (exponent.between(-1000, 1000)), norm.try_cast(DECIMAL_TYPE))
    )
    return F.when(norm.rlike(DECIMAL_PATTERN), exact)


def export_field_ok(text: Column, type_name: str, null_value: str | None = None) -> Column:
    """True when one field of a bureau export line is valid for its type.

    A null or empty field is valid (it reads as null), as is ``null_value`` when
    given.  Ints are ASCII digits with an optional sign within 32 bits; doubles
    are plain decimal numbers or NaN/Infinity.  Leading or trailing spaces,
    full-width digits, ``1.5`` in an int field and the like are invalid.
    """
    empty = text.isNull() | (text == "")
    if null_value is not None:
        empty = empty | (text == null_value)
    if type_name == "int":
        ok = text.rlike(INT_PATTERN) & text.try_cast("int").isNotNull()
    elif type_name == "double":
        ok = text.rlike(EXPORT_DOUBLE_PATTERN)
    else:
        raise ValueError(f"unsupported export field type {type_name}")
    return empty | ok


def export_field_value(text: Column, type_name: str, null_value: str | None = None) -> Column:
    """Typed value of a valid export field (null for an empty field)."""
    empty = text.isNull() | (text == "")
    if null_value is not None:
        empty = empty | (text == null_value)
    if type_name == "int":
        value = text.try_cast("int")
    else:
        value = (
            F.when(text == "NaN", F.lit(float("nan")))
            .when(text.rlike(r"^\+?Inf(inity)?$"), F.lit(float("inf")))
            .when(text.rlike(r"^-Inf(inity)?$"), F.lit(float("-inf")))
            .otherwise(text.try_cast("double"))
        )
    return F.when(~empty, value)
