"""Money expressions.

All arithmetic stays in decimals and every rounding is half away from zero,
which is what Spark's decimal ``round`` and decimal casts do.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

# The text forms a plain number may take after stripping: optional sign,
# ASCII digits with single underscores between digits, an optional point and
# an optional exponent.  Anything else (grouping commas, parentheses,
# currency signs, words, non-ASCII digits, nan or inf) is not a plain number.
_DIGITS = r"[0-9](?:_?[0-9])*"
PLAIN_NUMBER = rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"

# Surrounding white space as Python's str.strip sees it: ASCII and Unicode
# spaces, tabs, line ends and the file/group/record/unit separators.
_WS = r"[\s\x1c-\x1f\x85\p{IsWhite_Space}]"
_STRIP = rf"^{_WS}+|{_WS}+$"

# Currency signs removed by amount standardization.
CURRENCY_SIGNS = "₹$€£"


def money(col: Column | str) -> Column:
    """Cast to the money type."""
    return F.col(col).cast(MONEY_TYPE) if isinstance(col, str) else col.cast(MONEY_TYPE)


def zero_if_null(col: Column | str) -> Column:
    """A nullable amount with null read as 0.00."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0).cast(MONEY_TYPE))


def strip(col: Column) -> Column:
    """Remove surrounding white space, tabs and line ends included."""
    return F.regexp_replace(col, _STRIP, "")


def is_plain_number(text: Column) -> Column:
    """True when stripped text is a plain number (see PLAIN_NUMBER)."""
    return strip(text).rlike(PLAIN_NUMBER)


def parse_amount(text: Column) -> Column:
    """Parse amount text to money; anything that is not a plain number is 0.00.

    The stripped text must be a plain number.  Underscores between digits are
    dropped, the value is rounded half away from zero to cents by the decimal
    cast, and values too large for the money type become 0.00 as well.
    """
    s = strip(text)
    parsed = F.regexp_replace(s, "_", "").try_cast(MONEY_TYPE)
    return F.coalesce(F.when(s.rlike(PLAIN_NUMBER), parsed), F.lit(0).cast(MONEY_TYPE))


def is_too_large(text: Column) -> Column:
    """True when a plain number doesn't fit the money type."""
    return F.regexp_replace(strip(text), "_", "").try_cast(MONEY_TYPE).isNull()


def standardize_amount_text(text: Column) -> Column:
    """Rewrite formatted currency text as a plain number where possible.

    Strips white space, drops currency signs and commas between digits, and
    turns text wrapped in parentheses into a negative number.  Text that is
    still not a plain number is left for parse_amount to read as 0.00.
    """
    s = strip(text)
    s = F.regexp_replace(s, f"[{CURRENCY_SIGNS}]", "")
    s = F.regexp_replace(s, r"(?<=[0-9]),(?=[0-9])", "")
    s = strip(s)
    return F.when(s.rlike(r"^\(.*\)$"), F.concat(F.lit("-"), strip(F.regexp_extract(s, r"^\((.*)\)$", 1)))).otherwise(s)


def ratio(numerator: Column, denominator: Column, places: int = 2, percent: bool = False) -> Column:
    """numerator / denominator rounded once, half away from zero; null on a 0 or null divisor.

    Whole cents are divided as integers, so no digit is lost before the rounding.
    """
    def cents(x: Column) -> Column:
        return (F.abs(x).cast("decimal(26,2)") * 100).cast("decimal(28,0)")

    scale = 2 * 10**places * (100 if percent else 1)
    top, bottom = cents(numerator), F.nullif(cents(denominator), F.lit(0).cast("decimal(28,0)"))
    half_up = F.call_function("div", (top * scale).cast("decimal(37,0)") + bottom, bottom * 2)
    signed = F.when((numerator < 0) == (denominator < 0), half_up).otherwise(-half_up)
    return (signed.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-places))).cast(f"decimal(18,{places})")


def mean(total: Column, count: Column, places: int = 2) -> Column:
    """Exact mean of a decimal sum over a count, rounded; null when count is 0."""
    return ratio(total, count, places)


def standardize_date(text: Column, patterns: list[str]) -> Column:
    """The first of the caller's date patterns that parses the stripped text; null when none does."""
    s = strip(text)
    return F.coalesce(*[F.try_to_timestamp(s, F.lit(p)).cast("date") for p in patterns])
