"""Strict parsing of numbers in exported text.

A valid number is a finite ASCII decimal with an optional sign, fraction and exponent. Leading and trailing ASCII
whitespace is ignored. Spark's casts are more lenient (`NaN`, `inf`, `8d`, `0x1p3`), hence the regex validation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_DIGITS_PATTERN = r"\A\d{1,18}\z"


def _parse_finite_double(text: Column) -> Column:
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def _parse_digits(text: Column) -> Column:
    """Parse up to 18 plain digits, or return null. This fast path for the common case costs half the general one."""
    return when(text.rlike(_DIGITS_PATTERN), text.try_cast("long"))


def parse_number(text: Column) -> Column:
    """Parse `text` as a double, or return null if it is not a valid number."""
    return coalesce(_parse_digits(text).cast("double"), _parse_finite_double(text))


def parse_id(text: Column) -> Column:
    """Parse `text` as a long, rounding half away from zero. Return null if it is invalid or overflows 64 bits.

    Rounding uses a decimal cast, so ids above 2**53 stay exact. The double is only used to guard the decimal
    parser against extreme exponents, which it would expand to all their digits.
    """
    magnitude = F.abs(_parse_finite_double(text))
    rounded = when(magnitude < 0.1, 0).when(
        magnitude < 1e19, text.try_cast("decimal(38, 0)").try_cast("long")
    )
    return coalesce(_parse_digits(text), rounded)
