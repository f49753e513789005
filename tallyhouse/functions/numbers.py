"""Count and money expressions. Parsers expect trimmed text and return null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import MONEY, MONEY_TOTAL

# Spark's casts accept NaN, control characters and non-ASCII digits, so validate the format first.
INTEGER_PATTERN = r"^[+-]?+\d++\z"
_MANTISSA_PATTERN = r"^[+-]?+(?:\d++\.?+\d*+|\.\d++)"
PLAIN_NUMBER_PATTERN = rf"{_MANTISSA_PATTERN}\z"
NUMBER_PATTERN = rf"{_MANTISSA_PATTERN}(?:[eE][+-]?+\d++)?\z"


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign, returning null if they overflow `data_type`."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_double(text: Column) -> Column:
    """Parse a number with optional sign, decimal point and exponent as a full-precision double."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_money(text: Column) -> Column:
    """Parse a number as `MONEY`, rounding half away from zero to cents. Overflow returns null."""
    decimal_value = text.try_cast(MONEY)
    # Guard against extreme exponents, which the decimal cast would expand to millions of digits.
    magnitude = F.abs(parse_double(text))
    return (
        F.when(text.rlike(PLAIN_NUMBER_PATTERN), decimal_value)
        .when(magnitude < 1e-3, F.lit(0).cast(MONEY))
        .when(magnitude < 1e11, decimal_value)
    )


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or null if all of them are null."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_or_zero(total: Column | str) -> Column:
    """Replace a null total with zero and cast to `MONEY_TOTAL`."""
    return F.coalesce(total, F.lit(0)).cast(MONEY_TOTAL)


def null_to_zero(count: Column | str) -> Column:
    """Replace a null count with zero."""
    return F.coalesce(count, F.lit(0))
