"""Phone number normalisation. The number is the only join key between orders and customers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import empty_to_null, strip, strip_to_null

NATIONAL_LENGTH = 10


def _strip_formatting_and_prefix(stripped: Column) -> Column:
    unformatted = F.replace(F.replace(stripped, F.lit(" ")), F.lit("-"))
    return F.regexp_replace(unformatted, r"^(?:\+0*|0+)", "")


def phone_full(raw: Column | str) -> Column:
    """Trim a phone number and remove spaces, hyphens, one leading plus and leading zeros.

    The country code is preserved. Null input returns null; blank input returns an empty string.
    """
    return _strip_formatting_and_prefix(strip(raw))


def phone_or_null(raw: Column | str) -> Column:
    """Like `phone_full`, but return null if blank. All-zero input still returns an empty string."""
    return _strip_formatting_and_prefix(strip_to_null(raw))


def phone_last10(raw: Column | str) -> Column:
    """Return the warehouse join key: the last 10 characters of `phone_full`, or null if empty."""
    return _last10(phone_full(raw))


def stripped_phone_last10(stripped: Column) -> Column:
    """Compute `phone_last10` for input that is already trimmed."""
    # Fast path: most numbers are already normalised. A leading plus or zero sorts before "1".
    has_formatting = (stripped < "1") | stripped.contains(" ") | stripped.contains("-")
    is_normalised = (F.octet_length(stripped) <= NATIONAL_LENGTH) & ~has_formatting
    return F.when(is_normalised, stripped).otherwise(
        _last10(_strip_formatting_and_prefix(stripped))
    )


def _last10(phone: Column) -> Column:
    return empty_to_null(F.substring(phone, -NATIONAL_LENGTH, NATIONAL_LENGTH))
