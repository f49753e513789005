"""String expressions for trimming, length validation, collation and JSON serialisation."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import MAX_LENGTH

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

LOOSE_COLLATION = "UNICODE_CI_AI_RTRIM"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's `trim` removes only ASCII spaces."""
    text = F.col(text) if isinstance(text, str) else text
    # Trimming a character set is slow and rarely needed. Indexing by byte length returns the last
    # character only for pure ASCII strings, and all ASCII whitespace sorts before "!".
    is_stripped = (text >= "!") & (F.substr(text, F.octet_length(text)) >= "!")
    return F.when(is_stripped, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip_to_null(text: Column | str) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return empty_to_null(strip(text))


def too_long(*columns: str) -> Column:
    """Check whether any of the columns exceeds its warehouse length limit. Never returns null."""
    violations = [F.length(name) > MAX_LENGTH[name] for name in columns]
    return F.coalesce(reduce(operator.or_, violations), F.lit(False))


def loosely(text: Column | str) -> Column:
    """Collate a join or grouping key to ignore case, accents and trailing spaces."""
    return F.collate(text, LOOSE_COLLATION)


def row_as_json(*columns: str) -> Column:
    """Serialise columns to a JSON object of strings, keyed by leaf field name and keeping nulls."""
    fields = (
        F.col(name).cast("string").alias(name.rpartition(".")[2]) for name in columns
    )
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
