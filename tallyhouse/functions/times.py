"""Order timestamp helpers. Values are `timestamp_ntz` in UTC, regardless of the session time zone.

Parsers expect trimmed text and return null for unparseable input.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR = r"(?:[01]\d|2[0-3])"
_MINUTE_OR_SECOND = r"[0-5]\d"
_OFFSET = rf"[+-]{_HOUR}(?::?{_MINUTE_OR_SECOND})?"

# Fast path: about 90% of feed timestamps use this format, which Spark's cast parses correctly.
_PLAIN_UTC = r"^(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d++)?+Z?+)?+\z"

# The common local timestamp format, excluding years where the offset could push it out of range.
_PLAIN_LOCAL = (
    rf"^(?!000[01]|9999)\d{{4}}-\d\d-\d\d[T ]{_HOUR}:{_MINUTE_OR_SECOND}:{_MINUTE_OR_SECOND}(?:\.\d++)?+"
    rf"[+-](?:0\d|1[0-7]):{_MINUTE_OR_SECOND}\z"
)

_ISO = (
    r"^(?!0000)(?:\d{4}-\d\d-\d\d|\d{8}|\d{4}-W\d\d-[1-7])"
    rf"(?:[T ]{_HOUR}(?:(:?){_MINUTE_OR_SECOND}(?:\1{_MINUTE_OR_SECOND}(?:[.,]\d++)?)?)?(?:Z|{_OFFSET})?)?\z"
)

_LENIENT_DAY = r"\d{4}-\d\d?-\d\d?"
_LENIENT_SECONDS = rf"{_LENIENT_DAY}[T ]\d\d?:\d\d?:\d\d?(?:\.\d++)?"
_LENIENT_UTC = (
    rf"^(?!0000)(?:{_LENIENT_SECONDS}Z?"
    rf"|{_LENIENT_DAY}(?:[T ]\d\d?(?::\d\d?)?)?|\d{{4}}(?:-\d\d?)?)\z"
)
_LENIENT_OFFSET = rf"^(?!0000)({_LENIENT_SECONDS}){_OFFSET}\z"
_LENIENT_ZONE = rf"^(?!0000){_LENIENT_SECONDS} [A-Za-z][\w/+-]*+\z"

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def timestamp_literal(dt: datetime) -> Column:
    """Create a `timestamp_ntz` literal in UTC. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def parse_iso_time(text: Column, *, fraction: bool = True) -> Column:
    """Parse an ISO 8601 calendar, compact or week date, with an optional time and UTC offset.

    Fractional seconds are truncated to microseconds, or dropped when `fraction=False`.
    """
    since_midnight = _parse_time_interval(F.regexp_extract(text, r"[T ]([\d:]+)", 1))
    if fraction:
        micros = F.rpad(F.regexp_extract(text, r"[.,](\d+)", 1), 6, "0").cast("bigint")
        since_midnight += micros * F.expr("INTERVAL 1 MICROSECOND")
    ts_from_parts = _iso_date(text).cast("timestamp_ntz") + (
        since_midnight - _parse_utc_offset(text)
    )
    ts_text = text if fraction else F.substring(text, 1, len("yyyy-MM-ddTHH:mm:ss"))
    # The cast ignores offsets of up to 18 hours and rejects larger ones.
    local_ts = ts_text.try_cast("timestamp_ntz")
    return (
        F.when(text.rlike(_PLAIN_UTC), local_ts)
        .when(text.rlike(_PLAIN_LOCAL), local_ts - _parse_trailing_offset(text))
        .when(text.rlike(_ISO), _null_if_out_of_range(ts_from_parts))
    )


def coerce_time(text: Column) -> Column:
    """Parse leniently: allow partial dates, one-digit fields and zone names, not compact forms."""
    local_ts = F.regexp_extract(text, _LENIENT_OFFSET, 1).try_cast("timestamp_ntz")
    since_epoch = F.unix_micros(text.try_cast("timestamp_ltz")) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )
    return (
        F.when(text.rlike(_LENIENT_UTC), text.try_cast("timestamp_ntz"))
        .when(
            text.rlike(_LENIENT_OFFSET),
            _null_if_out_of_range(local_ts - _parse_utc_offset(text)),
        )
        .when(
            text.rlike(_LENIENT_ZONE),
            _null_if_out_of_range(timestamp_literal(_EPOCH) + since_epoch),
        )
    )


def truncate_to_seconds(ts: Column) -> Column:
    """Drop fractional seconds, avoiding the time zone conversion in `date_trunc`."""
    midnight = to_calendar_date(ts).cast("timestamp_ntz")
    return midnight + seconds_between(midnight, ts) * F.expr("INTERVAL 1 SECOND")


def to_calendar_date(ts: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return F.to_date(ts)


def format_year_month(ts: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM`, avoiding the time zone conversion in `date_format`."""
    return F.substring(to_calendar_date(ts).cast("string"), 1, len("yyyy-MM"))


def month_start(ts: Column | str) -> Column:
    """Return the first day of the month, a cheaper grouping key than `format_year_month`."""
    return F.trunc(to_calendar_date(ts), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def _iso_date(text: Column) -> Column:
    """Parse the date part of an ISO 8601 string."""
    calendar_date = F.regexp_replace(text, r"^(\d{4})-?(\d\d)-?(\d\d).*", "$1-$2-$3")
    # ISO week 1 always contains 4 January, and the last week always contains 28 December.
    year_prefix = F.substring(text, 1, 5)
    january_4 = F.concat(year_prefix, F.lit("01-04")).try_cast("date")
    last_week = F.weekofyear(F.concat(year_prefix, F.lit("12-28")).try_cast("date"))
    week = F.substring(text, 7, 2).try_cast("int")
    weekday = F.substring(text, 10, 1).try_cast("int")
    week_date = F.date_add(F.trunc(january_4, "week"), (week - 1) * 7 + weekday - 1)
    return F.when(~text.contains("W"), calendar_date.try_cast("date")).when(
        week.between(1, last_week), week_date
    )


def _parse_time_interval(text: Column) -> Column:
    """Parse `HH`, `HHMM` or `HHMMSS`, with optional colons, as an interval; zero if empty."""
    digits = F.rpad(F.replace(text, F.lit(":")), 6, "0")
    return F.regexp_replace(digits, "(..)(..)(..)", "$1:$2:$3").try_cast(
        "interval hour to second"
    )


def _parse_utc_offset(text: Column) -> Column:
    """Parse the signed UTC offset after the time of day, defaulting to zero."""
    magnitude = _parse_time_interval(
        F.regexp_extract(
            text, rf"[T ][\d:.,]++[+-]({_HOUR}(?::?{_MINUTE_OR_SECOND})?)\z", 1
        )
    )
    return magnitude * F.when(text.contains("+"), 1).otherwise(-1)


def _parse_trailing_offset(text: Column) -> Column:
    """Parse the UTC offset of a string ending in `+HH:MM` or `-HH:MM`."""
    return F.substring(text, -len("+HH:MM"), len("+HH:MM")).try_cast(
        "interval hour to minute"
    )


def _null_if_out_of_range(ts: Column) -> Column:
    """Return null for timestamps outside years 1 to 9999, which applying an offset can produce."""
    # A string round trip references the expensive expression once; a range check would repeat it.
    return F.regexp_extract(ts.cast("string"), r"^(?!0000)\d{4}-.*", 0).try_cast(
        "timestamp_ntz"
    )
