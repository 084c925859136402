"""Parse job board dates and truncate dates to reporting periods."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_sub,
    hour,
    lit,
    regexp_extract,
    timestamp_add,
    to_date,
    trunc,
    when,
)

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Recency labels: a number of days, or a label that counts as the same day.
_DAYS_AGO_PATTERN = r"(?i)\A([0-9]+)d\z"
_SAME_DAY_PATTERN = r"(?i)\A(?:[0-9]+h|today|just now)\z"
_MAX_AGE_DAYS = 2**31 - 1


def parse_iso_date(text: Column | str) -> Column:
    """Parse a leading yyyy-MM-dd date, or return null. Any trailing time or zone is ignored."""
    return regexp_extract(text, _ISO_DATE_PATTERN, 0).try_cast("date")


def parse_age_days(label: Column) -> Column:
    """Parse a label such as `3d`, `48h` or `today` into whole days, or null if unrecognized.

    Hour labels always map to 0 days. Ages that overflow are clamped to the maximum integer.
    """
    days = regexp_extract(label, _DAYS_AGO_PATTERN, 1).try_cast("int")
    return when(label.rlike(_SAME_DAY_PATTERN), 0).when(
        label.rlike(_DAYS_AGO_PATTERN), coalesce(days, lit(_MAX_AGE_DAYS))
    )


def resolve_relative_date(seen_at: Column, age_days: Column) -> Column:
    """Compute the posting date by subtracting `age_days` from `seen_at`."""
    return date_sub(seen_at.cast("date"), age_days)


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_col, "month")


def hour_start(timestamp_col: Column | str) -> Column:
    """Truncate a `timestamp_ntz` value to the hour.

    `date_trunc` would convert through the session time zone and shift timestamps that fall in a
    daylight saving time gap.
    """
    return timestamp_add(
        "HOUR", hour(timestamp_col), to_date(timestamp_col).cast("timestamp_ntz")
    )
