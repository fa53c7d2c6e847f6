"""Conversions between epoch seconds, naive UTC timestamps and dates. Invalid input returns null."""

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from closecall.functions.columns import ColumnOrName, as_column

# Epoch second bounds for the years 1 to 9999. Values outside this range are invalid.
MIN_EPOCH_SECOND = -62_135_596_800
MAX_EPOCH_SECOND = 253_402_300_799

_EPOCH = dt.datetime(1970, 1, 1)
_SECONDS_PER_DAY = 86_400
_ISO_DATE = r"\d{4}-\d{2}-\d{2}"
_CLOCK_AND_OFFSET = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]\d{2}:[0-5]\d"


def to_naive_utc(timestamp: dt.datetime) -> dt.datetime:
    """Convert ``timestamp`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_now() -> dt.datetime:
    """Return the current time as a naive UTC datetime."""
    return to_naive_utc(dt.datetime.now(dt.timezone.utc))


def time_literal(timestamp: dt.datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` would shift the value by the system time zone."""
    return F.lit(to_naive_utc(timestamp).isoformat(sep=" ")).cast("timestamp_ntz")


def _null_if_out_of_range(seconds: ColumnOrName) -> Column:
    seconds = as_column(seconds)
    return F.when(seconds.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), seconds)


def epoch_to_time(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a naive UTC timestamp."""
    return F.timestamp_add(
        "SECOND", _null_if_out_of_range(seconds), time_literal(_EPOCH)
    )


def epoch_to_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(_null_if_out_of_range(seconds) / _SECONDS_PER_DAY).cast("int")
    )


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a naive UTC timestamp."""
    return as_column(timestamp).cast("date")


def month_of(date: ColumnOrName) -> Column:
    """Truncate a date or naive UTC timestamp to the first day of its month."""
    return F.trunc(date_of(date), "month")


def end_of(unit: str, date: ColumnOrName) -> Column:
    """Return the last day of the week, month, quarter or year containing a date or naive UTC timestamp."""
    start = F.trunc(date_of(date), unit)
    if unit == "week":
        return F.date_add(start, 6)
    return F.last_day(F.add_months(start, {"month": 0, "quarter": 2, "year": 11}[unit]))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format; return null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def offset_time_to_epoch(text: ColumnOrName) -> Column:
    """Parse a timestamp in strict ``YYYY-MM-DD HH:MM:SS+HH:MM`` format to epoch seconds; return null if invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{_ISO_DATE} {_CLOCK_AND_OFFSET}\z"),
        F.unix_seconds(text.try_cast("timestamp")),
    )


def period_start(period: str, end: dt.date) -> Column:
    """Return the start date of a trailing period such as ``5d``, ``2wk``, ``1mo``, ``2y``, ``ytd`` or ``max``."""
    if period == "max":
        return epoch_to_date(F.lit(MIN_EPOCH_SECOND))
    if period == "ytd":
        return F.lit(end.replace(month=1, day=1))
    match = re.fullmatch(r"(\d+)(d|wk|mo|y)", period)
    if not match:
        raise ValueError(
            f"Unknown period {period!r}; expected something like 5d, 2wk, 1mo, 2y, ytd or max"
        )
    count, unit = int(match[1]), match[2]
    if unit in ("d", "wk"):
        return F.date_sub(F.lit(end), count * (7 if unit == "wk" else 1))
    return F.add_months(F.lit(end), -count * (12 if unit == "y" else 1))


def weekdays_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count weekdays (Monday to Friday) between two dates, excluding both. ``start`` must be the earlier date."""

    def count_weekdays_before(date: Column) -> Column:
        # 1970-01-01 was a Thursday, three days after a Monday.
        days_since_monday = F.unix_date(date) + 3
        return F.floor(days_since_monday / 7) * 5 + F.least(
            F.pmod(days_since_monday, F.lit(7)), F.lit(5)
        )

    return (
        count_weekdays_before(as_column(end))
        - count_weekdays_before(F.date_add(start, 1))
    ).cast("int")


def midnight(date: dt.date) -> Column:
    """Return the start of ``date`` as a ``timestamp_ntz`` literal."""
    return time_literal(dt.datetime.combine(date, dt.time()))


def on_date(timestamp: ColumnOrName, date: dt.date) -> Column:
    """Check whether a naive UTC timestamp falls on ``date``, using a range filter for Parquet predicate pushdown."""
    timestamp = as_column(timestamp)
    return (timestamp >= midnight(date)) & (
        timestamp < midnight(date + dt.timedelta(days=1))
    )


def epoch_microseconds(timestamp: ColumnOrName) -> Column:
    """Convert a naive UTC timestamp to microseconds since the Unix epoch."""
    return F.timestamp_diff("MICROSECOND", time_literal(_EPOCH), timestamp)
