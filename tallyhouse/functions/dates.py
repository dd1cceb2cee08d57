"""Date and business calendar helpers. Timestamps are ``timestamp_ntz`` values in UTC."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.common import ColumnOrName, as_column, map_values
from tallyhouse.policy import BANK_HOLIDAYS, CUT_OFF, UTC_OFFSET

DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)
FRIDAY = 4

# Inclusive range of valid card expiry years.
EXPIRY_YEARS = (2000, 2099)


def current_run_timestamp() -> str:
    """Return the current UTC time as an ISO 8601 run timestamp, which sorts lexicographically."""
    return datetime.now(UTC).isoformat(timespec="seconds")


def timestamp_literal(timestamp: datetime | str) -> Column:
    """Build a timestamp literal. Values without a time zone are treated as UTC."""
    timestamp = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    utc_timestamp = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return F.lit(utc_timestamp.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, with six decimal places."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return F.floor(seconds_between(start, end) * 1000).cast("bigint")


def epoch_millis(timestamp: ColumnOrName) -> Column:
    return millis_between(timestamp_literal(EPOCH), timestamp)


def from_epoch_millis(millis: ColumnOrName) -> Column:
    return timestamp_literal(EPOCH) + interval_literal(
        timedelta(milliseconds=1)
    ) * as_column(millis)


def to_business_date(timestamp: ColumnOrName, cut_off: timedelta = CUT_OFF) -> Column:
    """Return the timestamp's date in Tokyo, or the next date if it is at or after the cut-off."""
    return (as_column(timestamp) + interval_literal(UTC_OFFSET + DAY - cut_off)).cast(
        "date"
    )


def is_before_cut_off(timestamp: ColumnOrName, cut_off: timedelta = CUT_OFF) -> Column:
    return to_business_date(timestamp, cut_off) == (
        as_column(timestamp) + interval_literal(UTC_OFFSET)
    ).cast("date")


def business_window(
    business_date: ColumnOrName, cut_off: timedelta = CUT_OFF
) -> tuple[Column, Column]:
    """Return the start (inclusive) and end (exclusive) timestamps of a business date."""
    end = as_column(business_date).cast("timestamp_ntz") + interval_literal(
        cut_off - UTC_OFFSET
    )
    return end - interval_literal(DAY), end


def settlement_date(
    business_date: ColumnOrName, holidays: Collection[date] = BANK_HOLIDAYS
) -> Column:
    """Return the first banking day after a business date."""
    weekday = F.weekday(business_date)
    next_weekday = F.date_add(
        business_date, F.when(weekday >= FRIDAY, 7 - weekday).otherwise(1)
    )
    if not holidays:
        return next_weekday
    holiday_to_business_day = {
        holiday: _roll_forward_to_business_day(holiday, holidays)
        for holiday in holidays
    }
    return F.coalesce(map_values(next_weekday, holiday_to_business_day), next_weekday)


def _roll_forward_to_business_day(day: date, holidays: Collection[date]) -> date:
    while day.weekday() > FRIDAY or day in holidays:
        day += DAY
    return day


def is_valid_expiry(year: ColumnOrName, month: ColumnOrName) -> Column:
    return as_column(year).between(*EXPIRY_YEARS) & as_column(month).between(1, 12)


def last_valid_day(
    year: ColumnOrName = "expiry_year", month: ColumnOrName = "expiry_month"
) -> Column:
    """Return the last day of a card's expiry month, or null if the expiry is invalid."""
    return F.when(
        is_valid_expiry(year, month), F.last_day(F.make_date(year, month, F.lit(1)))
    )


def card_expired_on(
    day: ColumnOrName,
    year: ColumnOrName = "expiry_year",
    month: ColumnOrName = "expiry_month",
) -> Column:
    """Check whether the day is after the expiry month. The comparison is numeric, so it handles invalid expiries."""
    year, month = as_column(year), as_column(month)
    return (F.year(day) > year) | ((F.year(day) == year) & (F.month(day) > month))
