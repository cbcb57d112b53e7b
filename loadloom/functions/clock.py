"""Time helpers based on slots: 15-minute intervals indexed from 0001-01-01 00:00 UTC.

Time grid operations use integer arithmetic on slot indices. The origin is a Monday, so ``slot % 672``
is the offset within the week and ``slot div 672`` indexes ISO weeks. Timestamps are ``timestamp_ntz``
values in UTC, and nothing here depends on the session time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, month, when, year

from loadloom.columns import SLOT, TS
from loadloom.functions.numeric import ColumnOrName, as_column, as_non_nullable, int_div

SLOT_SECONDS = 900
SLOTS_PER_HOUR = 4
SLOTS_PER_DAY = 96
SLOTS_PER_WEEK = 672
UNIX_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()

_UTC_TEXT = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def utc_literal(dt: datetime) -> Column:
    """Convert a naive UTC ``datetime`` to a literal that supports Parquet predicate pushdown."""
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat()}'")


def parse_utc(text: ColumnOrName) -> Column:
    """Parse a timestamp formatted exactly like ``2015-01-01T00:15:00Z``; other formats and invalid times give NULL."""
    text = as_column(text)
    return when(text.rlike(_UTC_TEXT), text.substr(1, 19).try_cast("timestamp_ntz"))


def timestamp_to_slot(ts: ColumnOrName = TS) -> Column:
    """Return the slot containing a timestamp, which must not be NULL."""
    return as_non_nullable(
        int_div((as_column(ts) - utc_literal(datetime.min)).cast("long"), SLOT_SECONDS)
    )


def slot_to_timestamp(slot: ColumnOrName = SLOT) -> Column:
    """Return the start timestamp of a slot."""
    return utc_literal(datetime.min) + as_column(slot) * expr(
        f"INTERVAL {SLOT_SECONDS} SECONDS"
    )


def floor_slot(slot: ColumnOrName, step: int) -> Column:
    """Round a slot down to a multiple of ``step``, such as the start of its hour or day."""
    return as_non_nullable(int_div(slot, step) * step)


def slot_date(slot: ColumnOrName = SLOT) -> Column:
    """Return the UTC date of a slot."""
    return date_from_unix_date(
        as_non_nullable(
            (int_div(slot, SLOTS_PER_DAY) + 1 - UNIX_EPOCH_ORDINAL).cast("int")
        )
    )


def slot_hour(slot: ColumnOrName = SLOT) -> Column:
    """Return the hour of the day, 0 to 23."""
    return int_div(as_column(slot) % SLOTS_PER_DAY, SLOTS_PER_HOUR).cast("int")


def slot_of_week(slot: ColumnOrName = SLOT) -> Column:
    """Return the offset within the week, from 0 (Monday 00:00) to 671 (Sunday 23:45)."""
    return as_non_nullable(as_column(slot) % SLOTS_PER_WEEK)


def month_number(day: ColumnOrName) -> Column:
    """Return a calendar month index that is consecutive across years."""
    day = as_column(day).cast("date")
    return year(day) * 12 + month(day) - 1
