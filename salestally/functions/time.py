"""Time helpers that do not depend on the session time zone.

Every timestamp in the sales data is a UTC instant. Spark's ``to_date`` and
``date_trunc`` follow ``spark.sql.session.timeZone``, so a job run in another
zone would put a point on the wrong day. These helpers work on epoch
micro-seconds instead, which keeps them exact in any session and keeps them
inside whole-stage code generation.
"""

from __future__ import annotations

import calendar
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def utc_instant(value: datetime | str) -> datetime:
    """Return ``value`` as an aware UTC datetime.

    Naive datetimes and ISO strings without an offset are read as UTC.
    """
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def instant_lit(value: datetime | str) -> Column:
    """A TIMESTAMP literal for a UTC instant."""
    micros = int((utc_instant(value) - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def minus_days(as_of: datetime | str, days: int) -> datetime:
    """``as_of`` minus ``days`` periods of exactly 24 hours."""
    return utc_instant(as_of) - timedelta(days=days)


def minus_calendar_months(as_of: datetime | str, months: int) -> datetime:
    """``as_of`` minus whole calendar months, keeping the time of day.

    When the target month is shorter the day clamps to its last day, so
    31 May minus three months is 28 or 29 February.
    """
    t = utc_instant(as_of)
    index = t.year * 12 + (t.month - 1) - months
    year, month = divmod(index, 12)
    month += 1
    day = min(t.day, calendar.monthrange(year, month)[1])
    return t.replace(year=year, month=month, day=day)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(d: Column | str) -> Column:
    """The TIMESTAMP at 00:00 UTC of a DATE."""
    col = F.col(d) if isinstance(d, str) else d
    return F.timestamp_seconds(F.unix_date(col).cast("bigint") * F.lit(86_400))


def is_utc_midnight(ts: Column | str) -> Column:
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.pmod(micros, F.lit(MICROS_PER_DAY)) == 0


def utc_minute_start(ts: Column | str) -> Column:
    """Start of the whole UTC minute holding ``ts``."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_MINUTE)))


def month_start(d: Column | str) -> Column:
    """First day of the calendar month of a DATE (dates carry no zone)."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def week_start_monday(d: Column | str) -> Column:
    """The Monday on or before a DATE."""
    col = F.col(d) if isinstance(d, str) else d
    # dayofweek: Sunday = 1 ... Saturday = 7, so Monday is 0 days back.
    return F.date_sub(col, F.pmod(F.dayofweek(col) + F.lit(5), F.lit(7)))
