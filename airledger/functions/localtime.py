"""Local-time column expressions: zone names, local days, day bounds and formatted stamps.

A reading stamps the end of its averaging period, so a local day D owns the instants in
(local midnight starting D, local midnight starting D+1]. Days last 23 or 25 hours at clock
changes. All expressions assume a UTC session (see ``airledger.session.utc_session``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Widest UTC offsets in use, in hours: +14 (Line Islands) and -12.
MAX_EAST_HOURS = 14
MAX_WEST_HOURS = 12

POSIX_PREFIX = "^posix/"


def zone_name(tzid: Column) -> Column:
    """The IANA zone name, with the alias prefix 'posix/' removed."""
    return F.regexp_replace(tzid, POSIX_PREFIX, "")


def local_wall_clock(ts: Column, tz: Column) -> Column:
    """The instant's local wall-clock time in zone ``tz``, as a timestamp read in UTC."""
    return F.from_utc_timestamp(ts, tz)


def reading_day(ts: Column, tz: Column) -> Column:
    """Local day that owns a period-ending reading: midnight itself belongs to the day before.

    One microsecond, the timestamp resolution, is taken off before converting, so sub-second
    stamps just after midnight stay in the new day.
    """
    return F.to_date(F.from_utc_timestamp(ts - F.expr("INTERVAL 1 MICROSECOND"), tz))


def utc_reading_day(ts: Column) -> Column:
    """UTC day of a period-ending reading, with one second taken off as the inventory does."""
    return F.to_date(ts - F.expr("INTERVAL 1 SECOND"))


def day_start_utc(day: Column, tz: Column) -> Column:
    """Instant of local midnight starting ``day`` in zone ``tz``.

    A midnight skipped by a spring clock change resolves to the first instant of the day.
    """
    return F.to_utc_timestamp(day.cast("timestamp"), tz)


def day_end_utc(day: Column, tz: Column) -> Column:
    """Instant of local midnight starting the day after ``day``."""
    return day_start_utc(F.date_add(day, 1), tz)


def offset_seconds(ts: Column, tz: Column) -> Column:
    """UTC offset of zone ``tz`` at instant ``ts``, in seconds, east positive."""
    return F.unix_seconds(F.from_utc_timestamp(ts, tz)) - F.unix_seconds(ts)


def offset_text(seconds: Column) -> Column:
    """'+HH:MM' or '-HH:MM' for an offset in seconds; those of whole quarters of an hour, as nearly all are, come from a list."""
    first, last = -MAX_WEST_HOURS * 4, MAX_EAST_HOURS * 4
    usual = [f"{'-' if q < 0 else '+'}{abs(q) // 4:02d}:{abs(q) % 4 * 15:02d}" for q in range(first, last + 1)]
    listed = (seconds % 900 == 0) & seconds.between(first * 900, last * 900)
    mag = F.abs(seconds)
    return F.when(listed, F.get(F.lit(usual), (seconds / 900 - first).cast("int"))).otherwise(F.concat(
        F.when(seconds < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad((mag / 3600).cast("int").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(((mag % 3600) / 60).cast("int").cast("string"), 2, "0"),
    ))


def format_local_time(ts: Column, tz: Column) -> Column:
    """ISO 8601 local time with the zone's offset at that instant, fraction dropped.

    Example: 2024-01-15T03:30:00+03:30.
    """
    local = F.date_format(local_wall_clock(ts, tz), "yyyy-MM-dd'T'HH:mm:ss")
    return F.concat(local, offset_text(offset_seconds(ts, tz)))


def format_utc(ts: Column) -> Column:
    """An instant as 'YYYY-MM-DDTHH:MM:SS+00:00', the stamp format of ledger metadata."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))


def local_days_utc_window(first_day: dt.date, last_day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """A literal UTC interval (lo, hi] that holds every reading of local days first..last.

    Local days are computed per row, which a Parquet scan cannot use; this wider literal
    range can be pushed down to the scan in front of the exact per-zone test.
    """
    lo = dt.datetime.combine(first_day, dt.time()) - dt.timedelta(hours=MAX_EAST_HOURS)
    hi = dt.datetime.combine(last_day, dt.time()) + dt.timedelta(days=1, hours=MAX_WEST_HOURS)
    return lo, hi


def utc_day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """(D 00:00, D+1 00:00) in UTC: the period-ending interval of UTC day D."""
    lo = dt.datetime.combine(day, dt.time())
    return lo, lo + dt.timedelta(days=1)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_instant(value) -> dt.datetime:
    """A naive UTC datetime from a datetime, date or ISO string."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    text = str(value).replace("Z", "+00:00")
    return as_instant(dt.datetime.fromisoformat(text))


def instant_lit(value) -> Column:
    """A timestamp literal for a UTC instant (read in the UTC session, so host zone is moot)."""
    return F.lit(as_instant(value).isoformat(sep=" ")).cast("timestamp")
