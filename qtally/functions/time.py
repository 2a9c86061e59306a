"""Wall-clock time helpers. Polling times are zone-less local times, held as
TIMESTAMP_NTZ, so interval arithmetic on them is wall-clock arithmetic: across the
spring-forward night, 24 wall-clock hours are 23 elapsed hours."""

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value) -> Column:
    """A TIMESTAMP_NTZ column from a datetime, an ISO string or a Column."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def minus_hours(ts: Column, hours: int) -> Column:
    return ts - F.expr(f"INTERVAL {int(hours)} HOURS")


def minus_days(ts: Column, days: int) -> Column:
    return ts - F.expr(f"INTERVAL {int(days)} DAYS")


def minus_years(ts: Column, years: int) -> Column:
    """Calendar years; from 2024-02-29 five years back is 2019-02-28."""
    return ts - F.expr(f"INTERVAL {int(years)} YEARS")


def midnight(d: Column) -> Column:
    """The first instant of a DATE as TIMESTAMP_NTZ."""
    return d.cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """The start of a wall-clock hour. date_trunc would go through the session's time zone,
    which may lack that hour."""
    return midnight(ts.cast("date")) + F.make_dt_interval(F.lit(0), F.hour(ts))


def seconds_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)


def minutes_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MINUTE", start, end)


def elapsed_seconds(start: Column, end: Column, zone: str = "America/Toronto") -> Column:
    """Real seconds between two wall-clock times of a zone, also over a change of its clocks. A
    time that occurs twice is the earlier one."""
    instant = lambda ts: F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)
    return seconds_between(instant(start), instant(end))


def wall_time_of(instant: Column, zone: str) -> Column:
    """An instant as TIMESTAMP_NTZ by the clocks of a zone, whatever the session's time zone."""
    since_epoch = F.make_dt_interval(secs=F.unix_micros(instant).cast("decimal(18,0)") / 1_000_000)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch)


def wall_clock(instant: _dt.datetime = None, zone: str = "America/Toronto") -> _dt.datetime:
    """The wall-clock time of a zone at an instant (with a time zone; default: now). The
    time zones of the machine and of the session do not matter."""
    return (instant or _dt.datetime.now(_dt.timezone.utc)).astimezone(ZoneInfo(zone)).replace(tzinfo=None)
