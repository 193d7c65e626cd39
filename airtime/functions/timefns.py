"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

Every expression here is independent of the session time zone. ``date_trunc``,
``timestampadd``, ``timestampdiff`` and ``unix_micros`` all route zone-less values
through the session zone and shift wall-clock times that fall into a daylight-saving
gap, so they are not used. Field extraction, date casts, NTZ subtraction and
NTZ + interval are exact, and everything below is built from those.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch_date() -> Column:
    return F.lit("1970-01-01").cast("date")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_of(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return _c(ts).cast("date")


def start_of_day(ts: Column | str) -> Column:
    """Midnight that starts the timestamp's day, as ``timestamp_ntz``."""
    return date_of(ts).cast("timestamp_ntz")


def minute_of_day(ts: Column | str) -> Column:
    """Whole minutes since midnight (0..1439)."""
    t = _c(ts)
    return F.hour(t) * 60 + F.minute(t)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00, the fraction dropped (long)."""
    t = _c(ts)
    days = F.datediff(date_of(t), _epoch_date()).cast("long")
    return (days * 86400 + F.hour(t).cast("long") * 3600
            + F.minute(t).cast("long") * 60 + F.second(t).cast("long"))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00, fractions kept (long)."""
    t = _c(ts)
    days = F.datediff(date_of(t), _epoch_date()).cast("long")
    frac_us = (F.extract(F.lit("SECOND"), t) * 1000000).cast("long")
    return (days * 86400 + F.hour(t).cast("long") * 3600
            + F.minute(t).cast("long") * 60) * 1000000 + frac_us


def floor_minute(ts: Column | str) -> Column:
    """Truncate to the minute: seconds and fractions removed."""
    t = _c(ts)
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.extract(F.lit("SECOND"), t))


def plus_seconds(ts: Column | str, n: int | Column) -> Column:
    n = F.lit(n) if isinstance(n, int) else n
    return _c(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), n.cast("decimal(18,6)"))


def plus_minutes(ts: Column | str, n: int | Column) -> Column:
    n = F.lit(n) if isinstance(n, int) else n
    return _c(ts) + F.make_dt_interval(F.lit(0), F.lit(0), n.cast("int"), F.lit(0))


def at_time(day: Column | str, hours: int, minutes: int = 0, seconds: int = 0) -> Column:
    """A date at a fixed time of day."""
    return _c(day).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(hours), F.lit(minutes), F.lit(seconds).cast("decimal(18,6)"))


def seconds_of_day(ts: Column | str) -> Column:
    """Seconds since midnight as ``decimal(11,6)``, fractions kept."""
    t = _c(ts)
    return (F.hour(t) * 3600 + F.minute(t) * 60).cast("decimal(11,6)") + F.extract(F.lit("SECOND"), t)


def seconds_as_double(interval_start: Column | str, interval_stop: Column | str) -> Column:
    """Elapsed seconds from start to stop, fractions kept, as a double."""
    return ((epoch_micros(interval_stop) - epoch_micros(interval_start)) / 1e6).cast("double")


def from_epoch_micros(us: Column | str) -> Column:
    """Inverse of :func:`epoch_micros`."""
    us = _c(us)
    days = F.floor(us / 86400000000).cast("int")
    rest = (us - days.cast("long") * 86400000000).cast("decimal(20,0)") / 1000000
    return F.date_add(_epoch_date(), days).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), rest.cast("decimal(18,6)"))


def ntz_literal(value) -> Column:
    """A Python datetime as a ``timestamp_ntz`` literal, read from text so no zone applies."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def load_time(value: dt.datetime | None = None) -> Column:
    """The time that stamps the rows of a load: the one given, or now in UTC. All rows, also recomputed ones, bear the same."""
    return ntz_literal(value or dt.datetime.now(dt.timezone.utc))
