"""Detection labels: medal normalisation, prime time, live coverage, midnight crossing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtime.functions.text import text_key
from airtime.functions.timefns import date_of, plus_seconds, seconds_of_day

# Report label values.
PRIME, NON_PRIME = "Prime", "Non-Prime"
LIVE, OTHER = "LIVE", "OTHER"
MEDAL, NON_MEDAL = "Medal", "Non-Medal"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_medal(c: Column | str) -> Column:
    """'no' or '' -> Non-Medal, 'yes' -> Medal (ignoring case and trailing spaces); other text kept."""
    v = _c(c)
    k = text_key(v)
    return F.when(k.isin("no", ""), F.lit(NON_MEDAL)).when(k == "yes", F.lit(MEDAL)).otherwise(v)


def flag_prime(start: Column | str, after_s: int = 19 * 3600, before_s: int = 22 * 3600 + 59 * 60) -> Column:
    """Prime when the local start time of day is strictly between the two bounds (seconds of day)."""
    tod = seconds_of_day(start)
    return F.when((tod > after_s) & (tod < before_s), F.lit(PRIME)).otherwise(F.lit(NON_PRIME))


def flag_live(start_utc: Column | str, stop_utc: Column | str, src_start: Column | str,
              src_stop: Column | str, grace_s: int = 5) -> Column:
    """LIVE when the airing starts after the source start and stops before source stop + grace."""
    cond = (_c(start_utc) > _c(src_start)) & (_c(stop_utc) < plus_seconds(src_stop, grace_s))
    return F.when(cond, F.lit(LIVE)).otherwise(F.lit(OTHER))


def crosses_midnight(start: Column | str, stop: Column | str) -> Column:
    """Stop falls exactly on the calendar day after the start (NULL when a bound is NULL)."""
    return date_of(stop) == F.date_add(date_of(start), 1)
