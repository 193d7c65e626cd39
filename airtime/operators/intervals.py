"""Interval handling: midnight pieces, minute expansion and the same-day rule.

A detection is expanded to one row per clock minute from the minute of its start to
the minute of its stop, comparing times of day on the start date. Detections that end
on the next calendar day are first cut at local midnight into two pieces. Longer,
reversed or open detections follow the same-day rule (start-date minutes or none),
unless ``mode="all_days"`` cuts them at every midnight.

The expansion is a generator (``sequence`` + ``explode``) over each piece's own
minutes, never a join against a minute spine, so the work is linear in the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.labels import crosses_midnight
from airtime.functions.timefns import at_time, date_of, floor_minute, minute_of_day, plus_minutes
from airtime.schemas import DETECTION_COLUMNS, EXPANDED_COLUMNS, PIECE_COLUMNS

_PIECE = "struct<s:timestamp_ntz,e:timestamp_ntz>"


def _midnight_pair(start: str = "local_start", stop: str = "local_stop"):
    first = F.struct(F.col(start).alias("s"), at_time(date_of(start), 23, 59, 59).alias("e"))
    second = F.struct(date_of(stop).cast("timestamp_ntz").alias("s"), F.col(stop).alias("e"))
    return F.array(first, second)


def midnight_pieces(detections: DataFrame) -> DataFrame:
    """Two rows per detection whose stop date is the day after its start date."""
    return (detections.where(crosses_midnight("local_start", "local_stop"))
            .select(*DETECTION_COLUMNS, F.inline(_midnight_pair()))
            .select(*DETECTION_COLUMNS, F.col("s").alias("local_start_modified"),
                    F.col("e").alias("local_stop_modified"),
                    F.lit(None).cast("timestamp_ntz").alias("modified_at"))
            .select(*PIECE_COLUMNS))


def midnight_crossers(detections: DataFrame) -> DataFrame:
    """Detections running past local midnight, with the days spanned and whether they are cut."""
    days = F.datediff(date_of("local_stop"), date_of("local_start"))
    return (detections.where(days > 0)
            .select("client_hit_id", "local_start", "local_stop", days.cast("int").alias("days_spanned"),
                    (days == 1).alias("split")))


def _all_day_pieces():
    s, e = F.col("local_start"), F.col("local_stop")
    multi = s.isNotNull() & e.isNotNull() & (s <= e) & (date_of(e) > date_of(s))
    per_day = F.transform(
        F.sequence(date_of(s), date_of(e)),
        lambda d: F.struct(
            F.when(d == date_of(s), s).otherwise(d.cast("timestamp_ntz")).alias("s"),
            F.when(d == date_of(e), e).otherwise(at_time(d, 23, 59, 59)).alias("e")))
    return F.when(multi, per_day).otherwise(F.array(F.struct(s.alias("s"), e.alias("e"))))


def day_pieces(detections: DataFrame, mode: str = "next_day") -> DataFrame:
    """Each detection as the pieces it is expanded from, bounds in ``local_start``/``local_stop``.

    ``next_day``: a detection ending on the next calendar day becomes its two midnight
    pieces; every other one stays whole. ``all_days``: a forward detection spanning
    several days becomes one piece per calendar day. ``whole``: nothing is cut.
    """
    s, e = F.col("local_start"), F.col("local_stop")
    whole = F.array(F.struct(s.alias("s"), e.alias("e")))
    if mode == "next_day":
        pieces = F.when(crosses_midnight(s, e), _midnight_pair()).otherwise(whole)
    elif mode == "all_days":
        pieces = _all_day_pieces()
    elif mode == "whole":
        pieces = whole
    else:
        raise ValueError(f"unknown mode {mode!r}")
    others = [c for c in detections.columns if c not in ("local_start", "local_stop")]
    return (detections.select(*others, F.inline(pieces))
            .withColumnRenamed("s", "local_start").withColumnRenamed("e", "local_stop"))


def minutes_on_air(start: str = "local_start", stop: str = "local_stop"):
    """Minutes of the start date from the start's minute to the stop's minute of day (array)."""
    first, last = minute_of_day(start), minute_of_day(stop)
    base = floor_minute(start)
    return F.when(last >= first,
                  F.transform(F.sequence(F.lit(0), last - first), lambda k: plus_minutes(base, k)))


def expand_pieces(pieces: DataFrame) -> DataFrame:
    """One row per piece and clock minute on air (``event_datetime``)."""
    return pieces.select("*", F.explode(minutes_on_air()).alias("event_datetime"))


def expand_to_minutes(detections: DataFrame, mode: str = "next_day") -> DataFrame:
    """Cut detections into day pieces and expand each into its minutes."""
    keep = [c for c in detections.columns if c not in ("media_id", "created_at")]
    return expand_pieces(day_pieces(detections.select(*keep), mode)).select(*EXPANDED_COLUMNS)
