"""Name crosswalks, the per-minute audience join and seconds on air.

Crosswalks are applied to detections before they are expanded to minutes, so the
minute rows never join a dimension. The only join at minute grain is the audience
equi-join on (territory, channel, minute); the audience side is de-duplicated by
the same three keys first, so its shuffle also serves the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.text import text_key
from airtime.functions.timefns import date_of, epoch_seconds, floor_minute, minute_of_day, plus_minutes
from airtime.operators.intervals import day_pieces, expand_pieces, minutes_on_air
from airtime.schemas import EXPANDED_COLUMNS, MINUTE_COLUMNS
from airtime.sources.tables import Sources

MEASURES = ["average_audience", "tv_rating", "share", "event_date"]


def _country_keys(country_mapping: DataFrame) -> DataFrame:
    # The market crosswalk is a fixed-size table: broadcasting it is always safe.
    return country_mapping.select(
        text_key("detections_country_name").alias("_mkey"), "mapping_country_name", "audience_country_name")


def _channel_keys(channel_mapping: DataFrame) -> DataFrame:
    # Grows with the number of channels; adaptive execution broadcasts it when its
    # measured size is under the threshold and otherwise plans a (skew-split) shuffle join.
    return channel_mapping.select(
        text_key("detections_channel_name").alias("_ckey"), "mapping_channel_name", "audience_channel_name")


def map_names(src: Sources) -> DataFrame:
    """Reporting and audience names of every channel whose market exists."""
    m = src.media.join(src.markets.select("market_id", "market_name"), "market_id")
    return (m.withColumn("_mkey", text_key("market_name")).withColumn("_ckey", text_key("media"))
            .join(_country_keys(src.country_mapping), "_mkey", "left")
            .join(_channel_keys(src.channel_mapping), "_ckey", "left")
            .select("media_id", "media", "market_name", "mapping_country_name", "audience_country_name",
                    "mapping_channel_name", "audience_channel_name"))


def map_detection_names(detections: DataFrame, src: Sources, keep_unmapped: bool = False) -> DataFrame:
    """Replace market and channel by their reporting names; add the audience lookup keys.

    ``_aud_t``/``_aud_c`` are the audience territory and channel as text keys (NULL when
    unmapped). With ``keep_unmapped`` an unmatched name keeps its raw text.
    """
    d = (detections.withColumn("_mkey", text_key("market_name")).withColumn("_ckey", text_key("channel"))
         .join(_country_keys(src.country_mapping), "_mkey", "left")
         .join(_channel_keys(src.channel_mapping), "_ckey", "left"))
    market = F.col("mapping_country_name")
    channel = F.col("mapping_channel_name")
    if keep_unmapped:
        market = F.coalesce(market, F.col("market_name"))
        channel = F.coalesce(channel, F.col("channel"))
    rest = [c for c in detections.columns if c not in ("market_name", "channel")]
    return d.select(*rest, market.alias("market_name"), channel.alias("channel"),
                    text_key("audience_country_name").alias("_aud_t"),
                    text_key("audience_channel_name").alias("_aud_c"))


def audience_by_key(audience: DataFrame) -> DataFrame:
    """One audience row per (territory key, channel key, minute): exact repeats fold into one.

    Should two different rows share a key once case and trailing spaces are ignored, the
    one with the largest ``average_audience`` wins (then rating, share; NULLs lose).
    """
    best = F.max(F.struct(*[F.col(c) for c in MEASURES])).alias("_m")
    return (audience.groupBy(text_key("territory").alias("_aud_t"), text_key("channel").alias("_aud_c"),
                             "event_datetime")
            .agg(best)
            .select("_aud_t", "_aud_c", "event_datetime", *[F.col("_m")[c].alias(c) for c in MEASURES],
                    F.lit(True).alias("_has_a")))


def detection_seconds(start: Column, stop: Column, clock: Column, has_clock: Column) -> Column:
    """Seconds on air in a minute row; the first matching rule wins.

    Same minute: stop - start. Otherwise, only when the minute has an audience row
    (``has_clock``): the last minute scores stop - floor(stop), the first minute
    clock + 1 min - start. Everything else scores 60. Seconds are second boundaries
    crossed (both ends truncated to whole seconds).
    """
    same = floor_minute(start) == floor_minute(stop)
    return (F.when(same, epoch_seconds(stop) - epoch_seconds(start))
            .when(has_clock & (stop < plus_minutes(clock, 1)), F.second(stop).cast("long"))
            .when(has_clock & (floor_minute(start) == clock), epoch_seconds(clock) + 60 - epoch_seconds(start))
            .otherwise(F.lit(60)).cast("long"))


def audience_within(audience: DataFrame, detections: DataFrame, src: Sources) -> DataFrame:
    """The audience on the channels of the detections, from their first to their last day on each.

    Reads the detections once more, so it pays for a stored table with a part of all channels, such as one client's.
    """
    spans = (map_detection_names(detections, src).groupBy("_aud_t", "_aud_c")
             .agg(F.min(date_of("local_start")).alias("_from"),
                  F.max(F.greatest(date_of("local_start"), date_of("local_stop"))).alias("_to")))
    return audience.join(spans, (text_key("territory") == F.col("_aud_t")) & (text_key("channel") == F.col("_aud_c"))
                         & date_of("event_datetime").between(F.col("_from"), F.col("_to")), "left_semi")


def audience_on_days(audience_by_day: DataFrame, detections: DataFrame) -> DataFrame:
    """The part of an audience stored by ``day`` that falls on the days of the detections.

    The days are known when the query runs, and Spark then reads no other slice. They are broadcast: a calendar day is one row.
    """
    last = F.greatest(date_of("local_start"), date_of("local_stop"))
    days = detections.select(F.explode(F.sequence(date_of("local_start"), last)).alias("day")).distinct()
    return audience_by_day.join(F.broadcast(days), "day", "left_semi").drop("day")


def join_audience(minutes: DataFrame, audience: DataFrame) -> DataFrame:
    """Left join minute rows (with ``_aud_t``/``_aud_c``) to the audience of their minute."""
    return minutes.join(audience_by_key(audience), ["_aud_t", "_aud_c", "event_datetime"], "left")


def attach_audience(detections: DataFrame, src: Sources, mode: str = "next_day", keep_unmapped: bool = False,
                    exact_seconds: bool = False) -> DataFrame:
    """Detections -> minute rows with reporting names, audience and seconds on air."""
    keep = [c for c in detections.columns if c not in ("media_id", "created_at")]
    mapped = map_detection_names(detections.select(*keep), src, keep_unmapped)
    minutes = expand_pieces(day_pieces(mapped, mode))
    joined = join_audience(minutes, src.audience)
    has = F.lit(True) if exact_seconds else F.col("_has_a").isNotNull()
    return joined.select(*EXPANDED_COLUMNS,
                         detection_seconds(F.col("local_start"), F.col("local_stop"), F.col("event_datetime"),
                                           has).alias("detection_seconds"),
                         *MEASURES).select(*MINUTE_COLUMNS)


def attach_audience_direct(detections: DataFrame, src: Sources) -> DataFrame:
    """Earlier minute step: no midnight cut, audience matched on the raw market and channel names."""
    keep = [c for c in detections.columns if c not in ("media_id", "created_at")]
    d = detections.select(*keep).withColumn("_aud_t", text_key("market_name")).withColumn("_aud_c", text_key("channel"))
    joined = join_audience(expand_pieces(d), src.audience)
    return joined.select(*EXPANDED_COLUMNS,
                         detection_seconds(F.col("local_start"), F.col("local_stop"), F.col("event_datetime"),
                                           F.col("_has_a").isNotNull()).alias("detection_seconds"),
                         *MEASURES).select(*MINUTE_COLUMNS)


RANGE_COLUMNS = [c for c in EXPANDED_COLUMNS if c != "event_datetime"] + [
    "event_datetime", "average_audience", "tv_rating", "share", "event_date", "viewer_seconds",
    "viewer_seconds_with_audience"]


def _range_matches(detections: DataFrame, src: Sources) -> tuple[DataFrame, DataFrame]:
    """Detections keyed by raw country/channel, and their audience matches across days.

    The interval condition floor(start) <= minute <= floor(stop) is evaluated by
    generating each detection's full-timestamp minutes and equi-joining them, so no
    nested-loop join is planned. ``client_hit_id`` identifies a detection.
    """
    keep = [c for c in detections.columns if c not in ("media_id", "created_at")]
    d = detections.select(*keep).withColumn("_aud_t", text_key("country")).withColumn("_aud_c", text_key("channel"))
    first, last = floor_minute("local_start"), floor_minute("local_stop")
    n = ((epoch_seconds(last) - epoch_seconds(first)) / 60).cast("int")
    spans = d.select("client_hit_id", "_aud_t", "_aud_c",
                     F.explode(F.when(last >= first, F.transform(F.sequence(F.lit(0), n),
                                                                 lambda k: plus_minutes(first, k))))
                     .alias("event_datetime"))
    matches = (spans.join(audience_by_key(src.audience), ["_aud_t", "_aud_c", "event_datetime"])
               .select("client_hit_id", "event_datetime", *MEASURES))
    return d, matches


def attach_audience_range(detections: DataFrame, src: Sources) -> DataFrame:
    """Earlier minute step: whole detections interval-joined to audience minutes.

    One row per detection and matching audience minute; a detection without any match
    keeps one row with NULL minute and measures. ``viewer_seconds`` follows the
    seconds rule with the match as clock; without a match it is the whole duration.
    """
    d, matches = _range_matches(detections, src)
    rows = d.join(matches, "client_hit_id", "left")
    s, e, m = F.col("local_start"), F.col("local_stop"), F.col("event_datetime")
    same = floor_minute(s) == floor_minute(e)
    vs = (F.when(same, epoch_seconds(e) - epoch_seconds(s))
          .when(m.isNull(), epoch_seconds(e) - epoch_seconds(s))
          .otherwise(detection_seconds(s, e, m, F.lit(True)))).cast("long")
    return (rows.withColumn("viewer_seconds", vs)
            .withColumn("viewer_seconds_with_audience",
                        F.when(F.col("average_audience").isNotNull() & m.isNotNull(), F.col("viewer_seconds")))
            .select(*RANGE_COLUMNS))


def attach_audience_filled(detections: DataFrame, src: Sources) -> DataFrame:
    """Earlier minute step: interval-joined audience minutes, gaps filled from the same-day spine.

    Only detections whose same-day minute range is non-empty produce rows. One with
    audience matches keeps each matched minute once; one without matches gets every
    same-day minute with NULL audience. Seconds on air use each row's own minute.
    """
    d, matches = _range_matches(detections, src)
    on_spine = d.where(minute_of_day("local_stop") >= minute_of_day("local_start"))
    minutes = F.when(F.col("event_datetime").isNotNull(), F.array("event_datetime")).otherwise(minutes_on_air())
    rows = on_spine.join(matches, "client_hit_id", "left").withColumn("event_datetime", F.explode(minutes))
    return rows.select(*EXPANDED_COLUMNS,
                       detection_seconds(F.col("local_start"), F.col("local_stop"), F.col("event_datetime"),
                                         F.lit(True)).alias("detection_seconds"),
                       *MEASURES).select(*MINUTE_COLUMNS)
