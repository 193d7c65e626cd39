"""Exposure summaries over the minute model, airing sessions and sketches over detections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.labels import LIVE, PRIME
from airtime.functions.measures import per_hour
from airtime.functions.text import text_key
from airtime.functions.timefns import date_of, epoch_micros, floor_minute, seconds_as_double


def _with_audience_hours() -> list:
    return [F.count("average_audience").alias("minutes_with_audience"),
            F.when(F.count("average_audience") > 0, per_hour(F.sum("average_audience"))).alias("viewer_hours")]


def asset_exposure(minutes: DataFrame) -> DataFrame:
    """Minutes held, channels, audience and live minutes per asset."""
    return (minutes.groupBy("asset_id")
            .agg(F.count(F.lit(1)).alias("minutes"), F.countDistinct("channel").alias("channels"),
                 *_with_audience_hours(),
                 F.count(F.when(F.col("is_live") == LIVE, 1)).alias("live_minutes"),
                 F.min("event_datetime").alias("first_minute"), F.max("event_datetime").alias("last_minute"))
            .select("asset_id", "minutes", "channels", "minutes_with_audience", "viewer_hours", "live_minutes",
                    "first_minute", "last_minute"))


def daily_channel_exposure(minutes: DataFrame) -> DataFrame:
    """Minutes on air, audience, peak, live and prime minutes per client, market, channel and day."""
    return (minutes.groupBy("client_id", "market_name", "channel", date_of("event_datetime").alias("day"))
            .agg(F.count(F.lit(1)).alias("minutes"), *_with_audience_hours(),
                 F.max("average_audience").alias("peak_audience"),
                 F.count(F.when(F.col("is_live") == LIVE, 1)).alias("live_minutes"),
                 F.count(F.when(F.col("is_prime") == PRIME, 1)).alias("prime_minutes"))
            .select("client_id", "market_name", "channel", "day", "minutes", "minutes_with_audience",
                    "viewer_hours", "peak_audience", "live_minutes", "prime_minutes"))


def event_peak_audience(minutes: DataFrame, detections: DataFrame) -> DataFrame:
    """The UTC minute in which most people watched each event, over all channels and markets.

    A detection's own UTC offset shifts its minutes; detections without a UTC start are not counted. Of equal
    peaks, the earliest is returned.
    """
    offsets = detections.select("client_hit_id", (epoch_micros("local_start") - epoch_micros("start_utc")).alias("_offset"))
    shift = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (F.col("_offset").cast("decimal(20,0)") / 1000000).cast("decimal(18,6)"))
    event = ("client_id", "sports", "disciplines", "events")
    return (minutes.where("average_audience is not null").join(offsets.where("_offset is not null"), "client_hit_id")
            .groupBy(*event, floor_minute(F.col("event_datetime") - shift).alias("utc"))
            .agg(F.sum("average_audience").alias("total"), F.count(F.lit(1)).alias("channels"))
            .groupBy(*event).agg(F.max(F.struct("total", (-epoch_micros("utc")).alias("earlier"), "utc", "channels")).alias("peak"))
            .select(*event, F.col("peak.utc").alias("peak_utc"), F.col("peak.total").cast("decimal(28,4)").alias("peak_audience"),
                    F.col("peak.channels").alias("channels_at_peak")))


def audience_coverage(minutes: DataFrame) -> DataFrame:
    """Share of on-air minutes that have an audience figure, per market, channel and day."""
    return (minutes.groupBy("market_name", "channel", date_of("event_datetime").alias("day"))
            .agg(F.count(F.lit(1)).alias("minutes"), F.count("average_audience").alias("minutes_with_audience"))
            .withColumn("coverage", (F.col("minutes_with_audience") / F.col("minutes")).cast("double")))


def top_events_by_viewer_hours(event_rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sport-discipline-event combinations with most viewer hours in each market."""
    totals = (event_rows.groupBy("market_name", "sports", "disciplines", "events")
              .agg(F.sum("viewer_hours_sum").alias("viewer_hours"))
              .where(F.col("viewer_hours").isNotNull()))
    w = Window.partitionBy("market_name").orderBy(
        F.col("viewer_hours").desc(), F.col("sports").asc_nulls_first(), F.col("disciplines").asc_nulls_first(),
        F.col("events").asc_nulls_first())
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("market_name", F.col("rank").cast("int"), "sports", "disciplines", "events",
                    F.col("viewer_hours").cast("decimal(18,2)")))


def _sessions(rows: DataFrame, keys: list[str], gap_s: int, count_col: str | None) -> DataFrame:
    """Merge intervals (``_s``/``_e`` in microseconds) of each key whose gap is at most ``gap_s``."""
    order = Window.partitionBy(*keys).orderBy("_s", "_e")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max("_e").over(before)
    flagged = rows.withColumn("_new", F.when(reach.isNull() | (F.col("_s") > reach + gap_s * 1000000), 1)
                              .otherwise(0))
    numbered = flagged.withColumn("_sid", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    n = F.count(F.lit(1)) if count_col is None else F.sum(count_col)
    return numbered.groupBy(*keys, "_sid").agg(
        F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.min("local_start").alias("local_start"),
        F.max("local_stop").alias("local_stop"), n.alias("hits")).drop("_sid")


def airing_sessions(latest: DataFrame, gap_s: int = 60) -> DataFrame:
    """Back-to-back detections of an asset on a channel stitched into continuous airings.

    Detections are first merged within each (asset, channel, start day), which splits a hot
    asset-channel pair across many tasks; the much smaller per-day sessions are then merged
    across days with the same rule, which gives the same result as one ordered pass.
    """
    hits = (latest.where(F.col("visible") & F.col("local_start").isNotNull() & F.col("local_stop").isNotNull()
                         & (F.col("local_stop") >= F.col("local_start")))
            .select("asset_id", "media_source_id", date_of("local_start").alias("_day"),
                    epoch_micros("local_start").alias("_s"), epoch_micros("local_stop").alias("_e"),
                    "local_start", "local_stop"))
    keys = ["asset_id", "media_source_id"]
    daily = _sessions(hits, keys + ["_day"], gap_s, None).drop("_day")
    merged = _sessions(daily, keys, gap_s, "hits")
    return (merged.select(*keys, F.col("local_start").alias("session_start"),
                          F.col("local_stop").alias("session_stop"), F.col("hits").cast("long"),
                    F.floor((F.col("_e") - F.col("_s")) / 1000000).cast("long").alias("session_seconds")))


def distinct_assets_approx(latest: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Visible detections and an approximate distinct-asset count per channel (HyperLogLog++)."""
    return (latest.where(F.col("visible")).groupBy("media_source_id")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.approx_count_distinct("asset_id", rsd).cast("double").alias("assets_estimate")))


def detection_duration_quantiles(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of detection length per channel."""
    d = (latest.where(F.col("visible") & F.col("local_start").isNotNull() & F.col("local_stop").isNotNull()
                      & (F.col("local_start") <= F.col("local_stop")))
         .select("media_source_id", seconds_as_double("local_start", "local_stop").alias("_d")))
    q = F.percentile_approx("_d", [0.5, 0.9], accuracy)
    return (d.groupBy("media_source_id").agg(F.count(F.lit(1)).alias("hits"), q.alias("_q"))
            .select("media_source_id", "hits", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def event_audience_uplift(minutes: DataFrame, history: DataFrame, weeks: int = 4) -> DataFrame:
    """Mean audience during each event, and the mean of what the same channels usually have then.

    Usual is the median of the same minute in the ``weeks`` weeks before, as far as it was measured; minutes without any
    are left out. A channel's minute counts once per event, however many detections show it.
    """
    keys, event = ["_t", "_c", "event_datetime"], ["client_id", "sports", "disciplines", "events"]
    figures = (history.where(F.col("average_audience").isNotNull())
               .groupBy(text_key("territory").alias("_t"), text_key("channel").alias("_c"), "event_datetime")
               .agg(F.max("average_audience").cast("double").alias("figure")))
    shown = minutes.select(*event, text_key("country").alias("_t"), text_key("channel").alias("_c"), "event_datetime").distinct()
    earlier = F.explode(F.array(*(F.make_dt_interval(F.lit(-7 * w)) for w in range(1, weeks + 1))))
    usual = (shown.select(*keys).distinct().select("*", earlier.alias("_ago"))
             .select("_t", "_c", F.col("event_datetime").alias("_at"), (F.col("event_datetime") + F.col("_ago")).alias("event_datetime"))
             .join(figures, keys).groupBy("_t", "_c", F.col("_at").alias("event_datetime")).agg(F.median("figure").alias("usual")))
    means = (shown.join(figures, keys).join(usual, keys).groupBy(*event)
             .agg(F.count(F.lit(1)).alias("minutes"), F.avg("figure").alias("audience_avg"), F.avg("usual").alias("usual_avg")))
    return means.withColumn("uplift", F.try_divide("audience_avg", "usual_avg"))
