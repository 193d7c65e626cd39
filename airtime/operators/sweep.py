"""How many intervals overlap at each moment, and for how long.

Intervals are cut at the borders of fixed slots, so each slot is counted on its own: starts and stops within it are summed
by moment first, and a running sum over these gives the number on air. No task sorts more than the moments of one slot,
however many detections a channel has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.timefns import epoch_micros, from_epoch_micros

SECOND = 1_000_000
SLOT = 3600 * SECOND
SLOTS_PER_DAY = 24


def levels(intervals: DataFrame, *keys: str) -> DataFrame:
    """``keys``, ``slot``, ``begin``, ``end``, ``level``: stretches with an unchanged number of intervals, at least one.

    Intervals have ``start`` and ``stop`` in microseconds; the stop is no longer part of them.
    """
    slots = F.sequence(F.floor(F.col("start") / SLOT), F.floor((F.col("stop") - 1) / SLOT))
    pieces = intervals.where("start < stop").select("*", F.explode(slots).alias("slot"))
    changes = F.explode(F.array(F.struct(F.greatest("start", F.col("slot") * SLOT).alias("begin"), F.lit(1).alias("change")),
                                F.struct(F.least("stop", (F.col("slot") + 1) * SLOT).alias("begin"), F.lit(-1).alias("change"))))
    moments = (pieces.select(*keys, "slot", changes.alias("c")).groupBy(*keys, "slot", "c.begin")
               .agg(F.sum("c.change").alias("change")).where("change <> 0"))
    in_slot = Window.partitionBy(*keys, "slot").orderBy("begin")
    return (moments.select(*keys, "slot", "begin", F.lead("begin").over(in_slot).alias("end"), F.sum("change").over(in_slot).alias("level"))
            .where("level > 0"))


def peak_concurrent_detections(latest: DataFrame) -> DataFrame:
    """Per channel and local day: most visible detections on air at once, since when and how long, and the time with any."""
    on_air = (latest.where("visible and local_stop > local_start")
              .select("media_source_id", epoch_micros("local_start").alias("start"), epoch_micros("local_stop").alias("stop")))
    day = F.floor(F.col("slot") / SLOTS_PER_DAY).alias("day")
    by_level = (levels(on_air, "media_source_id").groupBy("media_source_id", day, "level")
                .agg(F.sum(F.col("end") - F.col("begin")).alias("time"), F.min("begin").alias("begin")))
    return (by_level.groupBy("media_source_id", "day").agg(F.max(F.struct("level", "begin", "time")).alias("peak"), F.sum("time").alias("time"))
            .select("media_source_id", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("day"),
                    F.col("peak.level").alias("peak_detections"), from_epoch_micros(F.col("peak.begin")).alias("peak_start"),
                    F.floor(F.col("peak.time") / SECOND).alias("peak_seconds"), F.floor(F.col("time") / SECOND).alias("on_air_seconds")))


def live_window_coverage(detections: DataFrame) -> DataFrame:
    """Per asset and market: how much of the asset's source window was on air there, and the longest stretch that was not."""
    keys = ["asset_id", "market_name", "opens", "closes"]
    shown = (detections.where("start_utc < stop_utc and asset_source_start < asset_source_stop")
             .select("asset_id", "market_name", epoch_micros("asset_source_start").alias("opens"), epoch_micros("asset_source_stop").alias("closes"),
                     epoch_micros("start_utc").alias("start"), epoch_micros("stop_utc").alias("stop"))
             .withColumns({"start": F.greatest("start", "opens"), "stop": F.least("stop", "closes")}))
    before = F.coalesce(F.lag("end").over(Window.partitionBy(*keys).orderBy("begin")), F.col("opens"))
    found = (levels(shown, *keys).withColumn("gap", F.col("begin") - before).groupBy(*keys)
             .agg(F.sum(F.col("end") - F.col("begin")).alias("covered"), F.max("gap").alias("gap"), F.min("begin").alias("begin"), F.max("end").alias("end")))
    window = F.col("closes") - F.col("opens")
    return found.select("asset_id", "market_name", F.floor(window / SECOND).alias("window_seconds"), F.floor(F.col("covered") / SECOND).alias("covered_seconds"),
                        F.floor(F.greatest("gap", F.col("closes") - F.col("end")) / SECOND).alias("longest_gap_seconds"),
                        (F.col("covered") / window).alias("coverage"), from_epoch_micros("begin").alias("first_covered_utc"))
