"""Data-quality audits over the raw sources and the audience feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.text import text_key, upper_key
from airtime.functions.timefns import date_of
from airtime.sources.tables import Sources


def repeated_rows(df: DataFrame) -> DataFrame:
    """One-row count of rows beyond the first copy of each distinct row (all columns compared)."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("failing_rows")))


def validate_sources(src: Sources, latest: DataFrame) -> DataFrame:
    """Failing-row counts of the pre-load checks, one row per check."""
    assets = src.assets.select("asset_id", F.lit(True).alias("_asset_known")).dropDuplicates(["asset_id"])
    media = src.media.select(F.col("media_id").alias("media_source_id"),
                             F.lit(True).alias("_media_known")).dropDuplicates(["media_source_id"])
    flagged = latest.join(assets, "asset_id", "left").join(media, "media_source_id", "left")
    hit_checks = flagged.agg(
        F.count(F.when(F.col("versions") >= 2, 1)).alias("hits_corrected_ids"),
        F.count(F.when(F.col("local_stop").isNull(), 1)).alias("hits_null_stop"),
        F.count(F.when(F.col("local_stop") < F.col("local_start"), 1)).alias("hits_reversed"),
        F.count(F.when(F.col("_asset_known").isNull(), 1)).alias("hits_unknown_asset"),
        F.count(F.when(F.col("_media_known").isNull(), 1)).alias("hits_unknown_media"))
    stacked = hit_checks.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("failing_rows"))
        for c in hit_checks.columns])).alias("_c")).select("_c.*")
    params = src.hit_processing_parameters.select("hit_processing_parameters_id")
    markets = src.markets.select("market_id")
    unknown_params = (src.assets.where(F.col("hit_processing_parameters_id").isNotNull())
                      .join(params, "hit_processing_parameters_id", "left_anti")
                      .agg(F.count(F.lit(1)).cast("long").alias("failing_rows")))
    unknown_market = (src.media.where(F.col("market_id").isNotNull())
                      .join(markets, "market_id", "left_anti")
                      .agg(F.count(F.lit(1)).cast("long").alias("failing_rows")))

    def named(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), "failing_rows")

    parts = [named(repeated_rows(src.client_hits), "hits_repeated_rows"), stacked,
             named(unknown_params, "assets_unknown_parameters"), named(unknown_market, "media_unknown_market"),
             named(repeated_rows(src.metadata_field_values), "values_repeated_rows"),
             named(repeated_rows(src.audience), "audience_repeated_rows")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmapped_names(lineage: DataFrame, src: Sources) -> DataFrame:
    """Market and channel names of visible detections with no crosswalk entry, with hit counts."""
    names = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(name).alias("name"))
                      for kind, name in (("market", "market_name"), ("channel", "media"))))
    # Counted per channel first, so the hits are read once for both kinds of name.
    counted = (lineage.where(F.col("visible")).groupBy("market_name", "media").agg(F.count(F.lit(1)).alias("hits"))
               .select(F.inline(names), "hits").groupBy("kind", "name").agg(F.sum("hits").alias("hits")))
    known = (src.country_mapping.select(F.lit("market").alias("kind"), text_key("detections_country_name").alias("_k"))
             .unionByName(src.channel_mapping.select(F.lit("channel").alias("kind"),
                                                     text_key("detections_channel_name").alias("_k"))))
    return (counted.withColumn("_k", text_key("name")).join(known, ["kind", "_k"], "left_anti")
            .select("kind", "name", "hits"))


def _keyed(audience: DataFrame) -> DataFrame:
    return audience.select("*", upper_key("territory").alias("_t"), upper_key("channel").alias("_c"),
                           date_of("event_datetime").alias("day"))


def _audience_groups(audience: DataFrame) -> DataFrame:
    # One shuffle on (territory, channel, day); aggregations by these and further columns keep this partitioning.
    return _keyed(audience).repartition("_t", "_c", "day")


def audience_gaps(audience: DataFrame, minutes_per_day: int = 1440) -> DataFrame:
    """Per territory, channel and day: minutes present, missing, and repeated rows."""
    g = _audience_groups(audience)
    distinct_rows = g.groupBy("_t", "_c", "day", "event_datetime", *audience.columns).agg(
        F.count(F.lit(1)).alias("_n"))
    per_minute = distinct_rows.groupBy("_t", "_c", "day", "event_datetime").agg(
        F.sum(F.col("_n") - 1).alias("_rep"))
    return (per_minute.groupBy("_t", "_c", "day")
            .agg(F.count(F.lit(1)).alias("minutes_present"), F.sum("_rep").cast("long").alias("repeated_rows"))
            .select(F.col("_t").alias("territory"), F.col("_c").alias("channel"), "day", "minutes_present",
                    (F.lit(minutes_per_day) - F.col("minutes_present")).cast("long").alias("minutes_missing"),
                    "repeated_rows"))


def peak_minute_per_channel_day(audience: DataFrame) -> DataFrame:
    """The minute of greatest audience per territory, channel and day (earliest on ties)."""
    g = _keyed(audience).where(F.col("average_audience").isNotNull())
    best = F.min(F.struct((-F.col("average_audience")).alias("neg"), F.col("event_datetime"), F.col("share")))
    return (g.groupBy("_t", "_c", "day").agg(best.alias("_b"))
            .select(F.col("_t").alias("territory"), F.col("_c").alias("channel"), "day",
                    F.col("_b.event_datetime").alias("event_datetime"),
                    (-F.col("_b.neg")).cast("decimal(18,4)").alias("average_audience"),
                    F.col("_b.share").alias("share")))


def audience_median_approx(audience: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median audience per territory, channel and day over distinct delivered rows."""
    g = _audience_groups(audience).where(F.col("average_audience").isNotNull()).dropDuplicates()
    return (g.groupBy("_t", "_c", "day")
            .agg(F.countDistinct("event_datetime").alias("minutes"),
                 F.percentile_approx("average_audience", 0.5, accuracy).alias("median_audience"))
            .select(F.col("_t").alias("territory"), F.col("_c").alias("channel"), "day", "minutes",
                    F.col("median_audience").cast("decimal(18,4)").alias("median_audience")))
