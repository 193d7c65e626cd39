"""Detections with asset attributes and the prime, live and medal labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.labels import flag_live, flag_prime, normalize_medal
from airtime.functions.timefns import load_time
from airtime.operators.hits import hit_latest_version, media_chain
from airtime.schemas import DETECTION_COLUMNS
from airtime.sources.tables import Sources


def enrich_detections(src: Sources, assets_wide: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Visible current detections of the given assets, with channel, market and region, labelled."""
    return enrich_current(hit_latest_version(src.client_hits), src, assets_wide, loaded_at)


def enrich_current(latest: DataFrame, src: Sources, assets_wide: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """:func:`enrich_detections` for detections of which ``latest`` has the current version only.

    Hits meet their assets in one join. Pass a stored asset table: adaptive execution splits the hits of a
    hot asset only if the other side comes straight from a shuffle.
    """
    a = assets_wide.select("asset_id", "client_id", "sports", "disciplines", "events", "medal_ceremony",
                           F.col("source_start").alias("asset_source_start"),
                           F.col("source_stop").alias("asset_source_stop"))
    channels = media_chain(src.media, src.markets, src.regions).withColumnRenamed("media", "channel")
    return (latest.where("visible").join(a, "asset_id")
            .join(channels, F.col("media_source_id") == F.col("media_id"))
            .withColumn("medal_ceremony", normalize_medal("medal_ceremony"))
            .withColumn("is_prime", flag_prime("local_start"))
            .withColumn("is_live", flag_live("start_utc", "stop_utc", "asset_source_start", "asset_source_stop"))
            .withColumn("created_at", load_time(loaded_at))
            .select(*DETECTION_COLUMNS))
