"""Detections as delivered: current versions, client slices and the dimension chain.

A detection id may be delivered several times: exact copies, and corrections with a
later ``inserted_utc``. The current version is the latest delivery. It is chosen with
one shuffle on ``client_hit_id``; ids are near-unique, so this key cannot be skewed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.timefns import load_time
from airtime.schemas import HIT_COLUMNS, LOADED_HIT_COLUMNS
from airtime.sources.tables import Sources


def hit_latest_version(client_hits: DataFrame) -> DataFrame:
    """One row per ``client_hit_id``: the latest delivery, plus ``versions`` (distinct deliveries).

    Deliveries that agree on id and ``inserted_utc`` are copies, so the dense rank of
    ``inserted_utc`` counts distinct deliveries without collecting any group.
    """
    by_id = Window.partitionBy("client_hit_id")
    newest_first = by_id.orderBy(F.col("inserted_utc").desc())
    return (client_hits.select(*HIT_COLUMNS)
            .withColumn("_rn", F.row_number().over(newest_first))
            .withColumn("_dr", F.dense_rank().over(newest_first))
            .withColumn("versions", F.max("_dr").over(by_id).cast("long"))
            .where(F.col("_rn") == 1)
            .drop("_rn", "_dr"))


def client_assets(assets: DataFrame, parameters: DataFrame, client_id: int | list[int] | None = None) -> DataFrame:
    """Assets with the client that owns their parameter set; one client or several, or every client when None."""
    p = parameters.where(F.col("client_id").isNotNull())
    if client_id is not None:
        p = p.where(F.col("client_id").isin(client_id))
    return (assets.select("asset_id", "hit_processing_parameters_id", "last_changed_utc")
            .join(p.select("hit_processing_parameters_id", "client_id"), "hit_processing_parameters_id"))


def visible_client_hits(latest: DataFrame, assets: DataFrame, parameters: DataFrame, client_id: int) -> DataFrame:
    """Current visible detections whose asset belongs to the client (channel not checked)."""
    owned = client_assets(assets, parameters, client_id).select("asset_id")
    return (latest.where(F.col("visible"))
            .join(owned, "asset_id", "left_semi")
            .select(*HIT_COLUMNS))


def media_chain(media: DataFrame, markets: DataFrame, regions: DataFrame) -> DataFrame:
    """Channels whose market and region exist, with the names of both."""
    return (media.select("media_id", "market_id", "country", "media")
            .join(markets.select("market_id", "region_id", "market_name"), "market_id")
            .join(regions.select("region_id", "region_name"), "region_id")
            .select("media_id", "country", "media", "market_name", "region_name"))


def hit_lineage(latest: DataFrame, assets: DataFrame, parameters: DataFrame, media: DataFrame,
                markets: DataFrame, regions: DataFrame, client_id: int | None = None) -> DataFrame:
    """Current detections joined through asset, parameter set, channel, market and region."""
    owned = client_assets(assets, parameters, client_id)
    chain = media_chain(media, markets, regions)
    return (latest.join(owned.select("asset_id", "hit_processing_parameters_id", "client_id"), "asset_id")
            .join(chain, latest["media_source_id"] == chain["media_id"])
            .select("client_hit_id", "client_id", "hit_processing_parameters_id", "asset_id", "media_id",
                    "country", "market_name", "region_name", "media", "local_start", "local_stop",
                    "start_utc", "stop_utc", "visible"))


def load_hits(src: Sources, client_id: int | None, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Visible current detections of a client (or all clients) with channel, market and region."""
    latest = hit_latest_version(src.client_hits)
    lineage = hit_lineage(latest.where(F.col("visible")), src.assets, src.hit_processing_parameters,
                          src.media, src.markets, src.regions, client_id)
    return (lineage.withColumn("created_at", load_time(loaded_at))
            .select(*LOADED_HIT_COLUMNS))


def late_hits(latest: DataFrame, min_delay_s: int = 86400) -> DataFrame:
    """Detections delivered more than ``min_delay_s`` after they aired (stop, else start, UTC)."""
    from airtime.functions.timefns import epoch_micros

    ref = F.coalesce(F.col("stop_utc"), F.col("start_utc"))
    delay_us = epoch_micros(F.col("inserted_utc")) - epoch_micros(ref)
    return (latest.where(ref.isNotNull())
            .select("client_hit_id", "media_source_id", ref.alias("reference_utc"), "inserted_utc",
                    F.floor(delay_us / 1000000).cast("long").alias("delay_seconds"),
                    delay_us.alias("_us"))
            .where(F.col("_us") > F.lit(min_delay_s * 1000000).cast("long"))
            .drop("_us"))
