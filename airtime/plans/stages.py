"""Stage composition of the exposure load: hits -> assets -> detections -> minutes -> reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.text import text_key
from airtime.operators.assets import load_assets
from airtime.operators.audience import attach_audience
from airtime.operators.detections import enrich_detections
from airtime.operators.overlaps import minute_model
from airtime.operators.reports import report_all_levels, report_input
from airtime.session import stored
from airtime.sources.tables import Sources

DEFAULT_CLIENT = 20417
OTHER_CLIENT = 20533
DEFAULT_LOADED_AT = dt.datetime(2028, 8, 10, 0, 0, 0)
# The channels reported by default are those of these two media ids.
DEFAULT_REPORT_MEDIA = (301, 302)


def detections(src: Sources, client_id: int | list[int] | None, loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Enriched detections of one client or several (every client when None)."""
    return enrich_detections(src, stored(load_assets(src, client_id, loaded_at), "assets"), loaded_at)


def minute_rows(src: Sources, client_id: int | list[int] | None, loaded_at: dt.datetime = DEFAULT_LOADED_AT,
                mode: str = "next_day", keep_unmapped: bool = False, exact_seconds: bool = False) -> DataFrame:
    """Minute rows with audience and seconds, before overlap removal."""
    return attach_audience(detections(src, client_id, loaded_at), src, mode, keep_unmapped, exact_seconds)


def minutes_for(src: Sources, client_id: int | None, loaded_at: dt.datetime = DEFAULT_LOADED_AT,
                mode: str = "next_day", keep_unmapped: bool = False, exact_seconds: bool = False) -> DataFrame:
    """The minute model of one client loaded alone (or all clients pooled when None)."""
    rows = minute_rows(src, client_id, loaded_at, mode, keep_unmapped, exact_seconds)
    return minute_model(rows, exact_seconds=exact_seconds)


def report_channels(src: Sources, media_ids=DEFAULT_REPORT_MEDIA) -> DataFrame:
    """Reporting channel names of the given media ids (a one-column DataFrame ``channel``)."""
    media = src.media.where(F.col("media_id").isin(*media_ids)).select(text_key("media").alias("_ck"))
    mapping = src.channel_mapping.select(text_key("detections_channel_name").alias("_ck"),
                                         F.col("mapping_channel_name").alias("channel"))
    return media.join(mapping, "_ck").select("channel")


def reports(minutes: DataFrame, channels: DataFrame | None) -> DataFrame:
    """The four report levels of the given minute rows and channel allow-list."""
    return report_all_levels(report_input(minutes, channels))
