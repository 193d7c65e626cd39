"""Schemas of the source tables and column orders of the stage outputs."""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, BooleanType, DateType, DecimalType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

TS = TimestampNTZType()
DEC = DecimalType(18, 4)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


SOURCE_SCHEMAS: dict[str, StructType] = {
    "regions": _schema(("region_id", LongType()), ("region_name", StringType())),
    "markets": _schema(("market_id", LongType()), ("region_id", LongType()), ("market_name", StringType())),
    "media": _schema(("media_id", LongType()), ("market_id", LongType()), ("country", StringType()),
                     ("media", StringType())),
    "channel_mapping": _schema(("detections_channel_name", StringType()), ("mapping_channel_name", StringType()),
                               ("audience_channel_name", StringType())),
    "country_mapping": _schema(("detections_country_name", StringType()), ("mapping_country_name", StringType()),
                               ("audience_country_name", StringType())),
    "hit_processing_parameters": _schema(("hit_processing_parameters_id", LongType()), ("client_id", LongType())),
    "assets": _schema(("asset_id", LongType()), ("hit_processing_parameters_id", LongType()),
                      ("last_changed_utc", TS)),
    "metadata_fields": _schema(("metadata_field_id", LongType()), ("field_name", StringType())),
    "metadata_field_values": _schema(("asset_id", LongType()), ("metadata_field_id", LongType()),
                                     ("input_value", StringType())),
    "client_hits": _schema(("client_hit_id", LongType()), ("asset_id", LongType()), ("media_source_id", LongType()),
                           ("local_start", TS), ("local_stop", TS), ("start_utc", TS), ("stop_utc", TS),
                           ("visible", BooleanType()), ("inserted_utc", TS)),
    "audience_workbooks": _schema(("workbook_id", LongType()), ("path", StringType()), ("modified_utc", TS),
                                  ("content", BinaryType())),
    "report_labels": _schema(("report_label_id", LongType()), ("flag", StringType()), ("link", StringType()),
                             ("value", StringType())),
    "audience": _schema(("territory", StringType()), ("channel", StringType()), ("event_datetime", TS),
                        ("event_date", DateType()), ("average_audience", DEC), ("tv_rating", DEC), ("share", DEC)),
    "audience_history": _schema(("territory", StringType()), ("channel", StringType()), ("event_datetime", TS),
                        ("event_date", DateType()), ("average_audience", DEC), ("tv_rating", DEC), ("share", DEC)),
    "audience_sheet_rows": _schema(("workbook", StringType()), ("sheet", StringType()), ("sheet_row", LongType()),
                                   ("modified_utc", TS), ("id", StringType()), ("territory", StringType()),
                                   ("channel", StringType()), ("date", StringType()), ("time_minute", StringType()),
                                   ("average_audience", StringType()), ("tv_rating", StringType()),
                                   ("share", StringType())),
}

HIT_COLUMNS = ["client_hit_id", "asset_id", "media_source_id", "local_start", "local_stop", "start_utc",
               "stop_utc", "visible", "inserted_utc"]

LOADED_HIT_COLUMNS = ["client_hit_id", "client_id", "hit_processing_parameters_id", "asset_id", "media_id",
                      "country", "market_name", "region_name", "media", "local_start", "local_stop", "start_utc",
                      "stop_utc", "created_at"]

ATTRIBUTES = ["sports", "disciplines", "events", "medal_ceremony", "source_start", "source_stop"]

ASSET_COLUMNS = ["asset_id", "client_id", "hit_processing_parameters_id", *ATTRIBUTES, "last_changed_utc",
                 "created_at"]

DETECTION_COLUMNS = ["client_hit_id", "client_id", "asset_id", "media_id", "country", "market_name", "region_name",
                     "channel", "local_start", "local_stop", "start_utc", "stop_utc", "sports", "disciplines",
                     "events", "medal_ceremony", "asset_source_start", "asset_source_stop", "is_prime", "is_live",
                     "created_at"]

PIECE_COLUMNS = [*DETECTION_COLUMNS, "local_start_modified", "local_stop_modified", "modified_at"]

EXPANDED_COLUMNS = [c for c in DETECTION_COLUMNS if c not in ("media_id", "created_at")] + ["event_datetime"]

MINUTE_COLUMNS = [*EXPANDED_COLUMNS, "detection_seconds", "average_audience", "tv_rating", "share", "event_date"]

REPORT_KEYS = ["client_id", "market_name", "channel"]
LABEL_KEYS = ["is_prime", "is_live", "medal_ceremony"]
HIERARCHY = ["sports", "disciplines", "events"]
