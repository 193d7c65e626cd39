"""Asset metadata: entity-attribute-value rows pivoted into six attributes.

Field names match the six attributes ignoring case and trailing spaces. Each attribute
is the greatest stored value in binary text order, so ``'Heat 9'`` beats ``'Heat 10'``;
source times are parsed only after that choice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.text import parse_source_time, text_key
from airtime.functions.timefns import load_time
from airtime.operators.hits import client_assets
from airtime.schemas import ASSET_COLUMNS, ATTRIBUTES
from airtime.sources.tables import Sources


def _named_values(values: DataFrame, fields: DataFrame) -> DataFrame:
    # The field catalogue is a fixed, small table.
    return values.join(fields.select("metadata_field_id", "field_name"), "metadata_field_id")


def asset_metadata_long(src: Sources, client_id: int) -> DataFrame:
    """Distinct field-value rows of one client's assets, field names as stored."""
    owned = client_assets(src.assets, src.hit_processing_parameters, client_id)
    return (_named_values(src.metadata_field_values.dropDuplicates(), src.metadata_fields)
            .join(owned, "asset_id")
            .select("asset_id", "client_id", "hit_processing_parameters_id", "metadata_field_id", "field_name",
                    "input_value", "last_changed_utc"))


def pivot_attributes(values: DataFrame, fields: DataFrame) -> DataFrame:
    """Per asset with at least one catalogued value: the six attributes as text.

    Aggregates the value rows by asset first (partial aggregation keeps the shuffle to one
    row per asset and map task), so the asset join afterwards sees one row per asset.
    """
    named = _named_values(values, fields).withColumn("_f", text_key("field_name"))
    return named.groupBy("asset_id").agg(
        *[F.max(F.when(F.col("_f") == a, F.col("input_value"))).alias(a) for a in ATTRIBUTES])


def pivot_metadata(src: Sources, client_id: int | None = None) -> DataFrame:
    """One row per asset of a client (all clients when None), attributes kept as text."""
    owned = client_assets(src.assets, src.hit_processing_parameters, client_id)
    wide = pivot_attributes(src.metadata_field_values, src.metadata_fields)
    return (owned.join(wide, "asset_id")
            .select("asset_id", "client_id", "hit_processing_parameters_id", *ATTRIBUTES, "last_changed_utc"))


def load_assets(src: Sources, client_id: int | None, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The asset table row of a client's assets: pivoted attributes, source times parsed."""
    return (pivot_metadata(src, client_id)
            .withColumn("source_start", parse_source_time("source_start"))
            .withColumn("source_stop", parse_source_time("source_stop"))
            .withColumn("created_at", load_time(loaded_at))
            .select(*ASSET_COLUMNS))


def approved_assets(src: Sources, assets_wide: DataFrame) -> DataFrame:
    """Keep assets that have an ``approval_status`` value of ``approved``."""
    named = _named_values(src.metadata_field_values, src.metadata_fields)
    approved = (named.where((text_key("field_name") == "approval_status") & (text_key("input_value") == "approved"))
                .select("asset_id"))
    return assets_wide.join(approved, "asset_id", "left_semi")


def asset_metadata_issues(src: Sources) -> DataFrame:
    """Assets with missing, multi-valued or unreadable attributes."""
    from airtime.functions.text import is_source_time

    named = _named_values(src.metadata_field_values, src.metadata_fields).withColumn("_f", text_key("field_name"))
    six = named.where(F.col("_f").isin(*ATTRIBUTES))
    per_attr = six.groupBy("asset_id", "_f").agg(
        F.countDistinct("input_value").alias("_n"),
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.when(F.col("_f").isin("source_start", "source_stop") & F.col("input_value").isNotNull()
                     & ~is_source_time("input_value"),
                     F.lit(1)).otherwise(F.lit(0))).alias("_bad_time"),
        F.max(F.when((F.col("_f") == "medal_ceremony") & ~text_key("input_value").isin("yes", "no", ""),
                     F.lit(1)).otherwise(F.lit(0))).alias("_bad_medal"))
    # A NULL value is a stored row but not a value; count distinct ignores it.
    per_asset = per_attr.groupBy("asset_id").agg(
        F.sum(F.when(F.col("_n") > 0, 1).otherwise(0)).alias("_present"),
        F.sum(F.when(F.col("_n") >= 2, 1).otherwise(0)).alias("multi_valued_fields"),
        F.max("_bad_time").alias("_bad_time"),
        F.max("_bad_medal").alias("_bad_medal"))
    return (src.assets.select("asset_id").join(per_asset, "asset_id", "left")
            .select("asset_id",
                    (F.lit(len(ATTRIBUTES)) - F.coalesce(F.col("_present"), F.lit(0))).cast("int")
                    .alias("missing_fields"),
                    F.coalesce(F.col("multi_valued_fields"), F.lit(0)).cast("int").alias("multi_valued_fields"),
                    (F.coalesce(F.col("_bad_time"), F.lit(0)) == 1).alias("bad_source_time"),
                    (F.coalesce(F.col("_bad_medal"), F.lit(0)) == 1).alias("unknown_medal"))
            .where((F.col("missing_fields") > 0) | (F.col("multi_valued_fields") > 0)
                   | F.col("bad_source_time") | F.col("unknown_medal")))
