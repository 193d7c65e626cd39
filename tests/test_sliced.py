"""Tables sliced by client or day: replacement, clearing, and reading only the slices that a query needs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from airtime.operators.assets import load_assets
from airtime.operators.audience import audience_on_days
from airtime.sources.tables import Sources


def _rows(spark, *pairs):
    return spark.createDataFrame(pairs, "client_id long, v long")


def _table(tables):
    return sorted(tuple(r) for r in tables.read("t").select("client_id", "v").collect())


def _audience(spark, *days):
    rows = [("FR", "C1", dt.datetime(2028, 7, day, 12), amount and Decimal(amount)) for day, amount in days]
    return spark.createDataFrame(rows, "territory string, channel string, event_datetime timestamp_ntz, average_audience decimal(18,4)").select(
        "*", F.lit(None).cast("decimal(18,4)").alias("tv_rating"), F.lit(None).cast("decimal(18,4)").alias("share"))


def test_loads_are_stamped_with_the_current_time(spark, data_dir):
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamp = load_assets(Sources(spark, f"{data_dir}/odd"), None).first().created_at
    assert before <= stamp <= dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
