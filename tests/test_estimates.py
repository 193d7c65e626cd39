"""Gap imputation and next-day forecast, checked on held-out minutes of made-up audience series."""

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from airtime.operators.forecast import _grid, delivered_minutes, forecast_next_day, impute_audience_gaps
from airtime.schemas import SOURCE_SCHEMAS


def _series(spark, days, hidden=frozenset()):
    # Made-up audience: a daily curve plus a small trend per day, for one territory and channel.
    rows = []
    for d in range(days):
        day = dt.date(2028, 7, 21) + dt.timedelta(days=d)
        for m in range(1440):
            if (d, m) in hidden:
                continue
            value = 100 + 50 * math.sin(2 * math.pi * m / 1440) + d
            ts = dt.datetime.combine(day, dt.time(m // 60, m % 60))
            rows.append(("T1", "C1", ts, day, Decimal(f"{value:.4f}"), None, None))
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["audience"])


def test_imputation_recovers_hidden_minutes(spark):
    hidden = {(2, m) for m in range(600, 610)} | {(3, 100)}
    out = impute_audience_gaps(_series(spark, 4, hidden))
    got = {(r.event_datetime.day - 21, r.event_datetime.hour * 60 + r.event_datetime.minute): r.estimate
           for r in out.collect()}
    assert set(got) == hidden
    for (d, m), est in got.items():
        truth = 100 + 50 * math.sin(2 * math.pi * m / 1440) + d
        assert abs(est - truth) < 1.0


def test_single_day_uses_neighbours_and_long_gaps_are_filled(spark):
    out = impute_audience_gaps(_series(spark, 1, {(0, m) for m in range(300, 420)} | {(0, 700)}))
    got = {r.event_datetime.hour * 60 + r.event_datetime.minute: r.estimate for r in out.collect()}
    assert len(got) == 121 and all(v is not None for v in got.values())
    assert abs(got[700] - (100 + 50 * math.sin(2 * math.pi * 700 / 1440))) < 1.0


def test_days_without_delivery_are_estimated_and_silent_channels_are_not(spark):
    series = _series(spark, 3, {(1, m) for m in range(1440)})
    silent = series.limit(5).withColumn("channel", F.lit("C2")).withColumn("average_audience", F.lit(None).cast("decimal(18,4)"))
    out = impute_audience_gaps(series.unionByName(silent))
    assert out.where("channel = 'C1' and estimate is not null").count() == 1440
    assert out.where("channel = 'C2'").count() == 1440
    assert out.where("channel = 'C2' and (estimate is not null or method <> 'none')").count() == 0


def test_forecast_of_a_repeating_day_is_that_day(spark):
    fc = forecast_next_day(_series(spark, 3))
    assert fc.count() == 1440
    assert fc.where(F.col("forecast_datetime") < F.lit("2028-07-24").cast("timestamp_ntz")).count() == 0
    worst = fc.select(F.max(F.abs(F.col("forecast_audience") - (100 + 50 * F.sin(
        2 * math.pi * (F.hour("forecast_datetime") * 60 + F.minute("forecast_datetime")) / 1440) + 2)))).first()[0]
    assert worst < 1.5


def test_calendar_of_minutes_is_never_broadcast(spark):
    # Two made-up minutes far apart: the calendar between them is much larger than what it is made from.
    ends = _series(spark, 1, {(0, m) for m in range(1, 1440)})
    later = ends.withColumn("event_datetime", F.expr("event_datetime + interval 60 days"))
    delivered = _grid(delivered_minutes(ends.unionByName(later).repartition(4))).where("aud is not null")
    assert delivered.count() == 2
    delivered.collect()
    assert "BroadcastExchange" not in delivered._jdf.queryExecution().executedPlan().toString()
