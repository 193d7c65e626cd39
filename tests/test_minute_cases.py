"""Worked cases of the minute model: seconds on air, midnight cuts, overlaps and the boundary delete."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airtime.operators.audience import attach_audience
from airtime.operators.overlaps import minute_model
from airtime.schemas import DETECTION_COLUMNS, SOURCE_SCHEMAS
from airtime.sources.tables import Sources

D = dt.date(2028, 7, 25)


def at(day_offset, hh, mm, ss, us=0):
    return dt.datetime.combine(D + dt.timedelta(days=day_offset), dt.time(hh, mm, ss, us))


def detection(hit_id, start, stop, client=1):
    row = dict.fromkeys(DETECTION_COLUMNS)
    row.update(client_hit_id=hit_id, client_id=client, asset_id=10, media_id=5, market_name="Mkt", channel="Ch",
               local_start=start, local_stop=stop, medal_ceremony="Medal", is_prime="Non-Prime", is_live="OTHER")
    return tuple(row[c] for c in DETECTION_COLUMNS)


DET_SCHEMA = ("client_hit_id long, client_id long, asset_id long, media_id long, country string, market_name string, "
              "region_name string, channel string, local_start timestamp_ntz, local_stop timestamp_ntz, "
              "start_utc timestamp_ntz, stop_utc timestamp_ntz, sports string, disciplines string, events string, "
              "medal_ceremony string, asset_source_start timestamp_ntz, asset_source_stop timestamp_ntz, "
              "is_prime string, is_live string, created_at timestamp_ntz")


def sources(spark, with_audience):
    cm = spark.createDataFrame([("MKT ", "Market", "TERR")], SOURCE_SCHEMAS["country_mapping"])
    ch = spark.createDataFrame([("ch", "Channel", "AUD")], SOURCE_SCHEMAS["channel_mapping"])
    minutes = []
    if with_audience:
        for day in (-1, 0, 1, 2):
            base = dt.datetime.combine(D + dt.timedelta(days=day), dt.time(0, 0))
            minutes += [("TERR", "AUD", base + dt.timedelta(minutes=i), (base + dt.timedelta(minutes=i)).date(),
                         Decimal("100.0000"), Decimal("1.0000"), Decimal("10.0000")) for i in range(1440)]
    aud = spark.createDataFrame(minutes, SOURCE_SCHEMAS["audience"])
    return Sources(spark, None, country_mapping=cm, channel_mapping=ch, audience=aud)


def run(spark, hits, with_audience):
    det = spark.createDataFrame(hits, DET_SCHEMA)
    rows = minute_model(attach_audience(det, sources(spark, with_audience)))
    return sorted((r.client_hit_id, r.event_datetime, r.detection_seconds) for r in rows.collect())


CASES = [
    ("M1", [(1, at(0, 10, 0, 20), at(0, 10, 2, 10))], True, [(0, 10, 0, 40), (0, 10, 1, 60), (0, 10, 2, 10)]),
    ("M2", [(1, at(0, 10, 0, 20), at(0, 10, 2, 10))], False, [(0, 10, 0, 60), (0, 10, 1, 60), (0, 10, 2, 60)]),
    ("M3", [(1, at(0, 10, 0, 10), at(0, 10, 0, 40))], False, [(0, 10, 0, 30)]),
    ("M4", [(1, at(0, 10, 0, 20), at(0, 10, 2, 0))], True, [(0, 10, 0, 40), (0, 10, 1, 60)]),
    ("M5", [(1, at(0, 10, 0, 20), at(0, 10, 1, 0, 500000))], True, [(0, 10, 0, 40), (0, 10, 1, 0)]),
    ("M6", [(1, at(0, 23, 58, 30), at(1, 0, 1, 15))], True,
     [(0, 23, 58, 30), (0, 23, 59, 59), (1, 0, 0, 60), (1, 0, 1, 15)]),
    ("M7", [(1, at(0, 23, 59, 30), at(1, 0, 0, 0))], True, [(0, 23, 59, 29)]),
    ("M8", [(1, at(0, 10, 0, 20), at(2, 10, 2, 10))], True, [(0, 10, 0, 40), (0, 10, 1, 60), (0, 10, 2, 60)]),
    ("M9", [(1, at(0, 10, 5, 0), at(2, 10, 0, 0))], True, []),
    ("M10", [(1, at(0, 10, 0, 40), at(0, 10, 0, 10))], True, [(0, 10, 0, -30)]),
    ("M13", [(1, at(0, 10, 0, 0, 900000), at(0, 10, 0, 1, 100000))], True, [(0, 10, 0, 1)]),
    ("M14", [(1, at(0, 10, 0, 0), None)], True, []),
]


@pytest.mark.parametrize("name,hits,with_audience,expected", CASES, ids=[c[0] for c in CASES])
def test_minute_case(spark, name, hits, with_audience, expected):
    got = run(spark, [detection(h, s, e) for h, s, e in hits], with_audience)
    want = sorted((1, at(d, hh, mm, 0), secs) for d, hh, mm, secs in expected)
    assert got == want


def test_two_hits_share_minute_with_audience(spark):
    hits = [detection(1, at(0, 10, 0, 20), at(0, 10, 1, 0)), detection(2, at(0, 10, 1, 10), at(0, 10, 1, 30))]
    assert run(spark, hits, True) == [(1, at(0, 10, 0, 0), 40), (2, at(0, 10, 1, 0), 20)]


def test_boundary_row_wins_then_empties_the_minute_without_audience(spark):
    hits = [detection(1, at(0, 10, 0, 20), at(0, 10, 1, 0)), detection(2, at(0, 10, 1, 10), at(0, 10, 1, 30))]
    assert run(spark, hits, False) == [(1, at(0, 10, 0, 0), 60)]


def test_more_seconds_win_across_clients(spark):
    hits = [detection(1, at(0, 10, 0, 0), at(0, 10, 0, 20), client=1),
            detection(2, at(0, 10, 0, 10), at(0, 10, 0, 50), client=2)]
    assert run(spark, hits, True) == [(2, at(0, 10, 0, 0), 40)]


def _raw_sources(spark):
    # Audience for 10:00-10:05 of day D only, under a territory and channel spelled differently.
    minutes = [("KRAAL ", "ch", at(0, 10, m, 0), D, Decimal("50.0000"), None, None) for m in range(6)]
    empty = spark.createDataFrame([], SOURCE_SCHEMAS["country_mapping"])
    return Sources(spark, None, audience=spark.createDataFrame(minutes, SOURCE_SCHEMAS["audience"]),
                   country_mapping=empty,
                   channel_mapping=spark.createDataFrame([], SOURCE_SCHEMAS["channel_mapping"]))


def _raw_detections(spark):
    rows = [detection(1, at(0, 10, 0, 20), at(0, 10, 2, 10)), detection(2, at(1, 9, 0, 0), at(1, 9, 1, 30))]
    return spark.createDataFrame(rows, DET_SCHEMA).withColumn("country", F.lit("Kraal"))


def test_interval_join_keeps_unmatched_detections_once(spark):
    from airtime.operators.audience import attach_audience_range

    got = sorted((r.client_hit_id, r.event_datetime, r.viewer_seconds, r.viewer_seconds_with_audience)
                 for r in attach_audience_range(_raw_detections(spark), _raw_sources(spark)).collect())
    assert got == [(1, at(0, 10, 0, 0), 40, 40), (1, at(0, 10, 1, 0), 60, 60), (1, at(0, 10, 2, 0), 10, 10),
                   (2, None, 90, None)]


def test_filled_minutes_use_the_spine_without_audience(spark):
    from airtime.operators.audience import attach_audience_filled

    got = sorted((r.client_hit_id, r.event_datetime, r.detection_seconds, r.average_audience)
                 for r in attach_audience_filled(_raw_detections(spark), _raw_sources(spark)).collect())
    assert got == [(1, at(0, 10, 0, 0), 40, Decimal("50.0000")), (1, at(0, 10, 1, 0), 60, Decimal("50.0000")),
                   (1, at(0, 10, 2, 0), 10, Decimal("50.0000")), (2, at(1, 9, 0, 0), 60, None),
                   (2, at(1, 9, 1, 0), 30, None)]
