"""Audits, overlap and exposure summaries on a few invented rows whose answers were worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from airtime.operators import assets, exposure, hits, intervals, overlaps, quality, reports
from airtime.operators.audience import attach_audience, attach_audience_direct
from airtime.schemas import SOURCE_SCHEMAS
from airtime.sources.tables import Sources
from tests.test_minute_cases import DET_SCHEMA, D, _raw_detections, _raw_sources, at, detection, sources

MINUTE = {"client_hit_id": "long", "client_id": "long", "asset_id": "long", "country": "string", "market_name": "string", "channel": "string",
          "event_datetime": "timestamp_ntz", "local_start": "timestamp_ntz", "local_stop": "timestamp_ntz", "detection_seconds": "long",
          "viewer_seconds": "long", "average_audience": "decimal(18,4)", "is_live": "string", "is_prime": "string", "medal_ceremony": "string",
          "sports": "string", "disciplines": "string", "events": "string"}


def minutes(spark, *rows):
    usual = {"client_id": 1, "asset_id": 1, "country": "Land", "market_name": "M", "channel": "C", "local_start": at(0, 9, 0, 0),
             "local_stop": at(0, 20, 0, 30), "is_live": "OTHER", "is_prime": "Non-Prime", "medal_ceremony": "Medal"}
    return spark.createDataFrame([tuple((usual | row).get(name) for name in MINUTE) for row in rows],
                                 ", ".join(f"{name} {kind}" for name, kind in MINUTE.items()))


def table(spark, name, *rows):
    return spark.createDataFrame(list(rows), SOURCE_SCHEMAS[name])


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def hit(hit_id, start, stop, asset=10, media=5, visible=True, inserted=at(1, 0, 0, 0)):
    return hit_id, asset, media, start, stop, start, stop, visible, inserted


def latest(spark, *rows):
    return hits.hit_latest_version(table(spark, "client_hits", *rows))


def test_contested_minutes_name_winners_and_losers(spark):
    rows = minutes(spark, *({"client_hit_id": h, "client_id": c, "event_datetime": at(0, 10, m, 0), "detection_seconds": s} for h, c, m, s in [
        (1, 1, 0, 40), (2, 2, 0, 50), (3, 2, 0, 50), (1, 1, 1, 60), (1, 1, 2, 30), (2, 2, 2, 30)]))
    assert bag(overlaps.overlap_conflicts(rows)) == [("M", "C", at(0, 10, 0, 0), 3, 2, 2, 2), ("M", "C", at(0, 10, 2, 0), 2, 2, 1, 1)]
    assert bag(overlaps.cross_client_evictions(rows)) == [(1, 2, 1), (2, 1, 1)]
    assert bag(overlaps.client_share_of_minutes(overlaps.minute_model(rows))) == [("M", "C", D, 1, 2, 2 / 3), ("M", "C", D, 2, 1, 1 / 3)]


def test_overlaps_by_country_spare_rows_without_a_minute(spark):
    rows = minutes(spark, *({"client_hit_id": h, "event_datetime": None if m is None else at(0, 10, m, 0), "viewer_seconds": s, "local_stop": at(0, 10, stop, 0)}
                            for h, m, s, stop in [(1, 0, 40, 9), (2, 0, 50, 9), (3, None, 90, 9), (4, None, 80, 9), (5, 1, 60, 9), (6, 1, 60, 9),
                                                  (7, 2, 60, 2), (8, 2, 10, 9)]))
    assert [r[0] for r in bag(overlaps.resolve_overlaps_by_country(rows).select("client_hit_id"))] == [2, 3, 4, 5]


def test_late_means_more_than_a_day_after_the_end(spark):
    rows = latest(spark, hit(1, at(0, 9, 0, 0), at(0, 10, 0, 0), inserted=at(1, 10, 0, 0)), hit(2, at(0, 9, 0, 0), at(0, 10, 0, 0), inserted=at(1, 10, 0, 1)),
                  hit(3, at(0, 9, 0, 0), None, inserted=at(1, 9, 0, 2)), hit(4, None, None, inserted=at(9, 0, 0, 0)))
    assert bag(hits.late_hits(rows).select("client_hit_id", "reference_utc", "delay_seconds")) == [
        (2, at(0, 10, 0, 0), 86401), (3, at(0, 9, 0, 0), 86402)]


def test_airings_join_over_gaps_of_a_minute_and_over_midnight(spark):
    rows = latest(spark, hit(1, at(0, 10, 0, 0), at(0, 10, 5, 0)), hit(2, at(0, 10, 6, 0), at(0, 10, 7, 0)), hit(3, at(0, 10, 8, 1), at(0, 10, 9, 0)),
                  hit(4, at(0, 10, 7, 0), at(0, 10, 8, 1), visible=False), hit(5, at(0, 23, 50, 0), at(1, 0, 10, 0)), hit(6, at(1, 0, 10, 30), at(1, 0, 20, 0)),
                  hit(7, at(0, 10, 0, 0), at(0, 10, 1, 0), media=6), hit(8, at(0, 12, 0, 0), at(0, 11, 0, 0)))
    assert bag(exposure.airing_sessions(rows)) == sorted([
        (10, 5, at(0, 10, 0, 0), at(0, 10, 7, 0), 2, 420), (10, 5, at(0, 10, 8, 1), at(0, 10, 9, 0), 1, 59),
        (10, 5, at(0, 23, 50, 0), at(1, 0, 20, 0), 2, 1800), (10, 6, at(0, 10, 0, 0), at(0, 10, 1, 0), 1, 60)], key=repr)


def test_only_detections_ending_the_next_day_are_cut(spark):
    found = spark.createDataFrame([detection(1, at(0, 10, 0, 0), at(0, 11, 0, 0)), detection(2, at(0, 23, 0, 0), at(1, 0, 0, 0)),
                                   detection(3, at(0, 23, 0, 0), at(2, 1, 0, 0)), detection(4, at(0, 23, 0, 0), None)], DET_SCHEMA)
    assert bag(intervals.midnight_crossers(found).select("client_hit_id", "days_spanned", "split")) == [(2, 1, True), (3, 2, False)]


def test_all_days_of_a_long_detection_count(spark):
    found = spark.createDataFrame([detection(1, at(0, 23, 58, 30), at(2, 0, 1, 15))], DET_SCHEMA)
    rows = overlaps.minute_model(attach_audience(found, sources(spark, True), "all_days"))
    # 30 + 59 seconds on the first day, 1439 full minutes and one of 59 seconds on the second, 60 + 15 on the third.
    assert bag(rows.agg(F.count("*"), F.sum("detection_seconds"))) == [(1444, 86563)]


def test_exact_seconds_need_no_audience(spark):
    found = spark.createDataFrame([detection(1, at(0, 10, 0, 20), at(0, 10, 2, 10))], DET_SCHEMA)
    rows = overlaps.minute_model(attach_audience(found, sources(spark, False), exact_seconds=True), exact_seconds=True)
    assert bag(rows.select("event_datetime", "detection_seconds")) == [(at(0, 10, 0, 0), 40), (at(0, 10, 1, 0), 60), (at(0, 10, 2, 0), 10)]


def test_unmapped_markets_lose_or_keep_their_name(spark):
    found = spark.createDataFrame([detection(1, at(0, 10, 0, 0), at(0, 10, 0, 30))], DET_SCHEMA).withColumn("market_name", F.lit("Elsewhere"))
    assert bag(attach_audience(found, sources(spark, False)).select("market_name", "channel")) == [(None, "Channel")]
    kept = attach_audience(found, sources(spark, False), keep_unmapped=True)
    assert bag(kept.select("market_name", "channel")) == [("Elsewhere", "Channel")]


def test_direct_audience_matches_raw_names(spark):
    found = _raw_detections(spark).withColumn("market_name", F.lit("Kraal"))
    rows = attach_audience_direct(found, _raw_sources(spark)).where("client_hit_id = 1")
    assert bag(rows.select("event_datetime", "average_audience")) == [(at(0, 10, m, 0), Decimal(50)) for m in range(3)]


def test_exposure_per_asset_channel_and_day(spark):
    rows = minutes(spark, *({"asset_id": a, "channel": c, "event_datetime": when, "average_audience": figure, "is_live": live, "is_prime": prime}
                            for a, c, when, figure, live, prime in [
        (1, "C", at(0, 10, 0, 0), Decimal(120), "LIVE", "Non-Prime"), (1, "C", at(0, 10, 1, 0), None, "LIVE", "Non-Prime"),
        (1, "D", at(0, 10, 0, 0), Decimal(60), "OTHER", "Non-Prime"), (2, "C", at(0, 19, 30, 0), Decimal(600), "OTHER", "Prime")]))
    assert bag(exposure.asset_exposure(rows)) == [(1, 3, 2, 2, Decimal("3.00"), 2, at(0, 10, 0, 0), at(0, 10, 1, 0)),
                                                  (2, 1, 1, 1, Decimal("10.00"), 0, at(0, 19, 30, 0), at(0, 19, 30, 0))]
    assert bag(exposure.daily_channel_exposure(rows)) == [(1, "M", "C", D, 3, 2, Decimal("12.00"), Decimal(600), 2, 1),
                                                          (1, "M", "D", D, 1, 1, Decimal("1.00"), Decimal(60), 0, 0)]
    assert bag(exposure.audience_coverage(rows)) == [("M", "C", D, 3, 2, 2 / 3), ("M", "D", D, 1, 1, 1.0)]


def test_event_peak_adds_channels_in_the_same_utc_minute(spark):
    # Hit 2 airs two hours ahead of UTC; hit 3 has no UTC time and is not counted.
    found = spark.createDataFrame([(1, at(0, 10, 0, 0), at(0, 10, 0, 0)), (2, at(0, 12, 0, 0), at(0, 10, 0, 0)), (3, at(0, 10, 0, 0), None)],
                                  "client_hit_id long, local_start timestamp_ntz, start_utc timestamp_ntz")
    rows = minutes(spark, *({"client_hit_id": h, "event_datetime": when, "average_audience": Decimal(figure), "sports": "Rowing", "events": "Final"}
                            for h, when, figure in [(1, at(0, 10, 0, 0), 100), (1, at(0, 10, 1, 0), 120), (2, at(0, 12, 0, 0), 50), (3, at(0, 10, 1, 0), 1000)]))
    assert bag(exposure.event_peak_audience(rows, found)) == [(1, "Rowing", None, "Final", at(0, 10, 0, 0), Decimal(150), 2)]


def test_top_events_per_market(spark):
    rows = spark.createDataFrame([("M", "Rowing", None, "A", Decimal(3)), ("M", "Rowing", None, "A", Decimal(4)), ("M", "Archery", None, "B", Decimal(7)),
                                  ("M", "Judo", None, "C", Decimal(1)), ("N", "Judo", None, "C", Decimal(1)), ("N", "Judo", None, "D", None)],
                                 "market_name string, sports string, disciplines string, events string, viewer_hours_sum decimal(18,2)")
    assert bag(exposure.top_events_by_viewer_hours(rows, 2)) == [("M", 1, "Archery", None, "B", Decimal(7)), ("M", 2, "Rowing", None, "A", Decimal(7)),
                                                                 ("N", 1, "Judo", None, "C", Decimal(1))]


def test_minutes_count_under_every_label_value(spark):
    labels = table(spark, "report_labels", (1, "prime", "Prime", "Prime"), (2, "prime", "Prime", "All"), (3, "live", "LIVE", "Live"), (4, "medal", "Medal", "Medal"))
    rows = minutes(spark, {"client_hit_id": 1, "is_prime": "Prime", "is_live": "LIVE"}, {"client_hit_id": 2, "is_prime": "Prime", "is_live": "OTHER"})
    assert bag(reports.bridged_labels(rows, labels).select("client_hit_id", "is_prime", "is_live", "medal_ceremony")) == [
        (1, "All", "Live", "Medal"), (1, "Prime", "Live", "Medal")]


def test_gaps_and_peak_of_the_audience(spark):
    def row(minute, figure):
        return "T", "C", at(0, 10, minute, 0), D, Decimal(figure), None, Decimal(minute)

    feed = table(spark, "audience", row(0, 100), row(0, 100), row(1, 200), row(2, 200))
    assert bag(quality.audience_gaps(feed)) == [("T", "C", D, 3, 1437, 1)]
    assert bag(quality.peak_minute_per_channel_day(feed)) == [("T", "C", D, at(0, 10, 1, 0), Decimal(200), Decimal(1))]


def test_each_source_check_counts_its_own_faults(spark):
    start, stop = at(0, 9, 0, 0), at(0, 10, 0, 0)
    feed = ("T", "C", start, D, Decimal(1), None, None)
    src = Sources(spark, None, client_hits=table(
        spark, "client_hits", hit(1, start, stop), hit(1, start, stop), hit(2, start, stop), hit(2, start, stop, inserted=at(2, 0, 0, 0)), hit(3, start, None),
        hit(4, stop, start), hit(5, start, stop, asset=99), hit(6, start, stop, media=99)),
        assets=table(spark, "assets", (10, 7, start), (11, 98, start), (12, 97, start), (13, None, start)), hit_processing_parameters=table(spark, "hit_processing_parameters", (7, 1)),
        media=table(spark, "media", (5, 1, "Land", "Ch"), (6, 99, "Land", "Nova")), markets=table(spark, "markets", (1, 1, "Mkt")),
        metadata_field_values=table(spark, "metadata_field_values", (10, 1, "a"), (10, 1, "b")), audience=table(spark, "audience", feed, feed, feed))
    assert dict(bag(quality.validate_sources(src, hits.hit_latest_version(src.client_hits)))) == {
        "hits_repeated_rows": 1, "hits_corrected_ids": 1, "hits_null_stop": 1, "hits_reversed": 1, "hits_unknown_asset": 1, "hits_unknown_media": 1,
        "assets_unknown_parameters": 2, "media_unknown_market": 1, "values_repeated_rows": 0, "audience_repeated_rows": 2}


def test_unmapped_names_count_visible_detections(spark):
    lineage = spark.createDataFrame([("Mkt", "CH ", True), ("Other", "Nova", True), ("Other", "Ch", True), ("Third", "Ch", False)],
                                    "market_name string, media string, visible boolean")
    assert bag(quality.unmapped_names(lineage, sources(spark, False))) == [("channel", "Nova", 1), ("market", "Other", 2)]


def test_issues_and_approval_of_assets(spark):
    names = ["sports", "disciplines", "events", "medal_ceremony", "source_start", "source_stop", "Approval_Status "]
    moment = "2028-07-25 10:00:00"
    whole = ["Rowing", "Sculls", "Final", "yes", moment, moment]
    values = [(1, i, v) for i, v in enumerate(whole)] + [(3, i, v) for i, v in enumerate([*whole[:3], "maybe", "soon", moment])]
    values += [(3, 0, "Judo"), (1, 6, "APPROVED "), (1, 6, "approved"), (2, 6, "pending")]
    start = dt.datetime(2028, 7, 1)
    src = Sources(spark, None, assets=table(spark, "assets", (1, 7, start), (2, 7, start), (3, 7, start)),
                  metadata_fields=table(spark, "metadata_fields", *enumerate(names)), metadata_field_values=table(spark, "metadata_field_values", *values))
    assert bag(assets.asset_metadata_issues(src)) == [(2, 6, 0, False, False), (3, 0, 1, True, True)]
    assert bag(assets.approved_assets(src, src.assets.select("asset_id"))) == [(1,)]
