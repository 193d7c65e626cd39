"""Reports that follow new audience, a reloaded client or corrected detections."""

from pyspark.sql import functions as F

from airtime.operators.reports import ALL_LEVEL_COLUMNS, report_restatements
from airtime.plans import jobs


def _level(spark, *rows):
    # Made-up report rows: client, hours.
    schema = spark.createDataFrame([(0, 1, 1.0)], "level int, client_id long, hours_sum double")
    frame = schema.limit(0).unionByName(spark.createDataFrame([(0, c, h) for c, h in rows], schema.schema))
    return frame.select(*(F.col(c) if c in frame.columns else F.lit(None).cast("string").alias(c) for c in ALL_LEVEL_COLUMNS))


def test_only_differing_report_rows_are_restated(spark):
    before, after = _level(spark, (1, 1.0), (2, 2.0), (3, 3.0)), _level(spark, (1, 1.0), (2, 2.5), (4, 4.0))
    got = report_restatements(before, after).select("client_id", "change", "hours_before", "hours_after").collect()
    assert sorted(map(tuple, got)) == [(2, "changed", 2.0, 2.5), (3, "removed", 3.0, None), (4, "added", None, 4.0)]
    assert report_restatements(after, after).count() == 0


def test_reloaded_store_counts_no_minute_twice(spark, data_dir, monkeypatch):
    stores, original = [], jobs.ExposureTables
    monkeypatch.setattr(jobs, "ExposureTables", lambda *a: stores.append(original(*a)) or stores[-1])
    levels = jobs.reload_and_refresh_reports(spark, f"{data_dir}/odd")
    assert levels.select("client_id").distinct().count() > 1
    minutes = stores[0].read("minutes").where("market_name is not null and channel is not null")
    assert minutes.groupBy("market_name", "channel", "event_datetime").count().where("count > 1").count() == 0
    assert stores[0].read("report_channel").count() == levels.where("level = 0").count()


def test_workbook_audience_reaches_the_reports(spark, data_dir):
    plain = jobs.report_all_levels(spark, f"{data_dir}/odd")
    merged = jobs.refresh_reports_from_workbooks(spark, f"{data_dir}/odd")
    hours = [df.where("level = 0").agg(F.sum("hours_sum"), F.sum("viewer_hours_sum")).first() for df in (plain, merged)]
    assert hours[1][1] >= hours[0][1] > 0
