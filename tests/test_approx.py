"""Approximate queries against brute-force exact answers, within their stated bounds."""

import math

import pytest
from pyspark.sql import functions as F

from airtime.plans import jobs


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _latest_visible(spark, folder):
    return jobs.hit_latest_version(spark, folder).where(F.col("visible"))


def test_distinct_assets_within_five_percent(spark, folder):
    exact = {r[0]: r[1] for r in _latest_visible(spark, folder).groupBy("media_source_id")
             .agg(F.countDistinct("asset_id")).collect()}
    got = jobs.distinct_assets_approx(spark, folder).collect()
    assert {r.media_source_id for r in got} == set(exact)
    for r in got:
        assert abs(r.assets_estimate - exact[r.media_source_id]) <= 0.05 * exact[r.media_source_id]


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and any(abs(r - target) <= slack for r in ranks)


def test_duration_quantiles_within_rank_bound(spark, folder):
    hits = _latest_visible(spark, folder).where(F.col("local_start") <= F.col("local_stop"))
    durations = {}
    for r in hits.select("media_source_id", "local_start", "local_stop").collect():
        durations.setdefault(r.media_source_id, []).append((r.local_stop - r.local_start).total_seconds())
    for r in jobs.detection_duration_quantiles(spark, folder).collect():
        values = durations[r.media_source_id]
        assert r.hits == len(values)
        assert _rank_ok(values, 0.5, r.p50) and _rank_ok(values, 0.9, r.p90)


def test_audience_median_within_rank_bound(spark, folder):
    from airtime.functions.text import upper_key
    from airtime.sources.tables import scan_table

    aud = (scan_table(spark, folder, "audience").where(F.col("average_audience").isNotNull()).dropDuplicates()
           .select(upper_key("territory").alias("t"), upper_key("channel").alias("c"),
                   F.col("event_datetime").cast("date").alias("d"), "event_datetime", "average_audience"))
    groups = {}
    for r in aud.collect():
        groups.setdefault((r.t, r.c, r.d), []).append(r.average_audience)
    got = jobs.audience_median_approx(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.territory, r.channel, r.day)]
        assert _rank_ok(values, 0.5, r.median_audience)
