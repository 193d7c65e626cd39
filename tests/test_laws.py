"""Laws the queries promise, checked on the dirty sample tables."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airtime.operators.audience import map_names
from airtime.operators.hits import hit_latest_version
from airtime.operators.overlaps import GROUP_KEYS, resolve_overlaps
from airtime.plans.stages import DEFAULT_CLIENT, OTHER_CLIENT, minute_rows, minutes_for, reports
from airtime.sources.tables import Sources


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return Sources(spark, f"{data_dir}/odd")


def _bag(df):
    return sorted(map(repr, df.collect()))


def test_one_row_per_group_after_overlap_removal(src):
    rows = minute_rows(src, DEFAULT_CLIENT).unionByName(minute_rows(src, OTHER_CLIENT))
    resolved = resolve_overlaps(rows)
    groups = rows.select(*GROUP_KEYS).distinct().count()
    assert resolved.count() == groups
    assert resolved.groupBy(*GROUP_KEYS).count().where(F.col("count") > 1).count() == 0


def test_every_level_counts_the_same_minutes(src):
    levels = reports(minutes_for(src, DEFAULT_CLIENT), None).collect()
    totals, rows = defaultdict(Decimal), defaultdict(int)
    for r in levels:
        key = (r.client_id, r.market_name, r.channel, r.is_prime, r.is_live, r.medal_ceremony)
        totals[(r.level, key)] += r.hours_sum
        rows[(r.level, key)] += 1
    for (level, key), total in totals.items():
        if level == 0:
            continue
        tolerance = Decimal("0.005") * (rows[(level, key)] + 1)
        assert abs(total - totals[(0, key)]) <= tolerance


def test_latest_version_ignores_a_repeated_delivery(src):
    hits = src.client_hits
    assert _bag(hit_latest_version(hits.unionByName(hits.limit(50)))) == _bag(hit_latest_version(hits))


def test_crosswalk_keys_ignore_case_and_trailing_spaces(src):
    shouted = src.channel_mapping.withColumn("detections_channel_name",
                                             F.concat(F.upper("detections_channel_name"), F.lit("  ")))
    assert _bag(map_names(src.replace(channel_mapping=shouted))) == _bag(map_names(src))
