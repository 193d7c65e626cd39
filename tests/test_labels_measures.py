"""Labels, report measures and delimited quoting on small hand-made rows."""

import datetime as dt
from decimal import Decimal


from airtime.functions.labels import flag_live, flag_prime, normalize_medal
from airtime.operators.reports import report_level


def test_medal_normalisation(spark):
    df = spark.createDataFrame([("yes",), ("YES ",), ("no",), ("",), ("maybe",), (None,)], "m string")
    got = [r[0] for r in df.select(normalize_medal("m")).collect()]
    assert got == ["Medal", "Medal", "Non-Medal", "Non-Medal", "maybe", None]


def test_prime_bounds_are_exclusive(spark):
    times = [dt.datetime(2028, 7, 25, 19, 0, 0), dt.datetime(2028, 7, 25, 19, 0, 1),
             dt.datetime(2028, 7, 25, 22, 58, 59), dt.datetime(2028, 7, 25, 22, 59, 0)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    assert [r[0] for r in df.select(flag_prime("t")).collect()] == ["Non-Prime", "Prime", "Prime", "Non-Prime"]


def test_live_has_grace_at_the_stop_only(spark):
    day = dt.datetime(2028, 7, 25)
    src = (day.replace(hour=10), day.replace(hour=11))
    hits = [(day.replace(hour=10), day.replace(hour=10, minute=30)),
            (day.replace(hour=10, second=1), day.replace(hour=11, second=4)),
            (day.replace(hour=10, second=1), day.replace(hour=11, second=5))]
    df = spark.createDataFrame([(s, e, *src) for s, e in hits], "s timestamp_ntz, e timestamp_ntz, "
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(flag_live("s", "e", "a", "b")).collect()] == ["OTHER", "LIVE", "OTHER"]


def _minutes(spark, audience, share):
    rows = [(1, "M", "C", "Prime", "LIVE", "Medal", "S", "D", "E", a, s) for a, s in zip(audience, share)]
    return spark.createDataFrame(rows, "client_id long, market_name string, channel string, is_prime string, "
                                       "is_live string, medal_ceremony string, sports string, disciplines string, "
                                       "events string, average_audience decimal(18,4), share decimal(18,4)")


def test_measures_with_partial_audience(spark):
    df = _minutes(spark, [Decimal(100), Decimal(200), None], [Decimal(10), Decimal(20), None])
    r = report_level(df, 0).first()
    assert (r.hours_sum, r.audience_avg, r.audience_max, r.viewer_hours_sum, r.hours_with_audience_sum,
            r.share_avg) == (Decimal("0.05"), Decimal("150.00"), Decimal("200.0000"), Decimal("5.00"),
                             Decimal("0.03"), Decimal("15.00"))


def test_measures_without_audience(spark):
    r = report_level(_minutes(spark, [None] * 3, [None] * 3), 0).first()
    assert r.hours_sum == Decimal("0.05")
    assert (r.audience_avg, r.audience_max, r.viewer_hours_sum, r.hours_with_audience_sum, r.share_avg) == (
        None, None, None, None, None)


def test_measures_with_zero_audience(spark):
    r = report_level(_minutes(spark, [Decimal(0)] * 3, [Decimal(0)] * 3), 0).first()
    assert r.hours_with_audience_sum == Decimal("0.05")


def test_average_rounds_half_away_from_zero(spark):
    r = report_level(_minutes(spark, [Decimal("1.0050"), Decimal("1.0050")], [None, None]), 0).first()
    assert r.audience_avg == Decimal("1.01")


def test_pivot_keeps_text_order(spark):
    from airtime.operators.assets import pivot_attributes

    values = spark.createDataFrame([(1, 3, "Heat 9"), (1, 3, "Heat 10"), (2, 10, "fr")],
                                   "asset_id long, metadata_field_id long, input_value string")
    fields = spark.createDataFrame([(3, "Events "), (10, "language")], "metadata_field_id long, field_name string")
    got = {r.asset_id: (r.events, r.sports) for r in pivot_attributes(values, fields).collect()}
    assert got == {1: ("Heat 9", None), 2: (None, None)}
