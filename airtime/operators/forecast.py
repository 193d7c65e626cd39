"""Estimates of minute audience the panel has not delivered: gap filling and next-day forecasts.

Both work per audience territory and channel on the de-duplicated feed, with windows
bounded by one channel-day (1,440 minutes) and aggregations that pre-reduce before
their shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.text import upper_key
from airtime.functions.timefns import date_of, minute_of_day, plus_minutes

ESTIMATORS = ["neighbour", "same_slot", "channel_level"]


def delivered_minutes(audience: DataFrame) -> DataFrame:
    """One row per territory, channel and minute with the delivered audience (NULL if none)."""
    return (audience.select(upper_key("territory").alias("territory"), upper_key("channel").alias("channel"),
                            "event_datetime", F.col("average_audience").cast("double").alias("aud"))
            .groupBy("territory", "channel", "event_datetime").agg(F.max("aud").alias("aud"))
            .withColumn("day", date_of("event_datetime"))
            .withColumn("mod", minute_of_day("event_datetime")))


def _grid(minutes: DataFrame) -> DataFrame:
    """Every minute of a channel from its first to its last delivered day.

    Delivered minutes are folded into the calendar by an aggregation. In a join, Spark would take the calendar for as small
    as the list of days it is made from, and broadcast it.
    """
    keys = ["territory", "channel", "event_datetime"]
    days = (minutes.groupBy("territory", "channel").agg(F.min("day").alias("first"), F.max("day").alias("last"))
            .select("territory", "channel", F.explode(F.sequence("first", "last")).alias("day")))
    full = days.select("territory", "channel", F.explode(F.sequence(F.lit(0), F.lit(1439))).alias("mod"), "day")
    calendar = full.select("territory", "channel", plus_minutes(F.col("day").cast("timestamp_ntz"), F.col("mod")).alias("event_datetime"),
                           F.lit(None).cast("double").alias("aud"), F.lit(True).alias("_due"))
    delivered = minutes.where(F.col("territory").isNotNull() & F.col("channel").isNotNull()).select(*keys, "aud", F.lit(False).alias("_due"))
    return (calendar.unionByName(delivered).groupBy(*keys).agg(F.max("aud").alias("aud"), F.max("_due").alias("_due"))
            .where("_due").select(*keys, date_of("event_datetime").alias("day"), minute_of_day("event_datetime").alias("mod"), "aud"))


def _estimates(grid: DataFrame) -> DataFrame:
    """Leave-one-out estimators for every grid minute (a delivered minute never sees itself)."""
    day_w = Window.partitionBy("territory", "channel", "day").orderBy("mod")
    before = day_w.rowsBetween(Window.unboundedPreceding, -1)
    # Looking back in reverse order: a frame to the end of the day would be recomputed for every row.
    after = Window.partitionBy("territory", "channel", "day").orderBy(F.desc("mod")).rowsBetween(
        Window.unboundedPreceding, -1)
    seen = F.when(F.col("aud").isNotNull(), F.col("mod"))
    g = (grid.withColumn("_pa", F.last("aud", ignorenulls=True).over(before))
         .withColumn("_pm", F.last(seen, ignorenulls=True).over(before))
         .withColumn("_na", F.last("aud", ignorenulls=True).over(after))
         .withColumn("_nm", F.last(seen, ignorenulls=True).over(after)))
    span = F.col("_nm") - F.col("_pm")
    interp = F.col("_pa") + (F.col("_na") - F.col("_pa")) * (F.col("mod") - F.col("_pm")) / span
    neighbour = F.coalesce(interp, F.col("_pa"), F.col("_na"))
    distance = F.least(F.col("mod") - F.col("_pm"), F.col("_nm") - F.col("mod"))
    slot = (grid.where(F.col("aud").isNotNull()).groupBy("territory", "channel", "mod")
            .agg(F.sum("aud").alias("_ss"), F.count("aud").alias("_sn")))
    level = (grid.where(F.col("aud").isNotNull()).groupBy("territory", "channel")
             .agg(F.sum("aud").alias("_ls"), F.count("aud").alias("_ln")))
    own = F.coalesce(F.col("aud"), F.lit(0.0))
    own_n = F.when(F.col("aud").isNotNull(), 1).otherwise(0)
    return (g.withColumn("neighbour", neighbour).withColumn("distance", distance)
            .join(slot, ["territory", "channel", "mod"], "left")
            .join(level, ["territory", "channel"], "left")
            .withColumn("same_slot", F.try_divide(F.col("_ss") - own, F.col("_sn") - own_n))
            .withColumn("channel_level", F.try_divide(F.col("_ls") - own, F.col("_ln") - own_n))
            .drop("_pa", "_pm", "_na", "_nm", "_ss", "_sn", "_ls", "_ln"))


def _inputs(half_distance: float = 30.0) -> list:
    """Blend terms; a missing estimator is stood in for by the next one that has a value.

    Neighbours count in full next to a delivered minute; the part of them that differs from the same slot on
    other days halves with every ``half_distance`` minutes between.
    """
    near, slot, level = (F.col(c) for c in ESTIMATORS)
    near = F.coalesce(slot + (near - slot) * F.pow(F.lit(0.5), (F.col("distance") - 1) / half_distance), near)
    return [F.lit(1.0), F.coalesce(near, slot, level), F.coalesce(slot, near, level), F.coalesce(level, slot, near)]


def fit_blend(estimates: DataFrame) -> list[float]:
    """Least-squares weights (intercept first) of the estimators, fitted on delivered minutes.

    The normal equations are sums over rows, so Spark reduces them; only the 4 x 4 system
    reaches the driver.
    """
    import numpy as np

    x = _inputs()
    train = estimates.where(F.col("aud").isNotNull() & x[1].isNotNull())
    sums = [F.sum(a * b).alias(f"x{i}{j}") for i, a in enumerate(x) for j, b in enumerate(x) if j >= i]
    sums += [F.sum(a * F.col("aud")).alias(f"y{i}") for i, a in enumerate(x)]
    row = train.agg(*sums).first()
    n = len(x)
    xtx = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            xtx[i, j] = xtx[j, i] = row[f"x{i}{j}"] or 0.0
    xty = np.array([row[f"y{i}"] or 0.0 for i in range(n)])
    if xtx[0, 0] == 0:
        return [0.0, 0.0, 0.0, 1.0]
    weights = np.linalg.lstsq(xtx + np.eye(n) * 1e-9, xty, rcond=None)[0]
    return [float(w) for w in weights]


def impute_audience_gaps(audience: DataFrame) -> DataFrame:
    """Estimated audience of each missing minute, with the three estimators and the fitted blend.

    Columns: territory, channel, event_datetime, neighbour, same_slot, channel_level,
    estimate (the blend, never below 0; NULL for a channel without any delivered audience),
    method ('blend', or 'none' without an estimate), and held_out_mae: the mean absolute error on
    the fifth of the delivered minutes that the blend was not fitted on.
    """
    from airtime.session import checkpoint_root

    checkpoint_root(audience.sparkSession)
    # Materialised once in the shared checkpoint folder: the fit and the scoring both read it.
    est = _estimates(_grid(delivered_minutes(audience))).checkpoint(eager=True)
    held_out = F.pmod(F.xxhash64("territory", "channel", "event_datetime"), F.lit(5)) == 0
    blend = sum((F.lit(w) * x for w, x in zip(fit_blend(est.where(~held_out)), _inputs())), F.lit(0.0))
    scored = (est.withColumn("estimate", F.when(blend.isNotNull(), F.greatest(blend, F.lit(0.0))))
              .withColumn("method", F.when(blend.isNotNull(), F.lit("blend")).otherwise(F.lit("none"))))
    mae = scored.where(F.col("aud").isNotNull() & held_out).agg(F.avg(F.abs(F.col("estimate") - F.col("aud")))).first()[0]
    return (scored.where(F.col("aud").isNull())
            .select("territory", "channel", "event_datetime", *ESTIMATORS, "estimate", "method",
                    F.lit(mae).cast("double").alias("held_out_mae")))


def forecast_next_day(audience: DataFrame, half_life_days: float = 1.0, min_days: int = 1) -> DataFrame:
    """Next-day audience per territory, channel and minute of day from past delivered minutes.

    The forecast is an exponentially weighted mean of the same minute on past days (weight
    halves every ``half_life_days``), for the day after the channel's last delivered day.
    ``backtest_mae`` is the same method's error forecasting the last delivered day from the
    days before it.
    """
    m = delivered_minutes(audience).where(F.col("aud").isNotNull())
    last = m.groupBy("territory", "channel").agg(F.max("day").alias("_last"))
    m = m.join(last, ["territory", "channel"])

    def weighted(rows: DataFrame, target: str) -> DataFrame:
        age = F.datediff(F.col(target), F.col("day")).cast("double")
        wgt = F.pow(F.lit(0.5), age / half_life_days)
        return (rows.groupBy("territory", "channel", "mod")
                .agg((F.sum(wgt * F.col("aud")) / F.sum(wgt)).alias("forecast_audience"),
                     F.countDistinct("day").alias("days_used")))

    ahead = m.withColumn("_target", F.date_add("_last", 1))
    fc = weighted(ahead, "_target").where(F.col("days_used") >= min_days)
    back = weighted(m.where(F.col("day") < F.col("_last")).withColumn("_target", F.col("_last")), "_target")
    actual = m.where(F.col("day") == F.col("_last")).select("territory", "channel", "mod", "aud")
    err = (back.join(actual, ["territory", "channel", "mod"])
           .groupBy("territory", "channel")
           .agg(F.avg(F.abs(F.col("forecast_audience") - F.col("aud"))).alias("backtest_mae")))
    return (fc.join(last, ["territory", "channel"]).join(err, ["territory", "channel"], "left")
            .select("territory", "channel",
                    plus_minutes(F.date_add("_last", 1).cast("timestamp_ntz"), F.col("mod")).alias("forecast_datetime"),
                    "forecast_audience", "days_used", "backtest_mae"))
