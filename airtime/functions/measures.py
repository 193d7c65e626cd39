"""Report measures, in exact decimal arithmetic, rounded half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS = "decimal(18,2)"


def ratio_2dp(num: Column, den: Column) -> Column:
    """num / den rounded to two places (half away from zero); NULL when den is 0 or NULL."""
    # decimal(28,4) / decimal(20,0) keeps 14 fractional digits, so the single
    # rounding to two places below sees the exact quotient for any realistic count.
    return F.round(F.try_divide(num.cast("decimal(28,4)"), den.cast("decimal(20,0)")), 2).cast(HOURS)


def per_hour(minutes_or_sum: Column) -> Column:
    """A per-minute count or sum expressed per hour, two places."""
    return F.round(F.try_divide(minutes_or_sum.cast("decimal(28,4)"), F.lit(60).cast("decimal(2,0)")), 2).cast(HOURS)


def partial_measures(audience: str = "average_audience", share: str = "share") -> list[Column]:
    """Additive parts of the report measures; they combine across groups exactly."""
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count(audience).alias("n_aud"),
        F.sum(audience).alias("sum_aud"),
        F.max(audience).alias("max_aud"),
        F.count(share).alias("n_share"),
        F.sum(share).alias("sum_share"),
    ]


def merge_partials() -> list[Column]:
    return [
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_aud").alias("n_aud"),
        F.sum("sum_aud").alias("sum_aud"),
        F.max("max_aud").alias("max_aud"),
        F.sum("n_share").alias("n_share"),
        F.sum("sum_share").alias("sum_share"),
    ]


def finish_measures() -> list[Column]:
    """hours_sum, audience_avg, audience_max, viewer_hours_sum, hours_with_audience_sum, share_avg."""
    return [
        per_hour(F.col("n_rows")).alias("hours_sum"),
        ratio_2dp(F.col("sum_aud"), F.col("n_aud")).alias("audience_avg"),
        F.col("max_aud").cast("decimal(18,4)").alias("audience_max"),
        per_hour(F.col("sum_aud")).alias("viewer_hours_sum"),
        F.when(F.col("n_aud") > 0, per_hour(F.col("n_aud"))).alias("hours_with_audience_sum"),
        ratio_2dp(F.col("sum_share"), F.col("n_share")).alias("share_avg"),
    ]


MEASURE_COLUMNS = ["hours_sum", "audience_avg", "audience_max", "viewer_hours_sum",
                   "hours_with_audience_sum", "share_avg"]
