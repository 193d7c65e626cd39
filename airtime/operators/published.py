"""Figures as they were known when a report was published, from dated deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.measures import per_hour
from airtime.functions.text import text_key
from airtime.functions.timefns import date_of, minute_of_day, start_of_day

#: Reports appear daily at this hour, in UTC.
PUBLISHED_AT_HOUR = 12


def _first_report(delivered: Column | str) -> Column:
    """The day of the first report that knows a delivery: the same day's if it came by the hour, else the next day's."""
    t = F.col(delivered) if isinstance(delivered, str) else delivered
    in_time = t <= start_of_day(t) + F.make_dt_interval(F.lit(0), F.lit(PUBLISHED_AT_HOUR))
    return F.date_add(date_of(t), F.when(in_time, 0).otherwise(1))


def viewer_hours_as_published(minutes: DataFrame, names: DataFrame, delivered: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Viewer hours per market, channel and day in each daily report, with the latest figures delivered by then.

    ``minutes`` is a minute model, ``names`` the audience names of its detections, and ``delivered`` the typed rows of all
    ``workbooks``. Each delivered figure is known from its first report until the next delivery of the same minute. Only the
    reports where totals change are worked out; the totals between them are repeated.
    """
    minute = ["_aud_t", "_aud_c", "event_datetime"]
    order = Window.partitionBy(*minute).orderBy("modified_utc", "workbook_id", "sheet_row")
    figures = (delivered.select(text_key("territory").alias("_aud_t"), text_key("channel").alias("_aud_c"), "event_datetime", "modified_utc",
                                "workbook_id", "sheet_row", "average_audience")
               .select(*minute, "average_audience", _first_report("modified_utc").alias("since"),
                       _first_report(F.lead("modified_utc").over(order)).alias("until"))
               .where("average_audience is not null and (until is null or since < until)"))
    shown = minutes.select("client_hit_id", "market_name", "channel", "event_datetime").join(names, "client_hit_id").join(figures, minute)
    changes = F.explode(F.array(F.struct(F.col("since").alias("report"), F.lit(1).alias("n"), F.col("average_audience").alias("amount")),
                                F.struct(F.col("until").alias("report"), F.lit(-1).alias("n"), (-F.col("average_audience")).alias("amount"))))
    group = ["market_name", "channel", "day"]
    totals = (shown.select("market_name", "channel", date_of("event_datetime").alias("day"), changes.alias("c")).where("c.report is not null")
              .groupBy(*group, "c.report").agg(F.sum("c.n").alias("n"), F.sum("c.amount").alias("amount")))
    by_report = Window.partitionBy(*group).orderBy("report")
    # One row: the day after the latest delivery has the last report.
    last = workbooks.agg(F.date_add(F.max(date_of("modified_utc")), 1).alias("last"))
    running = totals.select(*group, "report", F.lead("report").over(by_report).alias("next"), F.sum("n").over(by_report).alias("minutes"),
                            F.sum("amount").over(by_report).alias("amount")).where("minutes > 0")
    reports = F.explode(F.sequence("report", F.coalesce(F.date_sub("next", 1), "last")))
    return (running.join(F.broadcast(last)).select(*group, "minutes", "amount", reports.alias("report"))
            .select((F.col("report").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(PUBLISHED_AT_HOUR))).alias("published_utc"), *group,
                    "minutes", per_hour(F.col("amount")).alias("viewer_hours")))
