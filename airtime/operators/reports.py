"""Hierarchy reports: hours on air, audience and share by channel, sport, discipline and event.

The four levels share their input. ``report_all_levels`` aggregates the minute rows
once at event level into additive parts (counts, sums, maxima) and rolls those up
with grouping sets, so the large input is shuffled once and no level averages
another level's averages. Rounding happens last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.labels import LIVE, MEDAL, NON_MEDAL, NON_PRIME, OTHER, PRIME
from airtime.functions.measures import MEASURE_COLUMNS, finish_measures, merge_partials, partial_measures
from airtime.functions.text import text_key
from airtime.schemas import HIERARCHY, LABEL_KEYS, REPORT_KEYS

LEVEL_NAMES = {3: "report_event", 2: "report_discipline", 1: "report_sport", 0: "report_channel"}


def label_bridges(spark):
    """The identity bridges from a detection's flags to its report labels."""
    prime = spark.createDataFrame([(PRIME, PRIME), (NON_PRIME, NON_PRIME)], "prime_link string, prime_value string")
    live = spark.createDataFrame([(LIVE, LIVE), (OTHER, OTHER)], "live_link string, live_value string")
    medal = spark.createDataFrame([(MEDAL, MEDAL), (NON_MEDAL, NON_MEDAL)], "medal_link string, medal_value string")
    return prime, live, medal


def filter_channels(minutes: DataFrame, channels: DataFrame | None) -> DataFrame:
    """Keep minute rows whose channel is in the allow-list (a one-column DataFrame ``channel``).

    The allow-list is a list of requested channels, so its size is bounded by the request.
    """
    if channels is None:
        return minutes
    allowed = channels.select(text_key("channel").alias("_ck")).distinct()
    return (minutes.withColumn("_ck", text_key("channel"))
            .join(allowed, "_ck", "left_semi").drop("_ck"))


def join_report_labels(minutes: DataFrame, prime: DataFrame, live: DataFrame, medal: DataFrame) -> DataFrame:
    """Attach prime, live and medal report labels; rows whose flag has no bridge entry drop out."""
    def bridge(df, link, value):
        return df.select(text_key(link).alias(f"_{link}"), value)
    return (minutes.withColumn("_prime_link", text_key("is_prime"))
            .withColumn("_live_link", text_key("is_live"))
            .withColumn("_medal_link", text_key("medal_ceremony"))
            .join(bridge(prime, "prime_link", "prime_value"), "_prime_link")
            .join(bridge(live, "live_link", "live_value"), "_live_link")
            .join(bridge(medal, "medal_link", "medal_value"), "_medal_link")
            .drop("_prime_link", "_live_link", "_medal_link"))


def bridged_labels(minutes: DataFrame, report_labels: DataFrame) -> DataFrame:
    """Minute rows under the report values of their labels, once per combination of applying entries.

    ``report_labels`` has ``flag`` (prime, live or medal), ``link`` (a minute's label) and ``value``. An entry such
    as 'All' counts a minute once more; a minute without an entry for one of the flags drops out.
    """
    def entries(flag: str) -> DataFrame:
        return report_labels.where(F.col("flag") == flag).select(F.col("link").alias(f"{flag}_link"),
                                                                 F.col("value").alias(f"{flag}_value"))

    joined = join_report_labels(minutes, *map(entries, ("prime", "live", "medal")))
    values = {"is_prime": "prime_value", "is_live": "live_value", "medal_ceremony": "medal_value"}
    return joined.drop(*values).withColumnsRenamed({value: label for label, value in values.items()})


def report_input(minutes: DataFrame, channels: DataFrame | None) -> DataFrame:
    """Rows that reports count: allowed channels, medal label 'Medal' or 'Non-Medal'."""
    return filter_channels(minutes, channels).where(text_key("medal_ceremony").isin("medal", "non-medal"))


def report_level(rows: DataFrame, level: int) -> DataFrame:
    """One report level straight from minute rows (level 3 event, 2 discipline, 1 sport, 0 channel)."""
    keys = REPORT_KEYS + HIERARCHY[:level] + LABEL_KEYS
    return rows.groupBy(*keys).agg(*partial_measures()).select(*keys, *finish_measures())


def report_all_levels(rows: DataFrame) -> DataFrame:
    """All four levels with a ``level`` column; hierarchy columns a level does not group by are NULL."""
    base_keys = REPORT_KEYS + LABEL_KEYS
    fine = rows.groupBy(*base_keys, *HIERARCHY).agg(*partial_measures())
    sets = [base_keys + HIERARCHY[:k] for k in (3, 2, 1, 0)]
    rolled = fine.groupingSets(sets, *base_keys, *HIERARCHY).agg(
        *merge_partials(), *[F.grouping(h).alias(f"_g_{h}") for h in HIERARCHY])
    level = (F.lit(3) - sum(F.col(f"_g_{h}") for h in HIERARCHY)).cast("int")
    return rolled.select(level.alias("level"), *REPORT_KEYS, *HIERARCHY, *LABEL_KEYS, *finish_measures())


ALL_LEVEL_COLUMNS = ["level", *REPORT_KEYS, *HIERARCHY, *LABEL_KEYS, *MEASURE_COLUMNS]


def level_rows(all_levels: DataFrame, level: int) -> DataFrame:
    """The rows and columns of one level, taken from the all-level result."""
    keys = REPORT_KEYS + HIERARCHY[:level] + LABEL_KEYS
    return all_levels.where(F.col("level") == level).select(*keys, *MEASURE_COLUMNS)


def report_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of two all-level reports that differ: ``change`` is added, removed or changed, with hours on both sides."""
    keys = ["level", *REPORT_KEYS, *HIERARCHY, *LABEL_KEYS]

    def side(report: DataFrame, name: str) -> DataFrame:
        other = "after" if name == "before" else "before"
        measures = F.struct(*MEASURE_COLUMNS)
        return report.select(*keys, measures.alias(name), F.when(F.lit(False), measures).alias(other))

    both = side(before, "before").unionByName(side(after, "after")).groupBy(*keys).agg(
        F.max("before").alias("before"), F.max("after").alias("after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        *keys, change.alias("change"), F.col("before.hours_sum").alias("hours_before"), F.col("after.hours_sum").alias("hours_after"),
        F.col("before.viewer_hours_sum").alias("viewer_hours_before"), F.col("after.viewer_hours_sum").alias("viewer_hours_after"))
