"""Overlap removal: one detection keeps each market, channel and minute.

The winner of a group has the most seconds on air, ties going to the lower client id
and then the lower hit id. Selection is ``row_number() == 1`` over a window, which
Spark plans with a partial ``WindowGroupLimit`` before the shuffle: each map task
forwards at most one row per group, so a hot channel-minute cannot overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.timefns import date_of

GROUP_KEYS = ["market_name", "channel", "event_datetime"]


def group_keys(rows: DataFrame) -> list[str]:
    """The keys of a contested minute. Rows that lie together by ``hour`` have it too, so Spark leaves them where they are."""
    return [*GROUP_KEYS, *[c for c in rows.columns if c == "hour"]]


def _winner_order(seconds: str = "detection_seconds", with_client: bool = True):
    order = [F.col(seconds).desc_nulls_last()]
    if with_client:
        order.append(F.col("client_id").asc())
    order.append(F.col("client_hit_id").asc())
    return order


def keep_winners(rows: DataFrame, keys: list[str], seconds: str = "detection_seconds",
                 with_client: bool = True) -> DataFrame:
    """Keep the best row of each group of ``keys``; rows without a minute are left alone.

    A row without a minute gets a group of its own (its hit id and bounds join the window
    key), so one window pass handles both kinds of row and the input is read once.
    """
    solo = F.when(F.col("event_datetime").isNull(),
                  F.struct(F.col("client_hit_id"), F.col("local_start"), F.col("local_stop")))
    w = Window.partitionBy(*keys, "_solo").orderBy(*_winner_order(seconds, with_client))
    return (rows.withColumn("_solo", solo)
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .drop("_rn", "_solo"))


def resolve_overlaps(rows: DataFrame, scope: str = "global") -> DataFrame:
    """Overlap selection per market, channel and minute; ``scope="client"`` adds the client key."""
    if scope not in ("global", "client"):
        raise ValueError(f"unknown scope {scope!r}")
    keys = (["client_id"] if scope == "client" else []) + group_keys(rows)
    return keep_winners(rows, keys, with_client=scope == "global")


def drop_boundary_minutes(rows: DataFrame) -> DataFrame:
    """Remove rows whose stop instant is exactly the minute; rows with a NULL side stay."""
    return rows.where(~F.coalesce(F.col("local_stop") == F.col("event_datetime"), F.lit(False)))


def minute_model(rows: DataFrame, exact_seconds: bool = False, scope: str = "global") -> DataFrame:
    """Overlap selection then boundary delete; with ``exact_seconds`` the delete runs first."""
    if exact_seconds:
        return resolve_overlaps(drop_boundary_minutes(rows), scope)
    return drop_boundary_minutes(resolve_overlaps(rows, scope))


def resolve_overlaps_by_country(rows: DataFrame) -> DataFrame:
    """Earlier overlap removal on raw country, channel and minute, then the boundary delete."""
    best = keep_winners(rows, ["country", "channel", "event_datetime"], seconds="viewer_seconds",
                        with_client=False)
    return drop_boundary_minutes(best)


def _per_group_client(rows: DataFrame) -> DataFrame:
    """Rows per group and client, with the client's best row; one pass with partial aggregation.

    The best row is the smallest (-seconds, client id, hit id), so the smallest of these
    over a group's clients is the group's winner. A group has at most one row per client
    here, so the windows over this result stay small however hot the channel-minute is.
    """
    best = F.min(F.struct((-F.col("detection_seconds")).alias("neg"), F.col("client_id").alias("c"),
                          F.col("client_hit_id").alias("h")))
    keys = group_keys(rows)
    per = (rows.where(F.col("event_datetime").isNotNull())
           .groupBy(*keys, "client_id").agg(F.count(F.lit(1)).alias("_n"), best.alias("_best")))
    w = Window.partitionBy(*keys)
    return (per.withColumn("_winner", F.min("_best").over(w))
            .withColumn("_rows", F.sum("_n").over(w))
            .withColumn("_clients", F.count(F.lit(1)).over(w)))


def overlap_conflicts(rows: DataFrame) -> DataFrame:
    """Groups claimed by two or more rows, with their size and the winning detection."""
    per = _per_group_client(rows)
    return (per.where((F.col("_rows") >= 2) & (F.col("client_id") == F.col("_winner.c")))
            .select(*GROUP_KEYS, F.col("_rows").cast("long").alias("competing_rows"),
                    F.col("_clients").cast("long").alias("competing_clients"),
                    F.col("_winner.c").alias("winner_client_id"), F.col("_winner.h").alias("winner_client_hit_id")))


def cross_client_evictions(rows: DataFrame) -> DataFrame:
    """Rows each client loses to each other client's winners."""
    per = _per_group_client(rows)
    return (per.where(F.col("client_id") != F.col("_winner.c"))
            .groupBy(F.col("_winner.c").alias("winner_client_id"), F.col("client_id").alias("evicted_client_id"))
            .agg(F.sum("_n").cast("long").alias("minutes")))


def client_share_of_minutes(kept: DataFrame) -> DataFrame:
    """Each client's share of the kept minutes of a market, channel and day."""
    per_client = (kept.groupBy("market_name", "channel", date_of("event_datetime").alias("day"), "client_id")
                  .agg(F.count(F.lit(1)).alias("minutes")))
    w = Window.partitionBy("market_name", "channel", "day")
    return per_client.withColumn("share", (F.col("minutes") / F.sum("minutes").over(w)).cast("double"))
