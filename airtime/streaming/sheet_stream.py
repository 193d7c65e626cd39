"""Ingest audience workbooks continuously, as they land, with the same result as a one-shot ingest.

The delivered minutes are stored sliced by day. A micro-batch parses its rows, sends bad
rows to the quarantine table, and merges its valid rows into the days they touch: the
latest delivery of each minute wins, whatever order workbooks arrive in. Merging is
idempotent, so a replayed batch after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtime.operators.sheets import INGESTED_COLUMNS, is_valid_row, latest_delivery, parse_audience_sheet
from airtime.session import stored
from airtime.sources.store import ClientStore

QUARANTINE_BUCKETS = 16


class SheetState:
    """Stored result of the workbook stream: delivered minutes and quarantined rows."""

    def __init__(self, spark, root: str):
        self.days = ClientStore(spark, f"{root.rstrip('/')}/delivery", partition="day")
        self.bad = ClientStore(spark, f"{root.rstrip('/')}/quarantine", partition="bucket")

    def apply(self, rows: DataFrame) -> None:
        # Typing text cells takes far longer than reading them, and a few small files hold many rows: all cores share them.
        spread = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        parsed = stored(parse_audience_sheet(spread), "parsed-sheets")
        bad = (parsed.where(~is_valid_row()).select("workbook", "sheet_row", "modified_utc")
               .withColumn("bucket", F.pmod(F.xxhash64("workbook"), F.lit(QUARANTINE_BUCKETS))))
        # At most QUARANTINE_BUCKETS ids, and the calendar days of one batch, reach the driver.
        bad_buckets = [r["bucket"] for r in bad.select("bucket").distinct().collect()]
        if bad_buckets:
            prior = self.bad.read("quarantine").where(F.col("bucket").isin(bad_buckets)) \
                if self.bad.manifest("quarantine").get("schema") else bad.limit(0)
            self.bad.replace("quarantine", prior.unionByName(bad).dropDuplicates(["workbook", "sheet_row"]),
                             bad_buckets)

        day = F.datediff(F.col("event_date"), F.lit("1970-01-01").cast("date")).cast("long")
        valid = parsed.where(is_valid_row())
        won = latest_delivery(valid).withColumn("day", day)
        days = [r["day"] for r in valid.select(day.alias("day")).distinct().collect()]
        if not days:
            return
        if self.days.manifest("delivery").get("schema"):
            prior = self.days.read("delivery").where(F.col("day").isin(days))
            won = latest_delivery(prior.drop("day").unionByName(won.drop("day"))).withColumn("day", day)
        self.days.replace("delivery", won, days)

    def delivered(self) -> DataFrame:
        return self.days.read("delivery").select(*INGESTED_COLUMNS)

    def quarantined(self) -> DataFrame:
        return self.bad.read("quarantine").drop("bucket")


def start_sheet_stream(rows: DataFrame, state: SheetState, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``rows`` is a streaming DataFrame of decoded workbook rows."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch)

    writer = rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
