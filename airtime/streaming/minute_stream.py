"""Keep one client's minute model current while detections stream in.

Each micro-batch of ``client_hits`` rows is applied to a :class:`MinuteState`; the
streaming checkpoint records which input files were consumed, and re-applying a batch
after a failure is harmless, so a restart neither loses nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airtime.plans.incremental import MinuteState
from airtime.sources.tables import Sources


def start_minute_stream(src: Sources, deliveries: DataFrame, state: MinuteState, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``deliveries`` is a streaming DataFrame of ``client_hits`` rows."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        state.apply(src, batch)

    writer = deliveries.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
