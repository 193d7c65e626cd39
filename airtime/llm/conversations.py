"""Collapse cumulative snapshots of conversations, then render what is left as training text.

Chat logs often store a conversation anew after every turn, so that most of them are beginnings of longer ones.
Each turn carries a hash of the conversation up to it. A conversation whose last hash is found at an earlier turn
of a longer one, or at the last turn of an equal one with a smaller id, adds nothing and goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.llm.common import stored

#: Turns that one task sorts at a time.
BLOCK_TURNS = 5_000
#: Turns per rendered row.
SEGMENT_TURNS = 256


def numbered_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text", block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Distinct turns with ``position`` (from 1) and ``h1``, ``h2``, a hash of the conversation up to the turn.

    A turn's contribution is hashed with its position, and contributions are combined by exclusive or. So long
    conversations are numbered and hashed in blocks of turn numbers, each continuing from the ones before it.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                        F.col(text).alias("text")).distinct()
    rows = rows.withColumn("block", F.coalesce(F.floor(F.col("turn") / block_turns), F.lit(-2 ** 40)))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")

    def carried(counted: DataFrame, **sums: Column) -> DataFrame:
        """What each block of a conversation continues from."""
        return counted.select(F.col("conv_id").alias("_conv"), F.col("block").alias("_block"),
                              *(F.coalesce(v, F.lit(0)).alias(k) for k, v in sums.items()))

    def joined(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, left.conv_id.eqNullSafe(F.col("_conv")) & (left.block == F.col("_block"))).drop("_conv", "_block")

    counts = rows.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("n"))
    placed = joined(rows, carried(counts, first=F.sum("n").over(before)))
    placed = placed.withColumn("position", F.col("first") + F.row_number().over(within)).drop("first")
    content = ("position", "role", "text", F.col("role").isNull(), F.col("text").isNull())
    placed = stored(placed.withColumn("g1", F.xxhash64(*content)).withColumn("g2", F.xxhash64(F.lit(1), *content)), "turns")
    blocks = placed.groupBy("conv_id", "block").agg(F.bit_xor("g1").alias("g1"), F.bit_xor("g2").alias("g2"))
    hashed = joined(placed, carried(blocks, p1=F.bit_xor("g1").over(before), p2=F.bit_xor("g2").over(before)))
    upto = Window.partitionBy("conv_id", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return hashed.select("conv_id", "turn", "role", "text", "position",
                         F.col("p1").bitwiseXOR(F.bit_xor("g1").over(upto)).alias("h1"),
                         F.col("p2").bitwiseXOR(F.bit_xor("g2").over(upto)).alias("h2"))


def maximal_conversations(numbered: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` of conversations that are no beginning or copy of another."""
    ends = numbered.groupBy("conv_id").agg(F.max(F.struct("position", "h1", "h2")).alias("end"))
    last = ends.select(F.col("conv_id").alias("_conv"), F.col("end.position").alias("_last"))
    earlier = (numbered.select("conv_id", "position", "h1", "h2")
               .join(last, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("position") < F.col("_last")), "left_semi")
               .select("position", "h1", "h2").distinct())
    first = ends.groupBy("end").agg(F.min("conv_id").alias("conv_id")).select("conv_id", "end.*")
    return first.join(earlier, ["position", "h1", "h2"], "left_anti").select("conv_id", F.col("position").alias("n_turns"))


def render_conversations(turns: DataFrame, segment_turns: int = SEGMENT_TURNS, **columns) -> DataFrame:
    """Maximal conversations as text: ``conv_id``, ``n_turns``, ``segment`` (from 0), ``text``.

    Each turn is written as ``<|role|>``, a line break, its text and ``<|end|>``; ``<|`` inside a text becomes
    ``< |``. A conversation of more than ``segment_turns`` turns goes on in further rows. Turns are ordered by
    turn number, then role and text, null first; repeated rows count once. A null role reads ``unknown``, a null
    text is empty, and turns without a conversation id form one conversation.
    """
    numbered = stored(numbered_turns(turns, **columns), "numbered-turns")
    kept = maximal_conversations(numbered).select(F.col("conv_id").alias("_conv"), "n_turns")
    safe = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    written = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), safe, F.lit("<|end|>\n"))
    return (numbered.join(kept, F.col("conv_id").eqNullSafe(F.col("_conv")))
            .withColumn("segment", F.floor((F.col("position") - 1) / segment_turns))
            .groupBy("conv_id", "n_turns", "segment")
            .agg(F.array_sort(F.collect_list(F.struct("position", written.alias("line")))).alias("lines"))
            .select("conv_id", "n_turns", "segment", F.array_join("lines.line", "").alias("text")))
