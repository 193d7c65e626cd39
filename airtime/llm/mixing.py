"""Mix sources to target weights: random order within each source, prefix sums of sizes, exact cuts.

Every document gets a pseudo-random key from its id. Within a source, documents sorted by key are taken
until the source's budget of words is used up; a budget above the source's size repeats it. The sorted
order is cut into key ranges, so the prefix sums of a huge source run in many tasks: sums within a range,
plus the total of the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
#: Documents of a source that one task sorts.
RANGE_ROWS = 2_000


def count_words(text: str | Column) -> Column:
    """Words between white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, source: str, size: str, weights: tuple[float, ...] = WEIGHTS,
                   share: float = 1.5, most_epochs: float = 2.0) -> DataFrame:
    """One row per source: ``source``, ``source_rows``, ``source_size``, ``target``.

    Sources in code-point order, null last, get the weights in turn and divide ``share`` times the total
    size. No target exceeds ``most_epochs`` times its source; the excess goes to the others by weight. That
    ends with a common rate per unit of weight, found in one pass over the sources sorted by the rate at
    which each is full. Only this table, one row per source, is sorted as a whole.
    """
    totals = sized.groupBy(F.col(source).alias("source")).agg(
        F.count(F.lit(1)).alias("source_rows"), F.sum(size).cast("bigint").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    full = totals.withColumn("weight", turn).withColumn("most", F.col("source_size") * F.lit(most_epochs))
    everyone = Window.partitionBy(F.lit(0))
    by_rate = everyone.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    budget = F.least(F.sum("source_size").over(everyone) * F.lit(share), F.sum("most").over(everyone))
    fuller = F.coalesce(F.sum("most").over(by_rate.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_rate.rowsBetween(0, Window.unboundedFollowing))
    rated = full.withColumn("rate", (budget - fuller) / open_weight)
    fits = F.when(F.col("rate") * F.col("weight") <= F.col("most"), F.col("rate"))
    common = F.coalesce(F.max(fits).over(everyone), F.lit(float("inf")))
    return rated.select("source", "source_rows", "source_size",
                        F.least(F.col("most"), common * F.col("weight")).alias("target"))


def source_cuts(sized: DataFrame, doc_id: str, source: str, size: str, seed: int = 0,
                range_rows: int = RANGE_ROWS, **targets) -> DataFrame:
    """One row per document with what the mix takes of it.

    Columns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` (words, repeats counted).
    ``sized`` is read several times; pass a stored table. The taken words of a source add up to its target,
    rounded down: the last document is taken in part.
    """
    rows = sized.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.col(size).alias("size"))
    goals = source_targets(rows, "source", "size", **targets)
    key = F.xxhash64(F.col("doc_id"), F.lit(seed))
    # A hash is spread evenly, so equal ranges of keys hold equal shares of a source.
    ranges = F.ceil(F.col("source_rows") / range_rows)
    placed = (_on_source(rows, goals).withColumn("key", key)
              .withColumn("range", F.floor((F.col("key") / F.lit(2.0 ** 64) + 0.5) * ranges)))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("source", "range").agg(F.sum("size").alias("range_size")).select(
        F.col("source").alias("_source"), F.col("range").alias("_range"),
        F.coalesce(F.sum("range_size").over(before), F.lit(0)).alias("offset"))
    within = (Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    start = F.col("offset") + F.sum("size").over(within) - F.col("size")
    epochs = F.floor(F.try_divide(F.col("target"), F.col("source_size")))
    rest = F.floor(F.col("target")) - epochs * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return (placed.join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
            .withColumn("taken", F.coalesce(epochs * F.col("size") + part, F.lit(0)).cast("bigint"))
            .select("doc_id", "source", "size", "source_size", "target", "taken"))


def _on_source(rows: DataFrame, goals: DataFrame) -> DataFrame:
    goals = goals.withColumnRenamed("source", "_source")
    return rows.join(goals, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def first_words(text: str | Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word."""
    pieces = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    return F.array_join(F.slice(pieces, F.lit(1), count.cast("int")), "")


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its own columns and ``epoch`` (from 1).

    The document at a source's cut is shortened to the words that still fit. Documents without words are
    left out: they add nothing to a budget. Rows equal in id, source and size are taken alike, as often as the
    first of them; null ids and sources are values like others. An existing column ``epoch`` is replaced.
    """
    sized = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                               count_words(text).alias("size")), "mix-sizes")
    takes = (source_cuts(sized, "doc_id", "source", "size", **options).where("taken > 0")
             .groupBy(F.col("doc_id").alias("_doc"), F.col("source").alias("_source"), F.col("size").alias("_size"))
             .agg(F.max("taken").alias("_taken")))
    same = (docs[doc_id].eqNullSafe(F.col("_doc")) & docs[source].eqNullSafe(F.col("_source"))
            & (count_words(docs[text]) == F.col("_size")))
    left = F.col("_taken") - (F.col("epoch") - 1) * F.col("_size")
    shorter = F.when(left < F.col("_size"), first_words(text, left)).otherwise(F.col(text))
    return (docs.join(takes, same)
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")).cast("int"))))
            .withColumn(text, shorter).drop("_doc", "_source", "_size", "_taken"))
