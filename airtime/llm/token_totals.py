"""Token totals by source, language and tokenizer version, kept current by signed changes.

Each batch of changes is counted once and stored as additive differences: inserted rows count positive, deleted
rows negative, and a revised document is its old row deleted and its new row inserted. Totals are the sum of the
differences of all committed batches, so nothing stored is ever rewritten.
"""

from __future__ import annotations

import base64
import os
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.common import utf8
from airtime.session import new_token
from airtime.sources.store import _FS

#: How the byte-level vocabulary cuts text before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def count_tokens(spark: SparkSession, vocabulary: str):
    """A column function that counts the tokens of a text under a vocabulary of ranks (a .tiktoken file)."""
    with open(vocabulary, "rb") as lines:
        ranks = spark.sparkContext.broadcast({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})
    encodings = []

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        import tiktoken
        if not encodings:
            encodings.append(tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={}))
        return pa.array([len(encodings[0].encode_ordinary(value.decode())) for value in utf8(texts)], pa.int64())

    return count


class TokenTotals:
    """Committed differences under one folder that the whole cluster can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.files = spark, root.rstrip("/"), _FS(spark)

    def _committed(self) -> dict[str, str]:
        """Batch to the folder of its differences. Of two commits of one batch, the first is read."""
        out: dict[str, str] = {}
        for name in self.files.list_names(f"{self.root}/commits"):
            batch, _, attempt = name.rpartition("~")
            if batch:
                out.setdefault(batch, attempt)
        return out

    def commit(self, batch: str, changes: DataFrame, tokenizer: str, count) -> None:
        """Count a batch of changes and add it to the totals, unless a batch of that name is already in.

        ``changes`` has ``sign`` (1 for an inserted row, -1 for a deleted one; null counts as 1), ``text``,
        ``source`` and ``lang``. An interrupted commit leaves nothing visible, and a repeated one changes nothing.
        Null texts have no tokens; null sources and languages are groups of their own.
        """
        name = quote(batch, safe="")
        if name in self._committed():
            return
        attempt = new_token()
        sign = F.coalesce("sign", F.lit(1)).cast("bigint")
        counted = changes.select(sign.alias("sign"), "source", "lang", count("text").alias("tokens"))
        (counted.groupBy("source", "lang").agg(F.sum("sign").alias("documents"),
                                               F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
         .select("source", "lang", F.lit(tokenizer).alias("tokenizer"), "documents", "tokens")
         .write.parquet(f"{self.root}/changes/{attempt}"))
        self.files.publish_text(f"{self.root}/commits/{name}~{attempt}", "")

    def read(self) -> DataFrame:
        """``source``, ``lang``, ``tokenizer``, ``documents``, ``tokens``; groups whose rows are all deleted are gone."""
        paths = [f"{self.root}/changes/{attempt}" for attempt in self._committed().values()]
        rows = self.spark.read.schema(SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], SCHEMA)
        return (rows.groupBy("source", "lang", "tokenizer").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents <> 0 or tokens <> 0"))


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
