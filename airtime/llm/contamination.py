"""Benchmark decontamination: find word windows of benchmark items inside training documents.

The items' windows of consecutive words form a hash set that every task receives. A document's windows
are looked up by hash, and each hit is confirmed on the words themselves. The set is sent in blocks of a
fixed size, so a benchmark of any size fits in a task's memory.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.llm.common import LETTERS_AND_DIGITS, hashed, stored, utf8, window_hashes

WINDOW_WORDS = 10
#: Windows of benchmark items that tasks hold at a time (about 150 bytes each).
BLOCK_WINDOWS = 400_000

FOUND = "struct<n_words:bigint,hits:array<struct<first:bigint,end:bigint>>,items:array<string>>"
_HITS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))


def _words(text: bytes) -> list[bytes]:
    return text.translate(LETTERS_AND_DIGITS).split()


def item_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                 size: int = WINDOW_WORDS, short_items: bool = True) -> DataFrame:
    """The distinct windows of each item: ``item`` (its id as text, null ids as ''), ``window``.

    An item of fewer words than ``size`` is one window, or none without ``short_items``; one without words has none.
    """
    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for value in utf8(texts):
            words = _words(value)
            length = min(size, len(words)) if short_items else size
            out.append([b" ".join(words[i:i + length]) for i in range(len(words) - length + 1)] if words else [])
        return pa.array(out, pa.list_(pa.binary()))

    return benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                            F.explode(cut(F.col(text))).alias("window")).distinct()


class WindowSet:
    """Benchmark windows by hash, with a small table of flags that turns most look-ups away."""

    def __init__(self, rows: list[tuple[str, bytes]]):
        items = defaultdict(list)
        for item, window in rows:
            items[bytes(window)].append(item)
        self.items = dict(items)
        self.lengths = sorted({w.count(b" ") + 1 for w in self.items})
        self.mask = np.uint64((1 << max(10, (16 * len(self.items)).bit_length())) - 1)
        self.flags = np.zeros(int(self.mask) + 1, bool)
        for window in self.items:
            words = window.split()
            self.flags[window_hashes(hashed(words), len(words)) & self.mask] = True

    def search(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie inside an occurrence of a window, and the items whose windows occur."""
        hit, found, hashes = np.zeros(len(words), bool), set(), hashed(words)
        for length in self.lengths:
            for i in np.flatnonzero(self.flags[window_hashes(hashes, length) & self.mask]).tolist():
                if items := self.items.get(b" ".join(words[i:i + length])):
                    hit[i:i + length] = True
                    found.update(items)
        return hit, found


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", size: int = WINDOW_WORDS, found: str = "benchmark_text",
                        block_windows: int = BLOCK_WINDOWS, short_items: bool = True) -> DataFrame:
    """Add the struct ``found``: ``n_words``, ``hits`` (word ranges, end exclusive) and ``items`` (ids as text, sorted).

    Every row of ``docs`` returns once with its own columns; a column already named ``found`` is replaced.
    Null and empty texts have no words and no hits. An empty benchmark hits nothing. ``short_items`` says whether
    items of fewer words than ``size`` are looked for, which any text may hold by chance. Between blocks of a
    large benchmark the documents are stored, so that no task holds two blocks.
    """
    spark = docs.sparkSession
    windows = stored(item_windows(benchmark, item_id, item_text, size, short_items), "benchmark-windows")
    blocks = max(1, -(-windows.count() // block_windows))
    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).collect()
        known = spark.sparkContext.broadcast(WindowSet([tuple(r) for r in rows]))
        before = F.lit(None).cast(FOUND) if block == 0 else F.col(found)
        docs = docs.withColumn(found, _search(known)(F.col(text), before))
        if block < blocks - 1:
            docs = stored(docs, "benchmark-block")
    return docs


def _search(known):
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        counts, hits, items = [], [], []
        for value, earlier in zip(utf8(texts), before):
            words = _words(value)
            hit, found = known.value.search(words)
            if earlier.is_valid:
                earlier = earlier.as_py()
                found.update(earlier["items"])
                for r in earlier["hits"]:
                    hit[r["first"]:r["end"]] = True
            edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist()
            counts.append(len(words))
            hits.append([{"first": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            items.append(sorted(found))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(hits, _HITS),
                                           pa.array(items, pa.list_(pa.string()))], ["n_words", "hits", "items"])
    return search


def hit_words(found: str = "benchmark_text") -> Column:
    """How many words of a document lie inside benchmark windows."""
    return F.aggregate(F.col(f"{found}.hits"), F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["first"])


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", text: str = "text",
                          **options) -> DataFrame:
    """Documents free of benchmark windows, with the columns they came with.

    ``remove="documents"`` drops every document with a hit; ``remove="spans"`` cuts the hit words out of the
    text, puts a line break in their place and keeps the rest, null texts included.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove is 'documents' or 'spans', not {remove!r}")
    found = "_benchmark_text"
    searched = find_benchmark_text(docs, benchmark, text=text, found=found, **options)
    if remove == "documents":
        return searched.where(F.size(f"{found}.hits") == 0).drop(found)

    @F.arrow_udf("string")
    def cut(texts: pa.Array, hits: pa.Array) -> pa.Array:
        return pa.array([_without(value, ranges.as_py()) for value, ranges in zip(utf8(texts), hits)], pa.string())

    clean = F.when(F.size(f"{found}.hits") > 0, cut(F.col(text), F.col(f"{found}.hits"))).otherwise(F.col(text))
    return searched.withColumn(text, clean).drop(found)


def _without(text: bytes, ranges: list[dict]) -> str:
    if not ranges:
        return text.decode()
    plain = np.frombuffer(text.translate(LETTERS_AND_DIGITS), np.uint8) != 32
    edges = np.flatnonzero(np.diff(plain, prepend=False, append=False))
    starts, ends, out, at = edges[::2], edges[1::2], [], 0
    for r in ranges:
        out.append(text[at:starts[r["first"]]])
        at = ends[r["end"] - 1]
    return b"\n".join([*out, text[at:]]).decode()
