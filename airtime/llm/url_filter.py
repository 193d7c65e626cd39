"""URL allow and block rules answered by a cascade of Bloom filters.

A single Bloom filter knows every listed key but also accepts a few others. Since all keys that the corpus can
ask for are known, those false positives can be listed in a second filter, the listed keys that this one wrongly
accepts in a third, and so on until no errors are left. The cascade is exact for the whole corpus and a few bits
per listed key in size, so it travels inside the query instead of being joined to it.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.llm.common import stored

#: Rules beyond this number are joined instead: their filters would no longer fit into a query.
CASCADE_RULES = 1_000_000
ALLOW, BLOCK = "allow", "block"


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """All rules that would fit an address: its host and parent domains, each with every listed length of its path."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array_compact(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths)))
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p))))


@dataclass(frozen=True)
class BloomLevel:
    """One filter of a cascade: ``words`` of 64 bits, ``hashes`` probes per key, salted by ``seed``."""

    words: list[int]
    hashes: int
    seed: int

    @staticmethod
    def build(keys: DataFrame, count: int, false_rate: float, seed: int) -> "BloomLevel":
        hashes = max(1, round(-math.log2(false_rate)))
        size = -(-math.ceil(count * hashes / math.log(2)) // 64)
        bits = keys.select(F.explode(F.array(*(_probe(F.col("key"), seed, i, size) for i in range(hashes)))).alias("bit"))
        rows = (bits.groupBy((F.col("bit") / 64).cast("int").alias("word"))
                .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).collect())
        words = [0] * size
        for row in rows:
            words[row["word"]] = row["bits"]
        return BloomLevel(words, hashes, seed)

    def accepts(self, key: Column) -> Column:
        table = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")
        out = F.lit(True)
        for i in range(self.hashes):
            bit = _probe(key, self.seed, i, len(self.words))
            word = F.get(table, F.floor(bit / 64).cast("int"))
            out = out & (F.getbit(word, F.pmod(bit, F.lit(64)).cast("int")) == 1)
        return out


def _probe(key: Column, seed: int, i: int, words: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(seed * 64 + i)), F.lit(64 * words))


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomLevel]:
    """Filters that together tell the ``key`` values of ``listed`` from all others in ``universe``.

    The driver receives the filters only, about 1.5 bits per listed key and doubling of the universe.
    """
    inside = listed.select("key").distinct()
    outside = universe.select("key").distinct().join(inside, "key", "left_anti")
    levels, count, others = [], inside.count(), outside.count()
    while count:
        rate = 0.5 if levels else min(0.5, count / (others + 1) / math.sqrt(2))
        level = BloomLevel.build(inside, count, rate, len(levels) + 1)
        levels.append(level)
        inside, outside = stored(outside.where(level.accepts(F.col("key"))), "cascade"), inside
        count = inside.count()
    return levels


def in_cascade(levels: list[BloomLevel], key: Column) -> Column:
    """Whether a key of the universe is listed: the first filter that refuses it decides."""
    listed = F.lit(len(levels) % 2 == 1)
    for depth in range(len(levels) - 1, -1, -1):
        listed = F.when(~levels[depth].accepts(key), F.lit(depth % 2 == 1)).otherwise(listed)
    return listed


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW,
               most_rules: int = CASCADE_RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits its host and all subdomains if
    the address's path starts with the rule's. The longest fitting rule wins, then the one first in the alphabet;
    an address listed with both verdicts is blocked. Without a rule, ``rule`` is null and the verdict is
    ``default``. A null address, or one without ``://``, has an empty host and path. Existing columns of these
    names are replaced.
    """
    listed = stored(rules.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("key"), F.length("path").alias("path_length"),
        (F.col("verdict") == BLOCK).alias("blocks")).groupBy("key").agg(
            F.max("path_length").alias("path_length"), F.max("blocks").alias("blocks")), "url-rules")
    lengths = sorted(r[0] for r in listed.select("path_length").distinct().collect())
    addressed = pages.withColumn("host", url_host(url)).withColumn("path", url_path(url))
    if not lengths:
        return addressed.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit(default))
    keys = rule_keys(F.col("host"), F.col("path"), lengths)
    if listed.count() > most_rules:
        return _judge_by_join(addressed, keys, listed, default)
    universe = stored(addressed.select("host", "path").distinct().select(F.explode(keys).alias("key")).distinct(), "url-keys")
    known = build_cascade(listed, universe)
    blocked = build_cascade(listed.where("blocks"), listed)
    ordered = F.array_sort(F.transform(F.filter(keys, lambda k: in_cascade(known, k)),
                                       lambda k: F.struct((-F.length(k)).alias("n"), k.alias("key"))))
    rule = F.get(ordered, F.lit(0))["key"]
    judged = addressed.withColumn("rule", rule)
    verdict = F.when(F.col("rule").isNull(), F.lit(default)).when(in_cascade(blocked, F.col("rule")), F.lit(BLOCK))
    return judged.withColumn("verdict", verdict.otherwise(F.lit(ALLOW)))


def _judge_by_join(addressed: DataFrame, keys: Column, listed: DataFrame, default: str) -> DataFrame:
    """The same verdicts for lists too long for a cascade: distinct addresses are joined to the rules."""
    hits = (addressed.select("host", "path").distinct().select("host", "path", F.explode(keys).alias("key"))
            .join(listed, "key").groupBy("host", "path")
            .agg(F.min(F.struct((-F.length("key")).alias("n"), "key", "blocks")).alias("hit"))
            .select(F.col("host").alias("_host"), F.col("path").alias("_path"), "hit"))
    found = addressed.join(hits, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
    verdict = F.when(F.col("hit").isNull(), F.lit(default)).when(F.col("hit.blocks"), F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return found.withColumn("rule", F.col("hit.key")).withColumn("verdict", verdict).drop("_host", "_path", "hit")
