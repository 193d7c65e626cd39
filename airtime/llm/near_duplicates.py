"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Under each of a number of random permutations both the smallest
and the largest value are kept: each agrees between two documents with a probability equal to their Jaccard
similarity, so one hash evaluation gives two signature values. Groups of signature values (bands) bring
similar documents into common buckets. Links are confirmed on the full sets, and linked documents form
components.

Buckets of heavily copied text can hold a large part of a corpus, so pairs are never listed within them:

1. Documents with equal sets are one class, and only one document of a class goes on.
2. In each bucket, every document is compared with one hub, the one that shares most buckets with others.
3. Documents of buckets that the hub does not connect are compared across components if they have one of their
   rarest shingles in common, which every similar pair has. Its place in both sets, and a bit sketch of each, bound how much
   the two can share and discard pairs before they become rows. No link is lost by it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from airtime.llm.common import hashed, stored, utf8, window_hashes

BAND_VALUES = 5
#: Chance that no band brings together two documents exactly at the threshold.
MISS = 1e-5
SKETCH_WORDS = 8
COUNTER_BITS = 20


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text; a text of fewer words is one shingle."""
    words = hashed(text.lower().split())
    return np.unique(window_hashes(words, min(shingle_words, len(words))))


def band_count(similarity: float) -> int:
    """Bands needed to miss a pair at the threshold with a probability of at most ``MISS``; an even number."""
    bands = math.log(MISS) / math.log1p(-similarity ** BAND_VALUES) if similarity < 1 else 1
    return 2 * math.ceil(bands / 2)


class MinMaxHash:
    """Signature bands of a shingle set: the smallest and largest value under each permutation."""

    def __init__(self, bands: int):
        random = np.random.default_rng(20)
        half = bands * BAND_VALUES // 2
        self.factors = random.integers(0, 2 ** 63, half, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.offsets = random.integers(0, 2 ** 63, half, dtype=np.uint64)[:, None]

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        low, high = None, None
        for start in range(0, len(shingles), 4096):
            values = np.multiply.outer(self.factors, shingles[start:start + 4096]) + self.offsets
            least, most = values.min(axis=1), values.max(axis=1)
            low, high = (least, most) if low is None else (np.minimum(low, least), np.maximum(high, most))
        signature = np.concatenate([low, high]).reshape(-1, BAND_VALUES)
        out = np.arange(len(signature), dtype=np.uint64)
        for k in range(BAND_VALUES):
            out = (out ^ signature[:, k]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(32)
        return out.view(np.int64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that each flip once per shingle hashed to them. Two sketches differ in at most as many bits as the sets do in shingles."""
    bits = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame, doc_id: str, text: str, shingle_words: int, similarity: float) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the set, ``bands`` and ``sketch``; the last three null for an empty set."""
    hasher = MinMaxHash(band_count(similarity))

    @F.arrow_udf("struct<n_shingles:bigint,digest:binary,bands:array<bigint>,sketch:array<bigint>>")
    def sign(texts: pa.Array) -> pa.Array:
        counts, digests, bands, sketches = [], [], [], []
        for value in utf8(texts):
            shingles = shingle_set(value, shingle_words)
            some = len(shingles) > 0
            counts.append(len(shingles))
            digests.append(xxh3_128_digest(shingles) if some else None)
            bands.append(hasher.bands(shingles) if some else None)
            sketches.append(parity_sketch(shingles) if some else None)
        longs = pa.list_(pa.int64())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, longs),
             pa.array(sketches, longs)], ["n_shingles", "digest", "bands", "sketch"])

    return docs.select(F.col(doc_id).alias("doc_id"), sign(F.col(text)).alias("s")).select("doc_id", "s.*")


def _bucket_members(classes: DataFrame) -> DataFrame:
    """One row per document and bucket, for buckets of two documents or more."""
    placed = classes.select("node", "n_shingles", "sketch", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return placed.join(shared, "bucket")


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Each bucket member with the bucket's hub, the member with most company over all its buckets."""
    company = members.groupBy("node").agg(F.sum("members").alias("company"))
    hubs = (members.join(company, "node").groupBy("bucket")
            .agg(F.max(F.struct("company", "node", "n_shingles", "sketch")).alias("hub"))
            .select("bucket", F.col("hub.node").alias("b"), F.col("hub.n_shingles").alias("b_shingles"),
                    F.col("hub.sketch").alias("b_sketch")))
    return members.join(hubs, "bucket").where("node <> b").withColumnsRenamed(
        {"node": "a", "n_shingles": "a_shingles", "sketch": "a_sketch"})


def _may_link(similarity: float) -> Column:
    """False only for pairs whose sizes or sketches rule out the similarity."""
    differing = sum((F.bit_count(F.col("a_sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(SKETCH_WORDS)),
                    F.lit(0))
    most = (F.col("a_shingles") + F.col("b_shingles")) * F.lit((1 - similarity) / (1 + similarity) + 1e-9)
    return (F.abs(F.col("a_shingles") - F.col("b_shingles")) <= most) & (differing <= most)


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) whose full sets reach the similarity, compared in whole percent."""
    pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set")), "b"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    return both.where(100 * common >= round(100 * similarity) * (F.size("a_set") + F.size("b_set") - common)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component``: the smallest node reachable over the links (a, b), for every linked node.

    Each step points every node's larger neighbours, then every node and its smaller neighbours, at the
    smallest of them, until nothing changes. Steps are stored, so a lost executor costs one step at most.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    state = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")))
    seen, now = None, edges.select(state).first()[0]
    while now != seen:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.unionByName(least.select("a", F.col("low").alias("b"))).distinct(), "links")
        seen, now = now, edges.select(state).first()[0]
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5,
                     similarity: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, the smallest id in its group.

    A document that resembles no other, and one without words, is a group of its own. Words are separated by
    white space and compared with A-Z in lower case. Rows that share an id belong to one group. Rows without
    an id get a null component.
    """
    signed = stored(signatures(docs, doc_id, text, shingle_words, similarity), "signatures")
    known = signed.where("n_shingles > 0 and doc_id is not null")
    classes = stored(known.groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "sketch", "bands")).alias("s"))
                     .select("digest", F.col("s.doc_id").alias("node"), "s.n_shingles", "s.sketch", "s.bands"), "classes")
    members = stored(_bucket_members(classes), "buckets")

    @F.arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(value, shingle_words).view(np.int64) for value in utf8(texts)], pa.list_(pa.int64()))

    hub_pairs = _hub_pairs(members).where(_may_link(similarity)).select("a", "b").distinct()
    pairs = stored(hub_pairs, "pairs")
    sets = _sets_of(docs, doc_id, text, classes, members, shingles)
    links = stored(_confirmed(pairs, sets, similarity).unionByName(_ties_of_repeated_ids(known, classes)), "links")
    grouped = components(links)
    if not (opened := stored(_open_documents(members, grouped), "open-documents")).isEmpty():
        rest = stored(_pairs_across(opened, sets, similarity), "pairs")
        grouped = components(links.unionByName(_confirmed(rest, sets, similarity)))
    found = (classes.select("digest", "node").join(grouped, "node", "left")
             .select("digest", F.coalesce("component", "node").alias("component_id")))
    return signed.join(found, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _ties_of_repeated_ids(known: DataFrame, classes: DataFrame) -> DataFrame:
    """Links (a, b) from an id that several different sets share to the classes of all of them."""
    several = known.groupBy("doc_id").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low <> high")
    return (known.select("doc_id", "digest").join(several.select("doc_id"), "doc_id").join(classes.select("digest", "node"), "digest")
            .select(F.col("doc_id").alias("a"), F.col("node").alias("b")))


def _sets_of(docs: DataFrame, doc_id: str, text: str, classes: DataFrame, members: DataFrame, shingles) -> DataFrame:
    """The full shingle sets of the documents that share a bucket with another."""
    wanted = members.select("node").distinct()
    rows = docs.select(F.col(doc_id).alias("node"), F.col(text).alias("text")).join(wanted, "node", "left_semi")
    return stored(rows.select("node", shingles("text").alias("shingles")), "shingle-sets")


def _open_documents(members: DataFrame, grouped: DataFrame) -> DataFrame:
    """``node``, ``component``, ``sketch`` of documents in buckets that still hold several components."""
    labelled = members.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return (labelled.join(mixed.where("low <> high").select("bucket"), "bucket").groupBy("node")
            .agg(F.first("component").alias("component"), F.first("sketch").alias("sketch")))


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles.view(np.uint64) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How often shingles occur, in 2^20 counters that shingles share by hash; the driver receives no more than these."""
    def count(batches):
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            found = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            np.add.at(counts, _slots(found), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])

    rows = sets.select("shingles").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << COUNTER_BITS, np.int64)
    out[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return out


def rarest(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, so many that two sets of the given similarity have one of them in common.

    Similar sets share at least ``percent`` of either set, so at most the rest can come before the first common one.
    """
    keep = len(shingles) + percent * len(shingles) // -100 + 1
    return shingles[np.lexsort((shingles, counts[_slots(shingles)]))[:keep]]


def _pairs_across(opened: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Possible links between components: documents that have one of their rarest shingles in common.

    Of two similar documents, the smaller has their rarest common shingle among still fewer of its own: it cannot lack more
    than the two sets may differ in. Text that many documents share is frequent, so it is hardly ever among those few, and
    only they are looked up. Where two documents meet, the shingles left after that place bound what else they can share; at
    their rarest common shingle this is exact. Neither test loses a similar pair. Members of the largest component at a
    shingle are not paired with each other.
    """
    rows = sets.join(opened.select("node", "component"), "node")
    counts = sets.sparkSession.sparkContext.broadcast(shingle_counts(rows))
    percent = round(100 * similarity)

    @F.arrow_udf("array<bigint>")
    def rare(found: pa.Array) -> pa.Array:
        return pa.array([rarest(s.values.to_numpy(), counts.value, percent) for s in found], pa.list_(pa.int64()))

    postings = stored(rows.select("node", "component", F.size("shingles").alias("shingles"),
                                  F.posexplode(rare("shingles")).alias("place", "shingle")), "rare-shingles")
    largest = (postings.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("shingle").agg(F.max(F.struct("n", "component")).alias("top"), F.count(F.lit(1)).alias("several"))
               .where("several > 1").select("shingle", F.col("top.component").alias("main")))
    met = stored(postings.join(largest, "shingle").join(opened.select("node", "sketch"), "node")
                 .withColumn("is_main", F.col("component") == F.col("main")), "rare-shingles")
    a, b = (met.select("shingle", *(F.col(c).alias(f"{side}_{c}") for c in ("node", "component", "shingles", "place", "sketch", "is_main")))
            for side in "ab")
    # With equal sizes, two sets of n shingles share at least 2 n p / (100 + p).
    a = a.where((100 + percent) * (F.col("a_shingles") - F.col("a_place")) >= 2 * percent * F.col("a_shingles"))
    left = F.least(F.col("a_shingles") - F.col("a_place"), F.col("b_shingles") - F.col("b_place"))
    may_link = ((F.col("a_component") != F.col("b_component")) & (F.col("a_shingles") <= F.col("b_shingles"))
                & ((100 + percent) * left >= percent * (F.col("a_shingles") + F.col("b_shingles"))) & _may_link(similarity))
    pairs = (a.where("not a_is_main").join(b, "shingle").where(may_link)
             .unionByName(a.where("a_is_main").join(b.where("not b_is_main"), "shingle").where(may_link)))
    return pairs.select(F.greatest("a_node", "b_node").alias("a"), F.least("a_node", "b_node").alias("b")).distinct()


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group, the one with the smallest id, with the columns it came with.

    Of rows that share an id, one stays. Rows without
    an id cannot be told apart from their group and stay as they are.
    """
    groups = duplicate_groups(docs, doc_id, text, **options)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_gone"))
    rest = docs.join(gone, docs[doc_id] == F.col("_gone"), "left_anti")
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return rest
    twice = repeated.select(F.col("doc_id").alias("_twice"))
    once = rest.join(twice, rest[doc_id] == F.col("_twice"), "left_anti")
    first = rest.join(twice, rest[doc_id] == F.col("_twice"), "left_semi")
    return once.unionByName(first.dropDuplicates([doc_id]))
