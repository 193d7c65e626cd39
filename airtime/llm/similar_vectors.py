"""Near-duplicate embeddings: vectors whose cosine reaches a threshold, and the groups they form.

Lattice hashing (``lattice``) brings close vectors into common cells. A cell can hold a large part of a table, so pairs of
vectors are never listed within it:

1. Equal vectors are one node, and only nodes go on.
2. Nodes within half the threshold's angle of a common centre are all linked with each other, by the triangle inequality.
   Such a core is counted, not compared. The centre of a cell is the node that meets most others.
3. Cores that share a cell are compared vector by vector, in blocks of bounded size that return only counts.

A bit sketch of each vector rejects far candidates before their vectors are fetched. All links counted are exact: they are
decided by the cosine in double precision or follow from it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from xxhash import xxh3_128_digest

from airtime.llm.common import finite_vectors, stored
from airtime.llm.lattice import LatticeTables
from airtime.llm.near_duplicates import components

SKETCH_WORDS = 4
#: Standard deviations by which a sketch may exceed its expected difference; beyond lies less than one pair in 10^8.
SKETCH_MARGIN = 6
BLOCK = 256


def unit_vectors(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; rows of zeros become NaN."""
    with np.errstate(invalid="ignore", divide="ignore"):
        scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        return scaled / np.sqrt((scaled ** 2).sum(axis=1, keepdims=True))


def _sketches(unit: np.ndarray) -> np.ndarray:
    """The side of each random plane that a vector is on, as bits: two vectors differ in the share angle / 180 degrees."""
    planes = np.random.default_rng(1).normal(size=(unit.shape[1], 64 * SKETCH_WORDS)).astype(np.float32)
    return np.packbits(unit.astype(np.float32) @ planes > 0, axis=1).view(np.int64)


def _within(a: str, b: str, angle: float) -> Column:
    """Whether two sketches may belong to vectors at most ``angle`` apart."""
    bits, share = 64 * SKETCH_WORDS, min(angle / math.pi, 0.5)
    most = bits if share == 0.5 else bits * share + SKETCH_MARGIN * math.sqrt(bits * share * (1 - share)) + 1
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_WORDS)), F.lit(0)) <= most


def _hashed(rows: DataFrame, vec_id: str, vector: str, similarity: float) -> DataFrame:
    """``vec_id``, ``vector`` and, for vectors that can be compared, ``node`` (a digest), ``cells`` and ``sketch``."""
    tables = LatticeTables(rows.count(), similarity)

    @F.arrow_udf("struct<node:binary,cells:array<bigint>,sketch:array<bigint>>")
    def place(vectors: pa.Array) -> pa.Array:
        nodes, cells, sketches = ([None] * len(vectors) for _ in range(3))
        for places, matrix in finite_vectors(vectors):
            matrix = matrix + 0.0  # -0.0 becomes 0.0
            some = matrix.any(axis=1)
            unit = unit_vectors(matrix[some])
            for at, row, own, bits in zip(places[some], matrix[some], tables.cells(unit), _sketches(unit)):
                nodes[at], cells[at], sketches[at] = xxh3_128_digest(row), own, bits
        longs = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array(nodes, pa.binary()), pa.array(cells, longs), pa.array(sketches, longs)],
                                          ["node", "cells", "sketch"])

    return rows.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), place(vector).alias("p")).select("vec_id", "vector", "p.*")


def _single(vectors: pa.Array) -> np.ndarray:
    """The unit vectors of an array without gaps, all of one length."""
    return unit_vectors(next(finite_vectors(vectors))[1])


@F.arrow_udf(DoubleType())
def _cosine(a: pa.Array, b: pa.Array) -> pa.Array:
    out = np.empty(len(a))
    for (places, ours), (_, theirs) in zip(finite_vectors(a), finite_vectors(b)):
        out[places] = (unit_vectors(ours) * unit_vectors(theirs)).sum(axis=1)
    return pa.array(out)


def _centres(near: DataFrame, vectors: DataFrame, similarity: float) -> DataFrame:
    """For each node of the pairs (node, company, centre), the centre with most company among those close enough."""
    least = math.cos(math.acos(similarity) / 2) + 1e-12
    close = (near.join(vectors, "node").join(vectors.select(F.col("node").alias("centre"), F.col("vector").alias("other")), "centre")
             .where(_cosine("vector", "other") >= least))
    return close.groupBy("node").agg(F.max(F.struct("company", "centre")).alias("c")).select("node", "c.company", "c.centre")


def _cores(members: DataFrame, vectors: DataFrame, similarity: float) -> DataFrame:
    """``node``, ``core``: each member's centre, or the node itself where none is close enough."""
    half = math.acos(similarity) / 2
    company = members.groupBy("node").agg(F.sum("members").alias("company"))
    heads = (members.join(company, "node").groupBy("cell").agg(F.max(F.struct("company", "node", "sketch")).alias("h"))
             .select("cell", "h.company", F.col("h.node").alias("centre"), F.col("h.sketch").alias("centre_sketch")))
    near = (members.join(heads, "cell").where((F.col("node") != F.col("centre")) & _within("sketch", "centre_sketch", half))
            .select("node", "company", "centre").distinct())
    first = stored(_centres(near, vectors, similarity), "centres")
    # A centre may have a busier centre itself. Its members move there if that is close enough, so a dense group has one core.
    beyond = first.select(F.col("node").alias("centre"), F.col("company").alias("more"), F.col("centre").alias("next"))
    further = _centres(first.join(beyond, "centre").select("node", F.col("more").alias("company"), F.col("next").alias("centre")),
                       vectors, similarity).select("node", F.col("centre").alias("further"))
    return (company.select("node").join(first.select("node", "centre"), "node", "left").join(further, "node", "left")
            .select("node", F.coalesce("further", "centre", "node").alias("core")))


def _links_between(pairs: DataFrame, cores: DataFrame, nodes: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Links between different cores: their number by node, and the pairs of cores that have any."""
    involved = cores.join(pairs.select(F.explode(F.array("a", "b")).alias("core")).distinct(), "core", "left_semi")
    blocks = involved.groupBy("core").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    packed = (involved.join(blocks, "core").join(nodes.select("node", "copies", "vector"), "node")
              .groupBy("core", F.expr("pmod(xxhash64(node), blocks)").alias("block"))
              .agg(F.collect_list(F.struct("node", "copies", "vector")).alias("rows")))
    packed = stored(packed.select("core", "rows.node", "rows.copies", "rows.vector"), "vector-blocks")

    @F.arrow_udf("struct<a:array<bigint>,b:array<bigint>>")
    def count(a: pa.Array, b: pa.Array, a_copies: pa.Array, b_copies: pa.Array) -> pa.Array:
        ours, theirs = [], []
        for x, y, x_copies, y_copies in zip(a, b, a_copies, b_copies):
            linked = _single(x.values) @ _single(y.values).T >= similarity
            ours.append(linked @ y_copies.values.to_numpy())
            theirs.append(x_copies.values.to_numpy() @ linked)
        longs = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array(ours, longs), pa.array(theirs, longs)], ["a", "b"])

    a, b = (packed.select(*(F.col(c).alias(side if c == "core" else f"{side}_{c}") for c in packed.columns)) for side in "ab")
    counted = stored(pairs.join(a, "a").join(b, "b").select(
        "a", "b", "a_node", "b_node", count("a_vector", "b_vector", "a_copies", "b_copies").alias("n")), "vector-links")
    both = F.concat(F.arrays_zip(F.col("a_node").alias("node"), F.col("n.a").alias("links")),
                    F.arrays_zip(F.col("b_node").alias("node"), F.col("n.b").alias("links")))
    by_node = counted.select(F.explode(both).alias("x")).groupBy("x.node").agg(F.sum("x.links").alias("between"))
    return by_node, counted.where(F.exists("n.a", lambda x: x > 0)).select("a", "b").distinct()


def similar_groups(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", similarity: float = 0.95) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, the other vectors with at least this cosine, and ``component_id``, the
    smallest id reachable over links.

    Vectors that are null, empty, zero or have a null or non-finite entry, and vectors of different lengths, are not linked.
    Rows that repeat an id are vectors of their own. Rows without an id link like others but give no group its id. Two vectors
    exactly at the threshold are missed with a chance of 0.1% unless others connect them; closer ones hardly ever.
    """
    placed = stored(_hashed(rows, vec_id, vector, similarity), "placed-vectors")
    nodes = stored(placed.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"),
        F.first(F.struct("vector", "cells", "sketch")).alias("v")).select("node", "copies", "least", "v.*"), "vectors")
    vectors = nodes.select("node", "vector")

    spread = nodes.select("node", "sketch", F.explode("cells").alias("cell"))
    shared = spread.groupBy("cell").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stored(spread.join(shared, "cell"), "cells")
    cores = stored(_cores(members, vectors, similarity), "cores")

    spots = (members.select("cell", "node").join(cores, "node").select("cell", "core").distinct()
             .join(nodes.select(F.col("node").alias("core"), "sketch"), "core"))
    a, b = (spots.select("cell", F.col("core").alias(side), F.col("sketch").alias(f"{side}_sketch")) for side in "ab")
    # Linked members of two cores are an angle apart, and each at most half of it from its centre.
    pairs = stored(a.join(b, "cell").where((F.col("a") < F.col("b")) & _within("a_sketch", "b_sketch", 2 * math.acos(similarity)))
                   .select("a", "b").distinct(), "core-pairs")
    between, linked = _links_between(pairs, cores, nodes, similarity)

    # All sides of the joins below are stored, so that these can split a core or component with a large part of all vectors.
    grouped = stored(nodes.select("node", "copies", "least").join(cores, "node", "left").withColumn("core", F.coalesce("core", "node"))
                     .join(components(linked).withColumnRenamed("node", "core"), "core", "left")
                     .withColumn("component", F.coalesce("component", "core")), "vector-groups")
    sizes = stored(grouped.groupBy("core").agg(F.sum("copies").alias("size")), "core-sizes")
    firsts = stored(grouped.groupBy("component").agg(F.min("least").alias("component_id")), "component-ids")
    found = (grouped.join(sizes, "core").join(firsts, "component").join(between, "node", "left")
             .select("node", (F.col("size") - 1 + F.coalesce("between", F.lit(0))).alias("n_links"), "component_id"))
    return placed.select("vec_id", "node").join(found, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def drop_similar(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", similarity: float = 0.95) -> DataFrame:
    """The rows whose vector has the smallest id of its group, with the columns they came with."""
    groups = similar_groups(rows, vec_id, vector, similarity)
    gone = groups.where("vec_id <> component_id").select(F.col("vec_id").alias("_gone")).distinct()
    return rows.join(gone, rows[vec_id] == F.col("_gone"), "left_anti")
