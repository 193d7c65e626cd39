"""Whitening and near-duplicate embeddings on small made-up vectors, compared with plain matrix algebra."""

import math

import numpy as np
import pytest

from airtime.llm import lattice, similar_vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, size long, component string, node int"
ODD = [None, [], [1.0], [0.0] * 6, [None] + [1.0] * 5, [math.nan] * 6, [math.inf] + [1.0] * 5]


@pytest.fixture
def vectors(spark):
    def build(found, first=0):
        listed = [None if v is None else [None if x is None else float(x) for x in v] for v in found]
        return spark.createDataFrame([(i, v, -1, "x", 5) for i, v in enumerate(listed, first)], SCHEMA)
    return build


def expected_groups(found: list, similarity: float) -> list[tuple]:
    """Links by all pairs, groups by spreading the smallest id until nothing changes."""
    unit = {i: np.float32(v) / np.linalg.norm(np.float32(v).astype(float)) for i, v in enumerate(found)
            if v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: [j for j in unit if j != i and len(unit[i]) == len(unit[j]) and float(unit[i] @ unit[j]) >= similarity] for i in unit}
    group = {i: i for i in range(len(found))}
    for _ in found:
        for i in links:
            group[i] = min([group[i], *(group[j] for j in links[i])])
    return sorted(((i, len(links.get(i, [])), group[i]) for i in group), key=str)


def test_a_group_with_most_rows_is_counted_not_paired(vectors):
    draw = np.random.default_rng(4)
    close = (np.eye(16)[0] + 0.02 * draw.normal(size=(1500, 16))).tolist()
    found = close + np.eye(16)[1:].tolist()
    groups = similar_vectors.similar_groups(vectors(found)).groupBy("n_links", "component_id").count()
    assert {tuple(r) for r in groups.collect()} == {(1499, 0, 1500)} | {(0, i, 1) for i in range(1500, 1515)}


def test_lattice_points_are_the_nearest():
    """The second point is the nearest neighbour of the first, and no neighbour of the first is nearer than it."""
    points = np.random.default_rng(2).normal(size=(500, 8)).astype(np.float32) * 3
    first = lattice.nearest(points)
    assert len({tuple(n) for n in lattice.NEIGHBOURS.tolist()}) == 240
    assert np.allclose(2 * first, np.rint(2 * first)) and (first.sum(axis=1) % 2 == 0).all()
    own = ((points - first) ** 2).sum(axis=1)
    around = ((points[:, None] - first[:, None] - lattice.NEIGHBOURS) ** 2).sum(axis=2)
    assert (own[:, None] <= around + 1e-5).all() and own.max() <= 1.0001


def test_whitened_vectors_match_an_eigendecomposition(vectors):
    draw = np.random.default_rng(9)
    found = (draw.normal(size=(400, 6)) @ draw.normal(size=(6, 6))).astype(np.float32)
    table = vectors(found.tolist() + ODD + found[:3].tolist())
    model = whitening.fit_whitening(table, components=4)
    steps = np.floor(64 * np.vstack([found, np.zeros((1, 6)), found[:3]]).astype(float))
    centred = steps - steps.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(steps))
    assert model.rows == 404 and np.allclose(model.variances, values[::-1][:4], rtol=1e-12)
    assert np.isclose(model.total_variance, values.sum(), rtol=1e-12)
    assert np.allclose(np.abs((model.components * directions.T[::-1][:4]).sum(axis=1)), 1, atol=1e-12)
    assert whitening.identity_error(table, model) < 1e-12

    out = whitening.whiten(table, model, out="size").orderBy("vec_id").collect()
    assert [r["size"] is None for r in out] == [False] * 400 + [True, True, True, False, True, True, True] + [False] * 3
    got = np.array([r["size"]["components"] for r in out if r["size"]])
    assert np.allclose(got, centred @ model.components.T / np.sqrt(model.variances), atol=1e-10)
    whole = (404 * steps - steps.sum(axis=0)).astype(int)
    assert [int(r["size"]["deviation"]) for r in out if r["size"]] == (whole ** 2).sum(axis=1).tolist()


def test_directions_without_variance_give_no_component(vectors):
    """A constant entry, two equal entries, a table of one vector, and one without any."""
    model = whitening.fit_whitening(vectors([[x, x, 5, y] for x, y in ((1, 0), (2, 9), (3, 4), (4, 4))]))
    assert len(model.variances) == 2
    for found in ([[1, 2]], [[1, 2], [1, 2]], ODD[:2], []):
        model = whitening.fit_whitening(vectors(found or ODD).limit(len(found)))
        assert len(model.variances) == 0
        assert all(not r["w"] or r["w"]["components"] == [] for r in whitening.whiten(vectors(found or ODD), model, out="w").collect())


def test_huge_entries_stay_exact(vectors):
    """Deviations beyond 64 bits are still whole numbers."""
    model = whitening.fit_whitening(vectors([[1e8, 0], [-1e8, 1], [0, 5]]))
    out = whitening.whiten(vectors([[1e8, 0]]), model, out="w").first()["w"]
    assert int(out["deviation"]) == (3 * 64 * 10 ** 8) ** 2 + (64 * 6) ** 2
